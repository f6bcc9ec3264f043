"""Extract the main text of web pages using minimum-cut labelling.

A classifier gives the log-odds that each block is content. Positive values become capacities from the source, and
negative values capacities to the sink. Edges connect adjacent and sibling blocks, so a short line in an article or a
long line in a menu gets the same label as its neighbours. The minimum cut is the optimal labelling of the whole page.
Pages are processed within their partitions, without a shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.columns import text_or_empty
from lectern.llm.fitting import fit_logistic, hash_sample
from lectern.llm.html_blocks import Block, Page, Region, parse_page
from lectern.llm.min_cut import find_source_side
from lectern.session import ship_package

# Prior block feature weights: intercept, log length, link density, ends a sentence, is a heading.
PRIOR_WEIGHTS = (-0.5, 1.0, -4.0, 0.75, 1.0)
_PRIOR_STRENGTH = 0.05
_TYPICAL_LENGTH = 80
_SENTENCE_ENDS = tuple('.!?…。！？"”»')

# In log-odds. The feature score is clipped so it never outweighs explicit article or boilerplate markup.
_SHAPE_SCORE_LIMIT = 3.0
_REGION_SCORES = {
    Region.FURNITURE: -10.0,
    Region.UNMARKED: 0.0,
    Region.CONTENT: 2.5,
    Region.ARTICLE: 6.0,
}
_ADJACENCY, _SAME_PARENT = 1.5, 1.0
_CAPACITY_UNITS = 100
# If a region contains the title or this fraction of the non-boilerplate text, lower-ranked regions are penalised.
_MAIN_SHARE = 0.2
# Fraction of a multi-block container's text score that propagates to its parent.
_PROPAGATED_SHARE = 1 / 3


def _block_features(block: Block) -> tuple[float, ...]:
    log_length = math.log(len(block.text) / _TYPICAL_LENGTH)
    is_heading = block.element.block_tag in ("h1", "h2", "h3")
    return (
        1.0,
        log_length,
        block.link_share,
        float(block.text.endswith(_SENTENCE_ENDS)),
        float(is_heading),
    )


def _non_link_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _resolve_regions(blocks: Sequence[Block]) -> list[Region]:
    """Return each block's region, treating boilerplate that has the title and most of the text as a page wrapper."""
    lengths: Counter[int | None] = Counter()
    for block in blocks:
        lengths[block.element.furniture] += _non_link_length(block)
    title_containers = {
        block.element.furniture for block in blocks if block.element.block_tag == "h1"
    }
    has_article = any(
        block.element.furniture is None and block.element.region > Region.UNMARKED
        for block in blocks
    )
    half_length = lengths.total() / 2
    wrappers = {None} | {
        node
        for node in title_containers
        if lengths[node] > half_length and not has_article
    }
    return [
        (
            block.element.region
            if block.element.furniture in wrappers
            else Region.FURNITURE
        )
        for block in blocks
    ]


def _select_main_region(blocks: Sequence[Block], regions: Sequence[Region]) -> Region:
    lengths: Counter[Region] = Counter()
    for block, region in zip(blocks, regions):
        lengths[region] += len(block.text) * (region != Region.FURNITURE)
    large_regions = [
        region
        for region, length in lengths.items()
        if length >= _MAIN_SHARE * lengths.total()
    ]
    title_regions = [
        region
        for block, region in zip(blocks, regions)
        if block.element.block_tag == "h1"
    ]
    return max([Region.UNMARKED, *large_regions, *title_regions])


def _infer_regions(page: Page, regions: Sequence[Region]) -> Sequence[Region]:
    """Infer regions for a page without content markup by selecting the container with the most depth-weighted text.

    A container with the title scores double. If the best container spans the whole page, the regions are unchanged.
    """
    scores = Counter()
    block_counts = Counter()
    has_title = Counter()
    for block, region in zip(page.blocks, regions):
        if region != Region.FURNITURE:
            scores[block.element.holder] += _non_link_length(block)
            block_counts[block.element.holder] += 1
            has_title[block.element.holder] |= block.element.block_tag == "h1"
    for node, parent in reversed(page.parents.items()):
        scores[parent] += scores[node] * (
            _PROPAGATED_SHARE if block_counts[node] > 1 else 1
        )
        block_counts[parent] += block_counts[node]
        has_title[parent] |= has_title[node]
    best_node = max(
        scores, key=lambda node: (scores[node] * (1 + has_title[node]), node), default=0
    )
    if block_counts[best_node] == block_counts[0]:
        return regions
    subtree = {best_node}
    for node, parent in page.parents.items():
        if parent in subtree:
            subtree.add(node)
    inferred_regions = (
        Region.CONTENT if block.element.holder in subtree else Region.UNMARKED
        for block in page.blocks
    )
    return [
        region if region == Region.FURNITURE else inferred
        for region, inferred in zip(regions, inferred_regions)
    ]


def _gains(
    blocks: Sequence[Block], regions: Sequence[Region], weights: Sequence[float]
) -> Iterator[int]:
    """Yield terminal capacities from region and feature log-odds, down-weighting features of short non-link text."""
    main_region = _select_main_region(blocks, regions)
    for block, region in zip(blocks, regions):
        region_score = (
            -_REGION_SCORES[main_region]
            if Region.FURNITURE < region < main_region
            else _REGION_SCORES[region]
        )
        shape_score = max(
            -_SHAPE_SCORE_LIMIT,
            min(_SHAPE_SCORE_LIMIT, sum(map(mul, weights, _block_features(block)))),
        )
        confidence = min(1.0, len(block.text) / _TYPICAL_LENGTH + block.link_share)
        yield round((confidence * shape_score + region_score) * _CAPACITY_UNITS)


def _smoothness_edges(
    page: Page, regions: Sequence[Region]
) -> Iterator[tuple[int, int, int]]:
    """Yield same-region edges to the previous block (decaying with tree distance) and to the previous sibling."""
    last_child: dict[tuple[int, Region], int] = {}
    for index, (block, region) in enumerate(zip(page.blocks, regions)):
        if index and regions[index - 1] == region:
            yield index - 1, index, round(
                _ADJACENCY * _CAPACITY_UNITS / max(1, block.distance - 1) ** 2
            )
        if (
            sibling_key := (page.parents.get(block.element.holder, 0), region)
        ) in last_child:
            yield last_child[sibling_key], index, round(_SAME_PARENT * _CAPACITY_UNITS)
        last_child[sibling_key] = index


def main_text(html: str, weights: Sequence[float] = PRIOR_WEIGHTS) -> str:
    """Return the text of the blocks that the minimum cut labels as content, in page order and joined by spaces."""
    page = parse_page(html)
    regions = _resolve_regions(page.blocks)
    if _select_main_region(page.blocks, regions) == Region.UNMARKED:
        regions = _infer_regions(page, regions)
    content_mask = find_source_side(
        list(_gains(page.blocks, regions, weights)), _smoothness_edges(page, regions)
    )
    return " ".join(
        block.text for block, is_content in zip(page.blocks, content_mask) if is_content
    )


def fit_block_weights(
    pages: DataFrame, sample_pages: int = 2_000, max_blocks: int = 50_000
) -> tuple[float, ...]:
    """Fit the block classifier's weights, using article and boilerplate markup as training labels.

    Trains on at most ``max_blocks`` labelled blocks from about ``sample_pages`` pages. Returns ``PRIOR_WEIGHTS`` if
    there are no labelled blocks.
    """
    ship_package(pages.sparkSession)
    labels = {Region.ARTICLE: 1, Region.FURNITURE: -1}

    def extract_examples(html: str) -> list[list[float]]:
        blocks = parse_page(html).blocks
        labelled = (
            (block, labels[region])
            for block, region in zip(blocks, _resolve_regions(blocks))
            if region in labels
        )
        return [
            [label * value for value in _block_features(block)]
            for block, label in labelled
        ]

    @F.arrow_udf("array<array<double>>")
    def extract_examples_udf(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (extract_examples(html.as_py()) for html in htmls),
            pa.list_(pa.list_(pa.float64())),
        )

    sampled = (
        hash_sample(pages, F.struct("page_id", "url"), sample_pages)
        .select(
            "page_id",
            F.posexplode_outer(extract_examples_udf(text_or_empty("html"))).alias(
                "place", "margin"
            ),
        )
        .dropna(subset="place")
        .orderBy(F.xxhash64("page_id", "place"), "margin")
        .limit(max_blocks)
        .toArrow()
    )
    margins = np.array(sampled["margin"].to_pylist()).reshape(-1, len(PRIOR_WEIGHTS))
    return tuple(
        fit_logistic(margins, np.array(PRIOR_WEIGHTS), _PRIOR_STRENGTH).tolist()
    )


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] = PRIOR_WEIGHTS
) -> DataFrame:
    """Add a ``text`` column with the main text of the full ``html``, empty if there is none or the HTML is null.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are removed.
    Character references are decoded, and whitespace is collapsed to single spaces. Unclosed and unmatched tags are
    tolerated. A block that could fall on either side of the minimum cut is excluded.
    """
    ship_package(pages.sparkSession)

    @F.arrow_udf("string")
    def extract_text_udf(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(html.as_py(), weights) for html in htmls), pa.string()
        )

    return pages.withColumn("text", extract_text_udf(text_or_empty("html")))
