"""Candidate generation for the Jaccard join, using prefix filtering with no false negatives.

Shingles are ordered by hash. Similar sets must overlap substantially in their prefixes, so only prefixes are shuffled.
Each text then prunes its most frequent shingles, which keeps boilerplate from grouping unrelated texts. The remaining
shingles route it to their *anchors*: for each shingle, the text with the smallest hash that contains it. Near-duplicates
are therefore grouped together only a few times instead of once per shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm import tokens
from lectern.llm.columns import FINGERPRINT_COLUMNS
from lectern.operators.joins import MAX_HOT_KEYS
from lectern.session import materialize


@dataclass(frozen=True)
class Similarity:
    """Join settings. Texts are linked if their ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    The other settings affect performance only. ``block_shingles`` and ``block_documents`` limit the size of a block (a
    task holds two blocks). ``spare_shingles`` is the number of frequent shingles that even a short text can prune.
    ``probe_share`` is the fraction of documents sampled to detect shingles too frequent to shuffle to a single task.
    """

    width: int = 5
    percent: int = 75
    block_shingles: int = 1 << 19
    block_documents: int = 1024
    spare_shingles: int = 96
    probe_share: float = 0.01

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "The width must be positive, and the percentage from 1 to 100."
            )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set, sorted in the global shingle order."""
        return tokens.shingle_sets(tokens.hash_words(texts), self.width)

    def prefix(self, size: int) -> tuple[int, int]:
        """Return the length of the prefix to shuffle and the number of its shingles that may be pruned.

        Any similar set shares, and therefore contains, at least ``min_overlap`` shingles. The first
        ``size - min_overlap + k`` shingles of a set include the first ``k`` shared ones. Since ``k`` grows with the
        size, both prefixes contain more shared shingles than either set prunes, so the rarest is retained in both.
        """
        min_overlap = -(-self.percent * size // 100)
        length = size - min_overlap + 1 + self.spare_shingles + size // 10
        return min(size, length), min(
            min_overlap - 1, self.spare_shingles + min_overlap // 10
        )


def _build_prefix_postings(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per text and prefix ``shingle``. A text's first row has ``size`` and ``spare`` in ``head``."""

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        for chunk in tokens.iter_chunks(batches):
            keys = zip(*(chunk[name].to_pylist() for name in FINGERPRINT_COLUMNS))
            unseen = {key: index for index, key in enumerate(keys) if key not in seen}
            seen.update(unseen)
            chunk = chunk.take(pa.array(unseen.values(), pa.int64()))
            shingle_sets = similarity.sets(chunk["text"])
            limits = [similarity.prefix(len(shingles)) for shingles in shingle_sets]
            prefixes = [
                shingles[:length].view(np.int64)
                for shingles, (length, _) in zip(shingle_sets, limits)
            ]
            yield (
                chunk.select(FINGERPRINT_COLUMNS)
                .append_column("size", pa.array(map(len, shingle_sets), pa.int32()))
                .append_column(
                    "spare",
                    pa.array((max_pruned for _, max_pruned in limits), pa.int32()),
                )
                .append_column("prefix", pa.array(prefixes, pa.list_(pa.int64())))
            )

    return (
        texts.mapInArrow(
            extract_prefixes,
            "hash long, check long, size int, spare int, prefix array<long>",
        )
        .select(
            *FINGERPRINT_COLUMNS,
            "size",
            "spare",
            F.posexplode("prefix").alias("place", "shingle"),
        )
        .select(
            *FINGERPRINT_COLUMNS,
            "shingle",
            F.when(F.col("place") == 0, F.struct("size", "spare")).alias("head"),
        )
    )


def _routing_key(frequency: Column, anchor: Column) -> Column:
    """Build a struct that maps a shingle to its anchor and sorts by ascending shingle frequency."""
    return F.struct(
        frequency.cast("long").alias("frequency"), "shingle", anchor.alias("anchor")
    )


def _estimate_hot_shingles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Estimate routing keys (``hot``) for up to ``MAX_HOT_KEYS`` frequent shingles. Estimates never change the links."""
    return (
        _build_prefix_postings(
            texts.sample(fraction=similarity.probe_share, seed=0), similarity
        )
        .groupBy("shingle")
        .agg(F.count("*").alias("seen"), F.min("hash").alias("anchor"))
        .filter(F.col("seen") > 2)
        .orderBy(F.desc("seen"))
        .limit(MAX_HOT_KEYS)
        .select(
            "shingle",
            _routing_key(F.col("seen") / similarity.probe_share, F.col("anchor")).alias(
                "hot"
            ),
        )
    )


def assign_anchors(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ``size`` and ``anchors`` of each distinct non-blank text. Similar texts share at least one anchor."""
    # Salt hot shingles in place instead of adding a second key, because Spark only radix-sorts on a single numeric key.
    salted_shingle = F.when(F.isnull("hot"), F.col("shingle")).otherwise(
        F.xxhash64("shingle", "hash")
    )
    shingle_window = Window.partitionBy("shingle")
    frequency, min_hash, max_hash = (
        agg.over(shingle_window) for agg in (F.count("*"), F.min("hash"), F.max("hash"))
    )
    routing_key = F.coalesce(
        "hot", F.when(min_hash != max_hash, _routing_key(frequency, min_hash))
    )
    n_retained = F.greatest(F.size("rarest_first") - F.col("spare"), F.lit(0))
    return (
        _build_prefix_postings(texts, similarity)
        .join(
            F.broadcast(materialize(_estimate_hot_shingles(texts, similarity))),
            "shingle",
            "left",
        )
        .withColumn("shingle", salted_shingle)
        .select(*FINGERPRINT_COLUMNS, "head", routing_key.alias("shared"))
        .dropna(how="all", subset=["head", "shared"])
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(
            F.max("head.size").alias("size"),
            F.max("head.spare").alias("spare"),
            F.sort_array(F.collect_set("shared"))["anchor"].alias("rarest_first"),
        )
        .select(
            *FINGERPRINT_COLUMNS,
            "size",
            F.array_distinct(F.slice("rarest_first", 1, n_retained)).alias("anchors"),
        )
    )
