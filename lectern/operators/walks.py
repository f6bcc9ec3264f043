"""Cursor chain traversal to determine where each walk (a sequence of paginated requests) ended.

A walk's pages form a linked list: a page's ``end_cursor`` is the ``request_cursor`` of the next one. Nearly all walks
are short and are traversed within a single row. Long walks stay distributed and are traversed by pointer doubling,
which takes O(log n) joins for a chain of n pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.operators.joins import lookup_join
from lectern.operators.ranking import first_per_group
from lectern.session import IterationCheckpoint, materialize

SHORT_WALK_PAGES = 500

_FIRST_PAGE_KEY = ""


def _cursor_join_key(cursor_col: str) -> Column:
    """Convert a cursor to a non-null join key. The null cursor, which requests the first page, gets its own key."""
    return F.coalesce(F.concat(F.lit("@"), F.col(cursor_col)), F.lit(_FIRST_PAGE_KEY))


def _traverse_short_chains(links: DataFrame) -> DataFrame:
    """Return the pages reachable from the first page, using a map of each walk's links."""
    successors = F.col("successors")

    def extend_path(path: Column, _: Column) -> Column:
        next_page = F.try_element_at(successors, F.element_at(path, -1))
        return F.when(next_page.isNull(), path).otherwise(
            F.array_append(path, next_page)
        )

    walks_df = links.groupBy("walk").agg(
        F.collect_list(F.struct(*links.drop("walk").columns)).alias("pages")
    )
    return (
        walks_df.withColumn("successors", F.map_from_arrays("pages.page", "pages.next"))
        .withColumn(
            "path",
            F.aggregate(
                F.map_keys(successors), F.array(F.lit(_FIRST_PAGE_KEY)), extend_path
            ),
        )
        .select("walk", "path", F.inline("pages"))
        .select(*links.columns, F.array_position("path", F.col("page")).alias("step"))
        .filter(F.col("step") > 0)
    )


def _traverse_long_chains(links: DataFrame, max_pages: int) -> DataFrame:
    """Return the pages reachable from the first page, using pointer doubling.

    After ``n`` iterations, ``step`` is set for the first ``2 ** n`` pages of each chain and
    ``jump`` points ``2 ** n`` pages ahead.
    """
    checkpoint = IterationCheckpoint()
    first_step = F.when(F.col("page") == _FIRST_PAGE_KEY, F.lit(1).cast("long"))
    state_df = links.withColumns({"jump": F.col("next"), "step": first_step})
    for iteration in range((max_pages - 1).bit_length()):
        jump_targets_df = (
            state_df.dropna(subset=["step", "jump"])
            .groupBy("walk", F.col("jump").alias("page"))
            .agg((F.min("step") + 2**iteration).alias("landed"))
        )
        updated_df = (
            state_df.join(jump_targets_df, ["walk", "page"], "left")
            .withColumn("step", F.least("step", "landed"))
            .drop("landed")
        )
        # Pages without a jump pointer join to themselves to avoid skew on a null join key.
        first_hop_df = updated_df.withColumn("via", F.coalesce("jump", "page")).drop(
            "jump"
        )
        second_hop_df = state_df.select("walk", F.col("page").alias("via"), "jump")
        state_df = checkpoint.replace(
            first_hop_df.join(second_hop_df, ["walk", "via"], "left").drop("via")
        )
    return state_df.dropna(subset="step").select(*links.columns, "step")


def _traverse_chains(
    parsed_pages: DataFrame, keys: Sequence[str], short_walk_pages: int
) -> tuple[DataFrame, DataFrame]:
    """Return each walk's count of successfully fetched ``pages``, and its reachable pages.

    Responses are deduplicated per page, keeping the first successful one.
    """
    is_success = F.col("failure").isNull()
    requests_df = parsed_pages.select(
        F.struct(*keys).alias("walk"),
        _cursor_join_key("request_cursor").alias("page"),
        F.when(F.col("has_next_page"), _cursor_join_key("end_cursor")).alias("next"),
        F.array_size("nodes").alias("edges"),
        is_success.alias("good"),
        "fetch_id",
        "fetched_at",
    )
    deduplicated_df = materialize(
        first_per_group(requests_df, ["walk", "page"], [F.desc("good"), "fetch_id"])
    )
    links_df = deduplicated_df.filter("good").drop("good")
    page_counts_df = deduplicated_df.groupBy("walk").agg(
        F.count_if("good").alias("pages")
    )

    max_pages = page_counts_df.agg(F.max("pages")).first()[0] or 0
    if max_pages <= short_walk_pages:
        return page_counts_df, _traverse_short_chains(links_df)
    long_walks_df = page_counts_df.filter(F.col("pages") > short_walk_pages).select(
        "walk", F.lit(True).alias("is_long")
    )
    flagged_df = lookup_join(links_df, long_walks_df, ["walk"])
    short_links_df, long_links_df = (
        flagged_df.filter(predicate("is_long")).drop("is_long")
        for predicate in (F.isnull, F.isnotnull)
    )
    return page_counts_df, _traverse_short_chains(short_links_df).unionByName(
        _traverse_long_chains(long_links_df, max_pages)
    )


def visited_pages(
    parsed_pages: DataFrame,
    keys: Sequence[str],
    short_walk_pages: int = SHORT_WALK_PAGES,
) -> DataFrame:
    """Return each walk's reachable pages with a 1-based ``step``. ``is_last`` marks the end of a complete walk."""
    _, reachable_df = _traverse_chains(parsed_pages, keys, short_walk_pages)
    return reachable_df.select(
        "walk.*", "step", "fetch_id", "fetched_at", F.isnull("next").alias("is_last")
    )


def resume_points(
    parsed_pages: DataFrame,
    keys: Sequence[str],
    short_walk_pages: int = SHORT_WALK_PAGES,
) -> DataFrame:
    """Return the state (``complete``, ``loop`` or ``stopped``) and resume cursor of each walk identified by ``keys``."""
    page_counts_df, reachable_df = _traverse_chains(
        parsed_pages, keys, short_walk_pages
    )

    # A cursor that is referenced in the chain but has no successful response marks where the walk stopped.
    fetched_page = F.struct(F.col("page").alias("address"), "edges")
    next_page = F.struct(
        F.col("next").alias("address"), F.lit(None).cast("int").alias("edges")
    )
    cursor_refs_df = reachable_df.select(
        "walk", F.inline(F.array(fetched_page, next_page))
    )
    end_states_df = (
        cursor_refs_df.groupBy("walk", "address")
        .agg(F.max("edges").alias("edges"))
        .groupBy("walk")
        .agg(
            F.bool_or(F.isnull("address")).alias("finished"),
            F.max(F.when(F.isnull("edges"), F.col("address"))).alias("wanted"),
            F.count("edges").alias("pages_followed"),
            F.sum("edges").alias("edges_seen"),
        )
    )
    is_stopped = F.isnull("finished") | F.isnotnull("wanted")
    return (
        page_counts_df.join(end_states_df, "walk", "left")
        .fillna(0, ["pages_followed", "edges_seen"])
        .select(
            "walk.*",
            F.when(is_stopped, "stopped")
            .when(F.col("finished"), "complete")
            .otherwise("loop")
            .alias("state"),
            F.substr("wanted", F.lit(2)).alias("resume_cursor"),
            "pages_followed",
            "edges_seen",
            (F.col("pages") - F.col("pages_followed")).alias("pages_unreached"),
        )
    )
