"""Streaming rating aggregations over incoming reviews.

Collected reviews can be years old, so none of these streams uses a watermark: late data is always included in the
aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.dates import posted_at
from lectern.functions.ratings import TARGETS, mean_valid_ratings, rating_column
from lectern.functions.sharing import projection_barrier
from lectern.functions.tags import display_tags
from lectern.sources.incremental import SnapshotTable
from lectern.sources.tables import REVIEW_COLUMNS
from lectern.streaming.runtime import StreamJob, upserting


def professor_ratings(reviews: DataFrame, output: str) -> StreamJob:
    """Compute review count, mean ratings and posting time range per professor, ignoring duplicate rows.

    Rows are deduplicated on a 128-bit digest, which keeps their text out of the shuffle and the state store.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*REVIEW_COLUMNS)), 256).substr(1, 32))
    hashed_reviews = reviews.filter(F.col("prof_id").isNotNull()).select(
        digest.alias("digest"),
        "prof_id",
        *map(rating_column, TARGETS),
        posted_at(F.col("date_text")).alias("posted_at"),
    )
    professor_stats = (
        _deduplicate_per_batch(hashed_reviews)
        .dropDuplicates(["digest"])
        .groupBy("prof_id")
        .agg(
            F.count("*").alias("review_count"),
            *mean_valid_ratings(),
            F.min("posted_at").alias("first_posted_at"),
            F.max("posted_at").alias("last_posted_at"),
        )
    )
    return upserting(professor_stats, ["prof_id"], output)


def _deduplicate_per_batch(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch to limit skew: streaming deduplication shuffles all copies of a row to one task."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def tag_ratings(reviews: DataFrame, output: str) -> StreamJob:
    """Compute usage count and mean ratings per tag, publishing a full snapshot after each micro-batch."""
    tag_stats = (
        reviews.withColumn("tag", F.explode(display_tags(F.col("rating_tags"))))
        .groupBy("tag")
        .agg(
            F.count("*").alias("tag_uses"),
            *(F.avg(rating_column(name)).alias(f"avg_{name}") for name in TARGETS),
        )
    )
    table = SnapshotTable(reviews.sparkSession, f"{output}/table", tag_stats.schema)
    return StreamJob(
        tag_stats,
        output,
        "complete",
        lambda batch_df, _: table.publish(batch_df),
        table.read,
    )


def rating_windows(reviews: DataFrame, output: str) -> StreamJob:
    """Compute review count and mean ratings over 28-day sliding windows of posting time, starting every Monday."""
    # The Unix epoch is a Thursday, so a four-day offset aligns the windows to Mondays.
    window = F.window("posted_at", "28 days", "7 days", startTime="4 days")
    window_stats = (
        reviews.withColumn(
            "posted_at", projection_barrier(posted_at(F.col("date_text")))
        )
        .groupBy(window)
        .agg(F.count("*").alias("review_rows"), *mean_valid_ratings())
    )
    bounds = F.col("window.start").alias("window_start"), F.col("window.end").alias(
        "window_end"
    )
    return upserting(
        window_stats.select(*bounds, *window_stats.columns[1:]),
        ["window_start"],
        output,
    )
