"""Upsert newly crawled records into a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.operators.joins import lookup_join
from lectern.operators.ranking import first_per_group
from lectern.session import materialize

# Crawl provenance columns that version a record. They are compared in this order; greater values are newer.
VERSION_COLUMNS = ("fetched_at", "fetch_id", "edge_no")


def upsert_latest(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates`` into ``target``, setting each row's ``change`` to ``kept``, ``replaced`` or ``inserted``.

    The latest update for a key replaces all target rows with that key. Merged rows keep their version columns, so
    subsequent upserts ignore updates that are older than the target row. Target rows without a version are treated as
    older than any update.
    """
    target = target.drop("change").unionByName(
        updates.limit(0), allowMissingColumns=True
    )
    version = F.struct(*VERSION_COLUMNS)
    latest_updates = materialize(
        first_per_group(updates, [key], [F.desc(name) for name in VERSION_COLUMNS])
    )
    matched_rows = lookup_join(target, latest_updates.select(key), [key], "left_semi")
    stored_versions = matched_rows.groupBy(key).agg(
        F.max(version).alias("stored_version")
    )
    is_new = F.isnull("stored_version")
    upserts = materialize(
        latest_updates.join(stored_versions, key, "left")
        .filter(is_new | (version >= F.col("stored_version")))
        .withColumn("change", F.when(is_new, "inserted").otherwise("replaced"))
        .drop("stored_version")
    )
    unchanged_rows = lookup_join(
        target, upserts.select(key), [key], "left_anti"
    ).withColumn("change", F.lit("kept"))
    return unchanged_rows.unionByName(upserts, allowMissingColumns=True)
