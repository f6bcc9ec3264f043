"""Tag feature encoding: fit an ordered set of binary columns and apply it to any set of reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.tags import tag_column_name
from lectern.functions.vectors import lookup_vocabulary_entries, with_vocabulary_indices
from lectern.operators.joins import lookup_join, unique_column_name
from lectern.operators.ranking import with_global_rank
from lectern.session import materialize

# Maximum combined size of column names and canonical tags for an in-memory lookup; larger vocabularies use a join.
IN_MEMORY_BYTES = 2 << 20


def _count_tag_variants(df: DataFrame, prefix: str) -> DataFrame:
    grouped = df.select(F.explode(F.array_distinct("tags")).alias("raw_tag")).groupBy(
        "raw_tag"
    )
    return grouped.agg(F.count("*").alias("row_count")).withColumn(
        "column_name", tag_column_name(F.col("raw_tag"), prefix)
    )


def _canonical_tags(variants: DataFrame) -> DataFrame:
    return variants.groupBy("column_name").agg(F.max("raw_tag").alias("owner"))


def tag_vocabulary(df: DataFrame, prefix: str = "tag") -> DataFrame:
    """Return each tag variant in the ``tags`` arrays with its row count, feature column name and column index.

    Variants that differ only in case or punctuation share a column name. The greatest by code point is canonical
    (``is_owner``) and is the only one that sets the column, so this table also records which variants are ignored.
    """
    variants_df = materialize(_count_tag_variants(df, prefix))
    columns_df = with_global_rank(
        _canonical_tags(variants_df), ["column_name"], "place"
    )
    return lookup_join(variants_df, columns_df, ["column_name"], "inner").select(
        "raw_tag",
        "column_name",
        (F.col("place") - 1).cast("int").alias("column_index"),
        (F.col("raw_tag") == F.col("owner")).alias("is_owner"),
        "row_count",
    )


class TagEncoder:
    """Encoder for any number of tag columns, ordered by name.

    ``columns`` is a materialized table that maps each ``column_name`` to its canonical tag (``owner``).
    """

    def __init__(self, columns: DataFrame) -> None:
        self.columns = columns.select("column_name", "owner")
        self.count, size_bytes = columns.agg(
            F.count("*"), F.sum(F.octet_length(F.concat("column_name", "owner")))
        ).first()
        self._loaded = (
            sorted(self.columns.collect())
            if (size_bytes or 0) <= IN_MEMORY_BYTES
            else None
        )

    @classmethod
    def fit(cls, df: DataFrame, prefix: str = "tag") -> TagEncoder:
        """Fit an encoder on the ``tags`` arrays."""
        return cls(materialize(_canonical_tags(_count_tag_variants(df, prefix))))

    @classmethod
    def from_vocabulary(cls, vocabulary: DataFrame) -> TagEncoder:
        """Create an encoder from a saved :func:`tag_vocabulary`."""
        return cls(vocabulary.filter("is_owner").withColumnRenamed("raw_tag", "owner"))

    def encode(
        self, rows: DataFrame, tags: str = "tags", flags: str = "flags"
    ) -> DataFrame:
        """Add each row's active tag features, as sorted indices in ``flags`` and as names in ``tag_columns``."""
        if self._loaded is not None:
            encoded_df = with_vocabulary_indices(
                rows, tags, [canonical_tag for _, canonical_tag in self._loaded], flags
            )
            return encoded_df.withColumn(
                "tag_columns",
                lookup_vocabulary_entries(
                    [name for name, _ in self._loaded], F.col(flags)
                ),
            )
        exploded_df = materialize(
            rows.select(tags).distinct().withColumn("owner", F.explode_outer(tags))
        )
        lookup_df = (
            lookup_join(
                exploded_df,
                with_global_rank(self.columns, ["column_name"], "rank"),
                ["owner"],
            )
            .groupBy(tags)
            .agg(
                F.sort_array(F.collect_set((F.col("rank") - 1).cast("int"))).alias(
                    flags
                ),
                F.sort_array(F.collect_set("column_name")).alias("tag_columns"),
            )
        )
        return lookup_join(rows, materialize(lookup_df), [tags]).select(
            *rows.columns, flags, "tag_columns"
        )

    def one_hot(self, rows: DataFrame, tags: str = "tags") -> DataFrame:
        """Add one named 0/1 column per tag feature, for human-readable output or downstream tools."""
        indices_col = unique_column_name("flags", rows)
        escaped_names = (
            name.replace("`", "``")
            for name, _ in self._loaded or sorted(self.columns.collect())
        )
        indicator_sql = ", ".join(
            f"int(array_contains({indices_col}, {index})) AS `{name}`"
            for index, name in enumerate(escaped_names)
        )
        encoded_df = self.encode(rows, tags, indices_col).drop("tag_columns")
        return (
            encoded_df.selectExpr("*", f"inline(array(struct({indicator_sql})))").drop(
                indices_col
            )
            if indicator_sql
            else rows
        )
