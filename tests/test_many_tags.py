"""Test preprocessing and one-hot encoding with 12,000 synthetic tags."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lectern.queries.catalog import QUERIES
from lectern.sources.published import read_published
from lectern.sources.tables import read_table, table_path

TAG_COUNT = 12_000


def tags(first, last):
    names = F.transform(
        F.sequence(first, last), lambda tag_id: F.format_string("t%05d", tag_id)
    )
    return F.array_join(names, "--").alias("rating_tags")


@pytest.fixture(scope="module")
def tagged_data(spark, tiny_data, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("many-tags"))
    first = 12 * F.col("_metadata.row_index") % TAG_COUNT
    tables = {
        name: read_table(spark, tiny_data, name)
        for name in ("reviews", "review_csv", "stop_words")
    }
    all_tags_df = spark.range(1).select(
        F.col("id").alias("review_id"), tags(F.lit(0), F.lit(TAG_COUNT - 1))
    )
    twelve_tags_df = tables["reviews"].select(
        *tables["reviews"].drop("rating_tags").columns, tags(first, first + 11)
    )
    tables["reviews"] = twelve_tags_df.unionByName(
        all_tags_df, allowMissingColumns=True
    )
    tables["review_csv"] = tables["review_csv"].withColumn(
        "line_text", F.lit("5,,,,1,1,t11999--new--t00007,1")
    )
    for name, df in tables.items():
        df.write.parquet(table_path(data_dir, name))
    return data_dir


def test_preprocessing_creates_one_column_per_tag(spark, tagged_data, tmp_path):
    cleaned_df = QUERIES["review_preprocess"](spark, tagged_data, str(tmp_path))
    assert all(
        row.tag_columns == sorted(f"tag_{tag}" for tag in row.tags)
        for row in cleaned_df.collect()
    )
    published_df = read_published(spark, str(tmp_path), "reviews")
    assert published_df.columns[-TAG_COUNT:] == [
        f"tag_t{tag_id:05d}" for tag_id in range(TAG_COUNT)
    ]
    assert published_df.filter(
        "tag_t11999 <> int(array_contains(tags, 't11999'))"
    ).isEmpty()


def test_new_reviews_are_one_hot_encoded_over_all_tags(spark, tagged_data):
    row = QUERIES["tag_one_hot"](spark, tagged_data).first()
    assert (len(row.flags), np.flatnonzero(row.flags).tolist(), row.ignored_tags) == (
        TAG_COUNT,
        [7, 11_999],
        1,
    )
