"""Data profiling for raw reviews. All rows are counted, including duplicates and rows with invalid ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.dates import posted_at, year_label
from lectern.functions.numbers import percent, ratio_or_zero
from lectern.functions.ratings import (
    TARGETS,
    explode_targets,
    rating_column,
    valid_rating,
    whole_rating,
)
from lectern.functions.tags import display_tags, tag_count
from lectern.functions.text import word_count
from lectern.operators.ranking import top_n_rows
from lectern.operators.tag_statistics import most_used_tags
from lectern.session import materialize, ensure_min_partitions

DERIVED_COLUMNS = ("word_count", "tag_list", "tag_count")
LENGTH_PERCENTS = (25, 50, 75, 90, 99)


def with_derived_columns(reviews: DataFrame) -> DataFrame:
    """Add ``posted_at``, ``word_count``, ``tag_list`` and ``tag_count``. Spark prunes any that are unused."""
    return ensure_min_partitions(reviews).withColumns(
        {
            "posted_at": posted_at(F.col("date_text")),
            "word_count": word_count(F.col("comment_text")),
            "tag_list": display_tags(F.col("rating_tags")),
            "tag_count": tag_count(F.col("rating_tags")),
        }
    )


def dataset_profile(reviews: DataFrame) -> DataFrame:
    """Return a one-row summary of dataset size, distinct professors and classes, date range and average lengths."""
    # Pre-aggregate so the two distinct counts do not expand every input row before the shuffle.
    grouped = with_derived_columns(reviews).groupBy("prof_id", "class_name")
    per_course_df = grouped.agg(
        F.count("*").alias("rows"),
        F.min("posted_at").alias("first"),
        F.max("posted_at").alias("last"),
        F.sum("word_count").alias("words"),
        F.sum("tag_count").alias("tags"),
    )
    return per_course_df.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
        F.lit(len(reviews.columns) + len(DERIVED_COLUMNS)).alias("column_count"),
        F.count_distinct("prof_id").alias("unique_professors"),
        F.count_distinct("class_name").alias("unique_classes"),
        F.min("first").alias("date_min"),
        F.max("last").alias("date_max"),
        F.bround(F.sum("words") / F.sum("rows"), 2).alias("avg_words_per_review"),
        F.bround(F.sum("tags") / F.sum("rows"), 2).alias("avg_tags_per_review"),
    )


def missing_value_profile(reviews: DataFrame, limit: int = 10) -> DataFrame:
    """Return the columns with the most missing values.

    Unparseable dates count as missing. Null comments and tag strings are treated as empty strings, so those columns
    and the ones derived from them never report missing values.
    """
    missing_conditions = {name: F.col(name).isNull() for name in reviews.columns}
    missing_conditions["date_text"] = posted_at(F.col("date_text")).isNull()
    missing_conditions |= dict.fromkeys(
        ("comment_text", "rating_tags", *DERIVED_COLUMNS), F.lit(False)
    )
    counts_df = reviews.agg(
        F.count("*").alias("_rows"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in missing_conditions.items()
        ),
    )
    per_column_df = counts_df.unpivot(
        "_rows", list(missing_conditions), "column_name", "missing_rows"
    )
    return top_n_rows(
        per_column_df, [F.desc("missing_rows"), "column_name"], limit, "missing_rank"
    ).select(
        "column_name",
        "missing_rank",
        "missing_rows",
        ratio_or_zero(F.col("missing_rows") * 100, F.col("_rows")).alias("missing_pct"),
    )


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Compute the count and percentage of each rating value, with separate columns for each target."""
    ratings_df = reviews.select(
        explode_targets(lambda target: [F.col(rating_column(target)).alias("rating")])
    ).dropna()
    count_exprs = (
        F.count_if(F.col("target_col") == target).alias(f"{target}_count")
        for target in TARGETS
    )
    counts_df = materialize(ratings_df.groupBy("rating").agg(*count_exprs))
    totals = {
        target: counts_df.agg(F.sum(f"{target}_count")).scalar() for target in TARGETS
    }
    return counts_df.select(
        "*",
        *(
            percent(F.col(f"{target}_count"), totals[target]).alias(
                f"{target}_share_pct"
            )
            for target in TARGETS
        ),
    )


def monthly_rating_trends(reviews: DataFrame) -> DataFrame:
    """Compute monthly volume, mean ratings and tag usage, plus rolling mean ratings over 12 calendar months."""
    ratings = {target: valid_rating(F.col(rating_column(target))) for target in TARGETS}
    month_start = F.trunc(F.col("posted_at").cast("date"), "month").alias("month_start")
    monthly_df = (
        with_derived_columns(reviews)
        .groupBy(month_start)
        .agg(
            F.count("posted_at").alias("review_rows"),
            F.avg((F.col("tag_count") > 0).cast("int")).alias("tagged_share"),
            *(
                F.sum(rating).alias(f"{target}_sum")
                for target, rating in ratings.items()
            ),
            *(
                F.count(rating).alias(f"{target}_count")
                for target, rating in ratings.items()
            ),
        )
        .filter(F.col("review_rows") > 0)
    )
    window_12m = Window.orderBy(
        F.year("month_start") * 12 + F.month("month_start")
    ).rangeBetween(-11, 0)
    return monthly_df.select(
        "month_start",
        "review_rows",
        *(
            F.try_divide(f"{target}_sum", f"{target}_count").alias(f"avg_{target}")
            for target in TARGETS
        ),
        "tagged_share",
        *(
            F.try_divide(
                F.sum(f"{target}_sum").over(window_12m),
                F.sum(f"{target}_count").over(window_12m),
            ).alias(f"{target}_12m")
            for target in TARGETS
        ),
    )


def length_by_rating(reviews: DataFrame) -> DataFrame:
    """Summarize comment length and tag usage per target and integer rating, using a histogram for the exact median."""
    ratings_df = with_derived_columns(reviews).select(
        "word_count",
        "tag_count",
        explode_targets(
            lambda target: [whole_rating(F.col(rating_column(target))).alias("rating")]
        ),
    )
    histogram_df = (
        ratings_df.filter(F.col("rating").isNotNull())
        .groupBy("target_col", "rating", "word_count")
        .agg(F.count("*").alias("rows"), F.sum("tag_count").alias("tags"))
    )
    return histogram_df.groupBy("target_col", "rating").agg(
        F.sum("rows").alias("review_rows"),
        (F.sum(F.col("word_count") * F.col("rows")) / F.sum("rows")).alias("avg_words"),
        F.percentile("word_count", 0.5, F.col("rows")).alias("median_words"),
        F.max("word_count").alias("max_words"),
        (F.sum("tags") / F.sum("rows")).alias("avg_tags"),
    )


def headline_figures(reviews: DataFrame) -> DataFrame:
    """Return six summary metrics, one per row, covering mean ratings, their correlation, median length and tag usage."""
    clarity = F.col("clarity_rating")
    difficulty = F.col("difficulty_rating")
    # Compute the correlation manually because corr() raises on a constant column in ANSI mode.
    corr_denominator = F.sqrt(
        F.regr_sxx(clarity, difficulty) * F.regr_syy(clarity, difficulty)
    )
    metrics_df = with_derived_columns(reviews).agg(
        F.bround(F.avg(clarity), 3).alias("clarity_mean"),
        F.bround(F.avg(difficulty), 3).alias("difficulty_mean"),
        F.bround(
            F.try_divide(F.regr_sxy(clarity, difficulty), corr_denominator), 3
        ).alias("clarity_difficulty_corr"),
        F.floor(F.median("word_count")).cast("double").alias("median_words_per_review"),
        F.bround(F.avg((F.col("tag_count") > 0).cast("int") * 100), 2).alias(
            "tagged_review_share_pct"
        ),
    )
    top_tag_df = most_used_tags(reviews, 1)
    return metrics_df.unpivot(
        [], metrics_df.columns, "metric", "value_number"
    ).unionByName(
        top_tag_df.agg(
            F.lit("most_common_tag").alias("metric"), F.min("tag").alias("value_text")
        ),
        allowMissingColumns=True,
    )


def approx_distinct_profile(reviews: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct reviews, professors and classes per year and overall, with about 0.8% error by default.

    Builds one theta sketch per year and column, then merges the sketches for the overall estimates.
    """
    source_cols = {
        "approx_reviews": "review_id",
        "approx_professors": "prof_id",
        "approx_classes": "class_name",
    }
    # Hash the values first because sketches ignore empty strings.
    hashes = {
        name: F.when(F.col(column).isNotNull(), F.xxhash64(column))
        for name, column in source_cols.items()
    }
    yearly_sketches_df = reviews.groupBy(
        year_label(posted_at(F.col("date_text"))).alias("period")
    ).agg(
        F.count("*").alias("review_rows"),
        *(
            F.theta_sketch_agg(value, sketch_bits).alias(name)
            for name, value in hashes.items()
        ),
    )
    estimates_df = yearly_sketches_df.rollup("period").agg(
        F.sum("review_rows").alias("review_rows"),
        *(
            F.theta_sketch_estimate(F.theta_union_agg(name, sketch_bits)).alias(name)
            for name in source_cols
        ),
    )
    return estimates_df.fillna({"period": "all"})


def approx_length_quantiles(reviews: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate comment length quantiles per year and overall, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        "word_count", [percentile / 100 for percentile in LENGTH_PERCENTS], accuracy
    )
    enriched_df = with_derived_columns(reviews).withColumn(
        "period", year_label(F.col("posted_at"))
    )
    per_period_df = enriched_df.rollup("period").agg(
        F.count("*").alias("review_rows"), quantiles.alias("words")
    )
    percentile_pairs = F.arrays_zip(
        F.lit(list(LENGTH_PERCENTS)).alias("percent"), "words"
    )
    return (
        per_period_df.fillna({"period": "all"})
        .select("period", "review_rows", F.inline(percentile_pairs))
        .select("period", "percent", "review_rows", "words")
    )
