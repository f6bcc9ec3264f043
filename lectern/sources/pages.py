"""Parsers for the paginated JSON responses captured by the professor and review crawls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.functions.sharing import projection_barrier
from lectern.functions.text import sanitize

# Map each table's column names to the site's field names, in CSV export order.
REVIEW_FIELDS = {
    "clarity_rating": "clarityRating",
    "class_name": "class",
    "comment_text": "comment",
    "date_text": "date",
    "difficulty_rating": "difficultyRating",
    "review_id": "legacyId",
    "rating_tags": "ratingTags",
    "prof_id": "profId",
}
PROFESSOR_FIELDS = {
    "prof_id": "legacyId",
    "first_name": "firstName",
    "last_name": "lastName",
    "school_name": "school",
    "department": "department",
    "avg_rating": "avgRating",
    "num_ratings": "numRatings",
    "would_take_again_pct": "wouldTakeAgainPercent",
    "avg_difficulty": "avgDifficulty",
}

_REVIEW_NODE_SCHEMA = (
    "legacyId bigint, clarityRating double, difficultyRating double, "
    "class string, comment string, date string, ratingTags string"
)
_PROFESSOR_NODE_SCHEMA = (
    "legacyId bigint, firstName string, lastName string, school variant, department string, "
    "avgRating double, numRatings bigint, wouldTakeAgainPercent double, avgDifficulty double"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Group 1 captures text to preserve: an escaped backslash or a surrogate pair. Any other match is a lone surrogate.
_SURROGATE_ESCAPES = r"(\\\\|\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2})|\\u[dD][89a-fA-F]\p{XDigit}{2}"


def _parse_pages(
    pages: DataFrame, parent_field: str, connection_field: str, node_schema: str
) -> DataFrame:
    connection_schema = (
        f"struct<edges array<struct<node struct<{node_schema}>>>, "
        "pageInfo struct<hasNextPage boolean, endCursor string>, resultCount bigint>"
    )
    schema = (
        f"data struct<{parent_field} struct<{connection_field} {connection_schema}>>"
    )
    body, status = F.col("body"), F.col("http_status")
    # from_json ignores trailing content and partially parses malformed input, so validate the syntax separately.
    # A body wrapped in an array could close that array early; an appended sentinel then goes uncounted, exposing this.
    wrapped_length, length_with_sentinel = (
        F.json_array_length(F.concat(F.lit("["), body, F.lit(suffix)))
        for suffix in ("]", ",0]")
    )
    is_valid_json = (wrapped_length == 1) & (length_with_sentinel == 2)
    # Strip lone surrogates: they have no UTF-8 encoding, and the parser would turn them into question marks.
    sanitized_body = F.when(
        body.contains("\\u"), F.regexp_replace(body, _SURROGATE_ESCAPES, "$1")
    ).otherwise(body)
    content = F.when(
        (status == 200) & is_valid_json,
        F.from_json(sanitized_body, schema, _STRICT_JSON_OPTIONS)["data"][parent_field][
            connection_field
        ],
    )
    failure = (
        F.when(status.isNull(), "connection_failure")
        .when(status == 429, "throttled")
        .when(status != 200, "http_error")
        .when(F.col("content.edges").isNull(), "bad_body")
    )
    return pages.select("*", projection_barrier(content).alias("content")).select(
        *pages.drop("body").columns,
        failure.alias("failure"),
        F.when(failure.isNotNull(), body).alias("body"),
        F.col("content.edges.node").alias("nodes"),
        F.col("content.pageInfo.hasNextPage").eqNullSafe(True).alias("has_next_page"),
        F.col("content.pageInfo.endCursor").alias("end_cursor"),
        F.col("content.resultCount").alias("result_count"),
    )


def parse_review_pages(pages: DataFrame) -> DataFrame:
    """Add ``nodes``, the pagination fields and ``failure``, which is null for a valid page.

    A page is valid if it has status 200 and its body is well-formed JSON containing the edges array. Only invalid
    pages retain their ``body``.
    """
    return _parse_pages(pages, "node", "ratings", _REVIEW_NODE_SCHEMA)


def parse_professor_pages(pages: DataFrame) -> DataFrame:
    """Like :func:`parse_review_pages`, for the search pages that list a school's professors."""
    return _parse_pages(pages, "newSearch", "teachers", _PROFESSOR_NODE_SCHEMA)


def filter_valid_pages(parsed: DataFrame) -> DataFrame:
    """Return the pages that were fetched and parsed successfully."""
    return parsed.filter(F.col("failure").isNull())


def _extract_records(
    parsed: DataFrame, fields: dict[str, str], **overrides: Column
) -> DataFrame:
    columns = [
        overrides.get(name, F.col("node")[field]).alias(name)
        for name, field in fields.items()
    ]
    edges = parsed.select("*", F.posexplode("nodes").alias("place", "node")).filter(
        F.col("node.legacyId").isNotNull()
    )
    return edges.select(
        "fetched_at", "fetch_id", (F.col("place") + 1).alias("edge_no"), *columns
    )


def extract_review_records(parsed: DataFrame) -> DataFrame:
    """Return one review per edge with an id, plus the lineage columns ``fetched_at``, ``fetch_id`` and ``edge_no``."""
    return _extract_records(
        parsed,
        REVIEW_FIELDS,
        prof_id=F.col("prof_id"),
        comment_text=sanitize(F.col("node.comment")),
    )


def extract_professor_records(parsed: DataFrame) -> DataFrame:
    """Return one professor record per edge with an id. The source school field may be an object, string or missing."""
    school = F.col("node.school")
    school_name = F.when(
        F.schema_of_variant(school) == "STRING", school.cast("string")
    ).otherwise(F.try_variant_get(school, "$.name", "string"))
    return _extract_records(
        parsed,
        PROFESSOR_FIELDS | {"school_id": "school_id"},
        school_name=F.coalesce(school_name, F.lit("")),
        school_id=F.col("school_id"),
    )


def extract_quarantine_records(parsed: DataFrame) -> DataFrame:
    """Return invalid pages (with their bodies) and edges without an id, each with a ``reason``."""
    request_columns = [
        "fetch_id",
        "walk_id",
        "request_cursor",
        "fetched_at",
        "http_status",
    ]
    is_failed = F.col("failure").isNotNull()
    missing_id_positions = F.array_compact(
        F.transform(
            "nodes", lambda node, index: F.when(node["legacyId"].isNull(), index + 1)
        )
    )
    return parsed.select(
        *request_columns,
        F.explode(
            F.when(is_failed, F.array(F.lit(None).cast("int"))).otherwise(
                missing_id_positions
            )
        ).alias("edge_no"),
        F.coalesce("failure", F.lit("edge_without_id")).alias("reason"),
        "body",
    )
