"""Allow or block URLs by host and path, using rule lists of any size.

Each URL is expanded into the host-suffix and path-prefix combinations that a rule could match. This turns matching into
an equi-join on the first four bytes of their SHA-256 digests; the full digest then confirms each match.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.columns import fingerprint, lower_ascii, alias_columns, text_or_empty
from lectern.llm.joining import join_lookup
from lectern.operators.joins import collect_at_most, lookup_join

RULE_SCHEMA = "verdict string, host string, path string"
ALLOW, BLOCK = "allow", "block"
# Limits the number of distinct (host depth, path length) pairs, not the number of rules.
MAX_RULE_SHAPES = 100_000


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Build a DataFrame from a few ``(verdict, host, path)`` rules. Prefer reading large rule lists from files."""
    rules_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit([list(rule) for rule in rules])).alias("rule")
    )
    return rules_df.selectExpr(
        "rule[0] AS verdict", "rule[1] AS host", "rule[2] AS path"
    )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty without ``://``."""
    return lower_ascii(F.regexp_extract(url, "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def _url_digest(host: Column, path: Column) -> Column:
    # Neither the host nor the path can contain a question mark, so it is an unambiguous delimiter.
    return F.sha2(F.concat(host, F.lit("?"), path), 256)


def _hash_prefix(prefix_bytes: int) -> Column:
    return F.conv(F.substring("digest", 1, 2 * prefix_bytes), 16, 10).cast("long")


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _expand_url_candidates(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each URL into one candidate ``digest`` per applicable (host depth, path length) pair in the rules."""
    shapes = rules.select(_labels(F.col("host")), F.length("path")).distinct()
    shape_rows = collect_at_most(
        shapes, MAX_RULE_SHAPES, "pairs of host depth and path length among the rules"
    )
    shape_array = F.from_json(
        F.lit(str([list(shape) for shape in shape_rows])), "array<array<int>>"
    )
    host_depth = F.col("shape")[0]
    path_length = F.col("shape")[1]
    host_suffix = F.call_function(
        "substring_index", F.col("host"), F.lit("."), -host_depth
    )
    return (
        urls.withColumn("depth", _labels(F.col("host")))
        .withColumn("shape", F.explode(shape_array))
        .filter((host_depth <= F.col("depth")) & (path_length <= F.length("path")))
        .withColumn("digest", _url_digest(host_suffix, F.left("path", path_length)))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add the URL's ``host`` and ``path``, the best matching ``rule`` and the ``verdict`` to each page.

    A rule (see ``RULE_SCHEMA``) matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest match (host plus path) takes precedence; ties go to ``block`` and then to the longer host. If no rule
    matches, ``rule`` is null and the verdict is ``default``. A null URL has an empty host and path.

    A rule without a path covers its whole host, and one without a host or verdict is ignored. An unknown verdict raises
    an error. ``prefix_bytes`` (1 to 7) only affects how many false positives the full digest check must reject.
    """
    verdict = F.when(F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict")).otherwise(
        F.raise_error(F.concat(F.lit("Unknown verdict in a URL rule: "), "verdict"))
    )
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isNotNull()
    ).select(
        verdict.alias("verdict"),
        lower_ascii(F.col("host")).alias("host"),
        text_or_empty("path").alias("path"),
    )
    rule_name = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule_name),
        F.col("verdict") == BLOCK,
        F.length("host"),
        rule_name.alias("rule"),
        "verdict",
    )
    rule_index = (
        valid_rules.groupBy(_url_digest(F.col("host"), F.col("path")).alias("digest"))
        .agg(F.max(precedence).alias("match"))
        .groupBy(_hash_prefix(prefix_bytes).alias("prefix"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("digest", "match"))).alias(
                "by_digest"
            )
        )
    )

    url = text_or_empty("url")
    join_keys = {"page_id": F.col("page_id"), **fingerprint(url)}
    url_parts = {"host": url_host(url), "path": url_path(url)}
    candidates = _expand_url_candidates(
        pages.select(*alias_columns(join_keys | url_parts)), valid_rules
    )
    probes = candidates.select(
        *join_keys, "digest", _hash_prefix(prefix_bytes).alias("prefix")
    )
    best_matches = (
        lookup_join(probes, rule_index, ["prefix"], "inner")
        .select(
            *join_keys, F.try_element_at("by_digest", F.col("digest")).alias("match")
        )
        .dropna(subset="match")
        .groupBy(*join_keys)
        .agg(F.max("match").alias("match"))
        .select(*join_keys, "match.rule", "match.verdict")
    )
    return join_lookup(pages, join_keys, best_matches).withColumns(
        url_parts | {"verdict": F.coalesce("verdict", F.lit(default))}
    )
