"""Tests for URL rule matching against a brute-force reference. All URLs are synthetic."""

import random

import pytest

from lectern.llm import queries, sql
from lectern.llm.url_filter import RULE_SCHEMA, apply_url_rules
from lectern.sources.tables import read_with_inferred_schema
from tests.llm.support import column, run_duckdb_sql, table
from tests.support import assert_same_rows


def make_pages_df(spark, urls):
    return table(spark, "page_id bigint, url string", enumerate(urls))


def test_url_verdicts_match_reference_sql(spark, data):
    expected = run_duckdb_sql(
        sql.URL_VERDICTS, pages=read_with_inferred_schema(spark, data, "pages")
    )
    assert_same_rows(queries.url_verdicts(spark, data), expected)


def test_url_edge_cases(spark):
    long_host = "a." * 50_000 + "com"
    long_path = "/de/" + "x" * 100_000
    cases = {
        None: ("", "", None, "block"),
        "example.org/es/": ("", "", None, "block"),
        "http://example.org": ("example.org", "", None, "block"),
        "http://example.org?/es/": ("example.org", "", None, "block"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "block"),
        "://org/": ("org", "/", "org/", "allow"),
        "http://.org/\n": (".org", "/\n", "org/", "allow"),
        "HTTP://É.Example.ORG/en/17#x": (
            "É.example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://a.com/fr/http://b.com/de/": (
            "a.com",
            "/fr/http://b.com/de/",
            "com/fr/",
            "allow",
        ),
        f"http://{long_host}{long_path}": (long_host, long_path, "com/de/", "block"),
    }
    verdicts_df = apply_url_rules(
        make_pages_df(spark, cases),
        table(spark, RULE_SCHEMA, queries.URL_RULES),
        default="block",
    )
    assert column(verdicts_df, "host", "path", "rule", "verdict") == list(
        cases.values()
    )


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_full_digest_resolves_hash_prefix_collisions(spark, prefix_bytes):
    rng = random.Random(2)

    def generate_host_and_path():
        labels, letters = (
            rng.choices("abc", k=rng.randint(min_length, 4)) for min_length in (1, 0)
        )
        return ".".join(labels), "/" + "".join(letters)

    def find_longest_match(host, path):
        matches = [
            (len(suffix + prefix), verdict, len(suffix), suffix + prefix)
            for verdict, suffix, prefix in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        _, verdict, _, rule = max(matches, default=(0, "allow", 0, None))
        return rule, verdict

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(600)
    ]
    url_parts = [generate_host_and_path() for _ in range(600)]
    pages_df = make_pages_df(
        spark, (f"http://{host}{path}" for host, path in url_parts)
    )
    verdicts_df = apply_url_rules(
        pages_df, table(spark, RULE_SCHEMA, rules), prefix_bytes=prefix_bytes
    )
    assert column(verdicts_df, "rule", "verdict") == [
        find_longest_match(*parts) for parts in url_parts
    ]


def test_incomplete_rules_and_unknown_verdicts(spark):
    pages_df = make_pages_df(spark, ["http://a.net", None])
    incomplete_rules = [
        ("block", "NET", None),
        (None, "a.net", ""),
        ("block", None, ""),
        ("block", "", ""),
    ]
    rules_df = table(spark, RULE_SCHEMA, incomplete_rules)
    assert column(apply_url_rules(pages_df, rules_df), "rule", "verdict") == [
        ("net", "block"),
        (None, "allow"),
    ]
    assert column(apply_url_rules(pages_df, rules_df.limit(0)), "verdict") == [
        "allow",
        "allow",
    ]
    with pytest.raises(Exception, match="Unknown verdict in a URL rule: deny"):
        apply_url_rules(
            pages_df, table(spark, RULE_SCHEMA, [("deny", "net", "")])
        ).collect()
