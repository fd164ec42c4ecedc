"""Tests for URL filtering rules. All hosts are synthetic."""

import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from msgsift.llm import queries
from msgsift.llm.url_filter import RuleIndex, classify_urls, search_entries
from msgsift.sources.tables import create_local_df
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    row_counter,
    make_edge_case_documents,
)
from tests.support import assert_rows


def build_rule_index(spark, rules, **limits) -> RuleIndex:
    rows = (dict(zip(("host", "path", "verdict"), rule)) for rule in rules)
    return RuleIndex.build(
        create_local_df(spark, rows, "host string, path string, verdict string"),
        **limits,
    )


def get_url_verdicts(spark, urls, index, **options):
    pages_df = spark.createDataFrame(pa.table({"url": urls}))
    return classify_urls(pages_df, index, **options).select("url", "rule", "verdict")


def test_query_matches_reference_sql(spark, corpus):
    connection = duckdb.connect().register("pages", corpus.arrow("pages"))
    assert_rows(
        queries.url_verdicts(spark, corpus.path),
        connection.sql(queries.URL_VERDICTS_SQL).fetchall(),
    )


def test_resolves_hash_collisions_by_comparing_keys():
    entries = pa.record_batch({"digest": [-5, 7, 7, 7], "key": ["a", "b", "c", "d"]})
    row_indices = search_entries(
        entries,
        np.array([7, 7, 7, -5, -5, 9, -9]),
        pa.array(["d", "b", "a", "a", "b", "d", "a"]),
    )
    assert row_indices.tolist() == [3, 1, -1, 0, -1, -1, -1]


def test_selects_longest_matching_rule_across_multiple_arrays(spark):
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(300)
    }
    expected = []
    for host, path in {generate_host_and_path() for _ in range(500)}:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                f"http://{host}{path}",
                longest_match and "".join(longest_match),
                rules.get(longest_match, "block"),
            )
        )
    index = build_rule_index(
        spark, [(*rule, verdict) for rule, verdict in rules.items()], array_bytes=4_000
    )
    assert len(index.arrays) > 3
    assert_rows(
        get_url_verdicts(spark, [row[0] for row in expected], index, default="block"),
        expected,
    )


def test_host_only_rule_matches_subdomains_and_block_overrides_allow(spark):
    index = build_rule_index(
        spark, [("Bad.test", None, "block"), ("bad.test", "", "allow")]
    )
    expected = [
        ("http://m.bad.test", "bad.test", "block"),
        ("http://notbad.test/", None, "allow"),
    ]
    assert_rows(get_url_verdicts(spark, [row[0] for row in expected], index), expected)


@pytest.mark.parametrize(
    "rule",
    [
        (None, "/", "block"),
        ("a/b", "/", "block"),
        ("a", "b", "block"),
        ("a", "/", None),
    ],
)
def test_rejects_invalid_rules(spark, rule):
    with pytest.raises(ValueError, match="Invalid rule"):
        build_rule_index(spark, [rule])


def test_rejects_rules_exceeding_max_bytes(spark):
    with pytest.raises(ValueError, match="more than the 10 allowed"):
        build_rule_index(spark, [("a", "/", "block")], max_bytes=10)


def test_handles_edge_case_rows_with_empty_rule_index(spark):
    docs = make_edge_case_documents(spark)
    index = build_rule_index(spark, [])
    verdicts_df = classify_urls(docs, index, url_col="text")
    assert row_counter(verdicts_df, "host", "path", "rule", "verdict") == {
        ("", "", None, "allow"): len(EDGE_CASE_ROWS)
    }
    assert_extra_columns_unchanged(verdicts_df, "host")
    assert classify_urls(docs.limit(0), index, url_col="text").isEmpty()
