from collections import Counter
from itertools import batched

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from msgsift.llm import queries
from msgsift.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
    misra_gries,
)
from tests.llm.samples import (
    assert_extra_columns_unchanged,
    row_counter,
    make_documents,
    make_edge_case_documents,
)
from tests.support import assert_rows


def test_query_matches_reference_sql(spark, corpus):
    conn = duckdb.connect().register("documents", corpus.arrow("documents"))
    assert_rows(
        queries.exact_duplicates(spark, corpus.path),
        conn.sql(queries.EXACT_DUPLICATES_SQL).fetchall(),
    )


@given(
    st.lists(st.integers(0, 12), max_size=200), st.integers(1, 5), st.integers(1, 30)
)
def test_misra_gries_is_bounded_and_keeps_all_frequent_items(
    stream, counters, chunk_size
):
    summary = misra_gries(batched(stream, chunk_size), counters)
    assert len(summary) <= counters
    for item, count in Counter(stream).items():
        assert count - len(stream) / (counters + 1) <= summary[item] <= count


def test_only_verified_heavy_hitters_are_broadcast(spark):
    digest = (
        F.when(F.col("id") % 3 == 0, -1)
        .otherwise(F.col("id") % 500)
        .cast("string")
        .cast("binary")
    )
    digests = spark.range(3, 3_003, numPartitions=7).select(
        digest.alias("digest"), F.col("id").alias("rank")
    )
    assert find_heavy_hitters(digests, counters=4).collect() == [(b"-1", 3, 1_000)]


@pytest.mark.parametrize("counters", [1, 3, 1_000])
def test_heavy_hitter_split_does_not_change_retained_rows(spark, counters):
    rows = [
        (key, "hot" + " " * (key % 2) if key % 3 == 0 else f"text {key % 20}")
        for key in range(120)
    ]
    docs = make_documents(spark, rows).repartition(4)
    keep_ids = {3} | {
        min(key for key, text in rows if text == f"text {remainder}")
        for remainder in range(20)
    }
    results = find_exact_duplicates(docs, counters=counters).collect()
    assert (
        {row.doc_id for row in results if row.kept}
        == {row.keep_id for row in results}
        == keep_ids
    )
    assert {
        (row.keep_id, row.group_size) for row in results if row.doc_id % 3 == 0
    } == {(3, 40)}
    assert sorted(drop_exact_duplicates(docs, counters=counters).collect()) == [
        rows[key] for key in sorted(keep_ids)
    ]


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    assert row_counter(
        find_exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept"
    ) == {
        (1, 1, 3, True): 2,
        (None, 1, 3, False): 1,
        (2, 2, 2, True): 1,
        (3, 2, 2, False): 1,
        (4, 4, 1, True): 2,
        (None, None, 1, True): 1,
    }
    deduped = drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns and row_counter(deduped, "doc_id") == {
        (1,): 1,
        (2,): 1,
        (4,): 2,
        (None,): 1,
    }
    assert_extra_columns_unchanged(deduped)
    assert find_exact_duplicates(docs.limit(0)).isEmpty()
