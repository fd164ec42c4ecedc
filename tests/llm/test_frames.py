"""Tests for salted joins on skewed data, where one hot key accounts for a third of the rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from msgsift.llm.frames import salted_join, salt_hot_keys

N_ROWS, HOT_KEY = 6_000, 7


@pytest.fixture(scope="module")
def rows(spark):
    row_id = F.col("id")
    return spark.range(N_ROWS).withColumn(
        "key", F.when(row_id % 3 == 0, HOT_KEY).when(row_id % 100 != 1, row_id)
    )


@pytest.fixture(scope="module")
def table(spark):
    return spark.range(N_ROWS // 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )


def test_only_hot_key_is_salted_and_replicated(rows, table):
    n_partitions = 30
    salted_dfs = salt_hot_keys(rows, table, ["key"], "id", n_partitions)
    left_counts, right_counts = (
        Counter(map(tuple, df.select("key", "_salt").collect())) for df in salted_dfs
    )
    assert max(left_counts.values()) < 1.5 * N_ROWS / n_partitions
    assert {key for key, salt in right_counts if salt} == {HOT_KEY}
    assert max(right_counts.values()) == 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_regular_join(rows, table, how):
    joined = salted_join(rows, table, ["key"], "id", how)
    expected = rows.join(table, "key", how)
    assert joined.columns == expected.columns
    assert Counter(joined.collect()) == Counter(expected.collect())


def test_empty_input_returns_no_rows(rows, table):
    assert salted_join(rows.limit(0), table, ["key"], "id").collect() == []
