from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from msgsift.operators import split
from msgsift.sources import files


def messages(spark, n_rows):
    return spark.range(n_rows).select(
        "id", F.when(F.col("id") < n_rows / 7, "spam").otherwise("ham").alias("target")
    )


def held_out(df, **options):
    return {
        row.id for row in split.stratified_split(df, ["id"], **options).test.collect()
    }


@given(st.integers(1, 10**13), st.integers(1, 10**13))
def test_quotas_are_exact(n_ham, n_spam):
    quotas = split.allocate_test_quotas({"spam": n_spam, "ham": n_ham}, 0.2)
    n_test = -(-(n_ham + n_spam) // 5)
    assert quotas["ham"] + quotas["spam"] == n_test
    assert (
        2 * abs(quotas["spam"] * (n_ham + n_spam) - n_test * n_spam) <= n_ham + n_spam
    )


def test_quota_tiebreak_favors_ham():
    assert split.allocate_test_quotas({"spam": 3, "ham": 3}, 0.34) == {
        "ham": 2,
        "spam": 1,
    }


def test_split_is_deterministic_per_seed_and_samples_uniformly(spark):
    df = messages(spark, 20_000)
    test_ids = held_out(df)
    assert test_ids == held_out(df.repartition(3).sortWithinPartitions(F.desc("id")))
    assert len(test_ids & held_out(df, seed=43)) == pytest.approx(800, rel=0.15)
    assert list(Counter(key // 2_000 for key in test_ids).values()) == pytest.approx(
        [400] * 10, rel=0.2
    )


def test_split_is_independent_of_sort_threshold(spark, monkeypatch):
    df = messages(spark, 60_000)
    baseline_ids = held_out(df, test_size=0.37)
    monkeypatch.setattr(split, "_ROWS_TO_SORT", 1)
    assert held_out(df, test_size=0.37) == baseline_ids
    assert len(baseline_ids) == 22_200


@pytest.mark.parametrize("n_rows, n_test", [(0, 0), (1, 1), (2, 1), (15, 3)])
def test_split_handles_small_tables(spark, n_rows, n_test):
    assert len(held_out(messages(spark, n_rows))) == n_test


def test_invalid_test_size_is_rejected(spark):
    with pytest.raises(ValueError, match="test_size"):
        held_out(messages(spark, 10), test_size=1)
