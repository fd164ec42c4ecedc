"""Test joins with many unmatched rows."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from msgsift.limits import BROADCAST_BYTES
from msgsift.operators import joins
from tests.support import session_settings


@pytest.mark.parametrize("room, most_shuffled", [(10_000, 3_000), (700, 20_000)])
def test_bloom_filter_join_prunes_unmatched_rows_and_keeps_all_matches(
    spark, monkeypatch, room, most_shuffled
):
    lookup_df = spark.range(2_000).withColumn(
        "uses", F.when(F.col("id") < 10, 100).otherwise(1)
    )
    monkeypatch.setattr(
        joins, "join_rare", join_rare_spy := Mock(wraps=joins.join_rare)
    )
    with session_settings(spark, {BROADCAST_BYTES.setting: room}):
        joined_df = joins.join_with_bloom_filter(
            spark.range(20_000), lookup_df, ["id"], "uses"
        )
    assert sorted(joined_df.collect()) == lookup_df.collect()
    assert join_rare_spy.call_args.args[0].count() <= most_shuffled
