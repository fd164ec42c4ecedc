"""Test that shuffle files are cleaned up after a DataFrame is materialized."""

import time

from msgsift.runtime import materialize


def test_materialize_cleans_up_shuffle_files(spark):
    tracker = spark._jsc.sc().env().mapOutputTracker()
    df = spark.range(100).repartition(3)
    shuffle_id = spark._jsc.sc().newShuffleId() + 1
    materialized_df = materialize(df)
    deadline = time.monotonic() + 20
    assert spark._jsc.sc().newShuffleId() == shuffle_id + 1
    while tracker.containsShuffle(shuffle_id) and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not tracker.containsShuffle(shuffle_id)
    assert (
        sorted(materialized_df.collect())
        == sorted(df.collect())
        == [(key,) for key in range(100)]
    )
