"""Test driver memory usage and cleanup for broadcasts and collected results."""

from unittest.mock import Mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import RDD

from msgsift import memory
from msgsift.config import RunConfig
from msgsift.jobs import fitting
from msgsift.limits import SENT_HEAD_BYTES
from msgsift.models.classifier import Featurizer
from msgsift.models.loadings import Loadings
from msgsift.models.passes import Blocks
from msgsift.models.svd import Components
from msgsift.models.term_space import TermSpace
from msgsift.operators.vectorize import Vectorizer
from msgsift.plans import inputs
from tests.support import session_settings
from tests.test_training_room import make_concurrency_tracker


@pytest.fixture
def clean_ups(monkeypatch):
    monkeypatch.setattr(memory, "_next_clean_up", 0.0)
    monkeypatch.setattr(
        memory, "_trim_native_heap", trim_spy := Mock(wraps=memory._trim_native_heap)
    )
    return trim_spy


def test_only_large_loadings_trigger_memory_cleanup(spark, clean_ups):
    for n_terms, expected_calls in ((10, 0), (4_096, 1)):
        loadings = Loadings(spark, np.ones((n_terms, 256), np.float32))
        assert np.array_equal(
            Loadings.from_table(loadings.to_table(), loadings.head.shape).head,
            loadings.head,
        )
        assert clean_ups.call_count == expected_calls


def test_memory_cleanup_is_throttled(spark, clean_ups):
    for _ in range(3):
        memory.release_transfer_memory(spark, memory.LARGE_TRANSFER_BYTES)
    assert clean_ups.call_count == 1


def test_large_partial_sums_are_merged_before_collect_with_identical_values(
    spark, monkeypatch
):
    def make_partial_sum(seed: int) -> np.ndarray:
        return np.random.default_rng(seed).random(300_000)

    collected, original_collect = [], RDD.collect
    monkeypatch.setattr(
        RDD,
        "collect",
        lambda rdd: collected.append(original_collect(rdd)) or collected[-1],
    )
    total = Blocks(spark.sparkContext.parallelize(range(6), 6), 128 << 20).sum(
        300_000, make_partial_sum
    )
    assert list(map(len, collected)) == [1] and np.array_equal(
        total, sum(map(make_partial_sum, range(6)))
    )


def test_vocabulary_broadcast_omits_block_names_and_triggers_cleanup(spark, clean_ups):
    columns = (
        "IF(id < 9, 'char', 'word') AS block",
        "string(id) AS term",
        "id AS position",
        "2 AS df",
        "1D AS idf",
    )
    vectorizer = Vectorizer(spark.range(200_000).selectExpr(*columns))
    broadcast_metadata = [
        (len(table), table.column_names) for table in vectorizer._shared.value
    ]
    vectorizer.release()
    assert (
        broadcast_metadata == [(199_991, ["term", "entry"]), (9, ["term", "entry"])]
        and clean_ups.call_count == 1
    )


def test_runs_are_sequential_when_driver_heap_fits_only_one(spark, tables, monkeypatch):
    monkeypatch.setattr(fitting, "fit_inputs", Mock())
    configs = [RunConfig(model_params={"C": cost}) for cost in (1.0, 2.0, 3.0)]
    with session_settings(
        spark, {SENT_HEAD_BYTES.setting: memory.heap_bytes(spark) // 4}
    ):
        fitting.for_each_run(
            inputs.read_corpus_messages(spark, tables.path),
            ["msg_id"],
            configs,
            make_concurrency_tracker(concurrency_counts := []),
        )
    assert concurrency_counts == [1, 1, 1]


def test_loadings_are_saved_in_small_row_groups(spark, tmp_path):
    head = np.random.default_rng(0).random((10_000, 300), np.float32)
    columns = (
        "'word' AS block",
        "string(id) AS term",
        "id AS position",
        "2 AS df",
        "1D AS idf",
    )
    term_space = TermSpace(
        Vectorizer(spark.range(len(head)).selectExpr(*columns)), len(head)
    )
    Featurizer(term_space, Components(np.ones(300), Loadings(spark, head))).write(
        str(tmp_path)
    )
    (metadata,) = map(pq.read_metadata, tmp_path.glob("components/*.parquet"))
    assert (
        max(
            metadata.row_group(i).total_byte_size
            for i in range(metadata.num_row_groups)
        )
        < 5 << 20
    )
    assert np.array_equal(
        Featurizer.read(spark, str(tmp_path)).components.directions.head, head
    )
