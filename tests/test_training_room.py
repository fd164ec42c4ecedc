"""Test memory usage, disk usage and resource cleanup during training."""

import threading
import time
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest

from msgsift.config import TREES, VECTORIZER_MODES, RunConfig
from msgsift.jobs import evaluation, fitting, light_model
from msgsift.limits import HEAD_BYTES
from msgsift.models import classifier, loadings, logistic
from msgsift.models.svd import Components
from msgsift.plans import inputs
from msgsift.runtime import materialize
from tests.support import (
    list_checkpoint_dirs,
    collect_matrix,
    session_settings,
    to_sparse_table,
)
from tests.test_linear_algebra import make_sparse_matrix


@pytest.fixture
def messages(spark, tables):
    return inputs.read_corpus_messages(spark, tables.path)


@pytest.fixture
def full_cluster(spark, monkeypatch):
    n_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(fitting, "sized_for_passes", lambda df: df.repartition(n_cores))


@pytest.fixture
def live_broadcasts(spark, monkeypatch):
    """Yield a function that counts the broadcasts created during the test and not yet destroyed."""
    broadcasts = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcasts.append(original_broadcast(value)) or broadcasts[-1],
    )
    yield lambda: sum(Path(broadcast._path).exists() for broadcast in broadcasts)
    assert broadcasts


@pytest.fixture
def feature_folders(spark, monkeypatch):
    """Track the checkpoint directories that features are written to during the test."""
    created_dirs = set()
    store_features = classifier.Featurizer.store_features

    def store_and_track_dirs(*args):
        existing_dirs = list_checkpoint_dirs(spark)
        features_df = store_features(*args)
        created_dirs.update(list_checkpoint_dirs(spark) - existing_dirs)
        return features_df

    monkeypatch.setattr(classifier.Featurizer, "store_features", store_and_track_dirs)
    return created_dirs


def make_concurrency_tracker(concurrency_counts: list[int]):
    """Return a stub that records the number of threads executing it on each call."""
    active_threads = set()

    def record_concurrency(*_, **__):
        active_threads.add(threading.get_ident())
        concurrency_counts.append(len(active_threads))
        time.sleep(0.5)
        active_threads.remove(threading.get_ident())
        return Mock()

    return record_concurrency


def test_svd_fits_run_sequentially_when_cluster_is_saturated(
    messages, full_cluster, monkeypatch
):
    monkeypatch.setattr(
        fitting, "fit_inputs", make_concurrency_tracker(concurrency_counts := [])
    )
    fitting.for_each_run(
        messages,
        ["msg_id"],
        [RunConfig(vectorizer_mode=mode) for mode in VECTORIZER_MODES],
        Mock(),
    )
    assert concurrency_counts == [1, 1, 1]


def test_trained_light_model_releases_broadcasts_and_still_scores(
    spark, tables, messages, tmp_path, live_broadcasts
):
    run = light_model.train(
        spark, f"{tables.path}/corpus_files.parquet", str(tmp_path), n_components=3
    )
    assert live_broadcasts() == 0
    assert run.model.score(messages, ["msg_id"]).filter(
        "score BETWEEN 0 AND 1"
    ).count() == len(tables["corpus_rows"])


def test_light_model_evaluation_releases_broadcasts(
    spark, tables, tmp_path, live_broadcasts
):
    paths = f"{tables.path}/corpus_files.parquet", str(tmp_path)
    light_model.train(spark, *paths, n_components=3)
    with session_settings(spark, {HEAD_BYTES.setting: 1_200}):
        report = light_model.evaluate(spark, *paths)
    assert live_broadcasts() == 0 and report.classification_report.collect()


def test_classifiers_run_sequentially_when_cluster_is_saturated(
    messages, full_cluster, monkeypatch
):
    monkeypatch.setattr(fitting, "fit_inputs", Mock())
    configs = [RunConfig(model_params={"C": cost}) for cost in (1.0, 2.0)]
    fitting.for_each_run(
        messages,
        ["msg_id"],
        configs,
        make_concurrency_tracker(concurrency_counts := []),
    )
    assert concurrency_counts == [1, 1]


def test_features_are_materialized_in_chunks_with_identical_values(
    spark, little_room, monkeypatch
):
    matrix_df = materialize(
        spark.createDataFrame(
            to_sparse_table(make_sparse_matrix((200, 300), 0.2))
        ).repartition(5)
    )
    head_only_loadings = loadings.Loadings(
        spark, np.random.default_rng(0).standard_normal((300, 20), np.float32)
    )
    split_loadings = loadings.Loadings.from_table(
        materialize(head_only_loadings.to_table()), (300, 20)
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr(
        classifier, "materialize", materialize_spy := Mock(wraps=materialize)
    )
    features_df = classifier.Featurizer(
        Mock(), Components(np.ones(20), split_loadings)
    ).store_features(matrix_df, ["id"])
    assert materialize_spy.call_count == 3
    assert np.array_equal(
        collect_matrix(features_df, "id", "features"),
        collect_matrix(head_only_loadings.project(matrix_df, ["id"]), "id", "latent"),
    )


@pytest.mark.parametrize(
    "mode, weighting", [("tfidf_word_char", "tfidf"), ("count_word_char", "count")]
)
def test_cached_vectors_use_eight_bytes_per_entry(
    messages, monkeypatch, mode, weighting
):
    monkeypatch.setattr(fitting, "fit_inputs", fit_inputs_mock := Mock())
    fitting.model_inputs(messages, ["msg_id"], RunConfig(vectorizer_mode=mode))
    array_dtypes = {
        name: dtype
        for name, dtype in fit_inputs_mock.call_args.args[0].rows.dtypes
        if dtype.startswith("array")
    }
    assert array_dtypes == {"indices": "array<int>", weighting: "array<float>"}


def test_logistic_fit_splits_all_rows_into_bounded_blocks(spark, monkeypatch):
    train_df = spark.range(9_000, numPartitions=1).selectExpr(
        "array(id / 9) AS features", "'ham' AS target"
    )
    monkeypatch.setattr(
        logistic, "_fit_by_newton", lambda blocks, *_: blocks.rdd.collect()
    )
    blocks = logistic.fit_logistic(
        train_df, 1, {"ham": 9_000, "spam": 1}, logistic.LogisticParams()
    )
    assert [len(design_matrix) for design_matrix, *_ in blocks] == [4_096, 4_096, 808]


def test_baseline_cleans_up_features_and_broadcasts(
    spark, messages, tmp_path, feature_folders, live_broadcasts
):
    evaluation.snapshot_baseline(
        messages, ["msg_id"], RunConfig(output_dir=str(tmp_path), svd_components=3)
    )
    assert (
        feature_folders
        and not feature_folders & list_checkpoint_dirs(spark)
        and live_broadcasts() == 0
    )


def test_benchmark_cleans_up_features_for_each_mode(
    spark, messages, tmp_path, feature_folders
):
    evaluation.benchmark_vectorizers(
        messages, ["msg_id"], RunConfig(output_dir=str(tmp_path), svd_components=3)
    )
    assert feature_folders and not feature_folders & list_checkpoint_dirs(spark)


def test_sum_per_term_cleans_up_shuffle_files(spark, little_room):
    matrix_df = materialize(
        spark.createDataFrame(
            to_sparse_table(make_sparse_matrix((60, 40), 0.2))
        ).repartition(3)
    )
    jvm_sc = spark._jsc.sc()
    unit_loadings = loadings.Loadings(spark, np.ones((40, 1), np.float32))
    tracker = jvm_sc.env().mapOutputTracker()
    shuffle_id = jvm_sc.newShuffleId() + 1
    unit_loadings.sum_per_term(
        loadings.TermMatrix(matrix_df, 40),
        1,
        lambda _, product, transposed: (transposed.dot(product), 0),
    )
    assert jvm_sc.newShuffleId() == shuffle_id + 1 and not tracker.containsShuffle(
        shuffle_id
    )


def test_tree_scores_do_not_depend_on_live_broadcasts(messages, live_broadcasts):
    config = RunConfig(
        model_name=TREES,
        svd_components=3,
        model_params={"n_estimators": 2, "max_depth": 1},
    )
    run = fitting.fit_run(messages, ["msg_id"], config)
    assert (
        live_broadcasts() == 0
        and len(run.scores.collect()) == run.sizes["n_train"] + run.sizes["n_test"]
    )
