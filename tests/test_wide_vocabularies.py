"""Tests for SVD of matrices whose term loadings exceed the driver or task memory limits."""

from unittest.mock import Mock

import numpy as np
import pytest

from msgsift.limits import SENT_HEAD_BYTES
from msgsift.models import loadings, svd
from msgsift.runtime import materialize
from tests.support import collect_matrix, session_settings, to_sparse_table
from tests.test_linear_algebra import (
    make_block_diagonal,
    check_latent_vectors,
    check_singular_values,
    make_sparse_matrix,
)


def test_head_size_is_bounded_for_large_vocabulary(spark):
    assert loadings.head_size(spark, 10**9, 450) * 450 * 4 <= 32 << 20


def topics_in_frequent_terms():
    topics = np.kron(np.diag(np.linspace(6, 9, 8)), np.ones((50, 20)))
    return np.hstack([topics, make_sparse_matrix((400, 3_000), 0.02)])


def topics_in_rare_terms():
    topics = np.kron(np.diag(np.linspace(3, 6, 8)), np.ones((10, 200)))
    return make_block_diagonal(
        make_sparse_matrix((300, 900), 0.03),
        topics + make_sparse_matrix(topics.shape, 0.02),
    )


@pytest.mark.parametrize(
    "make, sketch_suffices",
    [
        (topics_in_frequent_terms, True),
        (topics_in_rare_terms, False),
        (lambda: make_sparse_matrix((400, 6_000), 0.01), False),
    ],
)
def test_sketch_is_validated_against_full_matrix(
    spark, monkeypatch, make, sketch_suffices
):
    matrix = make()
    matrix_df = materialize(
        spark.createDataFrame(to_sparse_table(matrix)).repartition(2)
    )
    monkeypatch.setattr(svd, "_iterate", iterate_spy := Mock(wraps=svd._iterate))
    with session_settings(spark, {SENT_HEAD_BYTES.setting: 600 * 38 * 4}):
        singular_values, components = svd.fit_components(
            matrix_df, ["id"], matrix.shape[1], 8, seed=1
        )
    assert iterate_spy.call_count == (1 if sketch_suffices else 2)
    check_singular_values(singular_values, matrix)
    check_latent_vectors(
        collect_matrix(components.project(matrix_df, ["id"]), "id", "latent"), matrix, 8
    )
    assert components.tail.count() == matrix[:, 600:].any(axis=0).sum()
    assert components.gram() == pytest.approx(np.eye(8), abs=1e-5)


def test_block_size_is_bounded_by_row_and_tail_size(spark, monkeypatch):
    monkeypatch.setattr(loadings, "_BYTES_PER_BLOCK", 40_000)
    for dense, n_head, min_blocks in (
        (np.ones((200, 101)), 100, 7),
        (np.kron(np.eye(100), np.ones(20)), 0, 4),
    ):
        matrix_df = materialize(
            spark.createDataFrame(to_sparse_table(dense)).coalesce(1)
        )
        assert (
            min_blocks
            <= loadings.TermMatrix.in_blocks(matrix_df, ["id"], n_head, 20).n_blocks
            <= min_blocks + 1
        )


@pytest.mark.parametrize("room, n_rows", [(1 << 20, 4), (24, 7)])
def test_tail_accumulator_aggregates_until_buffer_is_full(monkeypatch, room, n_rows):
    monkeypatch.setattr(loadings, "_BYTES_PER_BLOCK", room)
    accumulator = loadings._TailAccumulator(2)
    totals = np.zeros((10, 2))
    chunks = [np.array(positions) for positions in ([5, 7], [3, 5], [5, 9], [3, 7])]
    batches = [
        batch
        for chunk in chunks
        for batch in accumulator.add(chunk, np.ones((len(chunk), 2)))
    ] + [*accumulator.batches()]
    for batch in batches:
        totals[batch["position"].to_numpy()] += loadings.unpack_vectors(
            batch["vector"], 2
        )
    assert (
        sum(map(len, batches)) == n_rows
        and (totals.T == np.bincount(np.concatenate(chunks))).all()
    )


def test_map_rows_processes_large_head_in_chunks(spark):
    head = np.arange(2_000_000, dtype=np.float32).reshape(-1, 50)
    mock_double = Mock(side_effect=lambda rows: 2 * rows)
    assert np.array_equal(
        loadings.Loadings(spark, head).map_rows(mock_double).head, 2 * head
    )
    assert (
        max(call.args[0].nbytes for call in mock_double.call_args_list)
        < head.nbytes / 3
    )


def test_transposed_dot_column_matches_dense_product():
    matrix = np.ceil(make_sparse_matrix((30, 20), 0.1))
    column = np.arange(30.0)[:, None]
    for dense in (matrix, 0 * matrix):
        terms, transposed = loadings.SparseRows.of(
            to_sparse_table(dense).to_batches()[0]
        ).transposed()
        assert np.array_equal(transposed.dot_column(column), (dense.T @ column)[terms])


def test_partition_sums_exceeding_head_limit_are_merged_before_collect(
    spark, monkeypatch
):
    matrix = make_sparse_matrix((300, 600), 0.1)
    matrix_df = materialize(
        spark.createDataFrame(to_sparse_table(matrix)).repartition(3)
    )
    monkeypatch.setattr(
        loadings, "_collect_head", collect_spy := Mock(wraps=loadings._collect_head)
    )
    with session_settings(spark, {SENT_HEAD_BYTES.setting: 600 * 4}):
        ones = loadings.Loadings(spark, np.ones((600, 1), np.float32))
        sums, _ = ones.sum_per_term(
            loadings.TermMatrix(matrix_df, 600),
            1,
            lambda _, product, transposed: (transposed.dot(product), np.zeros((1, 1))),
        )
    assert collect_spy.call_args.args[0].count() == 600 + 1
    assert sums.head[:, 0] == pytest.approx(matrix.T @ matrix.sum(axis=1), rel=1e-5)
