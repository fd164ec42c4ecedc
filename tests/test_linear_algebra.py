"""Test sparse matrix products and truncated SVD against dense NumPy results."""

import re
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra import numpy as hnp
from msgsift.models import loadings, svd
from msgsift.models.classifier import Featurizer
from msgsift.models.loadings import Loadings, TermMatrix
from msgsift.models.matrices import SparseRows, pack_vectors, unpack_vectors
from msgsift.models.svd import fit_components
from msgsift.runtime import materialize
from msgsift.sources import files
from tests import brute_force
from tests.support import collect_matrix, to_sparse_table

matrices = hnp.arrays(
    np.float32,
    hnp.array_shapes(min_dims=2, max_dims=2, max_side=9),
    elements=st.sampled_from([0, 0, 1, 3]),
)


@settings(deadline=None)
@given(matrices, st.integers(0, 9))
def test_sparse_products_match_dense(matrix, n_columns):
    rows = SparseRows.of(
        to_sparse_table(np.vstack([matrix, matrix])).to_batches()[0][len(matrix) :]
    )
    assert np.array_equal(
        rows.first_columns(n_columns).dot(matrix.T),
        matrix[:, :n_columns] @ matrix.T[:n_columns],
    )
    columns, transposed = rows.transposed()
    assert np.array_equal(columns, np.flatnonzero(matrix.any(axis=0)))
    assert np.array_equal(transposed.dot(matrix), (matrix.T @ matrix)[columns])


@given(matrices)
def test_vector_packing_round_trips_with_slices_and_nulls(matrix):
    column = pa.concat_arrays(
        [pack_vectors(matrix), pa.nulls(2, pa.binary()), pack_vectors(matrix)]
    )[1:]
    assert np.array_equal(
        unpack_vectors(column, matrix.shape[1]), np.vstack([matrix[1:], matrix])
    )


def check_latent_vectors(latent, matrix, count):
    exact = brute_force.singular_values(matrix, count)
    is_significant = exact > 1.1e-4 * exact[0]
    assert latent.shape == (len(matrix), count)
    assert (latent**2).sum() >= 0.99 * (exact**2).sum()
    assert np.linalg.norm(latent, axis=0)[is_significant] == pytest.approx(
        exact[is_significant], rel=0.05
    )
    assert (np.linalg.norm(latent, axis=1) <= np.linalg.norm(matrix, axis=1)).all()


def check_singular_values(values, matrix):
    exact = brute_force.singular_values(matrix, len(values))
    assert values == pytest.approx(exact * (exact > 1e-4 * exact[0]), rel=0.05)
    assert (np.diff(values) <= 0).all()
    assert (values**2).sum() <= (matrix**2).sum()


def make_sparse_matrix(shape, density, seed=0):
    rng = np.random.default_rng(seed)
    return (rng.random(shape) < density) * (1 + rng.random(shape))


def make_block_diagonal(upper_left, lower_right):
    return np.block(
        [
            [upper_left, np.zeros((len(upper_left), lower_right.shape[1]))],
            [np.zeros((len(lower_right), upper_left.shape[1])), lower_right],
        ]
    )


@pytest.mark.parametrize("density", [0, 1, np.geomspace(0.001, 1, 80)])
def test_products_with_densified_frequent_terms_match_dense(density):
    matrix = np.ceil(make_sparse_matrix((300, 80), density))
    dense = np.ceil(make_sparse_matrix((80, 7), 0.5)).astype(np.float32)
    rows = SparseRows.of(to_sparse_table(matrix).to_batches()[0])
    assert np.array_equal(latent := rows.dot_with_full_columns(dense), matrix @ dense)
    columns, transposed = rows.transposed()
    assert np.array_equal(
        transposed.dot_with_full_rows(latent), (matrix.T @ latent)[columns]
    )


EDGE_CASE_MATRICES = {
    "flat spectrum": lambda: make_sparse_matrix((900, 700), 0.03),
    "one direction dwarfs the rest": lambda: make_block_diagonal(
        np.full((2, 50), 1_000.0), make_sparse_matrix((200, 150), 0.05)
    ),
    "strongest in a late column": lambda: make_block_diagonal(
        make_sparse_matrix((120, 19_990), 0.002), np.full((2, 1), 1_000.0)
    ),
    "low rank": lambda: np.tile(make_sparse_matrix((7, 120), 0.3), (20, 1)),
    "fewer terms than components": lambda: make_sparse_matrix((50, 6), 0.5),
    "one row": lambda: np.ones((1, 90)),
}


@pytest.mark.parametrize("name", EDGE_CASE_MATRICES)
def test_svd_handles_edge_case_matrices(spark, any_room, name):
    matrix = EDGE_CASE_MATRICES[name]()
    matrix_df = materialize(
        spark.createDataFrame(to_sparse_table(matrix)).repartition(3)
    )
    singular_values, directions = fit_components(
        matrix_df, ["id"], matrix.shape[1], 25, seed=1
    )
    check_singular_values(singular_values, matrix)
    check_latent_vectors(
        collect_matrix(directions.project(matrix_df, ["id"]), "id", "latent"),
        matrix,
        min(25, matrix.shape[1]),
    )
    assert directions.gram() == pytest.approx(
        np.diag(singular_values > 0).astype(float), abs=1e-5
    )


def test_svd_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(svd, "_MAX_PASSES", 2)
    with pytest.raises(RuntimeError, match="not settled after 2 passes"):
        fit_components(
            spark.createDataFrame(
                to_sparse_table(make_sparse_matrix((300, 200), 0.05))
            ),
            ["id"],
            200,
            5,
            1,
            tolerance=1e-6,
        )


def test_pass_sends_tail_loadings_once_per_block_without_shuffling_matrix(
    spark, little_room, monkeypatch
):
    dense = make_sparse_matrix((200, 300), 0.2)
    plans = []
    matrix_df = materialize(
        spark.createDataFrame(to_sparse_table(dense)).repartition(3)
    )
    head_only_loadings = Loadings(
        spark, np.random.default_rng(0).standard_normal((300, 20), np.float32)
    )
    split_loadings = Loadings.from_table(
        materialize(head_only_loadings.to_table()), (300, 20)
    )
    latent = [
        collect_matrix(weights.project(matrix_df, ["id"]), "id", "latent")
        for weights in (head_only_loadings, split_loadings)
    ]
    assert np.array_equal(*latent)

    with TermMatrix.for_passes(matrix_df, ["id"], 300, 20) as matrix:
        assert matrix.needs.count() == 3 * (300 - matrix.n_head)
        monkeypatch.setattr(
            loadings,
            "materialize",
            lambda sums_df: plans.append(sums_df._jdf.queryExecution()) or sums_df,
        )
        split_loadings.sum_per_term(
            matrix, 20, lambda _, latent, transposed: (transposed.dot(latent), 0)
        )
        plan = plans[0].executedPlan().toString()
    assert "Exchange" not in re.search("(?s)CoGroups.*?InMemoryTableScan", plan)[0]
