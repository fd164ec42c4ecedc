"""Truncated SVD of an uncentred term matrix using randomized subspace iteration.

Follows Halko, Martinsson and Tropp, "Finding structure with randomness" (2011), and takes three to five
passes. MLlib's `computeSVD` takes one pass per Lanczos step (at least 600 for 300 components) and holds that
many vocabulary-sized vectors in a single process, while its `PCA` centres the data.

Each pass shuffles the loadings of every tail term many times. When that is expensive, the iteration starts on a
sketch that hashes the tail terms into the head columns with random signs (Nelson and Nguyen, "OSNAP", 2013).
One pass over the full matrix then computes the per-term loadings and the singular values. If those values
differ too much from the sketch's estimates, the iteration continues on the full matrix.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgsift.models.loadings import Loadings, TermMatrix, head_size, tail_positions
from msgsift.models.matrices import SparseRows, gram, splitmix64

# Singular values below this fraction of the largest are reported as 0.
NEGLIGIBLE_THRESHOLD = 1e-4
# Maximum estimated relative error of any singular value at convergence.
TOLERANCE = 0.03

_MAX_PASSES = 40
_MIN_OVERSAMPLES = 30
# Passes use single precision, so relative magnitudes below this are lost to rounding error.
_NOISE_FLOOR = 1e-5
# Scale results by this factor so rounding error never makes a projection's norm exceed that of its input.
_JUST_UNDER_ONE = 1 - 1e-6
# Minimum sketch columns per basis vector, and minimum tail entries per column for sketching to be worthwhile.
_LEAST_SKETCH_COLUMNS = 8
_LEAST_FOLDED_ENTRIES = 16

log = logging.getLogger(__name__)


class Components(NamedTuple):
    """The leading singular values and their right singular vectors, stored as the columns of `directions`."""

    singular_values: np.ndarray
    directions: Loadings

    def first(self, count: int) -> "Components":
        if count >= len(self.singular_values):
            return self
        return Components(
            self.singular_values[:count],
            self.directions.map_rows(lambda rows: rows[:, :count].copy()),
        )


def _random_signs(seeds: np.ndarray, width: int) -> np.ndarray:
    """Generate a row of random +1/-1 values for each seed, deterministically across tasks."""
    bits = splitmix64(
        splitmix64(seeds)[:, None] + np.arange(width // 64 + 1, dtype=np.uint64)
    )
    return (
        np.unpackbits(bits.view(np.uint8), axis=1, count=width).astype(np.float32) * 2
        - 1
    )


def _hash_tail_terms(n_columns: int, seed: int, vectors: SparseRows) -> SparseRows:
    """Hash each tail term into two columns in the less frequent half of the head, so no single collision masks it."""
    tail = np.flatnonzero(vectors.indices >= n_columns)
    bits = splitmix64(
        splitmix64(~vectors.indices[tail] ^ (seed << 32) % 2**63)
        + np.arange(2, dtype=np.uint64)[:, None]
    )
    n_buckets = n_columns // 4
    columns = (
        n_columns
        - n_buckets * np.array([[1], [2]])
        + (bits % np.uint64(n_buckets)).astype(np.int64)
    )
    signed_weights = (
        np.where(bits >> np.uint64(63), np.float32(0.5**0.5), -np.float32(0.5**0.5))
        * vectors.weights[tail]
    )
    indices = vectors.indices.copy()
    weights = vectors.weights.copy()
    indices[tail], weights[tail] = columns[0], signed_weights[0]
    offsets = vectors.offsets + np.searchsorted(tail, vectors.offsets)
    return SparseRows(
        offsets,
        np.insert(indices, tail, columns[1]),
        np.insert(weights, tail, signed_weights[1]),
    )


def _initial_power_step(
    width: int, seed: int, batch: pa.RecordBatch, _: np.ndarray, by_term: SparseRows
) -> tuple:
    """Run `_power_step` from a random sign matrix, generated within each task to avoid transferring it."""
    vectors = SparseRows.of(batch)
    terms, columns = np.unique(vectors.indices, return_inverse=True)
    signs = _random_signs(terms ^ (seed << 32) % 2**63, width)
    return _power_step(
        width,
        batch,
        vectors._replace(indices=columns).dot_with_full_columns(signs),
        by_term,
    )


def _power_step(
    width: int, batch: pa.RecordBatch, latent: np.ndarray, by_term: SparseRows
) -> tuple:
    """Compute one batch's contribution to A^T Y and Y^T Y, where Y = A W.

    Directions dropped in the previous pass are replaced with random signs so this pass can find new ones.
    """
    if n_missing := width - latent.shape[1]:
        latent = np.hstack([latent, _random_signs(batch["draw"].to_numpy(), n_missing)])
    return by_term.dot_with_full_rows(latent), gram(latent)


def _ritz_pairs(
    latent_gram: np.ndarray, image_gram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the singular values of A projected onto Y, and the matrix mapping A^T Y to the right singular vectors.

    The columns of Y are normalized first so that weak directions are not lost next to dominant ones.
    """
    norms = np.sqrt(np.diag(latent_gram))
    norms[norms == 0] = 1
    eigenvalues, eigenvectors = np.linalg.eigh(latent_gram / np.outer(norms, norms))
    is_independent = eigenvalues > _NOISE_FLOOR * eigenvalues[-1]
    whitening = (
        eigenvectors[:, is_independent]
        / np.sqrt(eigenvalues[is_independent])
        / norms[:, None]
    )

    squared_values, rotation = np.linalg.eigh(whitening.T @ image_gram @ whitening)
    significant = np.flatnonzero(
        squared_values > _NOISE_FLOOR**2 * squared_values.max(initial=0)
    )[::-1]
    values = np.sqrt(squared_values[significant])
    return values, whitening @ rotation[:, significant] / values


def _extrapolate_singular_values(
    previous_values: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Estimate the converged values from their last change, which decays by (smallest / value)^4 per pass."""
    decay_rate = np.clip((values[-1] / np.where(values > 0, values, 1)) ** 4, 0.15, 0.9)
    return values + np.abs(values - previous_values) * decay_rate / (1 - decay_rate)


def _has_converged(
    expected: np.ndarray, values: np.ndarray, count: int, tolerance: float
) -> bool:
    significant = np.flatnonzero(values[:count] > NEGLIGIBLE_THRESHOLD * values[0])
    rel_errors = np.abs(expected[significant] / values[significant] - 1)
    weighted_error = np.average(rel_errors, weights=values[significant] ** 2)
    log.debug(
        "Expected error of the singular values: %.4f at most, %.4f overall",
        rel_errors.max(),
        weighted_error,
    )
    return rel_errors.max() <= tolerance and weighted_error <= tolerance / 8


def _pad_or_truncate(array: np.ndarray, width: int) -> np.ndarray:
    """Truncate or zero-pad the last axis to `width`."""
    truncated = array[..., :width]
    return np.concatenate(
        [truncated, np.zeros((*truncated.shape[:-1], width - truncated.shape[-1]))],
        axis=-1,
    )


class _SvdEstimate(NamedTuple):
    """The result of one pass. Multiplying `image` by `mixing` gives the right singular vectors for `values`."""

    values: np.ndarray
    image: Loadings
    mixing: np.ndarray

    def basis(self) -> Loadings:
        return self.image.times(self.mixing.astype(np.float32))


def _run_pass(
    matrix: TermMatrix, basis: Loadings, width: int, seed: int, fold: Callable | None
) -> _SvdEstimate:
    step = (
        partial(_power_step, width)
        if basis.width
        else partial(_initial_power_step, width, seed)
    )
    image, latent_gram = basis.sum_per_term(
        matrix, width, step, SparseRows.dot_with_full_columns, fold
    )
    basis.release()
    singular_values, mixing = _ritz_pairs(latent_gram, image.gram())
    return _SvdEstimate(_pad_or_truncate(singular_values, width), image, mixing)


def _iterate(
    matrix: TermMatrix,
    basis: Loadings,
    width: int,
    seed: int,
    has_settled: Callable,
    fold: Callable | None = None,
) -> tuple[_SvdEstimate, np.ndarray]:
    """Run passes until convergence. Return the final estimate and the extrapolated singular values."""
    previous_values = np.zeros(width)
    for iteration in range(_MAX_PASSES):
        estimate = _run_pass(matrix, basis, width, seed, fold)
        expected = _extrapolate_singular_values(previous_values, estimate.values)
        if iteration and has_settled(expected, estimate.values):
            return estimate, expected
        basis = estimate.basis()
        previous_values = estimate.values
        del estimate
    raise RuntimeError(
        f"The latent components had not settled after {_MAX_PASSES} passes"
    )


def _should_sketch(rows: DataFrame, n_terms: int, n_head: int, width: int) -> bool:
    if not _LEAST_SKETCH_COLUMNS * width <= n_head < n_terms:
        return False
    return (
        rows.agg(F.sum(F.size(tail_positions(n_head)))).first()[0] or 0
    ) >= _LEAST_FOLDED_ENTRIES * n_head


def _extract_components(estimate: _SvdEstimate, count: int) -> Components:
    values, image, mixing = estimate
    scale = np.where(
        values[:count] >= NEGLIGIBLE_THRESHOLD * values[0], _JUST_UNDER_ONE, 0
    )
    return Components(
        values[:count] * scale, image.times(_pad_or_truncate(mixing, count) * scale)
    )


def fit_components(
    rows: DataFrame,
    keys: Sequence[str],
    n_terms: int,
    n_components: int,
    seed: int,
    tolerance: float = TOLERANCE,
) -> Components:
    """Fit a truncated SVD to cached term vectors, returning `min(n_components, n_terms)` components (at least one)."""
    if n_components < 1:
        raise ValueError(
            f"The number of components must be at least 1, not {n_components}"
        )
    spark = rows.sparkSession
    count = min(n_components, n_terms)
    if n_terms == 0:
        return Components(np.zeros(1), Loadings(spark, np.zeros((0, 1), np.float32)))

    width = min(n_terms, count + max(count // 2, _MIN_OVERSAMPLES))
    rows = rows.select(
        *keys,
        "indices",
        "weights",
        F.xxhash64(F.lit(f"components {seed}"), *keys).alias("draw"),
    )
    basis = Loadings(spark, np.zeros((0, 0), np.float32))
    n_head = head_size(spark, n_terms, width)
    has_converged = partial(_has_converged, count=count, tolerance=tolerance)
    if _should_sketch(rows, n_terms, n_head, width):
        hash_tail = partial(_hash_tail_terms, n_head, seed)
        estimate, expected = _iterate(
            TermMatrix(rows, n_head), basis, width, seed, has_converged, hash_tail
        )
        # Trim the oversampled directions: most only speed up convergence, and each would be shuffled for every term.
        reduced_width = count + _MIN_OVERSAMPLES
        basis = estimate._replace(mixing=estimate.mixing[:, :reduced_width]).basis()
        del estimate
        estimate = _run_pass(
            TermMatrix(rows, n_head, has_tail=True),
            basis,
            reduced_width,
            seed,
            hash_tail,
        )
        if has_converged(expected, estimate.values):
            return _extract_components(estimate, count)
        basis = estimate.basis()
        del estimate
    with TermMatrix.for_passes(rows, keys, n_terms, width) as matrix:
        return _extract_components(
            _iterate(matrix, basis, width, seed, has_converged)[0], count
        )
