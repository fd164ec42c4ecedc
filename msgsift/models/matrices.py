"""Conversions between Arrow and NumPy, and linear algebra routines that run inside Spark tasks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Maximum values gathered per chunk of a sparse product, sized to fit in the CPU cache.
_MAX_GATHERED_VALUES = 170_000
# Above this density, dense multiplication of a row or column is faster than sparse multiplication.
_DENSITY_THRESHOLD = 0.03


def from_list_array(list_array: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def pack_vectors(matrix: np.ndarray) -> pa.Array:
    """Encode each row as little-endian float32 bytes, which Spark transfers much faster than arrays."""
    data = np.ascontiguousarray(matrix, "<f4")
    offsets = np.arange(len(data) + 1, dtype=np.int32) * (data.shape[1] * data.itemsize)
    return pa.Array.from_buffers(
        pa.binary(),
        len(data),
        [None, pa.py_buffer(offsets), pa.py_buffer(data.ravel())],
    )


def unpack_vectors(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Return a zero-copy matrix view of the non-null values in a column encoded by `pack_vectors`."""
    vectors = vectors.cast(pa.large_binary())
    _, offsets, data = vectors.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [vectors.offset, vectors.offset + len(vectors)]
    ]
    return np.frombuffer(data[start:end], "<f4").reshape(
        len(vectors) - vectors.null_count, dimension
    )


def gram(matrix: np.ndarray) -> np.ndarray:
    """Compute the Gram matrix `matrix.T @ matrix`, accumulating row chunks in double precision."""
    total = np.zeros((matrix.shape[1], matrix.shape[1]))
    for start in range(0, len(matrix), 4096):
        chunk = matrix[start : start + 4096].astype(np.float64)
        total += chunk.T @ chunk
    return total


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def splitmix64(counters: np.ndarray) -> np.ndarray:
    """Hash 64-bit counters with SplitMix64, so a row gets the same pseudorandom bits in any task."""
    bits = counters.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(factor)
    return bits


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format. Row i spans `offsets[i]:offsets[i + 1]`; duplicate entries are summed."""

    offsets: np.ndarray
    indices: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "SparseRows":
        offsets = batch["indices"].offsets.to_numpy()
        indices, weights = (
            batch[name].flatten().to_numpy() for name in ("indices", "weights")
        )
        return cls(offsets - offsets[0], indices.astype(np.int64, copy=False), weights)

    def first_columns(self, n_columns: int) -> "SparseRows":
        return self._only(self.indices < n_columns)

    def _only(self, mask: np.ndarray) -> "SparseRows":
        selected = np.flatnonzero(mask)
        return SparseRows(
            np.searchsorted(selected, self.offsets),
            self.indices[selected],
            self.weights[selected],
        )

    def _entry_rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def _dense_part(self, row_mask: np.ndarray, column_mask: np.ndarray) -> np.ndarray:
        """Return the selected rows and columns as a dense matrix. The masks must cover every stored entry."""
        dense = np.zeros((row_mask.sum(), column_mask.sum()), self.weights.dtype)
        row_starts = np.repeat(
            (row_mask.cumsum() - 1) * dense.shape[1], np.diff(self.offsets)
        )
        np.add.at(
            dense.ravel(),
            row_starts + (column_mask.cumsum() - 1)[self.indices],
            self.weights,
        )
        return dense

    def transposed(self) -> tuple[np.ndarray, "SparseRows"]:
        """Return the indices of the non-empty columns and the transpose of those columns."""
        order = np.argsort(self.indices)
        columns = self.indices[order]
        starts = np.flatnonzero(np.diff(columns, prepend=-1))
        rows = self._entry_rows()[order]
        return columns[starts], SparseRows(
            np.append(starts, len(order)), rows, self.weights[order]
        )

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows by entry count. Each row's result is independent of the others."""
        product = np.zeros(
            (len(self.offsets) - 1, dense.shape[1]), np.result_type(self.weights, dense)
        )
        lengths = np.diff(self.offsets)
        order = np.argsort(lengths)
        for rows in np.split(order, np.flatnonzero(np.diff(lengths[order], prepend=0)))[
            1:
        ]:
            entries = self.offsets[rows, None] + np.arange(lengths[rows[0]])
            indices = self.indices[entries]
            weights = self.weights[entries][:, None, :]
            chunk_size = max(
                1, _MAX_GATHERED_VALUES // (entries.shape[1] * max(1, dense.shape[1]))
            )
            for start in range(0, len(rows), chunk_size):
                chunk = slice(start, start + chunk_size)
                product[rows[chunk]] = np.matmul(
                    weights[chunk], dense.take(indices[chunk], axis=0)
                )[:, 0]
        return product

    def dot_column(self, column: np.ndarray) -> np.ndarray:
        """Multiply by a column vector. Requires non-empty rows; faster than `dot` when row lengths vary widely."""
        return np.add.reduceat(
            self.weights * column[:, 0][self.indices], self.offsets[:-1]
        )[:, None]

    def dot_with_full_columns(self, dense: np.ndarray) -> np.ndarray:
        """Compute `dot` up to rounding, faster when a few dense columns (e.g. frequent terms) hold many entries."""
        all_rows = np.ones(len(self.offsets) - 1, bool)
        is_dense = np.bincount(
            self.indices, minlength=len(dense)
        ) > _DENSITY_THRESHOLD * len(all_rows)
        entry_mask = is_dense[self.indices]
        return (
            self._only(~entry_mask).dot(dense)
            + self._only(entry_mask)._dense_part(all_rows, is_dense) @ dense[is_dense]
        )

    def dot_with_full_rows(self, dense: np.ndarray) -> np.ndarray:
        """Like `dot_with_full_columns`, but for a transposed term matrix, where frequent terms are dense rows."""
        lengths = np.diff(self.offsets)
        all_columns = np.ones(len(dense), bool)
        is_dense = lengths > _DENSITY_THRESHOLD * len(dense)
        entry_mask = np.repeat(is_dense, lengths)
        product = self._only(~entry_mask).dot(dense)
        product[is_dense] = (
            self._only(entry_mask)._dense_part(is_dense, all_columns) @ dense
        )
        return product
