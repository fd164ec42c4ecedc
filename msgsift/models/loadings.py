"""Dense matrices with one row per term, and their products with a DataFrame of sparse term vectors.

Term vectors are rows with `indices` and `weights`; the most frequent terms have the lowest indices. Vocabulary
size is unbounded, so only the loadings of the first terms (the head) are held in an array and broadcast. The head
covers nearly all occurrences and every hot term. The remaining loadings (the tail) stay in a DataFrame. Term vectors
are partitioned into blocks once, and each pass sends a block one copy of every tail loading it references.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    LongType,
    StructField,
    StructType,
)

from msgsift.functions.arrow import split_batch
from msgsift.limits import COLLECTED_BYTES, HEAD_BYTES, SENT_HEAD_BYTES
from msgsift.memory import release_transfer_memory
from msgsift.models.matrices import (
    SparseRows,
    gram,
    pack_vectors,
    to_list_array,
    unpack_vectors,
)
from msgsift.models.passes import Blocks
from msgsift.runtime import cached, cleanup_shuffle_files, materialize
from msgsift.sources.tables import create_local_df

_SCHEMA = StructType(
    [StructField("position", LongType()), StructField("vector", BinaryType())]
)
_ROWS_PER_BATCH = 2_048
# Approximate number of sparse entries a task multiplies at a time, regardless of text length.
_ENTRIES_PER_PRODUCT = 750_000
# Approximate per-task memory limit for each of: a block's rows, its tail loadings, and the partial tail sums.
_BYTES_PER_BLOCK = 64 << 20
_BYTES_PER_ENTRY = 12
# Cap the number of parts in a projection, since each one shuffles the tail again.
_MAX_PARTS = 6
# Transform the head in chunks of this many values to avoid full-size intermediate arrays.
_VALUES_PER_CHANGE = 1 << 19

# Multiplies sparse rows by the loadings.
Multiply = Callable[[SparseRows], np.ndarray]
# One of the matrix multiplication methods of `SparseRows`.
Dot = Callable[[SparseRows, np.ndarray], np.ndarray]


def head_size(
    spark: SparkSession, n_terms: int, width: int, held_width: int = 0
) -> int:
    """Return how many terms fit in the head, given `width` broadcast and `held_width` in-memory float32s per term."""
    return min(
        n_terms,
        SENT_HEAD_BYTES.of(spark) // (4 * width),
        HEAD_BYTES.of(spark) // (4 * max(width, held_width)),
    )


def tail_positions(n_head: int) -> Column:
    return F.filter("indices", lambda index: index >= n_head)


def _limit_batch_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from split_batch(
            batch, batch["indices"].value_lengths().to_numpy(), _ENTRIES_PER_PRODUCT
        )


def _to_record_batches(
    positions: np.ndarray, matrix: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(positions), _ROWS_PER_BATCH):
        chunk = slice(start, start + _ROWS_PER_BATCH)
        yield pa.record_batch(
            {"position": positions[chunk], "vector": pack_vectors(matrix[chunk])}
        )


class _TailAccumulator:
    """A bounded buffer for map-side aggregation of tail sums, so a task rarely shuffles the same term twice."""

    def __init__(self, width: int):
        self._positions = np.zeros(0, np.int64)
        self._sums = np.zeros((0, width), np.float32)

    def add(self, positions: np.ndarray, sums: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Accumulate sums for distinct positions. If they do not fit, first flush the buffer and yield its contents."""
        buffered = np.append(
            self._positions, positions[~np.isin(positions, self._positions)]
        )
        width = sums.shape[1]
        if len(buffered) > len(self._sums):
            yield from self.batches()
            buffered = positions
            self._sums = np.zeros(
                (max(len(buffered), _BYTES_PER_BLOCK // (4 * width)), width), np.float32
            )
        self._positions, order = buffered, np.argsort(buffered, kind="stable")
        _add_rows(
            self._sums, order[np.searchsorted(buffered, positions, sorter=order)], sums
        )

    def batches(self) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(self._positions, self._sums[: len(self._positions)])


def _add_rows(totals: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Apply `totals[indices] += rows` in chunks to avoid a full temporary copy."""
    for start in range(0, len(indices), _ROWS_PER_BATCH):
        totals[indices[start : start + _ROWS_PER_BATCH]] += rows[
            start : start + _ROWS_PER_BATCH
        ]


def _collect_head(
    rows: DataFrame, n_head: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect and sum the head rows and the square matrix stored at negative positions.

    Positions must be unique within each partition.
    """
    sums = np.zeros((n_head + width, width), np.float32)
    head_df = rows.where(F.col("position") < n_head)
    for batch in head_df.toArrow().to_batches():
        sums[batch["position"].to_numpy()] += unpack_vectors(batch["vector"], width)
    cleanup_shuffle_files(head_df)
    release_transfer_memory(rows.sparkSession, sums.nbytes)
    return sums[:n_head], sums[n_head:].astype(float)


def _sum_by_position(rows: DataFrame, width: int) -> DataFrame:
    """Sum vectors by position with a sort-based aggregation, carrying each batch's last sum into the next batch."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        positions = np.zeros(0, np.int64)
        sums = np.zeros((0, width), np.float32)
        for batch in batches:
            positions = np.append(positions[-1:], batch["position"])
            starts = np.flatnonzero(np.append(True, positions[1:] != positions[:-1]))
            entries = np.arange(len(positions)), np.ones(len(positions), np.float32)
            vectors = np.vstack([sums[-1:], unpack_vectors(batch["vector"], width)])
            positions = positions[starts]
            sums = SparseRows(np.append(starts, len(vectors)), *entries).dot(vectors)
            yield from _to_record_batches(positions[:-1], sums[:-1])
        yield from _to_record_batches(positions[-1:], sums[-1:])

    return (
        rows.repartition("position")
        .sortWithinPartitions("position")
        .mapInArrow(sum_partition, _SCHEMA)
    )


def _multiply_head_and_tail(
    dot: Dot,
    head: np.ndarray,
    positions: np.ndarray,
    tail: np.ndarray,
    rows: SparseRows,
) -> np.ndarray:
    """Gather the referenced loadings before multiplying, so the result is independent of the head/tail boundary."""
    terms, columns = np.unique(rows.indices, return_inverse=True)
    loadings = np.zeros((len(terms), head.shape[1]), np.float32)
    in_head = terms < len(head)
    _, in_tail, tail_indices = np.intersect1d(
        terms, positions, assume_unique=True, return_indices=True
    )
    loadings[in_head], loadings[in_tail] = head[terms[in_head]], tail[tail_indices]
    return dot(rows._replace(indices=columns), loadings)


def _block_count(vectors_df: DataFrame, n_head: int, width: int) -> int:
    """Estimate the fewest blocks that each fit in task memory, since fewer blocks duplicate fewer tail loadings."""
    n_partitions = max(1, vectors_df.rdd.getNumPartitions())
    row_bytes = (
        vectors_df.agg(
            F.sum(F.size("indices").cast("bigint") * _BYTES_PER_ENTRY + 8 * width)
        ).first()[0]
        or 1
    )
    counts_df = (
        vectors_df.select(F.explode(tail_positions(n_head)).alias("position"))
        .groupBy("position")
        .count()
    )
    histogram = counts_df.groupBy(F.col("count").alias("uses")).count().toArrow()
    doc_freqs, n_terms = (column.to_numpy() for column in histogram.columns)
    n_blocks = n_partitions * math.ceil(row_bytes / _BYTES_PER_BLOCK / n_partitions)
    while (
        4 * width * (n_terms @ (1 - (1 - 1 / n_blocks) ** doc_freqs)) > _BYTES_PER_BLOCK
    ):
        n_blocks += n_partitions
    return n_blocks


@dataclass(frozen=True)
class TermMatrix:
    """Term vectors prepared for multiplication by loadings with `n_head` head terms.

    If there is a tail, `rows` is partitioned by `_block`, and `needs` lists the tail positions each block references.
    """

    rows: DataFrame
    n_head: int
    has_tail: bool = False
    needs: DataFrame | None = None
    n_blocks: int = 0

    @classmethod
    def in_blocks(
        cls, df: DataFrame, keys: Sequence[str], n_head: int, width: int
    ) -> "TermMatrix":
        return next(cls.in_parts(df, keys, n_head, width, most_parts=1))

    @classmethod
    def in_parts(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        n_head: int,
        width: int,
        most_parts: int,
    ) -> Iterator["TermMatrix"]:
        """Hash-partition cached or materialized rows into blocks, and yield them as up to `most_parts` matrices.

        The block count of every matrix except the last is a multiple of the core count.
        """
        n_blocks = _block_count(df, n_head, width)
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        rows = df.withColumn(
            "_block", F.pmod(F.xxhash64(*keys), F.lit(n_blocks)).cast("int")
        )
        refs_df = materialize(
            rows.select(
                "_block", F.explode(tail_positions(n_head)).alias("position")
            ).distinct()
        )
        for block_ids in batched(
            range(n_blocks), n_cores * math.ceil(n_blocks / (n_cores * most_parts))
        ):
            in_part = (
                F.col("_block").between(block_ids[0], block_ids[-1])
                if len(block_ids) < n_blocks
                else F.lit(True)
            )
            part_df = (
                rows.where(in_part)
                .repartitionById(len(block_ids), "_block")
                .sortWithinPartitions("_block")
            )
            yield cls(part_df, n_head, True, refs_df.where(in_part), len(block_ids))

    @classmethod
    @contextmanager
    def for_passes(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        n_terms: int,
        width: int,
        held_width: int = 0,
    ) -> Iterator["TermMatrix"]:
        """Prepare cached or materialized rows for repeated multiplication by loadings of up to `width` columns."""
        n_head = head_size(df.sparkSession, n_terms, width, held_width)
        if n_head == n_terms:
            yield cls(df, n_head)
        else:
            matrix = cls.in_blocks(df, keys, n_head, width)
            with cached(matrix.rows):
                yield matrix


@dataclass
class Loadings:
    """A terms-by-`width` matrix W. Terms missing from both the head and the tail have zero loadings."""

    spark: SparkSession
    head: np.ndarray
    tail: DataFrame | None = None

    @property
    def width(self) -> int:
        return self.head.shape[1]

    @cached_property
    def _shared_head(self) -> Broadcast:
        return self.spark.sparkContext.broadcast(self.head)

    def release(self) -> None:
        """Destroy the broadcast. Materialize any DataFrames derived from this matrix before calling this."""
        if head_bc := self.__dict__.pop("_shared_head", None):
            head_bc.destroy()
            release_transfer_memory(self.spark, self.head.nbytes)

    def _over_blocks(
        self,
        matrix: TermMatrix,
        func: Callable[[Iterator[pa.RecordBatch], Multiply], Iterator[pa.RecordBatch]],
        schema: StructType,
        dot: Dot,
    ) -> DataFrame:
        """Apply `func` to the batches of each partition or block, passing it a function that multiplies rows by W."""
        head_bc, width = self._shared_head, self.width
        if self.tail is None:

            def multiply_by_head(rows: SparseRows) -> np.ndarray:
                return dot(rows.first_columns(len(head_bc.value)), head_bc.value)

            return matrix.rows.mapInArrow(
                lambda batches: func(_limit_batch_size(batches), multiply_by_head),
                schema,
            )

        def process_block(rows: pa.Table, tail_table: pa.Table) -> pa.Table:
            tail = [
                unpack_vectors(vectors, width)
                for vectors in tail_table["vector"].chunks
                if len(vectors)
            ]
            tail = tail[0] if len(tail) == 1 else np.vstack([head_bc.value[:0], *tail])
            multiply = partial(
                _multiply_head_and_tail,
                dot,
                head_bc.value,
                tail_table["position"].to_numpy(),
                tail,
            )
            results = func(
                _limit_batch_size(rows.to_batches(5 * _ROWS_PER_BATCH)), multiply
            )
            return pa.Table.from_batches(
                batch.cast(to_arrow_schema(schema)) for batch in results
            )

        tail_df = matrix.needs.join(self.tail.hint("merge"), "position")
        tail_df = tail_df.select(
            F.col("_block").alias("to"), "position", "vector"
        ).repartitionById(matrix.n_blocks, "to")
        return (
            matrix.rows.groupBy("_block")
            .cogroup(tail_df.groupBy("to"))
            .applyInArrow(process_block, schema)
        )

    def project(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute A W in double precision, replacing each row's term vector with `latent`.

        If there is a tail, cache or materialize `rows` before calling this.
        """
        return self.project_in_parts(rows, keys, most_parts=1)[0]

    def project_in_parts(
        self, rows: DataFrame, keys: Sequence[str], most_parts: int = _MAX_PARTS
    ) -> list[DataFrame]:
        """Return the projection as DataFrames with separate shuffles, so materializing them in turn uses less disk."""
        passthrough_schema = rows.drop("indices", "weights").schema
        passthrough_cols = passthrough_schema.names
        n_head = len(self.head)

        def add_latent(
            batches: Iterator[pa.RecordBatch], multiply: Multiply
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = SparseRows.of(batch)
                latent = multiply(
                    vectors._replace(weights=vectors.weights.astype(float))
                )
                yield batch.select(passthrough_cols).append_column(
                    "latent", to_list_array(latent)
                )

        if self.tail is None:
            parts = [TermMatrix(rows, n_head)]
        else:
            parts = TermMatrix.in_parts(rows, keys, n_head, self.width, most_parts)
        schema = StructType(
            [*passthrough_schema, StructField("latent", ArrayType(DoubleType()))]
        )
        return [
            self._over_blocks(matrix, add_latent, schema, SparseRows.dot)
            for matrix in parts
        ]

    def sum_per_term(
        self,
        matrix: TermMatrix,
        width: int,
        aggregate_batch: Callable[
            [pa.RecordBatch, np.ndarray, SparseRows], tuple[np.ndarray, np.ndarray]
        ],
        dot: Dot = SparseRows.dot,
        map_to_head: Callable[[SparseRows], SparseRows] | None = None,
    ) -> tuple["Loadings", np.ndarray]:
        """Aggregate products such as A^T A W for all terms in a single pass over the matrix A.

        `aggregate_batch` receives a batch, its A W and its A^T. It returns `width` values per row of A^T, and a
        `width`-by-`width` matrix of sums not tied to any term. Each task pre-aggregates the head over all its rows,
        so a hot term is shuffled once per task.

        `map_to_head` maps rows into the head's columns before multiplication by W. A^T is built from the mapped rows
        too, unless the matrix has a tail.
        """
        n_head, has_tail = matrix.n_head, matrix.has_tail

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch], multiply: Multiply
        ) -> Iterator[pa.RecordBatch]:
            head = np.zeros((n_head, width), np.float32)
            is_updated = np.zeros(n_head, bool)
            tail = _TailAccumulator(width)
            global_sums = np.zeros((width, width))
            for batch in batches:
                vectors = SparseRows.of(batch)
                mapped = map_to_head(vectors) if map_to_head else vectors
                positions, transposed = (vectors if has_tail else mapped).transposed()
                sums, batch_global_sums = aggregate_batch(
                    batch, multiply(mapped), transposed
                )
                tail_start = np.searchsorted(positions, n_head)
                _add_rows(head, positions[:tail_start], sums[:tail_start])
                is_updated[positions[:tail_start]] = True
                global_sums += batch_global_sums
                yield from tail.add(positions[tail_start:], sums[tail_start:])
                del sums
            yield from tail.batches()
            for chunk in np.array_split(
                np.flatnonzero(is_updated), n_head // _ROWS_PER_BATCH + 1
            ):
                yield from _to_record_batches(chunk, head[chunk])
            yield from _to_record_batches(np.arange(-width, 0), global_sums)

        sums = self._over_blocks(matrix, compute_partial_sums, _SCHEMA, dot)
        max_collect_bytes = min(
            COLLECTED_BYTES.of(self.spark),
            SENT_HEAD_BYTES.of(self.spark) + 4 * width * width,
        )
        if has_tail:
            sums = materialize(_sum_by_position(sums, width))
        elif (
            matrix.rows.rdd.getNumPartitions() * (n_head + width) * width * 4
            > max_collect_bytes
        ):
            sums = _sum_by_position(sums, width)
        head, global_sums = _collect_head(sums, n_head, width)
        return (
            Loadings(
                self.spark,
                head,
                sums.where(F.col("position") >= n_head) if has_tail else None,
            ),
            global_sums,
        )

    def gram(self) -> np.ndarray:
        """Compute the Gram matrix W^T W in double precision."""
        head_gram, width = gram(self.head), self.width
        if self.tail is None:
            return head_gram
        tail_grams = Blocks.of(
            self.tail, lambda batch: gram(unpack_vectors(batch["vector"], width))
        )
        return head_gram + tail_grams.sum(head_gram.size, np.ravel).reshape(
            head_gram.shape
        )

    def map_rows(self, func: Callable[[np.ndarray], np.ndarray]) -> "Loadings":
        """Apply `func` to the matrix in chunks. It must transform each row independently."""
        width = self.width

        def transform_tail(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _to_record_batches(
                    batch["position"].to_numpy(),
                    func(unpack_vectors(batch["vector"], width)),
                )

        tail = (
            None if self.tail is None else self.tail.mapInArrow(transform_tail, _SCHEMA)
        )
        chunk_size = _VALUES_PER_CHANGE // max(1, width) + 1
        first_chunk = func(self.head[:chunk_size])
        head = np.empty_like(
            first_chunk, shape=(len(self.head), first_chunk.shape[1]), order="C"
        )
        for start in range(0, len(head), chunk_size):
            head[start : start + chunk_size] = (
                func(self.head[start : start + chunk_size]) if start else first_chunk
            )
        return Loadings(self.spark, head, tail)

    def times(self, mixing: np.ndarray) -> "Loadings":
        """Multiply W by the small matrix `mixing`, computing the product in that matrix's precision."""
        return self.map_rows(
            lambda rows: (rows @ mixing).astype(np.float32, copy=False)
        )

    def beside(self, other: "Loadings") -> "Loadings":
        """Concatenate this matrix and `other` column-wise. Both heads must have the same number of terms."""
        head = np.hstack([self.head, other.head])
        sides = {"left": self, "right": other}
        if self.tail is None and other.tail is None:
            return Loadings(self.spark, head)
        left_df, right_df = (
            (
                create_local_df(self.spark, [], _SCHEMA.toDDL())
                if side.tail is None
                else side.tail
            ).toDF("position", name)
            for name, side in sides.items()
        )
        vector = F.concat(
            *(
                F.coalesce(name, F.lit(bytes(4 * side.width)))
                for name, side in sides.items()
            )
        )
        tail = left_df.join(right_df, "position", "full").select(
            "position", vector.alias("vector")
        )
        return Loadings(self.spark, head, materialize(tail))

    def to_table(self) -> DataFrame:
        """Return a DataFrame of `position` and `vector`, each term's loadings packed as little-endian float32."""
        head_bc = self._shared_head
        positions_df = self.spark.range(len(self.head), numPartitions=1)

        def add_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for positions in (batch["id"].to_numpy() for batch in batches):
                yield from _to_record_batches(positions, head_bc.value[positions])

        head_df = positions_df.mapInArrow(add_vectors, _SCHEMA)
        return head_df if self.tail is None else head_df.union(self.tail)

    @classmethod
    def from_table(cls, df: DataFrame, shape: tuple[int, int]) -> "Loadings":
        n_head = head_size(df.sparkSession, *shape)
        tail = df.where(F.col("position") >= n_head) if n_head < shape[0] else None
        return cls(df.sparkSession, _collect_head(df, n_head, shape[1])[0], tail)
