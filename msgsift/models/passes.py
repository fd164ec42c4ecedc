"""Distributed aggregation for iterative fitting: each pass sums a small array of statistics from every task.

Fitting makes dozens of passes over the same rows, so they are cached as an RDD of matrix blocks, as in MLlib's
solvers. A DataFrame would repeat query planning and Arrow conversion on every pass.
"""

import math
import pickle
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from msgsift.limits import COLLECTED_BYTES
from msgsift.memory import LARGE_TRANSFER_BYTES

# Merging fewer partial sums than this is not worth a shuffle.
_MIN_FAN_IN = 8
# Partial sums whose combined size exceeds this are merged on the executors before being collected.
_MAX_UNMERGED_BYTES = 2 * LARGE_TRANSFER_BYTES


def _merge_partition_sums(partial_sums: RDD, fan_in: int) -> RDD:
    """Reduce every `fan_in` partitions to one sum, adding in partition order to keep rounding deterministic."""
    indexed_sums = partial_sums.mapPartitionsWithIndex(
        lambda partition_id, values: [(partition_id, sum(values, 0.0))]
    )
    n_merged = math.ceil(partial_sums.getNumPartitions() / fan_in)
    repartitioned = indexed_sums.partitionBy(
        n_merged, lambda partition_id: partition_id // fan_in
    )
    return repartitioned.mapPartitions(
        lambda pairs: [sum((value for _, value in sorted(pairs)), 0.0)]
    )


@dataclass(frozen=True)
class Blocks:
    """An RDD with one block of arrays per Arrow batch. Partial sums exceeding `room` bytes use tree aggregation."""

    rdd: RDD
    room: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        convert: Callable[[pa.RecordBatch], object],
        max_rows: int = sys.maxsize,
    ) -> "Blocks":
        """Convert a DataFrame to blocks, splitting Arrow batches larger than `max_rows`."""

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), max_rows):
                    yield pa.record_batch(
                        {
                            "block": [
                                pickle.dumps(convert(batch[start : start + max_rows]))
                            ]
                        }
                    )

        rdd = df.mapInArrow(serialize_blocks, "block binary").rdd.map(
            lambda row: pickle.loads(row.block)
        )
        return cls(rdd, COLLECTED_BYTES.of(df.sparkSession))

    def map(self, func: Callable) -> "Blocks":
        return Blocks(self.rdd.map(func), self.room)

    def __enter__(self) -> "Blocks":
        """Persist the blocks on the executors. Lost blocks are recomputed from lineage."""
        self.rdd.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def __exit__(self, *_) -> None:
        self.rdd.unpersist()

    def sum(self, length: int, compute_stats: Callable[..., np.ndarray]) -> np.ndarray:
        """Sum the `length`-element arrays from `compute_stats` over all blocks, using tree aggregation if large."""
        if not (n_partitions := self.rdd.getNumPartitions()):
            return np.zeros(length)
        partial_sums = self.rdd.map(compute_stats)
        fan_in = max(_MIN_FAN_IN, self.room // (8 * length))
        if n_partitions > 2 and n_partitions * 8 * length > _MAX_UNMERGED_BYTES:
            partial_sums = _merge_partition_sums(partial_sums, fan_in)
        depth = math.ceil(math.log(partial_sums.getNumPartitions(), fan_in))
        return np.broadcast_to(
            partial_sums.treeAggregate(0.0, add, add, max(1, depth)), length
        )
