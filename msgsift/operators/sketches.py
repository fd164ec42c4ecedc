"""Two-level sketch aggregation for a few groups spread over many partitions.

With a plain `groupBy`, a single task would have to merge a group's partial sketches from every scan task.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TASKS_PER_MERGE = 1_000


class MergeableAggregate(NamedTuple):
    """An aggregate expression and the function that merges its partial results."""

    build: Column
    merge: Callable[[str], Column]


def row_count() -> MergeableAggregate:
    return MergeableAggregate(F.count("*"), F.sum)


def quantile_sketch(value: str, size: int) -> MergeableAggregate:
    """Build a KLL sketch aggregate with a rank error under about 3 / `size` at 99% confidence."""
    return MergeableAggregate(
        F.kll_sketch_agg_double(value, size), F.kll_merge_agg_double
    )


def distinct_sketch(value: str) -> MergeableAggregate:
    """Build a HyperLogLog aggregate with a standard error under 1%. Values are hashed so empty strings are counted."""
    return MergeableAggregate(F.hll_sketch_agg(F.xxhash64(value), 14), F.hll_union_agg)


def aggregate_in_two_levels(
    rows: DataFrame, by: str, aggregates: Mapping[str, MergeableAggregate]
) -> DataFrame:
    task_bucket = F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)
    partial_aggs = [
        aggregate.build.alias(name) for name, aggregate in aggregates.items()
    ]
    final_aggs = [
        aggregate.merge(name).alias(name) for name, aggregate in aggregates.items()
    ]
    return (
        rows.withColumn("_tasks", task_bucket)
        .groupBy(by, "_tasks")
        .agg(*partial_aggs)
        .groupBy(by)
        .agg(*final_aggs)
    )
