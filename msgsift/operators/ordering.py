"""Row numbers and running sums for data too large for a single-partition window.

Rows are sorted into range partitions of roughly equal size, even when values are skewed. Each partition is
processed independently, then offset by the totals of the preceding partitions. Spark samples the data to pick
range boundaries, so the partitions are materialized to keep the boundaries from changing on recomputation.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from msgsift.operators.joins import fits_broadcast
from msgsift.runtime import materialize

_ROW_IN_PARTITION_MASK = (1 << 33) - 1
SMALL_GROUP_ROWS = 50_000


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Add 0-based row numbers in the given total order. Return the DataFrame and its row count."""
    partitioned = materialize(
        df.orderBy(*order).withColumns(
            {
                "_range": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id().bitwiseAND(
                    _ROW_IN_PARTITION_MASK
                ),
            }
        )
    )
    sizes = dict(partitioned.groupBy("_range").count().collect())
    offsets = list(
        accumulate(
            (sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)), initial=0
        )
    )
    offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[F.col("_range")]
    return (
        partitioned.withColumn(output_col, offset + F.col(output_col)).drop("_range"),
        offsets[-1],
    )


def _add_partition_running_sums(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `<col>_running`, the running sum within each partition, without the shuffle a window would need."""

    def append_running_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = dict.fromkeys(columns, 0)
        for batch in filter(len, batches):
            for col in columns:
                sums = pc.cumulative_sum_checked(
                    batch[col].cast(pa.int64()).fill_null(0), start=totals[col]
                )
                batch, totals[col] = (
                    batch.append_column(f"{col}_running", sums),
                    sums[-1],
                )
            yield batch

    sum_fields = (StructField(f"{col}_running", LongType()) for col in columns)
    return df.mapInArrow(append_running_sums, StructType([*df.schema, *sum_fields]))


def running_sums(
    df: DataFrame,
    group_col: str,
    order: Column,
    columns: Sequence[str],
    max_group_rows: float = math.inf,
) -> DataFrame:
    """Add each group's inclusive running sum (`<col>_running`) and total (`<col>_total`) for `columns`.

    The columns must hold counts. If all groups are known to be small, pass `max_group_rows` to skip range partitioning.
    """

    def sum_over(suffix: str, window: WindowSpec) -> dict[str, Column]:
        return {
            f"{col}_{suffix}": F.zeroifnull(F.sum(col).over(window)) for col in columns
        }

    def cumulative_sums(*keys: str) -> dict[str, Column]:
        return sum_over(
            "running",
            Window.partitionBy(*keys)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, 0),
        )

    group_window = Window.partitionBy(group_col)
    if max_group_rows <= SMALL_GROUP_ROWS:
        return df.withColumns(
            cumulative_sums(group_col) | sum_over("total", group_window)
        )

    ordered = df.repartitionByRange(group_col, order).sortWithinPartitions(
        group_col, order
    )
    local_sums = materialize(
        _add_partition_running_sums(ordered, columns).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    subtotals = local_sums.groupBy(group_col, "_range").agg(
        *(F.sum(col).alias(col) for col in columns),
        *(F.max(f"{col}_running").alias(f"{col}_end") for col in columns),
    )
    # Offset a group's local sums so the last one equals the group's cumulative sum through that partition.
    sums = subtotals.withColumns(
        sum_over("reached", group_window.orderBy("_range"))
        | sum_over("total", group_window)
    )
    offset_cols = {
        f"{col}_shift": F.col(f"{col}_reached") - F.col(f"{col}_end") for col in columns
    }
    total_cols = [f"{col}_total" for col in columns]
    offsets = materialize(
        sums.withColumns(offset_cols).select(
            group_col, "_range", *offset_cols, *total_cols
        )
    )
    offsets = (
        F.broadcast(offsets)
        if fits_broadcast(offsets)
        else offsets.hint("shuffle_hash")
    )
    running_cols = {
        f"{col}_running": F.col(f"{col}_running") + F.col(f"{col}_shift")
        for col in columns
    }
    return (
        local_sums.join(offsets, [group_col, "_range"])
        .withColumns(running_cols)
        .drop("_range", *offset_cols)
    )
