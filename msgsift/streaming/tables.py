"""Parquet streaming sinks with exactly-once semantics and no table format dependency.

Each micro-batch writes its own `batch=N` partition. After a restart, Spark replays an unfinished batch with the
same batch ID, and the replay overwrites that partition, so writes are idempotent.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from msgsift.sources import files

# Tombstone column: a change row with this set to true deletes its key from an `UpsertTable`.
DELETED = "_deleted"
_METADATA_FILE = "_TABLE.json"


class StreamJob(NamedTuple):
    """A stream writer that can be started with any trigger, and a function that reads its current output."""

    writer: DataStreamWriter
    read: Callable[[SparkSession], DataFrame]

    def catch_up(self, spark: SparkSession) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        query = self.writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read(spark)


@dataclass(frozen=True)
class AppendTable:
    path: str
    schema: StructType

    def write(self, df: DataFrame, batch_id: int) -> None:
        batch_df = df.withColumn("batch", F.lit(batch_id))
        batch_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite", "batch"
        )

    def batches(self, spark: SparkSession) -> DataFrame:
        schema = StructType([*self.schema, StructField("batch", LongType())])
        if not files.exists(spark, self.path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.batches(spark).drop("batch")


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: batches write upserts and `DELETED` tombstones, and reads take the latest row per key.

    Periodic snapshots bound the number of batches that a reader has to merge. Superseded data is retained
    for in-flight readers, and is removed at the next snapshot if this instance wrote it.
    """

    path: str
    schema: StructType
    keys: Sequence[str]
    batches_per_snapshot: int = 50
    # Maps each directory written by this instance to the first batch ID whose snapshot would supersede it.
    _written: dict[str, int] = field(default_factory=dict, init=False, compare=False)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "UpsertTable":
        """Open the existing table at `path` using its saved schema and keys."""
        metadata = files.read_json(spark, f"{path}/{_METADATA_FILE}")
        return cls(path, StructType.fromJson(metadata["schema"]), metadata["keys"])

    @property
    def _changes(self) -> AppendTable:
        return AppendTable(
            f"{self.path}/changes",
            StructType([*self.schema, StructField(DELETED, BooleanType())]),
        )

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        spark = changes_df.sparkSession
        if not self._written:
            metadata = {"schema": self.schema.jsonValue(), "keys": list(self.keys)}
            files.write_json(spark, f"{self.path}/{_METADATA_FILE}", metadata)
        self._changes.write(changes_df, batch_id)
        self._written[f"{self._changes.path}/batch={batch_id}"] = batch_id
        if batch_id > 0 and batch_id % self.batches_per_snapshot == 0:
            self._take_snapshot(spark, batch_id)

    def _snapshot(self, spark: SparkSession) -> tuple[str, int] | None:
        """Return the current snapshot's directory and last batch ID, or None if there is no snapshot."""
        if not files.is_published(spark, f"{self.path}/snapshot"):
            return None
        snapshot_dir = files.current_version(spark, f"{self.path}/snapshot")
        return snapshot_dir, files.read_json(spark, f"{snapshot_dir}/_BATCH")

    def _take_snapshot(self, spark: SparkSession, batch_id: int) -> None:
        previous_snapshot = self._snapshot(spark)
        with files.publishing(spark, f"{self.path}/snapshot") as snapshot_dir:
            self.read(spark).write.parquet(snapshot_dir)
            files.write_json(spark, f"{snapshot_dir}/_BATCH", batch_id)
        self._written[snapshot_dir] = batch_id + 1
        for directory, superseded_at in list(self._written.items()):
            if previous_snapshot and superseded_at <= previous_snapshot[1]:
                files.remove(spark, directory)
                del self._written[directory]

    def read(self, spark: SparkSession) -> DataFrame:
        versions = self._changes.batches(spark)
        if snapshot := self._snapshot(spark):
            directory, last_batch_id = snapshot
            base = (
                spark.read.schema(self._changes.schema)
                .parquet(directory)
                .withColumn("batch", F.lit(last_batch_id))
            )
            versions = base.unionByName(versions.filter(F.col("batch") > last_batch_id))
        values = F.struct(
            DELETED, *(name for name in self.schema.names if name not in self.keys)
        )
        latest = versions.groupBy(*self.keys).agg(
            F.max_by(values, "batch").alias("latest")
        )
        return (
            latest.select(*self.keys, "latest.*")
            .filter(~F.col(DELETED).eqNullSafe(True))
            .select(self.schema.names)
        )
