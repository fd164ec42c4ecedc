"""Stream Parquet files from a landing directory, and replay stored tables as file streams."""

from pyspark.sql import DataFrame, SparkSession

from msgsift.sources import files
from msgsift.sources.sinks import publish_table
from msgsift.sources.tables import SCHEMAS

REPLAY_BATCHES = 3

# Rows can arrive arbitrarily late, so keys are never evicted. Use RocksDB to keep this unbounded state on disk.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Session settings that are not registered with Spark, so `isModifiable` returns False for them.
_UNLISTED_SETTING_PREFIXES = (
    "spark.msgsift.",
    "spark.sql.streaming.stateStore.rocksdb.",
)


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    files_per_batch: int,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream the files in a landing directory using a standard table's declared schema.

    The stream uses a separate session that inherits the caller's settings, with `STATE_SETTINGS` as defaults.
    """
    settings = STATE_SETTINGS | spark.conf.getAll
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    session = spark.newSession()
    for name, value in settings.items() - session.conf.getAll.items():
        if session.conf.isModifiable(name) or name.startswith(
            _UNLISTED_SETTING_PREFIXES
        ):
            session.conf.set(name, value)
    return (
        session.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def replay(
    source_df: DataFrame,
    table_name: str,
    landing_dir: str,
    n_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table in micro-batches for a backfill. Rows are unchanged, but order is not guaranteed.

    The rows are written to `landing_dir` once; a restart with the same directory reads the same files.
    """
    spark = source_df.sparkSession
    files_per_batch = max(
        spark.sparkContext.defaultParallelism,
        source_df.rdd.getNumPartitions() // n_batches,
    )
    if not files.is_published(spark, landing_dir):
        publish_table(source_df.repartition(files_per_batch * n_batches), landing_dir)
    return read_landing_stream(
        spark,
        files.current_version(spark, landing_dir),
        table_name,
        files_per_batch,
        files_per_batch,
    )
