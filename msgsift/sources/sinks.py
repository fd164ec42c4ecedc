"""Distributed writers. Each reads back and returns its output to avoid recomputation downstream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from msgsift.runtime import materialize
from msgsift.sources import files


def publish_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Write a new version of a table. Readers see the previous version until the write is committed."""
    spark = df.sparkSession
    with files.publishing(spark, path) as version_dir:
        df.write.partitionBy(*partition_by).format(file_format).save(version_dir)
    return (
        spark.read.schema(df.schema)
        .format(file_format)
        .load(version_dir)
        .select(df.columns)
    )


def read_published(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the current version of a table written by `publish_table`."""
    return spark.read.format(file_format).load(files.current_version(spark, path))


def write_per_run(reports: DataFrame, path: str, file_format: str = "csv") -> DataFrame:
    """Write CSV or JSON reports partitioned by `run_id`, using dynamic partition overwrite.

    Partitions for other runs are preserved but excluded from the returned DataFrame.
    """
    reports = materialize(reports)
    reports.write.partitionBy("run_id").save(
        path,
        file_format,
        mode="overwrite",
        partitionOverwriteMode="dynamic",
        header=True,
    )
    all_reports = reports.sparkSession.read.load(
        path, file_format, reports.schema, header=True
    )
    return all_reports.join(
        reports.select("run_id").distinct(), "run_id", "left_semi"
    ).select(reports.columns)
