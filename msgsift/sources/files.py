"""Read and write small files on any Hadoop file system: settings, summaries and version pointers."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

_VERSION_POINTER_FILE = "_CURRENT"


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path for `path`. Local files skip checksums so they can be edited."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getUri().getScheme() == "file":
        (fs,) = fs.getChildFileSystems() or [fs]
    return fs, hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark reports it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def modified_at(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories the caller created."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode(errors="replace")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write to a temporary file next to the target, then rename it so readers never see a partial write."""
    fs, target_path = _get_fs_and_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, target_path):
        # HDFS and object stores require an explicit OVERWRITE option to rename onto an existing file.
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(
            fs.getUri(), spark._jsc.hadoopConfiguration()
        )
        file_context.rename(temp_path, target_path, options)


def read_json(spark: SparkSession, path: str):
    return json.loads(read_text(spark, path))


def write_json(spark: SparkSession, path: str, document: object) -> None:
    write_text(spark, path, json.dumps(document, indent=2))


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new version directory under `path` and commit it as the current version if the block succeeds.

    On failure, the previous version remains current. This function never deletes old versions.
    """
    version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    yield f"{path}/{version}"
    write_text(spark, f"{path}/{_VERSION_POINTER_FILE}", version)


def is_published(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/{_VERSION_POINTER_FILE}")


def current_version(spark: SparkSession, path: str) -> str:
    """Return the version directory most recently committed by `publishing`."""
    return f"{path}/{read_text(spark, f'{path}/{_VERSION_POINTER_FILE}').strip()}"
