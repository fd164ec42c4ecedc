"""Execution helpers for the shared working directory, checkpointing, partition sizing and concurrent jobs."""

import ctypes
import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextlib import contextmanager

from numpy.linalg import lapack_lite
from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from msgsift.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Minimum and maximum number of messages per partition before they are exploded into terms.
_EXPLODE_PARTITION_ROW_BOUNDS = (250, 25_000)
# Checkpoint directories and broadcasts created in each thread's innermost `scratch` block, keyed by thread ID.
_scratch_items: dict[int, list[str | Broadcast]] = {}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="msgsift-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir`, defaulting to a unique path under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/msgsift-{uuid.uuid4().hex}"


def _register_scratch_dir(df: DataFrame, path: str) -> DataFrame:
    df._stored_in = path
    _scratch_items.get(threading.get_ident(), []).append(path)
    return df


def cleanup_shuffle_files(df: DataFrame) -> None:
    """Delete a computed DataFrame's shuffle files, which Spark would otherwise keep until garbage collection."""
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so it survives executor loss, then delete its shuffle files."""
    get_shared_dir(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    cleanup_shuffle_files(frame)
    return _register_scratch_dir(
        checkpointed_df,
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
    )


def materialize_columns(frame: DataFrame) -> DataFrame:
    """Like `materialize`, but use Parquet, which is much smaller and faster to scan for many short rows.

    The files are written under the checkpoint directory, but Spark's ContextCleaner does not track them.
    Only an enclosing `scratch` block deletes them.
    """
    spark = frame.sparkSession
    get_shared_dir(spark)
    path = f"{spark.sparkContext.getCheckpointDir()}/rdd-{uuid.uuid4().hex}"
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        frame.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
    return _register_scratch_dir(spark.read.schema(frame.schema).parquet(path), path)


def scratch_broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Create a broadcast variable that is destroyed when this thread's `scratch` block, if any, exits."""
    broadcast_var = spark.sparkContext.broadcast(value)
    _scratch_items.get(threading.get_ident(), []).append(broadcast_var)
    return broadcast_var


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], None]]:
    """On exit, delete the data this thread materialized in the block. It cannot be read afterwards.

    Yields a function that excludes a DataFrame from cleanup, transferring it to the enclosing block if there is one.
    """
    thread_id = threading.get_ident()
    outer_resources, _scratch_items[thread_id] = _scratch_items.get(thread_id), []

    def retain(df: DataFrame) -> None:
        _scratch_items[thread_id].remove(path := df._stored_in)
        if outer_resources is not None:
            outer_resources.append(path)

    try:
        yield retain
    finally:
        resources = _scratch_items.pop(thread_id)
        if outer_resources is not None:
            _scratch_items[thread_id] = outer_resources
        for resource in resources:
            if isinstance(resource, Broadcast):
                resource.destroy()
            else:
                files.remove(spark, resource)


@contextmanager
def arrow_batches_of(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Limit Arrow batches to about `n_bytes`, regardless of row size, for jobs started in the block."""
    previous_value = spark.conf.get(_BATCH_BYTES_SETTING)
    spark.conf.set(_BATCH_BYTES_SETTING, n_bytes)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_SETTING, previous_value)


@contextmanager
def job_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Override session settings for jobs started in the block, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse in an iterative job and unpersist it on exit."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def is_small_scan(df: DataFrame) -> bool:
    """Return whether a scan is too small to use every core. Its rows may even all be in a single split."""
    return df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are not shuffled."""
    return df.repartition(scan_partition_count(df)) if is_small_scan(df) else df


def scan_partition_count(df: DataFrame) -> int:
    """Return the scan's partition count or the default parallelism, whichever is greater."""
    return max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )


def partition_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition materialized messages by key before they are exploded into terms.

    Downstream per-message aggregations, windows and joins reuse this partitioning instead of shuffling
    a few hundred terms per message. The partition count is explicit because adaptive query execution
    would size the partitions by their pre-explode byte size.
    """
    return df.repartition(explode_partition_count(df), *keys)


def explode_partition_count(df: DataFrame) -> int:
    return partition_count(df.sparkSession, df.count(), *_EXPLODE_PARTITION_ROW_BOUNDS)


def partition_count(
    spark: SparkSession, n_rows: int, min_rows: int, max_rows: int
) -> int:
    """Return a partition count of one per core, adjusted to target `min_rows` to `max_rows` rows per partition."""
    parallelism = min(spark.sparkContext.defaultParallelism, n_rows // min_rows)
    return max(1, parallelism, math.ceil(n_rows / max_rows))


def resize_partitions(df: DataFrame, n_partitions: int) -> DataFrame:
    """Resize a materialized DataFrame to `n_partitions`, shuffling only to increase the partition count."""
    needs_shuffle = n_partitions > df.rdd.getNumPartitions()
    return df.repartition(n_partitions) if needs_shuffle else df.coalesce(n_partitions)


@contextmanager
def _single_threaded_blas() -> Iterator[None]:
    """Limit OpenBLAS to one thread. Its idle threads busy-wait, using most of the CPU under concurrent callers."""
    set_threads = getattr(
        ctypes.CDLL(lapack_lite.__file__),
        "openblas_set_num_threads_local",
        lambda count: count,
    )
    previous_count = set_threads(1)
    try:
        yield
    finally:
        set_threads(previous_count)


def run_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, max_workers: int
) -> list:
    """Apply `func`, which submits Spark jobs, to the items concurrently. A failure cancels pending calls."""
    items = list(items)
    if max_workers <= 1 or len(items) <= 1:
        return [func(item) for item in items]
    with _single_threaded_blas(), ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            for future in as_completed(futures):
                future.result()
        finally:
            pool.shutdown(cancel_futures=True)
    return [future.result() for future in futures]
