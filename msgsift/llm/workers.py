"""Helpers for Python workers: size-bounded batches, per-worker caching and shared filesystem access."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str | int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding at most `SLICE_BYTES` of a string or binary column, plus one row."""
    for batch in batches:
        slice_ids = (
            np.cumsum(
                pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
            )
            // SLICE_BYTES
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def release_memory() -> None:
    """Release unused Arrow and NumPy memory to the OS.

    Workers are reused, so each allocator would otherwise retain its peak allocation.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply a memory-intensive function with `mapInArrow`, releasing unused memory at the end of each task."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(apply, schema)


def replace_column(
    df: DataFrame,
    column: str,
    schema: str,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
) -> DataFrame:
    """Replace a string or binary column with the columns in `schema`, overwriting any with the same names."""
    added_schema = StructType.fromDDL(schema)
    input_df = df.drop(*(name for name in added_schema.names if name != column))
    passthrough_schema = input_df.drop(column).schema
    col_idx = input_df.columns.index(*input_df.select(column).columns)
    names = passthrough_schema.names + added_schema.names

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, col_idx):
            yield pa.record_batch(
                [*batch.remove_column(col_idx).columns, *compute(batch[col_idx])], names
            )

    # Rename columns to their positions because `mapInArrow` cannot accept input names that need quoting.
    return map_batches(
        input_df.toDF(*map(str, range(len(input_df.columns)))),
        apply,
        StructType([*passthrough_schema, *added_schema]),
    )


def cache_per_worker[Payload, Built](
    spark: SparkSession, payload: Payload, build: Callable[[Payload], Built]
) -> Callable[[], Built]:
    """Broadcast a plain-data payload and return a getter that builds an object from it once per worker process."""
    broadcast = spark.sparkContext.broadcast({"payload": payload})

    def get_or_build() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["payload"])
        return broadcast.value["built"]

    return get_or_build


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a qualified Hadoop path, URL-encoding it and mapping `s3a` to `s3`."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def create_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None)


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)
