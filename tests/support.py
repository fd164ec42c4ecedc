"""Helpers for loading test tables and comparing results."""

import math
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from msgsift.runtime import get_shared_dir
from msgsift.sources.tables import SCHEMAS


class Tables:
    """A directory of the standard Parquet tables, readable without Spark."""

    def __init__(self, data_dir: Path):
        self.path = str(data_dir)

    def arrow(self, name: str) -> pa.Table:
        return pq.read_table(f"{self.path}/{name}.parquet")

    @cache
    def __getitem__(self, name: str) -> list[dict]:
        return self.arrow(name).to_pylist()

    def replaced(
        self, output_dir: Path, rows_by_table: dict[str, list[dict]]
    ) -> "Tables":
        for name in SCHEMAS:
            table = pa.Table.from_pylist(
                rows_by_table.get(name, self[name]), self.arrow(name).schema
            )
            pq.write_table(table, output_dir / f"{name}.parquet")
        return Tables(output_dir)

    def extended(
        self, output_dir: Path, rows_by_table: dict[str, list[dict]]
    ) -> "Tables":
        return self.replaced(
            output_dir,
            {name: self[name] + rows for name, rows in rows_by_table.items()},
        )

    def inbox_texts(self) -> dict[int, str | None]:
        return {row["inbox_id"]: row["text"] for row in self["inbox"]}

    def labelled(self) -> list[dict]:
        return [row for row in self["corpus_rows"] if row["v1"] in ("ham", "spam")]


@contextmanager
def session_settings(spark, settings: dict):
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def list_checkpoint_dirs(spark) -> set[Path]:
    """Return the checkpoint directories of the materialized DataFrames currently on disk."""
    get_shared_dir(spark)
    return set(
        Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).glob("rdd-*")
    )


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _values_equal(one, other) -> bool:
    if isinstance(one, (list, tuple)) and isinstance(other, (list, tuple)):
        return len(one) == len(other) and all(map(_values_equal, one, other))
    if isinstance(one, dict) and isinstance(other, dict):
        return _values_equal(list(one.items()), list(other.items()))
    if isinstance(one, float) and isinstance(other, (int, float)):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def _normalize_timestamps(row: Iterable) -> tuple:
    return tuple(
        (
            value.replace(tzinfo=value.tzinfo or timezone.utc)
            if isinstance(value, datetime)
            else value
        )
        for value in row
    )


def assert_rows(
    df: DataFrame, expected: Iterable[Iterable], n_key_cols: int = 1
) -> None:
    """Assert that `df` has exactly the expected rows, in any order. The first `n_key_cols` columns must form a unique key."""
    actual, expected = [
        _normalize_timestamps(row.values()) for row in collect_rows(df)
    ], list(map(_normalize_timestamps, expected))
    actual_by_key = {row[:n_key_cols]: row for row in actual}
    assert actual_by_key.keys() == {row[:n_key_cols] for row in expected}
    assert len(actual) == len(expected) == len(actual_by_key)
    mismatches = [
        (actual_by_key[row[:n_key_cols]], row)
        for row in expected
        if not _values_equal(actual_by_key[row[:n_key_cols]], row)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, such as {str(mismatches[0])[:2000]}"


def to_sparse_table(matrix: np.ndarray, **columns) -> pa.Table:
    """Convert a dense matrix to a table of sparse term vectors, using the row index as `id`."""
    indices = pa.array([np.flatnonzero(row) for row in matrix], pa.list_(pa.int64()))
    weights = pa.array(
        [row[row != 0].astype(np.float32) for row in matrix], pa.list_(pa.float32())
    )
    return pa.table(
        {
            "id": np.arange(len(matrix)),
            "indices": indices,
            "weights": weights,
            **columns,
        }
    )


def collect_matrix(df: DataFrame, key_col: str, value_col: str) -> np.ndarray:
    """Collect `value_col` into a NumPy array, sorted by `key_col`."""
    return np.array(
        df.select(key_col, value_col).toArrow().sort_by(key_col)[value_col].to_pylist()
    )
