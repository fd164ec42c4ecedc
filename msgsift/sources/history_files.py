"""Metrics histories: one JSON document per output directory, `{model name: {config hash: entry}}`.

Legacy files contain a single top-level entry, and any file may be truncated or manually edited. Spark's JSON
functions either reject unquoted NaN and lose key order (`parse_json`) or cannot distinguish strings from other
types (`from_json`), so documents are parsed with Python's `json` module in Arrow batches.
"""

import json
import math
import re
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from msgsift.config import CONFUSION_COUNTS, METRICS, settings_hash
from msgsift.functions.arrow import split_batch
from msgsift.sources.tables import is_table_path

HISTORY_FILE = "metrics.json"
NESTED = "nested"
LEGACY = "legacy"
UNREADABLE = "unreadable"
UNKNOWN_MODEL = "unknown_model"

# Approximate limit on text parsed per batch, since parsed JSON uses many times more memory than its source.
MAX_BYTES_PER_BATCH = 1 << 20
_DECIMAL = re.compile(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)


def _parse_integer(digits: str) -> int | float:
    """Parse an integer, mapping oversized ones to infinity so Python's digit limit does not fail the whole file."""
    return int(digits) if len(digits) < 4_000 else math.inf


def _as_string(value: object) -> str | None:
    """Replace lone surrogates, which JSON allows but UTF-8 cannot encode. Return None for non-strings."""
    return value.encode(errors="replace").decode() if isinstance(value, str) else None


def _as_int64(value: object) -> int | None:
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def _as_finite_float(value: object) -> float | None:
    if type(value) is int or (isinstance(value, str) and _DECIMAL.fullmatch(value)):
        value = float(str(value))
    return value if isinstance(value, float) and math.isfinite(value) else None


def _as_utc_timestamp(value: object) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(value)
        return timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc).astimezone(
            timezone.utc
        )
    except (TypeError, ValueError, OverflowError):
        return None


class EntryField(NamedTuple):
    type: pa.DataType
    read: Callable[[dict], object]


def _make_entry_field(
    data_type: pa.DataType, convert: Callable, name: str, inside: str | None = None
) -> EntryField:
    def read_field(entry: dict) -> object:
        parent = entry.get(inside) if inside else entry
        return convert(parent.get(name)) if isinstance(parent, dict) else None

    return EntryField(data_type, read_field)


# Typed fields of a history entry. Values that cannot be converted become null.
ENTRY_FIELDS = {
    **{
        name: _make_entry_field(pa.string(), _as_string, name)
        for name in ("preprocessing_mode", "vectorizer_mode")
    },
    **{
        name: _make_entry_field(pa.float64(), _as_finite_float, name)
        for name in (*METRICS, "threshold")
    },
    **{
        name: _make_entry_field(
            pa.int64(), _as_int64, name, inside="confusion_matrix_threshold"
        )
        for name in CONFUSION_COUNTS
    },
    "svd_components": _make_entry_field(
        pa.int64(), _as_int64, "svd_components", inside="config"
    ),
    "recorded_at": _make_entry_field(
        pa.timestamp("us", "UTC"), _as_utc_timestamp, "recorded_at_utc"
    ),
    "hash_added": EntryField(
        pa.bool_(), lambda entry: not _as_string(entry.get("config_hash"))
    ),
    "time_added": EntryField(pa.bool_(), lambda entry: "recorded_at_utc" not in entry),
}


def utc_now() -> str:
    return datetime.now(timezone.utc).isoformat()


def parse_history(content: str) -> tuple[str, dict]:
    """Return a history file's format and nested content. A legacy entry is keyed by model name and config hash."""
    try:
        document = json.loads(content, parse_int=_parse_integer)
    except (ValueError, RecursionError):
        document = None
    match document:
        case {"model_name": model_name, "config": settings}:
            config_hash = _as_string(document.get("config_hash")) or settings_hash(
                settings
            )
            return LEGACY, {
                model_name if isinstance(model_name, str) else UNKNOWN_MODEL: {
                    config_hash: document
                }
            }
        case dict():
            return NESTED, document
        case _:
            return UNREADABLE, {}


def fill_legacy_entry(entry: dict, config_hash: str, now: str) -> dict:
    """Return a copy of a legacy entry with the config hash and timestamp that nested entries have."""
    return entry | {
        "config_hash": config_hash,
        "recorded_at_utc": entry.get("recorded_at_utc", now),
    }


def to_nested_history(content: str, now: str) -> dict:
    """Parse a history file into the nested format, migrating legacy files. Return an empty dict if unreadable."""
    history_format, history = parse_history(content)
    if history_format == LEGACY:
        for runs in history.values():
            runs.update(
                {key: fill_legacy_entry(entry, key, now) for key, entry in runs.items()}
            )
    return history


def upsert_entry(history: dict, model_name: str, config_hash: str, entry: dict) -> None:
    """Upsert an entry in place by model name and config hash.

    Existing keys keep their position, even if their value was not a JSON object. New keys are appended.
    """
    if not isinstance(history.get(model_name), dict):
        history[model_name] = {}
    history[model_name][config_hash] = entry


def read_history_files(spark: SparkSession, path: str) -> DataFrame:
    """Read `output_dir` and `content` from a Parquet table of histories or all history files under a directory."""
    if is_table_path(path):
        return spark.read.parquet(path).select("output_dir", "content")
    files_df = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter=HISTORY_FILE
    )
    return files_df.select(
        F.regexp_replace("path", "/[^/]*$", "").alias("output_dir"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
    )


def iter_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Split Arrow batches with a `content` column into size-limited chunks, yielding each as a list of dicts."""
    for batch in batches:
        extra_bytes_per_row = batch.drop_columns("content").nbytes // max(1, len(batch))
        row_sizes = (
            pc.binary_length(batch["content"]).fill_null(0).to_numpy()
            + extra_bytes_per_row
        )
        for chunk in split_batch(batch, row_sizes, MAX_BYTES_PER_BATCH):
            yield chunk.to_pylist()


def parse_histories(
    histories: DataFrame, fields: Sequence[str] = (), whole_entries: bool = False
) -> DataFrame:
    """Parse each history file into a row of `output_dir`, `kind`, `n_skipped` and `entries` (in file order).

    Each entry contains `model_name`, `config_hash` and the requested `ENTRY_FIELDS`. If `whole_entries` is set,
    its JSON is also included as `entry`. Members that are not JSON objects are skipped and counted in `n_skipped`.
    """
    now = utc_now()
    readers = [ENTRY_FIELDS[name].read for name in fields]
    entry_type = pa.struct(
        [("model_name", pa.string()), ("config_hash", pa.string())]
        + [(name, ENTRY_FIELDS[name].type) for name in fields]
        + ([("entry", pa.string())] if whole_entries else [])
    )
    schema = pa.schema(
        {
            "output_dir": pa.string(),
            "kind": pa.string(),
            "n_skipped": pa.int64(),
            "entries": pa.list_(entry_type),
        }
    )

    def convert_entry(
        history_format: str, model_name: str, config_hash: str, entry: dict
    ) -> tuple:
        values = (
            _as_string(model_name),
            _as_string(config_hash),
            *[read(entry) for read in readers],
        )
        if not whole_entries:
            return values
        return *values, json.dumps(
            fill_legacy_entry(entry, config_hash, now)
            if history_format == LEGACY
            else entry
        )

    def parse_file(output_dir: str, content: str) -> dict:
        history_format, history = parse_history(content)
        models = {
            name: runs for name, runs in history.items() if isinstance(runs, dict)
        }
        members = [
            (name, key, entry)
            for name, runs in models.items()
            for key, entry in runs.items()
        ]
        entries = [
            convert_entry(history_format, *member)
            for member in members
            if isinstance(member[2], dict)
        ]
        n_skipped = len(history) - len(models) + len(members) - len(entries)
        return {
            "output_dir": output_dir,
            "kind": history_format,
            "n_skipped": n_skipped,
            "entries": entries,
        }

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_file_batches(batches):
            yield pa.RecordBatch.from_pylist(
                [parse_file(**row) for row in rows], schema
            )

    return histories.select("output_dir", "content").mapInArrow(
        parse_batches, from_arrow_schema(schema)
    )
