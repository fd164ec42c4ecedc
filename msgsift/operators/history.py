"""Parse stored metrics histories into typed entries and upsert new run results into them."""

import json
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from msgsift.config import CONFUSION_COUNTS, METRICS
from msgsift.functions.measures import finite_or_null
from msgsift.functions.settings import settings_json, short_hash
from msgsift.sources.history_files import (
    LEGACY,
    NESTED,
    UNKNOWN_MODEL,
    iter_file_batches,
    to_nested_history,
    parse_histories,
    upsert_entry,
    utc_now,
)

ENTRY_KEY = ("output_dir", "model_name", "config_hash")
MODE_FIELDS = ("preprocessing_mode", "vectorizer_mode")
ALL_FIELDS = (
    *MODE_FIELDS,
    "svd_components",
    *METRICS,
    "threshold",
    *CONFUSION_COUNTS,
    "recorded_at",
)
_ENTRY_VALUES = ("result_id", "recorded_at", *METRICS, "entry")
_FILE_SCHEMA = pa.schema({"output_dir": pa.string(), "content": pa.string()})


def check_histories(histories: DataFrame) -> DataFrame:
    """Report each file's format (nested, legacy or unreadable) and its counts of parsed and skipped entries."""
    n_entries = F.size("entries").cast("bigint").alias("n_entries")
    return parse_histories(histories).select(
        "output_dir", "kind", n_entries, "n_skipped"
    )


def flatten(histories: DataFrame, fields: Sequence[str] = ALL_FIELDS) -> DataFrame:
    """Flatten nested files to one row per entry, with its key, 1-based `entry_no` in file order, and `fields`."""
    nested = parse_histories(histories, fields).where(F.col("kind") == NESTED)
    entries = nested.select(
        "output_dir", F.posexplode("entries").alias("place", "entry")
    )
    numbered = entries.select(
        "output_dir", (F.col("place") + 1).alias("entry_no"), "entry.*"
    )
    return numbered.select(*ENTRY_KEY, "entry_no", *fields)


def _json_object(key: Column, value_json: Column) -> Column:
    """Build the JSON object `{key: value}` from an already serialized value."""
    quoted_key = F.regexp_replace(F.to_json(F.array(key)), r"^\[|\]\z", "")
    return F.format_string("{%s: %s}", quoted_key, value_json)


def migrate_legacy(histories: DataFrame) -> DataFrame:
    """Return one row per legacy file with its entry fields, backfill flags and `content` in the nested format."""
    parsed = parse_histories(
        histories,
        ("hash_added", "time_added", "recorded_at", *METRICS),
        whole_entries=True,
    )
    entries = parsed.where(F.col("kind") == LEGACY).select(
        "output_dir", F.inline("entries")
    )
    content = _json_object(
        F.col("model_name"), _json_object(F.col("config_hash"), F.col("entry"))
    )
    return entries.withColumn("content", content).drop("entry")


def stored_entries(histories: DataFrame) -> DataFrame:
    """Return the entries of nested and legacy files, with a null `result_id` and the full JSON in `entry`."""
    parsed = parse_histories(histories, ("recorded_at", *METRICS), whole_entries=True)
    entries = parsed.select(
        "output_dir", F.inline("entries"), F.lit(None).cast("bigint").alias("result_id")
    )
    return entries.select(*ENTRY_KEY, *_ENTRY_VALUES)


def _iso_utc(timestamp_col: str) -> Column:
    """Format a timestamp as ISO 8601 in UTC, regardless of the session time zone."""
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"}
    return F.btrim(F.to_json(F.array(timestamp_col), options), F.lit('["]'))


def results_to_entries(results: DataFrame) -> DataFrame:
    """Convert run results to the `stored_entries` schema. Supports streaming DataFrames."""
    keyed = results.withColumns(
        {
            "config": settings_json("config"),
            "model_name": F.coalesce("model_name", F.lit(UNKNOWN_MODEL)),
            "recorded_at_utc": _iso_utc("recorded_at"),
            **{name: finite_or_null(F.col(name)) for name in METRICS},
        }
    ).withColumn("config_hash", short_hash("config"))
    fields = (
        "model_name",
        *MODE_FIELDS,
        *METRICS,
        "threshold",
        "confusion_matrix_threshold",
    )
    fields_json = F.to_json(
        F.struct(*fields, "config_hash", "recorded_at_utc"),
        {"ignoreNullFields": "false"},
    )
    # Embed the config JSON verbatim so it matches the string that was hashed.
    entry = F.concat(
        F.lit('{"config":'), "config", F.lit(","), F.substr(fields_json, F.lit(2))
    )
    return keyed.withColumn("entry", entry).select(*ENTRY_KEY, *_ENTRY_VALUES)


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry per key, preferring run results to stored entries. Supports streaming DataFrames."""
    precedence = F.struct(F.col("result_id").isNotNull(), "recorded_at", "result_id")
    latest = entries.groupBy(*ENTRY_KEY).agg(
        F.max_by(F.struct(*_ENTRY_VALUES), precedence).alias("latest")
    )
    return latest.select(*ENTRY_KEY, "latest.*")


def upsert(entries: DataFrame, results: DataFrame) -> DataFrame:
    """Upsert run results into the output of `stored_entries` or of a previous upsert."""
    return get_latest_entries(entries.unionByName(results_to_entries(results)))


def merge_into_files(histories: DataFrame, results: DataFrame) -> DataFrame:
    """Upsert results into each directory's nested history in reporting order, returning `output_dir, content`.

    Results are deduplicated by entry key before the join, so a task holds no more than the document it
    writes, no matter how many times a directory's runs were reported.
    """
    now = utc_now()
    sort_key = F.struct("recorded_at", "result_id")
    entry_aggs = F.min(sort_key).alias("first_reported"), F.max_by(
        "entry", sort_key
    ).alias("entry")
    per_entry = results_to_entries(results).groupBy(*ENTRY_KEY).agg(*entry_aggs)
    change = F.struct(
        "first_reported", F.array("model_name", "config_hash", "entry").alias("change")
    )
    per_dir = per_entry.groupBy("output_dir").agg(
        F.sort_array(F.collect_list(change))["change"].alias("changes")
    )

    def apply_changes(
        output_dir: str, content: str | None, changes: list | None
    ) -> dict:
        history = to_nested_history(content or "", now)
        for model_name, config_hash, entry in changes or ():
            upsert_entry(history, model_name, config_hash, json.loads(entry))
        return {"output_dir": output_dir, "content": json.dumps(history)}

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_file_batches(batches):
            yield pa.RecordBatch.from_pylist(
                [apply_changes(**row) for row in rows], _FILE_SCHEMA
            )

    joined = histories.join(per_dir, "output_dir", "full")
    return joined.select("output_dir", "content", "changes").mapInArrow(
        merge_batches, from_arrow_schema(_FILE_SCHEMA)
    )
