"""Tests that tasks process history files in small batches. All histories are synthetic."""

import json

import pyarrow as pa
import pytest

from msgsift.operators import history
from msgsift.sources.tables import SCHEMAS, create_local_df
from msgsift.streaming import jobs

LARGE_JSON_CONTENT = json.dumps({"model": {"hash": {"note": "x" * 300_000}}})
FILES = {"output_dir": list(map(str, range(20))), "content": [LARGE_JSON_CONTENT] * 20}


@pytest.fixture
def batch_functions(spark, monkeypatch):
    df_class = type(spark.range(0))
    captured_funcs = []
    map_in_arrow = df_class.mapInArrow

    def spy_map_in_arrow(df, func, schema):
        captured_funcs.append(func)
        return map_in_arrow(df, func, schema)

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    return captured_funcs


def test_parses_files_in_small_batches(spark, batch_functions):
    history.stored_entries(create_local_df(spark, [], SCHEMAS["history_files"]))
    parsed_batches = list(batch_functions[0]([pa.record_batch(FILES)]))
    assert max(map(len, parsed_batches)) <= 4
    assert (
        pa.Table.from_batches(parsed_batches)["output_dir"].to_pylist()
        == FILES["output_dir"]
    )


def test_merges_files_in_small_batches(spark, batch_functions):
    history.merge_into_files(
        *(
            create_local_df(spark, [], SCHEMAS[name])
            for name in ("history_files", "run_results")
        )
    )
    merged_batches = list(
        batch_functions[0]([pa.record_batch(FILES | {"changes": [None] * 20})])
    )
    assert max(map(len, merged_batches)) <= 4
    assert pa.Table.from_batches(merged_batches).to_pydict() == FILES


def test_stream_bootstrap_parses_files_in_small_batches(
    spark, batch_functions, tmp_path
):
    results_stream = spark.readStream.schema(SCHEMAS["run_results"]).parquet(
        str(tmp_path)
    )
    jobs.history_upsert(
        results_stream,
        f"{tmp_path}/history",
        create_local_df(spark, [], SCHEMAS["history_files"]),
    )
    parsed_batches = list(batch_functions[0]([pa.record_batch(FILES)]))
    assert max(map(len, parsed_batches)) <= 4
    assert (
        pa.Table.from_batches(parsed_batches)["output_dir"].to_pylist()
        == FILES["output_dir"]
    )


def test_stream_bootstrap_limits_arrow_input_batch_size(spark, tmp_path, monkeypatch):
    batch_sizes = []
    stored_entries = history.stored_entries
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"

    def count_batch_rows(batches):
        yield pa.record_batch({"n": list(map(len, batches))})

    def spy_stored_entries(histories):
        batch_sizes.extend(
            row.n
            for row in histories.mapInArrow(count_batch_rows, "n bigint").collect()
        )
        return stored_entries(histories)

    monkeypatch.setattr(history, "stored_entries", spy_stored_entries)
    results_stream = spark.readStream.schema(SCHEMAS["run_results"]).parquet(
        str(tmp_path)
    )
    initial_limit = spark.conf.get(conf_key)
    job = jobs.history_upsert(
        results_stream,
        f"{tmp_path}/history",
        spark.createDataFrame(pa.table(FILES)).coalesce(1),
    )
    assert (
        max(batch_sizes) <= 4
        and sum(batch_sizes) == job.read(spark).count() == 20
        and spark.conf.get(conf_key) == initial_limit
    )
