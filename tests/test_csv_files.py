"""Tests for CSV ingestion. All malformed files are synthetic."""

import random

import pytest
from msgsift.plans import corpus, streams
from msgsift.sources.sinks import read_published
from tests import brute_force
from tests.support import assert_rows, session_settings


def parse_csv_files(tables):
    for file in tables["corpus_files"]:
        header, *records = brute_force.parse_csv_records(file["content"]) or [[]]
        yield file, header, records


def select_csv_columns(tables, required_columns, normalize_header):
    for file, header, records in parse_csv_files(tables):
        columns = normalize_header(header)
        if set(required_columns) <= set(columns):
            for row_no, fields in enumerate(records, 1):
                padded = fields + [""] * len(columns)
                yield file["file_id"], row_no, *(
                    padded[columns.index(name)] or None for name in required_columns
                )


def as_target(header):
    return [{"v1": "target", "v2": "text"}.get(name, name) for name in header]


def find_missing_columns(header):
    return [name for name in ("target", "text") if name not in as_target(header)]


def expected_rejected_files(tables):
    return [
        (file["file_id"], file["file_path"], missing_columns)
        for file, header, _ in parse_csv_files(tables)
        if (missing_columns := find_missing_columns(header))
    ]


def test_loads_records_and_reports_rejected_files(spark, tables, tmp_path):
    assert_rows(
        corpus.load_corpus_csv(spark, tables.path, str(tmp_path)),
        select_csv_columns(tables, ["text", "target"], as_target),
        2,
    )
    assert_rows(
        read_published(spark, f"{tmp_path}/rejected_files"),
        expected_rejected_files(tables),
    )


def test_stream_ingests_records_and_quarantines_invalid_files(spark, tables, tmp_path):
    expected = [
        (*row, brute_force.cleaned(row[2])[1])
        for row in select_csv_columns(tables, ["text", "target"], as_target)
    ]
    assert_rows(
        streams.stream_ingest_csv(spark, tables.path, str(tmp_path)), expected, 2
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/ingest_uploads/quarantine").drop("batch"),
        expected_rejected_files(tables),
    )


def test_file_check_reports_missing_columns_and_record_counts(spark, tables):
    expected = [
        (
            file["file_id"],
            file["file_path"],
            find_missing_columns(header),
            not find_missing_columns(header),
            len(records),
        )
        for file, header, records in parse_csv_files(tables)
    ]
    assert_rows(corpus.corpus_file_check(spark, tables.path), expected)


def test_light_model_loader_drops_records_with_nulls(spark, tables):
    def normalize_header(header):
        aliases = (
            {"v1": "label", "v2": "text"} if "v1" in header and "v2" in header else {}
        )
        return [aliases.get(name, name) for name in header]

    expected = [
        row
        for row in select_csv_columns(tables, ["text", "label"], normalize_header)
        if None not in row
    ]
    assert_rows(corpus.load_corpus_dropna(spark, tables.path), expected, 2)


def test_overflow_records(spark, tables):
    columns = ["v1", "v2", "c2", "c3", "c4"]
    records = select_csv_columns(
        tables,
        columns,
        lambda header: columns if header == ["v1", "v2", "", "", ""] else [],
    )
    assert_rows(
        corpus.overflow_records(spark, tables.path),
        [row for row in records if row[-1]],
        2,
    )


@pytest.fixture(params=[23, 1 << 20])
def any_split_size(spark, request):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield
