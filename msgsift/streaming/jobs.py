"""Streaming jobs. Each takes an input stream and a directory for its output tables and checkpoint.

No job sets a watermark: duplicates and late rows must be handled correctly regardless of delay, so that results
do not depend on batch size, arrival order or restarts. Rows are partially aggregated per task before reaching
the state store, which prevents hot keys from causing partition skew.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from msgsift.functions.arrow import arrow_function
from msgsift.functions.signals import SIGNALS
from msgsift.functions.terms import words_and_pairs
from msgsift.jobs.ingest import RECORD_KEY
from msgsift.models.classifier import SpamModel
from msgsift.operators import audit, corpus, history, metrics, settings
from msgsift.operators.features import add_signals
from msgsift.operators.preprocessing import add_clean_columns
from msgsift.operators.vectorize import MIN_DOCUMENTS, smooth_idf
from msgsift.runtime import arrow_batches_of, scan_partition_count
from msgsift.sources import csv_files, files, history_files
from msgsift.streaming.tables import DELETED, AppendTable, StreamJob, UpsertTable

_MICROSECONDS_PER_HOUR = 3_600_000_000
# Sentinel term added to every document. No text can produce it, so its frequency equals the document count.
_DOCUMENT_COUNT_TERM = ""


def _checkpointed_writer(stream_df: DataFrame, folder: str) -> DataStreamWriter:
    return stream_df.writeStream.option("checkpointLocation", f"{folder}/checkpoint")


def _build_upsert_job(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    folder: str,
    transform_on_read: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    """Build a job that upserts or deletes the groups changed by each micro-batch.

    `transform_on_read` is applied when the table is read.
    """
    table = UpsertTable(folder, aggregated_df.drop(DELETED).schema, keys)
    writer = (
        _checkpointed_writer(aggregated_df, folder)
        .outputMode("update")
        .foreachBatch(table.write)
    )
    return StreamJob(writer, lambda spark: transform_on_read(table.read(spark)))


@arrow_function("boolean")
def _is_first_in_batch(ids: pa.Array) -> pa.Array:
    return pc.equal(pc.index_in(ids, ids), np.arange(len(ids)))


def _deduplicate_inbox(inbox: DataFrame) -> DataFrame:
    """Deduplicate messages by `inbox_id`.

    Streaming deduplication shuffles all copies of a key to one task, so each Arrow batch is deduplicated first
    to limit skew. Only the IDs leave the JVM for that step.
    """
    return inbox.filter(_is_first_in_batch("inbox_id")).dropDuplicates(["inbox_id"])


def _select_unique_messages(inbox: DataFrame) -> DataFrame:
    return _deduplicate_inbox(inbox.select("inbox_id", "received_at", "text"))


def ingest_uploads(
    uploads: DataFrame, folder: str, encoding: str = csv_files.LATIN_1
) -> StreamJob:
    """Append cleaned records from incoming CSV files to `records`, and rejected files to `quarantine`."""

    def clean_records(records: DataFrame) -> DataFrame:
        return add_clean_columns(records).drop("clean")

    records_table = AppendTable(
        f"{folder}/records", clean_records(csv_files.records(uploads)).schema
    )
    quarantine_table = AppendTable(
        f"{folder}/quarantine", csv_files.rejected_uploads(uploads).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_table.write(
            csv_files.rejected_uploads(batch_df, encoding=encoding), batch_id
        )
        records = csv_files.records(batch_df, encoding=encoding)
        repartitioned_df = records.repartition(
            scan_partition_count(batch_df), *RECORD_KEY
        )
        records_table.write(clean_records(repartitioned_df), batch_id)

    return StreamJob(
        _checkpointed_writer(uploads, folder).foreachBatch(write_batch),
        records_table.read,
    )


def clean_messages(inbox: DataFrame, folder: str) -> StreamJob:
    """Deduplicate incoming messages and append their cleaned text and signal features to `messages`."""
    signals = add_signals(add_clean_columns(_select_unique_messages(inbox)))
    output_df = signals.select("inbox_id", "received_at", "clean", "clean_ph", *SIGNALS)
    path = f"{folder}/messages"
    writer = (
        _checkpointed_writer(output_df, folder).format("parquet").option("path", path)
    )
    return StreamJob(
        writer, lambda spark: spark.read.schema(output_df.schema).parquet(path)
    )


def score_messages(inbox: DataFrame, folder: str, model_path: str) -> StreamJob:
    """Deduplicate incoming messages, score them with a saved model and append the predictions to `verdicts`."""
    model = SpamModel.load(inbox.sparkSession, model_path)
    messages = _select_unique_messages(inbox)
    schema = (
        messages.drop("text").schema.add("score", "double").add("prediction", "string")
    )
    predictions_table = AppendTable(f"{folder}/verdicts", schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions_table.write(model.score(batch_df, ["inbox_id"]), batch_id)

    return StreamJob(
        _checkpointed_writer(messages, folder).foreachBatch(write_batch),
        predictions_table.read,
    )


def hourly_audit(inbox: DataFrame, folder: str) -> StreamJob:
    """Maintain text audit aggregates per UTC hour of `sent_at`, falling back to `received_at` when it is null."""
    event_micros = F.unix_micros(F.coalesce("sent_at", "received_at"))
    hourly_df = inbox.withColumn(
        "hour_start",
        F.timestamp_micros(
            event_micros - F.pmod(event_micros, F.lit(_MICROSECONDS_PER_HOUR))
        ),
    )
    audit_flags = _deduplicate_inbox(audit.flag_inbox_messages(hourly_df, "hour_start"))
    return _build_upsert_job(
        audit.summarize_audit_flags(audit_flags, "hour_start"), ["hour_start"], folder
    )


def training_set(raw_corpus: DataFrame, folder: str) -> StreamJob:
    """Deduplicate the corpus by text, keeping the first row. Texts with conflicting labels are permanently deleted."""
    grouped_df = corpus.group_by_text(corpus.merge_overflow(raw_corpus))
    n_copies = F.col("n_rows").alias("n_copies")
    is_invalid = ~corpus.is_valid_for_training()
    return _build_upsert_job(
        grouped_df.select(
            "msg_id", "target", "text", n_copies, is_invalid.alias(DELETED)
        ),
        ["text"],
        folder,
    )


def vocabulary(raw_corpus: DataFrame, folder: str) -> StreamJob:
    """Maintain document frequencies for word unigrams and bigrams, along with the total document count.

    Each new document changes every term's IDF, so IDF is computed on read rather than stored.
    """
    terms = F.array_append(
        F.array_distinct(words_and_pairs("clean_ph")), _DOCUMENT_COUNT_TERM
    )
    occurrences = add_clean_columns(corpus.select_messages(raw_corpus)).select(
        F.explode(terms).alias("term")
    )

    def filter_terms_and_add_idf(frequencies: DataFrame) -> DataFrame:
        is_sentinel = F.col("term") == _DOCUMENT_COUNT_TERM
        n_documents = frequencies.filter(is_sentinel).select("df").scalar()
        frequent_terms = frequencies.filter(
            ~is_sentinel & (F.col("df") >= MIN_DOCUMENTS)
        )
        return frequent_terms.withColumn("idf", smooth_idf(n_documents, F.col("df")))

    return _build_upsert_job(
        occurrences.groupBy("term").agg(F.count("*").alias("df")),
        ["term"],
        folder,
        filter_terms_and_add_idf,
    )


def run_confusion(scores: DataFrame, folder: str, run_configs: DataFrame) -> StreamJob:
    """Maintain each run's confusion matrix counts and spam-class metrics at its configured threshold."""
    metrics_df = metrics.run_metrics(
        settings.add_threshold(metrics.filter_valid_scores(scores), run_configs)
    )
    return _build_upsert_job(
        metrics_df.drop("n", "accuracy", "weighted_f1"), ["run_id"], folder
    )


def history_upsert(results: DataFrame, folder: str, histories: DataFrame) -> StreamJob:
    """Upsert incoming run results into a metrics history table seeded from the existing history files."""
    latest_entries = history.get_latest_entries(history.results_to_entries(results))
    spark = histories.sparkSession
    seed_marker_path = f"{folder}/_SEEDED"
    if not files.exists(spark, seed_marker_path):
        with arrow_batches_of(spark, history_files.MAX_BYTES_PER_BATCH):
            UpsertTable(folder, latest_entries.schema, history.ENTRY_KEY).write(
                history.stored_entries(histories), batch_id=-1
            )
        files.write_text(spark, seed_marker_path, "")
    return _build_upsert_job(latest_entries, history.ENTRY_KEY, folder)
