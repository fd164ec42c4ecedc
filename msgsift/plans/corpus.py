"""Ingestion and data quality queries for the labelled corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgsift.jobs import ingest, inspection
from msgsift.operators import audit, corpus
from msgsift.operators.preprocessing import add_split_clean_columns
from msgsift.plans import inputs
from msgsift.runtime import resolve_output_dir, repartition_if_small
from msgsift.sources import csv_files
from msgsift.sources.sinks import publish_table
from msgsift.sources.tables import read_table


def load_corpus_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoding: str = csv_files.LATIN_1,
) -> DataFrame:
    """Load the uploaded CSV files into one table of text and target."""
    resolved_dir = resolve_output_dir(spark, output_dir)
    records = ingest.load_records(
        inputs.read_uploads(spark, data_dir), resolved_dir, encoding=encoding
    )
    return publish_table(records, f"{resolved_dir}/records")


def corpus_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing required columns and record count of each upload."""
    return csv_files.check_uploads(inputs.read_uploads(spark, data_dir))


def load_corpus_dropna(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load text and label records from the uploads and drop rows with nulls, as the light model does."""
    resolved_dir = resolve_output_dir(spark, output_dir)
    return ingest.load_records(
        inputs.read_uploads(spark, data_dir), resolved_dir, csv_files.TEXT_AND_LABEL
    ).dropna()


def overflow_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records from five-column uploads whose message overflows into the last column."""
    return csv_files.records(
        inputs.read_uploads(spark, data_dir), csv_files.RAW_FIVE_COLUMNS
    ).dropna(subset="c4")


def merge_overflow_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct full messages from the text column and its three overflow columns."""
    return corpus.merge_overflow(read_table(spark, data_dir, "corpus_rows"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, row count and populated value count of each raw column."""
    return corpus.profile_columns(read_table(spark, data_dir, "corpus_rows"))


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per label, including invalid labels."""
    return corpus.label_counts(merge_overflow_text(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message whose text occurs more than once."""
    return corpus.duplicate_rows(merge_overflow_text(spark, data_dir))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return texts with conflicting labels."""
    return corpus.label_conflicts(merge_overflow_text(spark, data_dir))


def corpus_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return blank, duplicate and conflict counts in one row, for review before training."""
    return corpus.quality_summary(
        corpus.group_by_text(merge_overflow_text(spark, data_dir))
    )


def text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the corpus is dirty, contains links, money or phone numbers, and is changed by cleaning."""
    cleaned = add_split_clean_columns(
        repartition_if_small(merge_overflow_text(spark, data_dir))
    )
    return audit.audit_texts(cleaned.withColumn("n_rows", F.lit(1)))


def sender_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize audit flags for inbox messages per sender. Redelivered messages are deduplicated."""
    audit_flags = audit.flag_inbox_messages(
        repartition_if_small(read_table(spark, data_dir, "inbox")), "sender_id"
    )
    return audit.summarize_audit_flags(audit_flags.distinct(), "sender_id")


def inspect_and_clean_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report on the raw corpus and write the model table with blanks, label conflicts and duplicates removed."""
    return inspection.inspect_and_clean(
        read_table(spark, data_dir, "corpus_rows"),
        resolve_output_dir(spark, output_dir),
    )
