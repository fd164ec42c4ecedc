"""Readers for the standard tables, shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from msgsift.operators import corpus, metrics
from msgsift.operators.preprocessing import add_clean_columns
from msgsift.runtime import (
    is_small_scan,
    materialize,
    scan_partition_count,
    repartition_if_small,
)
from msgsift.sources.tables import read_table

MESSAGE_KEY = ("msg_id",)
INBOX_KEY = ("inbox_id",)


def read_corpus_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `msg_id, target, text` for the full corpus, repartitioning small inputs for parallelism."""
    return repartition_if_small(
        corpus.select_messages(read_table(spark, data_dir, "corpus_rows"))
    )


def read_corpus_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `msg_id, target, clean_ph` for the full corpus, materialized so that cleaning runs only once."""
    return materialize(
        add_clean_columns(read_corpus_messages(spark, data_dir)).select(
            "msg_id", "target", "clean_ph"
        )
    )


def read_inbox_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `inbox_id, text` and deduplicate redelivered messages, which are exact copies."""
    inbox = read_table(spark, data_dir, "inbox").select("inbox_id", "text")
    return (
        inbox.distinct().repartition(scan_partition_count(inbox))
        if is_small_scan(inbox)
        else inbox.distinct()
    )


def read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_valid_scores(read_table(spark, data_dir, "run_scores"))


def histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "history_files"))


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "corpus_files"))
