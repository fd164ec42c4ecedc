"""Run the streaming jobs as backfills by replaying a stored table in micro-batches until all rows are processed.

Rerunning a job with the same `output_dir` resumes from its checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from msgsift.config import DEFAULTS
from msgsift.jobs.fitting import fit_run
from msgsift.plans.inputs import MESSAGE_KEY, read_corpus_messages, histories
from msgsift.runtime import resolve_output_dir
from msgsift.sources import files
from msgsift.sources.tables import read_table
from msgsift.streaming import jobs
from msgsift.streaming.arrivals import replay
from msgsift.streaming.tables import StreamJob


def _backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    table_name: str,
    job: Callable[..., StreamJob],
    *job_args,
) -> DataFrame:
    job_dir = f"{resolve_output_dir(spark, output_dir)}/{job.__name__}"
    stream_df = replay(
        read_table(spark, data_dir, table_name), table_name, f"{job_dir}/landing"
    )
    return job(stream_df, job_dir, *job_args).catch_up(spark)


def stream_ingest_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest and clean CSV files as they are uploaded."""
    return _backfill(spark, data_dir, output_dir, "corpus_files", jobs.ingest_uploads)


def stream_clean_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean incoming messages and compute their signal features."""
    return _backfill(spark, data_dir, output_dir, "inbox", jobs.clean_messages)


def stream_score_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming messages. The default model is fitted on the first run and loaded on restarts."""
    base_dir = resolve_output_dir(spark, output_dir)
    model_path = f"{base_dir}/model"
    if not files.is_published(spark, model_path):
        fit_run(
            read_corpus_messages(spark, data_dir), MESSAGE_KEY, DEFAULTS
        ).model.save(spark, model_path)
    return _backfill(
        spark, data_dir, base_dir, "inbox", jobs.score_messages, model_path
    )


def stream_hourly_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly text audit aggregates for incoming messages."""
    return _backfill(spark, data_dir, output_dir, "inbox", jobs.hourly_audit)


def stream_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the training table as labelled messages arrive, removing duplicates and label conflicts."""
    return _backfill(spark, data_dir, output_dir, "corpus_rows", jobs.training_set)


def stream_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the word vocabulary as the corpus grows."""
    return _backfill(spark, data_dir, output_dir, "corpus_rows", jobs.vocabulary)


def stream_run_confusion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each run's confusion matrix counts as its scores arrive."""
    run_configs = read_table(spark, data_dir, "run_configs")
    return _backfill(
        spark, data_dir, output_dir, "run_scores", jobs.run_confusion, run_configs
    )


def stream_history_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming run results into the existing metrics histories."""
    existing_histories = histories(spark, data_dir)
    return _backfill(
        spark,
        data_dir,
        output_dir,
        "run_results",
        jobs.history_upsert,
        existing_histories,
    ).drop("entry")
