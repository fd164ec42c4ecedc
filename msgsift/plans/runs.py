"""Queries over requested run configs and the histories of completed runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgsift.config import METRICS
from msgsift.jobs import reporting
from msgsift.operators import history, leaderboard, settings
from msgsift.plans.inputs import histories
from msgsift.runtime import resolve_output_dir, repartition_if_small
from msgsift.sources.sinks import publish_table
from msgsift.sources.tables import read_table


def resolve_run_configs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply defaults to each run config, validate it, and write the valid configs as JSON Lines."""
    resolved = settings.resolve(read_table(spark, data_dir, "run_configs"))
    valid = resolved.filter(F.size("invalid_settings") == 0).drop("invalid_settings")
    publish_table(
        valid,
        f"{resolve_output_dir(spark, output_dir)}/run_settings",
        file_format="json",
    )
    return resolved


def config_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical JSON of each run config and the short hash that identifies it."""
    resolved = settings.resolve(read_table(spark, data_dir, "run_configs"))
    return settings.add_config_hash(resolved).select(
        "run_id", "config_json", "config_hash"
    )


def history_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each history file's format (nested, legacy or unreadable) and entry count."""
    return history.check_histories(histories(spark, data_dir))


def history_flatten(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the nested histories and write one typed row per recorded run."""
    return publish_table(
        history.flatten(histories(spark, data_dir)),
        f"{resolve_output_dir(spark, output_dir)}/entries",
    )


def history_migrate_legacy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate legacy single-run files to nested JSON and write a table compatible with `history_files`."""
    migrated = history.migrate_legacy(histories(spark, data_dir))
    return publish_table(
        migrated, f"{resolve_output_dir(spark, output_dir)}/migrated_histories"
    ).drop("content")


def history_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the run results into the stored histories, and write the merged entries in full."""
    results = repartition_if_small(read_table(spark, data_dir, "run_results"))
    merged = history.upsert(history.stored_entries(histories(spark, data_dir)), results)
    return publish_table(
        merged, f"{resolve_output_dir(spark, output_dir)}/history"
    ).drop("entry")


def merge_and_rank_histories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the run results into the nested histories, then summarize the merged files and flag their best runs."""
    resolved_dir = resolve_output_dir(spark, output_dir)
    results = repartition_if_small(read_table(spark, data_dir, "run_results"))
    merged_dir = reporting.merge_histories(
        read_table(spark, data_dir, "history_files"), results, f"{resolved_dir}/merged"
    )
    metric_boxplot_report(spark, merged_dir, resolved_dir)
    flagged_runs = leaderboard.mark_winners(
        history.flatten(histories(spark, merged_dir)).drop("recorded_at")
    )
    return flagged_runs.withColumnRenamed("best_by_spam_recall", "best_by_recall")


def best_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each directory's best run by spam recall and by weighted F1."""
    return reporting.name_best_runs(histories(spark, data_dir))


def winning_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each directory's leaderboard: the best balanced run per model, and the best run overall."""
    return leaderboard.winning_runs(
        history.flatten(histories(spark, data_dir), leaderboard.WINNER_FIELDS)
    )


def model_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression and boosted trees across all directories, on grid combinations where both ran."""
    return leaderboard.head_to_head(
        history.flatten(histories(spark, data_dir), (*history.MODE_FIELDS, *METRICS))
    )


def sweep_pending_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combinations of the full grid that are still pending for each directory."""
    return leaderboard.pending_runs(histories(spark, data_dir))


def metric_boxplot_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write box-plot statistics for each directory's history, per model and metric."""
    report_path = f"{resolve_output_dir(spark, output_dir)}/boxplot_statistics"
    return reporting.write_boxplot_report(
        spark, f"{data_dir}/history_files.parquet", report_path
    )
