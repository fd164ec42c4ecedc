"""Merge stored metrics histories with new results, and report on them."""

from pyspark.sql import DataFrame, SparkSession

from msgsift.config import METRICS
from msgsift.operators import history, leaderboard
from msgsift.runtime import materialize, repartition_if_small
from msgsift.sources import files
from msgsift.sources.history_files import read_history_files
from msgsift.sources.sinks import publish_table


def merge_histories(histories: DataFrame, results: DataFrame, output_path: str) -> str:
    """Merge the results into the histories, publish them as `history_files`, and return the data directory."""
    with files.publishing(histories.sparkSession, output_path) as data_dir:
        history.merge_into_files(histories, results).write.parquet(
            f"{data_dir}/history_files.parquet"
        )
    return data_dir


def write_boxplot_report(
    spark: SparkSession, history_location: str, output_path: str
) -> DataFrame:
    """Write box-plot statistics for a table of histories, or for all history files under a folder."""
    entries = history.flatten(
        repartition_if_small(read_history_files(spark, history_location)), METRICS
    )
    return publish_table(leaderboard.boxplot_statistics(entries), output_path)


def name_best_runs(histories: DataFrame) -> DataFrame:
    """Return the best runs for each folder. Raise ValueError if no history has an entry."""
    best_runs = materialize(
        leaderboard.best_runs(history.flatten(histories, leaderboard.BEST_RUN_FIELDS))
    )
    if best_runs.isEmpty():
        raise ValueError("No metrics history has an entry")
    return best_runs
