"""Evaluation metrics for runs whose held-out scores are stored in `run_scores`."""

from pyspark.sql import DataFrame, SparkSession

from msgsift.operators import corpus, curves, metrics, settings
from msgsift.plans.inputs import read_valid_scores
from msgsift.runtime import resolve_output_dir
from msgsift.sources.sinks import write_per_run
from msgsift.sources.tables import read_table


def _read_scores_with_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return settings.add_threshold(
        read_valid_scores(spark, data_dir), read_table(spark, data_dir, "run_configs")
    )


def _add_precision_floors(curve_points: DataFrame, data_dir: str) -> DataFrame:
    return settings.add_precision_floor(
        curve_points, read_table(curve_points.sparkSession, data_dir, "run_configs")
    )


def _read_score_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.score_steps(read_valid_scores(spark, data_dir))


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.select_messages(read_table(spark, data_dir, "corpus_rows"))


def confusion_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each run's confusion matrix as CSV."""
    matrices = metrics.confusion_matrix(read_valid_scores(spark, data_dir))
    return write_per_run(
        matrices, f"{resolve_output_dir(spark, output_dir)}/confusion_matrix"
    )


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion counts and metrics at its configured threshold."""
    return metrics.run_metrics(_read_scores_with_thresholds(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision, recall, F1 and support per class, with accuracy and averages."""
    return metrics.classification_report(read_valid_scores(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact average precision for spam."""
    return curves.average_precision(_read_score_steps(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision-recall curve, with one point per distinct score."""
    return curves.pr_curve(_read_score_steps(spark, data_dir))


def threshold_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each run's metrics as CSV, using each of its scores as an exclusive threshold (score > threshold)."""
    reports = curves.threshold_report(_read_score_steps(spark, data_dir))
    return write_per_run(
        reports, f"{resolve_output_dir(spark, output_dir)}/threshold_report"
    )


def threshold_recommendation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the row of each run's threshold report that maximizes recall subject to its precision floor, as JSON."""
    report = _add_precision_floors(
        curves.threshold_report(_read_score_steps(spark, data_dir)), data_dir
    )
    recommendations = curves.recommend_threshold(report).drop("meets_floor")
    return write_per_run(
        recommendations,
        f"{resolve_output_dir(spark, output_dir)}/threshold_recommendation",
        "json",
    )


def threshold_recommendation_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a threshold to configure for each run, where score >= threshold gives exactly the reported metrics."""
    return curves.recommend_threshold(
        _add_precision_floors(pr_curve(spark, data_dir), data_dir)
    )


def approx_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's average precision to within 0.01, without ranking its scores."""
    return curves.approx_average_precision(
        curves.approx_score_steps(read_valid_scores(spark, data_dir))
    )


def approx_threshold_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a near-optimal threshold for each run, with exact metrics, without ranking its scores."""
    curve_points = curves.pr_curve(
        curves.approx_score_steps(read_valid_scores(spark, data_dir))
    )
    return curves.approx_recommend_threshold(
        _add_precision_floors(curve_points, data_dir)
    )


def sample_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's first ten scored messages, with text, label and prediction."""
    return metrics.sample_predictions(
        read_valid_scores(spark, data_dir), _read_messages(spark, data_dir)
    )


def misclassified_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that runs misclassify, which often reveal labelling errors."""
    return metrics.misclassified_messages(
        _read_scores_with_thresholds(spark, data_dir), _read_messages(spark, data_dir)
    )
