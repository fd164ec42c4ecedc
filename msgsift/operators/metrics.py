"""Evaluation metrics for scored messages (`run_id, msg_id, target, score`) across any number of runs.

Every metric is derived from counts, so each task shuffles one small row per run regardless of the run's size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from msgsift.config import HAM, SPAM
from msgsift.functions.measures import (
    DECISION_BOUNDARY,
    Confusion,
    predicted_label,
    run_measures,
)
from msgsift.operators.corpus import labelled
from msgsift.operators.joins import fits_broadcast
from msgsift.runtime import materialize

SAMPLE_SIZE = 10


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a ham or spam target and a score in [0, 1]."""
    return labelled(scores).filter(F.col("score").between(0, 1))


def _confusion(threshold: Column | float = DECISION_BOUNDARY) -> Confusion:
    return Confusion.counting(F.col("target") == SPAM, F.col("score") >= threshold)


def _aggregate_report_rows(scores: DataFrame, rows: list[Column]) -> DataFrame:
    return (
        scores.groupBy("run_id")
        .agg(F.array(*rows).alias("lines"))
        .select("run_id", F.inline_outer("lines"))
    )


def confusion_matrix(scores: DataFrame) -> DataFrame:
    """Compute each run's confusion matrix, with one row per actual label. Empty cells are 0."""
    counts = _confusion()
    report_rows = [
        F.struct(
            F.lit(f"actual_{label}").alias("actual"),
            pred_ham.alias("pred_ham"),
            pred_spam.alias("pred_spam"),
        )
        for label, pred_ham, pred_spam in (
            (HAM, counts.tn, counts.fp),
            (SPAM, counts.fn, counts.tp),
        )
    ]
    return _aggregate_report_rows(scores, report_rows)


def run_metrics(scores: DataFrame) -> DataFrame:
    """Compute counts and spam metrics per run and `threshold`. Supports streaming DataFrames.

    Accuracy and weighted F1 describe the model's default predictions, so they always use a threshold of 0.5.
    """
    metrics = run_measures(_confusion(F.col("threshold")), _confusion())
    return scores.groupBy("run_id", "threshold").agg(F.count("*").alias("n"), *metrics)


def classification_report(scores: DataFrame) -> DataFrame:
    """Build a five-row report per run: ham, spam, accuracy, macro average and weighted average."""

    def build_row(name: str, metrics, support: Column) -> Column:
        named_metrics = zip(
            metrics, ("class_precision", "class_recall", "class_f1"), strict=True
        )
        values = [
            F.lit(metric).cast("double").alias(column)
            for metric, column in named_metrics
        ]
        return F.struct(F.lit(name).alias("line"), *values, support.alias("support"))

    spam = _confusion()
    ham = spam.for_ham()
    spam_metrics, ham_metrics = (
        [counts.precision(), counts.recall(), counts.f1()] for counts in (spam, ham)
    )
    report_rows = [
        build_row(HAM, ham_metrics, ham.support()),
        build_row(SPAM, spam_metrics, spam.support()),
        build_row("accuracy", [None, None, spam.accuracy()], spam.total()),
        build_row(
            "macro avg",
            [(x + y) / 2 for x, y in zip(ham_metrics, spam_metrics)],
            spam.total(),
        ),
        build_row(
            "weighted avg", map(spam.weighted, spam_metrics, ham_metrics), spam.total()
        ),
    ]
    return _aggregate_report_rows(scores, report_rows)


def _join_message_text(rows: DataFrame, messages: DataFrame) -> DataFrame:
    """Left-join each message's `text`. If the IDs fit in a broadcast, only the matching texts are shuffled."""
    rows = materialize(rows)
    texts = messages.select("msg_id", "text")
    if fits_broadcast(rows.select("msg_id")):
        texts = texts.join(F.broadcast(rows.select("msg_id")), "msg_id", "left_semi")
    return rows.join(texts.hint("merge"), "msg_id", "left")


def sample_predictions(
    scores: DataFrame, messages: DataFrame, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return each run's first `size` predictions by `msg_id`. Spark pushes the rank limit below the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("run_id").orderBy("msg_id"))
    sample = scores.withColumn("place", row_number).filter(F.col("place") <= size)
    predicted = predicted_label(F.col("score")).alias("predicted")
    return _join_message_text(sample, messages).select(
        "run_id", "msg_id", "text", F.col("target").alias("actual"), "score", predicted
    )


def misclassified_messages(scores: DataFrame, messages: DataFrame) -> DataFrame:
    """Return messages misclassified by at least one run at its `threshold`, with their error counts."""
    counts = _confusion(F.col("threshold"))
    errors = scores.groupBy("msg_id").agg(
        F.count("*").alias("n_runs"),
        counts.fp.alias("n_false_positive"),
        counts.fn.alias("n_false_negative"),
        F.avg("score").alias("mean_score"),
    )
    misclassified = errors.filter("n_false_positive + n_false_negative > 0")
    return _join_message_text(misclassified, messages).select(
        "msg_id", "text", *errors.columns[1:]
    )
