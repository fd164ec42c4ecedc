"""Tests for the approximate precision-recall curve's error bounds, including clustered, tied and adversarial scores."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from msgsift.operators import curves, sketches
from msgsift.plans import scores
from msgsift.runtime import materialize
from tests.support import collect_rows


@pytest.fixture(scope="module")
def hard_runs(spark):
    rng, n = np.random.default_rng(3), 60_000
    balanced_labels = rng.random(n) < 0.5
    imbalanced_labels = rng.random(n) < 0.002
    margin = rng.normal(size=n)
    runs = [
        (balanced_labels, 1 / (1 + np.exp(-margin - balanced_labels))),
        (balanced_labels, 1 / (1 + np.exp(-30 * (margin + 2 * balanced_labels - 1)))),
        (balanced_labels, 0.5 + 1e-13 * (margin + balanced_labels)),
        (balanced_labels, (margin + balanced_labels).clip(0, 2).astype(int) / 2),
        (balanced_labels, 1 / (1 + np.exp(margin + 2 * balanced_labels))),
        (balanced_labels, np.where(balanced_labels, rng.random(n), 0.985)),
        (imbalanced_labels, 1 / (1 + np.exp(-margin - 3 * imbalanced_labels))),
    ]
    run_tables = [
        pa.table(
            {
                "run_id": np.full(n, run_id),
                "msg_id": np.arange(n),
                "target": np.where(is_spam, "spam", "ham"),
                "score": score,
            }
        )
        for run_id, (is_spam, score) in enumerate(runs)
    ]
    return materialize(
        spark.createDataFrame(pa.concat_tables(run_tables)).repartition(8)
    )


def check_estimates(estimated, exact):
    estimated, exact = (
        {row[:3]: row[3] for row in df.collect()} for df in (estimated, exact)
    )
    assert estimated == pytest.approx(exact, abs=0.01)


def check_recommendations(recommendations_df, curve_df):
    points = curve_df.toPandas()
    rows = collect_rows(recommendations_df)
    assert {row["run_id"] for row in rows} == set(points.run_id)
    for row in rows:
        run_points = points[points.run_id == row["run_id"]]
        min_precision = row["min_precision_constraint"]
        selected_point = run_points[
            run_points.threshold == row["recommended_threshold"]
        ].iloc[0]
        assert all(
            row[f"recommended_{metric}"] == selected_point[f"spam_{metric}"]
            for metric in ("precision", "recall", "f1")
        )
        max_recall = np.max(
            run_points.spam_recall[
                run_points.spam_precision >= min_precision
            ].to_numpy(),
            initial=0,
        )
        if row["near_floor"]:
            assert (
                selected_point.spam_precision >= min_precision - 0.01
                and selected_point.spam_recall >= max_recall - 0.01
            )
        else:
            assert (
                max_recall <= 0.01
                and selected_point.spam_f1 >= run_points.spam_f1.max() - 0.01
            )


def test_error_bounds_hold_for_stored_runs(spark, tables, any_room):
    check_estimates(
        scores.approx_average_precision(spark, tables.path),
        scores.average_precision(spark, tables.path),
    )
    check_recommendations(
        scores.approx_threshold_recommendation(spark, tables.path),
        scores.pr_curve(spark, tables.path),
    )


def test_error_bounds_hold_for_adversarial_scores(hard_runs):
    approx_steps = materialize(curves.approx_score_steps(hard_runs))
    exact_steps = curves.score_steps(hard_runs)
    assert (
        max(row["count"] for row in approx_steps.groupBy("run_id").count().collect())
        <= 2_047
    )
    check_estimates(
        curves.approx_average_precision(approx_steps),
        curves.average_precision(exact_steps),
    )
    min_precisions = F.explode(F.lit([0.3, 0.5, 0.6, 0.8, 0.95, 1.0]))
    points = curves.pr_curve(approx_steps).withColumn(
        "min_precision_constraint", min_precisions
    )
    check_recommendations(
        curves.approx_recommend_threshold(points), curves.pr_curve(exact_steps)
    )


def test_error_bounds_hold_beyond_sketch_capacity_with_two_level_merge(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "_TASKS_PER_MERGE", 3)
    scores_df = spark.range(0, 900_000, 1, 8).selectExpr(
        "0 AS run_id",
        "id AS msg_id",
        "if(id % 2 = 0, 'ham', 'spam') AS target",
        "pow(rand(1), 3 - id % 2) AS score",
    )
    approx_steps = materialize(curves.approx_score_steps(scores_df))
    exact_steps = curves.score_steps(scores_df)
    check_estimates(
        curves.approx_average_precision(approx_steps),
        curves.average_precision(exact_steps),
    )
    points = curves.pr_curve(approx_steps).withColumn(
        "min_precision_constraint", F.explode(F.lit([0.55, 0.6, 0.9]))
    )
    check_recommendations(
        curves.approx_recommend_threshold(points), curves.pr_curve(exact_steps)
    )
