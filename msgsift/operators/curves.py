"""Precision-recall curves of scored runs, average precision and threshold recommendations."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from msgsift.config import SPAM
from msgsift.functions.measures import (
    DECISION_BOUNDARY,
    Confusion,
    safe_divide,
    run_measures,
)
from msgsift.operators.joins import join_lookup
from msgsift.operators.ordering import SMALL_GROUP_ROWS, running_sums
from msgsift.operators.sketches import aggregate_in_two_levels, quantile_sketch
from msgsift.runtime import materialize

# A coarse curve has a cut wherever recall passes (i / 1023)^2, so that cuts are 0.002 of recall apart at
# most, and a fortieth of the recall apart at most where the recall is above 0.01.
_SEARCH_STEPS = 10
_N_CUTS = 2**_SEARCH_STEPS - 1
_SKETCH_SIZE = 65_535
FLOOR_TOLERANCE = 0.01


def _class_counts() -> list[Column]:
    is_spam = F.col("target") == SPAM
    return [F.count_if(is_spam).alias("spam"), F.count_if(~is_spam).alias("ham")]


def score_steps(scores: DataFrame, max_run_rows: float = math.inf) -> DataFrame:
    """One row per run and distinct score, called `threshold`.

    `spam` and `ham` count the rows with that score, `spam_running` and `ham_running` those that score at
    least as high, and `spam_total` and `ham_total` all rows of the run.
    """
    counts = scores.groupBy("run_id", F.col("score").alias("threshold")).agg(
        *_class_counts(), F.lit(1).alias("point")
    )
    steps = running_sums(
        counts, "run_id", F.desc("threshold"), ["spam", "ham", "point"], max_run_rows
    )
    return steps.withColumn("point_no", F.col("point_total") - F.col("point_running"))


def single_run_score_steps(scores: DataFrame, n_rows: int) -> DataFrame:
    """`score_steps` for a single run of known size. A small one is counted in one task, without any shuffle."""
    return score_steps(
        scores.coalesce(1) if n_rows <= SMALL_GROUP_ROWS else scores, n_rows
    )


def _confusion_from_positives(tp: Column, fp: Column) -> Confusion:
    return Confusion(F.col("ham_total") - fp, fp, F.col("spam_total") - tp, tp)


def _confusion_at_or_above_threshold() -> Confusion:
    return _confusion_from_positives(F.col("spam_running"), F.col("ham_running"))


def _confusion_above_threshold() -> Confusion:
    return _confusion_from_positives(
        F.col("spam_running") - F.col("spam"), F.col("ham_running") - F.col("ham")
    )


def pr_curve(steps: DataFrame) -> DataFrame:
    """The measures of flagging scores from each threshold upwards."""
    flagged = _confusion_at_or_above_threshold()
    counts = flagged.tp.alias("tp"), flagged.fp.alias("fp")
    return steps.select(
        "run_id", "point_no", "threshold", *counts, *flagged.spam_measures()
    )


def threshold_report(steps: DataFrame) -> DataFrame:
    """The measures of flagging scores strictly above each threshold. Flagging nothing has precision 1."""
    flagged = _confusion_above_threshold()
    precision = (
        F.when(flagged.tp + flagged.fp > 0, flagged.precision())
        .otherwise(1.0)
        .alias("spam_precision")
    )
    return steps.select(
        "run_id", "point_no", "threshold", precision, *flagged.spam_measures()[1:]
    )


def _aggregate_average_precision(
    steps: DataFrame, precision: Column, name: str, *also: Column
) -> DataFrame:
    return steps.groupBy("run_id").agg(
        F.sum(F.col("spam") + F.col("ham")).alias("n"),
        F.sum("spam").alias("n_spam"),
        *also,
        safe_divide(F.sum(F.col("spam") * precision), F.sum("spam")).alias(name),
    )


def average_precision(steps: DataFrame) -> DataFrame:
    """`pr_auc`: the mean over a run's spam rows of the precision at their score, without interpolation."""
    return _aggregate_average_precision(
        steps, _confusion_at_or_above_threshold().precision(), "pr_auc"
    )


def all_metrics(steps: DataFrame, threshold: float) -> DataFrame:
    """`average_precision` together with the counts and measures at a threshold, in one pass."""
    flagged, decided = (
        Confusion.summing(F.col("ham"), F.col("spam"), F.col("threshold") >= cut)
        for cut in (threshold, DECISION_BOUNDARY)
    )
    return _aggregate_average_precision(
        steps,
        _confusion_at_or_above_threshold().precision(),
        "pr_auc",
        *run_measures(flagged, decided),
    )


def _select_best_point(
    points: DataFrame, qualifies: Column, merit: Column, flag: str
) -> DataFrame:
    """Per run, the qualifying point of the greatest merit, or else of the best F1; lower thresholds first."""
    ranking = F.struct(
        qualifies.alias(flag),
        F.when(qualifies, merit).otherwise(F.col("spam_f1")),
        -F.col("threshold"),
        F.col("threshold").alias("recommended_threshold"),
        *(
            F.col(f"spam_{name}").alias(f"recommended_{name}")
            for name in ("precision", "recall", "f1")
        ),
    )
    best = points.groupBy("run_id", "min_precision_constraint").agg(
        F.max(ranking).alias("best")
    )
    recommended = [
        f"best.recommended_{name}"
        for name in ("threshold", "precision", "recall", "f1")
    ]
    return best.select(
        "run_id", "min_precision_constraint", *recommended, f"best.{flag}"
    )


def recommend_threshold(points: DataFrame) -> DataFrame:
    """The point with the best recall among those that meet `min_precision_constraint`, per run."""
    meets_floor = F.col("spam_precision") >= F.col("min_precision_constraint")
    return _select_best_point(points, meets_floor, F.col("spam_recall"), "meets_floor")


def approx_score_steps(scores: DataFrame) -> DataFrame:
    """At most 2,047 of each run's `score_steps`, from two passes that neither sort nor shuffle the scores.

    The first pass sketches quantiles of the spam scores as cuts. The second counts exactly the rows on each
    cut and between each two, so every step's running counts are those of a true point of the curve.
    """
    fractions = ", ".join(
        f"{1 - (number / _N_CUTS) ** 2}D" for number in range(_N_CUTS, 0, -1)
    )
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", F.expr(f"array({fractions})")
    )
    spam = scores.filter(F.col("target") == SPAM)
    sketches = aggregate_in_two_levels(
        spam, "run_id", {"sketch": quantile_sketch("score", _SKETCH_SIZE)}
    )
    cuts = materialize(sketches.select("run_id", quantiles.alias("cuts")))

    # A binary search for the number of cuts below the score, unrolled so that it runs as generated code.
    placed = join_lookup(scores, cuts, "run_id", ["msg_id"], "left").withColumn(
        "below", F.lit(0)
    )
    below, score = F.col("below"), F.col("score")
    for stride in (2**step for step in reversed(range(_SEARCH_STEPS))):
        passed = F.get("cuts", below + (stride - 1)) < score
        placed = placed.withColumn(
            "below", F.when(passed, below + stride).otherwise(below)
        )
    point_no = below * 2 + F.get("cuts", below).eqNullSafe(score).cast("int")

    bins = placed.groupBy("run_id", point_no.alias("point_no")).agg(
        F.min(score).alias("threshold"), *_class_counts()
    )
    run = Window.partitionBy("run_id")
    frames = {"running": run.orderBy(F.desc("point_no")), "total": run}
    return bins.withColumns(
        {
            f"{name}_{kind}": F.sum(name).over(frame)
            for name in ("spam", "ham")
            for kind, frame in frames.items()
        }
    )


def approx_average_precision(coarse: DataFrame) -> DataFrame:
    """`pr_auc_estimate` from `coarse_steps`, within 0.01 of the exact value.

    Spam on a cut has the exact precision of its step. Spam between two cuts gets the middle of the best
    and the worst precision that any order inside its step could give.
    """
    flagged = _confusion_at_or_above_threshold()
    above = _confusion_above_threshold()
    best = _confusion_from_positives(flagged.tp, above.fp).precision()
    worst = _confusion_from_positives(above.tp + 1, flagged.fp).precision()
    on_cut = F.col("point_no").bitwiseAND(1) == 1
    return _aggregate_average_precision(
        coarse,
        F.when(on_cut, flagged.precision()).otherwise((best + worst) / 2),
        "pr_auc_estimate",
    )


def approx_recommend_threshold(points: DataFrame) -> DataFrame:
    """`recommend_threshold` for a coarse curve, which may lack the one point that just meets the floor.

    Points within `FLOOR_TOLERANCE` of the floor qualify too, but win only by a clear gain in recall.
    """
    shortfall = F.col("min_precision_constraint") - F.col("spam_precision")
    merit = F.col("spam_recall") + F.when(
        shortfall <= 0, FLOOR_TOLERANCE / 2
    ).otherwise(0)
    return _select_best_point(
        points, shortfall < FLOOR_TOLERANCE * 0.9, merit, "near_floor"
    )
