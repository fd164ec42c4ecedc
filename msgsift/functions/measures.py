"""Column expressions for predicted labels and for classification metrics based on confusion counts."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from msgsift.config import HAM, SPAM

DECISION_BOUNDARY = 0.5


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 where the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinity with null. Spark orders NaN above infinity, so one comparison covers both."""
    return F.when(F.abs(value) < float("inf"), value)


def predicted_label(score: Column) -> Column:
    return F.when(score >= DECISION_BOUNDARY, SPAM).otherwise(HAM)


class Confusion(NamedTuple):
    """The four cells of a confusion matrix, with spam as the positive class."""

    tn: Column
    fp: Column
    fn: Column
    tp: Column

    @classmethod
    def counting(cls, is_spam: Column, flagged: Column) -> "Confusion":
        """Build the matrix from aggregates that count scored rows."""
        return cls(
            *(
                F.count_if(actual & pred)
                for actual in (~is_spam, is_spam)
                for pred in (~flagged, flagged)
            )
        )

    @classmethod
    def summing(cls, n_ham: Column, n_spam: Column, flagged: Column) -> "Confusion":
        """Build the matrix by summing pre-aggregated ham and spam counts."""
        return cls(
            *(
                F.sum(count * pred.cast("int"))
                for count in (n_ham, n_spam)
                for pred in (~flagged, flagged)
            )
        )

    def for_ham(self) -> "Confusion":
        """Return the same matrix with ham as the positive class."""
        return Confusion(*reversed(self))

    def cells(self) -> list[Column]:
        return [cell.alias(name) for name, cell in zip(self._fields, self)]

    def support(self) -> Column:
        return self.tp + self.fn

    def total(self) -> Column:
        return self.tn + self.fp + self.fn + self.tp

    def accuracy(self) -> Column:
        return safe_divide(self.tp + self.tn, self.total())

    def precision(self) -> Column:
        return safe_divide(self.tp, self.tp + self.fp)

    def recall(self) -> Column:
        return safe_divide(self.tp, self.support())

    def f1(self) -> Column:
        return safe_divide(self.tp * 2, self.tp * 2 + self.fp + self.fn)

    def weighted(self, spam_metric: Column, ham_metric: Column) -> Column:
        """Return the support-weighted average of a per-class metric."""
        return safe_divide(
            spam_metric * self.support() + ham_metric * self.for_ham().support(),
            self.total(),
        )

    def spam_measures(self) -> list[Column]:
        return [
            self.precision().alias("spam_precision"),
            self.recall().alias("spam_recall"),
            self.f1().alias("spam_f1"),
        ]


def run_measures(threshold_matrix: Confusion, model_matrix: Confusion) -> list[Column]:
    """Return the metric columns for a run.

    Confusion counts and spam metrics use the run's threshold. Accuracy and weighted F1 use the model's own
    predictions.
    """
    return [
        *threshold_matrix.cells(),
        model_matrix.accuracy().alias("accuracy"),
        *threshold_matrix.spam_measures(),
        model_matrix.weighted(model_matrix.f1(), model_matrix.for_ham().f1()).alias(
            "weighted_f1"
        ),
    ]
