"""L2-regularized logistic regression on dense features.

With a few hundred features the Hessian is small enough for Newton's method, which converges in about ten passes.
Repeated fits on the same rows agree to many digits. MLlib's L-BFGS takes 100 to 200 passes on such features.
The Hessian is always smaller than the Gram matrices used to compute the latent features.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgsift.config import HAM, LABELS, SPAM
from msgsift.models.matrices import from_list_array, gram, sigmoid
from msgsift.models.passes import Blocks
from msgsift.operators.split import balanced_class_weight, label_index

# Keep blocks small, since each is copied several times while being cached on an executor.
_ROWS_PER_BLOCK = 4_096


@dataclass(frozen=True)
class LogisticParams:
    """Hyperparameters for logistic regression.

    The objective is `C` times the total weighted log loss, plus half the squared L2 norm of the coefficients.
    `class_weight` is 'balanced', None, or a mapping from label to weight, where missing labels default to 1.
    """

    max_iter: int = 3000
    C: float = 1.0
    class_weight: str | Mapping[str, float] | None = "balanced"
    tol: float = 1e-6

    def __post_init__(self) -> None:
        if isinstance(self.class_weight, Mapping):
            has_valid_weights = all(
                label in LABELS and weight > 0
                for label, weight in self.class_weight.items()
            )
        else:
            has_valid_weights = self.class_weight in ("balanced", None)
        if not (
            self.max_iter >= 1 and self.C > 0 and self.tol > 0 and has_valid_weights
        ):
            raise ValueError(f"Invalid {self}")

    def row_weight(self, class_counts: Mapping[str, int]) -> Column:
        if self.class_weight == "balanced":
            return balanced_class_weight(class_counts)
        weights = self.class_weight or {}
        return F.when(F.col("target") == SPAM, float(weights.get(SPAM, 1))).otherwise(
            float(weights.get(HAM, 1))
        )


@dataclass(frozen=True)
class LinearModel:
    coefficients: np.ndarray
    intercept: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds. Row-wise sums, unlike a matrix product, give bit-identical results for equal rows."""
        return (features * self.coefficients).sum(axis=1) + self.intercept

    def to_json(self) -> dict:
        return {"coefficients": self.coefficients.tolist(), "intercept": self.intercept}

    @classmethod
    def from_json(cls, document: dict) -> "LinearModel":
        return cls(np.array(document["coefficients"]), document["intercept"])


def require_both_classes(class_counts: Mapping[str, int]) -> None:
    missing = [label for label in LABELS if not class_counts.get(label)]
    if missing:
        raise ValueError(
            f"Training needs both classes, but there is no {' and no '.join(missing)}"
        )


def _to_block(batch: pa.RecordBatch) -> tuple:
    """Return (design matrix, labels, weights), with a trailing column of ones in the matrix for the intercept."""
    features, labels, weights = batch.columns
    return (
        np.column_stack([from_list_array(features), np.ones(len(batch))]),
        labels.to_numpy(),
        weights.to_numpy(),
    )


def _loss_and_derivatives(solution: np.ndarray, block: tuple) -> np.ndarray:
    """Return a block's loss, gradient and Hessian concatenated into one flat array."""
    design, labels, weights = block
    scores = sigmoid(margins := design @ solution)
    loss = weights @ (np.logaddexp(0, margins) - labels * margins)
    gradient = (weights * (scores - labels)) @ design
    return np.concatenate(
        [
            [loss],
            gradient,
            gram(design * np.sqrt(weights * scores * (1 - scores))[:, None]).ravel(),
        ]
    )


def _fit_by_newton(
    blocks: Blocks, n_features: int, params: LogisticParams
) -> LinearModel:
    n_coefs = n_features + 1
    penalty = np.append(np.full(n_features, 1 / params.C), 0)
    solution = np.zeros(n_coefs)
    step = np.zeros(n_coefs)
    best_objective = np.inf
    for _ in range(params.max_iter):
        candidate = solution + step
        sums = blocks.sum(
            1 + n_coefs + n_coefs**2, partial(_loss_and_derivatives, candidate)
        )
        objective = sums[0] + penalty @ candidate**2 / 2
        if objective > best_objective:
            step /= 2
            continue
        gradient = sums[1 : 1 + n_coefs] + penalty * candidate
        hessian = sums[1 + n_coefs :].reshape(n_coefs, n_coefs) + np.diag(penalty)
        solution = candidate
        step = -np.linalg.solve(hessian, gradient)
        best_objective = objective
        # Convergence is quadratic near the minimum, so the remaining error is about the squared step length.
        if (
            -step @ gradient <= params.tol * objective
            and np.abs(step).max() ** 2 <= params.tol
        ):
            break
    solution = solution + step
    return LinearModel(solution[:-1], float(solution[-1]))


def fit_logistic(
    train_df: DataFrame,
    n_features: int,
    class_counts: Mapping[str, int],
    params: LogisticParams,
) -> LinearModel:
    """Fit on materialized rows with a `target` and a `features` array. Features are not rescaled."""
    require_both_classes(class_counts)
    examples_df = train_df.select(
        "features",
        label_index().alias("label"),
        params.row_weight(class_counts).alias("weight"),
    )
    with Blocks.of(examples_df, _to_block, _ROWS_PER_BLOCK) as blocks:
        return _fit_by_newton(blocks, n_features, params)
