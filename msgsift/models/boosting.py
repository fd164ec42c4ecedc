"""Gradient-boosted trees for log loss, trained on gradient sums aggregated across partitions.

MLlib's `GBTClassifier` runs one Spark job per level of every tree, 1,800 with the default settings. Pipelining tree
construction reduces that to 26. Each pass starts a few trees, adds a level to those in progress, and computes leaf
values for the oldest. All of these steps use the gradients from the trees finished so far.

Each pass evaluates one random threshold per tree and feature, as in extremely randomized trees (Geurts, Ernst and
Wehenkel, 2006), so a task emits two sums per leaf and feature instead of a full histogram. Spark aggregates them,
and each leaf takes the split with the highest second-order gain over its sampled rows. Gradients are quantized
for split finding, so the sums are exact and splits do not depend on the partitioning.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgsift.config import HAM, SPAM
from msgsift.models.logistic import require_both_classes
from msgsift.models.matrices import from_list_array, splitmix64, sigmoid
from msgsift.models.passes import Blocks
from msgsift.models.trees import Forest, Tree
from msgsift.operators.split import label_index

N_CUTS = 255
# Trees that finish in the same pass share gradients. To prevent overshooting, cap their combined update both as
# a fraction of a Newton step and as a change in log odds.
_LONGEST_STEP, _LONGEST_MOVE = 0.8, 4.0
# Float32 sums are exact for up to _EXACT_ROWS rows of at most _UNITS quantization units each.
_EXACT_ROWS, _UNITS = 1 << 10, 1 << 14
# Each update of the cached margins extends the lineage, so between updates tasks apply newer trees on the fly.
_LEAST_TREES_PER_UPDATE, _MOST_UPDATES = 60, 20
_NO_SLOT = -1


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting.

    `gamma` is the minimum reduction in total loss required to split, and `scale_pos_weight` is the weight of spam
    rows. With `trees_per_pass` set to 1, each tree's leaf values account for all earlier trees. Candidate
    thresholds are quantiles of `quantile_rows` randomly sampled rows; all rows are used to choose among them.
    """

    n_estimators: int = 300
    max_depth: int = 6
    learning_rate: float = 0.05
    subsample: float = 0.9
    colsample_bytree: float = 0.9
    reg_lambda: float = 1.0
    min_child_weight: float = 1.0
    gamma: float = 0.0
    scale_pos_weight: float = 1.0
    trees_per_pass: int = 15
    quantile_rows: int = 2_048

    def __post_init__(self) -> None:
        counts = (
            self.n_estimators,
            self.max_depth,
            self.trees_per_pass,
            self.quantile_rows,
        )
        fractions = (self.learning_rate, self.subsample, self.colsample_bytree)
        all_positive = all(
            value > 0
            for value in (*counts, *fractions, self.reg_lambda, self.scale_pos_weight)
        )
        if not (all_positive and max(fractions) <= 1 and self.gamma >= 0):
            raise ValueError(f"Invalid {self}")

    @property
    def n_lanes(self) -> int:
        """Number of trees started, and finished, per pass. Tree `t` belongs to pipeline lane `t % n_lanes`."""
        return max(1, min(self.trees_per_pass, int(_LONGEST_STEP / self.learning_rate)))


@dataclass(frozen=True)
class BoostedTrees:
    prior: float
    trees: tuple[Tree, ...] = ()

    def margins(self, features: np.ndarray) -> np.ndarray:
        return self.prior + Forest.of(self.trees).total(
            features.astype(np.float32, copy=False)
        )

    def to_json(self) -> dict:
        return {
            "prior": self.prior,
            "trees": [[array.tolist() for array in tree] for tree in self.trees],
        }

    @classmethod
    def from_json(cls, document: dict) -> "BoostedTrees":
        return cls(
            document["prior"],
            tuple(Tree(*map(np.array, tree)) for tree in document["trees"]),
        )


def _quantile_cuts(examples_df: DataFrame, n_rows: int) -> np.ndarray:
    """Return `N_CUTS` thresholds per feature, midway between adjacent values to avoid ties with common values."""
    sample = (
        examples_df.orderBy("draw").limit(n_rows).toArrow()["features"].combine_chunks()
    )
    sorted_cols = np.sort(from_list_array(sample).T)
    lower = sorted_cols[:, np.arange(N_CUTS) * len(sample) // N_CUTS]
    upper = [
        values.take(values.searchsorted(lows, "right"), mode="clip")
        for values, lows in zip(sorted_cols, lower)
    ]
    return (lower.astype(float) + upper) / 2


def _bin_batch(cuts: np.ndarray, prior: float, batch: pa.RecordBatch) -> tuple:
    """Return a block of (row hashes, labels, bins, margins). A bin is the uint8 count of thresholds below a value."""
    bins = np.column_stack(
        list(map(np.searchsorted, cuts, from_list_array(batch["features"]).T))
    ).astype(np.uint8)
    return (
        batch["draw"].to_numpy(),
        batch["label"].to_numpy(),
        bins,
        np.full(len(batch), prior),
    )


def _update_margins(finished: Forest, block: tuple) -> tuple:
    row_hashes, labels, bins, margins = block
    return row_hashes, labels, bins, margins + finished.total(bins)


def _sums_per_slot(
    is_above: np.ndarray, quantized: np.ndarray, slots: np.ndarray, n_slots: int
) -> np.ndarray:
    """Sum the quantized derivatives of the rows above each threshold, indexed by [feature, slot, derivative].

    A row's gradient and Hessian are packed into one 64-bit value. `_NO_SLOT` maps to an extra slot that is dropped.
    """
    scattered = np.zeros((len(quantized), n_slots + 1), np.uint64)
    np.put_along_axis(scattered, slots, quantized.view(np.uint64), axis=1)
    return (is_above @ scattered.view(np.float32)[:, :-2]).reshape(-1, n_slots, 2)


@dataclass(frozen=True)
class _BoostingPass:
    """The state for one pass over the training data.

    `growing` holds the trees in progress, ordered by lane, and `numbers` their indices in the ensemble. `ripe`
    marks those that are done splitting. `finished` holds the trees completed since the margins were last cached,
    and `offered` the candidate threshold for each lane and feature.
    """

    growing: Forest
    numbers: np.ndarray
    ripe: np.ndarray
    finished: Forest
    offered: np.ndarray
    params: BoostingParams

    def open_leaves(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the splittable leaves and the index of each leaf's tree in `growing`."""
        leaves = self.growing.nodes.open_leaves
        leaf_trees = np.searchsorted(self.growing.borders, leaves, "right") - 1
        return leaves[~self.ripe[leaf_trees]], leaf_trees[~self.ripe[leaf_trees]]

    def run(self, blocks: Blocks) -> tuple[np.ndarray, np.ndarray]:
        """Aggregate gradients and Hessians over all blocks.

        Returns the sums per leaf of the trees being finalized, and per open leaf above each threshold and in total.
        """
        growing = self.growing
        tree_ids = self.numbers
        is_final = self.ripe
        finished = self.finished
        cuts = self.offered
        (open_leaves, leaf_trees), (n_lanes, n_features) = (
            self.open_leaves(),
            cuts.shape,
        )
        spam_weight = self.params.scale_pos_weight
        max_hash = self.params.subsample * 2.0**64
        lanes = tree_ids % n_lanes
        scale = max(spam_weight, 1) / _UNITS
        lane_offsets = np.searchsorted(lanes[leaf_trees], np.arange(n_lanes + 1))
        slots = np.full(growing.borders[-1], _NO_SLOT)
        slots[open_leaves] = (
            np.arange(len(open_leaves)) - lane_offsets[lanes[leaf_trees]]
        )

        def aggregate_block(block: tuple) -> np.ndarray:
            node_sums = np.zeros((2, len(slots)))
            split_sums = np.zeros((n_features + 1, lane_offsets[-1], 2))
            for offset in range(0, len(block[0]), _EXACT_ROWS):
                chunk = [array[offset : offset + _EXACT_ROWS] for array in block]
                row_hashes, labels, bins, margins = _update_margins(finished, chunk)
                scores = sigmoid(margins)
                leaves = growing.descend(bins)
                derivatives = np.stack(
                    [scores - labels, scores * (1 - scores)]
                ) * np.where(labels, spam_weight, 1)
                is_sampled = splitmix64(row_hashes[:, None] + tree_ids) <= max_hash
                for sums, values in zip(
                    node_sums, derivatives[:, :, None] * is_sampled[:, is_final]
                ):
                    sums += np.bincount(
                        leaves[:, is_final].ravel(), values.ravel(), len(sums)
                    )

                quantized = np.rint(derivatives.T / scale).astype(np.float32, order="C")
                feature_bins = bins.T.copy()
                row_slots = np.where(is_sampled, slots.take(leaves), _NO_SLOT)
                # The last row stays all ones to compute each leaf's totals.
                is_above = np.ones((n_features + 1, len(bins)), np.float32)
                for lane, (start, end) in enumerate(pairwise(lane_offsets)):
                    if start < end:
                        is_above[:-1] = (feature_bins > cuts[lane, :, None]).view(
                            np.uint8
                        )
                        lane_slots = row_slots[:, lanes == lane]
                        split_sums[:, start:end] += _sums_per_slot(
                            is_above, quantized, lane_slots, end - start
                        )
            return np.append(node_sums, split_sums)

        total = blocks.sum(
            2 * (len(slots) + len(open_leaves) * (n_features + 1)), aggregate_block
        )
        node_sums, split_sums = np.split(total, [2 * len(slots)])
        return (
            node_sums.reshape(2, -1),
            np.ascontiguousarray(split_sums.reshape(n_features + 1, -1, 2).T) * scale,
        )


def _gains(split_sums: np.ndarray, params: BoostingParams) -> np.ndarray:
    """Return the split gain per leaf and feature, or 0 where a child would be below `min_child_weight`."""

    def loss_reduction(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.reg_lambda) / 2

    right = split_sums[:, :, :-1]
    total = split_sums[:, :, -1:]
    left = total - right
    return (loss_reduction(right) + loss_reduction(left) - loss_reduction(total)) * (
        np.minimum(right[1], left[1]) >= params.min_child_weight
    )


def _grow_trees(
    step: _BoostingPass, blocks: Blocks, trees: Sequence[Tree], feature_mask: np.ndarray
) -> Iterator[tuple[int, Tree]]:
    """Run one pass and yield (tree ID, tree) with either a new level or final leaf values.

    `feature_mask` selects the features available to each tree. Leaves with too little weight for two children are
    closed, so later passes emit no sums for them.
    """
    (node_sums, split_sums), (open_leaves, leaf_trees), params = (
        step.run(blocks),
        step.open_leaves(),
        step.params,
    )
    leaf_values = (
        -params.learning_rate * node_sums[0] / (node_sums[1] + params.reg_lambda)
    )
    leaf_values = leaf_values.clip(
        -_LONGEST_MOVE / params.n_lanes, _LONGEST_MOVE / params.n_lanes
    )
    gains = _gains(split_sums, params) * feature_mask[step.numbers[leaf_trees]]
    best_feature = gains.argmax(axis=1)
    should_split = gains.max(axis=1) > max(params.gamma, 1e-6)
    weights = split_sums[1, :, -1]
    right_weights = split_sums[1, np.arange(len(best_feature)), best_feature]
    child_weights = np.column_stack([weights - right_weights, right_weights])
    for index, tree_id in enumerate(step.numbers):
        root, end = step.growing.borders[index : index + 2]
        if step.ripe[index]:
            yield tree_id, trees[tree_id]._replace(value=leaf_values[root:end])
        else:
            selected = should_split & (leaf_trees == index)
            skipped = ~should_split & (leaf_trees == index)
            cuts = step.offered[tree_id % params.n_lanes]
            tree = trees[tree_id].split(
                open_leaves[selected] - root,
                best_feature[selected],
                cuts[best_feature[selected]],
            )
            should_close = (
                np.append(weights[skipped], child_weights[selected])
                < 2 * params.min_child_weight
            )
            yield tree_id, tree.close(tree.open_leaves[should_close])


def fit_boosted_trees(
    train_df: DataFrame,
    keys: Sequence[str],
    n_features: int,
    class_counts: Mapping[str, int],
    params: BoostingParams,
    seed: int,
) -> BoostedTrees:
    """Fit on materialized rows with a `target` and a `features` array. `seed` and `keys` determine all sampling."""
    require_both_classes(class_counts)
    row_hash = F.xxhash64(F.lit(f"boosting {seed}"), *keys)
    examples_df = train_df.select(
        row_hash.alias("draw"),
        label_index().alias("label"),
        F.col("features").cast("array<float>"),
    )
    cuts = _quantile_cuts(examples_df, params.quantile_rows)
    prior = float(
        np.log(params.scale_pos_weight * class_counts[SPAM] / class_counts[HAM])
    )

    rng = np.random.default_rng(seed % 2**64)
    n_lanes = params.n_lanes
    feature_mask = (
        rng.random((params.n_estimators, n_features)).argsort()
        < params.colsample_bytree * n_features
    )
    ids_by_lane = np.argsort(np.arange(params.n_estimators) % n_lanes, kind="stable")
    # Thresholds are bin indices during training and are converted to feature values at the end.
    trees = [Tree()] * params.n_estimators
    n_finished = 0
    n_cached = 0
    with ExitStack() as stack:
        blocks = stack.enter_context(
            Blocks.of(examples_df, partial(_bin_batch, cuts, prior))
        )
        for pass_index in range(
            (params.n_estimators - 1) // n_lanes + params.max_depth + 1
        ):
            previous_blocks = blocks
            if n_finished - n_cached >= max(
                _LEAST_TREES_PER_UPDATE, params.n_estimators / _MOST_UPDATES
            ):
                updated_blocks = blocks.map(
                    partial(_update_margins, Forest.of(trees[n_cached:n_finished]))
                )
                blocks, n_cached = stack.enter_context(updated_blocks), n_finished
            depths = pass_index - ids_by_lane // n_lanes
            is_active = (depths >= 0) & (depths <= params.max_depth)
            tree_ids, is_final = (
                ids_by_lane[is_active],
                depths[is_active] == params.max_depth,
            )
            growing, finished = Forest.of([trees[i] for i in tree_ids]), Forest.of(
                trees[n_cached:n_finished]
            )
            candidate_cuts = rng.integers(
                N_CUTS, size=(n_lanes, n_features), dtype=np.uint8
            )
            step = _BoostingPass(
                growing, tree_ids, is_final, finished, candidate_cuts, params
            )
            for tree_id, tree in _grow_trees(step, blocks, trees, feature_mask):
                trees[tree_id] = tree
            n_finished += is_final.sum()
            if previous_blocks is not blocks:
                previous_blocks.rdd.unpersist()

    cuts = np.column_stack([cuts, np.full(n_features, np.inf)])
    final_trees = (
        tree._replace(cut=cuts[tree.feature, tree.cut.clip(max=N_CUTS).astype(int)])
        for tree in trees
    )
    return BoostedTrees(prior, tuple(final_trees))
