"""Array-backed regression trees, and forests that concatenate them for vectorized traversal."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_TRAVERSAL_BATCH_SIZE = 16_384


class Tree(NamedTuple):
    """A tree stored as parallel node arrays. A row goes to `child`, or to `child + 1` if its feature exceeds `cut`.

    A leaf points to itself and has an infinite threshold. A negative `feature` marks a leaf that cannot be split further.
    """

    feature: np.ndarray = np.zeros(1, int)
    cut: np.ndarray = np.full(1, np.inf)
    child: np.ndarray = np.zeros(1, int)
    value: np.ndarray = np.zeros(1)

    @property
    def leaves(self) -> np.ndarray:
        return np.flatnonzero(self.cut == np.inf)

    @property
    def open_leaves(self) -> np.ndarray:
        return np.flatnonzero((self.cut == np.inf) & (self.feature >= 0))

    def close(self, leaves: np.ndarray) -> "Tree":
        feature = self.feature.copy()
        feature[leaves] = -1
        return self._replace(feature=feature)

    def split(
        self, leaves: np.ndarray, features: np.ndarray, thresholds: np.ndarray
    ) -> "Tree":
        """Return a new tree with each of the given leaves split into two children."""
        child_ids = len(self.child) + np.arange(2 * len(leaves))
        new_leaves = (
            np.zeros_like(child_ids),
            np.full(len(child_ids), np.inf),
            child_ids,
            np.zeros(len(child_ids)),
        )
        new_tree = Tree(*map(np.append, self, new_leaves))
        new_tree.feature[leaves], new_tree.cut[leaves], new_tree.child[leaves] = (
            features,
            thresholds,
            child_ids[::2],
        )
        return new_tree


class Forest(NamedTuple):
    """Several trees concatenated into globally indexed `nodes`. Tree i spans `borders[i]:borders[i + 1]`."""

    nodes: Tree
    borders: np.ndarray

    @classmethod
    def of(cls, trees: Sequence[Tree]) -> "Forest":
        offsets = np.cumsum([0, *(len(tree.child) for tree in trees)])
        reindexed = [
            tree._replace(child=tree.child + root) for tree, root in zip(trees, offsets)
        ]
        return cls(
            Tree(
                *(
                    np.concatenate([default[:0], *arrays])
                    for default, *arrays in zip(Tree(), *reindexed)
                )
            ),
            offsets,
        )

    def descend(self, features: np.ndarray) -> np.ndarray:
        """Return leaf indices with shape (n_rows, n_trees). Rows are processed in batches that fit the CPU cache."""
        (feature, threshold, child, _), roots = self.nodes, self.borders[:-1]
        leaves = np.empty((len(features), len(roots)), int)
        batch_size = _TRAVERSAL_BATCH_SIZE // len(self.borders) + 1
        for start in range(0, len(features), batch_size):
            batch = features[start : start + batch_size]
            nodes = roots[None, :]
            row_starts = np.arange(0, batch.size, batch.shape[1])[:, None]
            while (node_thresholds := threshold.take(nodes)).min(
                initial=np.inf
            ) < np.inf:
                nodes = child.take(nodes) + (
                    batch.take(row_starts + feature.take(nodes)) > node_thresholds
                )
            leaves[start : start + batch_size] = nodes
        return leaves

    def total(self, features: np.ndarray) -> np.ndarray:
        """Sum each row's leaf values across all trees."""
        return self.nodes.value.take(self.descend(features)).sum(axis=1)
