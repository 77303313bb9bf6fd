"""Random forest training for large tables.

Uses the same algorithm as MLlib's ``RandomForestRegressor``, which keeps objects per node and serialises whole trees
with every task. Here, rows are binned once, trees are flat arrays, and one job adds a level to all trees of all forests.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from lendscope.models.boosted_trees import BaggedTrees, Bins, Tree
from lendscope.models.forest_passes import (
    BinnedRows,
    ForestConfig,
    LevelSplits,
    PartialTree,
    find_level_splits,
)
from lendscope.models.preparation import Standardiser

_BIN_SENTINEL = np.uint8(255)


def grow_forests(
    rows: DataFrame,
    preparation: Standardiser,
    n_rows: int,
    candidates: Sequence[ForestConfig],
    wanted: Callable[[int], bool] = lambda model_id: True,
) -> Iterator[tuple[int, BaggedTrees]]:
    """Fit every candidate on all labelled ``rows``, yielding its index and model as soon as it completes.

    Each model is independent of the other candidates. A candidate is cancelled once ``wanted`` returns False for it.
    """
    for settings in candidates:
        if (
            min(
                settings.n_trees,
                settings.depth + 1,
                settings.least_rows,
                settings.default_weight,
            )
            <= 0
        ):
            raise ValueError(
                f"Sizes and weights must be positive, unlike in {settings}."
            )
    active_forests = {
        model_id: [_TreeState(s, i) for i in range(s.n_trees)]
        for model_id, s in enumerate(candidates)
    }
    bins = Bins.learn(rows, preparation, n_rows)
    sizes = bins.sizes
    blocks = bins.blocks(
        rows,
        preparation,
        lambda index, labels, binned: BinnedRows(index, labels > 0, binned.T.copy()),
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        while active_forests := {
            model_id: trees
            for model_id, trees in active_forests.items()
            if wanted(model_id)
        }:
            unfinished = [
                tree
                for trees in active_forests.values()
                for tree in trees
                if not tree.is_complete
            ]
            for tree, splits in zip(
                unfinished,
                find_level_splits(blocks, [tree.sapling for tree in unfinished], sizes),
            ):
                tree.extend(splits)
            for model_id in [
                m
                for m, trees in active_forests.items()
                if all(tree.is_complete for tree in trees)
            ]:
                yield model_id, BaggedTrees(
                    bins,
                    [tree.finish(sizes.max()) for tree in active_forests.pop(model_id)],
                )
    finally:
        blocks.unpersist()


class _TreeState:
    """Driver-side training state: the partial tree sent to tasks, plus each node's gain, default rate and depth."""

    def __init__(self, settings: ForestConfig, number: int):
        root = np.zeros(1, np.int32)
        self.sapling = PartialTree(
            settings, number, 0, root, np.full(1, _BIN_SENTINEL), root, root
        )
        self.gain = np.zeros(1, np.float32)
        self.value = np.zeros(1, np.float32)
        self.depth = np.zeros(1, np.int16)

    @property
    def is_complete(self) -> bool:
        """Whether there are no nodes left to split."""
        return len(self.sapling.open_nodes) == 0

    def extend(self, splits: LevelSplits) -> None:
        """Add a level to the tree by applying ``splits`` to its active nodes."""
        settings, tree_id, depth, feature, threshold, left, active_nodes = self.sapling
        if depth == 0:
            self.value[0] = splits.overall_rate
        if settings.depth == 0:
            self.sapling = self.sapling._replace(open_nodes=active_nodes[:0])
            return
        parents = active_nodes[splits.is_split]
        children = len(left) + np.arange(len(splits.rates), dtype=np.int32)

        def pad(values: np.ndarray, fill_value: int) -> np.ndarray:
            return np.append(values, np.full(len(children), fill_value, values.dtype))

        feature = pad(feature, 0)
        threshold = pad(threshold, _BIN_SENTINEL)
        left = np.append(left, children)
        feature[parents], threshold[parents], left[parents] = (
            splits.feature,
            splits.cut,
            children[::2],
        )
        self.gain, self.depth = pad(self.gain, 0), pad(self.depth, depth + 1)
        self.gain[parents], self.value = splits.gain, np.append(
            self.value, splits.rates
        )
        next_active_nodes = children[splits.divisible & (depth + 1 < settings.depth)]
        self.sapling = PartialTree(
            settings, tree_id, depth + 1, feature, threshold, left, next_active_nodes
        )

    def finish(self, n_bins: int) -> Tree:
        """Build the final ``Tree``."""
        goes_right = np.packbits(
            np.arange(n_bins) > self.sapling.cut[:, None], axis=1
        ).ravel()
        return Tree(
            self.sapling.feature,
            self.gain,
            goes_right,
            self.sapling.left,
            self.value,
            self.depth,
        )
