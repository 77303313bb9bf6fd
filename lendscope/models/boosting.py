"""Gradient-boosted tree training for large tables.

The algorithm matches MLlib's ``GBTClassifier``, which scans every feature value in a separate job for each level of
each tree of each model. Here the rows are binned and bundled once, and a single job adds a level to every model.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from lendscope.models.binned import Block, Splits
from lendscope.models.boosted_trees import Bins, BoostedTrees, Tree
from lendscope.models.boosting_passes import (
    BoostingConfig,
    SplitStep,
    BlockState,
    SplitRequest,
    HistogramShuffles,
    Step,
    advance,
    find_splits,
)
from lendscope.models.preparation import Preprocessor
from lendscope.runtime import get_shared_dir
from lendscope.sources.filesystem import remove_dir

# Maximum number of histogram entries per task. A tree level that needs more is processed in several passes.
_SUMS_PER_PASS = 2**23
_BYTES_PER_TASK = 2**26
_BYTES_PER_ROW_AND_MODEL = 16
# Replaying a few steps is cheaper than caching after each one. Caching and checkpointing happen only between trees.
_PASSES_PER_CACHE = 5
_PASSES_PER_CHECKPOINT = 60


def boost(
    rows: DataFrame,
    preparation: Preprocessor,
    n_rows: int,
    candidates: Sequence[BoostingConfig],
    wanted: Callable[[int], bool] = lambda model_id: True,
    families: Sequence[str] | None = None,
) -> Iterator[tuple[int, BoostedTrees]]:
    """Fit every candidate on all labelled ``rows``, yielding its index and model as soon as it finishes.

    Each model is independent of the other candidates. A candidate is dropped once ``wanted`` returns False for its
    index. If ``families`` assigns each candidate a family, features are bundled per family as if it were trained alone.
    """
    spark, active = rows.sparkSession, dict(enumerate(map(_BoostingState, candidates)))
    get_shared_dir(spark)
    bins = Bins.learn(rows, preparation, n_rows)
    bin_counts = bins.sizes
    categorical_features = np.flatnonzero(bins.arities).tolist()
    n_bytes = n_rows * (len(bin_counts) + _BYTES_PER_ROW_AND_MODEL * len(candidates))
    n_cores = spark.sparkContext.defaultParallelism
    blocks = _build_blocks(
        rows, preparation, bins, candidates, families or [""] * len(candidates)
    )
    cached = blocks.coalesce(n_cores * math.ceil(n_bytes / _BYTES_PER_TASK / n_cores))
    n_trees, n_passes, next_cache, next_checkpoint, last_checkpoint_path = (
        0,
        0,
        0,
        0,
        None,
    )
    try:
        while active := {
            model_id: state for model_id, state in active.items() if wanted(model_id)
        }:
            prev_cached = cached
            if n_passes >= next_cache:
                cached = _apply_pending_steps(cached, active).persist(
                    StorageLevel.MEMORY_AND_DISK_DESER
                )
                next_cache = n_passes + _PASSES_PER_CACHE
                if n_passes >= next_checkpoint:
                    cached.checkpoint()
                    next_checkpoint = n_passes + _PASSES_PER_CHECKPOINT
                for state in active.values():
                    state.steps.clear()
            shuffles = HistogramShuffles(
                {m: s.settings.depth for m, s in active.items()},
                bin_counts,
                cached.getNumPartitions(),
            )
            while unfinished := {
                model_id: state
                for model_id, state in active.items()
                if len(state.trees) == n_trees
            }:
                max_pairs = max(
                    1, _SUMS_PER_PASS // (int(bin_counts.sum()) * len(unfinished))
                )
                requests = {
                    model_id: state.request(max_pairs)
                    for model_id, state in unfinished.items()
                }
                best_splits = find_splits(
                    _apply_pending_steps(cached, unfinished),
                    requests,
                    bin_counts,
                    categorical_features,
                    shuffles,
                )
                n_passes += 1
                for model_id, splits in best_splits.items():
                    active[model_id].extend(splits)
            shuffles.release()
            n_trees += 1
            if cached is not prev_cached:
                prev_cached.unpersist()
                if checkpoint_path := cached.getCheckpointFile():
                    if last_checkpoint_path:
                        remove_dir(spark, last_checkpoint_path)
                    last_checkpoint_path = checkpoint_path
            for model_id in [
                model_id
                for model_id in active
                if candidates[model_id].n_trees == n_trees
            ]:
                yield model_id, BoostedTrees(bins, active.pop(model_id).trees)
    finally:
        cached.unpersist()
        if last_checkpoint_path:
            remove_dir(spark, last_checkpoint_path)


def _build_blocks(
    rows: DataFrame,
    preparation: Preprocessor,
    bins: Bins,
    candidates: Sequence[BoostingConfig],
    families: Sequence[str],
) -> RDD[BlockState]:
    """Build a block per partition and family. Deeper trees use smaller bundles, as each node stores a sum per code."""
    groups = [
        [model_id for model_id, name in enumerate(families) if name == family]
        for family in dict.fromkeys(families)
    ]
    depths = [
        max(candidates[model_id].depth for model_id in model_ids)
        for model_ids in groups
    ]

    def pack_blocks(
        partition_id: int, labels: np.ndarray, binned: np.ndarray
    ) -> tuple[BlockState, ...]:
        code_limits = (np.clip(len(labels) >> depth, 32, 256) for depth in depths)
        blocks = (
            Block.pack(partition_id, labels, binned, bins.sizes, max_codes)
            for max_codes in code_limits
        )
        return tuple(zip(blocks, map(dict.fromkeys, groups)))

    return bins.blocks(rows, preparation, pack_blocks).flatMap(iter)


def _apply_pending_steps(
    cached: RDD[BlockState], states: Mapping[int, _BoostingState]
) -> RDD[BlockState]:
    return advance(
        cached, {model_id: tuple(state.steps) for model_id, state in states.items()}
    )


class _BoostingState:
    """Training state of one model: completed trees, the current tree, and steps not yet applied to the cached rows."""

    def __init__(self, settings: BoostingConfig):
        fractions = (settings.rate, settings.row_share, settings.column_share)
        if (
            min(settings.n_trees, settings.depth, settings.default_weight, *fractions)
            <= 0
            or max(fractions) > 1
        ):
            raise ValueError(
                f"Sizes and weights must be positive, and shares at most 1, unlike in {settings}."
            )
        self.settings = settings
        self.trees: list[Tree] = []
        self.steps: list[Step] = []
        self._plant()

    def request(self, max_pairs: int) -> SplitRequest:
        """Build a request for the next nodes to split: the root, or up to ``max_pairs`` complete sibling pairs."""
        start = len(self.left)
        n_splittable = int(np.searchsorted(self.depth, self.settings.depth))
        nodes = range(start, min(n_splittable, start + 2 * max_pairs))
        return SplitRequest(
            self.settings, len(self.trees), nodes, self.lighter, self.parents
        )

    def extend(self, splits: Splits) -> None:
        """Apply ``splits`` to the requested nodes, and start a new tree if no nodes remain to be split."""
        start, is_split = len(self.left), splits.gain > 0
        nodes = start + np.arange(len(is_split))
        left = np.where(
            is_split, len(self.depth) + 2 * (np.cumsum(is_split) - 1), nodes
        )
        self.value[nodes] = splits.means[:, 0]
        self.value = np.append(self.value, splits.means[is_split, 1:])
        self.depth = np.append(
            self.depth, np.repeat(self.depth[nodes[is_split]] + 1, 2)
        )
        self.left = np.append(self.left, left)
        self.lighter = np.append(self.lighter, (left + splits.lighter)[is_split])
        self.parents = np.append(self.parents, nodes[is_split])
        self.splits.append(splits)
        self.steps.append(SplitStep(start, splits, left))
        if not self.request(1).nodes:
            self._finish()

    def _plant(self) -> None:
        self.value, self.depth, self.left = (
            np.zeros(1),
            np.zeros(1, np.int32),
            np.zeros(0, np.intp),
        )
        self.lighter, self.parents = np.zeros(1, np.intp), np.zeros(1, np.intp)
        self.splits: list[Splits] = []

    def _finish(self) -> None:
        deepest_leaves = np.arange(len(self.left), len(self.depth))
        feature, gain, goes_right = (
            np.append(
                values, np.zeros((len(deepest_leaves), *values.shape[1:]), values.dtype)
            )
            for values in Splits.join(self.splits)[:3]
        )
        value = self.value * (self.settings.rate if self.trees else 1.0)
        self.trees.append(
            Tree(
                feature,
                gain,
                goes_right,
                np.append(self.left, deepest_leaves),
                value,
                self.depth,
            )
        )
        self.steps.append(value)
        self._plant()
