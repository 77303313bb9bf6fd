"""A single Spark job that finds splits for the active nodes of all trees in multiple forests on the same binned rows.

Tasks count rows by node, sampled feature, bin and class. Counts are integers, so the splits do not depend on
aggregation order.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import RDD

_COUNTS_PER_REDUCER = 2**23
_TREES_PER_REDUCER = 500
# Sized so that a chunk of rows fits in the CPU cache.
_ROWS_PER_CHUNK = 2**11
# Evenly spaced Poisson(1) quantiles. Sampling from this lookup table is several times faster than NumPy's sampler.
_POISSON = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


class ForestConfig(NamedTuple):
    """Hyperparameters of a forest. Each tree uses a bootstrap sample, and each node samples sqrt(n) of n features."""

    n_trees: int
    depth: int
    least_rows: int
    default_weight: float
    seed: int


class BinnedRows(NamedTuple):
    """A partition's index, its labels, and the bin index for each row and feature."""

    number: int
    labels: np.ndarray
    bins: np.ndarray


class PartialTree(NamedTuple):
    """A tree trained up to ``depth``. Rows whose bin exceeds a node's ``cut`` go to the right child, ``left + 1``."""

    settings: ForestConfig
    number: int
    depth: int
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    open_nodes: np.ndarray

    def shape(self) -> tuple:
        """Return a hashable key of everything that determines which rows and features the active nodes use."""
        arrays = self.feature, self.cut, self.left, self.open_nodes
        return (
            self.settings.seed,
            self.number,
            self.depth,
            *(values.tobytes() for values in arrays),
        )


class LevelSplits(NamedTuple):
    """The splits chosen for a tree's active nodes, with each child's default rate and whether it can be split again."""

    is_split: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    rates: np.ndarray
    divisible: np.ndarray
    overall_rate: float


def find_level_splits(
    blocks: RDD[BinnedRows], trees: Sequence[PartialTree], sizes: np.ndarray
) -> list[LevelSplits]:
    """Build count histograms per partition, shuffle them by tree, and collect only the best splits.

    Trees from different forests share one histogram if their random samples and splits so far are identical.
    """
    indices_by_key = {}
    for i, tree in enumerate(trees):
        indices_by_key.setdefault(tree.shape(), []).append(i)
    groups = list(indices_by_key.values())
    n_nodes = sum(len(tree.open_nodes) for tree in trees)
    n_counts = 2 * n_nodes * math.sqrt(len(sizes)) * sizes.mean()
    n_reducers = min(
        len(groups),
        math.ceil(n_counts / _COUNTS_PER_REDUCER + len(trees) / _TREES_PER_REDUCER),
    )
    broadcast_trees = blocks.context.broadcast(trees)

    def build_histograms(block: BinnedRows) -> Iterator[tuple[int, tuple]]:
        # Most counts at deep levels are 0. Sparse encoding keeps a task's shuffle output proportional to its row count.
        for group_id, tree_indices in enumerate(groups):
            counts = _count_rows(block, broadcast_trees.value[tree_indices[0]], sizes)
            nonzero = np.flatnonzero(counts > 0)
            yield group_id, (
                len(counts),
                _downcast(np.diff(nonzero, prepend=0)),
                _downcast(counts.take(nonzero)),
            )

    def select_splits(
        partials: Iterable[tuple[int, tuple]],
    ) -> Iterator[tuple[int, LevelSplits]]:
        totals = {}
        for group_id, (length, index_deltas, counts) in partials:
            if group_id not in totals:
                totals[group_id] = np.zeros(length, np.int64)
            np.add.at(
                totals[group_id],
                np.cumsum(index_deltas, dtype=np.intp),
                counts.astype(np.int64),
            )
        for group_id, counts in totals.items():
            yield from (
                (i, _best_level_splits(counts, broadcast_trees.value[i], sizes))
                for i in groups[group_id]
            )

    try:
        splits_rdd = (
            blocks.flatMap(build_histograms)
            .partitionBy(n_reducers, int)
            .mapPartitions(select_splits)
        )
        splits_by_tree = splits_rdd.collectAsMap()
        splits_rdd.cleanShuffleDependencies()
    finally:
        broadcast_trees.destroy()
    return [splits_by_tree[i] for i in range(len(trees))]


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _sample_rows(sapling: PartialTree, block: BinnedRows) -> np.ndarray:
    """Return each row's count in the tree's bootstrap sample, using Poisson sampling as in MLlib."""
    rng = np.random.default_rng(
        [sapling.settings.seed, sapling.number, 1, block.number]
    )
    return _POISSON.take(
        rng.integers(len(_POISSON), size=len(block.labels), dtype=np.uint16)
    )


def _sample_columns(sapling: PartialTree, n_features: int) -> np.ndarray:
    """Sample features without replacement using Floyd's algorithm, returning one row of indices per active node."""
    rng = np.random.default_rng(
        [sapling.settings.seed, sapling.number, 2, sapling.depth]
    )
    upper_bounds = np.arange(n_features - math.ceil(math.sqrt(n_features)), n_features)
    samples = (
        rng.random((len(upper_bounds), len(sapling.open_nodes)))
        * (upper_bounds[:, None] + 1)
    ).astype(np.intp)
    for i, draws in enumerate(samples):
        draws[(samples[:i] == draws).any(axis=0)] = upper_bounds[i]
    return samples.T.copy()


def _count_rows(
    block: BinnedRows, sapling: PartialTree, sizes: np.ndarray
) -> np.ndarray:
    """Count the sampled rows into a flat histogram ordered by class, active node, sampled feature and bin."""
    weights = _sample_rows(sapling, block)
    rows = np.flatnonzero(weights > 0)
    feature = sapling.feature.astype(np.intp)
    left = sapling.left.astype(np.intp)
    row_offsets = rows * len(sizes)
    nodes = np.zeros_like(rows)
    for _ in range(sapling.depth):
        nodes = left.take(nodes) + (
            block.bins.take(feature.take(nodes) + row_offsets) > sapling.cut.take(nodes)
        )
    n_active = len(sapling.open_nodes)
    node_to_slot = np.full(len(left), -1)
    node_to_slot[sapling.open_nodes] = np.arange(n_active)
    slots = node_to_slot.take(nodes)
    rows = rows.compress(slots >= 0)
    slots = slots.compress(slots >= 0)

    sampled_features = _sample_columns(sapling, len(sizes))
    n_bins = np.tile(sizes.take(sampled_features), (2, 1))
    bin_offsets = n_bins.cumsum().reshape(n_bins.shape) - n_bins
    row_offsets = rows * len(sizes)
    groups = slots + n_active * block.labels.take(rows)
    counts = np.zeros(n_bins.sum(), np.int32)
    weights = weights.take(rows).astype(np.int32)
    for start in range(0, len(rows), _ROWS_PER_CHUNK):
        chunk = slice(start, start + _ROWS_PER_CHUNK)
        cell_indices = sampled_features.take(slots[chunk], axis=0)
        bin_indices = bin_offsets.take(groups[chunk], axis=0)
        cell_indices += row_offsets[chunk, None]
        bin_indices += block.bins.take(cell_indices)
        np.add.at(
            counts,
            bin_indices.ravel(),
            np.repeat(weights[chunk], sampled_features.shape[1]),
        )
    return counts


def _best_level_splits(
    counts: np.ndarray, sapling: PartialTree, sizes: np.ndarray
) -> LevelSplits:
    """Find the split that most reduces weighted squared error per active node. Ties go to the first sampled feature."""
    min_rows = sapling.settings.least_rows
    pos_weight = sapling.settings.default_weight
    sampled_features = _sample_columns(sapling, len(sizes))
    n_bins = sizes.take(sampled_features).ravel()
    bin_offsets = np.cumsum(n_bins) - n_bins
    counts = counts.reshape(2, -1)
    totals = np.add.reduceat(counts, bin_offsets, axis=1)
    left = (
        counts.cumsum(axis=1)
        - np.repeat(totals.cumsum(axis=1) - totals, n_bins, axis=1)
    ).astype(float)
    right = np.repeat(totals, n_bins, axis=1) - left

    def sum_weights(class_counts: np.ndarray) -> np.ndarray:
        return class_counts[0] + pos_weight * class_counts[1]

    valid = (left[0] + left[1] >= min_rows) & (right[0] + right[1] >= min_rows)
    contrast = pos_weight * (left[1] * right[0] - left[0] * right[1])
    w_left = sum_weights(left)
    w_right = sum_weights(right)
    gains = np.divide(
        contrast**2,
        w_left * w_right * (w_left + w_right),
        out=np.zeros(len(valid)),
        where=valid,
    )
    node_offsets = bin_offsets[:: sampled_features.shape[1]]
    max_gains = np.maximum.reduceat(gains, node_offsets)
    tied = np.flatnonzero(
        gains == np.repeat(max_gains, np.diff(node_offsets, append=len(gains)))
    )
    best = tied.take(np.searchsorted(tied, node_offsets[max_gains > 0]))
    feature_slots = np.searchsorted(bin_offsets, best, side="right") - 1
    child_counts = np.stack([left[:, best], right[:, best]], axis=2).reshape(2, -1)
    class_totals = totals.sum(axis=1)
    return LevelSplits(
        is_split=max_gains > 0,
        feature=sampled_features.ravel().take(feature_slots).astype(np.int32),
        cut=(best - bin_offsets.take(feature_slots)).astype(np.uint8),
        gain=gains.take(best).astype(np.float32),
        rates=(pos_weight * child_counts[1] / sum_weights(child_counts)).astype(
            np.float32
        ),
        divisible=child_counts.all(axis=0) & (child_counts.sum(axis=0) >= 2 * min_rows),
        overall_rate=pos_weight * class_totals[1] / (sum_weights(class_totals) or 1.0),
    )
