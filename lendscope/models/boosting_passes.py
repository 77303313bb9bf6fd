"""A single Spark job that finds splits for the active nodes of multiple boosted models on the same binned rows.

Uses histogram subtraction: only the lower-weight sibling's histogram is aggregated from rows. The other sibling's is
the parent's minus that one, and the parent's is derived from the shuffle output of earlier levels. Sibling pair ``p``
consists of nodes ``2p - 1`` and ``2p``; pair 0 is the root.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from lendscope.models.binned import Block, Splits, find_best_splits
from lendscope.runtime import settle_worker

# Sized so that a chunk of histogram entries fits in the CPU cache.
_SUMS_PER_CHUNK = 2**15
_SUMS_PER_REDUCER = 2**20


class BoostingConfig(NamedTuple):
    """Hyperparameters of a boosted model. Rows are sampled per tree and features per node."""

    n_trees: int
    depth: int
    rate: float
    row_share: float
    column_share: float
    least_rows: int
    default_weight: float
    seed: int


class SplitStep(NamedTuple):
    """An update that routes rows to child nodes, for the nodes starting at index ``first``."""

    first: int
    splits: Splits
    left: np.ndarray


# A completed tree is also a step, represented as an array of per-node margin increments.
Step = SplitStep | np.ndarray
# A block with its row margins and node assignments for each model in training (None before the model's first step).
BlockState = tuple[Block, dict[int, tuple[np.ndarray, np.ndarray] | None]]


class SplitRequest(NamedTuple):
    """The nodes to split in a model's current tree, with the lower-weight node and parent of each sibling pair."""

    settings: BoostingConfig
    tree: int
    nodes: range
    lighter: np.ndarray
    parents: np.ndarray

    @property
    def pairs(self) -> range:
        """Indices of the sibling pairs that cover ``nodes``."""
        return range((self.nodes.start + 1) // 2, self.nodes.stop // 2 + 1)

    def lineage(self, nodes: range) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the nodes' pair indices and a heavier-sibling mask, then repeat for the heavier nodes' parents."""
        current_nodes = np.arange(nodes.start, nodes.stop)
        while len(current_nodes):
            pairs = (current_nodes + 1) // 2
            is_heavier = self.lighter[pairs] != current_nodes
            yield pairs, is_heavier
            current_nodes = self.parents[pairs[is_heavier]]


class HistogramShuffles:
    """Tracks the shuffled histograms for every level of each model's current tree.

    Each shard in ``pieces`` is a (model, feature range) pair and is sent to the same reducer at every level.
    """

    def __init__(self, depths: Mapping[int, int], sizes: np.ndarray, n_tasks: int):
        loads = {
            m: n_tasks * int(sizes.sum()) * 2 ** (depth - 1) / _SUMS_PER_REDUCER
            for m, depth in depths.items()
        }
        self.pieces = [
            (model_id, span)
            for model_id in sorted(loads, key=loads.get, reverse=True)
            for span in _partition_predictors(
                sizes, min(n_tasks, math.ceil(loads[model_id]))
            )
        ]
        self.n_reducers = min(len(self.pieces), n_tasks, math.ceil(sum(loads.values())))
        self.levels: RDD | None = None

    def add(self, histograms: RDD) -> RDD:
        """Partition histograms by shard and return their union with all earlier levels."""
        level = histograms.partitionBy(self.n_reducers, int)
        self.levels = (
            level
            if self.levels is None
            else self.levels.union(level).partitionBy(self.n_reducers, int)
        )
        return self.levels

    def release(self) -> None:
        """Delete the shuffle files once the trees are complete."""
        self.levels.cleanShuffleDependencies()


def advance(
    rows: RDD[BlockState], steps: Mapping[int, Sequence[Step]]
) -> RDD[BlockState]:
    """Apply each model's steps. Models missing from ``steps`` are dropped, and new models start at the root."""

    def apply_steps(block_state: BlockState) -> BlockState:
        settle_worker()
        block, model_states = block_state
        updated_states = {}
        roots = np.zeros(len(block.signs), np.int8)
        for model_id in model_states.keys() & steps.keys():
            margins, nodes = model_states[model_id] or (np.zeros(len(roots)), roots)
            for step in steps[model_id]:
                if isinstance(step, SplitStep):
                    nodes = block.descend(nodes, *step)
                else:
                    margins, nodes = margins + step.take(nodes), roots
            updated_states[model_id] = margins, nodes
        return block, updated_states

    return rows.map(apply_steps)


def find_splits(
    rows: RDD[BlockState],
    requests: Mapping[int, SplitRequest],
    sizes: np.ndarray,
    unordered: Sequence[int],
    shuffles: HistogramShuffles,
) -> dict[int, Splits]:
    """Build residual histograms per partition, shuffle them by model and feature, and collect only the best splits."""
    shards = {
        shard: (model_id, span)
        for shard, (model_id, span) in enumerate(shuffles.pieces)
        if model_id in requests
    }
    offsets = np.append(0, np.cumsum(sizes))

    def build_histograms(blocks: Iterable[BlockState]) -> Iterator[tuple[int, tuple]]:
        totals = _merge_sums(
            (model_id, _residual_sums(block, *state, requests[model_id]))
            for block, model_states in blocks
            for model_id, state in model_states.items()
        )
        for shard, (model_id, span) in shards.items() if totals else ():
            yield shard, (
                requests[model_id].pairs,
                *_to_sparse(
                    totals[model_id][:, offsets[span.start] : offsets[span.stop]]
                ),
            )

    def select_splits(
        partials: Iterable[tuple[int, tuple]],
    ) -> Iterator[tuple[int, Splits]]:
        settle_worker()
        required_pairs = {
            m: {p for pairs, _ in r.lineage(r.nodes) for p in pairs.tolist()}
            for m, r in requests.items()
        }
        totals = {}
        for shard, (pairs, bitmap, sums) in partials:
            if shard in shards and not required_pairs[shards[shard][0]].isdisjoint(
                pairs
            ):
                histograms, (_, span) = totals.setdefault(shard, {}), shards[shard]
                if pairs not in histograms:
                    histograms[pairs] = np.zeros(
                        (len(pairs), offsets[span.stop] - offsets[span.start]), complex
                    )
                # An unpickled array has its own dtype instance, which would hit a NumPy slow path without the view.
                np.add.at(
                    histograms[pairs].ravel(),
                    np.flatnonzero(np.unpackbits(bitmap).view(bool)),
                    sums.view(complex),
                )
        while totals:
            shard, histograms = totals.popitem()
            model_id, span = shards[shard]
            yield shard, _split_nodes(
                histograms, requests[model_id], sizes, span, unordered
            )

    splits_by_shard = (
        shuffles.add(rows.mapPartitions(build_histograms))
        .mapPartitions(select_splits)
        .collectAsMap()
    )
    splits_by_model = {model_id: [] for model_id in requests}
    for shard, (model_id, _) in shards.items():
        splits_by_model[model_id].append(splits_by_shard[shard])
    return {
        model_id: Splits.best(candidates)
        for model_id, candidates in splits_by_model.items()
    }


def _partition_predictors(sizes: np.ndarray, n_spans: int) -> list[range]:
    """Partition the features into at most ``n_spans`` contiguous ranges with roughly equal bin counts."""
    starts = np.unique(
        (np.cumsum(sizes) - sizes) * n_spans // sizes.sum(), return_index=True
    )[1].tolist()
    return list(map(range, starts, [*starts[1:], len(sizes)]))


def _to_sparse(histograms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a packed bitmap of the non-empty bins and their sums. Most bins of a deep node are empty."""
    is_nonempty = histograms.real > 0
    return np.packbits(is_nonempty), histograms.take(np.flatnonzero(is_nonempty))


def _merge_sums(partials: Iterable[tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
    totals = {}
    for key, sums in partials:
        totals[key] = totals[key] + sums if key in totals else sums
    return totals


def _residual_sums(
    block: Block, margins: np.ndarray, nodes: np.ndarray, request: SplitRequest
) -> np.ndarray:
    """Build the weight and residual histogram for the lower-weight node of each sibling pair.

    As in MLlib, the first tree is fitted to the -1/+1 labels and later trees to the negative gradient of the log loss.
    """
    settings = request.settings
    tree = request.tree
    pairs = request.pairs
    node_to_slot = np.full(2 * len(request.lighter), -1)
    node_to_slot[request.lighter[pairs.start : pairs.stop]] = np.arange(len(pairs))
    slots = node_to_slot.take(nodes)
    row_mask = slots >= 0
    if settings.row_share < 1:
        row_mask &= (
            _sample_rows(settings.seed, tree, block.number, len(nodes))
            < settings.row_share
        )
    # Most rows are included at the root, so zero-weighting the rest is cheaper than filtering.
    signs = block.signs
    row_indices = np.flatnonzero(row_mask) if pairs.start else None
    if row_indices is not None:
        signs = signs.take(row_indices)
        margins = margins.take(row_indices)
        slots = slots.take(row_indices)
        row_mask = True
    row_stats = np.empty(len(slots), complex)
    row_stats.real = weights = (
        np.where(signs > 0, settings.default_weight, 1.0) * row_mask
    )
    with np.errstate(over="ignore"):
        row_stats.imag = weights * (
            4 * signs / (1 + np.exp(2 * signs * margins)) if tree else signs
        )
    return block.sums(slots, len(pairs), row_stats, row_indices)


def _split_nodes(
    histograms: Mapping[range, np.ndarray],
    request: SplitRequest,
    sizes: np.ndarray,
    span: range,
    unordered: Sequence[int],
) -> Splits:
    """Find the best splits over the features in ``span``, given lower-weight sibling histograms keyed by pair range."""
    settings = request.settings
    pair_ranges = sorted(histograms, key=lambda pairs: pairs.start)
    pair_ids = np.concatenate(pair_ranges)
    lighter_sums = np.concatenate([histograms[pairs] for pairs in pair_ranges])
    min_row_weight = min(settings.default_weight, 1.0)
    chunk_size = 1 + _SUMS_PER_CHUNK // lighter_sums.shape[1]

    def find_chunk_splits(nodes: range) -> Splits:
        sums = lighter_sums[:0]
        for pairs, is_heavier in reversed(list(request.lineage(nodes))):
            parent_sums = sums
            sums = lighter_sums[np.searchsorted(pair_ids, pairs)]
            sums[is_heavier] = parent_sums - sums[is_heavier]
        # Zero out the rounding errors that histogram subtraction leaves in empty bins.
        sums *= sums.real > min_row_weight / 2
        feature_mask = _sample_columns(settings, request.tree, nodes, len(sizes))
        return find_best_splits(
            sums,
            sizes,
            span,
            unordered,
            feature_mask,
            (settings.least_rows - 0.5) * min_row_weight,
        )

    return Splits.join(
        [
            find_chunk_splits(request.nodes[i : i + chunk_size])
            for i in range(0, len(request.nodes), chunk_size)
        ]
    )


@lru_cache(maxsize=1)
def _sample_rows(seed: int, tree: int, block: int, n_rows: int) -> np.ndarray:
    """Draw a uniform value in [0, 1) for each row. Models with the same seed share the draws."""
    return np.random.default_rng([seed, tree, 1, block]).random(n_rows, np.float32)


def _sample_columns(
    settings: BoostingConfig, tree: int, nodes: range, n_features: int
) -> np.ndarray:
    """Return a mask of candidate features per node. A node's sample is independent of the other nodes in its task."""
    if settings.column_share == 1:
        return np.ones((len(nodes), n_features), bool)
    bit_gen = np.random.PCG64([settings.seed, tree]).advance(nodes[0] * n_features)
    draws = np.random.Generator(bit_gen).random((len(nodes), n_features))
    kth = math.ceil(settings.column_share * n_features) - 1
    return draws <= np.partition(draws, kth, axis=1)[:, [kth]]
