"""Task-level routines for gradient boosting: build residual histograms by node and bin, and find the best splits.

Each histogram entry is a complex number, with the sum of weights as its real part and the sum of weighted residuals
as its imaginary part, so that a single addition accumulates both.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Gains within this relative tolerance are treated as ties, so that summation order does not affect the chosen split.
_TIE_TOLERANCE = 1e-9
_MIN_GAIN_PER_WEIGHT = 1e-20


class Splits(NamedTuple):
    """The best split for each node in a batch.

    Attributes:
        gain: Reduction in squared error from the split; 0 if the node remains a leaf.
        goes_right: Packed bitmask with one bit per bin of ``feature``.
        means: Mean residuals of the node, its left child and its right child.
        lighter: 1 if the right child has less total weight than the left, else 0.
    """

    feature: np.ndarray
    gain: np.ndarray
    goes_right: np.ndarray
    means: np.ndarray
    lighter: np.ndarray

    @classmethod
    def join(cls, batches: Sequence[Splits]) -> Splits:
        """Concatenate batches of splits in order."""
        return cls(*map(np.concatenate, zip(*batches)))

    @classmethod
    def best(cls, candidates: Sequence[Splits]) -> Splits:
        """Select the candidate split with the highest gain for each node, taking the first on ties."""
        if len(candidates) == 1:
            return candidates[0]
        stacked = cls(*map(np.stack, zip(*candidates)))
        best_indices = np.argmax(
            stacked.gain >= stacked.gain.max(axis=0) * (1 - _TIE_TOLERANCE), axis=0
        )
        return cls(
            *(values[best_indices, np.arange(len(best_indices))] for values in stacked)
        )


class Block(NamedTuple):
    """The binned rows of one partition.

    Adjacent features with few distinct bin combinations, such as the one-hot indicators of a column, are bundled
    into one code per row. A pass then costs one addition per bundle instead of one per feature.

    Attributes:
        signs: Signed labels: 1 for a default, else -1.
        codes: Bundle codes, indexed by bundle and row.
        bin_of: Lookup table from feature and bundle code to bin.
        offsets: Start offset of each bundle in the global code index.
        gathered: Global code indices sorted by bin. ``starts`` holds the start offset of each bin.
    """

    number: int
    signs: np.ndarray
    codes: np.ndarray
    bundle_of: np.ndarray
    bin_of: np.ndarray
    offsets: np.ndarray
    gathered: np.ndarray
    starts: np.ndarray

    @classmethod
    def pack(
        cls,
        partition_id: int,
        labels: np.ndarray,
        binned: np.ndarray,
        bin_counts: np.ndarray,
        most_codes: int,
    ) -> Block:
        """Bundle the binned features of a partition. ``bin_counts`` holds the number of bins per feature."""
        codes, code_tables = [], []
        for bins, n_bins in zip(binned, bin_counts):
            if codes and code_tables[-1].shape[1] <= most_codes:
                joint_codes = codes[-1].astype(np.intp) * n_bins + bins
                is_observed = np.bincount(joint_codes) > 0
                if len(observed_codes := np.flatnonzero(is_observed)) <= most_codes:
                    codes[-1] = (np.cumsum(is_observed) - 1).astype(binned.dtype)[
                        joint_codes
                    ]
                    code_tables[-1] = np.vstack(
                        [
                            code_tables[-1][:, observed_codes // n_bins],
                            observed_codes % n_bins,
                        ]
                    )
                    continue
            codes.append(bins)
            code_tables.append(np.arange(n_bins)[None])
        offsets = np.cumsum([0, *(table.shape[1] for table in code_tables)])
        bundle_of = np.repeat(
            np.arange(len(code_tables)), [len(table) for table in code_tables]
        )
        bin_of = np.zeros((len(bin_counts), np.diff(offsets).max()), binned.dtype)
        bin_indices, code_indices = [], []
        feature_bins = (bins for table in code_tables for bins in table)
        for feature, (bins, bin_offset) in enumerate(
            zip(feature_bins, np.cumsum(bin_counts) - bin_counts)
        ):
            bin_of[feature, : len(bins)] = bins
            bin_indices.append(bin_offset + bins)
            code_indices.append(offsets[bundle_of[feature]] + np.arange(len(bins)))
        # Map bins without a code to an unused sentinel code, so that every bin has at least one entry.
        bin_indices.append(
            np.setdiff1d(np.arange(bin_counts.sum()), np.concatenate(bin_indices))
        )
        code_indices.append(np.full(len(bin_indices[-1]), offsets[-1]))
        counts = np.bincount(np.concatenate(bin_indices))
        codes_by_bin = np.concatenate(code_indices)[
            np.argsort(np.concatenate(bin_indices), kind="stable")
        ].astype(np.int32)
        signs = (2 * labels - 1).astype(np.int8)
        return cls(
            partition_id,
            signs,
            np.stack(codes),
            bundle_of,
            bin_of,
            offsets,
            codes_by_bin,
            np.cumsum(counts) - counts,
        )

    def sums(
        self,
        slots: np.ndarray,
        n_slots: int,
        values: np.ndarray,
        row_indices: np.ndarray | None = None,
    ) -> np.ndarray:
        """Build histograms by summing ``values`` per slot and feature bin over ``row_indices`` (default: all rows)."""
        width = self.offsets[-1] + 1
        totals = np.zeros(n_slots * width, complex)
        slot_offsets = slots * width
        indices = np.empty(len(slots), np.intp)
        for codes, offset in zip(self.codes, self.offsets.tolist()):
            indices[:] = codes if row_indices is None else codes.take(row_indices)
            if n_slots > 1:
                indices += slot_offsets
            np.add.at(totals[offset:], indices, values)
        return np.add.reduceat(
            totals.reshape(n_slots, width).take(self.gathered, axis=1),
            self.starts,
            axis=1,
        )

    def descend(
        self, nodes: np.ndarray, start: int, splits: Splits, left: np.ndarray
    ) -> np.ndarray:
        """Return each row's node after splitting the nodes from ``start`` onward. Right children are at ``left + 1``."""
        end = start + len(left)
        n_codes = self.bin_of.shape[1]
        bits = np.unpackbits(splits.goes_right, axis=1)
        goes_right = bits.take(
            self.bin_of[splits.feature]
            + np.arange(0, bits.size, bits.shape[1])[:, None]
        )
        children = (left[:, None] + goes_right).ravel()
        bundles = self.bundle_of[splits.feature]
        if start == 0:
            return children.take(self.codes[bundles[0]])
        n_nodes = max(end, nodes.max() + 1)
        transitions = np.repeat(np.arange(n_nodes), n_codes)
        bundle_offsets = np.zeros(n_nodes, np.intp)
        transitions[start * n_codes : end * n_codes], bundle_offsets[start:end] = (
            children,
            bundles * len(nodes),
        )
        indices = bundle_offsets.take(nodes)
        indices += np.arange(len(nodes))
        indices[:] = self.codes.take(indices)
        indices += nodes * n_codes
        return transitions.take(indices)


def find_best_splits(
    histograms: np.ndarray,
    bin_counts: np.ndarray,
    feature_range: range,
    categorical_features: Sequence[int],
    feature_mask: np.ndarray,
    min_child_weight: float,
) -> Splits:
    """Find each node's split with the largest squared error reduction within ``feature_mask``, taking the first on ties.

    ``histograms`` covers the features in ``feature_range``. Bins of ``categorical_features`` are sorted by mean residual,
    since the optimal subset split is a cut in that order. Each child's weight must exceed ``min_child_weight``.
    """
    is_categorical = np.zeros(len(bin_counts), bool)
    is_categorical[categorical_features] = True
    max_bins = bin_counts.max()
    bin_counts = bin_counts[feature_range.start : feature_range.stop]
    feature_mask = feature_mask[:, feature_range.start : feature_range.stop]
    offsets = np.cumsum(bin_counts) - bin_counts
    bin_to_feature = np.repeat(np.arange(len(bin_counts)), bin_counts)
    total = histograms[:, : bin_counts[0]].sum(axis=1, keepdims=True)
    node_mean = total.imag / np.maximum(total.real, np.finfo(float).tiny)
    cat_bins = np.flatnonzero(is_categorical[feature_range.start + bin_to_feature])
    histograms, cat_sums = histograms.copy(), histograms.take(cat_bins, axis=1)
    cat_means = np.divide(
        cat_sums.imag,
        cat_sums.real,
        out=np.full(cat_sums.shape, np.inf),
        where=cat_sums.real > 0,
    )
    order = np.lexsort(
        (cat_means, np.broadcast_to(bin_to_feature[cat_bins], cat_means.shape))
    )
    histograms[:, cat_bins] = np.take_along_axis(cat_sums, order, axis=1)
    left_weight = np.cumsum(histograms.real, axis=1) - total.real * bin_to_feature
    right_weight, centered_sum = total.real - left_weight, np.cumsum(
        histograms.imag - histograms.real * node_mean, axis=1
    )
    is_valid = (
        (left_weight > min_child_weight)
        & (right_weight > min_child_weight)
        & np.repeat(feature_mask, bin_counts, axis=1)
    )
    gains = np.divide(
        centered_sum**2,
        left_weight * right_weight,
        out=np.zeros(left_weight.shape),
        where=is_valid,
    )
    cut = np.argmax(
        gains >= gains.max(axis=1, keepdims=True) * (1 - _TIE_TOLERANCE), axis=1
    )

    feature = bin_to_feature[cut]
    gain, left_weight, right_weight, centered_sum = (
        values[np.arange(len(cut)), cut]
        for values in (gains, left_weight, right_weight, centered_sum)
    )
    bin_ranks = np.tile(np.arange(max_bins), (len(cut), 1))
    node, position = np.nonzero(bin_to_feature[cat_bins] == feature[:, None])
    bin_ranks[node, cat_bins[order[node, position]] - offsets[feature[node]]] = (
        cat_bins[position] - offsets[feature[node]]
    )
    is_split = gain > _MIN_GAIN_PER_WEIGHT
    goes_right = np.packbits(
        (bin_ranks > (cut - offsets[feature])[:, None]) & is_split[:, None], axis=1
    )
    mean_deltas = [
        0 * centered_sum,
        centered_sum / np.maximum(left_weight, min_child_weight),
        -centered_sum / np.maximum(right_weight, min_child_weight),
    ]
    feature = (feature_range.start + feature).astype(np.int32)
    gain = gain * total.real[:, 0] * is_split
    return Splits(
        feature,
        gain,
        goes_right,
        node_mean + np.stack(mean_deltas, 1),
        right_weight < left_weight,
    )
