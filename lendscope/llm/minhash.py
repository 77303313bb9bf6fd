"""b-bit MinHash signatures (Li and König, 2010) and LSH band keys for finding candidate pairs."""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from lendscope.llm.shingles import combine_hashes

_SHINGLE_BATCH_SIZE = 1024


class BBitMinHash:
    """A MinHash scheme tuned to find sets with a Jaccard similarity of at least ``threshold``.

    A signature stores the lowest ``bits`` bits of each min-hash, packed into longs by bit plane.
    Two min-hashes differ if any plane differs, so comparing signatures needs only XOR, OR and a bit count.

    Args:
        n_minima: The number of hash functions, a multiple of 64.
        miss_rate: The false negative rate for a pair exactly at the threshold, applied separately to banding and
            to the similarity estimate. It drops sharply for more similar pairs.
    """

    def __init__(
        self,
        threshold: float,
        n_minima: int = 256,
        bits: int = 2,
        miss_rate: float = 5e-5,
        seed: int = 0,
    ):
        if (
            not 0 < threshold <= 1
            or n_minima < 64
            or n_minima % 64
            or not 1 <= bits <= 16
        ):
            raise ValueError(
                "Give a threshold in (0, 1], a positive multiple of 64 minima and 1 to 16 bits."
            )
        self.n_minima, self.bits = n_minima, bits
        self.band_rows, self.n_bands = _choose_band_params(
            threshold, n_minima, miss_rate
        )
        mismatch_rate = (1 - threshold) * (1 - 2.0**-bits)
        self.least_estimate = self._corrected(
            _binomial_upper_quantile(n_minima, mismatch_rate, miss_rate) + 0.5
        )
        factors, self._shifts = np.random.default_rng(seed).integers(
            1 << 32, size=(2, n_minima), dtype=np.uint32
        )
        self._factors = factors | np.uint32(1)

    def sketch(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed signature and band keys for a set of shingle hashes, both as int64 arrays."""
        min_hashes = np.full(self.n_minima, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            permuted = (
                hashes[start : start + _SHINGLE_BATCH_SIZE, None].astype(np.uint32)
                * self._factors
            )
            permuted += self._shifts
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        # The low bits of a product depend only on the low bits of the shingle hash, so mix in the higher bits.
        min_hashes ^= min_hashes >> np.uint32(12)
        planes = (min_hashes >> np.arange(self.bits)[:, None]) & 1
        bands = min_hashes[: self.band_rows * self.n_bands].reshape(
            self.band_rows, self.n_bands
        )
        band_keys = combine_hashes([np.arange(self.n_bands, dtype=np.uint64), *bands])
        return np.packbits(planes).view(np.int64), band_keys.view(np.int64)

    def estimate(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity from two signature columns."""
        n_words = self.n_minima // 64
        mismatches = F.lit(0)
        for word in range(n_words):
            diff_mask = F.lit(0)
            for index in range(word, n_words * self.bits, n_words):
                diff_mask = diff_mask.bitwiseOR(left[index].bitwiseXOR(right[index]))
            mismatches += F.bit_count(diff_mask)
        return self._corrected(mismatches)

    def estimate_table(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the pairwise Jaccard similarity matrix for the signatures in ``left`` and ``right``."""
        n_words = self.n_minima // 64
        left, right = (
            side.view(np.uint64).reshape(-1, self.bits, n_words).T
            for side in (left, right)
        )
        mismatches = np.zeros((left.shape[-1], right.shape[-1]), np.int32)
        for left_planes, right_planes in zip(left, right):
            mismatches += np.bitwise_count(
                np.bitwise_or.reduce(left_planes[:, :, None] ^ right_planes[:, None, :])
            )
        return self._corrected(mismatches)

    def _corrected(self, mismatches):
        """Convert a mismatch count to a similarity, correcting for chance low-bit collisions (1 in ``2^bits``)."""
        return 1 - mismatches / (self.n_minima * (1 - 2.0**-self.bits))


def _choose_band_params(
    threshold: float, n_minima: int, miss_rate: float
) -> tuple[int, int]:
    """Return the ``(rows, bands)`` that satisfy ``miss_rate``, maximizing rows per band and then minimizing bands."""
    for rows in range(n_minima, 0, -1):
        for bands in range(1, n_minima // rows + 1):
            if (1 - threshold**rows) ** bands <= miss_rate:
                return rows, bands
    raise ValueError(f"{n_minima} minima are too few for a threshold of {threshold}.")


def _binomial_upper_quantile(trials: int, p: float, tail_prob: float) -> int:
    """Return the smallest count that a binomial variable exceeds with probability at most ``tail_prob``."""
    if p == 0:
        return 0
    pmf = (
        math.exp(
            math.log(math.comb(trials, k))
            + k * math.log(p)
            + (trials - k) * math.log1p(-p)
        )
        for k in range(trials + 1)
    )
    return next(
        (k for k, cdf in enumerate(accumulate(pmf)) if cdf >= 1 - tail_prob), trials
    )
