"""Executor-side correlation code: per-partition sums of squares and cross products.

Constant columns must have a variance of exactly 0, so the data is shifted by an observed value instead of
the mean, which is subject to rounding error.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

FIELDS = ("n", "mean_x", "mean_y", "xx", "yy", "xy")
SCHEMA = "x bigint, y bigint, " + ", ".join(f"{name} double" for name in FIELDS)

# A centred sum of squares below this fraction of the raw sum has lost too much precision to cancellation.
_CANCELLATION = 1e-5


def partition_comoments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate batches of two ``array<double>`` columns into one row of co-moments per pair of array indices.

    A single column is paired with itself.
    """
    acc = None
    for batch in batches:
        if batch.num_rows:
            matrices = [
                c.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                for c in batch.columns
            ]
            moments = _comoments(matrices[0], matrices[-1])
            acc = moments if acc is None else _merge_comoments(acc, moments)
    if acc is not None:
        columns = [*np.indices(acc.shape[1:]), *acc]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c.ravel()) for c in columns], names=["x", "y", *FIELDS]
        )


def _comoments(x: np.ndarray, y: np.ndarray, refine: bool = True) -> np.ndarray:
    """Compute ``FIELDS`` for each pair of ``x`` and ``y`` columns, using the rows where neither is missing."""
    (mask_x, shift_x, dx), (mask_y, shift_y, dy) = _deviations(x), _deviations(y)
    n = mask_x.T @ mask_y
    mean_dx = dx.T @ mask_y / np.maximum(n, 1)
    mean_dy = mask_x.T @ dy / np.maximum(n, 1)
    sum_sq_x = (dx * dx).T @ mask_y
    sum_sq_y = mask_x.T @ (dy * dy)
    xx = sum_sq_x - n * mean_dx**2
    yy = sum_sq_y - n * mean_dy**2
    xy = dx.T @ dy - n * mean_dx * mean_dy
    moments = np.stack(
        [n, shift_x[:, None] + mean_dx, shift_y + mean_dy, xx, yy, xy]
    ) * (n > 0)
    if refine:
        for i, j in np.argwhere(
            (xx < _CANCELLATION * sum_sq_x) | (yy < _CANCELLATION * sum_sq_y)
        ):
            pair_mask = mask_x[:, i] * mask_y[:, j] > 0
            moments[:, i, j] = _comoments(
                x[pair_mask, i, None], y[pair_mask, j, None], refine=False
            ).ravel()
    return moments


def _deviations(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a 0/1 mask of non-NaN values, each column's first non-NaN value, and the deviations from it."""
    mask = ~np.isnan(values)
    shift = np.nan_to_num(values[mask.argmax(axis=0), np.arange(values.shape[1])])
    return mask.astype(float), shift, np.where(mask, values - shift, 0.0)


def _merge_comoments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the co-moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    n = left[0] + right[0]
    right_weight = right[0] / np.maximum(n, 1)
    dx, dy = right[1:3] - left[1:3]
    centred_sums = (
        left[3:]
        + right[3:]
        + left[0] * right_weight * np.stack([dx * dx, dy * dy, dx * dy])
    )
    return np.stack(
        [n, left[1] + dx * right_weight, left[2] + dy * right_weight, *centred_sums]
    )
