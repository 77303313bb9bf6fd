"""Stratified holdout splits, stratified folds and class weights.

Each row gets a 64-bit hash of the seed and its key. Rank selection finds the hash thresholds that split each
class into exactly the required sizes, and each row is then assigned by its own hash. The rows are never sorted
or shuffled, and the assignment is deterministic across task retries and independent of row order. Keys must be
unique; distinct integer keys never have a hash collision.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.operators.quantiles import select_ranks

SEED = 42
TEST_SHARE = 0.2


class Assignment(NamedTuple):
    """An expression that assigns each row to a split, and the class sizes it is based on."""

    column: Column
    class_sizes: dict[int, int]


def holdout_size(class_size: int, test_share: float) -> int:
    """Return the number of test rows for a class, rounded to the nearest integer."""
    return math.floor(class_size * test_share + 0.5)


def assign_holdout(
    df: DataFrame,
    key_col: str,
    label_col: str,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> Assignment:
    """Flag test rows so that every class has exactly ``holdout_size`` of them."""
    if not 0 <= test_share <= 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}.")
    split_id, sizes = _stratify(
        df, key_col, label_col, seed, lambda size: [holdout_size(size, test_share)]
    )
    return Assignment(split_id == 0, sizes)


def assign_folds(
    df: DataFrame, key_col: str, label_col: str, n_folds: int = 5, seed: int = SEED
) -> Assignment:
    """Assign each row a zero-based fold, so that fold sizes within a class differ by at most one."""
    if n_folds < 2:
        raise ValueError(f"At least two folds are needed, not {n_folds}.")
    return _stratify(
        df,
        key_col,
        label_col,
        seed,
        lambda size: [size * fold // n_folds for fold in range(1, n_folds)],
    )


def class_sizes(df: DataFrame, label_col: str) -> dict[int, int]:
    """Count the rows in each class."""
    return dict(df.groupBy(label_col).count().collect())


def lookup_by_class(label_col: str, values: Mapping[int, Column | float]) -> Column:
    """Map each row's class label to its entry in ``values``."""
    return F.coalesce(
        *(F.when(F.col(label_col) == label, value) for label, value in values.items()),
        F.lit(None),
    )


def balanced_weights(sizes: Mapping[int, int]) -> dict[int, float]:
    """Return per-class row weights that give every class the same total weight and sum to the row count."""
    return {
        label: sum(sizes.values()) / (len(sizes) * size)
        for label, size in sizes.items()
    }


def positive_weights(multiplier: float) -> dict[int, float]:
    """Return per-class row weights that scale the positive class by ``multiplier``."""
    return {0: 1.0, 1: float(multiplier)}


def _stratify(
    df: DataFrame,
    key_col: str,
    label_col: str,
    seed: int,
    boundaries_fn: Callable[[int], list[int]],
) -> Assignment:
    """Assign split indices within each class. ``boundaries_fn`` returns the ranks at which new splits start."""

    def get_boundaries(size: int) -> list[int]:
        return [rank for rank in boundaries_fn(size) if rank < size]

    hashed = F.xxhash64(F.lit(seed), F.col(key_col))
    stats = select_ranks(
        df.select(F.col(label_col).cast("int").alias("series"), hashed.alias("value")),
        get_boundaries,
    )
    splits = {
        label: sum(
            (
                (hashed >= stat.values[rank]).cast("int")
                for rank in get_boundaries(stat.n)
            ),
            F.lit(0),
        )
        for label, stat in stats.items()
    }
    return Assignment(
        lookup_by_class(label_col, splits).cast("int"),
        {label: stat.n for label, stat in stats.items()},
    )
