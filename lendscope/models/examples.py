"""Labelled examples encoded for model training."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.operators.design import Design, select_entries
from lendscope.operators.sampling import SEED, TEST_SHARE, assign_folds, assign_holdout
from lendscope.runtime import checkpoint
from lendscope.sources.schemas import CLIENT_ID, LABEL

FEATURES = "features"
IS_TEST = "is_test"
FOLD = "fold"

# Training makes hundreds of passes, each of which launches every task and returns its result to the driver.
# Partitions should be large enough to amortise that overhead and small enough to fit in memory.
_LEAST_CELLS_PER_TASK = 1_000_000
_MOST_CELLS_PER_TASK = 16_000_000
# At this task count, partitions grow instead. Folds train concurrently, so each needs fewer tasks to keep cores busy.
_TASKS_PER_WAVE = 12
_TASKS_PER_WAVE_WITH_FOLDS = 4


@dataclass(frozen=True)
class Split:
    """A train/test split of the applicants, with cross-validation fold assignments for the training set."""

    columns: Mapping[str, Column]
    n_rows: int
    n_folds: int | None

    @classmethod
    def draw(
        cls,
        applicants: DataFrame,
        test_share: float = TEST_SHARE,
        n_folds: int | None = None,
        seed: int = SEED,
    ) -> Split:
        """Create a split from IDs and labels only, so any feature table for these applicants can reuse it."""
        is_test = F.lit(False)
        fold = F.lit(None).cast("int")
        if test_share:
            is_test = assign_holdout(
                applicants, CLIENT_ID, LABEL, test_share, seed
            ).column
        if n_folds is not None:
            fold = F.when(
                ~is_test,
                assign_folds(
                    applicants.filter(~is_test), CLIENT_ID, LABEL, n_folds, seed
                ).column,
            )
        return cls({IS_TEST: is_test, FOLD: fold}, applicants.count(), n_folds)


@dataclass(frozen=True)
class Examples:
    """A DataFrame of ID, label, ``is_test``, ``fold`` and ``features`` columns, with its feature design."""

    rows: DataFrame
    design: Design

    @classmethod
    def encode(cls, applicants: DataFrame, design: Design, split: Split) -> Examples:
        """Encode and checkpoint the applicants.

        Partitioning and row order are determined by client ID and table size. This makes seeded row sampling
        independent of the input file layout and the cluster, and ensures that a retried task samples the
        same rows.
        """
        split_columns = (column.alias(name) for name, column in split.columns.items())
        encoded_df = applicants.select(
            CLIENT_ID, LABEL, *split_columns, design.features().alias(FEATURES)
        )
        n_tasks = count_tasks(split, len(design))
        return cls(
            checkpoint(
                encoded_df.repartition(n_tasks, CLIENT_ID).sortWithinPartitions(
                    CLIENT_ID
                )
            ),
            design,
        )

    def take(self, indices: Sequence[int]) -> Examples:
        """Return the same examples with only the features at ``indices``."""
        return Examples(
            self.rows.withColumn(FEATURES, select_entries(FEATURES, indices)),
            self.design.take(indices),
        )

    def fingerprint(self) -> str:
        """Return a checksum of IDs, labels, folds and features that ignores row order and floating-point noise."""
        row_hash = F.xxhash64(
            CLIENT_ID, LABEL, FOLD, F.col(FEATURES).cast("array<float>")
        )
        return (
            self.rows.agg(F.hex(F.zeroifnull(F.bit_xor(row_hash)))).first()[0].lower()
        )


def count_tasks(split: Split, n_features: int) -> int:
    """Return the task count for a pass over the examples: up to one wave for small inputs, otherwise whole waves."""
    n_cells = split.n_rows * n_features
    wave_size = _TASKS_PER_WAVE_WITH_FOLDS if split.n_folds else _TASKS_PER_WAVE
    n_waves = 1 + n_cells // (wave_size * _MOST_CELLS_PER_TASK)
    return min(1 + n_cells // _LEAST_CELLS_PER_TASK, n_waves * wave_size)
