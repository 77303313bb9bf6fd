"""Model training on a single training set."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, cached_property, partial
from threading import BoundedSemaphore
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.models.boosting import boost
from lendscope.models.examples import IS_TEST, Examples
from lendscope.models.families import (
    Encoding,
    ModelFamily,
    TrainingStats,
    build_boosting_config,
    resolve_families,
    forest_settings,
)
from lendscope.models.forest import grow_forests
from lendscope.models.preparation import VECTOR, Preprocessor
from lendscope.models.risk_model import PROBABILITY, RiskModel
from lendscope.models.space import Hyperparameters
from lendscope.operators import sampling
from lendscope.operators.auc import exact_auc
from lendscope.sources.schemas import LABEL

_WEIGHT = "weight"
# Limit concurrent fits across all searches, families and folds, since MLlib caches a copy of the data for each fit.
_MOST_FITS = 12
_FITS_AT_ONCE = BoundedSemaphore(_MOST_FITS)
# Above this limit, cached partitions are evicted from memory and every pass reads them from disk.
_PARTITIONS_PER_CORE = 6
# Below this row count, task startup dominates each pass, and MLlib tasks start faster than Python tasks.
_LEAST_ROWS_TO_BUNDLE = 5_000
# Forests need a higher threshold because each pass also has a fixed per-tree overhead.
_LEAST_ROWS_TO_BIN_FORESTS = 50_000


@dataclass(frozen=True)
class TrainingSet:
    """Labelled examples and a preprocessor fitted only on those examples. Reusable across fits."""

    examples: Examples
    preparation: Preprocessor
    class_sizes: dict[int, int]

    @classmethod
    def prepare(
        cls, examples: Examples, encoding: Encoding, row_filter: Column
    ) -> TrainingSet:
        """Fit the preprocessor on the filtered rows, kept as a view of the examples so that folds copy no data."""
        train_df = examples.rows.filter(row_filter)
        class_sizes = sampling.class_sizes(train_df, LABEL)
        preprocessor = encoding.preparation.learn(
            train_df, examples.design, sum(class_sizes.values())
        )
        return cls(Examples(train_df, examples.design), preprocessor, class_sizes)

    def take(self, positions: Sequence[int]) -> TrainingSet:
        """Select the predictors at ``positions`` without refitting the preprocessor."""
        return TrainingSet(
            self.examples.take(positions),
            self.preparation.take(positions),
            self.class_sizes,
        )

    @cached_property
    def vectors(self) -> DataFrame:
        """The label and preprocessed feature vector of each row."""
        return self.examples.rows.select(LABEL, self.preparation.vector())

    def bundles(self, family: ModelFamily, n_models: int = 1) -> bool:
        """Return whether to train ``n_models`` models of this family with ``fit_binned`` instead of MLlib.

        Regardless of table size, boosted models beyond the MLlib concurrency limit would spend most of the time queued.
        """
        if family.is_boosted and n_models > _MOST_FITS:
            return True
        min_rows = (
            _LEAST_ROWS_TO_BUNDLE if family.is_boosted else _LEAST_ROWS_TO_BIN_FORESTS
        )
        return family.has_trees and sum(self.class_sizes.values()) >= min_rows

    def fit_binned(
        self,
        family: ModelFamily | Sequence[ModelFamily],
        candidates: Sequence[Hyperparameters],
        is_needed: Callable[[int], bool] = lambda index: True,
    ) -> Iterator[tuple[int, RiskModel]]:
        """Fit tree models in shared passes, yielding ``(candidate index, model)`` as each one finishes.

        Boosted candidates may each use a different family.
        """
        families = resolve_families(candidates, family)
        n_rows = sum(self.class_sizes.values())
        full_settings = [
            fam.complete(settings)
            for fam, settings in zip(families, candidates, strict=True)
        ]
        if len({fam.learner for fam in families}) > 1:
            raise ValueError(
                "Only families with the same learner can share their passes."
            )
        self._check_classes()
        if all(fam.is_boosted for fam in families):
            train = partial(boost, families=[fam.name for fam in families])
            configs = [build_boosting_config(settings) for settings in full_settings]
        else:
            weight_ratios = (
                weights[1] / weights[0]
                for weights in map(self._class_weights, full_settings)
            )
            train = grow_forests
            configs = list(map(forest_settings, full_settings, weight_ratios))
        for index, trees in train(
            self.examples.rows, self.preparation, n_rows, configs, is_needed
        ):
            yield index, RiskModel(
                families[index],
                full_settings[index],
                self.examples.design,
                self.preparation,
                trees,
            )

    def fit(
        self, family: ModelFamily, settings: Hyperparameters | None = None
    ) -> RiskModel:
        """Fit one model, using the family's defaults for unspecified hyperparameters."""
        settings = family.complete(settings or {})
        if self.bundles(family):
            return dict(self.fit_binned(family, [settings]))[0]
        self._check_classes()
        weights = self._class_weights(settings)
        total_weight = sum(
            weights[label] * size for label, size in self.class_sizes.items()
        )
        estimator = family.learner(
            settings, TrainingStats(total_weight, self.preparation.bins)
        )
        estimator.setParams(featuresCol=VECTOR, labelCol=LABEL, weightCol=_WEIGHT)
        weight_col = sampling.lookup_by_class(LABEL, weights).alias(_WEIGHT)
        rdd = self.examples.rows.rdd
        with _get_fit_semaphore(
            max_concurrent_fits(rdd.getNumPartitions(), rdd.context.defaultParallelism)
        ), _FITS_AT_ONCE:
            classifier = estimator.fit(self.vectors.select(LABEL, weight_col, VECTOR))
        return RiskModel(
            family, settings, self.examples.design, self.preparation, classifier
        )

    def _class_weights(self, settings: Hyperparameters) -> dict[int, float]:
        if settings.get("balanced"):
            return sampling.balanced_weights(self.class_sizes)
        return sampling.positive_weights(settings.get("scale_pos_weight", 1.0))

    def _check_classes(self) -> None:
        if set(self.class_sizes) != {0, 1}:
            raise ValueError(
                f"Fitting needs rows of the classes 0 and 1, but there are {self.class_sizes}."
            )


def max_concurrent_fits(n_partitions: int, n_cores: int) -> int:
    """Return the limit on concurrent fits for a table. The limit is 1 if a single fit saturates the cluster."""
    return max(1, min(_MOST_FITS, _PARTITIONS_PER_CORE * n_cores // n_partitions))


@cache
def _get_fit_semaphore(n_fits: int) -> BoundedSemaphore:
    return BoundedSemaphore(n_fits)


class HoldoutSet(NamedTuple):
    """Held-out rows, vectorized with the training set's preprocessor."""

    vectors: DataFrame


@contextmanager
def keeping_vectors(*sets: TrainingSet | HoldoutSet) -> Iterator[None]:
    """Persist each set's vectors for reuse within the block. Disk-only storage leaves memory free for MLlib."""
    persisted_dfs = [
        dataset.vectors.persist(StorageLevel.DISK_ONLY) for dataset in sets
    ]
    try:
        yield
    finally:
        for df in persisted_dfs:
            df.unpersist()


def fit_model(
    examples: Examples, family: ModelFamily, settings: Hyperparameters | None = None
) -> RiskModel:
    """Fit one model on the training split."""
    training_set = TrainingSet.prepare(examples, family.encoding, ~F.col(IS_TEST))
    with keeping_vectors(training_set):
        return training_set.fit(family, settings)


class HoldoutResult(NamedTuple):
    """Row counts and exact ROC-AUCs of the training and test splits."""

    n_train: int
    n_test: int
    train_auc: float | None
    test_auc: float | None

    @classmethod
    def measure(cls, scores_df: DataFrame) -> HoldoutResult:
        """Compute metrics for both splits from the label, ``is_test`` and probability columns."""
        split_metrics = exact_auc(scores_df, LABEL, PROBABILITY, by=[IS_TEST]).collect()
        sizes = {row[IS_TEST]: row.n_positive + row.n_negative for row in split_metrics}
        aucs = {row[IS_TEST]: row.auc for row in split_metrics}
        return cls(
            sizes.get(False, 0), sizes.get(True, 0), aucs.get(False), aucs.get(True)
        )
