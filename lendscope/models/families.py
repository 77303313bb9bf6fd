"""The five model families, each with its feature encoding, hyperparameters and MLlib estimator."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor

from lendscope.models.boosting_passes import BoostingConfig
from lendscope.models.forest_passes import ForestConfig
from lendscope.models.preparation import MissingValueEncoder, Preprocessor, Standardiser
from lendscope.models.space import Choice, Dimension, Interval, Hyperparameters
from lendscope.operators.design import Design
from lendscope.operators.sampling import SEED

TREES = "n_estimators"
MAX_ITERATIONS = 1000


class Encoding(NamedTuple):
    """Defines how a table is encoded as feature arrays and how those are preprocessed into vectors."""

    design: Callable[..., Design]
    preparation: type[Preprocessor]


FILLED = Encoding(Design.one_hot, Standardiser)
WITH_GAPS = Encoding(Design.categorical, MissingValueEncoder)


class TrainingStats(NamedTuple):
    """Training set statistics needed to configure an estimator."""

    total_weight: float
    bins: int


@dataclass(frozen=True)
class ModelFamily:
    """A classifier type with its default hyperparameters and search space."""

    name: str
    encoding: Encoding
    learner: Callable[[Hyperparameters, TrainingStats], Estimator]
    model_class: type
    defaults: Hyperparameters
    space: Mapping[str, Dimension]

    @property
    def is_boosted(self) -> bool:
        """Whether this family uses gradient-boosted trees."""
        return self.learner is _build_gbt

    @property
    def has_trees(self) -> bool:
        """Whether this family uses gradient-boosted trees or random forests."""
        return self.learner in (_build_gbt, _build_random_forest)

    def complete(self, settings: Hyperparameters) -> Hyperparameters:
        """Merge ``settings`` over the defaults, rejecting unknown hyperparameters."""
        unknown = sorted(set(settings) - set(self.defaults))
        if unknown:
            raise ValueError(f"{self.name} has no setting {', '.join(unknown)}.")
        return {**self.defaults, **settings}


def _build_logistic_regression(
    settings: Hyperparameters, facts: TrainingStats
) -> Estimator:
    """Build the estimator, scaling the penalty by total weight: MLlib averages losses, but ``c`` scales their sum."""
    penalty = 1 / (settings["c"] * facts.total_weight)
    tolerance = settings["tolerance"]
    return LogisticRegression(
        regParam=penalty, standardization=False, maxIter=MAX_ITERATIONS, tol=tolerance
    )


def _build_random_forest(settings: Hyperparameters, facts: TrainingStats) -> Estimator:
    """Build a regression forest. On a 0/1 label, its splits match Gini splits and its leaves hold the default rate.

    MLlib's forest classifier would merge sibling leaves that predict the same class. When defaults are rare,
    most leaves do, so their distinct default rates would be lost.
    """
    return RandomForestRegressor(
        numTrees=settings[TREES],
        maxDepth=settings["max_depth"],
        minInstancesPerNode=_min_rows_per_leaf(settings),
        featureSubsetStrategy="sqrt",
        cacheNodeIds=True,
        maxBins=facts.bins,
        seed=SEED,
    )


def forest_settings(settings: Hyperparameters, default_weight: float) -> ForestConfig:
    """Build a forest config with ``default_weight`` as the relative weight of the positive (loan default) class."""
    return ForestConfig(
        settings[TREES],
        settings["max_depth"],
        _min_rows_per_leaf(settings),
        default_weight,
        SEED,
    )


def build_boosting_config(settings: Hyperparameters) -> BoostingConfig:
    """Build a boosting config. Trees grow level-wise, so depth is capped to keep a full tree within ``num_leaves``."""
    depth = settings["max_depth"]
    if "num_leaves" in settings:
        depth = min(depth, settings["num_leaves"].bit_length() - 1)
    return BoostingConfig(
        n_trees=settings[TREES],
        depth=depth,
        rate=settings["learning_rate"],
        row_share=settings["subsample"],
        column_share=settings.get("colsample_bytree", 1.0),
        least_rows=_min_rows_per_leaf(settings),
        default_weight=settings.get("scale_pos_weight", 1.0),
        seed=SEED,
    )


def _build_gbt(settings: Hyperparameters, facts: TrainingStats) -> Estimator:
    config = build_boosting_config(settings)
    return GBTClassifier(
        maxIter=config.n_trees,
        maxDepth=config.depth,
        stepSize=config.rate,
        subsamplingRate=config.row_share,
        featureSubsetStrategy=(
            "all" if config.column_share == 1 else str(config.column_share)
        ),
        minInstancesPerNode=config.least_rows,
        maxBins=facts.bins,
        seed=config.seed,
    )


def _min_rows_per_leaf(settings: Hyperparameters) -> int:
    """Return the minimum leaf size. MLlib has no ``min_samples_split``, so each child must get at least half of it."""
    return max(
        settings.get("min_samples_leaf", 1),
        math.ceil(settings.get("min_samples_split", 2) / 2),
    )


# Hyperparameter search spaces.
_BALANCED = Choice((False, True))
_LEARNING_RATE = Interval(0.01, 0.3, log=True)
_SAMPLED_SHARE = Interval(0.6, 1.0)
_ROWS_PER_SPLIT = Choice.between(2, 20)
_WEIGHTED_SPACE = {
    TREES: Choice.between(50, 300),
    "max_depth": Choice.between(2, 10),
    "learning_rate": _LEARNING_RATE,
    "subsample": _SAMPLED_SHARE,
    "colsample_bytree": _SAMPLED_SHARE,
    "scale_pos_weight": Interval(1.0, 15.0),
}
_BOOSTING_DEFAULTS = {
    TREES: 100,
    "max_depth": 5,
    "learning_rate": 0.1,
    "subsample": 1.0,
}
_WEIGHTED_DEFAULTS = {
    **_BOOSTING_DEFAULTS,
    "colsample_bytree": 1.0,
    "scale_pos_weight": 1.0,
}

LOGISTIC = ModelFamily(
    "logistic",
    FILLED,
    _build_logistic_regression,
    LogisticRegressionModel,
    defaults={"c": 1.0, "balanced": False, "tolerance": 1e-6},
    space={"c": Interval(1e-4, 10.0, log=True), "balanced": _BALANCED},
)
RANDOM_FOREST = ModelFamily(
    "random_forest",
    FILLED,
    _build_random_forest,
    RandomForestRegressionModel,
    defaults={
        TREES: 100,
        "max_depth": 10,
        "min_samples_split": 2,
        "min_samples_leaf": 1,
        "balanced": False,
    },
    space={
        TREES: Choice.between(50, 300),
        "max_depth": Choice.between(3, 20),
        "min_samples_split": _ROWS_PER_SPLIT,
        "min_samples_leaf": Choice.between(1, 10),
        "balanced": _BALANCED,
    },
)
GRADIENT_BOOSTING = ModelFamily(
    "gradient_boosting",
    FILLED,
    _build_gbt,
    GBTClassificationModel,
    defaults={**_BOOSTING_DEFAULTS, "min_samples_split": 2},
    space={
        TREES: Choice.between(50, 200),
        "max_depth": Choice.between(2, 8),
        "learning_rate": _LEARNING_RATE,
        "subsample": _SAMPLED_SHARE,
        "min_samples_split": _ROWS_PER_SPLIT,
    },
)
WEIGHTED_BOOSTING = ModelFamily(
    "weighted_boosting",
    WITH_GAPS,
    _build_gbt,
    GBTClassificationModel,
    _WEIGHTED_DEFAULTS,
    _WEIGHTED_SPACE,
)
LEAF_BUDGET_BOOSTING = ModelFamily(
    "leaf_budget_boosting",
    WITH_GAPS,
    _build_gbt,
    GBTClassificationModel,
    defaults={**_WEIGHTED_DEFAULTS, "num_leaves": 31},
    space={
        **_WEIGHTED_SPACE,
        "max_depth": Choice.between(2, 15),
        "num_leaves": Choice.between(20, 150),
    },
)

FAMILIES = {
    family.name: family
    for family in (
        LOGISTIC,
        RANDOM_FOREST,
        GRADIENT_BOOSTING,
        WEIGHTED_BOOSTING,
        LEAF_BUDGET_BOOSTING,
    )
}


def get_family(name: str) -> ModelFamily:
    """Look up a model family by name."""
    if name not in FAMILIES:
        raise ValueError(
            f"There is no model type {name!r}; choose from {', '.join(FAMILIES)}."
        )
    return FAMILIES[name]


def resolve_families(
    candidates: Sequence[Hyperparameters], family: ModelFamily | Sequence[ModelFamily]
) -> Sequence[ModelFamily]:
    """Return one family per candidate, given either a single shared family or a per-candidate sequence."""
    return [family] * len(candidates) if isinstance(family, ModelFamily) else family
