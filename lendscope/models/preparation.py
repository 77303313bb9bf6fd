"""Preprocessors that convert feature arrays with missing values to MLlib vectors, fitted on training rows only."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.models.examples import FEATURES
from lendscope.operators.design import CATEGORY, NUMBER, Design
from lendscope.operators.scaling import Scale, compute_imputed_scale, compute_medians
from lendscope.operators.series import SeriesSet
from lendscope.runtime import run_concurrently

VECTOR = "vector"
# Quantile bins per numeric feature in tree models. More are used if a categorical feature has more levels.
TREE_BINS = 32

_MISSING_SENTINEL = -1e300


@dataclass(frozen=True)
class Standardiser:
    """Applies median imputation and standardisation. Features that are entirely missing in training are dropped."""

    scales: Sequence[Scale]

    bins = TREE_BINS

    @classmethod
    def learn(cls, train_df: DataFrame, design: Design, n_rows: int) -> Standardiser:
        """Fit on ``n_rows`` training rows. Indicator features come after the numeric ones and need no medians."""
        moments, medians = run_concurrently(
            train_df.sparkSession,
            _leading_entries(train_df, design).moments,
            lambda: compute_medians(_leading_entries(train_df, design.only(NUMBER))),
        )
        return cls(
            [
                compute_imputed_scale(*stats, n_rows)
                for stats in zip_longest(moments, medians, fillvalue=0.0)
            ]
        )

    @classmethod
    def from_document(cls, document: Mapping) -> Standardiser:
        """Deserialise the output of ``to_document``."""
        return cls([Scale(**scale) for scale in document["scales"]])

    def to_document(self) -> dict:
        """Return the fitted state as a JSON-serialisable dict."""
        return {"scales": [scale._asdict() for scale in self.scales]}

    def take(self, indices: Sequence[int]) -> Standardiser:
        """Return a standardiser restricted to the features at ``indices``."""
        return Standardiser([self.scales[index] for index in indices])

    def kept(self, names: Sequence[str]) -> list[str]:
        """Return the names of the features retained in the output vector."""
        return [
            name
            for name, scale in zip(names, self.scales, strict=True)
            if scale.median is not None
        ]

    @property
    def vector_arities(self) -> list[int]:
        """The arity of each vector element: always 0, since none is categorical."""
        return [0 for scale in self.scales if scale.median is not None]

    def matrix(self, features: pa.ListArray) -> np.ndarray:
        """Transform a batch of feature arrays into an imputed, standardised matrix."""
        median, mean, stddev = np.array(self.scales, float).reshape(-1, 3).T
        values = _as_matrix(features, len(self.scales))
        scaled = np.where(np.isnan(values), median, values)
        scaled -= mean
        scaled /= stddev
        return scaled.compress(
            [scale.median is not None for scale in self.scales], axis=1
        )

    def vector(self) -> Column:
        """Return the feature vector column."""
        return _build_feature_vector(self)


@dataclass(frozen=True)
class MissingValueEncoder:
    """Encodes missing values so trees can split on them, and marks categorical features as nominal.

    Missing values become a sentinel below all other values, which gets its own bin. If they are too rare to fill
    a bin, they would share one with the lowest values, so those features also get a 0/1 missing indicator.
    """

    arities: Sequence[int]
    flagged: Sequence[int]

    @classmethod
    def learn(
        cls, train_df: DataFrame, design: Design, n_rows: int
    ) -> MissingValueEncoder:
        """Fit on ``n_rows`` training rows."""
        arities = [
            max(len(p.levels) + 1, 2) if p.kind == CATEGORY else 0
            for p in design.predictors
        ]
        missing_counts = (
            n_rows - moments.n
            for moments in _leading_entries(train_df, design).moments()
        )
        return cls(
            arities,
            [
                i
                for i, n_missing in enumerate(missing_counts)
                if 0 < n_missing < n_rows / TREE_BINS
            ],
        )

    @classmethod
    def from_document(cls, document: Mapping) -> MissingValueEncoder:
        """Deserialise the output of ``to_document``."""
        return cls(**document)

    def to_document(self) -> dict:
        """Return the fitted state as a JSON-serialisable dict."""
        return {"arities": list(self.arities), "flagged": list(self.flagged)}

    def take(self, indices: Sequence[int]) -> MissingValueEncoder:
        """Return an encoder restricted to the features at ``indices``."""
        flagged = set(self.flagged)
        remapped_flagged = [i for i, index in enumerate(indices) if index in flagged]
        return MissingValueEncoder(
            [self.arities[index] for index in indices], remapped_flagged
        )

    @property
    def bins(self) -> int:
        """The number of bins that tree models need for these vectors."""
        return max(TREE_BINS, *self.arities)

    @property
    def vector_arities(self) -> list[int]:
        """The arity of each vector element: its number of levels if categorical, otherwise 0."""
        return [*self.arities, *(0 for _ in self.flagged)]

    def matrix(self, features: pa.ListArray) -> np.ndarray:
        """Transform a batch of feature arrays into a sentinel-filled matrix with missing indicators appended."""
        values = _as_matrix(features, len(self.arities))
        is_missing = np.isnan(values)
        return np.hstack(
            [
                np.where(is_missing, _MISSING_SENTINEL, values),
                is_missing[:, list(self.flagged)],
            ]
        )

    def vector(self) -> Column:
        """Return the feature vector column."""
        return _build_feature_vector(self)


Preprocessor = Standardiser | MissingValueEncoder


def _as_matrix(features: pa.ListArray, n_features: int) -> np.ndarray:
    return (
        features.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(features), n_features)
    )


def _build_feature_vector(preprocessor: Preprocessor) -> Column:
    """Build the vector column with a batched Arrow UDF, since Spark would interpret an array lambda per element."""

    @F.arrow_udf(VectorUDT())
    def dense_vectors(features: pa.Array) -> pa.Array:
        matrix = preprocessor.matrix(features)
        n_rows = len(features)
        fields = {
            "type": pa.array(np.ones(n_rows, np.int8)),
            "size": pa.nulls(n_rows, pa.int32()),
            "indices": pa.nulls(n_rows, pa.list_(pa.int32())),
            "values": pa.ListArray.from_arrays(
                np.arange(n_rows + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    arities = preprocessor.vector_arities
    attributes = {"num_attrs": len(arities)}
    if nominal := [
        {"idx": i, "num_vals": arity} for i, arity in enumerate(arities) if arity
    ]:
        attributes["attrs"] = {"nominal": nominal}
    return dense_vectors(FEATURES).alias(VECTOR, metadata={"ml_attr": attributes})


def _leading_entries(df: DataFrame, design: Design) -> SeriesSet:
    feature_slice = F.slice(FEATURES, 1, len(design))
    series = SeriesSet.of_array(
        df, feature_slice, [{"feature": name} for name in design.names]
    )
    return replace(series, arrays=df.select(feature_slice))
