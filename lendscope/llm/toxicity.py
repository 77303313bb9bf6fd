"""Toxicity classification based on compression distance.

Each window of a text is compressed with two dictionaries, one trained on toxic text and one on non-toxic text.
The bytes saved by the toxic dictionary (the gain) and the text length are mapped to a calibrated probability.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.arrays import bind
from lendscope.llm.dictionaries import (
    encode_windows,
    make_gain_scorer,
    train_dictionaries,
)
from lendscope.llm.lookups import Lookup
from lendscope.sources.scratch import materialize

THRESHOLD = 0.7

_FOLDS = 4
# Log features are quantized to this many steps per unit to bound the size of the table collected for calibration.
_GRID = 16
_RIDGE = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A pair of compression dictionaries and the regression weights that map compression gains to log-odds."""

    dictionaries: tuple[bytes, bytes]
    window_words: int
    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        sample_windows: int = 50_000,
        window_words: int = 32,
        dictionary_bytes: int = 16 << 10,
    ) -> ToxicityModel:
        """Fit the model on the rows of ``documents(doc_id, text)`` labelled 0 or 1 in ``labels(doc_id, toxic)``.

        The dictionaries are trained on a bounded sample. Calibration then uses every labelled row with out-of-fold
        dictionaries, so that no text is scored by dictionaries that were trained on it.

        Null ids and other label values are ignored, and an id with both labels counts as toxic. If there are no
        labelled rows, every text scores 0.5.

        Args:
            sample_windows: Maximum number of windows per class used to train the dictionaries.
            dictionary_bytes: Size budget in bytes for the dictionary content specific to toxic text.
        """
        valid_labels = (
            labels.filter(F.col("toxic").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
        )
        examples = Lookup.of(valid_labels, "doc_id").join(
            documents.select("doc_id", "text")
        )
        fold = F.pmod(F.xxhash64("text"), F.lit(_FOLDS))
        examples = materialize(
            examples.select("text", F.col("toxic").cast("int"), fold.alias("fold"))
        )

        samples = [
            _sample_windows(
                examples.filter(F.col("toxic") == label), window_words, sample_windows
            )
            for label in (0, 1)
        ]

        def train_excluding_fold(holdout_fold: int | None) -> tuple[bytes, bytes]:
            non_toxic, toxic = (
                [window for fold, window in sample if fold != holdout_fold]
                for sample in samples
            )
            return train_dictionaries(non_toxic, toxic, dictionary_bytes)

        stats = _compression_stats(
            F.col("text"),
            F.col("fold"),
            [train_excluding_fold(k) for k in range(_FOLDS)],
            window_words,
        )
        grouped = examples.select(
            _regression_features(stats).alias("terms"), "toxic"
        ).groupBy("terms")
        weights = _calibrate(
            sorted(grouped.agg(F.count("*"), F.sum("toxic")).collect())
        )
        return cls(train_excluding_fold(None), window_words, weights)

    def probability(self, text: Column) -> Column:
        """Return the probability that a whole text is toxic. Null and empty texts score as having no toxic words."""
        features = _regression_features(
            _compression_stats(text, F.lit(0), [self.dictionaries], self.window_words)
        )
        products = F.zip_with(
            features,
            F.lit(list(self.weights)),
            lambda feature, weight: feature * weight,
        )
        return 1 / (
            1 + F.exp(-F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x))
        )

    def score(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Append ``score``, computed from ``text`` only, and ``predicted``: 1 if ``score >= threshold``, else 0.

        All rows are preserved, including duplicates. Existing columns with either name are replaced.
        """
        scored = documents.withColumn("score", self.probability(F.col("text")))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, with all columns. Empty input gives an empty result."""
        return documents.filter(self.probability(F.col("text")) < threshold)


def _sample_windows(
    examples: DataFrame, window_words: int, limit: int
) -> list[tuple[int, bytes]]:
    """Return up to ``limit`` (fold, window) pairs from documents sampled by a hash of their text."""

    @F.arrow_udf("array<binary>")
    def split_into_windows(texts: pa.Array) -> pa.Array:
        return pa.array(
            [encode_windows(text.as_py(), window_words) for text in texts],
            pa.list_(pa.binary()),
        )

    n_windows = F.ceil(F.regexp_count("text", F.lit(r"\S+")) / window_words)
    fraction = limit / max(examples.agg(F.sum(n_windows)).first()[0] or 0, limit)
    sampled_docs = examples.filter(
        F.xxhash64(F.lit("sample"), "text") / 2.0**64 + 0.5 <= fraction
    )
    windows = sampled_docs.select(
        "fold", F.explode(split_into_windows("text")).alias("window")
    ).distinct()
    sample = windows.orderBy(F.xxhash64("window"), "fold").limit(limit).toArrow()
    return list(zip(sample["fold"].to_pylist(), sample["window"].to_pylist()))


def _compression_stats(
    text: Column,
    pair_index: Column,
    dictionaries: Sequence[tuple[bytes, bytes]],
    window_words: int,
) -> Column:
    """Compute a text's window count and total compression gain using the dictionary pair at ``pair_index``."""

    @F.arrow_udf("n_windows long, gain long")
    def compute_stats(texts: pa.Array, pair_indices: pa.Array) -> pa.Array:
        scorers = [make_gain_scorer(pair) for pair in dictionaries]
        rows = []
        for value, index in zip(texts, pair_indices.to_pylist()):
            windows = encode_windows(value.as_py(), window_words)
            rows.append((len(windows), sum(map(scorers[index], windows))))
        return pa.array(rows, pa.struct({"n_windows": pa.int64(), "gain": pa.int64()}))

    return compute_stats(text, pair_index)


def _regression_features(stats: Column) -> Column:
    """Build the intercept, log gain and log length features. Length corrects for longer texts gaining more by chance."""

    def quantize_log(value: Column) -> Column:
        return F.round(F.log1p(value) * _GRID) / _GRID

    return bind(
        stats,
        lambda s: F.array(
            F.lit(1.0), quantize_log(s["gain"] / 5), quantize_log(s["n_windows"])
        ),
    )


def _calibrate(groups: Sequence[tuple[list[float], int, int]]) -> tuple[float, ...]:
    """Fit a ridge logistic regression on (features, row count, toxic count) groups using damped Newton steps."""
    weights = np.zeros(3)
    if not groups:
        return tuple(weights.tolist())
    features, n_rows, n_toxic = (np.array(values, float) for values in zip(*groups))
    for _ in range(200):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (n_toxic - n_rows * probs) - _RIDGE * weights
        step = np.linalg.solve(
            (features.T * (n_rows * probs * (1 - probs))) @ features
            + _RIDGE * np.eye(3),
            gradient,
        )
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return tuple(weights.tolist())
