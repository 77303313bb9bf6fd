"""Feature binning, scoring and persistence for boosted and bagged tree ensembles."""

from __future__ import annotations

import pickle
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.models.examples import FEATURES
from lendscope.models.preparation import VECTOR, Preprocessor
from lendscope.operators.sampling import SEED
from lendscope.sources.filesystem import join_path, read_json, write_json
from lendscope.sources.schemas import LABEL

BINS = "bins"

# As in MLlib, bin edges are estimated from a sample of about this many rows. Training still uses all rows.
_EDGE_SAMPLE_ROWS = 10_000
# Up to this many edges, a vectorized comparison is faster than a binary search for each value.
_MAX_EDGES_TO_COMPARE = 64
_BINS_FILE, _TREES_FOLDER = "bins.json", "trees"


@dataclass(frozen=True)
class Bins:
    """The upper bin edges of each numeric feature and the arity of each categorical feature (0 if numeric)."""

    edges: Sequence[Sequence[float]]
    arities: Sequence[int]

    @classmethod
    def learn(cls, df: DataFrame, preprocessor: Preprocessor, n_rows: int) -> Bins:
        """Fit approximate quantile bins for each preprocessed numeric feature. ``n_rows`` is the row count of ``df``."""
        n_bins = preprocessor.bins
        arities = preprocessor.vector_arities

        @F.arrow_udf("array<double>")
        def compute_edges(samples: pa.Array) -> pa.Array:
            return pa.array(
                [
                    _compute_bin_edges(sample.values.to_numpy(), n_bins)
                    for sample in samples
                ],
                pa.list_(pa.float64()),
            )

        sampled = df.sample(min(1.0, _EDGE_SAMPLE_ROWS / n_rows), SEED).select(
            preprocessor.vector()
        )
        values = sampled.select(
            F.posexplode(vector_to_array(F.col(VECTOR))).alias("position", "value")
        )
        edges = dict(
            values.groupBy("position")
            .agg(compute_edges(F.collect_list("value")))
            .collect()
        )
        return cls(
            [
                [] if arity else edges[position]
                for position, arity in enumerate(arities)
            ],
            list(arities),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of bins per feature."""
        return np.array(
            [arity or len(edges) + 1 for edges, arity in zip(self.edges, self.arities)]
        )

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Map feature vectors to bin indices with shape (features, rows)."""
        binned = np.empty(vectors.shape[::-1], np.min_scalar_type(self.sizes.max()))
        for feature, values in enumerate(np.ascontiguousarray(vectors.T)):
            if self.arities[feature]:
                binned[feature] = values
            elif len(edges := np.asarray(self.edges[feature])) <= _MAX_EDGES_TO_COMPARE:
                binned[feature] = len(edges) - (values <= edges[:, None]).view(
                    np.uint8
                ).sum(axis=0, dtype=np.uint8)
            else:
                binned[feature] = np.searchsorted(edges, values)
        return binned

    def column(self, preprocessor: Preprocessor) -> Column:
        """Return a binary column with the packed bin indices of each row's ``features``."""

        @F.arrow_udf("binary")
        def pack_bins(features: pa.Array) -> pa.Array:
            return pa.array(
                [
                    row.tobytes()
                    for row in self.assign(preprocessor.matrix(features)).T.copy()
                ],
                pa.binary(),
            )

        return pack_bins(FEATURES).alias(BINS)

    def unpack(self, packed: pa.Array) -> np.ndarray:
        """Decode a batch of ``column`` values into the matrix returned by ``assign``."""
        flat_bins = np.frombuffer(
            b"".join(packed.to_numpy(zero_copy_only=False)),
            np.min_scalar_type(self.sizes.max()),
        )
        return flat_bins.reshape(len(packed), len(self.edges)).T.copy()

    def blocks(
        self,
        df: DataFrame,
        preprocessor: Preprocessor,
        block_factory: Callable[..., tuple],
    ) -> RDD[tuple]:
        """Return an RDD with the result of ``block_factory(partition_id, labels, binned)`` for each non-empty partition."""

        def pack_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            labels, binned = [], []
            for batch in filter(len, batches):
                vectors = preprocessor.matrix(batch[FEATURES])
                partition_id = batch["partition"][0].as_py()
                if not np.isfinite(vectors).all():
                    raise ValueError("Predictors must be finite.")
                labels.append(batch[LABEL].to_numpy())
                binned.append(self.assign(vectors))
            if labels:
                block = block_factory(
                    partition_id, np.concatenate(labels), np.hstack(binned)
                )
                yield pa.record_batch({"block": [pickle.dumps(block)]})

        with_partition_id = df.select(
            LABEL, FEATURES, F.spark_partition_id().alias("partition")
        )
        return with_partition_id.mapInArrow(pack_partition, "block binary").rdd.map(
            lambda row: pickle.loads(row.block)
        )


class Tree(NamedTuple):
    """A decision tree with nodes in breadth-first order. A leaf is its own ``left`` child and routes no bins right."""

    feature: np.ndarray
    gain: np.ndarray
    goes_right: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: np.ndarray

    def margins(self, binned: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        goes_right = np.unpackbits(self.goes_right)
        row_indices = np.arange(binned.shape[1])
        offsets = self.feature.astype(np.intp) * len(row_indices)
        n_bins = len(goes_right) // len(self.left)
        nodes = np.zeros_like(row_indices)
        for _ in range(self.depth[-1]):
            nodes = self.left.take(nodes) + goes_right.take(
                nodes * n_bins + binned.take(offsets.take(nodes) + row_indices)
            )
        return self.value.take(nodes)


@dataclass(frozen=True)
class BinnedTrees(ABC):
    """A fitted tree ensemble that scores each row by summing its leaf values."""

    bins: Bins
    trees: Sequence[Tree]

    @abstractmethod
    def link(self, raw_scores: np.ndarray) -> np.ndarray:
        """Convert summed leaf values to probabilities of default."""

    @abstractmethod
    def tree_weight(self, tree: Tree) -> float:
        """Return the weight applied to a tree's gains when computing feature importances."""

    def probability(self, preprocessor: Preprocessor) -> Column:
        """Predict the probability of default from the ``features`` column."""

        @F.arrow_udf("double")
        def predict_proba(features: pa.Array) -> pa.Array:
            return self._probabilities(self.bins.assign(preprocessor.matrix(features)))

        return predict_proba(FEATURES)

    def probability_of_bins(self) -> Column:
        """Predict the probability of default from the packed bins produced by ``self.bins.column``."""

        @F.arrow_udf("double")
        def predict_proba(packed: pa.Array) -> pa.Array:
            return self._probabilities(self.bins.unpack(packed))

        return predict_proba(BINS)

    def importances(self) -> np.ndarray:
        """Return each feature's importance as its fraction of the total weighted split gain."""
        n_features = len(self.bins.edges)
        gains = sum(
            np.bincount(tree.feature, tree.gain, n_features) * self.tree_weight(tree)
            for tree in self.trees
        )
        return gains / (gains.sum() or 1.0)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory: the bins as JSON and the trees as Parquet, one row per tree."""
        columns = {
            name: list(arrays) for name, arrays in zip(Tree._fields, zip(*self.trees))
        }
        columns["goes_right"] = [bits.tobytes() for bits in columns["goes_right"]]
        trees_df = spark.createDataFrame(
            pa.table({"tree": range(len(self.trees)), **columns})
        )
        trees_df.coalesce(1).write.parquet(join_path(path, _TREES_FOLDER))
        write_json(spark, join_path(path, _BINS_FILE), vars(self.bins))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BinnedTrees:
        """Load a model written by ``save``."""

        def to_array(stored: bytes | list) -> np.ndarray:
            return (
                np.array(stored)
                if isinstance(stored, list)
                else np.frombuffer(stored, np.uint8)
            )

        rows = sorted(
            spark.read.parquet(join_path(path, _TREES_FOLDER)).collect(),
            key=lambda row: row.tree,
        )
        trees = [Tree(*(to_array(row[name]) for name in Tree._fields)) for row in rows]
        return cls(Bins(**read_json(spark, join_path(path, _BINS_FILE))), trees)

    def _probabilities(self, binned: np.ndarray) -> pa.Array:
        return pa.array(
            self.link(
                sum(
                    (tree.margins(binned) for tree in self.trees),
                    np.zeros(binned.shape[1]),
                )
            )
        )


class BoostedTrees(BinnedTrees):
    """Gradient-boosted trees. A row's leaf values sum to half its log-odds of default."""

    def link(self, raw_scores: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -2 * raw_scores))

    def tree_weight(self, tree: Tree) -> float:
        return 1.0


class BaggedTrees(BinnedTrees):
    """A random forest. Leaves hold default rates, and all trees are weighted equally."""

    def link(self, raw_scores: np.ndarray) -> np.ndarray:
        return raw_scores / len(self.trees)

    def tree_weight(self, tree: Tree) -> float:
        return 1 / (tree.gain.sum(dtype=float) or 1.0)


def _compute_bin_edges(sample: np.ndarray, n_bins: int) -> np.ndarray:
    """Place quantile edges midway between distinct values. Duplicate edges from a frequent value shift to later values."""
    values, counts = np.unique(sample, return_counts=True)
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= n_bins:
        return midpoints
    cum_counts = np.cumsum(counts)
    steps = np.arange(1, n_bins)
    nearest = np.searchsorted(
        (cum_counts[:-1] + cum_counts[1:]) / 2,
        steps * len(sample) / n_bins,
        side="right",
    )
    edge_indices = np.maximum.accumulate(nearest - steps) + steps
    return midpoints[edge_indices[edge_indices < len(midpoints)]]
