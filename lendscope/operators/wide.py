"""Wide feature tables in which some feature names are derived from categorical levels in the data."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import constant_array, double_array, quote
from lendscope.functions.names import unique_names
from lendscope.operators.keys import attach
from lendscope.operators.vocabulary import Vocabulary
from lendscope.sources.filesystem import join_path, read_json, write_json
from lendscope.sources.store import Store

LEVEL_FEATURES = "level_features"

_LAYOUT_FILE = "_level_features.json"


@dataclass(frozen=True)
class WideTable:
    """A DataFrame that stores level features in a few arrays, so its query plan is independent of the level count.

    Attributes:
        level_arrays: Maps each such ``array<double>`` column to the original feature names of its elements. The
            arrays are never null.
        vocabularies: The categorical levels used to build those features, keyed by source table.
    """

    frame: DataFrame
    level_arrays: Mapping[str, Sequence[str]] = field(default_factory=dict)
    vocabularies: Mapping[str, Vocabulary] = field(default_factory=dict)

    @property
    def level_names(self) -> list[str]:
        """The original, unsanitized names of all level features, in order."""
        return [name for names in self.level_arrays.values() for name in names]

    def feature_names(self, exclude: Collection[str] = ()) -> list[str]:
        """Return the scalar column names followed by the level feature names."""
        scalar_cols = (
            name for name in self.frame.columns if name not in self.level_arrays
        )
        return [
            name for name in (*scalar_cols, *self.level_names) if name not in exclude
        ]

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> WideTable:
        """Apply a DataFrame transformation, which must preserve the level arrays."""
        return replace(self, frame=func(self.frame))

    def attach(self, rollups: Sequence[WideTable], keys: Sequence[str]) -> WideTable:
        """Left-join rollups that have one row per join key. Unmatched rows get nulls for all rollup features."""
        new_arrays = {
            array: names
            for rollup in rollups
            for array, names in rollup.level_arrays.items()
        }
        vocabularies = {
            name: vocab
            for table in (self, *rollups)
            for name, vocab in table.vocabularies.items()
        }
        null_value = F.lit(None).cast("double")
        # Force a sort-merge join: Spark sizes an array as one element, so it would broadcast even very wide rollups.
        joined_df = attach(
            self.frame, [rollup.frame.hint("merge") for rollup in rollups], keys
        ).withColumns(
            {
                array: F.coalesce(array, F.array_repeat(null_value, len(names)))
                for array, names in new_arrays.items()
            }
        )
        return WideTable(joined_df, {**self.level_arrays, **new_arrays}, vocabularies)

    def gaps(self) -> DataFrame:
        """Count nulls per column and level feature in a single pass, returning ``(feature, n_rows, n_missing)``."""
        exprs = [
            f"{quote(name)} IS NULL"
            for name in self.frame.columns
            if name not in self.level_arrays
        ]

        def count_nulls(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n_rows, n_missing = 0, 0
            for batch in filter(len, batches):
                masks = [
                    *batch.columns[: len(exprs)],
                    *(a.flatten().is_null() for a in batch.columns[len(exprs) :]),
                ]
                counts = [
                    mask.to_numpy(zero_copy_only=False)
                    .reshape(len(batch), -1)
                    .sum(axis=0)
                    for mask in masks
                ]
                n_rows = n_rows + len(batch)
                n_missing = n_missing + np.concatenate([np.zeros(0, np.int64), *counts])
            if n_rows:
                yield pa.record_batch({"n_rows": [n_rows], "gaps": [n_missing]})

        flagged_df = self.frame.selectExpr(*exprs, *map(quote, self.level_arrays))
        renamed_df = flagged_df.toDF(*(f"c{i}" for i in range(len(flagged_df.columns))))
        partition_counts = renamed_df.mapInArrow(
            count_nulls, "n_rows bigint, gaps array<bigint>"
        )
        exploded_df = partition_counts.select(
            "n_rows", F.posexplode("gaps").alias("position", "n_missing")
        )
        totals_df = exploded_df.groupBy("position").agg(
            *(F.sum(name).alias(name) for name in ("n_rows", "n_missing"))
        )
        names = constant_array(self.feature_names(), "string")
        features_df = self.frame.sparkSession.range(1).select(
            F.posexplode(names).alias("position", "feature")
        )
        return (
            features_df.join(totals_df, "position", "left")
            .fillna(0)
            .select("feature", "n_rows", "n_missing")
        )

    def packed(self) -> DataFrame:
        """Pack the level features into one map keyed by original name, so the schema is independent of the data."""
        values = F.concat(double_array([]), *self.level_arrays)
        feature_map = F.map_from_arrays(
            constant_array(self.level_names, "string"), values
        )
        return self.frame.withColumn(LEVEL_FEATURES, feature_map).drop(
            *self.level_arrays
        )

    def safe_names(self) -> dict[str, str]:
        """Map level features to unique column names. Levels may contain any character or differ only in case."""
        return unique_names(self.level_names, reserved=self.frame.columns)

    def flat(self) -> DataFrame:
        """Flatten to one column per feature, naming the level features with ``safe_names``."""
        aliases = self.safe_names()
        level_exprs = (
            f"{quote(array)}[{position}] AS {quote(aliases[name])}"
            for array, names in self.level_arrays.items()
            for position, name in enumerate(names)
        )
        return self.frame.selectExpr(
            *(quote(c) for c in self.frame.columns if c not in self.level_arrays),
            *level_exprs,
        )

    def write(self, store: Store, name: str) -> WideTable:
        """Write the ``flat`` table with its original feature names and levels, and return the stored copy."""
        aliases = self.safe_names()
        layout = {
            "columns": {
                array: {aliases[name]: name for name in names}
                for array, names in self.level_arrays.items()
            },
            "levels": {
                table: vocabulary.levels
                for table, vocabulary in self.vocabularies.items()
            },
        }
        with store.new_version(name) as path:
            self.flat().write.parquet(path)
            write_json(store.spark, join_path(path, _LAYOUT_FILE), layout)
        return WideTable.read(store, name)

    @classmethod
    def read(cls, store: Store, name: str) -> WideTable:
        """Read the latest version saved by ``write`` and rebuild its level arrays."""
        path = store.latest(name)
        layout = read_json(store.spark, join_path(path, _LAYOUT_FILE))
        arrays = layout["columns"]
        df = store.spark.read.parquet(path).withColumns(
            {array: double_array(arrays[array]) for array in arrays}
        )
        return cls(
            df.drop(*(alias for columns in arrays.values() for alias in columns)),
            {array: list(columns.values()) for array, columns in arrays.items()},
            {table: Vocabulary(levels) for table, levels in layout["levels"].items()},
        )
