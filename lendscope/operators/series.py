"""Numeric series in long format, so that a statistic can be computed for all of them in a single pass."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import constant_array, double_array
from lendscope.runtime import checkpoint

Label = Mapping[str, str | int]


class Moments(NamedTuple):
    """Count, min, max, mean and sample standard deviation of one series."""

    n: int = 0
    low: float | None = None
    high: float | None = None
    mean: float | None = None
    std: float | None = None


@dataclass(frozen=True)
class SeriesSet:
    """Rows of ``(series, value)`` without missing values, and a label for each series ID.

    The caller defines the series, so their number is independent of data volume. This makes it safe to collect a
    few statistics per series to the driver and send them back to the executors as literals.

    ``arrays``, if given, holds the same values as an ``array<double>`` with exactly one element per series.
    """

    values: DataFrame
    labels: Sequence[Label]
    arrays: DataFrame | None = None

    @classmethod
    def of_array(
        cls, df: DataFrame, array: Column, labels: Sequence[Label]
    ) -> SeriesSet:
        """Create one series per position of an ``array<double>``."""
        exploded_df = df.select(F.posexplode(array).alias("series", "value"))
        return cls(exploded_df.filter("value IS NOT NULL AND NOT isnan(value)"), labels)

    @classmethod
    def of_columns(
        cls, df: DataFrame, columns: Sequence[str], label_key: str = "column_name"
    ) -> SeriesSet:
        """Create one series per column in ``columns``."""
        return cls.of_array(
            df, double_array(columns), [{label_key: name} for name in columns]
        )

    @classmethod
    def of_measures(
        cls, df: DataFrame, measures: Mapping[str, Column], label_key: str
    ) -> SeriesSet:
        """Create one series per expression, excluding rows where that expression is null."""
        array = F.array(*measures.values()).cast("array<double>")
        return cls.of_array(df, array, [{label_key: name} for name in measures])

    @classmethod
    def of_measures_by_class(
        cls,
        df: DataFrame,
        measures: Mapping[str, Column],
        label_key: str,
        class_col: str,
        classes: Sequence = (0, 1),
    ) -> SeriesSet:
        """Create one series per expression for each of the ``classes`` in ``class_col``."""
        pairs = [(name, level) for name in measures for level in classes]
        array = F.array(
            *(
                F.when(F.col(class_col) == level, measures[name])
                for name, level in pairs
            )
        )
        labels = [{label_key: name, class_col: level} for name, level in pairs]
        return cls.of_array(df, array.cast("array<double>"), labels)

    def __len__(self) -> int:
        return len(self.labels)

    def union(self, other: SeriesSet) -> SeriesSet:
        """Combine the series of both sets, which must have the same label schema."""
        reindexed_df = other.values.withColumn("series", F.col("series") + len(self))
        return SeriesSet(
            self.values.unionByName(reindexed_df), [*self.labels, *other.labels]
        )

    def tagged(self, **tags: str) -> SeriesSet:
        """Return a copy with ``tags`` prepended to every label."""
        return replace(self, labels=[{**tags, **label} for label in self.labels])

    def look_up(self, label_key: str, settings: Mapping) -> list:
        """Look up the setting for each series by its ``label_key`` value."""
        return [settings[label[label_key]] for label in self.labels]

    def checkpointed(self) -> SeriesSet:
        """Checkpoint the values. Useful when they are much smaller than their source tables."""
        return SeriesSet(checkpoint(self.values), self.labels)

    def moments(self) -> list[Moments]:
        """Compute the moments of each series in a single pass."""
        agg_exprs = (
            agg_fn("value") for agg_fn in (F.count, F.min, F.max, F.avg, F.stddev_samp)
        )
        moments_by_id = {
            row[0]: Moments(*row[1:])
            for row in self.values.groupBy("series").agg(*agg_exprs).collect()
        }
        return [
            moments_by_id.get(series_id, Moments()) for series_id in range(len(self))
        ]

    def numbers(self) -> DataFrame:
        """Return one row per series ID, including empty series."""
        spark = self.values.sparkSession
        return spark.range(0, len(self), numPartitions=1).select(
            F.col("id").cast("int").alias("series")
        )

    def slots(self, counts: Iterable[int | None], index_col: str) -> DataFrame:
        """Generate the given number of rows per series, with a zero-based index in ``index_col``."""
        last_index = lookup_by_series(counts, "int") - 1
        return self.numbers().select(
            "series", F.explode(F.sequence(F.lit(0), last_index)).alias(index_col)
        )

    def labelled(self, df: DataFrame) -> DataFrame:
        """Replace the ``series`` ID column with the label columns."""
        dtypes = {
            name: "string" if isinstance(v, str) else "bigint"
            for x in self.labels
            for name, v in x.items()
        }
        labels = (
            lookup_by_series((x[name] for x in self.labels), dtype).alias(name)
            for name, dtype in dtypes.items()
        )
        return df.select(*labels, *(name for name in df.columns if name != "series"))


def lookup_by_series(constants: Iterable, data_type: str = "double") -> Column:
    """Map each row's series ID to its entry in ``constants``."""
    return F.get(constant_array(constants, data_type), "series")
