"""Running totals within groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RunningTotal:
    """Distributed prefix sum of ``weight`` in hash order, within groups of any size.

    Rows are ordered by the low-cardinality ``tiers``, then by ``key``, which must be a 64-bit hash. Its high bits
    split each group into evenly sized buckets. Each bucket is summed independently and offset by the totals of the
    preceding buckets. The result does not depend on the number of buckets. None of the columns may be null.
    """

    by: Sequence[str]
    key: str
    weight: str
    tiers: Sequence[str] = ()

    def offsets(self, df: DataFrame) -> DataFrame:
        """Return each bucket's offset and group ``total``. Group-level values can be joined to the result."""
        group_window = Window.partitionBy(*self.by)
        bucket_weight = F.sum(self.weight)
        offset = (
            F.sum(bucket_weight).over(group_window.orderBy(*self.tiers, "_stretch"))
            - bucket_weight
        )
        buckets = self._stretched(df).groupBy(*self._stretch)
        return buckets.agg(
            offset.alias("_offset"),
            F.sum(bucket_weight).over(group_window).alias("total"),
        )

    def attach(self, df: DataFrame, offsets: DataFrame | None = None) -> DataFrame:
        """Add ``before``, the total weight of the preceding rows in the group, and the columns of ``offsets``."""
        window = (
            Window.partitionBy(*self._stretch)
            .orderBy(self.key)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            self._stretched(df)
            .withColumn("before", F.sum(self.weight).over(window) - F.col(self.weight))
            .join(self.offsets(df) if offsets is None else offsets, self._stretch)
            .withColumn("before", F.col("_offset") + F.col("before"))
            .drop("_stretch", "_offset")
        )

    @property
    def _stretch(self) -> list[str]:
        return [*self.by, *self.tiers, "_stretch"]

    def _stretched(self, df: DataFrame) -> DataFrame:
        bucket_bits = (
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length()
            + 1
        )
        return df.withColumn("_stretch", F.shiftright(self.key, 64 - bucket_bits))
