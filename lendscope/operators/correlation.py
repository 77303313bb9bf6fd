"""Pearson correlations with pairwise deletion of missing values.

MLlib's ``Correlation`` cannot skip missing values, and one SQL aggregate per pair makes the query plan quadratic
in the number of columns. Instead, each task computes matrix products on its Arrow batches and Spark merges the
partial moments by pair, so the input table is scanned once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.columns import column, constant_array, double_array
from lendscope.operators import comoments
from lendscope.operators.ranking import top_rows

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(comoments)

# Round correlations to this many decimal places when ranking, so that floating-point error does not break ties.
_RANKING_PLACES = 9
# Treat a column as constant if stddev / |mean| is at most this. Means of equal values can differ by this much.
_ROUNDING_NOISE = 1e-13


def pairwise_correlations(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the upper triangle of the correlation matrix, including the diagonal, as one row per pair.

    All-null columns are omitted. A correlation is null if either column is constant over the rows
    where both are non-null.
    """
    x_has_data, y_has_data = (
        F.max("n_pairs").over(Window.partitionBy(side)) > 0 for side in ("x", "y")
    )
    pairs_df = _correlate(df.select(double_array(names).alias("x"))).withColumn(
        "filled", x_has_data & y_has_data
    )
    return pairs_df.filter("filled AND x <= y").select(
        _name_at("x", names).alias("feature_1"),
        _name_at("y", names).alias("feature_2"),
        "n_pairs",
        "correlation",
    )


def label_correlations(
    df: DataFrame, features: Column, names: Sequence[str], label: str
) -> DataFrame:
    """Correlate ``label`` with each element of the ``features`` array. ``names`` lists the features in order."""
    pairs_df = _correlate(
        df.select(features.alias("x"), double_array([label]).alias("y"))
    )
    return pairs_df.select(
        _name_at("x", names).alias("feature"), "n_pairs", "correlation"
    )


def cross_correlations(
    df: DataFrame, measures: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Return ``(measure, feature, n_pairs, correlation)`` for every combination of measure and feature."""
    pairs_df = _correlate(
        df.select(double_array(features).alias("x"), double_array(measures).alias("y"))
    )
    named_df = pairs_df.select(
        _name_at("y", measures).alias("measure"),
        _name_at("x", features).alias("feature"),
        "*",
    )
    names = {"measure": measures, "feature": features}
    grid_df = df.sparkSession.range(1).select(
        *(F.explode(constant_array(names[x], "string")).alias(x) for x in names)
    )
    joined_df = grid_df.join(named_df, list(names), "left")
    return joined_df.select(
        *names, F.zeroifnull("n_pairs").alias("n_pairs"), "correlation"
    )


def indicator_correlations(
    df: DataFrame, names: Sequence[str], label: str
) -> DataFrame:
    """Correlate ``label`` with the one-hot indicator ``<column>_<level>`` of each level of the given string columns.

    Uses per-level counts and label sums instead of materializing indicators, so any cardinality is supported.
    """
    y = column(label).cast("double")
    labelled_df = df.filter(y.isNotNull())
    n, mean, stddev = labelled_df.agg(F.count("*"), F.avg(y), F.stddev_pop(y)).first()
    long_df = labelled_df.select(
        F.posexplode(F.array(*map(column, names))).alias("position", "level"),
        y.alias("y"),
    )
    level_fraction = F.try_divide(F.count("*"), F.lit(n))
    raw_corr = F.try_divide(
        (F.avg("y") - mean) * F.sqrt(level_fraction),
        F.sqrt(1 - level_fraction) * stddev,
    )
    levels_df = (
        long_df.dropna().groupBy("position", "level").agg(raw_corr.alias("ratio"))
    )
    feature = F.concat_ws("_", _name_at("position", names), "level").alias("feature")
    return levels_df.select(
        feature,
        F.lit(n).cast("bigint").alias("n_pairs"),
        _clamp_correlation("ratio").alias("correlation"),
    )


def top_correlations(
    correlations_df: DataFrame, limit: int, tie_breakers: Sequence[str]
) -> DataFrame:
    """Return the top ``limit`` non-null correlations by absolute value, with their rank in ``place``."""
    abs_corr = F.round(F.abs("correlation"), _RANKING_PLACES)
    return top_rows(
        correlations_df.dropna(subset="correlation"),
        [abs_corr.desc(), *tie_breakers],
        limit,
    )


def _correlate(arrays_df: DataFrame) -> DataFrame:
    """Compute correlations from within- and between-partition co-moments, shifting by one partition's means."""
    partials_df = arrays_df.mapInArrow(comoments.partition_comoments, comoments.SCHEMA)
    pair_window = Window.partitionBy("x", "y")
    mean_offsets = {
        f"d{side}": F.col(f"mean_{side}")
        - F.max_by(f"mean_{side}", "n").over(pair_window)
        for side in ("x", "y")
    }

    def merge_comoment(a: str, b: str) -> Column:
        between_sql = (
            f"sum(n * d{a} * d{b}) - try_divide(sum(n * d{a}) * sum(n * d{b}), sum(n))"
        )
        return F.expr(f"sum({a}{b}) + ({between_sql})")

    def compute_norm(side: str) -> Column:
        tolerance = F.expr(f"sum(n * mean_{side} * mean_{side})") * _ROUNDING_NOISE**2
        return F.when(
            merge_comoment(side, side) > tolerance, F.sqrt(merge_comoment(side, side))
        )

    raw_corr = F.try_divide(
        merge_comoment("x", "y"), compute_norm("x") * compute_norm("y")
    )
    return (
        partials_df.withColumns(mean_offsets)
        .groupBy("x", "y")
        .agg(F.sum("n").cast("bigint").alias("n_pairs"), raw_corr.alias("ratio"))
        .withColumn("correlation", _clamp_correlation("ratio"))
    )


def _clamp_correlation(corr_col: str) -> Column:
    return F.when(F.abs(corr_col) > 1, F.signum(corr_col)).otherwise(F.col(corr_col))


def _name_at(index_col: str, names: Sequence[str]) -> Column:
    return F.get(constant_array(names, "string"), F.col(index_col).cast("int"))
