"""Median imputation and standardisation using training-set statistics.

MLlib's ``Imputer`` uses approximate medians and fails on an all-null column, and its ``StandardScaler`` divides by
the sample standard deviation. These statistics are exact and use the population standard deviation.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import as_doubles, quote
from lendscope.operators.quantiles import quantiles
from lendscope.operators.series import Moments, SeriesSet
from lendscope.runtime import run_concurrently


class Scale(NamedTuple):
    """A column's median, and its mean and scaling divisor after imputation. All are None if it has no values."""

    median: float | None = None
    mean: float | None = None
    deviation: float | None = None


def compute_medians(series: SeriesSet) -> list[float | None]:
    """Compute the exact median of each series."""
    return [median for (median,) in quantiles(series, [0.5])]


def fit_scales(series: SeriesSet, n_rows: int) -> list[Scale]:
    """Fit scaling parameters for each series. ``n_rows`` is the row count including missing values.

    Post-imputation moments are derived from the observed moments, so moments and medians are computed concurrently.
    """
    spark = series.values.sparkSession
    moments, medians = run_concurrently(
        spark, series.moments, lambda: compute_medians(series)
    )
    return [
        compute_imputed_scale(observed, median, n_rows)
        for observed, median in zip(moments, medians)
    ]


def impute_columns(df: DataFrame, medians: Mapping[str, float | None]) -> DataFrame:
    """Cast the given columns to double and impute their medians. A column without a median becomes null."""
    return standardise_columns(
        df, {name: Scale(median, 0.0, 1.0) for name, median in medians.items()}
    )


def standardise_columns(df: DataFrame, scales: Mapping[str, Scale]) -> DataFrame:
    """Impute, centre and scale the given columns. A column without a median becomes null."""

    def build_scaling_sql(name: str, scale: Scale) -> str:
        if scale.median is None:
            return "double(NULL)"
        median, mean, std = (f"double('{value!r}')" for value in scale)
        return f"(coalesce(nanvl({quote(name)}, NULL), {median}) - {mean}) / {std}"

    return as_doubles(df, scales).withColumns(
        {name: F.expr(build_scaling_sql(name, x)) for name, x in scales.items()}
    )


def compute_imputed_scale(
    observed: Moments, median: float | None, n_rows: int
) -> Scale:
    """Derive post-imputation scaling parameters for ``n_rows`` rows from the observed moments and median."""
    if not observed.n:
        return Scale()
    if observed.low == observed.high:
        return Scale(median, median, 1.0)
    imputed_fraction = (n_rows - observed.n) / n_rows
    delta = median - observed.mean
    sum_of_squares = (
        observed.std**2 * (observed.n - 1) + delta**2 * observed.n * imputed_fraction
    )
    return Scale(
        median,
        observed.mean + delta * imputed_fraction,
        math.sqrt(sum_of_squares / n_rows) or 1.0,
    )
