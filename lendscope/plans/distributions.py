"""Distribution statistics for charts: quantiles, box plots, histograms and density curves."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions import credit
from lendscope.functions.arithmetic import rounded_percent
from lendscope.functions.columns import numeric_columns
from lendscope.operators.cleaning import SENTINEL, Cleaner
from lendscope.operators.density import APPROX_TERMS, kernel_density
from lendscope.operators.histograms import grid_histogram, histogram
from lendscope.operators.quantiles import QUARTILES, quantiles
from lendscope.operators.ranking import top_rows
from lendscope.operators.series import SeriesSet
from lendscope.operators.summaries import approx_describe, box_summary, describe
from lendscope.plans.applications import (
    APPLICATION_CLEANING,
    INCOME,
    INCOME_CAP_QUANTILE,
)
from lendscope.plans.behaviour import BEHAVIOUR_BINS, build_volatility_series
from lendscope.sources.schemas import BUREAU_TABLES, HISTORY_TABLES, ID_COLUMNS, LABEL
from lendscope.sources.tables import read_table, read_tables

BINS = 50

_BOX_PLOT_STATISTICS = ("q25", "q50", "q75", "whisker_low", "whisker_high")


class ChartSpec(NamedTuple):
    """A chart's source table, value expression (restricted to the plotted range) and bin count."""

    table: str
    value: Column
    bins: int = BINS


def get_chart_specs() -> dict[str, ChartSpec]:
    """Return the elapsed-time and repayment chart specs, keyed by name."""
    payment = credit.payment_columns()
    dpd = F.col("sk_dpd")
    utilization = credit.utilization()

    def keep_strictly_between(value: Column, low: float, high: float) -> Column:
        return F.when((value > low) & (value < high), value)

    return {
        "age_years": ChartSpec("application_train", credit.years_ago("days_birth"), 30),
        "days_in_job": ChartSpec("application_train", credit.days_in_job(), 30),
        "years_decision": ChartSpec(
            "previous_application", credit.years_ago("days_decision")
        ),
        "days_late": ChartSpec(
            "installments_payments", F.when(payment["dpd"] > 0, payment["dpd"])
        ),
        "days_early": ChartSpec(
            "installments_payments", keep_strictly_between(payment["dbd"], 0, 45), 45
        ),
        "underpayment": ChartSpec(
            "installments_payments", keep_strictly_between(payment["amt_diff"], 1, 1000)
        ),
        "card_dpd": ChartSpec(
            "credit_card_balance", keep_strictly_between(dpd, 0, 30), 30
        ),
        "card_utilization": ChartSpec(
            "credit_card_balance", F.when(utilization.between(0, 1.2), utilization)
        ),
        "years_balance": ChartSpec("pos_cash_balance", credit.balance_age_years(), 40),
        "pos_dpd": ChartSpec("pos_cash_balance", F.when(dpd > 0, dpd)),
        "pos_dpd_def": ChartSpec(
            "pos_cash_balance", F.when(dpd > 0, F.col("sk_dpd_def"))
        ),
    }


def build_chart_series(
    spark: SparkSession, data_dir: str, names: Collection[str]
) -> tuple[SeriesSet, list[int]]:
    """Return the series and bin counts of the named charts. Charts on the same table share one scan."""
    specs = {name: spec for name, spec in get_chart_specs().items() if name in names}
    tables = read_tables(
        spark, data_dir, sorted({spec.table for spec in specs.values()})
    )
    table_series = (
        SeriesSet.of_measures(
            df,
            {name: spec.value for name, spec in specs.items() if spec.table == table},
            "series",
        )
        for table, df in tables.items()
    )
    series = reduce(SeriesSet.union, table_series)
    return series, series.look_up(
        "series", {name: spec.bins for name, spec in specs.items()}
    )


def build_numeric_series(df: DataFrame) -> SeriesSet:
    """Build one series per numeric column, excluding ID columns."""
    return SeriesSet.of_columns(df, numeric_columns(df, exclude=ID_COLUMNS))


def applicant_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and upper-tail quantiles of income, annuity and the affordability measures."""
    measures = {
        INCOME: F.col(INCOME),
        "amt_annuity": F.col("amt_annuity"),
        **credit.affordability_columns(),
    }
    series = SeriesSet.of_measures(
        read_table(spark, data_dir, "application_train"), measures, "measure"
    )
    probabilities = QUARTILES | {"q99": 0.99, "q9999": 0.9999}
    return describe(series, probabilities).select("measure", "n", *probabilities)


def approx_history_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the quartiles and 99th percentile of every numeric history column in a single pass."""
    series = _union_table_series(read_tables(spark, data_dir, HISTORY_TABLES))
    return approx_describe(series, QUARTILES | {"q99": 0.99}, rank_error)


def iqr_outliers(
    spark: SparkSession, data_dir: str, table: str = "bureau"
) -> DataFrame:
    """Rank the numeric columns of a table by their percentage of outliers under the 1.5 * IQR rule."""
    series = build_numeric_series(read_table(spark, data_dir, table))
    outlier_stats = (
        box_summary(series)
        .select(
            "column_name", "n", "q25", "q75", "lower_fence", "upper_fence", "n_outliers"
        )
        .withColumn("outlier_percent", rounded_percent(F.col("n_outliers"), F.col("n")))
    )
    return top_rows(
        outlier_stats, [F.desc("outlier_percent"), "column_name"], len(series)
    )


def cleaning_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for every column that has a cleaning rule, before and after cleaning.

    The employment sentinel value is excluded from both stages because it would distort the plot's scale.
    """
    applications = read_table(spark, data_dir, "application_train")
    cleaner = APPLICATION_CLEANING.fit(applications)
    columns = [
        rule.column_name
        for rule in cleaner.rules
        if rule.column_name in applications.columns
    ]
    sentinel_cleaner = Cleaner(
        [rule for rule in cleaner.rules if rule.kind == SENTINEL]
    )
    before = SeriesSet.of_columns(sentinel_cleaner.apply(applications), columns).tagged(
        stage="before"
    )
    after = SeriesSet.of_columns(cleaner.apply(applications), columns).tagged(
        stage="after"
    )
    box_stats = box_summary(before.union(after))
    return box_stats.select(
        "stage", "column_name", "n", *_BOX_PLOT_STATISTICS, "n_outliers", "max_value"
    )


def employment_box_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of years in the current job for defaulters and non-defaulters."""
    applications = read_table(spark, data_dir, "application_train")
    # Compare whole days against the outlier fences; converting to years first would introduce rounding error.
    days_series = SeriesSet.of_measures_by_class(
        applications, {"days": credit.days_in_job()}, "measure", LABEL
    )
    stats_in_years = (
        (F.col(name) / credit.DAYS_PER_YEAR).alias(name)
        for name in _BOX_PLOT_STATISTICS
    )
    return box_summary(days_series).select(LABEL, "n", *stats_in_years, "n_outliers")


def bureau_histograms(
    spark: SparkSession, data_dir: str, bins: int = BINS
) -> DataFrame:
    """Compute an equal-width histogram for every numeric column of the two bureau tables."""
    return histogram(
        _union_table_series(read_tables(spark, data_dir, BUREAU_TABLES)), bins
    )


def auto_bin_histograms(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("amt_credit", "days_birth"),
) -> DataFrame:
    """Compute histograms of application columns, choosing each bin count from the sample size and spread."""
    return histogram(
        SeriesSet.of_columns(read_table(spark, data_dir, "application_train"), columns)
    )


def repayment_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of late and early payments, underpayments, days past due and card utilisation."""
    names = (
        "days_late",
        "days_early",
        "underpayment",
        "pos_dpd",
        "pos_dpd_def",
        "card_dpd",
        "card_utilization",
    )
    return histogram(*build_chart_series(spark, data_dir, names))


def elapsed_time_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of age, job tenure, and time since previous decisions and monthly POS balances."""
    names = ("age_years", "days_in_job", "years_decision", "years_balance")
    return histogram(*build_chart_series(spark, data_dir, names))


def joint_histogram(spark: SparkSession, data_dir: str, bins: int = BINS) -> DataFrame:
    """Compute 2D histograms of credit, income and annuity, which avoid the overplotting of scatter plots."""
    applications = read_table(spark, data_dir, "application_train")
    amounts = SeriesSet.of_columns(applications, [INCOME, "amt_annuity"])
    (income_q99, income_cap), (annuity_q99, _) = quantiles(
        amounts, (0.99, INCOME_CAP_QUANTILE)
    )
    credit_amount = F.col("amt_credit")
    income = F.col(INCOME)
    annuity = F.col("amt_annuity")
    grids = {
        "credit_income": (credit_amount, income),
        "credit_income_trimmed": (
            credit_amount,
            F.when(income < F.lit(income_cap), income),
        ),
        "income_annuity": (
            F.when(income.between(0, F.lit(income_q99)), income),
            F.when(annuity.between(0, F.lit(annuity_q99)), annuity),
        ),
    }
    return grid_histogram(applications, grids, bins)


def density_curves(
    spark: SparkSession, data_dir: str, table: str = "bureau", bins: int = BINS
) -> DataFrame:
    """Compute a density curve for every numeric column of a table, also scaled to overlay its histogram."""
    series = build_numeric_series(read_table(spark, data_dir, table))
    return kernel_density(series, histogram_bins=[bins] * len(series)).drop("n")


def density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density curves of external scores and affordability measures for defaulters and non-defaulters."""
    measures = {
        name: F.col(name) for name in credit.EXTERNAL_SCORES
    } | credit.affordability_columns()
    del measures["years_employed"]
    applications = read_table(spark, data_dir, "application_train")
    return kernel_density(
        SeriesSet.of_measures_by_class(applications, measures, "measure", LABEL),
        margin=3,
    ).drop("n")


def history_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density overlays for the history age, payment timing, card utilisation and volatility histograms."""
    names = (
        "years_decision",
        "years_balance",
        "days_early",
        "pos_dpd",
        "pos_dpd_def",
        "card_utilization",
    )
    series, bins = build_chart_series(spark, data_dir, names)
    series = series.union(build_volatility_series(spark, data_dir).checkpointed())
    return kernel_density(
        series, histogram_bins=[*bins, BEHAVIOUR_BINS["payment_volatility"]]
    )


def approx_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate density curves of early payment, days past due and card utilisation to within 1% of their peaks."""
    series, _ = build_chart_series(
        spark, data_dir, ("days_early", "pos_dpd", "card_utilization")
    )
    return kernel_density(series, terms=APPROX_TERMS)


def _union_table_series(tables: Mapping[str, DataFrame]) -> SeriesSet:
    return reduce(
        SeriesSet.union,
        (
            build_numeric_series(df).tagged(table_name=name)
            for name, df in tables.items()
        ),
    )
