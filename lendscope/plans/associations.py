"""Feature-to-feature and feature-to-target correlations, and univariate ROC-AUC for predicting default."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions import credit
from lendscope.functions.columns import (
    column,
    double_array,
    numeric_columns,
    string_columns,
)
from lendscope.operators.auc import approx_auc, exact_auc, stack_scores
from lendscope.operators.correlation import (
    cross_correlations,
    indicator_correlations,
    label_correlations,
    pairwise_correlations,
    top_correlations,
)
from lendscope.operators.summaries import empty_columns
from lendscope.operators.unions import union_tagged
from lendscope.plans.applications import APPLICATION_CLEANING
from lendscope.runtime import concurrent_map, run_concurrently
from lendscope.sources.schemas import (
    ID_COLUMNS,
    LABEL,
    LOAN_TABLES,
    NON_PREDICTOR_COLUMNS,
)
from lendscope.sources.tables import read_table, read_tables

CORRELATED_TABLES = ("application_train", "bureau", *LOAN_TABLES)


def correlation_matrix(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = CORRELATED_TABLES
) -> DataFrame:
    """Correlate every pair of numeric columns within each table, using pairwise deletion of missing values."""
    matrices = {
        table: _correlate_numeric_columns(df)
        for table, df in read_tables(spark, data_dir, tables).items()
    }
    return union_tagged(matrices, "table_name")


def top_correlated_pairs(
    spark: SparkSession, data_dir: str, table: str = "bureau", count: int = 15
) -> DataFrame:
    """Find the most strongly correlated pairs of distinct columns in a table."""
    pairs = _correlate_numeric_columns(read_table(spark, data_dir, table)).filter(
        "feature_1 <> feature_2"
    )
    return top_correlations(pairs.drop("n_pairs"), count, ["feature_1", "feature_2"])


def top_target_correlations(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Find the cleaned and one-hot encoded application features most correlated with default."""
    applications = read_table(spark, data_dir, "application_train")
    cleaner, categorical_corr = run_concurrently(
        spark,
        lambda: APPLICATION_CLEANING.fit(applications),
        lambda: indicator_correlations(
            applications, string_columns(applications), LABEL
        ),
    )
    numeric_cols = numeric_columns(applications, exclude=NON_PREDICTOR_COLUMNS)
    numeric_corr = label_correlations(
        cleaner.apply(applications), double_array(numeric_cols), numeric_cols, LABEL
    )
    return top_correlations(
        numeric_corr.unionByName(categorical_corr), count, ["feature"]
    )


def history_measures() -> dict[str, dict[str, Column]]:
    """Return the payment timing, shortfall, card utilization and record age measures, keyed by history table."""
    payment_cols = credit.payment_columns()
    return {
        "previous_application": {"years_decision": credit.years_ago("days_decision")},
        "installments_payments": {
            name: payment_cols[name] for name in ("dpd", "dbd", "amt_diff")
        },
        "credit_card_balance": {"limit_use_ratio": credit.utilization()},
        "pos_cash_balance": {"years_balance": credit.balance_age_years()},
    }


def derived_measure_correlations(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    columns: Sequence[str] | None = None,
    measures: Mapping[str, str] | None = None,
) -> DataFrame:
    """Correlate derived measures with each other and with the numeric columns of their table.

    Defaults to all ``history_measures``. When ``table`` is set, ``columns`` restricts the columns to correlate
    against, and ``measures`` overrides the default measures with a mapping of names to SQL expressions.
    """
    defaults = history_measures()
    if table is None and (columns or measures):
        raise ValueError("Name the table that the columns or measures belong to.")
    if table is not None and table not in defaults and not measures:
        raise ValueError(f"{table} has no standard measures; give some.")

    def correlate_table(name: str) -> DataFrame:
        derived_cols = (
            {measure: F.expr(sql) for measure, sql in measures.items()}
            if measures
            else defaults[name]
        )
        df = read_table(spark, data_dir, name)
        numeric_cols = [*(columns or numeric_columns(df, exclude=ID_COLUMNS))]
        excluded_cols = {
            *derived_cols,
            *empty_columns(df.select(*map(column, numeric_cols))),
        }
        features = [
            *derived_cols,
            *(col_name for col_name in numeric_cols if col_name not in excluded_cols),
        ]
        return cross_correlations(
            df.withColumns(derived_cols), list(derived_cols), features
        ).filter("measure <> feature")

    tables = [table] if table else list(defaults)
    return union_tagged(
        dict(zip(tables, concurrent_map(spark, correlate_table, tables))), "table_name"
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each external score's exact ROC-AUC for default. Scores are negated because higher means lower risk."""
    risk_cols = {name: -F.col(name) for name in credit.EXTERNAL_SCORES}
    scores = stack_scores(
        read_table(spark, data_dir, "application_train"),
        risk_cols,
        "score_name",
        [LABEL],
    )
    return exact_auc(scores, LABEL, "score", by=["score_name"])


def approx_feature_auc(
    spark: SparkSession, data_dir: str, tolerance: float = 0.002
) -> DataFrame:
    """Compute the approximate ROC-AUC of every numeric application feature as a univariate risk score."""
    applications = read_table(spark, data_dir, "application_train")
    features = {
        name: column(name)
        for name in numeric_columns(applications, exclude=NON_PREDICTOR_COLUMNS)
    }
    scores = stack_scores(applications, features, "feature", [LABEL])
    return approx_auc(scores, LABEL, "score", ["feature"], tolerance).withColumnRenamed(
        "auc", "approx_auc"
    )


def _correlate_numeric_columns(df: DataFrame) -> DataFrame:
    return pairwise_correlations(df, numeric_columns(df, exclude=ID_COLUMNS))
