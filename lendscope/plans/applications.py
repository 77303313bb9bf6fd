"""Feature engineering and data cleaning for current loan applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions import credit
from lendscope.functions.arithmetic import cap_at
from lendscope.functions.columns import nan_to_null
from lendscope.operators.cleaning import CleaningPolicy
from lendscope.operators.keys import attach
from lendscope.operators.quantiles import column_quantile
from lendscope.operators.rollup import rollup
from lendscope.sources.schemas import CLIENT_ID, LABEL
from lendscope.sources.store import Store
from lendscope.sources.tables import read_raw_table, read_table

INCOME = "amt_income_total"
INCOME_CAP_QUANTILE = 0.9999

APPLICATION_CLEANING = CleaningPolicy(
    sentinels={"days_employed": credit.DAYS_SENTINEL},
    cap_quantiles={INCOME: INCOME_CAP_QUANTILE},
    # Maximum plausible value per column; larger values are treated as data entry errors.
    thresholds={
        "cnt_children": 15,
        "own_car_age": 70,
        "obs_30_cnt_social_circle": 40,
        "def_30_cnt_social_circle": 30,
        "obs_60_cnt_social_circle": 40,
        "def_60_cnt_social_circle": 20,
        "amt_req_credit_bureau_qrt": 15,
        "amt_req_credit_bureau_mon": 20,
        "amt_req_credit_bureau_year": 22,
    },
)


def with_application_features(applications: DataFrame) -> DataFrame:
    """Add the features derived only from application columns.

    Call this before cleaning, which nulls out the sentinel value that ``is_employed`` is derived from.
    """
    return nan_to_null(applications).withColumns(credit.application_columns())


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add three affordability ratios, age, years employed and an employment flag to every application."""
    return with_application_features(
        read_raw_table(spark, data_dir, "application_train")
    )


def affordability_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's credit-to-income ratio, income per person and ratio of job tenure to age."""
    measures = credit.affordability_columns()
    return (
        read_table(spark, data_dir, "application_train")
        .withColumns(measures)
        .select(CLIENT_ID, LABEL, *measures)
    )


def proposed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annuity-to-income ratios (current and bureau loans) and external score aggregates per applicant."""
    bureau_totals = rollup(
        read_table(spark, data_dir, "bureau"),
        [CLIENT_ID],
        "bureau",
        {"amt_annuity": ["sum"]},
    )
    features = {
        "annuity_to_income_ratio": F.try_divide("amt_annuity", INCOME),
        "all_credits_to_income_ratio": F.try_divide("bureau_amt_annuity_sum", INCOME),
        **credit.external_score_columns(),
    }
    applications = attach(
        read_table(spark, data_dir, "application_train"), [bureau_totals], [CLIENT_ID]
    )
    return applications.withColumns(features).select(CLIENT_ID, *features)


def clean_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the employment sentinel and implausible counts with null, and cap income outliers.

    Writes the cleaning rules, including the fitted cap, and an audit of how many values each rule changed.
    """
    store = Store.for_job(spark, "clean_outliers", output_dir)
    applications = read_raw_table(spark, data_dir, "application_train")
    cleaner = APPLICATION_CLEANING.fit(applications)
    store.write_document("cleaning_rules", cleaner.to_document())
    store.write("cleaning_audit", cleaner.audit(applications))
    return cleaner.apply(applications)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cleaning rule's bound and the number of application values it would change."""
    applications = read_raw_table(spark, data_dir, "application_train")
    return APPLICATION_CLEANING.fit(applications).audit(applications)


def income_below_quantile(
    spark: SparkSession, data_dir: str, quantile: float = INCOME_CAP_QUANTILE
) -> DataFrame:
    """Filter to applicants whose income is strictly below an exact quantile of all incomes."""
    applications = read_raw_table(spark, data_dir, "application_train").select(
        CLIENT_ID, LABEL, INCOME, "amt_credit"
    )
    threshold = column_quantile(applications, INCOME, quantile)
    # Filter on the raw column to allow predicate pushdown. NaN is never below the threshold.
    return nan_to_null(applications.filter(F.col(INCOME) < F.lit(threshold)))


def approx_income_cap(
    spark: SparkSession, data_dir: str, rank_error: float = 1e-5
) -> DataFrame:
    """Cap incomes at their approximate 0.9999 quantile, with a rank error of at most ``rank_error``.

    Refinement stops once the buckets in the sparse tail are small enough, usually in the first pass.
    """
    incomes = read_table(spark, data_dir, "application_train").select(CLIENT_ID, INCOME)
    cap = column_quantile(incomes, INCOME, INCOME_CAP_QUANTILE, rank_error)
    return incomes.withColumns(
        {
            "income_cap": F.lit(cap).cast("double"),
            "capped_income": cap_at(F.col(INCOME), cap),
        }
    )
