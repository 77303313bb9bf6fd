"""Credit feature expressions shared by batch jobs, streaming jobs and reports.

Day and month offsets are relative to the current application, so past events are negative. These expressions
assume NaN has already been replaced with null, as ``read_table`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendscope.functions.arithmetic import divide_zero_as_one, flag, floor_at_zero

# Source data conventions and the thresholds used by the lender's analysts.
DAYS_SENTINEL = 365243
DAYS_PER_YEAR = 365
MONTHS_PER_YEAR = 12
REFUSED = "Refused"
HIGH_UTILIZATION = 0.9
LARGE_CREDIT = 2_000_000
HIGH_INCOME = 1_000_000
EXTERNAL_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")


def years_ago(days_column: str) -> Column:
    """Convert a day offset to years before the application."""
    return -F.col(days_column) / DAYS_PER_YEAR


def balance_age_years() -> Column:
    """Return the age of a monthly snapshot in years."""
    return F.abs("months_balance") / MONTHS_PER_YEAR


def days_in_job() -> Column:
    """Return current job tenure in days, or null if the applicant is not employed."""
    return F.when(F.col("days_employed") < 0, -F.col("days_employed"))


def applicant_segments() -> dict[str, Column]:
    """Return the predicate for each applicant segment. Segments can overlap."""
    return {
        "large_credit": F.col("amt_credit") > LARGE_CREDIT,
        "high_income": F.col("amt_income_total") > HIGH_INCOME,
        "not_employed": F.col("days_employed") == DAYS_SENTINEL,
        "employed": F.col("days_employed") < 0,
    }


def application_columns() -> dict[str, Column]:
    """Return application-level model features. Denominators are offset by 1 to avoid division by zero."""
    income = F.col("amt_income_total")
    credit = F.col("amt_credit")
    return {
        "income_credit_ratio": F.try_divide(income, credit + 1),
        "annuity_income_ratio": F.try_divide(
            "amt_annuity", income / MONTHS_PER_YEAR + 1
        ),
        "credit_goods_ratio": F.try_divide(credit, F.col("amt_goods_price") + 1),
        "age_years": years_ago("days_birth"),
        "employed_years": years_ago("days_employed"),
        "is_employed": 1 - flag(F.col("days_employed") == DAYS_SENTINEL),
    }


def affordability_columns() -> dict[str, Column]:
    """Return household affordability and employment stability features."""
    return {
        "credit_income_ratio": F.try_divide("amt_credit", "amt_income_total"),
        "income_per_person": F.try_divide(
            "amt_income_total", F.col("cnt_fam_members") + 1
        ),
        "years_employed": days_in_job() / DAYS_PER_YEAR,
        "days_employed_percent": F.try_divide(days_in_job(), -F.col("days_birth")),
    }


def external_score_columns() -> dict[str, Column]:
    """Return the count, mean, product and sample standard deviation of an applicant's non-null external scores."""
    scores = [F.col(name) for name in EXTERNAL_SCORES]
    count = sum(score.isNotNull().cast("int") for score in scores)
    mean = F.try_divide(sum(F.zeroifnull(score) for score in scores), count)
    sum_of_squares = sum(F.zeroifnull(F.pow(score - mean, 2)) for score in scores)
    product = F.when(count > 0, 1.0)
    for score in scores:
        product *= F.coalesce(score, F.lit(1.0))
    return {
        "ext_source_count": count,
        "ext_source_mean": mean,
        "ext_source_product": product,
        "ext_source_std": F.when(
            count > 1, F.sqrt(F.try_divide(sum_of_squares, count - 1))
        ),
    }


def bureau_columns() -> dict[str, Column]:
    """Return the debt-to-credit ratio, planned duration and early repayment flag for a bureau credit."""
    planned_end = F.col("days_credit_enddate")
    return {
        "debt_credit_ratio": F.try_divide(
            "amt_credit_sum_debt", F.col("amt_credit_sum") + 1
        ),
        "credit_duration": planned_end - F.col("days_credit"),
        "early_repayment": flag(F.col("days_enddate_fact") < planned_end),
    }


def is_refused() -> Column:
    """Check whether a previous application was refused. The status must match exactly."""
    return F.col("name_contract_status") == REFUSED


def previous_application_columns() -> dict[str, Column]:
    """Return features comparing the requested and granted amounts, plus a rejection flag."""
    requested = F.col("amt_application")
    granted = F.col("amt_credit")
    return {
        "application_credit_diff": requested - granted,
        "application_credit_ratio": divide_zero_as_one(requested, granted),
        "rejected_flag": flag(is_refused()),
    }


def payment_offset() -> Column:
    """Return the days from due date to payment: negative if early, null if missed."""
    return F.col("days_entry_payment") - F.col("days_instalment")


def payment_columns() -> dict[str, Column]:
    """Return days past due (``dpd``), days before due (``dbd``) and shortfall features for a payment."""
    shortfall = F.col("amt_instalment") - F.col("amt_payment")
    return {
        "days_diff_raw": payment_offset(),
        "dpd": floor_at_zero(payment_offset()),
        "dbd": floor_at_zero(F.col("days_instalment") - F.col("days_entry_payment")),
        "amt_diff": shortfall,
        "amt_gap": floor_at_zero(shortfall),
    }


def utilization() -> Column:
    """Return a card's balance-to-limit ratio. Closed cards have a limit of 0, which is treated as 1."""
    return divide_zero_as_one(F.col("amt_balance"), F.col("amt_credit_limit_actual"))


def is_highly_utilized() -> Column:
    """Check whether a card's monthly utilization exceeds ``HIGH_UTILIZATION``."""
    return utilization() > HIGH_UTILIZATION
