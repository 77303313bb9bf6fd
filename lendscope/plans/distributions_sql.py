"""DuckDB SQL equivalents of the exact quantiles, box plots, histograms and density curves."""

from lendscope.plans.applications_sql import (
    AFFORDABILITY_RATIOS,
    CLEAN_OUTLIERS,
    INCOME_CAP,
    OUTLIER_LIMITS,
    TRAIN,
)
from lendscope.plans.behaviour_sql import VOLATILITY_SERIES
from lendscope.plans.shared_sql import (
    UTILIZATION,
    box_plot_sql,
    density,
    histogram_sql,
    numbers,
    rounded_percent_sql,
    unpivot_sql,
    table,
    union,
)

# Chart name -> (source table, value expression, filter condition, bin count).
_CHARTS = {
    "age_years": ("application_train", "-days_birth / 365", "true", 30),
    "days_in_job": ("application_train", "-days_employed", "v > 0", 30),
    "years_decision": ("previous_application", "-days_decision / 365", "true", 50),
    "years_balance": ("pos_cash_balance", "abs(months_balance) / 12", "true", 40),
    "days_late": (
        "installments_payments",
        "days_entry_payment - days_instalment",
        "v > 0",
        50,
    ),
    "days_early": (
        "installments_payments",
        "days_instalment - days_entry_payment",
        "v > 0 AND v < 45",
        45,
    ),
    "underpayment": (
        "installments_payments",
        "amt_instalment - amt_payment",
        "v > 1 AND v < 1000",
        50,
    ),
    "pos_dpd": ("pos_cash_balance", "sk_dpd", "sk_dpd > 0", 50),
    "pos_dpd_def": ("pos_cash_balance", "sk_dpd_def", "sk_dpd > 0", 50),
    "card_dpd": ("credit_card_balance", "sk_dpd", "v > 0 AND v < 30", 30),
    "card_utilization": ("credit_card_balance", UTILIZATION, "v BETWEEN 0 AND 1.2", 50),
}


def _chart_series_sql(*names: str) -> str:
    return union(
        f"SELECT '{name}' AS series, ({expr})::DOUBLE AS v, {bins} AS bins FROM {table(source)} WHERE {condition}"
        for name, (source, expr, condition, bins) in _CHARTS.items()
        if name in names
    )


_RATIOS = ["credit_income_ratio", "income_per_person", "days_employed_percent"]
_WITH_RATIOS = (
    f"(SELECT * FROM {TRAIN} JOIN ({AFFORDABILITY_RATIOS}) USING (sk_id_curr, target))"
)
_BUREAU_VALUES = unpivot_sql(table("bureau"), numbers("bureau"), "column_name")

APPLICANT_QUANTILES = f"""
    SELECT measure, count(v) AS n, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
        quantile_cont(v, 0.75) AS q75, quantile_cont(v, 0.99) AS q99, quantile_cont(v, 0.9999) AS q9999
    FROM {unpivot_sql(_WITH_RATIOS, ["amt_income_total", "amt_annuity", "years_employed", *_RATIOS], "measure")}
    GROUP BY measure"""

IQR_OUTLIERS = f"""
    SELECT column_name, n, q25, q75, lower_fence, upper_fence, n_outliers,
        {rounded_percent_sql("n_outliers", "n")} AS outlier_percent,
        (row_number() OVER (ORDER BY outlier_percent DESC, column_name))::INT AS place
    FROM {box_plot_sql(_BUREAU_VALUES, "column_name")}"""

_OUTLIER_COLUMNS = {name: name for name in ("amt_income_total", *OUTLIER_LIMITS)}
_OUTLIER_COLUMNS["days_employed"] = "nullif(days_employed, 365243)"
_STAGES = union(
    f"SELECT '{stage}' AS stage, column_name, v FROM {unpivot_sql(source, _OUTLIER_COLUMNS, 'column_name')}"
    for stage, source in (("before", TRAIN), ("after", f"({CLEAN_OUTLIERS})"))
)

CLEANING_BOX_SUMMARY = f"""
    SELECT stage, column_name, n, q25, q50, q75, whisker_low, whisker_high, n_outliers, max_value
    FROM {box_plot_sql(_STAGES, "stage, column_name")}"""

_DAYS_EMPLOYED = "(SELECT target, -days_employed::DOUBLE AS v FROM application_train WHERE days_employed < 0)"

EMPLOYMENT_BOX_BY_CLASS = f"""
    SELECT target, n, q25 / 365 AS q25, q50 / 365 AS q50, q75 / 365 AS q75, whisker_low / 365 AS whisker_low,
        whisker_high / 365 AS whisker_high, n_outliers
    FROM {box_plot_sql(_DAYS_EMPLOYED, "target")}"""

BUREAU_HISTOGRAMS = histogram_sql(
    f"""(SELECT 'bureau' AS table_name, column_name, v, 50 AS bins FROM {_BUREAU_VALUES}
    UNION ALL SELECT 'bureau_balance', 'months_balance', months_balance, 50 FROM bureau_balance)""",
    "table_name, column_name",
)

_AUTO_BIN_VALUES = unpivot_sql(TRAIN, ["amt_credit", "days_birth"], "column_name")

AUTO_BIN_HISTOGRAMS = histogram_sql(
    f"""(
    SELECT column_name, v, least(r / (log2(n) + 1), greatest(2 * i / pow(n, 1 / 3), r / (2 * sqrt(n)))) AS width,
        if(r = 0, 1, ceil(r / width))::INT AS bins
    FROM {_AUTO_BIN_VALUES}
    JOIN (
        SELECT column_name, count(v) AS n, max(v) - min(v) AS r, quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS i
        FROM {_AUTO_BIN_VALUES} WHERE v IS NOT NULL GROUP BY ALL
    ) USING (column_name))""",
    "column_name",
)

REPAYMENT_HISTOGRAMS = histogram_sql(
    _chart_series_sql(
        "days_late",
        "days_early",
        "underpayment",
        "pos_dpd",
        "pos_dpd_def",
        "card_dpd",
        "card_utilization",
    ),
    "series",
)

ELAPSED_TIME_HISTOGRAMS = histogram_sql(
    _chart_series_sql("age_years", "days_in_job", "years_decision", "years_balance"),
    "series",
)

JOINT_HISTOGRAM = f"""
    WITH applicants AS {TRAIN},
    points AS (
        SELECT 'credit_income' AS grid, amt_credit AS x, amt_income_total AS y FROM applicants
        UNION ALL
        SELECT 'credit_income_trimmed', amt_credit, amt_income_total FROM applicants
        WHERE amt_income_total < {INCOME_CAP}
        UNION ALL
        SELECT 'income_annuity', amt_income_total, amt_annuity FROM applicants
        WHERE amt_income_total BETWEEN 0 AND (SELECT quantile_cont(amt_income_total, 0.99) FROM applicants)
            AND amt_annuity BETWEEN 0 AND (SELECT quantile_cont(amt_annuity, 0.99) FROM applicants)),
    ranged AS (
        SELECT *, if(min(x) OVER g = max(x) OVER g, 0.5, 0) AS x_pad,
            if(min(y) OVER g = max(y) OVER g, 0.5, 0) AS y_pad,
            min(x) OVER g - x_pad AS x_lo, max(x) OVER g + x_pad AS x_hi,
            min(y) OVER g - y_pad AS y_lo, max(y) OVER g + y_pad AS y_hi
        FROM points WHERE x IS NOT NULL AND y IS NOT NULL WINDOW g AS (PARTITION BY grid)),
    binned AS (
        SELECT grid, least(floor((x - x_lo) * 50 / (x_hi - x_lo)), 49)::INT AS x_bin,
            least(floor((y - y_lo) * 50 / (y_hi - y_lo)), 49)::INT AS y_bin,
            x_lo + x_bin * (x_hi - x_lo) / 50 AS x_lower, y_lo + y_bin * (y_hi - y_lo) / 50 AS y_lower
        FROM ranged)
    SELECT *, count(*) AS n FROM binned GROUP BY ALL"""

DENSITY_CURVES = f"""
    SELECT column_name, point_no, x, bandwidth, density, density * n * (hi - lo) / 50 AS scaled_count
    FROM {density(_BUREAU_VALUES, "column_name")}"""

_CLASS_DENSITY_VALUES = unpivot_sql(
    _WITH_RATIOS, ["ext_source_1", "ext_source_2", "ext_source_3", *_RATIOS], "measure"
)

DENSITY_BY_CLASS = f"""
    SELECT measure, target, point_no, x, bandwidth, density FROM {density(_CLASS_DENSITY_VALUES, "measure, target", margin=3)}"""

_HISTORY_DENSITY_SERIES = _chart_series_sql(
    "years_decision",
    "years_balance",
    "days_early",
    "pos_dpd",
    "pos_dpd_def",
    "card_utilization",
)

HISTORY_DENSITY_CURVES = f"""
    SELECT series, point_no, n, x, bandwidth, density, density * n * (hi - lo) / bins AS scaled_count
    FROM {density(f"(FROM {_HISTORY_DENSITY_SERIES} UNION ALL {VOLATILITY_SERIES})", "series, bins")}"""
