"""DuckDB SQL reference queries for correlations and exact ROC-AUC."""

from itertools import combinations_with_replacement, starmap

from lendscope.plans.applications_sql import CLEAN_OUTLIERS, TRAIN
from lendscope.plans.shared_sql import (
    correlation,
    numbers,
    unpivot_sql,
    string_columns,
    table,
    union,
)
from lendscope.sources.schemas import LOAN_TABLES


def _correlation_matrix_sql(name: str) -> str:
    pairs = ", ".join(
        f"{{feature_1: '{x}', feature_2: '{y}', x: {x}::DOUBLE, y: {y}::DOUBLE}}"
        for x, y in combinations_with_replacement(numbers(name), 2)
    )
    return f"""
    WITH filled AS (SELECT DISTINCT feature FROM {unpivot_sql(table(name), numbers(name), "feature")} WHERE v IS NOT NULL)
    SELECT '{name}' AS table_name, feature_1, feature_2, {correlation("x", "y")}
    FROM (SELECT unnest([{pairs}], recursive := true) FROM {table(name)})
    WHERE feature_1 IN (FROM filled) AND feature_2 IN (FROM filled)
    GROUP BY feature_1, feature_2"""


CORRELATION_MATRIX = "SELECT * FROM " + union(
    map(_correlation_matrix_sql, ("application_train", "bureau", *LOAN_TABLES))
)

TOP_CORRELATED_PAIRS = f"""
    SELECT feature_1, feature_2, correlation,
        (row_number() OVER (ORDER BY round(abs(correlation), 9) DESC, feature_1, feature_2))::INT AS place
    FROM ({_correlation_matrix_sql("bureau")}) WHERE feature_1 <> feature_2 AND correlation IS NOT NULL QUALIFY place <= 15"""

_STRING_VALUES = unpivot_sql(
    "application_train", string_columns("application_train"), "column_name", "VARCHAR"
)
_CLEANED_VALUES = unpivot_sql(
    f"({CLEAN_OUTLIERS})",
    numbers("application_train", exclude=("sk_id_curr", "target")),
    "feature",
)

TOP_TARGET_CORRELATIONS = f"""
    WITH features AS (
        SELECT target, feature, v FROM {_CLEANED_VALUES}
        UNION ALL
        SELECT target, column_name || '_' || level, (v IS NOT DISTINCT FROM level)::DOUBLE
        FROM {_STRING_VALUES}
        JOIN (SELECT DISTINCT column_name, v AS level FROM {_STRING_VALUES} WHERE v IS NOT NULL) USING (column_name))
    SELECT *, (row_number() OVER (ORDER BY round(abs(correlation), 9) DESC, feature))::INT AS place
    FROM (SELECT feature, {correlation("v", "target")} FROM features GROUP BY feature)
    WHERE correlation IS NOT NULL QUALIFY place <= 20"""

ROC_AUC = f"""
    SELECT score_name, count(v) FILTER (target = 1) AS n_positive, count(v) FILTER (target = 0) AS n_negative,
        (sum(mean_rank) FILTER (target = 1 AND v IS NOT NULL) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * n_negative, 0) AS auc
    FROM (
        SELECT score_name, target, v, rank() OVER (PARTITION BY score_name ORDER BY -v NULLS LAST)
            + (count(*) OVER (PARTITION BY score_name, v) - 1) / 2 AS mean_rank
        FROM {unpivot_sql(TRAIN, ["ext_source_1", "ext_source_2", "ext_source_3"], "score_name")})
    GROUP BY score_name"""

_HISTORY_MEASURES = {
    "previous_application": {"years_decision": "-days_decision / 365"},
    "installments_payments": {
        "dpd": "if(days_entry_payment < days_instalment, 0, days_entry_payment - days_instalment)",
        "dbd": "if(days_instalment < days_entry_payment, 0, days_instalment - days_entry_payment)",
        "amt_diff": "amt_instalment - amt_payment",
    },
    "credit_card_balance": {
        "limit_use_ratio": "amt_balance / if(amt_credit_limit_actual = 0, 1, amt_credit_limit_actual)"
    },
    "pos_cash_balance": {"years_balance": "abs(months_balance) / 12"},
}


def _measure_correlations_sql(name: str, measures: dict[str, str]) -> str:
    features = {**{column: column for column in numbers(name)}, **measures}
    pairs = ", ".join(
        f"{{measure: '{measure}', feature: '{feature}', x: ({x})::DOUBLE, y: ({y})::DOUBLE}}"
        for measure, y in measures.items()
        for feature, x in features.items()
        if feature != measure
    )
    return f"""
    WITH filled AS (SELECT DISTINCT feature FROM {unpivot_sql(table(name), numbers(name), "feature")} WHERE v IS NOT NULL)
    SELECT '{name}' AS table_name, measure, feature, {correlation("x", "y")}
    FROM (SELECT unnest([{pairs}], recursive := true) FROM {table(name)})
    WHERE feature IN (FROM filled) OR feature IN {list(measures)}
    GROUP BY measure, feature"""


DERIVED_MEASURE_CORRELATIONS = "SELECT * FROM " + union(
    starmap(_measure_correlations_sql, _HISTORY_MEASURES.items())
)
