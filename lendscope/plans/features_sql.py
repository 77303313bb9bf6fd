"""DuckDB SQL equivalents of the feature table and its reports."""

from lendscope.plans import bureau_sql, previous_loans_sql
from lendscope.plans.applications_sql import APPLICATION_FEATURES, cleaned
from lendscope.plans.shared_sql import (
    correlation,
    numbers,
    packed,
    unpivot_sql,
    string_columns,
)

APPLICANTS = f"({cleaned(f'({APPLICATION_FEATURES})')})"

_APPLICATION_NUMERIC_COLUMNS = [
    *numbers("application_train", exclude=("sk_id_curr", "target")),
    "income_credit_ratio",
    "annuity_income_ratio",
    "credit_goods_ratio",
    "age_years",
    "employed_years",
    "is_employed",
]

_LONG_HISTORY_FEATURES = f"""(
    WITH known AS MATERIALIZED (FROM {bureau_sql.LONG_FEATURES} UNION ALL FROM {previous_loans_sql.LONG_FEATURES})
    SELECT sk_id_curr, feature, v
    FROM (SELECT sk_id_curr, unnest((SELECT list(DISTINCT feature) FROM known)) AS feature FROM application_train)
    LEFT JOIN known USING (sk_id_curr, feature))"""

LONG_NUMERIC_FEATURES = f"""(
    SELECT sk_id_curr, feature, v FROM {unpivot_sql(APPLICANTS, _APPLICATION_NUMERIC_COLUMNS, "feature")} UNION ALL FROM {_LONG_HISTORY_FEATURES})"""

FEATURE_TABLE = f"""
    SELECT * FROM {APPLICANTS}
    JOIN ({packed(_LONG_HISTORY_FEATURES, "sk_id_curr", bureau_sql.NAMED_FEATURES + previous_loans_sql.NAMED_FEATURES)})
        USING (sk_id_curr)"""

FEATURE_TABLE_SPARSITY = f"""
    SELECT feature, count(*) FILTER (missing) AS n_missing, avg(missing::INT) AS missing_share,
        missing_share > 0.5 AS is_sparse, bool_and(missing) AS is_empty
    FROM (
        SELECT feature, v IS NULL AS missing FROM {LONG_NUMERIC_FEATURES}
        UNION ALL
        SELECT feature, v IS NULL FROM {unpivot_sql("application_train", string_columns("application_train"), "feature", "VARCHAR")})
    GROUP BY feature"""

HISTORY_TARGET_CORRELATIONS = f"""
    SELECT feature, {correlation("v", "target")}
    FROM {_LONG_HISTORY_FEATURES} JOIN application_train USING (sk_id_curr) GROUP BY feature"""
