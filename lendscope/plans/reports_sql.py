"""DuckDB SQL equivalents of the column summaries in the profiling reports."""

from lendscope.plans.shared_sql import (
    STATISTICS,
    gaps,
    numbers,
    rounded_percent_sql,
    unpivot_sql,
    table,
    union,
)
from lendscope.sources.schemas import BUREAU_TABLES, LOAN_TABLES


def _profile_sql(name: str) -> str:
    return f"""
    SELECT * FROM {gaps(name)}
    LEFT JOIN (
        SELECT column_name, count(DISTINCT v) AS n_values, {STATISTICS}
        FROM {unpivot_sql(table(name), numbers(name, exclude=()), "column_name")} GROUP BY column_name
    ) USING (column_name)"""


APPLICATION_PROFILE = f"""
    SELECT column_name, column_no, data_type,
        CASE WHEN column_name = 'sk_id_curr' THEN 'key' WHEN column_name = 'target' THEN 'label'
            WHEN data_type = 'string' THEN 'categorical' ELSE 'numeric' END AS kind,
        n_rows, n_missing, {rounded_percent_sql("n_missing", "n_rows")} AS missing_percent,
        mean, std, min_value, q25, q50, q75, max_value
    FROM ({_profile_sql("application_train")})"""

BUREAU_PROFILE = f"""
    SELECT table_name, column_name, data_type, n_rows, n_missing,
        if(column_name IN ('sk_id_bureau', 'sk_id_curr'), n_values, NULL) AS n_distinct, missing_percent,
        mean, std, min_value, q25, q50, q75, max_value
    FROM {union(map(_profile_sql, BUREAU_TABLES))}"""

LOAN_HISTORY_PROFILE = f"""
    SELECT table_name, column_name, column_no, n_columns, data_type,
        CASE WHEN column_name IN ('sk_id_prev', 'sk_id_curr', 'row_order') THEN 'key'
            WHEN data_type = 'string' THEN 'categorical' WHEN n_missing = n_rows THEN 'empty' ELSE 'numeric'
        END AS kind,
        n_rows, n_missing, missing_percent
    FROM {union(map(gaps, LOAN_TABLES))}"""
