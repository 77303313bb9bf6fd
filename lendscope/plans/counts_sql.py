"""DuckDB SQL equivalents of the null, category, segment and key counts."""

from lendscope.plans.applications_sql import TRAIN
from lendscope.plans.shared_sql import gaps, unpivot_sql, string_columns, union
from lendscope.sources.schemas import FOREIGN_KEYS, SOURCE_TABLES

HEAD_ROWS = "SELECT * FROM pos_cash_balance ORDER BY row_order LIMIT 5"

TOP_MISSING_COLUMNS = f"""
    SELECT column_name, n_missing, missing_percent,
        (row_number() OVER (ORDER BY n_missing DESC, column_name))::INT AS place
    FROM {gaps("previous_application")} WHERE n_missing > 0 QUALIFY place <= 10"""


def _ranked_counts_sql(source: str, partition_by: str, value_alias: str) -> str:
    return f"""
    SELECT {partition_by}, v AS {value_alias}, n, n / sum(n) OVER (PARTITION BY {partition_by}) AS share,
        row_number() OVER (PARTITION BY {partition_by} ORDER BY n DESC, v) AS place
    FROM (SELECT {partition_by}, v, count(*) AS n FROM {source} WHERE v IS NOT NULL GROUP BY ALL)"""


CATEGORY_FREQUENCIES = _ranked_counts_sql(
    union(
        f"SELECT '{name}' AS table_name, column_name, v FROM {unpivot_sql(name, string_columns(name), 'column_name', 'VARCHAR')}"
        for name in SOURCE_TABLES
        if string_columns(name)
    ),
    "table_name, column_name",
    "category",
)

APPLICANT_VALUE_COUNTS = _ranked_counts_sql(
    unpivot_sql(
        "application_train", ["target", "days_employed"], "column_name", "BIGINT"
    ),
    "column_name",
    "column_value",
)

REJECTION_REASONS = """
    SELECT code_reject_reason, count(*) AS n, (row_number() OVER (ORDER BY n DESC, code_reject_reason))::INT AS place
    FROM previous_application WHERE name_contract_status = 'Refused' AND code_reject_reason IS NOT NULL
    GROUP BY code_reject_reason"""

_SEGMENTS = {
    "large_credit": "amt_credit > 2000000",
    "not_employed": "days_employed = 365243",
    "employed": "days_employed < 0",
}

THRESHOLD_SHARES = f"""
    SELECT condition_name, count(*) FILTER (v) AS n, count(*) AS n_rows, 100 * n / n_rows AS percent_of_rows
    FROM {unpivot_sql(TRAIN, _SEGMENTS | {"high_income": "amt_income_total > 1000000"}, "condition_name", "BOOLEAN")}
    GROUP BY condition_name"""

SEGMENT_TARGET_RATES = f"""
    SELECT segment, target, count(*) AS n, 100 * n / sum(n) OVER (PARTITION BY segment) AS percent_of_segment
    FROM {unpivot_sql(TRAIN, _SEGMENTS | {"all": "true"}, "segment", "BOOLEAN")} WHERE v
    GROUP BY segment, target"""

KEY_COVERAGE = "SELECT * FROM " + union(
    f"""
    SELECT '{parent}' AS parent_table, '{child}' AS child_table, '{key}' AS key_column, count(p) AS n_parent_keys,
        count(c) AS n_child_keys, count(p + c) AS n_shared, count(p) FILTER (c IS NULL) AS n_only_parent,
        count(c) FILTER (p IS NULL) AS n_only_child
    FROM (SELECT DISTINCT {key} AS p FROM {parent}) FULL JOIN (SELECT DISTINCT {key} AS c FROM {child}) ON p = c"""
    for parent, key, children in FOREIGN_KEYS
    for child in children
)

BUREAU_KEY_SETS = """
    WITH credits AS (SELECT sk_id_bureau FROM bureau), months AS (SELECT sk_id_bureau FROM bureau_balance)
    SELECT *, 'both' AS membership FROM (FROM credits INTERSECT FROM months)
    UNION ALL SELECT *, 'only_bureau' FROM (FROM credits EXCEPT FROM months)
    UNION ALL SELECT *, 'only_balance' FROM (FROM months EXCEPT FROM credits)"""
