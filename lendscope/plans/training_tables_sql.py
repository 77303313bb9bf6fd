"""DuckDB SQL equivalents of the training table, imputation, scaling and class weight jobs."""

from lendscope.plans.applications_sql import TRAIN
from lendscope.plans.features_sql import LONG_NUMERIC_FEATURES
from lendscope.plans.shared_sql import (
    gaps,
    indicators,
    numbers,
    unpivot_sql,
    string_columns,
    table,
)

_NUMERIC_COLUMNS = numbers("application_train", exclude=("sk_id_curr", "target"))
_STRING_COLUMNS = string_columns("application_train")
_LEVELS = f"""(
    SELECT DISTINCT column_name, unnest([v, NULL]) AS level
    FROM {unpivot_sql("application_train", _STRING_COLUMNS, "column_name", "VARCHAR")})"""


def _one_hot_sql(source: str) -> str:
    return f"""(
    SELECT sk_id_curr, column_name, level, (v IS NOT DISTINCT FROM level)::INT AS hit
    FROM {unpivot_sql(source, _STRING_COLUMNS, "column_name", "VARCHAR")} JOIN {_LEVELS} USING (column_name))"""


TRAINING_TABLE_ONE_HOT = f"""
    SELECT sk_id_curr, target, list(v ORDER BY data_type = 'string', column_no, level NULLS LAST) AS features
    FROM (
        SELECT sk_id_curr, column_name, NULL::VARCHAR AS level, v FROM {unpivot_sql(TRAIN, _NUMERIC_COLUMNS, "column_name")}
        UNION ALL FROM {_one_hot_sql("application_train")})
    JOIN {gaps("application_train")} USING (column_name) JOIN application_train USING (sk_id_curr)
    WHERE 2 * n_missing <= n_rows
    GROUP BY ALL"""

_CATEGORY_CODES = (
    f"if({c} IS NULL, NULL, dense_rank() OVER (ORDER BY {c} NULLS LAST) - 1)::INT AS {c}"
    for c in _STRING_COLUMNS
)

TRAINING_TABLE_CATEGORICAL = (
    f"SELECT * REPLACE ({', '.join(_CATEGORY_CODES)}) FROM {TRAIN}"
)

FULL_TRAINING_TABLE = f"""
    SELECT sk_id_curr, target, list(v ORDER BY feature) AS features, count(*) - count(v) AS n_missing
    FROM (FROM {LONG_NUMERIC_FEATURES} UNION ALL FROM {indicators("application_train", _STRING_COLUMNS, "sk_id_curr")})
    JOIN application_train USING (sk_id_curr)
    GROUP BY ALL"""

ENCODE_NEW_APPLICANTS = f"""
    SELECT sk_id_curr, list(hit ORDER BY column_no, level NULLS LAST) AS indicators,
        (count(DISTINCT column_name) - sum(hit))::INT AS n_unseen
    FROM {_one_hot_sql("application_test")} JOIN {gaps("application_train")} USING (column_name)
    GROUP BY ALL"""

_IMPUTED_VALUES = f"""(
    SELECT dataset, sk_id_curr, column_name,
        median(v) FILTER (dataset = 'train') OVER (PARTITION BY column_name) AS middle,
        if(middle IS NULL, NULL, coalesce(v, middle)) AS v
    FROM (
        SELECT 'train' AS dataset, sk_id_curr, column_name, v FROM {unpivot_sql(TRAIN, _NUMERIC_COLUMNS, "column_name")}
        UNION ALL
        SELECT 'test', sk_id_curr, column_name, v FROM {unpivot_sql(table("application_test"), _NUMERIC_COLUMNS, "column_name")}))"""


def _pivot_columns_sql(value_expr: str) -> str:
    return ", ".join(
        f"max({value_expr}) FILTER (column_name = '{name}') AS {name}"
        for name in _NUMERIC_COLUMNS
    )


MEDIAN_IMPUTE = f"SELECT dataset, sk_id_curr, {_pivot_columns_sql('v')} FROM {_IMPUTED_VALUES} GROUP BY ALL"

STANDARD_SCALE = f"""
    SELECT dataset, sk_id_curr, {_pivot_columns_sql("(v - mean) / deviation")}
    FROM {_IMPUTED_VALUES}
    JOIN (
        SELECT column_name, avg(v) AS mean, if(min(v) = max(v), 1, stddev_pop(v)) AS deviation
        FROM {_IMPUTED_VALUES} WHERE dataset = 'train' GROUP BY ALL
    ) USING (column_name)
    GROUP BY ALL"""

CLASS_WEIGHTS = """
    SELECT sk_id_curr, target,
        count(*) OVER () / (count(DISTINCT target) OVER () * count(*) OVER (PARTITION BY target)) AS balanced_weight,
        if(target = 1, 10, 1)::DOUBLE AS positive_weight
    FROM application_train"""
