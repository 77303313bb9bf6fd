"""DuckDB SQL reference queries for bureau aggregations."""

from lendscope.plans.shared_sql import (
    STATISTICS,
    indicators,
    numbers,
    packed,
    unpivot_sql,
    string_columns,
    table,
)

DROP_ORPHANS = "SELECT * FROM bureau_balance WHERE sk_id_bureau IN (SELECT sk_id_bureau FROM bureau)"

BUREAU_CREDIT_COLUMNS = f"""
    SELECT sk_id_bureau, sk_id_curr, amt_credit_sum_debt / nullif(amt_credit_sum + 1, 0) AS debt_credit_ratio,
        days_credit_enddate - days_credit AS credit_duration,
        coalesce(days_enddate_fact < days_credit_enddate, false)::BIGINT AS early_repayment
    FROM {table("bureau")}"""

_MONTH_RANGES = f"""(
    SELECT sk_id_bureau, min(months_balance) AS bb_months_balance_min, max(months_balance) AS bb_months_balance_max,
        count(*) AS bb_months_balance_size
    FROM ({DROP_ORPHANS}) GROUP BY ALL)"""

_STATUS_FEATURES = f"""(
    WITH months AS ({DROP_ORPHANS}),
    marked AS (
        SELECT sk_id_bureau, level, (status IS NOT DISTINCT FROM level)::DOUBLE AS hit
        FROM (SELECT *, unnest((SELECT list(DISTINCT status) FROM months)) AS level FROM months)
        WHERE level IS NOT NULL)
    SELECT sk_id_bureau, 'bb_status_' || level || unnest(['_mean', '_sum']) AS feature, unnest(figures) AS v
    FROM (SELECT sk_id_bureau, level, [avg(hit), sum(hit)] AS figures FROM marked GROUP BY ALL))"""

BUREAU_BALANCE_ROLLUP = f"""
    SELECT * FROM {_MONTH_RANGES}
    JOIN (
        SELECT sk_id_bureau, map_from_entries(list((feature, v) ORDER BY feature)) AS level_features
        FROM {_STATUS_FEATURES} GROUP BY ALL
    ) USING (sk_id_bureau)"""

_MEASURES = [
    *numbers("bureau"),
    *(f"bb_months_balance_{statistic}" for statistic in ("min", "max", "size")),
    "debt_credit_ratio",
    "credit_duration",
    "early_repayment",
]
_CREDITS = f"""(
    SELECT * FROM {table("bureau")}
    JOIN (SELECT * EXCLUDE (sk_id_curr) FROM ({BUREAU_CREDIT_COLUMNS})) USING (sk_id_bureau)
    LEFT JOIN {_MONTH_RANGES} USING (sk_id_bureau))"""

NAMED_FEATURES = [
    f"bureau_{name}_{statistic}"
    for name in _MEASURES
    for statistic in ("mean", "max", "min", "sum")
]

LONG_FEATURES = f"""(
    WITH mix AS {_STATUS_FEATURES},
    per_credit AS (
        SELECT sk_id_curr, feature, v FROM {unpivot_sql(_CREDITS, _MEASURES, "feature")}
        UNION ALL SELECT * FROM {indicators("bureau", string_columns("bureau"), "sk_id_curr")}
        UNION ALL
        SELECT sk_id_curr, feature, v
        FROM (SELECT *, unnest((SELECT list(DISTINCT feature) FROM mix)) AS feature FROM bureau)
        LEFT JOIN mix USING (sk_id_bureau, feature))
    SELECT sk_id_curr, 'bureau_' || feature || unnest(['_mean', '_max', '_min', '_sum']) AS feature,
        unnest(figures) AS v
    FROM (
        SELECT sk_id_curr, feature, [avg(v), max(v), min(v), coalesce(sum(v), 0)] AS figures
        FROM per_credit WHERE sk_id_curr IS NOT NULL GROUP BY ALL))"""

BUREAU_FEATURES = packed(LONG_FEATURES, "sk_id_curr", NAMED_FEATURES)

CREDITS_PER_CLIENT = f"""
    SELECT count(v) AS n_clients, {STATISTICS}
    FROM (SELECT count(*)::DOUBLE AS v FROM bureau WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr)"""
