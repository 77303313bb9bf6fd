"""DuckDB SQL reference queries for application features and cleaning."""

from lendscope.plans.shared_sql import unpivot_sql, table

TRAIN = table("application_train")
INCOME_CAP = f"(SELECT quantile_cont(amt_income_total, 0.9999::DOUBLE) FROM {TRAIN})"

# Maximum plausible value per column.
OUTLIER_LIMITS = {
    "cnt_children": 15,
    "own_car_age": 70,
    "obs_30_cnt_social_circle": 40,
    "def_30_cnt_social_circle": 30,
    "obs_60_cnt_social_circle": 40,
    "def_60_cnt_social_circle": 20,
    "amt_req_credit_bureau_qrt": 15,
    "amt_req_credit_bureau_mon": 20,
    "amt_req_credit_bureau_year": 22,
}


def application_features_sql(source: str) -> str:
    """Build a query that adds the six derived features to the applications in ``source``."""
    return f"""
    SELECT *, amt_income_total / nullif(amt_credit + 1, 0) AS income_credit_ratio,
        amt_annuity / nullif(amt_income_total / 12 + 1, 0) AS annuity_income_ratio,
        amt_credit / nullif(amt_goods_price + 1, 0) AS credit_goods_ratio,
        -days_birth / 365 AS age_years, -days_employed / 365 AS employed_years,
        (days_employed IS DISTINCT FROM 365243)::BIGINT AS is_employed
    FROM {source}"""


def cleaned(source: str) -> str:
    """Build a query that cleans the applications in ``source`` using the income cap from the training set."""
    exprs = ", ".join(
        f"if({name} <= {limit}, {name}, NULL) AS {name}"
        for name, limit in OUTLIER_LIMITS.items()
    )
    return f"""
    SELECT * REPLACE (
        nullif(days_employed, 365243) AS days_employed,
        if(amt_income_total IS NULL, NULL, least(amt_income_total, {INCOME_CAP})) AS amt_income_total, {exprs})
    FROM {source}"""


APPLICATION_FEATURES = application_features_sql(TRAIN)

CLEAN_OUTLIERS = cleaned(TRAIN)

AFFORDABILITY_RATIOS = f"""
    SELECT sk_id_curr, target, amt_credit / nullif(amt_income_total, 0) AS credit_income_ratio,
        amt_income_total / nullif(cnt_fam_members + 1, 0) AS income_per_person,
        if(days_employed < 0, -days_employed / 365, NULL) AS years_employed,
        if(days_employed < 0, days_employed / nullif(days_birth, 0), NULL) AS days_employed_percent
    FROM {TRAIN}"""

PROPOSED_FEATURES = f"""
    SELECT sk_id_curr, amt_annuity / nullif(amt_income_total, 0) AS annuity_to_income_ratio,
        annuities / nullif(amt_income_total, 0) AS all_credits_to_income_ratio, scores.* EXCLUDE (sk_id_curr)
    FROM {TRAIN}
    JOIN (
        SELECT sk_id_curr, count(v)::INT AS ext_source_count, avg(v) AS ext_source_mean,
            product(v) AS ext_source_product, stddev_samp(v) AS ext_source_std
        FROM {unpivot_sql(TRAIN, ["ext_source_1", "ext_source_2", "ext_source_3"], "score")} GROUP BY ALL
    ) AS scores USING (sk_id_curr)
    LEFT JOIN (SELECT sk_id_curr, coalesce(sum(amt_annuity), 0) AS annuities FROM {table("bureau")} GROUP BY ALL)
        USING (sk_id_curr)"""

CLEANING_AUDIT = f"""
    WITH rules (column_name, rule_name, bound) AS (
        VALUES ('days_employed', 'sentinel', 365243), ('amt_income_total', 'cap', {INCOME_CAP}),
            {", ".join(f"('{name}', 'threshold', {limit})" for name, limit in OUTLIER_LIMITS.items())})
    SELECT rules.*, count(*) AS n_changed
    FROM rules JOIN {unpivot_sql(TRAIN, ["days_employed", "amt_income_total", *OUTLIER_LIMITS], "column_name")} USING (column_name)
    WHERE if(rule_name = 'sentinel', v = bound, v > bound)
    GROUP BY ALL"""

INCOME_BELOW_QUANTILE = f"""
    SELECT sk_id_curr, target, amt_income_total, amt_credit FROM {TRAIN} WHERE amt_income_total < {INCOME_CAP}"""
