"""DuckDB SQL reference queries for client behaviour measures."""

from lendscope.plans.previous_loans_sql import CARD_UTILIZATION, INSTALLMENT_TIMING
from lendscope.plans.shared_sql import STATISTICS, histogram_sql

PAYMENT_VOLATILITY = f"""
    SELECT sk_id_curr, count(days_diff_raw) AS n_payments, stddev_samp(days_diff_raw) AS payment_volatility
    FROM ({INSTALLMENT_TIMING}) WHERE sk_id_curr IS NOT NULL GROUP BY ALL"""

PAYMENT_VOLATILITY_SUMMARY = f"""
    SELECT count(v) AS n_clients, {STATISTICS} FROM (SELECT payment_volatility AS v FROM ({PAYMENT_VOLATILITY}))"""

REJECTIONS_PER_CLIENT = """
    SELECT sk_id_curr, count(*) AS prev_rejected_count
    FROM previous_application WHERE name_contract_status = 'Refused' AND sk_id_curr IS NOT NULL GROUP BY ALL"""

HIGH_UTILIZATION_RATE = f"""
    SELECT sk_id_curr, count(*) AS n_months, sum(high_util_flag)::BIGINT AS n_high,
        avg(high_util_flag) AS cc_danger_zone_freq
    FROM ({CARD_UTILIZATION}) WHERE sk_id_curr IS NOT NULL GROUP BY ALL"""

VOLATILITY_SERIES = f"""
    SELECT 'payment_volatility' AS series, round(payment_volatility, 6) AS v, 50 AS bins
    FROM ({PAYMENT_VOLATILITY}) WHERE v < 100"""

CLIENT_BEHAVIOUR_HISTOGRAMS = histogram_sql(
    f"""({VOLATILITY_SERIES} UNION ALL
    SELECT 'cc_danger_zone_freq', cc_danger_zone_freq, 20 FROM ({HIGH_UTILIZATION_RATE}) WHERE n_high > 0)""",
    "series",
)

DEFAULT_RATE_BY_HISTORY = f"""
    SELECT has_bureau, was_refused, paid_late, high_card_use, count(*) AS n_applicants,
        sum(target)::BIGINT AS n_defaults, avg(target) AS default_rate
    FROM (
        SELECT target, EXISTS (FROM bureau WHERE sk_id_curr = a.sk_id_curr) AS has_bureau,
            EXISTS (FROM ({REJECTIONS_PER_CLIENT}) WHERE sk_id_curr = a.sk_id_curr) AS was_refused,
            EXISTS (FROM ({INSTALLMENT_TIMING}) WHERE sk_id_curr = a.sk_id_curr AND dpd > 0) AS paid_late,
            EXISTS (FROM ({CARD_UTILIZATION}) WHERE sk_id_curr = a.sk_id_curr AND utilization > 0.9) AS high_card_use
        FROM application_train AS a)
    GROUP BY ALL"""
