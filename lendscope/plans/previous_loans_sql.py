"""DuckDB SQL equivalents of the previous loan aggregations."""

from lendscope.plans.shared_sql import (
    UTILIZATION,
    indicators,
    numbers,
    packed,
    unpivot_sql,
    string_columns,
    table,
)

_PAYMENTS, _CARDS, _POS = map(
    table, ("installments_payments", "credit_card_balance", "pos_cash_balance")
)
_GROUP_BY_LOAN = "WHERE sk_id_curr IS NOT NULL AND sk_id_prev IS NOT NULL GROUP BY sk_id_curr, sk_id_prev"
_LAST_REMAINING_INSTALLMENTS = "last(cnt_instalment_future ORDER BY row_order) FILTER (cnt_instalment_future IS NOT NULL)"
_PAYMENTS_WITH_TIMING = f"""(
    SELECT *, days_entry_payment - days_instalment AS days_diff_raw,
        if(days_diff_raw < 0, 0, days_diff_raw) AS dpd, if(days_diff_raw >= 0, 0, -days_diff_raw) AS dbd,
        amt_instalment - amt_payment AS amt_diff, if(amt_diff < 0, 0, amt_diff) AS amt_gap
    FROM {_PAYMENTS})"""

INSTALLMENT_TIMING = f"""
    SELECT sk_id_prev, sk_id_curr, num_instalment_number, days_diff_raw, dpd, dbd, amt_diff, amt_gap FROM {_PAYMENTS_WITH_TIMING}"""

CARD_UTILIZATION = f"""
    SELECT sk_id_prev, sk_id_curr, months_balance, {UTILIZATION} AS utilization,
        coalesce(utilization > 0.9, false)::BIGINT AS high_util_flag
    FROM {_CARDS}"""

INSTALLMENTS_ROLLUP = f"""
    SELECT sk_id_curr, sk_id_prev, max(dpd) AS pay_dpd_max, avg(dpd) AS pay_dpd_mean,
        coalesce(sum(amt_gap), 0) AS pay_amt_gap_sum, stddev_samp(days_entry_payment) AS pay_days_entry_payment_std
    FROM {_PAYMENTS_WITH_TIMING} {_GROUP_BY_LOAN}"""

CARD_ROLLUP = f"""
    SELECT sk_id_curr, sk_id_prev, max({UTILIZATION}) AS cc_utilization_max, avg({UTILIZATION}) AS cc_utilization_mean,
        max(sk_dpd) AS cc_sk_dpd_max, coalesce(sum(amt_drawings_atm_current), 0) AS cc_amt_drawings_atm_current_sum
    FROM {_CARDS} {_GROUP_BY_LOAN}"""

POS_ROLLUP = f"""
    SELECT sk_id_curr, sk_id_prev, max(sk_dpd) AS pos_sk_dpd_max, {_LAST_REMAINING_INSTALLMENTS} AS pos_cnt_instalment_future_last
    FROM {_POS} {_GROUP_BY_LOAN}"""

PREFIXED_AGGREGATE = f"""
    SELECT sk_id_curr, min(months_balance) AS pos_months_balance_min, max(months_balance) AS pos_months_balance_max,
        count(*) AS pos_months_balance_size, avg(sk_dpd) AS pos_sk_dpd_mean, stddev_samp(sk_dpd) AS pos_sk_dpd_std,
        coalesce(sum(sk_dpd), 0)::BIGINT AS pos_sk_dpd_sum,
        coalesce(sum(cnt_instalment_future), 0) AS pos_cnt_instalment_future_sum,
        {_LAST_REMAINING_INSTALLMENTS} AS pos_cnt_instalment_future_last
    FROM {_POS} WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr"""

PREVIOUS_LOAN_DETAILS = f"""
    SELECT sk_id_prev, sk_id_curr, amt_application - amt_credit AS application_credit_diff,
        amt_application / if(amt_credit = 0, 1, amt_credit) AS application_credit_ratio,
        (name_contract_status IS NOT DISTINCT FROM 'Refused')::BIGINT AS rejected_flag, COLUMNS('^(pay|cc|pos)_')
    FROM {table("previous_application")}
    LEFT JOIN ({INSTALLMENTS_ROLLUP}) USING (sk_id_curr, sk_id_prev)
    LEFT JOIN ({CARD_ROLLUP}) USING (sk_id_curr, sk_id_prev)
    LEFT JOIN ({POS_ROLLUP}) USING (sk_id_curr, sk_id_prev)"""

_MEASURES = [
    *numbers("previous_application"),
    "application_credit_diff",
    "application_credit_ratio",
    "pay_dpd_max",
    "pay_dpd_mean",
    "pay_amt_gap_sum",
    "pay_days_entry_payment_std",
    "cc_utilization_max",
    "cc_utilization_mean",
    "cc_sk_dpd_max",
    "cc_amt_drawings_atm_current_sum",
    "pos_sk_dpd_max",
    "pos_cnt_instalment_future_last",
]
_APPLICATIONS = f"""(
    SELECT * FROM {table("previous_application")}
    JOIN (SELECT * EXCLUDE (sk_id_curr) FROM ({PREVIOUS_LOAN_DETAILS})) USING (sk_id_prev))"""

NAMED_FEATURES = [
    "prev_rejected_flag_mean",
    "prev_rejected_flag_sum",
    *(
        f"prev_{name}_{statistic}"
        for name in _MEASURES
        for statistic in ("mean", "max")
    ),
]

LONG_FEATURES = f"""(
    WITH per_application AS (
        SELECT sk_id_curr, feature, v FROM {unpivot_sql(_APPLICATIONS, ["rejected_flag", *_MEASURES], "feature")}
        UNION ALL SELECT * FROM {indicators("previous_application", string_columns("previous_application"), "sk_id_curr")}),
    per_client AS (
        SELECT sk_id_curr, feature, feature = 'rejected_flag' OR feature ^@ 'name_contract_status' AS counted,
            avg(v) AS mean, sum(v) AS total, max(v) AS most
        FROM per_application WHERE sk_id_curr IS NOT NULL GROUP BY ALL)
    SELECT sk_id_curr, 'prev_' || feature || unnest(['_mean', if(counted, '_sum', '_max')]) AS feature,
        unnest([mean, if(counted, total, most)]) AS v
    FROM per_client)"""

PREVIOUS_FEATURES = packed(LONG_FEATURES, "sk_id_curr", NAMED_FEATURES)
