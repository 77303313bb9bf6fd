"""DuckDB reference queries for the output of the streaming jobs after all input has been processed."""

from lendscope.plans.applications_sql import cleaned, application_features_sql
from lendscope.plans.behaviour_sql import HIGH_UTILIZATION_RATE
from lendscope.plans.bureau_sql import DROP_ORPHANS
from lendscope.plans.previous_loans_sql import INSTALLMENTS_ROLLUP, POS_ROLLUP
from lendscope.plans.shared_sql import table

STREAM_INSTALLMENTS_ROLLUP = INSTALLMENTS_ROLLUP

STREAM_POS_ROLLUP = POS_ROLLUP

STREAM_HIGH_UTILIZATION_RATE = HIGH_UTILIZATION_RATE

STREAM_BUREAU_BALANCE_ROLLUP = f"""
    SELECT DISTINCT sk_id_bureau, status, count(*) OVER (PARTITION BY sk_id_bureau, status) AS status_sum,
        status_sum / count(*) OVER credit AS status_mean, min(months_balance) OVER credit AS bb_months_balance_min,
        max(months_balance) OVER credit AS bb_months_balance_max, count(*) OVER credit AS bb_months_balance_size
    FROM ({DROP_ORPHANS})
    WINDOW credit AS (PARTITION BY sk_id_bureau)
    QUALIFY status IS NOT NULL"""

STREAM_APPLICANT_FEATURES = cleaned(
    f"({application_features_sql(table('application_test'))})"
)
