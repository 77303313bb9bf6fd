"""Streaming versions of the rollup, application feature and scoring jobs.

Each job reads the available files in ``arrivals_dir`` (or replays its source table if that is not set), updates
the table in ``output_dir``, and returns it. When rerun with the same directories, it resumes from its checkpoint
and reads only new files. The transformations are shared with the batch jobs.

History tables have no event time and late rows are always accepted, so the rollups use no watermark and keep
fixed-size state per key. That state is stored off-heap in RocksDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.models.applicants import Applicants
from lendscope.models.families import LOGISTIC
from lendscope.models.risk_model import RiskModel
from lendscope.models.training import fit_model
from lendscope.operators.cleaning import Cleaner
from lendscope.operators.keys import without_orphans
from lendscope.plans.applications import APPLICATION_CLEANING, with_application_features
from lendscope.plans.behaviour import high_utilization_by_client
from lendscope.plans.bureau import count_statuses
from lendscope.plans.previous_loans import LOAN_KEYS, aggregate_payments, aggregate_pos
from lendscope.sources.schemas import CLIENT_ID, CREDIT_ID
from lendscope.sources.store import Store
from lendscope.sources.tables import read_table
from lendscope.streaming.arrivals import read_file_stream
from lendscope.streaming.sinks import append_available, upsert_available


def stream_installments_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """Upsert each loan's late payment and shortfall aggregates as payment files arrive."""
    store = Store.for_job(spark, "stream_installments_rollup", output_dir)
    payments_df = read_file_stream(
        store, data_dir, "installments_payments", arrivals_dir
    )
    return upsert_available(aggregate_payments(payments_df), store, "loans", LOAN_KEYS)


def stream_pos_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """Upsert each POS loan's maximum arrears and latest instalment count. Snapshots may arrive out of order."""
    store = Store.for_job(spark, "stream_pos_rollup", output_dir)
    balances_df = read_file_stream(store, data_dir, "pos_cash_balance", arrivals_dir)
    return upsert_available(aggregate_pos(balances_df), store, "loans", LOAN_KEYS)


def stream_high_utilization_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """Upsert each client's share of monthly card statements with utilization above 90% as statements arrive."""
    store = Store.for_job(spark, "stream_high_utilization_rate", output_dir)
    balances_df = read_file_stream(store, data_dir, "credit_card_balance", arrivals_dir)
    return upsert_available(
        high_utilization_by_client(balances_df), store, "clients", [CLIENT_ID]
    )


def stream_bureau_balance_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """Upsert the status counts of each credit in ``bureau`` as monthly reports arrive.

    The stored table has one row per credit and status, including the null status, so a new status requires no
    schema change. Per-credit totals are aggregated from those few rows at read time. Orphan reports are
    dropped before the aggregation to keep them out of the state store.
    """
    store = Store.for_job(spark, "stream_bureau_balance_rollup", output_dir)
    balances_df = read_file_stream(store, data_dir, "bureau_balance", arrivals_dir)
    matched_df = without_orphans(
        balances_df, read_table(spark, data_dir, "bureau"), CREDIT_ID
    )
    keys = [CREDIT_ID, "status"]
    status_counts_df = upsert_available(
        count_statuses(matched_df), store, "status_counts", keys
    )
    credit_window = Window.partitionBy(CREDIT_ID)
    report_count = F.sum("status_sum").over(credit_window)
    return status_counts_df.select(
        *keys,
        "status_sum",
        (F.col("status_sum") / report_count).alias("status_mean"),
        F.min("first_month").over(credit_window).alias("bb_months_balance_min"),
        F.max("last_month").over(credit_window).alias("bb_months_balance_max"),
        report_count.alias("bb_months_balance_size"),
    ).filter(F.col("status").isNotNull())


def stream_applicant_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """Derive, clean and store the features of new applications as they arrive.

    The income cap is fitted on the training applicants during the first run and reused in later runs.
    """
    store = Store.for_job(spark, "stream_applicant_features", output_dir)
    if store.find("cleaning_rules") is None:
        fitted_cleaner = APPLICATION_CLEANING.fit(
            read_table(spark, data_dir, "application_train")
        )
        store.write_document("cleaning_rules", fitted_cleaner.to_document())
    cleaner = Cleaner.from_document(store.read_document("cleaning_rules"))
    applications_df = read_file_stream(
        store, data_dir, "application_test", arrivals_dir
    )
    return append_available(
        cleaner.apply(with_application_features(applications_df)), store, "features"
    )


def stream_applicant_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals_dir: str | None = None,
) -> DataFrame:
    """Score incoming applications with the model saved in ``output_dir``, and write each score exactly once.

    If there is no model yet, a logistic regression is fitted on all training applicants and saved.
    """
    store = Store.for_job(spark, "stream_applicant_scoring", output_dir)
    if store.find("model") is None:
        applicants = Applicants.of(
            read_table(spark, data_dir, "application_train"), test_share=0
        )
        fit_model(applicants.encode(LOGISTIC.encoding), LOGISTIC).save(store)
    applications_df = read_file_stream(
        store, data_dir, "application_test", arrivals_dir
    )
    return append_available(
        RiskModel.load(store).score(applications_df), store, "scores"
    )
