"""Client behaviour measures from previous loans, and their relationship to default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions import credit
from lendscope.operators.histograms import histogram
from lendscope.operators.keys import key_presence
from lendscope.operators.series import SeriesSet
from lendscope.plans.bureau import describe_clients
from lendscope.runtime import checkpoint
from lendscope.sources.schemas import CLIENT_ID, LABEL
from lendscope.sources.store import Store
from lendscope.sources.tables import read_table, read_tables

# Only chart volatility below this many days. Round first to remove floating-point noise from summation order.
MAX_CHART_VOLATILITY = 100
VOLATILITY_DECIMALS = 6
BEHAVIOUR_BINS = {"payment_volatility": 50, "cc_danger_zone_freq": 20}


def high_utilization_by_client(card_balances: DataFrame) -> DataFrame:
    """Compute each client's fraction of card months above 90% utilization. Months with nulls count as not high."""
    counts = (
        card_balances.filter(F.col(CLIENT_ID).isNotNull())
        .groupBy(CLIENT_ID)
        .agg(
            F.count("*").alias("n_months"),
            F.count_if(credit.is_highly_utilized()).alias("n_high"),
        )
    )
    return counts.withColumn("cc_danger_zone_freq", F.col("n_high") / F.col("n_months"))


def payment_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's payment volatility: the sample standard deviation of days paid early or late."""
    payments = read_table(spark, data_dir, "installments_payments").filter(
        F.col(CLIENT_ID).isNotNull()
    )
    offset = credit.payment_offset()
    return payments.groupBy(CLIENT_ID).agg(
        F.count(offset).alias("n_payments"),
        F.stddev_samp(offset).alias("payment_volatility"),
    )


def payment_volatility_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of summary statistics for payment volatility across clients."""
    return describe_clients(
        checkpoint(payment_volatility(spark, data_dir)), "payment_volatility"
    )


def rejections_per_client(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each client's rejected applications, and write the counts and their frequency distribution."""
    store = Store.for_job(spark, "rejections_per_client", output_dir)
    rejected = read_table(spark, data_dir, "previous_application").filter(
        credit.is_refused()
    )
    counts = (
        rejected.filter(F.col(CLIENT_ID).isNotNull())
        .groupBy(CLIENT_ID)
        .agg(F.count("*").alias("prev_rejected_count"))
    )
    stored_df = store.write("rejection_counts", counts)
    store.write(
        "clients_by_count",
        stored_df.groupBy("prev_rejected_count").agg(F.count("*").alias("n_clients")),
    )
    return stored_df


def high_utilization_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's fraction of card months above 90% utilization."""
    return high_utilization_by_client(
        read_table(spark, data_dir, "credit_card_balance")
    )


def build_volatility_series(spark: SparkSession, data_dir: str) -> SeriesSet:
    """Build the series of per-client payment volatility, restricted to the chart range."""
    volatility = F.round("payment_volatility", VOLATILITY_DECIMALS)
    measures = {
        "payment_volatility": F.when(volatility < MAX_CHART_VOLATILITY, volatility)
    }
    return SeriesSet.of_measures(
        payment_volatility(spark, data_dir), measures, "series"
    )


def client_behaviour_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of payment volatility and non-zero high-utilization rates across clients."""
    rate = F.col("cc_danger_zone_freq")
    measures = {"cc_danger_zone_freq": F.when(rate > 0, rate)}
    utilization_series = SeriesSet.of_measures(
        high_utilization_rate(spark, data_dir), measures, "series"
    )
    series = (
        build_volatility_series(spark, data_dir)
        .union(utilization_series)
        .checkpointed()
    )
    return histogram(series, series.look_up("series", BEHAVIOUR_BINS))


def default_rate_by_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates segmented by bureau record, previous rejection, late payment and high card utilization."""
    tables = (
        "application_train",
        "bureau",
        "previous_application",
        "installments_payments",
        "credit_card_balance",
    )
    applicants, credits, previous_applications, payments, card_balances = read_tables(
        spark, data_dir, tables
    ).values()
    history_dfs = {
        "has_bureau": credits,
        "was_refused": previous_applications.filter(credit.is_refused()),
        "paid_late": payments.filter(credit.payment_offset() > 0),
        "high_card_use": card_balances.filter(credit.is_highly_utilized()),
    }
    outcome_dfs = {
        "applied": applicants,
        "defaulted": applicants.filter(F.col(LABEL) == 1),
    }
    return (
        key_presence(history_dfs | outcome_dfs, CLIENT_ID)
        .filter("applied")
        .groupBy(*history_dfs)
        .agg(
            F.count("*").alias("n_applicants"),
            F.count_if("defaulted").alias("n_defaults"),
        )
        .withColumn("default_rate", F.col("n_defaults") / F.col("n_applicants"))
    )
