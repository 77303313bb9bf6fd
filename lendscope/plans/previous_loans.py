"""Previous applications to this lender, with payments and monthly balances aggregated by loan and then by client."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions import credit
from lendscope.functions.arithmetic import flag
from lendscope.functions.columns import as_doubles, numeric_columns, string_columns
from lendscope.functions.names import clean_name_column, suffixed_name_column
from lendscope.operators.frequencies import value_counts
from lendscope.operators.keys import attach
from lendscope.operators.level_rollup import indicators, rollup_sparse
from lendscope.operators.rollup import rollup
from lendscope.operators.skew import with_group_summary
from lendscope.operators.vocabulary import NULL_LEVEL, Vocabulary, null_level_to_null
from lendscope.operators.wide import WideTable
from lendscope.runtime import create_local_df
from lendscope.sources.schemas import (
    CLIENT_ID,
    ID_COLUMNS,
    LOAN_ID,
    LOAN_TABLES,
    ROW_ORDER,
)
from lendscope.sources.scratch import materialize
from lendscope.sources.store import Store
from lendscope.sources.tables import read_table, read_tables

# A history row belongs to an application only if both IDs match. The composite join key also avoids skew by
# distributing the loans of a very large client across partitions.
LOAN_KEYS = (CLIENT_ID, LOAN_ID)

POS_CLIENT_STATISTICS = {
    "months_balance": ("min", "max", "size"),
    "sk_dpd": ("mean", "std", "sum"),
    "cnt_instalment_future": ("sum", "last"),
}


def aggregate_payments(payments: DataFrame) -> DataFrame:
    """Aggregate days past due, underpayment and the standard deviation of payment days per loan."""
    statistics = {
        "dpd": ("max", "mean"),
        "amt_gap": ("sum",),
        "days_entry_payment": ("std",),
    }
    return rollup(
        payments.withColumns(credit.payment_columns()), LOAN_KEYS, "pay", statistics
    )


def aggregate_cards(balances: DataFrame) -> DataFrame:
    """Aggregate credit utilization, maximum days past due and ATM withdrawals per card."""
    statistics = {
        "utilization": ("max", "mean"),
        "sk_dpd": ("max",),
        "amt_drawings_atm_current": ("sum",),
    }
    return rollup(
        balances.withColumn("utilization", credit.utilization()),
        LOAN_KEYS,
        "cc",
        statistics,
    )


def aggregate_pos(balances: DataFrame) -> DataFrame:
    """Aggregate maximum days past due and the last remaining installment count (in file order) per POS or cash loan."""
    statistics = {"sk_dpd": ("max",), "cnt_instalment_future": ("last",)}
    return rollup(balances, LOAN_KEYS, "pos", statistics, order_by=ROW_ORDER)


def with_loan_details(
    applications: DataFrame, payments: DataFrame, cards: DataFrame, pos: DataFrame
) -> DataFrame:
    """Add derived columns and the payment, card and POS aggregates to each previous application."""
    aggregates = [
        aggregate_payments(payments),
        aggregate_cards(cards),
        aggregate_pos(pos),
    ]
    return attach(
        applications.withColumns(credit.previous_application_columns()),
        aggregates,
        LOAN_KEYS,
    )


def client_statistics(name: str) -> tuple[str, str]:
    """Return a column's per-client aggregations: mean and sum for application outcomes, otherwise mean and max."""
    return (
        ("mean", "sum")
        if name in ("rejected_flag", "name_contract_status")
        else ("mean", "max")
    )


def build_previous_features(
    applications: DataFrame,
    payments: DataFrame,
    cards: DataFrame,
    pos: DataFrame,
    vocabularies: Mapping[str, Vocabulary] | None = None,
) -> WideTable:
    """Build one row per client, with two statistics for each numeric column, category level and loan aggregate.

    Category levels are learned from the data unless previously fitted ``vocabularies`` are provided.
    """
    applications = null_level_to_null(applications)
    vocabulary = (
        vocabularies["previous_application"]
        if vocabularies
        else Vocabulary.learn(applications)
    )
    enriched_df = with_loan_details(applications, payments, cards, pos)
    numeric_cols = numeric_columns(enriched_df, exclude=ID_COLUMNS)
    statistics = {
        name: client_statistics(name) for name in ("rejected_flag", *numeric_cols)
    }
    numeric_features = rollup(
        as_doubles(enriched_df, numeric_cols), [CLIENT_ID], "prev", statistics
    )
    level_features = rollup_sparse(
        applications, [CLIENT_ID], "prev", indicators(vocabulary, client_statistics)
    )
    return replace(
        WideTable(numeric_features).attach([level_features], [CLIENT_ID]),
        vocabularies={"previous_application": vocabulary},
    )


def installment_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days past due, days before due and underpayment for each payment. Missed payments have nulls."""
    timing_cols = credit.payment_columns()
    payments = read_table(spark, data_dir, "installments_payments")
    return payments.withColumns(timing_cols).select(
        LOAN_ID, CLIENT_ID, "num_instalment_number", *timing_cols
    )


def card_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute credit utilization for each monthly card balance and flag values above 90%."""
    derived_cols = {
        "utilization": credit.utilization(),
        "high_util_flag": flag(credit.is_highly_utilized()),
    }
    balances = read_table(spark, data_dir, "credit_card_balance")
    return balances.withColumns(derived_cols).select(
        LOAN_ID, CLIENT_ID, "months_balance", *derived_cols
    )


def installments_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate late payment and underpayment statistics for each previous loan."""
    return aggregate_payments(read_table(spark, data_dir, "installments_payments"))


def card_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate credit utilization, maximum days past due and ATM withdrawals for each previous card."""
    return aggregate_cards(read_table(spark, data_dir, "credit_card_balance"))


def pos_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum days past due and last reported remaining installment count for each POS or cash loan."""
    return aggregate_pos(read_table(spark, data_dir, "pos_cash_balance"))


def prefixed_aggregate(
    spark: SparkSession,
    data_dir: str,
    table: str = "pos_cash_balance",
    keys: Sequence[str] = (CLIENT_ID,),
    prefix: str = "pos",
    statistics: Mapping[str, Sequence[str]] = POS_CLIENT_STATISTICS,
    order_by: str | None = ROW_ORDER,
) -> DataFrame:
    """Compute ``statistics`` over a history table grouped by ``keys``. Defaults to monthly POS balances per client."""
    return rollup(
        read_table(spark, data_dir, table), keys, prefix, statistics, order_by
    )


def previous_loan_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the derived columns and the payment, card and POS aggregates for each previous application."""
    applications, *histories = read_tables(spark, data_dir, LOAN_TABLES).values()
    enriched_df = with_loan_details(applications, *histories)
    return enriched_df.select(
        LOAN_ID,
        CLIENT_ID,
        *(name for name in enriched_df.columns if name not in applications.columns),
    )


def previous_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate previous applications and their histories, and write a feature table with one row per client."""
    features = build_previous_features(
        *read_tables(spark, data_dir, LOAN_TABLES).values()
    )
    return features.write(
        Store.for_job(spark, "previous_features", output_dir), "previous_features"
    ).packed()


def clean_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the categorical features of previous applications to their sanitized, unique output column names."""
    applications = read_table(spark, data_dir, "previous_application")
    string_cols = string_columns(applications)
    statistic_rows = [
        (name, statistic)
        for name in string_cols
        for statistic in client_statistics(name)
    ]
    statistics = create_local_df(
        spark, statistic_rows, "column_name string, statistic string"
    )
    levels = value_counts(applications, string_cols, "level").select(
        "column_name", "level"
    )
    levels_with_null = levels.union(statistics.select("column_name", F.lit(NULL_LEVEL)))
    features = levels_with_null.join(F.broadcast(statistics), "column_name")
    raw_name = F.concat_ws("_", F.lit("prev"), "column_name", "level", "statistic")
    distinct_df = features.groupBy(raw_name.alias("raw_name")).agg(
        F.max("column_name").alias("column_name")
    )

    cleaned_df = distinct_df.withColumn(
        "clean_name", clean_name_column(F.col("raw_name"))
    )
    lowercased_df = materialize(cleaned_df.withColumn("folded", F.lower("clean_name")))
    flagged_df = with_group_summary(
        lowercased_df, "folded", "raw_name", (F.count("*") > 1).alias("collides")
    )
    unique_name = F.when(
        F.col("collides"), suffixed_name_column(F.col("raw_name"))
    ).otherwise(F.col("clean_name"))
    return flagged_df.select(
        "raw_name",
        "column_name",
        "clean_name",
        "collides",
        unique_name.alias("unique_name"),
    )
