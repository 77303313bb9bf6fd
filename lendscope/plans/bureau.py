"""Bureau credits (loans from other lenders), aggregated from monthly balances to credit and client level."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions import credit
from lendscope.functions.columns import as_doubles, numeric_columns
from lendscope.operators.keys import attach, without_orphans
from lendscope.operators.level_rollup import (
    SparseFeatures,
    densify,
    indicators,
    rollup_sparse,
    sparse_entry,
)
from lendscope.operators.rollup import rollup
from lendscope.operators.series import SeriesSet
from lendscope.operators.skew import salted_join
from lendscope.operators.summaries import describe
from lendscope.operators.vocabulary import Vocabulary, level_index, null_level_to_null
from lendscope.operators.wide import WideTable
from lendscope.runtime import run_concurrently
from lendscope.sources.schemas import BUREAU_TABLES, CLIENT_ID, CREDIT_ID, ID_COLUMNS
from lendscope.sources.scratch import materialize
from lendscope.sources.store import Store
from lendscope.sources.tables import read_table, read_tables

CLIENT_STATISTICS = ("mean", "max", "min", "sum")


def count_statuses(balances: DataFrame) -> DataFrame:
    """Compute the month count and month range per credit and status, including the null status."""
    return balances.groupBy(CREDIT_ID, "status").agg(
        F.count("*").alias("status_sum"),
        F.min("months_balance").alias("first_month"),
        F.max("months_balance").alias("last_month"),
    )


def aggregate_balances(credits: DataFrame, balances: DataFrame) -> WideTable:
    """Compute the month range, month count and status distribution per credit.

    Orphan records are dropped, so a status that appears only in them produces no feature.
    """
    histories, status_vocab = _aggregate_credit_histories(credits, balances)
    sparse = _build_status_features(status_vocab)
    dense_df = histories.withColumn(
        "bb_levels", densify(sparse.entries, len(sparse.names), lambda x: [x["value"]])
    )
    return WideTable(
        dense_df.drop("statuses"),
        {"bb_levels": sparse.names},
        {"bureau_balance": status_vocab},
    )


def build_bureau_features(
    credits: DataFrame,
    balances: DataFrame,
    vocabularies: Mapping[str, Vocabulary] | None = None,
) -> WideTable:
    """Compute the per-client mean, max, min and sum of every numeric, one-hot and monthly balance feature.

    Categorical levels are learned from the data unless ``vocabularies`` from a previous result are provided.
    """
    credits = null_level_to_null(credits)
    (histories, status_vocab), bureau_vocab = run_concurrently(
        credits.sparkSession,
        lambda: _aggregate_credit_histories(
            credits, balances, vocabularies["bureau_balance"] if vocabularies else None
        ),
        lambda: vocabularies["bureau"] if vocabularies else Vocabulary.learn(credits),
    )
    df = attach(credits, [histories.drop("statuses")], [CREDIT_ID]).withColumns(
        credit.bureau_columns()
    )
    measures = numeric_columns(df, exclude=ID_COLUMNS)
    numeric_aggs = rollup(
        as_doubles(df, measures),
        [CLIENT_ID],
        "bureau",
        dict.fromkeys(measures, CLIENT_STATISTICS),
    )

    groups = [
        _build_status_features(status_vocab),
        *indicators(bureau_vocab, lambda name: CLIENT_STATISTICS),
    ]
    level_aggs = rollup_sparse(
        attach(credits, [histories.hint("merge")], [CREDIT_ID]),
        [CLIENT_ID],
        "bureau",
        groups,
    )
    fitted_vocabularies = {"bureau": bureau_vocab, "bureau_balance": status_vocab}
    return replace(
        WideTable(numeric_aggs).attach([level_aggs], [CLIENT_ID]),
        vocabularies=fitted_vocabularies,
    )


def _aggregate_credit_histories(
    credits: DataFrame, balances: DataFrame, status_vocab: Vocabulary | None = None
) -> tuple[DataFrame, Vocabulary]:
    """Return one row per bureau credit that has monthly balances, along with the status vocabulary.

    Balances are scanned and shuffled once. Orphan records are dropped after pre-aggregation, which reduces a credit
    with a very long history to a few rows and so avoids join skew.
    """
    counts = materialize(without_orphans(count_statuses(balances), credits, CREDIT_ID))
    status_vocab = status_vocab or Vocabulary.learn(counts, ["status"])
    indexed_df = counts.withColumn(
        "position", level_index("status", status_vocab.levels["status"]) - 1
    )
    status_entries = F.collect_list(
        F.when(F.col("position") >= 0, F.struct("position", "status_sum"))
    )
    histories = indexed_df.groupBy(CREDIT_ID).agg(
        F.min("first_month").alias("bb_months_balance_min"),
        F.max("last_month").alias("bb_months_balance_max"),
        F.sum("status_sum").alias("bb_months_balance_size"),
        F.sort_array(status_entries).alias("statuses"),
    )
    return histories, status_vocab


def _build_status_features(status_vocab: Vocabulary) -> SparseFeatures:
    """Build sparse features for the fraction and count of a credit's months in each status."""

    def to_sparse_entries(status: Column) -> Column:
        position = 2 * status["position"]
        n_months = status["status_sum"]
        fraction = n_months / F.col("bb_months_balance_size")
        return F.array(
            sparse_entry(position, fraction), sparse_entry(position + 1, n_months)
        )

    names = [
        f"bb_status_{status}_{stat}"
        for status in status_vocab.levels["status"]
        for stat in ("mean", "sum")
    ]
    return SparseFeatures(
        names, F.flatten(F.transform("statuses", to_sparse_entries)), CLIENT_STATISTICS
    )


def drop_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop monthly balance records that have no matching credit in the bureau table.

    The join is salted by month to avoid skew from credits with very many records.
    """
    credits, balances = read_tables(spark, data_dir, BUREAU_TABLES).values()
    return salted_join(
        balances, credits.select(CREDIT_ID), CREDIT_ID, "months_balance", "left_semi"
    )


def bureau_credit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the debt-to-credit ratio, scheduled duration and early-repayment flag for each bureau credit."""
    derived_cols = credit.bureau_columns()
    return (
        read_table(spark, data_dir, "bureau")
        .withColumns(derived_cols)
        .select(CREDIT_ID, CLIENT_ID, *derived_cols)
    )


def bureau_balance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month range, month count and status distribution per bureau credit, excluding orphan records."""
    return aggregate_balances(
        *read_tables(spark, data_dir, BUREAU_TABLES).values()
    ).packed()


def bureau_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate bureau credits and monthly balances, and write a feature table with one row per client."""
    features = build_bureau_features(
        *read_tables(spark, data_dir, BUREAU_TABLES).values()
    )
    return features.write(
        Store.for_job(spark, "bureau_features", output_dir), "bureau_features"
    ).packed()


def count_credits(credits: DataFrame) -> DataFrame:
    """Count bureau credits per client. Clients with no credits are omitted."""
    return (
        credits.filter(F.col(CLIENT_ID).isNotNull())
        .groupBy(CLIENT_ID)
        .agg(F.count("*").alias("n_credits"))
    )


def describe_clients(clients_df: DataFrame, measure: str) -> DataFrame:
    """Return one row of summary statistics for a measure, across clients with a non-null value."""
    summary = describe(SeriesSet.of_columns(clients_df, [measure]))
    return summary.drop("column_name").withColumnRenamed("n", "n_clients")


def credits_per_client(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each client's bureau credit count, and return one row of summary statistics for those counts."""
    store = Store.for_job(spark, "credits_per_client", output_dir)
    counts = store.write(
        "credit_counts", count_credits(read_table(spark, data_dir, "bureau"))
    )
    return describe_clients(counts, "n_credits")
