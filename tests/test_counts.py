"""Tests for counts, key coverage and previews on small synthetic tables with hand-computed expected results."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lendscope.operators.skew import salted_join, with_group_summary
from lendscope.plans import counts
from lendscope.plans.behaviour import default_rate_by_history
from lendscope.plans.features import feature_table_sparsity
from lendscope.runtime import concurrent_map
from tests.support import CLUSTER_LIKE_CONF, assert_tables_equal, settings, make_table

LOAN_KEYS = ("sk_id_prev", "sk_id_curr")
TABLES = {
    "application_train": (
        ("sk_id_curr", "target", "amt_credit", "amt_income_total", "days_employed"),
        [
            (1, 1, 2_000_001.0, 5.0, 365243),
            (2, 0, 2e6, 2e6, -3),
            (3, 0, None, 1e6, -1),
            (4, 0, 3e6, None, 0),
        ],
    ),
    "bureau": (("sk_id_bureau", "sk_id_curr"), [(10, 1), (11, 1), (12, 9), (13, None)]),
    "bureau_balance": (
        ("sk_id_bureau", "status"),
        [(10, "C"), (10, "0"), (19, "Z"), (None, "C")],
    ),
    "previous_application": (
        (*LOAN_KEYS, "name_contract_status"),
        [(20, 1, "Refused"), (21, 2, "Approved")],
    ),
    "installments_payments": (
        (*LOAN_KEYS, "days_instalment", "days_entry_payment"),
        [(21, 3, -9.0, -9.0), (21, 3, -5.0, None), (29, 2, -5.0, -4.0)],
    ),
    "credit_card_balance": (LOAN_KEYS, []),
    "pos_cash_balance": ((*LOAN_KEYS, "row_order"), [(20, 1, 1), (21, 2, 2)]),
}


@pytest.fixture(scope="module")
def worked_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    concurrent_map(
        spark,
        lambda t: make_table(spark, t, *TABLES[t]).write.parquet(
            f"{data_dir}/{t}.parquet"
        ),
        TABLES,
    )
    return str(data_dir)


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def test_thresholds_are_exclusive_and_totals_include_nulls(spark, worked_dir):
    assert collect_sorted_rows(counts.threshold_shares(spark, worked_dir)) == [
        ("employed", 2, 4, 50),
        ("high_income", 1, 4, 25),
        ("large_credit", 2, 4, 50),
        ("not_employed", 1, 4, 25),
    ]


def test_applicant_is_counted_in_every_matching_segment(spark, worked_dir):
    assert collect_sorted_rows(counts.segment_target_rates(spark, worked_dir)) == [
        ("all", 0, 3, 75),
        ("all", 1, 1, 25),
        ("employed", 0, 2, 100),
        ("large_credit", 0, 1, 50),
        ("large_credit", 1, 1, 50),
        ("not_employed", 1, 1, 100),
    ]


def test_key_coverage_counts_distinct_non_null_keys(spark, worked_dir):
    assert {
        row.child_table: row[3:]
        for row in counts.key_coverage(spark, worked_dir).collect()
    } == {
        "bureau": (4, 2, 1, 3, 1),
        "previous_application": (4, 2, 2, 2, 0),
        "bureau_balance": (4, 2, 1, 3, 1),
        "installments_payments": (2, 2, 1, 1, 1),
        "credit_card_balance": (2, 0, 0, 2, 0),
        "pos_cash_balance": (2, 2, 2, 0, 0),
    }
    only_bureau = [(bureau_id, "only_bureau") for bureau_id in (11, 12, 13)]
    assert collect_sorted_rows(counts.bureau_key_sets(spark, worked_dir)) == [
        (10, "both"),
        *only_bureau,
        (19, "only_balance"),
    ]


def test_default_rates_by_history_count_every_applicant_once(spark, worked_dir):
    assert collect_sorted_rows(default_rate_by_history(spark, worked_dir)) == [
        (False, False, False, False, 2, 0, 0),
        (False, False, True, False, 1, 0, 0),
        (True, True, False, False, 1, 1, 1),
    ]


def test_sparsity_counts_missing_history_and_flags_null_ratio_above_half(
    spark, worked_dir
):
    actual = {
        row.feature: row[1:]
        for row in feature_table_sparsity(spark, worked_dir).collect()
    }
    assert actual["days_employed"] == (1, 0.25, False, False)
    assert actual["prev_name_contract_status_Refused_sum"] == (2, 0.5, False, False)
    assert actual["bureau_bb_status_C_mean_min"] == (3, 0.75, True, False)
    assert actual["prev_cc_utilization_max_mean"] == (4, 1.0, True, True)
    assert "bureau_bb_status_Z_mean_min" not in actual


def test_previews_order_by_file_path_and_row_index_regardless_of_input_splits(
    spark, tmp_path
):
    table_dir = tmp_path / "bureau.parquet"
    table_dir.mkdir()
    for name, ids in (("B 1", [7, 7]), ("a", []), ("b", range(5000, 0, -1))):
        pdf = pd.DataFrame(
            {"id": np.array(ids, np.int64), "x": np.nan, "note": " é"}
        ).astype({"note": "string"})
        pq.write_table(
            pa.Table.from_pandas(pdf), table_dir / f"{name}.parquet", row_group_size=2
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200000"}):
        cells = counts.table_previews(spark, str(tmp_path), ["bureau"]).collect()
    ids = sorted((c.row_no, c.long_value) for c in cells if c.column_no == 1)
    assert ids == list(enumerate([7, 7, 5000, 4999, 4998], start=1))
    assert {c[2:] for c in cells if c.column_no > 1} == {
        ("x", 2, None, None, None),
        ("note", 3, None, None, " é"),
    }


def test_salting_spreads_hot_key_and_preserves_join_and_aggregate_results(spark):
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 9 > 0, F.col("id") % 50)
    skewed_df = spark.range(4000).select(key.alias("key"), "id")
    lookup_df = spark.range(0, 40).selectExpr("id AS key", "-id AS x")
    with settings(spark, CLUSTER_LIKE_CONF):
        joined_df = salted_join(skewed_df, lookup_df, "key", "id", "left")
        assert_tables_equal(joined_df, skewed_df.join(lookup_df, "key", "left"))
        partition_ids = (
            joined_df.withColumn("task", F.spark_partition_id()).toPandas().task
        )
        assert partition_ids.value_counts().max() < 1000
        agg_expr = F.sum("id").alias("total")
        unsalted_df = skewed_df.join(skewed_df.groupBy("key").agg(agg_expr), "key")
        assert_tables_equal(
            with_group_summary(skewed_df, "key", "id", agg_expr), unsalted_df
        )
