"""Tests for physical plan properties that determine whether a job scales on a large cluster."""

import re

import pytest

from lendscope.catalog import get_all_jobs
from lendscope.plans.bureau import build_bureau_features
from lendscope.plans.features import build_feature_table
from lendscope.sources.schemas import LOAN_TABLES
from tests.support import CLUSTER_LIKE_CONF, settings, make_table


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        capsys.readouterr()
        with settings(spark, CLUSTER_LIKE_CONF):
            df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "job, expected",
    [
        ("application_features", 0),
        ("clean_outliers", 0),
        ("standard_scale", 0),
        ("stratified_folds", 0),
        ("head_rows", 0),
        ("installments_rollup", 1),
        ("prefixed_aggregate", 1),
        ("bureau_key_sets", 1),
        ("repayment_histograms", 1),
        ("default_rate_by_history", 2),
        ("density_curves", 2),
        ("previous_loan_details", 4),
    ],
)
def test_shuffle_count(spark, tiny_dir, plan_of, job, expected):
    plan = plan_of(get_all_jobs()[job](spark, tiny_dir))
    assert count_shuffles(plan) == expected
    assert not re.search("Cartesian|NestedLoop|EvalPython|SinglePartition", plan)


def test_feature_table_scans_history_tables_at_most_once(spark, tiny_dir, plan_of):
    plan = plan_of(build_feature_table(spark, tiny_dir).frame)
    scans = {
        table: plan.count(f"/{table}.parquet")
        for table in ("bureau_balance", *LOAN_TABLES[1:])
    }
    # bureau_balance has already been aggregated, so the plan only reads the materialized counts.
    assert scans == {
        "bureau_balance": 0,
        "installments_payments": 1,
        "credit_card_balance": 1,
        "pos_cash_balance": 1,
    }
    assert not re.search("Window|SortAggregate|Broadcast", plan)


def test_aggregate_count_is_independent_of_cardinality(spark, plan_of):
    def get_aggregate_counts(n_levels):
        rows = [
            (credit_id, credit_id % 7, f"level {credit_id}")
            for credit_id in range(n_levels)
        ]
        bureau_df = make_table(
            spark, "bureau", ("sk_id_bureau", "sk_id_curr", "credit_type"), rows
        )
        balance_df = make_table(
            spark, "bureau_balance", ("sk_id_bureau", "months_balance", "status"), rows
        )
        return re.findall(
            r"^Functions \[(\d+)\]",
            plan_of(build_bureau_features(bureau_df, balance_df).frame),
            re.MULTILINE,
        )

    assert get_aggregate_counts(3) == get_aggregate_counts(300) != []


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tiny_dir, plan_of):
    jobs = get_all_jobs()
    read_schema = (
        "struct<sk_id_curr:bigint,days_instalment:double,days_entry_payment:double>"
    )
    assert f"ReadSchema: {read_schema}" in plan_of(
        jobs["payment_volatility"](spark, tiny_dir)
    )
    assert "LessThan(amt_income_total" in plan_of(
        jobs["income_below_quantile"](spark, tiny_dir)
    )
