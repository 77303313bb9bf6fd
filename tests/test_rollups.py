"""Tests for rollups and the feature tables built from them against hand-calculated results."""

from itertools import product

import pytest

from lendscope.operators.rollup import rollup
from lendscope.operators.wide import WideTable
from lendscope.plans.behaviour import high_utilization_by_client
from lendscope.plans.bureau import build_bureau_features
from lendscope.plans.features import build_feature_table
from lendscope.plans.previous_loans import (
    clean_feature_names,
    previous_features,
    aggregate_payments,
    aggregate_pos,
    with_loan_details,
)
from tests.support import read_pandas, make_table


def test_aggregates_payments_per_loan(spark):
    columns = (
        "sk_id_curr",
        "sk_id_prev",
        "days_instalment",
        "days_entry_payment",
        "amt_instalment",
        "amt_payment",
    )
    rows = [
        (1, 10, -60, -55, 100, 80),
        (1, 10, -30, -35, 100, 120),
        (1, 10, -10, None, 100, None),
        (1, 11, -10, None, 100, None),
        (None, 12, -10, -5, 100, 100),
    ]
    assert sorted(
        map(
            tuple,
            aggregate_payments(
                make_table(spark, "installments_payments", columns, rows)
            ).collect(),
        )
    ) == [
        pytest.approx((1, 10, 5, 2.5, 20, 14.1421356)),
        (1, 11, None, None, 0, None),
    ]


def test_last_value_uses_file_order_not_month_order(spark):
    columns = (
        "row_order",
        "sk_id_curr",
        "sk_id_prev",
        "months_balance",
        "cnt_instalment_future",
    )
    pos_df = make_table(
        spark,
        "pos_cash_balance",
        columns,
        [(3, 1, 10, -2, None), (2, 1, 10, -3, 5), (1, 1, 10, -1, 3)],
    )
    assert (
        aggregate_pos(pos_df.repartition(3)).first().pos_cnt_instalment_future_last == 5
    )


def test_null_card_balance_counts_as_not_high_utilization(spark):
    columns = ("sk_id_curr", "amt_balance", "amt_credit_limit_actual")
    card_df = make_table(
        spark,
        "credit_card_balance",
        columns,
        [(1, 90, 100), (1, 5, 0), (1, None, 100), (1, 95, 100)],
    )
    assert tuple(high_utilization_by_client(card_df).first()) == (1, 4, 2, 0.5)


def test_loan_details_require_both_join_keys_to_match(spark):
    join_keys = ("sk_id_curr", "sk_id_prev")
    details_df = with_loan_details(
        make_table(
            spark, "previous_application", join_keys, [(1, 10), (1, 11), (None, 12)]
        ),
        make_table(
            spark, "installments_payments", join_keys, [(1, 10), (2, 11), (None, 12)]
        ),
        make_table(spark, "credit_card_balance", join_keys, []),
        make_table(spark, "pos_cash_balance", join_keys, []),
    )
    assert {row.sk_id_prev: row.pay_amt_gap_sum for row in details_df.collect()} == {
        10: 0,
        11: None,
        12: None,
    }


def test_bureau_features_aggregate_by_credit_then_client(spark):
    bureau_rows = [(1, 1, "Open"), (2, 1, "OPEN"), (3, 2, "nan")]
    bureau_df = make_table(
        spark, "bureau", ("sk_id_bureau", "sk_id_curr", "credit_active"), bureau_rows
    )
    balance_rows = [(1, "C"), (1, "C"), (1, "0"), (1, None), (2, "c"), (99, "Z")]
    balance_df = make_table(
        spark, "bureau_balance", ("sk_id_bureau", "status"), balance_rows
    )
    with_history, no_history = (
        build_bureau_features(bureau_df, balance_df)
        .packed()
        .orderBy("sk_id_curr")
        .collect()
    )

    features = with_history.level_features
    assert with_history.bureau_bb_months_balance_size_sum == 5
    assert (
        features["bureau_bb_status_C_mean_mean"],
        features["bureau_bb_status_c_mean_mean"],
    ) == (0.25, 0.5)
    assert [
        features[f"bureau_credit_active_Open_{stat}"]
        for stat in ("mean", "max", "min", "sum")
    ] == [0.5, 1, 0, 1]
    assert not any("status_Z" in name or "status_nan" in name for name in features)

    features = no_history.level_features
    assert no_history.bureau_bb_months_balance_size_sum == 0
    assert (
        features["bureau_bb_status_C_sum_sum"],
        features["bureau_bb_status_C_sum_max"],
    ) == (0, None)
    assert features["bureau_credit_active_nan_min"] == 1


def test_rollup_rejects_unknown_statistic_and_missing_order_by(spark):
    with pytest.raises(ValueError, match="Unknown statistic 'mode'"):
        rollup(spark.range(1), ["id"], "x", {"id": ["mode"]})
    with pytest.raises(ValueError, match="needs order_by"):
        rollup(spark.range(1), ["id"], "x", {"id": ["last"]})


def test_stored_columns_match_clean_feature_names(spark, awkward_dir, store):
    first_row = previous_features(spark, awkward_dir, store.root).first()
    stored_table = WideTable.read(store, "previous_features")
    names = clean_feature_names(spark, awkward_dir).toPandas()
    assert stored_table.safe_names() == dict(zip(names.raw_name, names.unique_name))
    assert set(first_row.level_features) == set(names.raw_name)
    assert set(names.unique_name) < set(store.read("previous_features").columns)
    assert names.collides.any()
    assert (
        names.collides.tolist()
        == names.clean_name.str.lower().duplicated(keep=False).tolist()
    )


@pytest.mark.parametrize(
    "derive, bureau, previous, clean", list(product([False, True], repeat=4))
)
def test_feature_table_has_one_row_per_applicant(
    spark, tiny_dir, derive, bureau, previous, clean
):
    df = build_feature_table(
        spark, tiny_dir, derive=derive, bureau=bureau, previous=previous, clean=clean
    ).frame
    pdf = df.select("sk_id_curr", "days_employed").toPandas()
    assert sorted(pdf.sk_id_curr) == sorted(
        read_pandas(tiny_dir, "application_train").sk_id_curr
    )
    assert (pdf.days_employed == 365243).any() != clean
    optional_columns = ("age_years", "bureau_days_credit_min", "prev_rejected_flag_sum")
    assert tuple(name in df.columns for name in optional_columns) == (
        derive,
        bureau,
        previous,
    )


def test_placeholder_years_can_be_nulled(spark, tiny_dir):
    def get_min_employed_years(**options):
        table = build_feature_table(
            spark, tiny_dir, bureau=False, previous=False, **options
        )
        return table.frame.agg({"employed_years": "min"}).first()[0]

    assert get_min_employed_years() < -1000
    assert get_min_employed_years(null_placeholder_years=True) >= 0
