"""Tests for column expressions against hand-calculated results."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendscope.functions import credit
from lendscope.functions.arithmetic import rounded_percent
from lendscope.functions.columns import (
    constant_array,
    nan_to_null,
    numeric_columns,
    string_columns,
)
from lendscope.functions.names import clean_name, unique_names
from tests.support import settings


def evaluate(spark, rows, schema, columns):
    return [
        tuple(row)
        for row in spark.createDataFrame(rows, schema).select(*columns).collect()
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_application_features_handle_division_by_zero(spark, ansi):
    schema = """amt_income_total double, amt_credit double, amt_annuity double, amt_goods_price double,
        days_birth long, days_employed long"""
    rows = [
        (1200.0, 599.0, 202.0, 598.0, -7300, -730),
        (-12.0, -1.0, 5.0, -1.0, None, 365243),
        (None,) * 6,
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, rows, schema, credit.application_columns().values()) == [
            (2.0, 2.0, 1.0, 20.0, 2.0, 1),
            (None, None, None, None, pytest.approx(-1000.6658, abs=1e-4), 0),
            (None, None, None, None, None, 1),
        ]


def test_employment_features_are_null_when_unemployed(spark):
    schema = "amt_credit double, amt_income_total double, cnt_fam_members double, days_employed long, days_birth long"
    rows = [
        (100.0, 50.0, 1.0, -730, -7300),
        (100.0, 0.0, None, 365243, -7300),
        (None, 50.0, -1.0, 0, 0),
    ]
    assert evaluate(spark, rows, schema, credit.affordability_columns().values()) == [
        (2.0, 25.0, 2.0, 0.1),
        (None, None, None, None),
        (None, None, None, None),
    ]


def test_external_score_features_ignore_nulls(spark):
    rows = [(0.2, 0.4, 0.6), (None, 0.5, None), (None, None, None)]
    schema = "ext_source_1 double, ext_source_2 double, ext_source_3 double"
    assert evaluate(spark, rows, schema, credit.external_score_columns().values()) == [
        pytest.approx((3, 0.4, 0.048, 0.2)),
        (1, 0.5, 0.5, None),
        (0, None, None, None),
    ]


def test_open_credit_is_not_flagged_as_early_repayment(spark):
    rows = [(-20.0, -10.0), (-10.0, -10.0), (None, -10.0)]
    schema = "days_enddate_fact double, days_credit_enddate double"
    assert evaluate(
        spark, rows, schema, [credit.bureau_columns()["early_repayment"]]
    ) == [(1,), (0,), (0,)]


def test_zero_credit_divisor_defaults_to_one_and_rejected_flag_is_case_sensitive(spark):
    rows = [(500.0, 0.0, "Refused"), (500.0, 250.0, "refused"), (500.0, None, None)]
    schema = "amt_application double, amt_credit double, name_contract_status string"
    assert evaluate(
        spark, rows, schema, credit.previous_application_columns().values()
    ) == [
        (500.0, 500.0, 1),
        (250.0, 2.0, 0),
        (None, None, 0),
    ]


def test_payment_features_are_null_for_missed_payment(spark):
    rows = [
        (-60.0, -55.0, 100.0, 80.0),
        (-30.0, -35.0, 100.0, 120.0),
        (-10.0, None, 100.0, None),
    ]
    schema = "days_instalment double, days_entry_payment double, amt_instalment double, amt_payment double"
    assert evaluate(spark, rows, schema, credit.payment_columns().values()) == [
        (5.0, 5.0, 0.0, 20.0, 20.0),
        (-5.0, 0.0, 5.0, -20.0, 0.0),
        (None,) * 5,
    ]


def test_percentages_round_half_to_even(spark):
    rows = [
        (1, 800),
        (3, 800),
        (1, 3),
        (2, 3),
        (201, 20_000),
        (203, 20_000),
        (0, 0),
        (10**12, 8 * 10**14),
    ]
    rounded = evaluate(
        spark,
        rows,
        "part long, whole long",
        [rounded_percent(F.col("part"), F.col("whole"))],
    )
    assert [value for (value,) in rounded] == [
        0.12,
        0.38,
        33.33,
        66.67,
        1.0,
        1.02,
        None,
        0.12,
    ]


def test_column_selection_by_type_handles_special_characters(spark):
    df = spark.createDataFrame(
        [(1, float("nan"), "x", True)],
        "id long, `a.b``c` double, text string, yes boolean",
    )
    assert numeric_columns(df, exclude=["id"]) == ["a.b`c"]
    assert string_columns(df) == ["text"]
    assert tuple(nan_to_null(df).first()) == (1, None, "x", True)


def test_constant_array_preserves_values(spark):
    numbers = [0.1, 5e-324, 1.7976931348623157e308, float("-inf"), None]
    strings = ["", "'\"\\", "${x}", "😀", None]
    row = (
        spark.range(1)
        .select(constant_array(numbers, "double"), constant_array(strings, "string"))
        .first()
    )
    assert tuple(row) == (numbers, strings)


def test_clean_name_replaces_special_characters():
    assert clean_name("prev_k_a, b_mean") == "prev_k_a_b_mean"
    assert clean_name("prev_k_(x)_max") == "prev_k__x__max"
    assert clean_name("_Décor!") == "D_cor"


@given(st.sets(st.text("aA_ .é", max_size=4)))
def test_unique_names_are_safe_distinct_and_order_independent(names):
    name_map = unique_names(sorted(names), reserved=["aa"])
    assert len({name.lower() for name in name_map.values()} - {"aa"}) == len(names)
    assert all(
        name.isascii() and name.replace("_", "").isalnum() for name in name_map.values()
    )
    assert name_map == unique_names(sorted(names, reverse=True), reserved=["aa"])


def test_new_name_collision_preserves_existing_names():
    before = unique_names(["k_b", "k_B"])
    after = unique_names(["k_b", "k_B", "k b"])
    assert before.items() <= after.items()
