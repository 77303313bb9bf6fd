"""Tests that approximate jobs stay within their documented error bounds."""

import math

import numpy as np
import pytest

from lendscope.operators.summaries import approx_distinct_counts
from lendscope.plans.applications import approx_income_cap
from lendscope.plans.associations import approx_feature_auc
from lendscope.plans.counts import approx_distinct_keys
from lendscope.plans.distributions import (
    approx_density_curves,
    approx_history_quantiles,
)
from lendscope.sources.schemas import HISTORY_TABLES
from tests.support import brute_force_density, pairwise_auc, read_pandas


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_within_rank_error(estimate, sorted_values, probability, error):
    n = len(sorted_values)
    low, high = np.clip(
        [
            math.floor((probability - error) * n),
            math.ceil((probability + error) * n) + 1,
        ],
        1,
        n,
    )
    return sorted_values[low - 1] <= estimate <= sorted_values[high - 1]


def test_history_quantiles(spark, data_dir):
    tables = {name: read_pandas(data_dir, name) for name in HISTORY_TABLES}
    rows = approx_history_quantiles(spark, data_dir).collect()
    assert len(rows) == 46
    for row in rows:
        values = np.sort(tables[row.table_name][row.column_name].dropna())
        assert row.n == len(values)
        if not row.n:
            assert set(row[3:]) == {None}
            continue
        assert (row.min_value, row.max_value) == (values[0], values[-1])
        assert all(
            is_within_rank_error(row[f"q{percent}"], values, percent / 100, 0.001)
            for percent in (25, 50, 75, 99)
        )


def test_income_cap(spark, data_dir):
    capped = approx_income_cap(spark, data_dir).toPandas()
    (cap,) = set(capped.income_cap)
    assert is_within_rank_error(
        cap, np.sort(capped.amt_income_total.dropna()), 0.9999, 0.00001
    )
    np.testing.assert_array_equal(
        capped.capped_income, capped.amt_income_total.clip(upper=cap)
    )


def test_distinct_keys(spark, data_dir):
    rows = approx_distinct_keys(spark, data_dir).collect()
    assert len(rows) == 11
    for row in rows:
        keys = read_pandas(data_dir, row.table_name)[row.column_name]
        assert (row.n_rows, row.n_missing) == (len(keys), keys.isna().sum())
        assert row.approx_distinct == pytest.approx(keys.nunique(), rel=0.05, abs=2)


def test_approx_distinct_count_ignores_row_order_and_duplicates(spark):
    keys = spark.range(0, 100_000, numPartitions=1)
    variants = (
        keys,
        keys.orderBy(-keys.id).coalesce(1),
        keys.union(keys).repartition(7),
    )
    (estimate,) = {
        approx_distinct_counts(df, ["id"]).first().approx_distinct for df in variants
    }
    assert estimate == pytest.approx(100_000, rel=0.03)


def test_density_curves(spark, data_dir):
    payments, cards, pos = (read_pandas(data_dir, name) for name in HISTORY_TABLES[3:])
    days_early = payments.days_instalment - payments.days_entry_payment
    utilization = cards.amt_balance / cards.amt_credit_limit_actual.mask(
        cards.amt_credit_limit_actual == 0, 1
    )
    values_by_series = {
        "days_early": days_early[days_early.between(0, 45, inclusive="neither")],
        "pos_dpd": pos.sk_dpd[pos.sk_dpd > 0],
        "card_utilization": utilization[utilization.between(0, 1.2)],
    }
    curves = approx_density_curves(spark, data_dir).toPandas().sort_values("point_no")
    for name, values in values_by_series.items():
        curve = curves[curves.series == name]
        expected = brute_force_density(values, curve.x)
        assert set(curve.n) == {len(values)}
        np.testing.assert_allclose(
            curve.x, np.linspace(values.min(), values.max(), 200)
        )
        np.testing.assert_allclose(curve.density, expected, atol=0.01 * expected.max())
        assert curve.density.min() >= 0


def test_feature_auc(spark, data_dir):
    applicants = read_pandas(data_dir, "application_train")
    rows = approx_feature_auc(spark, data_dir).collect()
    assert len(rows) == 30
    for row in rows:
        labels = applicants.target[applicants[row.feature].notna()]
        assert (row.n_positive, row.n_negative) == (
            labels.sum(),
            len(labels) - labels.sum(),
        )
        if labels.nunique() < 2:
            assert row.approx_auc is None
        else:
            assert row.approx_auc == pytest.approx(
                pairwise_auc(applicants.target, applicants[row.feature]), abs=0.002
            )
