"""Tests for holdout splits, cross-validation folds, class weights and ranking."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lendscope.operators import sampling
from lendscope.operators.ranking import rank_within
from lendscope.plans.training_tables import stratified_folds, stratified_split
from tests.support import CLUSTER_LIKE_CONF, assert_tables_equal, settings


def make_applicants(spark, n_repaid, n_defaulted):
    return spark.range(n_repaid + n_defaulted).withColumn(
        "label", (F.col("id") >= n_repaid).cast("long")
    )


@pytest.mark.parametrize(
    "sizes, share, expected",
    [
        ((90, 10), 0.2, (18, 2)),
        ((3, 2), 0.2, (1, 0)),
        ((4, 1), 1.0, (4, 1)),
        ((200_003, 17_777), 0.2, (40_001, 3555)),
    ],
)
def test_holdout_has_exact_class_counts(spark, sizes, share, expected):
    df = make_applicants(spark, *sizes)
    test_sizes = sampling.class_sizes(
        df.where(sampling.assign_holdout(df, "id", "label", share).column), "label"
    )
    assert (test_sizes.get(0, 0), test_sizes.get(1, 0)) == expected


def test_holdout_depends_on_seed_not_partitioning_or_row_order(spark):
    def get_holdout_ids(df, seed):
        return {
            row.id
            for row in df.where(
                sampling.assign_holdout(df, "id", "label", seed=seed).column
            ).collect()
        }

    df = make_applicants(spark, 900, 100)
    assert get_holdout_ids(df, 42) == get_holdout_ids(
        df.orderBy(F.desc("id")).repartition(7), 42
    )
    assert len(get_holdout_ids(df, 42) & get_holdout_ids(df, 43)) < 80


def test_stratified_split_is_uncorrelated_with_ids(spark, medium_dir):
    split_pdf = stratified_split(spark, medium_dir).toPandas()
    assert abs(np.corrcoef(split_pdf.sk_id_curr, split_pdf.is_test)[0, 1]) < 0.03
    for _, class_pdf in split_pdf.groupby("target"):
        assert set(class_pdf.class_size) == {len(class_pdf)}
        assert (
            set(class_pdf.class_test_size)
            == {class_pdf.is_test.sum()}
            == {round(len(class_pdf) / 5)}
        )


def test_fold_sizes_are_balanced_within_each_class(spark, small_dir):
    for _, class_pdf in stratified_folds(spark, small_dir).toPandas().groupby("target"):
        fold_sizes = class_pdf.fold.value_counts()
        assert sorted(fold_sizes.index) == [0, 1, 2, 3, 4]
        assert fold_sizes.max() - fold_sizes.min() <= 1


def test_class_with_fewer_rows_than_folds_uses_distinct_folds(spark):
    df = make_applicants(spark, 0, 3)
    assert (
        len(
            {
                row[0]
                for row in df.select(
                    sampling.assign_folds(df, "id", "label").column
                ).collect()
            }
        )
        == 3
    )


def test_rejects_invalid_split_parameters(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.assign_holdout(make_applicants(spark, 1, 1), "id", "label", 20)
    with pytest.raises(ValueError, match="two folds"):
        sampling.assign_folds(make_applicants(spark, 1, 1), "id", "label", 1)


def test_balanced_weights():
    assert sampling.balanced_weights({0: 8, 1: 2}) == {0: 0.625, 1: 2.5}
    assert sampling.balanced_weights({0: 8}) == {0: 1.0}


def test_range_partitioned_ranks_match_window_function(spark):
    df = spark.range(5000).withColumns(
        {"group": F.least(F.col("id") % 7, F.lit(2)), "n": F.col("id") * 37 % 11}
    )
    order_by = [F.desc("n"), "id"]
    window = Window.partitionBy("group")
    expected_df = df.withColumns(
        {
            "place": F.row_number().over(window.orderBy(*order_by)).cast("long"),
            "total": F.sum("n").over(window),
        }
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        assert_tables_equal(
            rank_within(df, ["group"], order_by, total_of="n").select(
                expected_df.columns
            ),
            expected_df,
        )
