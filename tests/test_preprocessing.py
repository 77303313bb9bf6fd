"""Tests for cleaning, encoding, imputation and scaling."""

import pytest
from pyspark.sql import functions as F

from lendscope.operators.cleaning import Cleaner
from lendscope.operators.design import Design
from lendscope.operators.level_rollup import indicators, rollup_sparse
from lendscope.operators.scaling import (
    impute_columns,
    compute_medians,
    fit_scales,
    standardise_columns,
)
from lendscope.operators.series import SeriesSet
from lendscope.operators.vocabulary import (
    TooManyLevelsError,
    Vocabulary,
    encode_categories,
)
from lendscope.operators.wide import WideTable
from lendscope.plans.applications import APPLICATION_CLEANING
from lendscope.plans.training_tables import drop_empty_columns, drop_sparse_columns
from tests.support import assert_tables_equal, read_pandas, settings

NAN = float("nan")


def test_cleaning_skips_missing_columns_and_audits_changes(spark):
    rows = [(1.0, 15.0), (2.0, 16.0), (3.0, NAN), (10.0, 0.0), (None, None)]
    df = spark.createDataFrame(rows, "amt_income_total double, cnt_children double")
    cleaner = Cleaner.from_document(APPLICATION_CLEANING.fit(df).to_document())
    assert [tuple(row) for row in cleaner.apply(df).collect()] == [
        (1, 15),
        (2, None),
        (3, None),
        (pytest.approx(9.9979), 0),
        (None, None),
    ]
    assert sorted(map(tuple, cleaner.audit(df).collect())) == [
        ("amt_income_total", "cap", pytest.approx(9.9979), 1),
        ("cnt_children", "threshold", 15, 1),
    ]


def test_cleaning_is_noop_when_no_rule_applies(spark):
    df = spark.createDataFrame([(None,)], "amt_income_total double")
    cleaner = APPLICATION_CLEANING.fit(df)
    assert cleaner.apply(df).collect() == df.collect()
    assert cleaner.audit(df).collect() == []


def test_sparse_and_empty_columns_are_dropped(spark, awkward_dir):
    train_pdf = read_pandas(awkward_dir, "application_train")
    previous_pdf = read_pandas(awkward_dir, "previous_application").select_dtypes(
        "number"
    )
    for job, expected in (
        (
            drop_sparse_columns,
            train_pdf.loc[:, train_pdf.count() * 2 >= len(train_pdf)],
        ),
        (drop_empty_columns, previous_pdf.dropna(axis=1, how="all")),
    ):
        assert job(spark, awkward_dir).toPandas().count().equals(expected.count())


def test_one_hot_encoding_handles_unseen_and_missing_levels(spark):
    schema = "id long, k string, x double"
    train_table = WideTable(
        spark.createDataFrame([(1, "b", 0.5), (2, "a", None), (3, "B", 1.0)], schema)
    )
    design = Design.one_hot(
        train_table, Vocabulary.learn(train_table.frame), exclude=["id"]
    )
    test_df = spark.createDataFrame(
        [(4, "a", None), (5, None, 2.0), (6, "c", 3.0), (7, "B", 4.0)], schema
    )
    assert design.names == ["x", "k_B", "k_a", "k_b", "k_nan"]
    assert [row[0] for row in test_df.select(design.features()).collect()] == [
        [None, 0, 1, 0, 0],
        [2, 0, 0, 0, 1],
        [3, 0, 0, 0, 0],
        [4, 1, 0, 0, 0],
    ]
    assert Design.from_document(design.to_document()) == design


def test_sorting_by_name_can_interleave_indicators_with_other_features(spark):
    table = WideTable(
        spark.createDataFrame([("a", 5), ("z", 6), (None, 7)], "k string, k_m long")
    )
    design = Design.one_hot(
        table, Vocabulary.learn(table.frame), exclude=[]
    ).sorted_by_name()
    assert design.names == ["k_a", "k_m", "k_nan", "k_z"]
    encoded = [row[0] for row in table.frame.select(design.features()).collect()]
    assert encoded == [[1, 5, 0, 0], [0, 6, 0, 1], [0, 7, 1, 0]]


def test_vocabulary_round_trip_preserves_column_order_and_empty_columns(spark, store):
    df = spark.createDataFrame(
        [("😀", None, ""), ("ｚ", None, " ")], "z string, empty string, a string"
    )
    vocabulary = Vocabulary.from_table(
        store.write("levels", Vocabulary.learn(df).to_table(spark))
    )
    assert list(vocabulary.levels.items()) == [
        ("z", ["ｚ", "😀"]),
        ("empty", []),
        ("a", ["", " "]),
    ]


def test_encoding_supports_high_cardinality_and_max_levels_is_opt_in(spark):
    skewed_level = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 7 > 0, F.col("id").cast("string")
    )
    df = spark.range(20_000).withColumns(
        {"level": skewed_level, "code": (F.col("id") % 2).cast("string")}
    )
    with pytest.raises(TooManyLevelsError):
        Vocabulary.learn(df, max_levels=100)
    vocabulary = Vocabulary.learn(df)
    keyed_df = df.withColumn("key", F.nullif(F.col("id") % 5, F.lit(0)))
    assert len(vocabulary.levels["level"]) > 10_000
    encoded_df, levels_df = encode_categories(keyed_df, "key")
    assert_tables_equal(
        encoded_df,
        keyed_df.withColumns(
            {name: vocabulary.code(name) for name in vocabulary.levels}
        ),
    )
    assert_tables_equal(levels_df, vocabulary.to_table(spark).drop("column_no"))


def test_imputation_and_scaling_use_training_statistics(spark):
    schema = "x double, pair long, same double, empty double"
    rows = [
        (1.0, 1, 0.1, None),
        (2.0, 3, 0.1, None),
        (3.0, 1, None, None),
        (10.0, 3, 0.1, None),
    ]
    train_df = spark.createDataFrame(rows, schema)
    series = SeriesSet.of_columns(train_df, train_df.columns)
    test_df = spark.createDataFrame([(NAN, 3, 1.1, 5.0)], schema)
    imputed_df = impute_columns(
        test_df, dict(zip(train_df.columns, compute_medians(series)))
    )
    scaled_df = standardise_columns(
        test_df, dict(zip(train_df.columns, fit_scales(series, len(rows))))
    )
    assert tuple(imputed_df.first()) == (2.5, 3.0, 1.1, None)
    assert tuple(scaled_df.first()) == (
        pytest.approx(-1.5 / 12.5**0.5),
        pytest.approx(1),
        pytest.approx(1),
        None,
    )


def test_low_cardinality_encoding_avoids_join(spark, capsys):
    rows = [(1, "b", None), (1, "B", None), (None, None, None), (2, "é", None)]
    encoded_df, _ = encode_categories(
        spark.createDataFrame(rows, "key int, level string, `no.text` string"), "key"
    )
    encoded_df.explain()
    assert "Join" not in capsys.readouterr().out
    assert encoded_df.dtypes == [("key", "int"), ("level", "int"), ("no.text", "int")]
    assert encoded_df.collect() == [
        (1, 1, None),
        (1, 0, None),
        (None, None, None),
        (2, 2, None),
    ]


@pytest.mark.parametrize("batch_rows", ["1", "7", "1000"])
def test_level_features_and_null_counts_are_independent_of_arrow_batch_size(
    spark, monkeypatch, batch_rows
):
    monkeypatch.setattr("lendscope.operators.level_rollup._CELLS_PER_BATCH", 10)
    history_df = spark.range(30).selectExpr(
        "id DIV 3 AS key", "if(id % 3 = 0, 'a', 'b') AS kind"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        rollup = rollup_sparse(
            history_df,
            ["key"],
            "h",
            indicators(Vocabulary.learn(history_df), lambda _: ["mean"]),
        )
        table = WideTable(spark.range(12).toDF("key")).attach([rollup], ["key"])
        assert sorted(rollup.frame.collect()) == [
            (key, [1 / 3, 2 / 3, 0]) for key in range(10)
        ]
        assert sorted(table.gaps().collect()) == [
            *((name, 12, 2) for name in rollup.level_names),
            ("key", 12, 0),
        ]
