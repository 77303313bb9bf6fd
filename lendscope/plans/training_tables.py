"""Preprocessing for model training: encoding, imputation, scaling, splitting and class weighting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.columns import column, numeric_columns, string_columns
from lendscope.operators import sampling
from lendscope.operators.design import INDICATOR, Design
from lendscope.operators.frequencies import label_shares
from lendscope.operators.scaling import (
    impute_columns,
    compute_medians,
    fit_scales,
    standardise_columns,
)
from lendscope.operators.series import SeriesSet
from lendscope.operators.summaries import (
    NULL_SHARE_THRESHOLD,
    empty_columns,
    high_null_columns,
)
from lendscope.operators.unions import union_tagged
from lendscope.operators.vocabulary import (
    Vocabulary,
    encode_categories,
    null_level_to_null,
)
from lendscope.operators.wide import WideTable
from lendscope.plans.features import FeatureSet, build_feature_table
from lendscope.runtime import run_concurrently, create_local_df
from lendscope.sources.schemas import CLIENT_ID, LABEL, NON_PREDICTOR_COLUMNS
from lendscope.sources.scratch import materialize
from lendscope.sources.store import Store
from lendscope.sources.tables import read_table, read_tables


def drop_sparse_predictors(
    applications: DataFrame, threshold: float = NULL_SHARE_THRESHOLD
) -> DataFrame:
    """Drop predictors whose null fraction is strictly above ``threshold``."""
    return applications.drop(
        *high_null_columns(applications.drop(*NON_PREDICTOR_COLUMNS), threshold)
    )


def write_training_table(store: Store, table: WideTable, design: Design) -> DataFrame:
    """Write the training table (ID, label and feature array) and the corresponding feature names."""
    training_df = table.frame.select(
        CLIENT_ID, LABEL, design.features().alias("features")
    )
    outputs = store.write_all(
        {
            "training_table": training_df,
            "feature_names": design.names_table(store.spark),
        }
    )
    return outputs["training_table"]


def drop_sparse_columns(
    spark: SparkSession, data_dir: str, threshold: float = NULL_SHARE_THRESHOLD
) -> DataFrame:
    """Return the applications without predictors whose null fraction exceeds ``threshold``."""
    return drop_sparse_predictors(
        read_table(spark, data_dir, "application_train"), threshold
    )


def drop_empty_columns(
    spark: SparkSession, data_dir: str, table: str = "previous_application"
) -> DataFrame:
    """Select a table's numeric columns that are not entirely null, for use in correlations and models."""
    df = read_table(spark, data_dir, table)
    numeric_df = df.select(*map(column, numeric_columns(df)))
    return numeric_df.drop(*empty_columns(numeric_df))


def training_table_one_hot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_sparse: bool = True,
    threshold: float = NULL_SHARE_THRESHOLD,
) -> DataFrame:
    """Write applications as feature arrays: optionally drop sparse columns, one-hot encode strings and keep nulls."""
    applications = read_table(spark, data_dir, "application_train")
    table = WideTable(
        drop_sparse_predictors(applications, threshold) if drop_sparse else applications
    )
    design = Design.one_hot(table, Vocabulary.learn(table.frame), NON_PREDICTOR_COLUMNS)
    return write_training_table(
        Store.for_job(spark, "training_table_one_hot", output_dir), table, design
    )


def training_table_categorical(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write applications with ordinal-encoded strings, for models that support categorical features and nulls."""
    store = Store.for_job(spark, "training_table_categorical", output_dir)
    encoded_df, levels = encode_categories(
        read_table(spark, data_dir, "application_train"), CLIENT_ID
    )
    return store.write_all({"training_table": encoded_df, "levels": levels})[
        "training_table"
    ]


def full_training_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write a numeric training table from the seven source tables, with features sorted by name."""
    store = Store.for_job(spark, "full_training_table", output_dir)
    table, vocabulary = run_concurrently(
        spark,
        lambda: build_feature_table(spark, data_dir).transform(null_level_to_null),
        lambda: Vocabulary.learn(
            null_level_to_null(read_table(spark, data_dir, "application_train"))
        ),
    )
    training_df = write_training_table(
        store,
        table,
        Design.one_hot(table, vocabulary, NON_PREDICTOR_COLUMNS).sorted_by_name(),
    )
    store.write("class_shares", label_shares(training_df, {"all": F.lit(True)}, LABEL))
    n_missing = F.array_size("features") - F.array_size(F.array_compact("features"))
    return training_df.withColumn("n_missing", n_missing.cast("bigint"))


def pruned_training_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: str | Mapping[str, bool] = "full",
    drop_sparse: bool = True,
    threshold: float = NULL_SHARE_THRESHOLD,
    one_hot: bool = False,
) -> DataFrame:
    """Write a training table for tree models from any feature set, optionally dropping sparse features.

    The ``features`` column holds numeric values and ``categories`` holds ordinal-encoded strings, each sorted by
    name with nulls preserved. With ``one_hot``, strings are one-hot encoded into ``features`` instead.
    """
    store = Store.for_job(spark, "pruned_training_table", output_dir)
    table = build_feature_table(
        spark, data_dir, **asdict(FeatureSet.of(features))
    ).transform(materialize)
    null_counts = table.transform(lambda df: df.drop(*NON_PREDICTOR_COLUMNS)).gaps()
    sparse_features = store.write(
        "dropped",
        null_counts.filter(
            F.lit(drop_sparse) & (F.try_divide("n_missing", "n_rows") > threshold)
        ),
    )
    dropped_names = {row.feature for row in sparse_features.collect()}

    string_cols = sorted(string_columns(table.frame, exclude=dropped_names))
    vocabulary = Vocabulary.learn(table.frame, string_cols if one_hot else [])
    design = Design.one_hot(
        table, vocabulary, {*NON_PREDICTOR_COLUMNS, *dropped_names}
    ).sorted_by_name()
    categorical_cols = [] if one_hot else string_cols
    training_df = table.frame.select(
        CLIENT_ID,
        LABEL,
        design.features().alias("features"),
        *map(column, categorical_cols),
    )
    encoded_df, levels = encode_categories(training_df, CLIENT_ID)
    category_codes = (
        F.array(*map(column, categorical_cols)).cast("array<int>").alias("categories")
    )
    outputs = {
        "training_table": encoded_df.select(
            CLIENT_ID, LABEL, "features", category_codes
        ),
        "feature_names": design.names_table(spark),
        "category_names": create_local_df(
            spark, enumerate(categorical_cols), "position int, column_name string"
        ),
        "levels": vocabulary.to_table(spark) if one_hot else levels,
    }
    return store.write_all(outputs)["training_table"].withColumn(
        "n_dropped", F.lit(len(dropped_names)).cast("bigint")
    )


def encode_new_applicants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode new applicants with the stored training vocabulary, and count their unseen levels."""
    store = Store.for_job(spark, "encode_new_applicants", output_dir)
    training_df, test_df = read_tables(
        spark, data_dir, ("application_train", "application_test")
    ).values()
    vocabulary = Vocabulary.from_table(
        store.write("vocabulary", Vocabulary.learn(training_df).to_table(spark))
    )
    design = Design.one_hot(WideTable(test_df), vocabulary, NON_PREDICTOR_COLUMNS).only(
        INDICATOR
    )
    unseen_flags = (
        (column(name).isNotNull() & vocabulary.code(name).isNull()).cast("int")
        for name in vocabulary.levels
    )
    return test_df.select(
        CLIENT_ID,
        design.features().cast("array<int>").alias("indicators"),
        sum(unseen_flags, F.lit(0)).alias("n_unseen"),
    )


def median_impute(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each numeric column's training median and use it to impute nulls in the training and test sets."""
    training_df, combined_df, numeric_cols = _read_numeric_applications(spark, data_dir)
    medians = dict(
        zip(
            numeric_cols,
            compute_medians(SeriesSet.of_columns(training_df, numeric_cols)),
        )
    )
    medians_df = create_local_df(
        spark, medians.items(), "column_name string, median double"
    )
    Store.for_job(spark, "median_impute", output_dir).write(
        "medians", medians_df.coalesce(1)
    )
    return impute_columns(combined_df, medians)


def standard_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each numeric column's training median, mean and standard deviation, and standardize all applicants."""
    training_df, combined_df, numeric_cols = _read_numeric_applications(spark, data_dir)
    scales = dict(
        zip(
            numeric_cols,
            fit_scales(
                SeriesSet.of_columns(training_df, numeric_cols), training_df.count()
            ),
        )
    )
    rows = [(name, *scale) for name, scale in scales.items()]
    scales_df = create_local_df(
        spark, rows, "column_name string, median double, mean double, deviation double"
    )
    Store.for_job(spark, "standard_scale", output_dir).write(
        "scales", scales_df.coalesce(1)
    )
    return standardise_columns(combined_df, scales)


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = sampling.TEST_SHARE,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Split applicants into training and test sets with exact stratification by label."""
    labels_df = _read_labels(spark, data_dir)
    is_test, class_sizes = sampling.assign_holdout(
        labels_df, CLIENT_ID, LABEL, test_share, seed
    )
    test_sizes = {
        label: sampling.holdout_size(size, test_share)
        for label, size in class_sizes.items()
    }
    return labels_df.withColumns(
        {
            "is_test": is_test,
            "class_size": sampling.lookup_by_class(LABEL, class_sizes).cast("bigint"),
            "class_test_size": sampling.lookup_by_class(LABEL, test_sizes).cast(
                "bigint"
            ),
        }
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, n_folds: int = 5, seed: int = sampling.SEED
) -> DataFrame:
    """Assign each applicant to one of ``n_folds`` shuffled folds, stratified by label."""
    labels_df = _read_labels(spark, data_dir)
    fold, class_sizes = sampling.assign_folds(
        labels_df, CLIENT_ID, LABEL, n_folds, seed
    )
    return labels_df.withColumns(
        {
            "fold": fold,
            "class_size": sampling.lookup_by_class(LABEL, class_sizes).cast("bigint"),
        }
    )


def class_weights(
    spark: SparkSession, data_dir: str, multiplier: float = 10.0
) -> DataFrame:
    """Assign each applicant two weights for class imbalance: a balanced weight and a positive-class multiplier."""
    labels_df = _read_labels(spark, data_dir)
    weights = {
        "balanced_weight": sampling.balanced_weights(
            sampling.class_sizes(labels_df, LABEL)
        ),
        "positive_weight": sampling.positive_weights(multiplier),
    }
    return labels_df.withColumns(
        {
            name: sampling.lookup_by_class(LABEL, w).cast("double")
            for name, w in weights.items()
        }
    )


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "application_train").select(CLIENT_ID, LABEL)


def _read_numeric_applications(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, Sequence[str]]:
    """Return the training set, the union of training and test numeric predictors, and the predictor names."""
    training_df, test_df = read_tables(
        spark, data_dir, ("application_train", "application_test")
    ).values()
    numeric_cols = numeric_columns(training_df, exclude=NON_PREDICTOR_COLUMNS)
    datasets = {
        "train": training_df.select(CLIENT_ID, *numeric_cols),
        "test": test_df.select(CLIENT_ID, *numeric_cols),
    }
    return training_df, union_tagged(datasets, "dataset"), numeric_cols
