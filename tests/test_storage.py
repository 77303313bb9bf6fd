"""Tests for the output store, the shared directory and the outputs that jobs write to them."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from lendscope.catalog import get_all_jobs
from lendscope.runtime import concurrent_map, get_shared_dir
from lendscope.sources.store import Store

STORED_TABLES = {
    "application_profile": [
        "columns",
        "class_shares",
        "cleaning_boxes",
        "target_correlations",
    ],
    "bureau_profile": [
        "columns",
        "levels",
        "histograms",
        "correlated_pairs",
        "outliers",
        "credits_per_client",
        "key_coverage",
    ],
    "loan_history_profile": [
        "columns",
        "levels",
        "rejection_reasons",
        "correlations",
        "repayment_histograms",
    ],
    "clean_outliers": ["cleaning_audit"],
    "credits_per_client": ["credit_counts"],
    "rejections_per_client": ["clients_by_count"],
    "training_table_one_hot": ["training_table", "feature_names"],
    "training_table_categorical": ["training_table", "levels"],
    "full_training_table": ["training_table", "feature_names", "class_shares"],
    "median_impute": ["medians"],
    "standard_scale": ["scales"],
    "encode_new_applicants": ["vocabulary"],
}


@pytest.mark.parametrize("job", STORED_TABLES)
def test_jobs_write_expected_tables(spark, tiny_dir, store, job):
    get_all_jobs()[job](spark, tiny_dir, output_dir=store.root)
    assert not any(store.read(name).isEmpty() for name in STORED_TABLES[job])


def test_rewrite_creates_new_version_and_retains_previous(spark, store):
    original_df = store.write("numbers", spark.range(3))
    store.write("numbers", spark.range(5))
    assert (store.read("numbers").count(), original_df.count()) == (5, 3)


def test_failed_write_preserves_previous_version(spark, store):
    store.write("numbers", spark.range(3))
    with pytest.raises(RuntimeError), store.new_version("numbers") as version_dir:
        spark.range(4).write.parquet(version_dir)
        raise RuntimeError("stopped before the end")
    assert store.read("numbers").count() == 3
    assert (
        store.write("numbers", spark.range(5)).count()
        == store.read("numbers").count()
        == 5
    )


def test_versions_are_ordered_numerically(store):
    for version in range(11):
        store.write_document("note", {"number": version})
    assert store.read_document("note") == {"number": 10}
    with pytest.raises(FileNotFoundError):
        store.read_document("other")


def test_default_output_dir_is_unique_per_run_under_shared_dir(spark):
    first_root, second_root = (Store.for_job(spark, "job").root for _ in range(2))
    assert first_root != second_root
    assert Path(first_root).is_relative_to(get_shared_dir(spark))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=sc, conf={}))


def test_shared_dir_defaults_to_temp_dir_in_local_mode():
    checkpoint_dirs = []
    sc = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert [
        get_shared_dir(SimpleNamespace(sparkContext=sc, conf={}))
    ] == checkpoint_dirs
    assert Path(checkpoint_dirs[0]).is_dir()


def test_concurrent_map_preserves_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "risk")
    try:
        results = concurrent_map(
            spark,
            lambda n: (spark.range(n).count(), sc.getLocalProperty("owner")),
            range(12),
        )
    finally:
        sc.setLocalProperty("owner", None)
    assert results == [(n, "risk") for n in range(12)]
