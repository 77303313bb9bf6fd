"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lendscope.sources.store import Store
from tests.datasets import write_edge_case_tables


def get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    """Path to a dataset of about 160 applicants."""
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    """Path to a dataset of about 1,600 applicants."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_dir():
    """Path to a dataset of about 16,000 applicants, enough for a stable ROC-AUC."""
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory):
    """Path to a copy of the tiny dataset with extra nulls, edge cases, a skewed client key and multi-file tables."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(tiny_dir), data_dir)
    return str(data_dir)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "output"))
