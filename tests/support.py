"""Test helpers for building small tables, computing expected results without Spark, and comparing tables."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from lendscope.runtime import create_local_df
from lendscope.sources.schemas import TABLE_SCHEMAS
from tests.datasets import TABLES

# Mimic a cluster: disable broadcast joins and AQE partition coalescing so shuffles keep several partitions.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def frame(spark, pdf: pd.DataFrame) -> DataFrame:
    """Convert a pandas DataFrame to a Spark DataFrame with several partitions."""
    return spark.createDataFrame(pa.Table.from_pandas(pdf)).repartition(5)


def make_table(spark, table_name: str, columns, rows) -> DataFrame:
    """Build a source table with the given columns populated and all others null."""
    records = [dict(zip(columns, row)) for row in rows]
    schema = ", ".join(
        f"{column} {dtype}" for column, dtype in TABLE_SCHEMAS[table_name].items()
    )
    return create_local_df(
        spark,
        [
            [record.get(column) for column in TABLE_SCHEMAS[table_name]]
            for record in records
        ],
        schema,
    )


def make_synthetic_applicants(n: int) -> pd.DataFrame:
    """Generate applicants whose default probability depends on a nullable score and a categorical column."""
    rng = np.random.default_rng(9)
    score = rng.normal(size=n)
    sector = rng.choice(["trade", "Trade", "a.b `c`", None], n)
    default_prob = 1 / (1 + np.exp(3 + 2 * score - 2 * (sector == "Trade")))
    return pd.DataFrame(
        {
            "sk_id_curr": np.arange(n),
            "target": (rng.random(n) < default_prob).astype("int64"),
            "score": np.where(rng.random(n) < 0.1, np.nan, score),
            "sector": sector,
            "noise": rng.lognormal(10, 2, n),
            "constant": 0.1,
            "empty": np.nan,
        }
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def read_pandas(data_dir: str, table: str) -> pd.DataFrame:
    """Read a Parquet table from ``data_dir`` with pandas."""
    return pd.read_parquet(Path(data_dir, f"{table}.parquet"))


def assert_tables_equal(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point error."""
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual.dtypes == [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in expected.schema
    ]
    actual_rows = _sorted_rows(actual.toArrow())
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for got, wanted in zip(actual_rows, expected_rows):
        if got != wanted:
            mismatches = {
                name: (got[name], wanted[name])
                for name in got
                if not _is_close(got[name], wanted[name])
            }
            assert (
                not mismatches
            ), f"{mismatches} in the row that begins with {list(wanted.values())[:3]}"


def pairwise_auc(labels, scores) -> float:
    """Compute the exact ROC-AUC by comparing every positive-negative pair."""
    labels, scores = np.asarray(labels), np.asarray(scores, dtype=float)
    positives, negatives = (
        scores[(labels == label) & ~np.isnan(scores)] for label in (1, 0)
    )
    return float(
        np.mean(positives[:, None] > negatives)
        + np.mean(positives[:, None] == negatives) / 2
    )


def brute_force_density(values: pd.Series, points: pd.Series) -> np.ndarray:
    """Compute the exact Gaussian KDE by evaluating every value's kernel at every point."""
    bandwidth = values.std() * len(values) ** -0.2
    weights = values.value_counts(normalize=True)
    distances = (points.to_numpy()[:, None] - weights.index.to_numpy()) / bandwidth
    return (
        np.exp(-(distances**2) / 2)
        @ weights.to_numpy()
        / (bandwidth * math.sqrt(2 * math.pi))
    )


@contextmanager
def settings(spark, values: dict):
    """Temporarily override Spark session config within a ``with`` block."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _sorted_rows(table: pa.Table) -> list[dict]:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist(maps_as_pydicts="strict")


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(got) and math.isnan(wanted)
        )
    if isinstance(got, dict) and isinstance(wanted, dict):
        return got.keys() == wanted.keys() and all(
            _is_close(got[key], wanted[key]) for key in got
        )
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return got == wanted
