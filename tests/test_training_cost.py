"""Tests for the cluster cost of training: tasks per pass, concurrent fits and repeated preprocessing."""

from types import SimpleNamespace

import numpy as np
import pytest

from lendscope.models import examples
from lendscope.models.boosted_trees import Bins
from lendscope.models.preparation import MissingValueEncoder, Standardiser
from lendscope.models.training import TrainingSet, max_concurrent_fits
from lendscope.operators import quantiles
from lendscope.operators.design import NUMBER, Design, Predictor
from lendscope.operators.scaling import Scale
from tests.support import make_synthetic_applicants


@pytest.fixture
def planted_dir(tmp_path):
    make_synthetic_applicants(600).to_parquet(tmp_path / "application_train.parquet")
    return str(tmp_path)


@pytest.fixture
def fits(monkeypatch):
    """Record the vectors, their persistence status and the input partition count at the start of each fit."""
    calls, original_fit = [], TrainingSet.fit

    def spy_fit(training_set, *args):
        vectors = training_set.vectors
        n_tasks = training_set.examples.rows.rdd.getNumPartitions()
        calls.append(
            SimpleNamespace(
                vectors=vectors, kept=vectors.storageLevel.useDisk, n_tasks=n_tasks
            )
        )
        return original_fit(training_set, *args)

    monkeypatch.setattr(TrainingSet, "fit", spy_fit)
    return calls


def test_max_concurrent_fits_decreases_as_partitions_exceed_cores():
    assert [
        max_concurrent_fits(n_partitions, n_cores=12)
        for n_partitions in (1, 4, 24, 500)
    ] == [12, 12, 3, 1]


def test_task_count_grows_sublinearly_and_respects_max_task_size():
    row_counts = (1_000, 160_000, 1_600_000, 10_000_000, 10**9)
    task_counts = [
        examples.count_tasks(examples.Split({}, n_rows, 3), 150)
        for n_rows in row_counts
    ]
    assert task_counts[:4] == [1, 4, 16, 96]
    assert all(
        n_rows * 150 / n_tasks <= 16_000_000
        for n_rows, n_tasks in zip(row_counts, task_counts)
    )


@pytest.mark.parametrize(
    "preparation, expected",
    [
        (
            Standardiser([Scale(3.0, 1.0, 2.0), Scale(), Scale(0.0, 4.0, 8.0)]),
            [[1, 0.5], [2, -0.5]],
        ),
        (MissingValueEncoder([0, 3, 0], [2]), [[-1e300, 1, 8, 0], [5, 2, -1e300, 1]]),
    ],
)
def test_vector_preparation_avoids_higher_order_functions(
    spark, capsys, preparation, expected
):
    features_df = spark.createDataFrame(
        [([None, 1.0, 8.0],), ([5.0, 2.0, None],)], "features array<double>"
    )
    vectors_df = features_df.select(preparation.vector())
    vectors_df.explain()
    assert "lambdafunction" not in capsys.readouterr().out
    assert [list(row.vector) for row in vectors_df.collect()] == expected


def test_training_medians_are_exact_without_grouping_all_values(spark, monkeypatch):
    rng = np.random.default_rng(0)
    grouped_row_counts = []
    original_count_cells = quantiles._count_cells
    columns = [
        rng.normal(size=1000).tolist(),
        (-rng.lognormal(size=1000)).tolist(),
        [-0.0, 0.0, 0.0, -1.0, 5e-324] * 200,
        [None, np.nan, 3.0, 3.001] * 250,
        [-np.inf, 2.0, 2.0, np.inf] * 250,
        [None] * 1000,
    ]

    def spy_count_cells(values_df, cell):
        grouped_row_counts.append(values_df.count())
        return original_count_cells(values_df, cell)

    monkeypatch.setattr(quantiles, "_count_cells", spy_count_cells)
    df = spark.createDataFrame(
        [(list(row),) for row in zip(*columns)], "features array<double>"
    )
    scales = Standardiser.learn(
        df, Design([Predictor(name, NUMBER, name) for name in "abcdef"]), 1000
    ).scales
    assert [scale.median for scale in scales] == [
        *np.nanmedian(np.array(columns[:-1], float), axis=1),
        None,
    ]
    # Only histogram cells containing a median and multiple distinct values are refined: those at 0 and 3.
    assert grouped_row_counts == [800 + 500]


@pytest.mark.parametrize("n_edges", [0, 1, 64, 300])
def test_bin_assignment_uses_inclusive_upper_edges(n_edges):
    edges = np.arange(float(n_edges))
    values = np.r_[np.arange(-1, 301, 0.5), -np.inf, np.inf, np.nan]
    assert (
        Bins([edges.tolist()], [0]).assign(values[:, None])[0].tolist()
        == np.searchsorted(edges, values).tolist()
    )
