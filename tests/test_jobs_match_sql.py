"""Check that each job with a reference SQL query produces the same result as that query."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from lendscope.catalog import get_all_jobs
from tests.support import CLUSTER_LIKE_CONF, assert_tables_equal, run_sql

JOBS = get_all_jobs()


def get_reference_sql(name: str) -> str | None:
    module = f"{JOBS[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


def compare(name, spark, data_dir):
    assert_tables_equal(
        JOBS[name](spark, data_dir), run_sql(get_reference_sql(name), data_dir)
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, awkward_dir):
    """Run the selected comparisons concurrently, since a single job on small tables leaves most cores idle."""
    cluster_like_spark = spark.newSession()
    for key, value in CLUSTER_LIKE_CONF.items():
        cluster_like_spark.conf.set(key, value)
    inputs = {
        "supplied": (spark, small_dir),
        "awkward": (cluster_like_spark, awkward_dir),
    }
    selected = (
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    )
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (x["name"], x["tables"]): pool.submit(
                compare, x["name"], *inputs[x["tables"]]
            )
            for x in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["supplied", "awkward"])
@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
