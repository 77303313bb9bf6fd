"""Check that streaming jobs match batch results regardless of file arrival order or restarts."""

import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lendscope.models.risk_model import RiskModel
from lendscope.sources.tables import read_table
from lendscope.streaming import jobs, jobs_sql
from lendscope.streaming.sinks import KeyedTable
from tests.datasets import write_parquet_parts
from tests.support import assert_tables_equal, read_pandas, run_sql


@pytest.mark.parametrize(
    "job, table",
    [
        (jobs.stream_pos_rollup, "pos_cash_balance"),
        (jobs.stream_bureau_balance_rollup, "bureau_balance"),
        (jobs.stream_applicant_features, "application_test"),
    ],
)
def test_stream_resumes_with_late_arriving_files(
    spark, tiny_dir, store, tmp_path, job, table
):
    source_table = pq.read_table(Path(tiny_dir, f"{table}.parquet"))
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    assert job(spark, tiny_dir, store.root, input_dir).isEmpty()
    for delivery, offset in (("first", 1), ("late", 0)):
        write_parquet_parts(
            source_table[offset::2][::-1],
            input_dir / delivery if offset else input_dir,
            2,
            delivery,
        )
        result_df = job(spark, tiny_dir, store.root, input_dir)
    assert_tables_equal(
        result_df, run_sql(getattr(jobs_sql, job.__name__.upper()), tiny_dir)
    )


def test_replaying_uncommitted_batch_is_idempotent(spark, tiny_dir, store, monkeypatch):
    original_upsert, batch_ids = KeyedTable.upsert, []

    def fail_once_after_second_batch(table, changes_df, batch_id):
        original_upsert(table, changes_df, batch_id)
        batch_ids.append(batch_id)
        if batch_ids == [0, 1]:
            raise RuntimeError("stopped")

    monkeypatch.setattr(KeyedTable, "upsert", fail_once_after_second_batch)
    with pytest.raises(StreamingQueryException):
        jobs.stream_installments_rollup(spark, tiny_dir, store.root)
    result_df = jobs.stream_installments_rollup(spark, tiny_dir, store.root)
    assert batch_ids == [0, 1, 1, 2]
    assert_tables_equal(
        result_df, run_sql(jobs_sql.STREAM_INSTALLMENTS_ROLLUP, tiny_dir)
    )


@pytest.mark.parametrize("layout", [1, 2, 3, "partitioned", "single file"])
def test_stream_ingests_backdated_files_without_data_loss(
    spark, tiny_dir, store, tmp_path, layout
):
    table_path = tmp_path / "credit_card_balance.parquet"
    balances = pq.read_table(Path(tiny_dir, table_path.name))
    for delivery, rows in (("first", balances[::2]), ("late", balances[1::2])):
        if layout == "single file":
            pq.write_table(rows if delivery == "first" else balances, table_path)
        elif layout == "partitioned":
            pq.write_to_dataset(
                rows,
                table_path,
                ["amt_credit_limit_actual"],
                basename_template=delivery + "{i}.parquet",
            )
        else:
            write_parquet_parts(
                rows, table_path, layout if delivery == "first" else 1, delivery
            )
        for file in table_path.rglob("late*"):
            os.utime(file, (time.time() - 30 * 86_400,) * 2)
        result_df = jobs.stream_high_utilization_rate(spark, str(tmp_path), store.root)
    assert_tables_equal(
        result_df, run_sql(jobs_sql.STREAM_HIGH_UTILIZATION_RATE, tiny_dir)
    )
    assert ("deliveries" in store.names()) == (layout == "single file")


def test_stream_uses_rocksdb_state_store(spark, tiny_dir, store):
    result_df = jobs.stream_high_utilization_rate(spark, tiny_dir, store.root)
    assert_tables_equal(
        result_df, run_sql(jobs_sql.STREAM_HIGH_UTILIZATION_RATE, tiny_dir)
    )
    assert (
        "RocksDBStateStoreProvider"
        in Path(store.path("progress", "clients", "offsets", "0")).read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_snapshots_preserve_all_keys_and_limit_files_read(spark, store):
    table = KeyedTable(store, ["key"], snapshot_every=3)
    expected = {}
    for batch_id in range(7):
        changes = {None: batch_id, batch_id % 4: batch_id}
        table.upsert(
            spark.createDataFrame(list(changes.items()), "key long, value long"),
            batch_id,
        )
        expected |= changes
        assert sorted(map(tuple, table.read().collect()), key=repr) == sorted(
            expected.items(), key=repr
        )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_cleanup_retains_two_snapshots_and_previous_run_output(spark, store):
    def make_changes(batch_id):
        return spark.range(1, numPartitions=1).selectExpr(
            f"{batch_id % 3} AS key", f"{batch_id} AS value"
        )

    KeyedTable(store, ["key"]).upsert(make_changes(0), 0)
    table = KeyedTable(store, ["key"], snapshot_every=8)
    for batch_id in range(1, 40):
        table.upsert(make_changes(batch_id), batch_id)
    assert sorted(table.read().collect()) == [(0, 39), (1, 37), (2, 38)]
    retained = [name.lstrip("0") for name in store.names() if store.find(name)]
    assert retained == [
        "-changes",
        "31-snapshot",
        *(f"{batch_id}-changes" for batch_id in range(32, 40)),
        "39-snapshot",
    ]


def test_streamed_scores_are_plausible(spark, medium_dir):
    scores_pdf = jobs.stream_applicant_scoring(spark, medium_dir).toPandas()
    joined_pdf = scores_pdf.merge(read_pandas(medium_dir, "application_test"))
    default_rate = read_pandas(medium_dir, "application_train").target.mean()
    assert joined_pdf.probability.mean() == pytest.approx(default_rate, abs=0.03)
    assert joined_pdf.probability.corr(joined_pdf.ext_source_2) < -0.3


def test_streamed_scores_match_saved_model(spark, awkward_dir, store):
    jobs.stream_applicant_scoring(spark, awkward_dir, store.root)
    streamed_df = jobs.stream_applicant_scoring(spark, awkward_dir, store.root)
    assert_tables_equal(
        streamed_df,
        RiskModel.load(store).score(read_table(spark, awkward_dir, "application_test")),
    )
    assert streamed_df.toPandas().probability.between(0, 1).all()
