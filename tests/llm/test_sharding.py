"""Test that balanced label propagation produces even shard sizes, a small edge cut and contiguous slots."""

import zlib
from random import Random

import pytest
from pyspark.sql import functions as F

from lendscope.llm.jobs import balanced_shards
from lendscope.llm.sharding import (
    assign_shards,
    build_exact_duplicate_edges,
    write_shards,
)
from lendscope.runtime import create_local_df
from tests.llm.support import (
    make_documents,
    extra_columns_preserved,
    prose,
    with_conflicting_columns,
)
from tests.support import read_pandas


def assert_shards_balanced_and_contiguous(rows, n_shards: int, slack: float):
    shard_sizes = rows.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(n_shards))
    assert (
        shard_sizes.max()
        <= shard_sizes.mean() * (1 + slack)
        + rows.groupby("doc_id", dropna=False)["size"].sum().max()
    )
    assert all(
        sorted(shard.slot) == list(range(len(shard)))
        for _, shard in rows.groupby("shard")
    )


def test_exact_duplicates_are_colocated_in_balanced_shards(spark, small_dir):
    sharded = balanced_shards(spark, small_dir)
    rows = sharded.toPandas().merge(
        read_pandas(small_dir, "documents"), validate="1:1", how="outer"
    )
    assert_shards_balanced_and_contiguous(rows, 16, 0)
    assert rows.groupby("shard")["size"].sum().tolist() == pytest.approx(
        [rows["size"].sum() / 16] * 16, rel=0.021
    )
    assert rows.groupby("text").shard.nunique().max() == 1
    assert list(zip(rows["size"], rows.text_crc32)) == [
        (len(t) + 1, zlib.crc32(t)) for t in map(str.encode, rows.text)
    ]
    assert set(rows.law) == {"bytes"} and rows.grown_shard.isna().all()


def test_label_propagation_cuts_fewer_edges_than_random_assignment(spark):
    rng = Random(6)
    edges = [(a, a - a % 10 + rng.randrange(10)) for a in range(400) for _ in range(4)]
    documents = make_documents(
        spark, [(n, "x" * rng.randint(5, 60)) for n in range(400)]
    )
    sharded = assign_shards(
        documents,
        create_local_df(spark, edges, "a long, b long"),
        4,
        slack=0.05,
        max_passes=4,
    )
    rows = sharded.toPandas()
    assert_shards_balanced_and_contiguous(rows, 4, 0.05)
    shard_by_doc = dict(zip(rows.doc_id, rows.shard))
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.25 * len(edges)


def test_oversized_cluster_fills_one_shard_and_is_split(spark):
    documents = make_documents(
        spark, [(n, prose("hot" if n % 2 else n, 10)) for n in range(400)]
    )
    rows = assign_shards(
        documents, build_exact_duplicate_edges(documents), 4, max_passes=2
    ).toPandas()
    assert_shards_balanced_and_contiguous(rows, 4, 0.01)
    assert (
        rows[rows.doc_id % 2 == 1].groupby("shard")["size"].sum().max()
        > 0.95 * rows["size"].sum() / 4
    )


def test_edge_case_rows_are_sharded_independently_of_partitioning_and_written_in_slot_order(
    spark, tmp_path
):
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "é" * 200_000),
        (None, "a"),
        (None, "a"),
        (4, "b"),
        (4, "b"),
        (4, "c"),
    ]
    documents = with_conflicting_columns(
        make_documents(
            spark, [*edge_cases, *((n, "y" * 20_000) for n in range(10, 60))]
        )
    )
    edges = create_local_df(spark, [(1, 1), (1, None), (2, 777)], "a long, b long")
    sharded = assign_shards(documents, edges, 3)
    rows = sharded.toPandas()
    assert len(rows) == 58 and extra_columns_preserved(sharded, "size", "shard", "slot")
    assert_shards_balanced_and_contiguous(rows, 3, 0.01)
    assert rows[rows.doc_id < 4].sort_values("doc_id")["size"].tolist() == [
        1,
        1,
        400_001,
    ]
    assert rows[rows.doc_id == 4].shard.nunique() == 1

    write_shards(
        assign_shards(documents.repartition(7), edges, 3),
        str(tmp_path / "shards"),
        rows_per_file=8,
    )
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert written.where(
        F.col("slot") != F.col("part") * 8 + F.col("_metadata.row_index")
    ).isEmpty()
    assert (
        len(
            {
                frozenset(df.select("doc_id", "text", "shard", "slot").collect())
                for df in (sharded, written)
            }
        )
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    documents = make_documents(spark, [])
    assert (
        assign_shards(documents, build_exact_duplicate_edges(documents), 4).collect()
        == []
    )
