"""All-pairs comparison within groups, using bounded-size tiles instead of materializing every pair.

Members are hash-partitioned into blocks. A tile is a pair of blocks, or one block paired with itself. Each tile emits
only enough edges to connect its matches, so its output is never larger than its input.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from lendscope.operators.skew import with_group_summary
from lendscope.sources.scratch import materialize


def group_by_tile(
    df: DataFrame,
    block: Column,
    first_block: Column,
    last_block: Column,
    *group_cols: str,
) -> GroupedData:
    """Group by tile, replicating each row to pair its ``block`` with blocks ``first_block`` to ``last_block``."""
    replicated = df.withColumn("block", block).withColumn(
        "partner", F.explode(F.sequence(first_block, last_block))
    )
    tiled = replicated.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    keys = [*group_cols, "low", "high"]
    # Tiles are compute-heavy for their size, so set the partition count explicitly to prevent AQE coalescing.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tiled.drop("partner").repartition(n_partitions, *keys).groupBy(*keys)


def tile_row_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks, which are identical if a block is paired with itself.

    Rows are assigned to blocks by hash, so one of the two may be empty.
    """
    block = tile["block"].to_numpy()
    return np.flatnonzero(block == tile["low"][0].as_py()), np.flatnonzero(
        block == tile["high"][0].as_py()
    )


def min_connected_ids(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest id in each row's component, given edges between row indices ``left`` and ``right``."""
    unique_ids, node = np.unique(ids, return_inverse=True)
    root = np.arange(len(unique_ids))
    left = node[left]
    right = node[right]
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
        left, right = root[left], root[right]
    return unique_ids[root[node]]


def find_edges_within_groups(
    members: DataFrame,
    is_similar: Callable[[Column, Column], Column],
    compare_all_pairs: Callable[[pa.Array, pa.Array], np.ndarray],
    block_fraction: Column,
) -> DataFrame:
    """Return edges ``(a, b)`` that give the same connected components as all similar pairs within each group.

    Every member is first compared with its group's centre, the member with the highest centrality. Matches are
    connected through the centre and need not be compared with each other, so a group of duplicates takes one pass.
    Only unmatched members are compared with the whole group, in tiles.

    Args:
        members: DataFrame with columns ``group``, ``id``, ``centrality`` and ``item``, the value to compare.
        is_similar: Compares two columns of items.
        compare_all_pairs: Compares two arrays of items, returning a Boolean matrix.
        block_fraction: The fraction of a block that a member's ``item`` occupies.
    """
    centre = F.max_by(
        F.struct("id", "item"), F.struct("centrality", "id", F.xxhash64("item"))
    ).alias("centre")
    with_centre = with_group_summary(members, "group", "id", centre)
    matches_centre = is_similar(F.col("item"), F.col("centre.item")).alias("settled")
    compared = materialize(
        with_centre.select(
            "group", "id", "item", F.col("centre.id").alias("centre_id"), matches_centre
        )
    )

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, block_fraction).otherwise(0)))

    # Skip groups of two, whose only pair has already been compared.
    unresolved_groups = with_group_summary(
        compared.drop("centre_id"),
        "group",
        "id",
        count_blocks(~F.col("settled")).alias("open_blocks"),
        count_blocks(F.col("settled")).alias("settled_blocks"),
        F.count("*").alias("n"),
        having=(F.col("open_blocks") > 0) & (F.col("n") > 2),
    )
    n_unmatched_blocks = F.col("open_blocks")
    n_matched_blocks = F.col("settled_blocks")
    row_hash = F.xxhash64("id", "item")
    block = F.when(
        F.col("settled"), n_unmatched_blocks + F.pmod(row_hash, n_matched_blocks)
    ).otherwise(F.pmod(row_hash, n_unmatched_blocks))
    last_block = (
        F.when(F.col("settled"), n_unmatched_blocks).otherwise(
            n_unmatched_blocks + n_matched_blocks
        )
        - 1
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        ids = tile["id"].to_numpy()
        items = tile["item"].combine_chunks()
        left, right = tile_row_indices(tile)
        roots = ids
        if len(left) and len(right):
            rows, columns = np.nonzero(
                compare_all_pairs(items.take(left), items.take(right))
            )
            roots = min_connected_ids(ids, left[rows], right[columns])
        return pa.table({"a": ids, "b": roots}).filter(ids != roots)

    tiles = group_by_tile(unresolved_groups, block, F.lit(0), last_block, "group")
    star_edges = compared.filter("settled").select(
        F.col("id").alias("a"), F.col("centre_id").alias("b")
    )
    return star_edges.unionByName(tiles.applyInArrow(find_tile_edges, "a long, b long"))
