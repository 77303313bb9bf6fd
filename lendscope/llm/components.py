"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.operators.skew import with_group_summary
from lendscope.sources.scratch import materialize


def build_star_edges(df: DataFrame, id_column: str, key: str) -> DataFrame:
    """Build edges ``(a, b)`` from each id to the minimum id with the same ``key``, avoiding an all-pairs join."""
    min_id = F.min(id_column).alias("b")
    grouped_df = with_group_summary(
        df, key, id_column, min_id, F.count("*").alias("n"), having=F.col("n") > 1
    )
    return grouped_df.select(F.col(id_column).alias("a"), "b").filter(
        F.col("a") != F.col("b")
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(id, component_id)`` for every id connected to a smaller id through the edges ``(a, b)``.

    ``component_id`` is the minimum id in the component. Self-loops, duplicate edges and edges with a null
    endpoint are ignored. The edge count never increases, and each iteration is materialized.
    """
    valid_df = edges_df.filter(F.col("a") != F.col("b"))
    parents_df = materialize(
        valid_df.select(
            F.greatest("a", "b").alias("id"), F.least("a", "b").alias("parent")
        ).distinct()
    )
    while not _is_star_forest(parents_df):
        parents_df = materialize(_large_star(_small_star(parents_df)).distinct())
    return parents_df.withColumnRenamed("parent", "component_id")


def with_components(df: DataFrame, id_column: str, edges_df: DataFrame) -> DataFrame:
    """Add ``component_id`` and a ``kept`` flag that is true for the minimum id in each component.

    Rows with a null id get a null ``component_id`` and are kept.
    """
    labelled_df = df.join(
        connected_components(edges_df).withColumnRenamed("id", id_column),
        id_column,
        "left",
    )
    return labelled_df.withColumns(
        {
            "component_id": F.coalesce("component_id", id_column),
            "kept": F.col("component_id").isNull(),
        }
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    neighbours_df = with_group_summary(
        edges_df, "id", "parent", F.min("parent").alias("least")
    )
    child = F.when(F.col("parent") == F.col("least"), F.col("id")).otherwise(
        F.col("parent")
    )
    return neighbours_df.select(child.alias("id"), F.col("least").alias("parent"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours_df = with_group_summary(
        _symmetrize_edges(edges_df), "node", "other", F.min("other").alias("least")
    )
    larger_df = neighbours_df.filter(F.col("other") > F.col("node"))
    return larger_df.select(
        F.col("other").alias("id"), F.least("node", "least").alias("parent")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a parent has degree 1."""
    nodes_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.count("*").alias("degree"))
    )
    return nodes_df.filter(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr("stack(2, id, parent, parent, id) AS (node, other)")
