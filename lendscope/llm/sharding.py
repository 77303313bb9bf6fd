"""Partition documents into evenly sized shards, co-locating linked documents with balanced label propagation.

Linked documents start evenly distributed. In each pass, every node proposes a move to the shard that holds the most
of its neighbours. The best moves are accepted up to a quota per shard pair: two shards may swap equal amounts, and
any further inflow is limited by free capacity (after Ugander and Backstrom, 2013). Isolated documents do not affect
the edge cut, so they are assigned last to balance the shards.

Everything runs as DataFrame operations. Only one total per shard is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.arrays import count_less_or_equal
from lendscope.llm.components import build_star_edges
from lendscope.llm.frames import stash_columns, restore_columns
from lendscope.llm.running_totals import RunningTotal
from lendscope.operators.skew import salted_join
from lendscope.sources.scratch import materialize

_NODE_COLUMNS = ["id", "size", "n_rows", "degree"]
_LARGE_NODE_SHARE = 0.02


def build_exact_duplicate_edges(documents: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` from each document to the first one with the same text. Null texts never match."""
    digests = materialize(
        documents.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    )
    return build_star_edges(digests, "doc_id", "digest")


def assign_shards(
    documents: DataFrame,
    edges: DataFrame,
    n_shards: int,
    slack: float = 0.01,
    max_passes: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to ``documents(doc_id, text)`` so that few ``edges(a, b)`` cross shards.

    ``size`` is the text's UTF-8 byte length plus one, so 1 for a null or empty text. No shard exceeds the mean size
    by more than the fraction ``slack`` plus one document; larger connected components are split. ``slot`` is a
    contiguous, zero-based row index within the shard. Ties are broken by a seeded hash, so results are deterministic.

    Rows with the same id are treated as one document: they share a shard and take adjacent slots. Rows with a null
    id have no edges. Self-loops, duplicate edges and edges to unknown or null ids are ignored. Empty input gives
    empty output, and other columns are preserved unless their names collide with an output column.
    """
    if n_shards < 1 or slack < 0:
        raise ValueError("Give at least one shard and a slack that is not negative.")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    text_hash = F.xxhash64("text")
    df = stash_columns(
        documents,
        id=F.coalesce(F.col("doc_id").cast("long"), text_hash),
        size=size,
        content=text_hash,
    )

    symmetric_edges = edges.filter(F.col("a") != F.col("b")).selectExpr(
        "stack(2, a, b, b, a) AS (id, neighbour)"
    )
    adjacency = materialize(symmetric_edges.distinct())
    sizes = df.groupBy("id").agg(
        F.sum("size").alias("size"), F.count("*").alias("n_rows")
    )
    nodes = materialize(
        sizes.join(
            adjacency.groupBy("id").agg(F.count("*").alias("degree")), "id", "left"
        )
    )
    total_size, max_size = (
        value or 0 for value in nodes.agg(F.sum("size"), F.max("size")).first()
    )
    capacity = total_size / n_shards * (1 + slack)

    assigned = materialize(
        _assign_proportionally(
            nodes.filter(F.col("degree").isNotNull()), [1] * n_shards, seed
        )
    )
    assigned = _propagate_labels(
        assigned, adjacency, n_shards, capacity, max_passes, seed
    )
    assigned, unassigned = _evict_overflow(
        assigned, nodes.filter(F.col("degree").isNull()), n_shards, capacity, seed
    )
    # Assign documents large enough to skew a shard first, so that smaller ones can even out the load.
    is_large = F.col("size") > capacity * _LARGE_NODE_SHARE
    for batch in (
        (unassigned.filter(is_large), unassigned.filter(~is_large))
        if max_size > capacity * _LARGE_NODE_SHARE
        else (unassigned,)
    ):
        assigned = materialize(_balance_shards(assigned, batch, n_shards, seed))

    hashed_nodes = assigned.select(
        "id", "shard", "n_rows", _seeded_id_hash(seed, "slot").alias("lot")
    )
    slots = (
        RunningTotal(by=["shard"], key="lot", weight="n_rows")
        .attach(hashed_nodes)
        .select("id", "shard", "before")
    )
    duplicate_index = (
        F.row_number().over(Window.partitionBy("id").orderBy("content")) - 1
    )
    sharded = df.join(slots, "id").withColumn("slot", F.col("before") + duplicate_index)
    return restore_columns(sharded, documents, "size", "shard", "slot")


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write ``assign_shards`` output to a new directory, as ``shard=<n>/part=<m>`` partitions sorted by slot."""
    parts = sharded.withColumn(
        "part", F.floor(F.col("slot") / rows_per_file)
    ).repartition("shard", "part")
    parts.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(path)


def _propagate_labels(
    assigned: DataFrame,
    adjacency: DataFrame,
    n_shards: int,
    capacity: float,
    max_passes: int,
    seed: int,
) -> DataFrame:
    """Reassign nodes, stopping early if no moves are proposed or none are accepted in two consecutive passes."""
    idle_passes = 0
    for pass_index in range(max_passes):
        proposals = materialize(_propose_moves(assigned, adjacency, pass_index, seed))
        if proposals.isEmpty():
            break
        free_capacity = [
            max(capacity - load, 0.0) for load in _get_shard_loads(assigned, n_shards)
        ]
        moves = materialize(_accept_moves(proposals.filter("may_move"), free_capacity))
        idle_passes = idle_passes + 1 if moves.isEmpty() else 0
        if idle_passes == 2:
            break
        if not idle_passes:
            with_moves = assigned.join(moves, "id", "left")
            assigned = materialize(
                with_moves.select(
                    *_NODE_COLUMNS, F.coalesce("wanted", "shard").alias("shard")
                )
            )
    return assigned


def _propose_moves(
    assigned: DataFrame, adjacency: DataFrame, pass_index: int, seed: int
) -> DataFrame:
    """Return nodes with more neighbours in another shard than in their own, with each move's edge-cut reduction.

    Neighbours that moved simultaneously would just swap shards, so a node may only move towards a higher-ranked one.
    Nodes are ranked by degree in even passes, which co-locates a star in one step, and by seeded hash in odd passes.
    """
    rank = F.struct(
        (F.col("degree") * (1 - pass_index % 2)).alias("degree"), F.col("lot")
    )
    ranked = assigned.withColumn(
        "lot", _seeded_id_hash(seed, f"pass {pass_index}")
    ).withColumn("rank", rank)
    neighbours = ranked.select(F.col("id").alias("neighbour"), "shard", "rank")
    by_target = salted_join(adjacency, neighbours, "neighbour", "id").groupBy(
        "id", F.col("shard").alias("wanted")
    )
    votes = by_target.agg(
        F.count("*").alias("votes"), F.max("rank").alias("leader")
    ).join(ranked, "id")
    best_targets = votes.groupBy("id", "size", "shard", "lot", "rank").agg(
        F.max(F.struct("votes", "leader", "wanted")).alias("best"),
        F.sum(
            F.when(F.col("wanted") == F.col("shard"), F.col("votes")).otherwise(0)
        ).alias("at_home"),
    )
    gain = F.col("best.votes") - F.col("at_home")
    may_move = F.col("best.leader") > F.col("rank")
    proposals = best_targets.select(
        "id",
        "size",
        "shard",
        "lot",
        "best.wanted",
        gain.alias("gain"),
        may_move.alias("may_move"),
    )
    return proposals.filter(F.col("gain") > 0)


def _accept_moves(proposals: DataFrame, free_capacity: Sequence[float]) -> DataFrame:
    """Return ``(id, wanted)`` for the proposals that fit their shard pair's quota, prioritized by gain per byte."""
    prioritized = proposals.withColumn(
        "tier", F.floor(F.log2(F.col("size") / F.col("gain")))
    )
    running_total = RunningTotal(
        by=["shard", "wanted"], tiers=["tier"], key="lot", weight="size"
    )

    flows = proposals.groupBy("shard", "wanted").agg(F.sum("size").alias("asked"))
    pair_window = Window.partitionBy(
        F.least("shard", "wanted"), F.greatest("shard", "wanted")
    )
    flows = flows.withColumn(
        "traded",
        F.when(
            F.count("*").over(pair_window) == 2, F.min("asked").over(pair_window)
        ).otherwise(0),
    )
    excess = F.col("asked") - F.col("traded")
    share = F.coalesce(
        F.try_divide(excess, F.sum(excess).over(Window.partitionBy("wanted"))), F.lit(0)
    )
    quota = F.col("traded") + share * F.lit(list(free_capacity))[F.col("wanted")]
    quotas = flows.select("shard", "wanted", quota.alias("quota"))

    cumulative = running_total.attach(
        prioritized,
        running_total.offsets(prioritized).join(quotas, ["shard", "wanted"]),
    )
    return cumulative.filter(F.col("before") + F.col("size") <= F.col("quota")).select(
        "id", "wanted"
    )


def _evict_overflow(
    assigned: DataFrame,
    unassigned: DataFrame,
    n_shards: int,
    capacity: float,
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    """Unassign the lowest-degree nodes of overloaded shards, since whole-document swaps never balance exactly."""
    if max(_get_shard_loads(assigned, n_shards)) <= capacity:
        return assigned, unassigned
    prioritized = assigned.withColumns(
        {"tier": -F.floor(F.log2("degree")), "lot": _seeded_id_hash(seed, "stay")}
    )
    cumulative = materialize(
        RunningTotal(by=["shard"], tiers=["tier"], key="lot", weight="size").attach(
            prioritized
        )
    )
    fits = F.col("before") + F.col("size") / 2 <= capacity
    return cumulative.filter(fits).select(
        *_NODE_COLUMNS, "shard"
    ), unassigned.unionByName(cumulative.filter(~fits).select(*_NODE_COLUMNS))


def _balance_shards(
    assigned: DataFrame, unassigned: DataFrame, n_shards: int, seed: int
) -> DataFrame:
    """Distribute the ``unassigned`` nodes so that the least-loaded shards reach a common target load."""
    loads = _get_shard_loads(assigned, n_shards)
    unassigned_size = unassigned.agg(F.sum("size")).first()[0] or 0
    target_load = min(
        (unassigned_size + load_sum) / count
        for count, load_sum in enumerate(accumulate(sorted(loads)), 1)
    )
    return assigned.unionByName(
        _assign_proportionally(
            unassigned, [max(target_load - load, 0) for load in loads], seed
        )
    )


def _assign_proportionally(
    nodes: DataFrame, shard_weights: Sequence[float], seed: int
) -> DataFrame:
    """Order nodes by seeded hash and split them into shards sized in proportion to ``shard_weights``."""
    bounds = [
        weight_sum / (sum(shard_weights) or 1)
        for weight_sum in accumulate(shard_weights)
    ]
    cumulative = RunningTotal(by=[], key="lot", weight="size").attach(
        nodes.withColumn("lot", _seeded_id_hash(seed, "pour"))
    )
    midpoint = (F.col("before") + F.col("size") / 2) / F.col("total")
    shard = F.least(
        count_less_or_equal(F.lit(bounds), len(bounds), midpoint),
        F.lit(len(bounds) - 1),
    )
    return cumulative.select(*_NODE_COLUMNS, shard.alias("shard"))


def _get_shard_loads(assigned: DataFrame, n_shards: int) -> list[int]:
    loads = dict(assigned.groupBy("shard").sum("size").collect())
    return [loads.get(shard, 0) for shard in range(n_shards)]


def _seeded_id_hash(seed: int, salt: str) -> Column:
    return F.xxhash64(F.lit(f"{seed} {salt}"), "id")
