"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source's documents are ordered by a seeded hash, repeated as needed to reach its target, and split into
equal-length blocks. A splitting tree allocates each source's exact block count across the output shards. Each shard
then takes a contiguous range of the source's permuted blocks and shuffles its rows. This makes every shard an unbiased
sample of the mix while allocating only counts and avoiding a global sort of the corpus.

Everything runs as DataFrame operations, with no collect to the driver. The plan holds one number per source and shard.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.arrays import count_less_or_equal
from lendscope.llm.frames import stash_columns, restore_columns
from lendscope.llm.hypergeometric import sample_shard_quotas
from lendscope.llm.running_totals import RunningTotal
from lendscope.sources.scratch import materialize

_WORD = r"[^\x20\x09-\x0D]+"
# A prime larger than any block count, so multiplying by it modulo the count permutes the block indices.
_STRIDE = 2_870_177_450_012_600_261


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a weighted mix of sources.

    Attributes:
        weights: Weights by source name; unlisted sources get 0. A sequence is instead assigned cyclically
            to the sources in code point order, with the null source last.
        budget: The target word count of the mix, as a multiple of the corpus word count.
        max_epochs: The maximum number of passes over a source. Any excess is redistributed to the others by weight.
        block_words: The size in words of each block of consecutive documents assigned to the same shard.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 1.0
    n_shards: int = 16
    block_words: int = 2048
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            min(weights, default=-1) < 0
            or min(self.budget, self.max_epochs, self.n_shards, self.block_words) <= 0
        ):
            raise ValueError(
                "Give weights that are not negative, and a positive budget, epochs, shards and blocks."
            )


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Add columns to ``documents(doc_id, text, source)`` describing how each row is sampled into the mix.

    ``size`` is the row's word count, and ``source_size`` and ``target`` are its source's total and target word counts.
    ``shards`` lists the shard of each sampled copy, and ``taken`` is the total word count of those copies. Documents
    are never split, so a source misses its target by at most half a document. Ties are broken by a seeded hash, so
    results are deterministic.

    Text that is null or has no words has size 0 and is never sampled. Null is treated as its own source. Duplicate
    rows and rows with a null id each count as a document. Empty input produces empty output. Other columns are
    preserved unless an added column has the same name.
    """
    plan_df = _build_plan(documents, config).withColumn(
        "taken", F.col("size") * F.size("shards")
    )
    return restore_columns(
        plan_df, documents, "size", "source_size", "target", "taken", "shards"
    )


def mix_sources(
    documents: DataFrame, config: MixConfig, include_metadata: bool = True
) -> DataFrame:
    """Return the mixed corpus, with one row per document copy sampled by ``plan_mix``, shuffled within each shard.

    If ``include_metadata`` is set, appends ``shard``, ``epoch`` and ``shuffle_key`` (the sort key within a shard).
    Each shard is split across partitions by the high bits of that key, so it does not have to fit in a single task.
    """
    sampled_df = _build_plan(documents, config).select(
        "*", F.posexplode("shards").alias("epoch", "shard")
    )
    keyed_df = sampled_df.withColumn(
        "shuffle_key", F.xxhash64("source", "before", "epoch", F.lit(config.seed))
    )
    shuffled_df = keyed_df.repartition(
        "shard", F.shiftright("shuffle_key", 52)
    ).sortWithinPartitions("shard", "shuffle_key")
    return restore_columns(
        shuffled_df,
        documents,
        *(["shard", "epoch", "shuffle_key"] if include_metadata else []),
    )


def _build_plan(documents: DataFrame, config: MixConfig) -> DataFrame:
    word_count = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    sort_key = F.xxhash64(F.lit(config.seed), "doc_id", "text")
    keyed_df = stash_columns(
        documents, source=_source_key(F.col("source")), size=word_count, lot=sort_key
    )
    running_total = RunningTotal(by=["source"], key="lot", weight="size")
    offsets = materialize(
        running_total.offsets(keyed_df).withColumnRenamed("total", "source_size")
    )
    sources = materialize(
        _compute_source_targets(
            offsets.select("source", "source_size").distinct(), config
        )
    )
    allocations = materialize(
        sources.join(_compute_shard_boundaries(sources, config), "kind").select(
            "source", "target", "blocks", "ends"
        )
    )
    positioned_df = running_total.attach(keyed_df, offsets.join(allocations, "source"))

    def find_shard(position: Column) -> Column:
        block = F.floor(position / config.block_words).cast("decimal(19, 0)")
        permuted = F.pmod(
            block * _STRIDE + F.xxhash64(F.lit(config.seed), "source"), F.col("blocks")
        ).cast("long")
        return count_less_or_equal(F.col("ends"), config.n_shards, permuted)

    # Position each copy of a document by the word offset of its midpoint, with the source repeated once per epoch.
    epochs = F.sequence(F.lit(0), F.lit(math.ceil(config.max_epochs) - 1))
    midpoints = F.transform(
        epochs,
        lambda epoch: epoch * F.col("source_size")
        + F.col("before")
        + F.col("size") / 2,
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (midpoint < F.col("target")) & (F.col("size") > 0)
    )
    return positioned_df.withColumn(
        "shards", F.transform(sampled_midpoints, find_shard)
    )


def _source_key(source: Column) -> Column:
    """Return a non-null key that sorts sources by code point, with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def _compute_source_targets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's index (``kind``), target word count (``target``) and block quota (``blocks``).

    Uses water-filling: each target is ``min(cap, level * weight)``, and sources reach their caps in order of
    ``cap / weight``. Assuming the wrong number of capped sources underestimates the level, so the maximum is correct.
    """
    if isinstance(config.weights, Mapping):
        source_keys = F.array(*(_source_key(F.lit(name)) for name in config.weights))
        weights_by_source = F.map_from_arrays(
            source_keys, F.lit([float(value) for value in config.weights.values()])
        )
        weight = F.coalesce(
            F.try_element_at(weights_by_source, F.col("source")), F.lit(0.0)
        )
    else:
        weight = F.lit([float(value) for value in config.weights])[
            F.col("kind") % len(config.weights)
        ]
    cap = F.col("source_size") * float(config.max_epochs)
    global_window = Window.partitionBy()
    indexed_df = sizes.withColumn(
        "kind", F.row_number().over(Window.orderBy("source")) - 1
    ).withColumn("weight", weight)

    effective_cap = F.when(F.col("weight") > 0, cap).otherwise(0)
    cap_order = F.struct(F.try_divide(cap, F.col("weight")), "kind")
    capped_words = F.sum(effective_cap).over(Window.orderBy(cap_order)) - effective_cap
    remaining_budget = (
        F.sum("source_size").over(global_window) * config.budget - capped_words
    )
    levels = indexed_df.withColumn(
        "level",
        F.try_divide(
            remaining_budget, F.sum("weight").over(Window.orderBy(cap_order.desc()))
        ),
    )
    target = F.least(
        cap, F.coalesce(F.max("level").over(global_window), F.lit(0)) * F.col("weight")
    )
    targets = levels.select("source", "kind", target.alias("target"))
    return targets.withColumn("blocks", F.ceil(F.col("target") / config.block_words))


def _compute_shard_boundaries(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``(kind, ends)``, where ``ends`` holds each shard's end offset into the source's permuted blocks."""
    cumulative_df = sources.select(
        F.sum("blocks").over(Window.orderBy("kind")).alias("upto")
    )
    counts_df = cumulative_df.agg(
        F.array_prepend(
            F.sort_array(F.collect_list("upto")), F.lit(0).cast("long")
        ).alias("running")
    )
    quotas = sample_shard_quotas(counts_df, config.n_shards, config.seed)
    boundaries = quotas.withColumn(
        "end", F.sum("quota").over(Window.partitionBy("kind").orderBy("shard"))
    )
    return boundaries.groupBy("kind").agg(
        F.sort_array(F.collect_list("end")).alias("ends")
    )
