"""Seeded sampling without replacement, implemented as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.arrays import bind


def sample_hypergeometric(
    total: Column, marked: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes when drawing ``draws`` of ``total`` items, of which ``marked`` are successes.

    Makes a single pass over the outcomes, deriving each weight from the previous one, and selects one by weighted
    reservoir sampling. Outcomes beyond eight standard deviations from the mean are skipped because their probability
    is negligible at double precision.
    """

    def sample(params: Column) -> Column:
        population, successes, n = (
            params[name].cast("double") for name in ("total", "marked", "draws")
        )
        divisor = F.greatest(population, F.lit(1))
        mean = n * successes / divisor
        margin = 8 * F.sqrt(mean * (1 - successes / divisor) * (1 - n / divisor)) + 12
        min_k = F.greatest(
            F.lit(0),
            params["draws"] + params["marked"] - params["total"],
            F.floor(mean - margin),
        )
        max_k = F.least(params["draws"], params["marked"], F.ceil(mean + margin))

        def make_state(
            weight: Column, total_weight: Column, selected: Column
        ) -> Column:
            return F.struct(
                weight.alias("weight"),
                total_weight.alias("seen"),
                selected.alias("kept"),
            )

        def update_reservoir(acc: Column, k: Column) -> Column:
            total_weight = acc["seen"] + acc["weight"]
            uniform = F.shiftrightunsigned(F.xxhash64(params["seed"], k), 11) / 2.0**53
            pmf_ratio = (
                (successes - k)
                * (n - k)
                / ((k + 1) * (population - successes - n + k + 1))
            )
            selected = F.when(uniform * total_weight < acc["weight"], k).otherwise(
                acc["kept"]
            )
            return make_state(acc["weight"] * pmf_ratio, total_weight, selected)

        return F.aggregate(
            F.sequence(min_k, max_k),
            make_state(F.lit(1.0), F.lit(0.0), min_k),
            update_reservoir,
        )["kept"]

    return bind(
        F.struct(
            total.alias("total"),
            marked.alias("marked"),
            draws.alias("draws"),
            seed.alias("seed"),
        ),
        sample,
    )


def sample_multivariate_hypergeometric(
    cum_counts: Column, draws: Column, seed: Column
) -> Column:
    """Sample ``draws`` items from several categories. Input and output counts are cumulative and start at 0.

    The draws are split between the two halves of the categories, then recursively within each half.
    """
    n_categories = F.size(cum_counts) - 1

    def split_draws(cum_draws: Column, level: Column) -> Column:
        def count_items_before(position: Column) -> Column:
            return cum_counts[
                F.least(position * F.pow(2, level).cast("int"), n_categories)
            ]

        def count_draws_before(position: Column) -> Column:
            start = cum_draws[F.shiftright(position, 1)]
            end = cum_draws[F.shiftright(position + 1, 1)]
            low, mid, high = (
                count_items_before(position + step) for step in (-1, 0, 1)
            )
            left_draws = sample_hypergeometric(
                high - low, mid - low, end - start, F.xxhash64(seed, level, position)
            )
            return start + F.when(position % 2 == 1, left_draws).otherwise(0)

        return F.transform(
            F.sequence(F.lit(0), 2 * F.size(cum_draws) - 2), count_draws_before
        )

    levels = F.sequence(F.length(F.bin(n_categories)) - 1, F.lit(0), F.lit(-1))
    return F.slice(
        F.aggregate(levels, F.array(F.lit(0), draws).cast("array<long>"), split_draws),
        1,
        n_categories + 1,
    )


def sample_shard_quotas(counts_df: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Randomly allocate items to shards whose sizes differ by at most one, and return ``(shard, kind, quota)``.

    ``counts_df(running)`` is a single row of cumulative counts per category. Each node of a binary tree over the
    shards samples its left child's share and assigns the remainder to its right child. The quotas have the same
    distribution as shuffling all items and splitting them, and sum exactly to each category's count.
    """
    nodes = counts_df.select(
        F.lit(0).alias("shard"), F.lit(n_shards).alias("width"), "running"
    )
    shard, width, cum_counts, cum_draws = map(
        F.col, ("shard", "width", "running", "drawn")
    )
    left_width = F.shiftright(width, 1)
    draws = F.expr("element_at(running, -1) * shiftright(width, 1) DIV width")
    left_counts = sample_multivariate_hypergeometric(
        cum_counts, draws, F.xxhash64(F.lit(seed), shard, width)
    )
    right_counts = F.zip_with(cum_counts, cum_draws, lambda total, drawn: total - drawn)
    children = F.stack(
        F.lit(2),
        shard,
        left_width,
        cum_draws,
        shard + left_width,
        width - left_width,
        right_counts,
    )
    for _ in range((n_shards - 1).bit_length()):
        nodes = (
            nodes.withColumn("drawn", left_counts)
            .select(children.alias(*nodes.columns))
            .filter(width > 0)
        )
    upper_bounds = F.slice(cum_counts, 2, F.size(cum_counts))
    quotas = F.transform(
        upper_bounds, lambda upper_bound, category: upper_bound - cum_counts[category]
    )
    return nodes.select(shard, F.posexplode(quotas).alias("kind", "quota"))
