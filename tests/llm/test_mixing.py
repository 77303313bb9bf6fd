"""Test source mixing against reference targets and shard quota sampling against the hypergeometric distribution."""

from collections import Counter
from itertools import cycle
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendscope.llm.hypergeometric import sample_hypergeometric, sample_shard_quotas
from lendscope.llm.jobs import TRAINING_MIX, source_mix
from lendscope.llm.mixing import MixConfig, mix_sources, plan_mix
from lendscope.runtime import create_local_df
from tests.llm.support import extra_columns_preserved, with_conflicting_columns
from tests.support import read_pandas, settings


def make_documents_with_source(spark, rows):
    return create_local_df(
        spark, rows, "doc_id long, text string, source string"
    ).repartition(3)


def compute_expected_targets(sizes: dict) -> dict:
    """Allocate 150% of the total size by weight, capping each source at twice its size and reallocating the excess."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    capped = {}
    while True:
        remaining, uncapped = (
            1.5 * sum(sizes.values()) - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        targets = {
            source: remaining
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_targets_are_met(rows):
    by_source = {
        source: [row for row in rows if row.source == source]
        for source in {row.source for row in rows}
    }
    sizes = {
        source: sum(len((row.text or "").encode().split()) for row in group)
        for source, group in by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        group = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in group
        )
        assert (
            abs(sum(row.taken for row in group) - target)
            <= max(row.size for row in group) / 2
        )
        epoch_counts = {len(row.shards) for row in group if row.size}
        assert epoch_counts <= {0, 1} or epoch_counts <= {1, 2}
    assert all(row.taken == row.size * len(row.shards) for row in rows)


def test_every_source_meets_its_target(spark, small_dir):
    plan = source_mix(spark, small_dir).toPandas()
    rows = plan.merge(read_pandas(small_dir, "documents"), validate="1:1", how="outer")
    assert_targets_are_met(list(rows.itertuples()))
    assert set(rows.shards.explode().dropna()) == set(range(16))


def test_mixing_edge_case_rows_is_independent_of_partitioning(spark):
    sources = ["hot"] * 6 + [None, "", "B", "a", "ｚ", "😀"]
    rows = [(n, "w\xa0w\t" * (n % 17), sources[n % len(sources)]) for n in range(400)]
    rows += [
        rows[1],
        rows[1],
        (None, "a b", "a"),
        (500, None, "mute"),
        (501, " ", "mute"),
        (502, "w " * 9000, "hot"),
    ]
    documents = with_conflicting_columns(make_documents_with_source(spark, rows))
    plan_df = plan_mix(documents, TRAINING_MIX)
    plan_rows = plan_df.collect()
    assert len(plan_rows) == len(rows) and extra_columns_preserved(
        plan_df, "size", "target"
    )
    assert_targets_are_met(plan_rows)

    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        mixed_rows = mix_sources(documents.repartition(5), TRAINING_MIX).collect()
    expected = Counter(
        (row.doc_id, shard, epoch)
        for row in plan_rows
        for epoch, shard in enumerate(row.shards)
    )
    assert Counter((row.doc_id, row.shard, row.epoch) for row in mixed_rows) == expected


def test_each_shard_matches_named_weights_and_is_shuffled(spark):
    documents = make_documents_with_source(
        spark, [(n, "one two", ["web", "code", "spam"][n % 3]) for n in range(9000)]
    )
    mixed_df = mix_sources(
        documents,
        MixConfig({"web": 3, "code": 1}, budget=0.4, n_shards=3, block_words=2),
    )
    rows = mixed_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert (
        rows.source.value_counts().to_dict() == {"web": 2700, "code": 900}
        and rows.doc_id.is_unique
    )
    for _, shard in rows.groupby("shard"):
        assert len(shard) == 1200 and (shard.source == "web").mean() == pytest.approx(
            0.75, abs=0.04
        )
        assert all(
            partition.shuffle_key.is_monotonic_increasing
            for _, partition in shard.groupby("task")
        )
        assert abs(np.corrcoef(shard.doc_id, shard.shuffle_key)[0, 1]) < 0.1


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(make_documents_with_source(spark, []), TRAINING_MIX).collect() == []
    )


def test_samples_follow_hypergeometric_distribution(spark):
    def draw_samples(population, successes, n_draws, n_samples):
        sample_col = sample_hypergeometric(
            *(F.lit(x).cast("long") for x in (population, successes, n_draws)),
            F.col("id"),
        )
        return spark.range(n_samples).select(sample_col).toArrow()[0].to_numpy()

    expected_pmf = [comb(7, k) * comb(13, 15 - k) / comb(20, 15) for k in range(8)]
    np.testing.assert_allclose(
        np.bincount(draw_samples(20, 7, 15, 20_000)) / 20_000, expected_pmf, atol=0.012
    )
    samples = draw_samples(10**8, 3 * 10**7, 5 * 10**7, 100)
    stddev = (5e7 * 0.3 * 0.7 * 0.5) ** 0.5
    assert samples.mean() == pytest.approx(
        1.5e7, abs=0.4 * stddev
    ) and samples.std() == pytest.approx(stddev, 0.25)


@pytest.mark.parametrize("n_shards", [1, 200])
def test_shard_quotas_preserve_totals_and_match_random_shuffle_variance(
    spark, n_shards
):
    block_counts = [6000, 0, 1, 14_000, 30]
    cumulative_df = create_local_df(
        spark, [(np.cumsum([0, *block_counts]).tolist(),)], "running array<long>"
    )
    quotas = (
        sample_shard_quotas(cumulative_df, n_shards, seed=1)
        .toPandas()
        .pivot(index="shard", columns="kind", values="quota")
    )
    assert (
        list(quotas.index) == list(range(n_shards))
        and quotas.sum().tolist() == block_counts
    )
    assert quotas.min(axis=None) >= 0 and np.ptp(quotas.sum(axis=1)) <= 1
    assert quotas[0].std(ddof=0) == pytest.approx(
        (100 * 0.3 * 0.7) ** 0.5 * (n_shards > 1), rel=0.2
    )
