"""Test broadcast and Bloom filter lookups against plain set membership."""

import pytest
from pyspark.sql import functions as F

from lendscope.llm import lookups
from lendscope.llm.lookups import Lookup
from lendscope.runtime import create_local_df

LIMITS = {"broadcast": (1 << 20, 1), "filtered": (0, 64), "full filter": (0, 1)}


@pytest.fixture(params=LIMITS.values(), ids=LIMITS)
def any_limits(request, monkeypatch):
    for name, value in zip(["BROADCAST_BYTES", "FILTER_WORDS"], request.param):
        monkeypatch.setattr(lookups, name, value)


def test_handles_null_duplicate_and_mixed_type_keys_with_conflicting_columns(
    spark, any_limits
):
    lookup_keys = [*range(-300, 300, 2), None]
    keys = [*range(-400, 400), 2, 3, None, 1 << 40]
    lookup = Lookup.of(
        create_local_df(
            spark, [(key, "found") for key in lookup_keys], "key int, value string"
        ),
        "key",
    )
    input_df = create_local_df(
        spark, [("a", key, "b") for key in keys], "word string, key long, bits string"
    )

    expected_matched = [
        (key, "a", "b", "found")
        for key in keys
        if key in lookup_keys and key is not None
    ]
    assert sorted(lookup.join(input_df).collect()) == sorted(expected_matched)
    expected_unmatched = [("a", key, "b") for key in keys if key not in lookup_keys]
    assert sorted(lookup.exclude(input_df).collect()) == sorted(expected_unmatched)


def test_exclude_uses_null_safe_equality_on_composite_keys(spark, any_limits):
    pairs = [(1, "x"), (None, "y"), (1, "y"), (None, "x"), (None, None)]
    lookup_df, input_df = (
        create_local_df(spark, rows, "a long, b string") for rows in (pairs[:2], pairs)
    )
    assert set(
        map(tuple, Lookup.of(lookup_df, "a", "b").exclude(input_df).collect())
    ) == set(pairs[2:])


def test_bounded_bloom_filter_drops_most_unmatched_rows_before_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookups, "FILTER_WORDS", 1024)
    lookup = Lookup.of(spark.range(10_000), "id")
    pass_counts = dict(
        lookup._sifted(spark.range(110_000), "left_semi")
        .groupBy(F.col("id") < 10_000)
        .count()
        .collect()
    )
    assert lookup.bloom.count() <= 1024
    assert pass_counts[True] == 10_000 and pass_counts[False] < 8_000
