"""Test connected components, running totals and shingling against reference implementations."""

from itertools import accumulate, pairwise
from random import Random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendscope.llm.components import connected_components
from lendscope.llm.running_totals import RunningTotal
from lendscope.llm.shingles import (
    plain_words,
    shingle_hashes,
    shingle_set,
    spaced_words,
)
from lendscope.llm.tiles import min_connected_ids
from lendscope.runtime import create_local_df
from tests.llm.support import find_connected_components, shingles
from tests.support import settings


def test_connected_components_handles_chains_stars_and_degenerate_edges(spark):
    chain = Random(1).sample(range(-20, 20), 40)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(100, 400)),
        (50, 51),
        (51, 50),
        (60, 60),
    ]
    result_df = connected_components(
        create_local_df(spark, [*edges, (None, 50)], "a long, b long")
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(result_df.collect()) == sorted(
        (node, min_id) for node, min_id in expected.items() if node != min_id
    )


@given(
    st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))),
    st.permutations(range(100, 120)),
)
def test_min_connected_ids_matches_reference(pairs, ids):
    left, right = np.array(pairs, np.int64).reshape(-1, 2).T
    expected = find_connected_components(ids, [(ids[a], ids[b]) for a, b in pairs])
    assert min_connected_ids(np.array(ids), left, right).tolist() == [
        expected[node] for node in ids
    ]


def test_running_totals_follow_sort_key_regardless_of_partition_count(spark):
    df = spark.range(500).select(
        (F.col("id") % 3 == 0).alias("hot"), F.xxhash64("id").alias("lot"), "id"
    )
    for n_partitions in ("2", "37"):
        with settings(spark, {"spark.sql.shuffle.partitions": n_partitions}):
            result_pdf = (
                RunningTotal(by=["hot"], key="lot", weight="id").attach(df).toPandas()
            )
        for _, group in result_pdf.sort_values("lot").groupby("hot"):
            assert (group.before + group.id).tolist() == list(accumulate(group.id))
            assert set(group.total) == {group.id.sum()}


@given(st.none() | st.text("aAbÄä \t\n\x0b\x0c\r\x1c\xa0", max_size=60))
def test_shingle_set_and_hash_count_match_reference(text):
    tokens = spaced_words(text)
    assert {
        tuple(word.decode() for word in shingle) for shingle in shingle_set(tokens, 5)
    } == shingles(text)
    assert len(shingle_hashes(tokens, 5)) == len(shingles(text))


def test_plain_words_lowercases_and_strips_punctuation():
    assert [word.decode() for word in plain_words("¿Qué TAL,\xa0“Ñu”—2?")] == [
        "qué",
        "tal",
        "ñu",
        "2",
    ]
