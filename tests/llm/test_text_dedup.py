"""Test b-bit MinHash deduplication against brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendscope.llm import lookups, text_dedup
from lendscope.llm.minhash import BBitMinHash
from lendscope.llm.text_dedup import drop_near_duplicates, find_near_duplicates
from lendscope.runtime import create_local_df
from tests.llm.support import (
    find_connected_components,
    make_documents,
    extra_columns_preserved,
    prose,
    shingles,
    with_conflicting_columns,
    words,
)


def apply_random_edits(original: list[str], n_edits: int, rng: Random) -> str:
    edit_positions = set(rng.sample(range(len(original)), n_edits))
    return " ".join(
        f"edit{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(original)
    )


def make_edge_case_texts() -> list[str | None]:
    rng = Random(3)
    base_words = words("base", 150)
    chain_words = words("drift", 400)
    return [
        # A large cluster with similarities above and below the threshold, and a dense cluster that nearly matches it.
        *(apply_random_edits(base_words, rng.randint(1, 4), rng) for _ in range(90)),
        *(" ".join([*base_words[:128], *words("tail", 21), str(n)]) for n in range(30)),
        # A transitive chain of near-duplicates whose endpoints share no shingles.
        *(" ".join(chain_words[start : start + 150]) for start in range(0, 250, 10)),
        # A passage that many texts share without being duplicates.
        *(f"{prose('passage', 80)} {prose(n, 12)}" for n in range(40)),
        # A Jaccard similarity of 17/20 is exactly at the threshold, and 16/19 is just below it.
        *(" ".join(words("at", 24)[:n]) for n in (21, 24)),
        *(" ".join(words("below", 23)[:n]) for n in (20, 23)),
        # Very long texts that match throughout, or only in their first half.
        prose("long", 30_000),
        prose("long", 30_000) + " end",
        prose("long", 15_000) + " " + prose("other", 15_000),
        *[prose("copy", 40)] * 100,
        *(
            "Two  WORDS",
            "two\twords\n",
            "words two",
            "Ä",
            "ä",
            "ha " * 9,
            "ha " * 50,
            "",
            " \n",
            None,
            None,
        ),
    ]


def test_clusters_match_brute_force_with_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    texts = make_edge_case_texts()
    texts = dict(zip(Random(4).sample(range(-50, 5000), len(texts)), texts))
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    overlaps = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        for a, b in combinations(shingle_sets, 2)
    }
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n and 100 * n >= 85 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    expected = [
        (node, len(shingle_sets[node]), root, node == root)
        for node, root in find_connected_components(shingle_sets, edges).items()
    ]
    result_df = find_near_duplicates(
        make_documents(spark, texts.items()), threshold=0.85, block_rows=8
    )
    assert sorted(result_df.collect()) == sorted(expected)


def test_pages_sharing_a_template_are_pruned_before_exact_comparison(
    spark, monkeypatch
):
    original_confirm = text_dedup._confirmed_links
    compared_ids = set()

    def confirm_spy(candidates, *args):
        compared_ids.update(row.id for row in candidates.collect())
        return original_confirm(candidates, *args)

    monkeypatch.setattr(text_dedup, "_confirmed_links", confirm_spy)
    pages = [f"{prose('template', 100)} {prose(n, 11 + n % 3)}" for n in range(200)]
    result_df = find_near_duplicates(
        make_documents(spark, enumerate([*pages, pages[7] + " again"])),
        0.85,
        block_rows=50,
    )
    assert [row[::2] for row in result_df.filter("NOT kept").collect()] == [(200, 7)]
    assert compared_ids == {7, 200}


def test_drop_near_duplicates_handles_null_and_duplicate_ids_and_preserves_columns(
    spark,
):
    text_a, text_b = prose(1, 100), prose(2, 100)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a + " more"),
        (3, text_b),
        (None, text_b),
        (None, text_b),
        (4, None),
        (5, None),
    ]
    documents = with_conflicting_columns(
        make_documents(spark, [*rows, (2, ""), (2, None)])
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        0,
        1,
        3,
        4,
        5,
    ]
    assert deduplicated_df.columns == documents.columns and extra_columns_preserved(
        deduplicated_df
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_corrected_jaccard_estimate_is_unbiased_and_matches_in_spark(spark, bits):
    minhash = BBitMinHash(0.8, bits=bits)
    rng = np.random.default_rng(0)
    for overlap in (0, 100, 160):
        hashes = rng.integers(1 << 64, size=(200, 200), dtype=np.uint64)
        size = 100 + overlap // 2
        left, right = (
            np.stack([minhash.sketch(s)[0] for s in side])
            for side in (hashes[:, :size], hashes[:, -size:])
        )
        estimates = minhash.estimate_table(left, right).diagonal()
        assert left.shape[1] * 64 == 256 * bits
        assert estimates.mean() == pytest.approx(overlap / 200, abs=0.015)
    assert estimates.min() >= minhash.least_estimate > 0.6
    pairs = create_local_df(
        spark, zip(left.tolist(), right.tolist()), "a array<long>, b array<long>"
    )
    assert [
        row[0]
        for row in pairs.select(minhash.estimate(F.col("a"), F.col("b"))).collect()
    ] == estimates.tolist()


def test_pairs_at_threshold_share_an_lsh_band():
    minhash = BBitMinHash(0.8)
    rng = np.random.default_rng(1)
    for hashes in rng.integers(1 << 64, size=(2000, 50), dtype=np.uint64):
        assert np.intersect1d(
            minhash.sketch(hashes[:45])[1], minhash.sketch(hashes[5:])[1]
        ).size
