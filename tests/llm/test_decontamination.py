"""Test containment search against a brute-force all-pairs comparison, using synthetic benchmark items."""

from random import Random

from lendscope.llm.decontamination import (
    bin_width,
    drop_contaminated,
    find_contamination,
)
from lendscope.runtime import create_local_df
from tests.llm.support import (
    make_documents,
    extra_columns_preserved,
    prose,
    shingles,
    with_conflicting_columns,
    words,
)


def make_benchmark(spark, rows):
    return create_local_df(spark, rows, "item_id long, text string")


def test_find_contamination_matches_brute_force_across_sizes_and_blocks(spark):
    rng = Random(5)
    items = {
        n: words(f"item {n}", rng.choice([5, 6, 9, 14, 30, 70, 300])) for n in range(60)
    }
    texts = {}
    for doc_id in range(240):
        item, filler = items[doc_id % 60], words(
            doc_id, rng.choice([0, 10, 200, 3000, 20_000])
        )
        # Split a full or truncated item into two overlapping halves, one at each end of the document.
        leaked = item[
            : len(item) - rng.choice([0, 0, 1, 2, len(item) // 5, len(item) // 2])
        ]
        texts[doc_id] = " ".join(
            [*leaked[: len(leaked) // 2 + 4], *filler, *leaked[len(leaked) // 2 :]]
        )

    item_shingles, expected = {
        n: shingles(" ".join(item)) for n, item in items.items()
    }, []
    for doc_id, doc_shingles in (
        (doc_id, shingles(text)) for doc_id, text in texts.items()
    ):
        counts = (
            (n, len(item & doc_shingles), len(item))
            for n, item in item_shingles.items()
        )
        expected += [
            (doc_id, n, overlap, size, overlap / size)
            for n, overlap, size in counts
            if 5 * overlap >= 4 * size
        ]
    benchmark_df = make_benchmark(
        spark, [(n, " ".join(item)) for n, item in items.items()]
    )
    matches_df = find_contamination(
        make_documents(spark, texts.items()), benchmark_df, block_bytes=12_000
    )
    assert sorted(matches_df.collect()) == expected
    assert 100 < len(expected) < 240 and any(row[-1] == 0.8 for row in expected)


def test_shared_boilerplate_is_not_flagged_as_contamination(spark):
    boilerplate = "which of the following statements is true"
    items = [(n, f"{boilerplate} {prose(f'item {n}', 20)}") for n in range(2000)]
    texts = [
        f"{prose(n, 50)} {items[n][1] if n % 100 == 0 else boilerplate}"
        for n in range(300)
    ]
    matches_df = find_contamination(
        make_documents(spark, enumerate(texts)), make_benchmark(spark, items)
    )
    assert sorted(row[:2] for row in matches_df.collect()) == [
        (0, 0),
        (100, 100),
        (200, 200),
    ]


def test_bin_width_decreases_with_document_size_and_increases_with_item_size():
    assert bin_width(15, 4, 0.8) < bin_width(10, 4, 0.8) < bin_width(10, 7, 0.8)
    assert bin_width(3, 7, 0.8) is None


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    question = "What is the colour of the third moon?"
    items = [
        (1, question),
        (1, question),
        (2, "yes"),
        (3, ""),
        (4, None),
        (5, "?!"),
        (None, prose("unnamed", 9)),
    ]
    contaminated = [
        (1, "So: “WHAT is the colour,\nof the third moon”"),
        (None, question),
        (2, "Yes."),
        (2, "Yes."),
    ]
    clean = [(1, prose(1, 30)), (None, "yes and no"), (4, None), (5, ""), (6, "?!")]
    documents_df = with_conflicting_columns(
        make_documents(spark, [*contaminated, (3, prose("unnamed", 9)), *clean])
    )
    benchmark_df = with_conflicting_columns(make_benchmark(spark, items))

    pairs = [
        row[:2] for row in find_contamination(documents_df, benchmark_df).collect()
    ]
    assert sorted(pairs, key=repr) == [(1, 1), (2, 2), (2, 2), (3, None), (None, 1)]
    decontaminated_df = drop_contaminated(documents_df, benchmark_df)
    assert sorted((row[:2] for row in decontaminated_df.collect()), key=repr) == sorted(
        clean, key=repr
    )
    assert (
        decontaminated_df.columns == documents_df.columns
        and extra_columns_preserved(decontaminated_df)
    )


def test_handles_empty_tables(spark):
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark(spark, [(1, "a b")])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents(spark, [(1, "a b")]), make_benchmark(spark, [])
        ).count()
        == 1
    )
