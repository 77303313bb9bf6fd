"""Benchmark contamination detection using size-partitioned MinHash containment search.

A short item has very low Jaccard similarity with a long document that contains it, so no single signature length
suits all sizes. As in LSH Ensemble (Zhu et al., 2016), documents and items are partitioned by set size, and the
signature length for each pair of partitions is derived from its size bounds. Signatures use one-permutation
hashing (Li et al., 2012): the hash range is split into bins and each bin keeps its minimum, so a signature of any
length takes one pass. Items that share a bin minimum with a document become candidates, which are filtered on
all their shingle hashes and then verified against the actual words.

Items are broadcast in blocks of bounded size. Documents are only scanned, never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.frames import stash_columns, restore_columns
from lendscope.llm.lookups import Lookup
from lendscope.llm.running_totals import RunningTotal
from lendscope.llm.shingles import (
    SHINGLE_WORDS,
    hashed_shingles,
    plain_words,
    shingle_hashes,
    shingle_set,
)
from lendscope.operators.unions import union_all
from lendscope.sources.scratch import materialize

# False negative rate for an item whose containment is exactly at the threshold.
MISS_RATE = 1e-6
BLOCK_BYTES = 16 << 20

# Maps each item size partition to (sorted shingle hashes, adjacent-hash XORs, item row indices).
_Index = dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``(doc_id, item_id, shared_shingles, item_shingles, containment)`` for each item found in a document.

    An item in ``benchmark_df(item_id, text)`` matches a row of ``documents_df(doc_id, text)`` if the fraction of
    its ``shingle_size``-word shingles found anywhere in the document is at least ``threshold``. Case and
    punctuation are ignored.

    Texts that are null or contain no words never match. An item shorter than ``shingle_size`` only matches a
    document consisting of exactly the same words. Items are deduplicated, but duplicate documents are each
    reported. Null ids are passed through, and other columns are ignored. If either input is empty, so is the result.

    Args:
        block_bytes: Bytes of item text to index and broadcast at a time. Each block requires one document scan.
    """
    matches_df = _find_matches(
        documents_df, benchmark_df, threshold, shingle_size, block_bytes
    ).drop("text_hash")
    return matches_df.withColumn(
        "containment", F.col("shared_shingles") / F.col("item_shingles")
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = SHINGLE_WORDS,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` matches. Uncontaminated rows with the same id are kept."""
    matches_df = _find_matches(
        documents_df, benchmark_df, threshold, shingle_size, BLOCK_BYTES
    )
    contaminated = Lookup.of(
        matches_df.select("doc_id", "text_hash").distinct(), "doc_id", "text_hash"
    )
    return restore_columns(
        contaminated.exclude(
            stash_columns(
                documents_df, doc_id=F.col("doc_id"), text_hash=F.xxhash64("text")
            )
        ),
        documents_df,
    )


def bin_width(
    document_partition: int, item_partition: int, threshold: float
) -> int | None:
    """Return the largest bin width (shortest signature) that meets ``MISS_RATE`` for two size partitions.

    Partition ``p`` holds sets of ``2^(p-1)`` to ``2^p - 1`` shingles. Return None if the documents are too small
    to contain the items.
    """
    min_overlap = math.ceil(Fraction(str(threshold)) * 2 ** (item_partition - 1))
    if min_overlap >= 2**document_partition:
        return None
    max_union_size = 2**document_partition + 2**item_partition - min_overlap
    for bits in range(1, 64):
        load_factor = max_union_size / 2**bits
        bin_min_probability = -math.expm1(-load_factor) / load_factor
        if (1 - bin_min_probability) ** min_overlap <= MISS_RATE:
            return 1 << (64 - bits)
    return 1


def _adjacent_hash_xors(hashes: np.ndarray) -> np.ndarray:
    """XOR each sorted hash with its predecessor.

    A hash is the minimum of its bin if and only if this XOR is at least the bin width, so the result encodes
    the signatures of all lengths.
    """
    xors = np.full_like(hashes, np.iinfo(np.uint64).max)
    xors[1:] = hashes[1:] ^ hashes[:-1]
    return xors


def _find_matches(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    threshold: float,
    shingle_size: int,
    block_bytes: int,
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie in (0, 1].")
    items_df = materialize(_build_item_blocks(benchmark_df, shingle_size, block_bytes))
    match_dfs = []
    for block_id in sorted(
        row.block for row in items_df.select("block").distinct().collect()
    ) or [0]:
        block = items_df.filter(F.col("block") == block_id).toArrow().combine_chunks()
        broadcast_block = documents_df.sparkSession.sparkContext.broadcast(
            (_build_index(block), block)
        )
        matches = F.inline(
            _make_search_udf(broadcast_block, threshold, shingle_size)("text")
        )
        match_dfs.append(
            materialize(
                documents_df.select(
                    "doc_id", F.xxhash64("text").alias("text_hash"), matches
                )
            )
        )
        broadcast_block.unpersist()
    return union_all(match_dfs)


def _build_item_blocks(
    benchmark_df: DataFrame, shingle_size: int, block_bytes: int
) -> DataFrame:
    """Deduplicate items, hash their shingles, and assign blocks that exceed ``block_bytes`` by at most one item."""
    items_df = (
        benchmark_df.select(F.col("item_id").cast("long"), "text")
        .filter(F.length("text") > 0)
        .distinct()
    )
    sized_df = items_df.withColumns(
        {"bytes": F.octet_length("text"), "lot": F.xxhash64("item_id", "text")}
    )
    offsets_df = RunningTotal(by=[], key="lot", weight="bytes").attach(sized_df)
    block_id = F.floor(F.col("before") / block_bytes)
    return offsets_df.select(
        block_id.alias("block"),
        "item_id",
        "text",
        hashed_shingles("text", plain_words, shingle_size),
    )


def _build_index(block: pa.Table) -> _Index:
    partitions: dict[int, list] = {}
    for row, hash_list in enumerate(block["hashes"]):
        hashes = hash_list.values.to_numpy().view(np.uint64)
        if len(hashes):
            entries = (
                hashes,
                _adjacent_hash_xors(hashes),
                np.full(len(hashes), row, np.int32),
            )
            partitions.setdefault(len(hashes).bit_length(), []).append(entries)
    index = {}
    for partition, partition_entries in partitions.items():
        hashes, xors, rows = map(np.concatenate, zip(*partition_entries))
        order = hashes.argsort()
        index[partition] = hashes[order], xors[order], rows[order]
    return index


def _find_candidates(doc_hashes: np.ndarray, index: _Index, get_bin_width) -> set[int]:
    """Return the row indices of items that share a bin minimum with the document at the same signature length."""
    doc_xors = _adjacent_hash_xors(doc_hashes)
    candidates = set()
    for partition, (item_hashes, item_xors, item_rows) in index.items():
        width = get_bin_width(len(doc_hashes).bit_length(), partition)
        if width is None:
            continue
        signature = doc_hashes[doc_xors >= width]
        starts = item_hashes.searchsorted(signature)
        is_match = item_hashes.take(starts, mode="clip") == signature
        for start, stop in zip(
            starts[is_match],
            item_hashes.searchsorted(signature[is_match], side="right"),
        ):
            candidates.update(
                item_rows[start:stop][item_xors[start:stop] >= width].tolist()
            )
    return candidates


def _filter_candidates(
    doc_hashes: np.ndarray,
    candidates: set[int],
    item_hashes: pa.ChunkedArray,
    threshold: float,
) -> list[int]:
    """Return the sorted candidates whose shingle hash containment in the document meets ``threshold``.

    The overlap count is vectorised because a common phrase can produce thousands of candidates for one document.
    """
    if not candidates:
        return []
    rows = np.sort(np.fromiter(candidates, np.int64))
    hash_lists = item_hashes.take(rows).combine_chunks()
    candidate_hashes = hash_lists.flatten().to_numpy().view(np.uint64)
    sizes = hash_lists.value_lengths().to_numpy()
    is_match = (
        doc_hashes.take(doc_hashes.searchsorted(candidate_hashes), mode="clip")
        == candidate_hashes
    )
    return rows[
        np.add.reduceat(is_match, sizes.cumsum() - sizes, dtype=np.int64) / sizes
        >= threshold - 1e-9
    ].tolist()


def _make_search_udf(broadcast_block, threshold: float, shingle_size: int):
    """Build a UDF that returns the items from one broadcast block that each text contains."""
    min_containment = Fraction(str(threshold))

    @F.arrow_udf(
        "array<struct<item_id: long, shared_shingles: long, item_shingles: long>>"
    )
    def search(texts: pa.Array) -> pa.Array:
        index, items = broadcast_block.value
        get_bin_width = cache(partial(bin_width, threshold=threshold))

        def find_contained_items(words: list[bytes]) -> Iterator[tuple]:
            doc_hashes = shingle_hashes(words, shingle_size)
            candidates = _filter_candidates(
                doc_hashes,
                _find_candidates(doc_hashes, index, get_bin_width),
                items["hashes"],
                threshold,
            )
            doc_shingles = shingle_set(words, shingle_size) if candidates else set()
            for row in candidates:
                item_shingles = shingle_set(
                    plain_words(items["text"][row].as_py()), shingle_size
                )
                if (
                    n_shared := len(item_shingles & doc_shingles)
                ) >= min_containment * len(item_shingles):
                    yield items["item_id"][row].as_py(), n_shared, len(item_shingles)

        match_type = pa.struct(
            dict.fromkeys(["item_id", "shared_shingles", "item_shingles"], pa.int64())
        )
        return pa.array(
            [list(find_contained_items(plain_words(text.as_py()))) for text in texts],
            pa.list_(match_type),
        )

    return search
