"""Near-duplicate document detection with b-bit MinHash.

1. Identical shingle sets are deduplicated to one representative.
2. Representatives that share an LSH band key become candidates.
3. Candidates are clustered if their packed signatures suggest they could meet the threshold.
4. Only the clustered candidates' texts are fetched, once each, and edges are verified on their full shingle sets.

A very large cluster takes linear work if it consists of duplicates, or of one template filled with different content.
Only members that neither match the cluster's centre nor are pruned by their unique shingles need all-pairs comparison.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import column
from lendscope.llm.components import (
    connected_components,
    build_star_edges,
    with_components,
)
from lendscope.llm.lookups import Lookup
from lendscope.llm.minhash import BBitMinHash
from lendscope.llm.shingles import (
    SHINGLE_WORDS,
    hashed_shingles,
    shingle_hashes,
    shingle_set,
    spaced_words,
)
from lendscope.llm.tiles import find_edges_within_groups
from lendscope.operators.skew import with_group_summary
from lendscope.sources.scratch import materialize

_BLOCK_TEXT_BYTES = 2 << 20


def find_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    width: int = SHINGLE_WORDS,
    bits: int = 2,
    block_rows: int = 1024,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every row of ``documents(doc_id, text)``.

    Two documents share an edge if the Jaccard similarity of their ``width``-word shingle sets is at least
    ``threshold``. There are no false positives, and the false negative rate at the threshold is below 1 in 10,000.
    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``.

    A null or blank text has no shingles and no edges. A text shorter than ``width`` words is one shingle, and long
    texts are not truncated. Rows with the same id are one document, which can match on any of its texts. A row with
    a null id has no edges and no component, and is kept. Other columns are ignored, and empty input gives no rows.

    Args:
        bits: Number of low-order bits of each MinHash value stored in the signature.
        block_rows: Approximate number of documents on each side of a tile. Does not affect the result.
    """
    minhash = BBitMinHash(threshold, bits=bits)
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    sketches = materialize(_compute_sketches(texts, minhash, width))
    valid_sketches = sketches.filter(
        F.col("id").isNotNull() & (F.col("n_shingles") > 0)
    )

    candidates = _filter_by_signature(
        _band_candidates(valid_sketches), minhash, block_rows
    )
    candidate_texts = materialize(
        Lookup.of(candidates, "id").join(texts.filter(F.col("text").isNotNull()))
    )
    viable_candidates = _prune_isolated_candidates(
        candidate_texts, F.col("group_size") > block_rows, threshold, width
    )
    fuzzy_edges = _confirmed_links(
        viable_candidates, Fraction(str(threshold)), width, block_rows
    )
    exact_edges = build_star_edges(
        valid_sketches.select("id", "digest"), "id", "digest"
    )
    return with_components(
        sketches.select(F.col("id").alias("doc_id"), "n_shingles"),
        "doc_id",
        fuzzy_edges.union(exact_edges),
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the rows of ``documents`` that ``find_near_duplicates`` marks as kept, with all their columns.

    If several rows share a kept id, only the one with the lowest text hash is retained.
    """
    components = find_near_duplicates(documents, threshold, width).filter(
        F.col("doc_id").isNotNull()
    )
    id_counts = components.groupBy("doc_id", "kept").count()
    duplicate_ids = Lookup.of(
        id_counts.filter(~F.col("kept") | (F.col("count") > 1)).drop("count"), "doc_id"
    )
    columns = [column(name) for name in documents.columns]
    repeated_id_rows = Lookup.of(
        duplicate_ids.table.filter("kept").select("doc_id"), "doc_id"
    ).join(documents)
    deduplicated = repeated_id_rows.groupBy("doc_id").agg(
        F.min_by(F.struct(*columns), F.xxhash64("text")).alias("row")
    )
    return duplicate_ids.exclude(documents).union(deduplicated.select("row.*"))


def _compute_sketches(texts: DataFrame, minhash: BBitMinHash, width: int) -> DataFrame:
    @F.arrow_udf(
        "n_shingles long, digest binary, signature array<long>, bands array<long>"
    )
    def sketch_batch(batch: pa.Array) -> pa.Array:
        hash_sets = (
            shingle_hashes(spaced_words(text.as_py()), width) for text in batch
        )
        rows = [
            (
                len(hashes),
                xxhash.xxh3_128_digest(hashes.tobytes()),
                *minhash.sketch(hashes),
            )
            for hashes in hash_sets
        ]
        list_type = pa.list_(pa.int64())
        fields = {
            "n_shingles": pa.int64(),
            "digest": pa.binary(),
            "signature": list_type,
            "bands": list_type,
        }
        return pa.array(rows, pa.struct(fields))

    return texts.select("id", sketch_batch("text").alias("sketch")).select(
        "id", "sketch.*"
    )


def _band_candidates(sketches: DataFrame) -> DataFrame:
    """Return distinct sketches that share a band key, with those keys. ``centrality`` sums their LSH bucket sizes."""
    representatives = sketches.groupBy("digest").agg(
        F.min("id").alias("id"), F.first(F.struct("signature", "bands")).alias("s")
    )
    distinct_sketches = materialize(representatives.select("id", "s.*"))
    band_keys = distinct_sketches.select("id", F.explode("bands").alias("band"))
    collisions = with_group_summary(
        band_keys, "band", "id", F.count("*").alias("n"), having=F.col("n") > 1
    )
    candidates = collisions.groupBy("id").agg(
        F.collect_list("band").alias("bands"), F.sum("n").alias("centrality")
    )
    return materialize(candidates.join(distinct_sketches.drop("bands"), "id"))


def _filter_by_signature(
    candidates: DataFrame, minhash: BBitMinHash, block_rows: int
) -> DataFrame:
    """Return ``(id, group, group_size, centrality)`` for candidates whose signature is similar to another's."""

    def compare_signatures(left: pa.Array, right: pa.Array) -> np.ndarray:
        return (
            minhash.estimate_table(
                left.flatten().to_numpy(), right.flatten().to_numpy()
            )
            >= minhash.least_estimate
        )

    members = candidates.select(
        F.explode("bands").alias("group"),
        "id",
        "centrality",
        F.col("signature").alias("item"),
    )
    edges = find_edges_within_groups(
        members,
        lambda a, b: minhash.estimate(a, b) >= minhash.least_estimate,
        compare_signatures,
        F.lit(1 / block_rows),
    )
    components = connected_components(edges).toDF("id", "group")
    clusters = components.union(
        components.select("group").distinct().select("group", "group")
    )
    sized_clusters = with_group_summary(
        clusters, "group", "id", F.count("*").alias("group_size")
    )
    return sized_clusters.join(candidates.select("id", "centrality").distinct(), "id")


def _prune_isolated_candidates(
    suspects: DataFrame, group_filter: Column, threshold: float, width: int
) -> DataFrame:
    """Drop candidates whose Jaccard upper bound is below ``threshold``, in groups matching ``group_filter``.

    A member's intersection with any other is limited to its shingles that occur elsewhere in the group. The other
    member adds to the union at least its own unique shingles, and at least its size minus that maximum intersection.
    """
    to_check = suspects.filter(group_filter)
    if to_check.isEmpty():
        return suspects
    member_key = F.xxhash64("id", "text")
    hash_sets = materialize(
        to_check.select(
            "group",
            member_key.alias("member"),
            hashed_shingles("text", spaced_words, width),
        )
    )
    by_shingle = hash_sets.withColumn("hash", F.explode("hashes")).groupBy(
        "group", "hash"
    )
    unique_shingles = by_shingle.agg(
        F.min("member").alias("member"), F.count("*").alias("n")
    ).filter("n = 1")
    unique_counts = unique_shingles.groupBy("member").agg(
        F.count("*").alias("unshared")
    )
    counts = (
        hash_sets.select("group", "member", F.size("hashes").alias("size"))
        .join(unique_counts, "member", "left")
        .fillna(0)
    )

    min_aggs = (F.min(name).alias(f"least_{name}") for name in ("size", "unshared"))
    max_overlap = F.col("size") - F.col("unshared")
    min_union = F.col("size") + F.greatest(
        "least_unshared", F.col("least_size") - max_overlap
    )
    isolated = with_group_summary(counts, "group", "member", *min_aggs).filter(
        max_overlap / min_union < threshold - 1e-9
    )
    return (
        Lookup.of(isolated.select("member"), "member")
        .exclude(suspects.withColumn("member", member_key))
        .drop("member")
    )


def _confirmed_links(
    suspects: DataFrame, threshold: Fraction, width: int, block_rows: int
) -> DataFrame:
    """Return edges within each group, verified by exact Jaccard on unhashed shingles using integer arithmetic."""
    cutoff = threshold.limit_denominator(1_000_000)

    def meets_threshold(overlap, left_size, right_size):
        return (overlap > 0) & (
            overlap * cutoff.denominator
            >= (left_size + right_size - overlap) * cutoff.numerator
        )

    def to_shingles(text: pa.Scalar) -> set:
        return shingle_set(spaced_words(text.as_py()), width)

    @F.arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(map(to_shingles, left), map(to_shingles, right))
        return pa.array(
            [meets_threshold(len(a & b), len(a), len(b)) for a, b in pairs], pa.bool_()
        )

    def compare_all_pairs(left: pa.Array, right: pa.Array) -> np.ndarray:
        shingle_ids: dict[tuple, int] = {}
        right_sets = [
            [
                shingle_ids.setdefault(shingle, len(shingle_ids))
                for shingle in to_shingles(text)
            ]
            for text in right
        ]
        sizes = np.array([len(ids) for ids in right_sets])
        # End each set with a sentinel id that never matches, so that empty sets get their own reduceat segment.
        flat_ids = np.concatenate([[*ids, len(shingle_ids)] for ids in right_sets])
        offsets = np.cumsum(sizes + 1) - (sizes + 1)
        matches = np.empty((len(left), len(right)), bool)
        for row, left_set in enumerate(map(to_shingles, left)):
            in_left = np.zeros(len(shingle_ids) + 1, bool)
            in_left[
                [shingle_ids[shingle] for shingle in left_set if shingle in shingle_ids]
            ] = True
            matches[row] = meets_threshold(
                np.add.reduceat(in_left[flat_ids], offsets, dtype=np.int64),
                len(left_set),
                sizes,
            )
        return matches

    block_fraction = F.greatest(
        F.lit(1 / block_rows), F.octet_length("item") / _BLOCK_TEXT_BYTES
    )
    return find_edges_within_groups(
        suspects.withColumnRenamed("text", "item"),
        is_similar,
        compare_all_pairs,
        block_fraction,
    )
