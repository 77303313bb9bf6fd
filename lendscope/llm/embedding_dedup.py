"""Near-duplicate detection for embeddings using exact, tiled cosine similarity search.

Unit vectors are projected onto the principal axes, in order of decreasing energy. Each tile accumulates dot
products a few dimensions at a time. The remaining dimensions contribute at most the product of the two residual
norms, so a vector is pruned as soon as none of its pairs can reach the threshold. Vectors are partitioned into
blocks along the first axis, and blocks too far apart on that axis are never compared.

There are no false negatives. The cost is quadratic in the number of distinct vectors, less the work saved by
pruning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from lendscope.llm.components import with_components
from lendscope.llm.tiles import group_by_tile, min_connected_ids, tile_row_indices
from lendscope.operators.skew import salted_join
from lendscope.sources.scratch import materialize

# Number of equal-width bins (slabs) covering [-1, 1] on the first principal axis.
_SLABS = 256
# Per-dimension tolerance added to the bounds, well above float32 rounding error.
_MARGIN = 1e-6
# Vectors per chunk. Each tile is processed one pair of chunks at a time.
_PATCH = 512


def find_embedding_duplicates(
    embeddings_df: DataFrame, threshold: float = 0.95, block_numbers: int = 4 << 20
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for every row of ``embeddings_df(vec_id, embedding)``.

    Rows are linked if their double-precision cosine similarity is at least ``threshold``. ``n_links`` counts the
    other rows directly linked to a row, ``component_id`` is the minimum id in its connected component, and
    ``kept`` flags the row with that id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links. Vectors of
    different dimensions are never linked. Duplicate rows count as separate vectors, and rows with the same id
    share a component. Rows with a null id have no links or component and are kept. Other columns are ignored,
    and empty input produces an empty result.

    Args:
        block_numbers: Approximate maximum number of vector elements on each side of a tile. Larger blocks reduce
            shuffling but use more memory. Does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie in (0, 1].")
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = F.coalesce(
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0),
        F.lit(False),
    )
    vectors_df = embeddings_df.select(F.col("vec_id").cast("long"), vector)

    # Deduplicate identical vectors before comparing them, then join the results back on a 128-bit digest.
    # The first half of the digest (the tag) distinguishes different vectors that share an id.
    digest = F.struct(
        F.xxhash64(vector).alias("tag"), F.xxhash64(F.lit(1), vector).alias("rest")
    )
    aggregations = (
        F.first(vector).alias("embedding"),
        F.min("vec_id").alias("id"),
        F.count("*").alias("copies"),
    )
    deduplicated_df = materialize(
        vectors_df.filter(is_valid).groupBy(digest.alias("digest")).agg(*aggregations)
    ).select("*", "digest.tag")
    distinct_df = deduplicated_df.drop("digest")
    matches_df = materialize(
        _compare_tiles(
            distinct_df, principal_axes(distinct_df), threshold, block_numbers
        )
    )

    counts_df = deduplicated_df.join(
        matches_df.groupBy("id", "tag").agg(F.sum("n_links").alias("others")),
        ["id", "tag"],
        "left",
    )
    n_links = F.coalesce("others", F.lit(0)) + F.col("copies") - 1
    per_vector_df = counts_df.select("digest", "id", n_links.alias("n_links"))
    digests_df = materialize(
        vectors_df.select("vec_id", F.when(is_valid, digest).alias("digest"))
    )
    per_row_df = materialize(
        salted_join(digests_df, per_vector_df, "digest", "vec_id", "left").drop(
            "digest"
        )
    )
    edges_df = (
        matches_df.select("id", "root")
        .union(per_row_df.select("vec_id", "id"))
        .toDF("a", "b")
    )
    return with_components(
        per_row_df.select("vec_id", "n_links").fillna(0, "n_links"), "vec_id", edges_df
    )


def principal_axes(vectors_df: DataFrame) -> np.ndarray:
    """Return the principal axes of the normalised vectors as matrix columns, by descending eigenvalue.

    Only vectors of the most common dimension are used. They are not centred, so the projection preserves
    cosine similarity.
    """
    most_common = (
        vectors_df.groupBy(F.size("embedding").alias("n"))
        .count()
        .orderBy(F.desc("count"), "n")
        .first()
    )
    dim = most_common.n if most_common else 1

    def compute_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim))
        for batch in batches:
            unit_vectors = _normalize_rows(_to_scaled_matrix(batch["embedding"], dim))
            total += unit_vectors.T @ unit_vectors
        yield pa.record_batch({"cell": np.arange(total.size), "moment": total.ravel()})

    same_dim_df = vectors_df.select("embedding").filter(F.size("embedding") == dim)
    cells = (
        same_dim_df.mapInArrow(compute_second_moments, "cell long, moment double")
        .groupBy("cell")
        .sum("moment")
        .toArrow()
    )
    moments = np.zeros(dim * dim)
    moments[cells[0].to_numpy()] = cells[1].to_numpy()
    return np.ascontiguousarray(
        np.linalg.eigh(moments.reshape(dim, dim)).eigenvectors[:, ::-1]
    )


def find_similar_pairs(
    left: np.ndarray, right: np.ndarray | None, axes: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of pairs with cosine similarity of at least ``threshold``, one chunk pair at a time.

    If ``right`` is None, compare ``left`` with itself and yield each pair once. Vectors whose dimension does not
    match ``axes`` are not projected.
    """
    is_self_join = right is None
    right = left if right is None else right
    left_chunks = _build_projected_chunks(left, axes)
    right_chunks = left_chunks if is_self_join else _build_projected_chunks(right, axes)
    for i in range(len(left_chunks)):
        for j in range(i if is_self_join else 0, len(right_chunks)):
            rows, columns = _prune_by_upper_bound(
                left_chunks[i], right_chunks[j], threshold
            )
            rows = rows + i * _PATCH
            columns = columns + j * _PATCH
            a, b = left[rows], right[columns]
            is_match = (
                a
                @ b.T
                / np.sqrt(np.outer(np.square(a).sum(axis=1), np.square(b).sum(axis=1)))
                >= threshold
            )
            match_rows, match_columns = np.nonzero(
                is_match & (rows[:, None] < columns) if is_self_join else is_match
            )
            if len(match_rows):
                yield rows[match_rows], columns[match_columns]


def _build_projected_chunks(
    vectors: np.ndarray, axes: np.ndarray
) -> list[list[np.ndarray]]:
    """Return the projected unit vectors as float32 chunks, split into segments of a quarter of the dimensions.

    Each segment ends with the norm of the remaining dimensions, so a single dot product gives an upper bound.
    """
    dim = vectors.shape[1]
    projected = (
        _normalize_rows(vectors) @ axes
        if dim == len(axes)
        else _normalize_rows(vectors)
    )
    segments = [
        np.hstack(
            [
                projected[:, start:stop],
                np.linalg.norm(projected[:, stop:], axis=1, keepdims=True),
            ],
            dtype=np.float32,
        )
        for start, stop in pairwise(quarter * dim // 4 for quarter in range(4))
    ]
    return [
        [segment[offset : offset + _PATCH] for segment in segments]
        for offset in range(0, len(vectors), _PATCH)
    ]


def _prune_by_upper_bound(
    left_chunk: list[np.ndarray], right_chunk: list[np.ndarray], threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the vectors in each chunk that may still reach ``threshold`` in some pair."""
    cutoff = threshold - _MARGIN * sum(segment.shape[1] for segment in left_chunk)
    rows = np.arange(len(left_chunk[0]))
    columns = np.arange(len(right_chunk[0]))
    partial_dot = None
    for left_segment, right_segment in zip(left_chunk, right_chunk):
        upper_bound = left_segment[rows] @ right_segment[columns].T
        if partial_dot is not None:
            upper_bound += partial_dot
        elif left_chunk is right_chunk:
            np.fill_diagonal(upper_bound, -np.inf)
        row_mask = upper_bound.max(axis=1) >= cutoff
        upper_bound = upper_bound[row_mask]
        column_mask = (upper_bound >= cutoff).any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        if not len(rows):
            break
        partial_dot = upper_bound[:, column_mask] - np.outer(
            left_segment[rows, -1], right_segment[columns, -1]
        )
    return rows, columns


def _compare_tiles(
    distinct_df: DataFrame, axes: np.ndarray, threshold: float, block_numbers: int
) -> DataFrame:
    """Return each linked vector's link count and minimum connected id within each tile."""

    def find_linked_pairs(tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        vectors, (left, right) = tile["embedding"].combine_chunks(), tile_row_indices(
            tile
        )
        dims = vectors.value_lengths().to_numpy()
        for dim in np.intersect1d(dims[left], dims[right]):
            left_indices = left[dims[left] == dim]
            right_indices = right[dims[right] == dim]
            right_matrix = (
                None
                if np.array_equal(left_indices, right_indices)
                else _to_scaled_matrix(vectors.take(right_indices), dim)
            )
            for rows, columns in find_similar_pairs(
                _to_scaled_matrix(vectors.take(left_indices), dim),
                right_matrix,
                axes,
                threshold,
            ):
                yield left_indices[rows], right_indices[columns]

    def compare_tile(tile: pa.Table) -> pa.Table:
        copies = tile["copies"].to_numpy()
        roots = tile["id"].to_numpy().copy()
        n_links = np.zeros(len(tile))
        for a, b in find_linked_pairs(tile):
            n_links += np.bincount(a, copies[b], len(tile)) + np.bincount(
                b, copies[a], len(tile)
            )
            linked = np.flatnonzero(n_links)
            roots[linked] = min_connected_ids(
                roots[linked], linked.searchsorted(a), linked.searchsorted(b)
            )
        result = pa.table(
            {
                "id": tile["id"],
                "tag": tile["tag"],
                "n_links": n_links.astype(np.int64),
                "root": roots,
            }
        )
        return result.filter(n_links > 0)

    tiles = _build_tiles(distinct_df, axes[:, 0], threshold, block_numbers)
    return tiles.applyInArrow(
        compare_tile, "id long, tag long, n_links long, root long"
    )


def _build_tiles(
    distinct_df: DataFrame, first_axis: np.ndarray, threshold: float, block_numbers: int
) -> GroupedData:
    """Partition the vectors into blocks along the first axis, and pair the blocks close enough to contain matches.

    Each vector is shuffled once per paired block, so use only enough blocks to fit in memory or to give each
    task two tiles.
    """

    @F.arrow_udf("int")
    def assign_slab(vectors: pa.Array) -> pa.Array:
        has_same_dim = vectors.value_lengths().to_numpy() == len(first_axis)
        projection = np.zeros(len(vectors))
        projection[has_same_dim] = (
            _normalize_rows(
                _to_scaled_matrix(vectors.filter(has_same_dim), len(first_axis))
            )
            @ first_axis
        )
        return pa.array(
            np.clip((projection + 1) / 2 * _SLABS, 0, _SLABS - 1).astype(np.int32)
        )

    binned_df = materialize(distinct_df.withColumn("slab", assign_slab("embedding")))
    slab = F.col("slab")
    slab_sizes = dict(binned_df.groupBy(slab).count().collect())
    n_partitions = int(
        distinct_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_block = 1 + min(
        sum(slab_sizes.values()) // math.isqrt(4 * n_partitions),
        block_numbers // len(first_axis),
    )
    offsets = F.lit(
        np.array(
            [0, *accumulate(slab_sizes.get(slab_id, 0) for slab_id in range(_SLABS))],
            np.int64,
        )
    )
    # Unit vectors that meet the threshold are at most sqrt(2 - 2 * threshold) apart on any axis.
    radius = math.ceil((math.sqrt(2 - 2 * threshold) + _MARGIN) * _SLABS / 2)
    row_position = offsets[slab] + F.pmod("tag", offsets[slab + 1] - offsets[slab])
    first = offsets[F.greatest(slab - radius, F.lit(0))]
    last = offsets[F.least(slab + radius + 1, F.lit(_SLABS))] - 1
    return group_by_tile(
        binned_df,
        *(
            F.floor(position / rows_per_block)
            for position in (row_position, first, last)
        ),
    )


def _to_scaled_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert vectors to float64 rows, each scaled by a power of two to avoid overflow or underflow when squared."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dim)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
