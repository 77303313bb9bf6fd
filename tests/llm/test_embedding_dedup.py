"""Test blockwise embedding deduplication against the full cosine similarity matrix."""

import numpy as np
import pytest

from lendscope.llm.embedding_dedup import (
    find_similar_pairs,
    find_embedding_duplicates,
    principal_axes,
)
from lendscope.runtime import create_local_df
from tests.llm.support import find_connected_components, with_conflicting_columns


def make_embeddings(spark, rows, element_type="float"):
    return create_local_df(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    ).repartition(3)


def cosine_similarities(left, right):
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def make_clustered_vectors(n: int, dim: int) -> np.ndarray:
    """Generate loosely clustered vectors with varying norms, so many cosine similarities are close to 0.95."""
    rng = np.random.default_rng(dim)
    axis_scales = np.geomspace(3, 0.3, dim)
    centroids = rng.normal(size=(12, dim))[rng.integers(12, size=n)]
    return (
        (centroids + 0.3 * rng.normal(size=(n, dim)))
        * axis_scales
        * rng.uniform(0.1, 10, (n, 1))
    )


def test_neighbour_counts_and_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("lendscope.llm.embedding_dedup._PATCH", 7)
    vectors = make_clustered_vectors(450, 24).astype(np.float32)
    vectors[::3] = vectors[0]
    ids = np.random.default_rng(0).permutation(450).tolist()
    adjacency = (
        cosine_similarities(*[vectors.astype(np.float64)] * 2) >= 0.95
    ) & ~np.eye(450, dtype=bool)
    components = find_connected_components(
        ids, [(ids[a], ids[b]) for a, b in zip(*adjacency.nonzero())]
    )
    result_df = find_embedding_duplicates(
        make_embeddings(spark, zip(ids, vectors.tolist())), block_numbers=16 * 24
    )
    assert sorted(result_df.collect()) == sorted(
        (v, n, components[v], v == components[v])
        for v, n in zip(ids, adjacency.sum(axis=1))
    )


@pytest.mark.parametrize("length", [1, 2, 3, 7, 64])
def test_pruning_bounds_have_no_false_negatives(length):
    vectors = make_clustered_vectors(300, length)
    axes = np.linalg.svd(vectors, full_matrices=False).Vh.T
    expected = np.nonzero(cosine_similarities(vectors[:100], vectors[100:]) >= 0.95)
    np.testing.assert_array_equal(
        list(find_similar_pairs(vectors[:100], vectors[100:], axes, 0.95)), [expected]
    )


@pytest.mark.parametrize("length", [8, 64, 1024])
def test_threshold_comparison_is_accurate_beyond_float32_precision(length):
    # Only two dimensions are nonzero, so the pruning bounds are tight.
    angles = np.random.default_rng(0).uniform(0, 2 * np.pi, 400)
    rotated = angles + np.arccos(0.95 + np.resize([1e-12, -1e-12], 400))
    left, right = (
        np.pad(np.c_[np.cos(side), np.sin(side)], [(0, 0), (0, length - 2)])
        for side in (angles, rotated)
    )
    matches = [
        list(find_similar_pairs(left[[n]], right[[n]], np.eye(length), 0.95)) != []
        for n in range(400)
    ]
    assert matches == [True, False] * 200


def test_principal_axes_are_sorted_by_descending_eigenvalue(spark):
    rows = [(n, [0.1 * (-1) ** n, 1.0, 0.0]) for n in range(10)]
    np.testing.assert_allclose(
        abs(principal_axes(make_embeddings(spark, rows))),
        np.eye(3)[:, [1, 0, 2]],
        atol=1e-9,
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [1e300, 2e300]),
        (3, [1e-300, 2e-300]),
        (None, [1.0, 2.0]),
    ]
    rows += [
        (4, [1.0, 2.0, 0.0]),
        (5, [2.0, 4.0, 0.1]),
        (6, [-1.0, -2.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    actual = find_embedding_duplicates(
        with_conflicting_columns(make_embeddings(spark, rows, "double"))
    ).collect()
    expected = [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (3, 3, 1, False),
        (None, 0, None, True),
    ]
    expected += [
        (4, 1, 4, True),
        (5, 1, 4, False),
        *((vec_id, 0, vec_id, True) for vec_id in (6, *range(10, 22))),
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(make_embeddings(spark, [])).collect() == []
