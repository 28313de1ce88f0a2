import math

import numpy as np
import pytest

from strikeline.llm import embedding_dedup
from strikeline.llm.embedding_dedup import dedup_embeddings
from tests.llm.corpora import collect_by_id, compute_connected_components, table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0, 0.0],
    [1.0, None, 1.0],
    [1.0, math.nan, 1.0],
    [math.inf, 1.0, 1.0],
]


def brute_force_dedup(vectors, threshold):
    def are_linked(left_id, right_id):
        a, b = vectors[left_id], vectors[right_id]
        if a in INVALID_VECTORS or b in INVALID_VECTORS or len(a) != len(b):
            return False
        return (
            sum(
                x / math.hypot(*a) * (y / math.hypot(*b))
                for x, y in zip(a, b, strict=True)
            )
            >= threshold
        )

    return {
        i: row | {"kept": row["component_id"] == i}
        for i, row in compute_connected_components(vectors, are_linked).items()
    }


def test_cross_cell_links_dense_cells_and_edge_cases_match_brute_force(spark):
    rng = np.random.default_rng(1)
    scattered = rng.normal(size=(150, 3)) * rng.uniform(0.1, 50, (150, 1))
    clustered = [1, 2, 3] + rng.normal(size=(80, 3)) * 0.3
    edge_cases = [
        [1e200, 2e200, 3e200],
        [1e-200, 2e-200, 3e-200],
        [1.0, 2.0],
        [1.0, 2.1],
        [0, 0, 0, 1.0],
        [0, 0, 0.01, 1.0],
    ]
    vectors = dict(
        enumerate(
            [
                *scattered.tolist(),
                *clustered.tolist(),
                *scattered[:9].tolist(),
                *edge_cases,
                *INVALID_VECTORS * 2,
            ],
            -7,
        )
    )
    rows = [*vectors.items(), (0, vectors[0]), (None, vectors[0])]
    result_df = dedup_embeddings(
        table(spark, rows, VECTOR_SCHEMA), threshold=0.985, block_rows=25
    )
    assert collect_by_id(result_df) == brute_force_dedup(vectors, 0.985)


def test_cosine_threshold_is_inclusive_lower_bound(spark):
    rows = [(1, [1, 0, 0, 0]), (2, [9, 3, 3, 1]), (3, [9, -3, -3, -1.000001])]
    actual = collect_by_id(
        dedup_embeddings(table(spark, rows, "vec_id long, embedding array<float>"))
    )
    assert {vec_id: row["component_id"] for vec_id, row in actual.items()} == {
        1: 1,
        2: 1,
        3: 3,
    }


def collect_tiled_ids(spark, points, pivots=None):
    """Return the sorted IDs of all rows assigned to tiles at a cosine similarity threshold of 0.9."""
    vectors_df = table(spark, enumerate(points.tolist()), VECTOR_SCHEMA).selectExpr(
        "vec_id AS id", "embedding", "1L AS copies"
    )
    radius = math.sqrt(0.2)
    pivots = (
        embedding_dedup._select_pivots(vectors_df, radius, 100)
        if pivots is None
        else pivots
    )
    tiles_df = embedding_dedup._tiles(
        embedding_dedup._assign_zones(vectors_df, pivots, radius), 100
    )
    return sorted(tiles_df.toArrow()["id"].to_pylist())


def test_vectors_far_from_cell_boundaries_are_not_replicated(spark):
    pivots = np.eye(4, 8)
    noise = np.random.default_rng(2).normal(size=(200, 4))
    orthogonal_noise = np.pad(
        noise / np.linalg.norm(noise, axis=1)[:, None], ((0, 0), (4, 0))
    )
    assert collect_tiled_ids(
        spark, np.repeat(pivots, 50, axis=0) + 0.3 * orthogonal_noise, pivots
    ) == list(range(200))
    assert (
        collect_tiled_ids(
            spark, np.repeat(pivots, 50, axis=0) + 0.2 * orthogonal_noise, pivots
        )
        == []
    )


def test_large_near_duplicate_cluster_skips_tiling(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(1500, 64))
    points[:500] = points[0] + 0.1 * rng.normal(size=(500, 64))
    tiled_ids = set(collect_tiled_ids(spark, points))
    # Of the remaining vectors, 21 are pivots. Each is the only member of its core and is not tiled.
    assert min(tiled_ids) >= 500 and len(tiled_ids) == 1000 - 21


@pytest.mark.parametrize("block_rows", [8, 120])
def test_overlapping_clusters_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(4)
    centroids = np.repeat([[1, 0, 0], [0.9, 0.45, 0], [0, 0, 1]], 90, axis=0)
    clustered = centroids + rng.normal(size=centroids.shape) * rng.uniform(
        0, 0.2, (len(centroids), 1)
    )
    mixed_dim_vectors = [
        [1.0, 0.0],
        [1.0, 0.01],
        [1.0, 0.0, 0.0, 0.0],
        [1.0, 0.0, 0.0, 0.01],
    ]
    points = [
        *clustered.tolist(),
        *clustered[::7].tolist(),
        *rng.normal(size=(30, 3)).tolist(),
        *mixed_dim_vectors,
    ]
    vectors = dict(zip(rng.permutation(len(points)).tolist(), points, strict=True))
    result_df = dedup_embeddings(
        table(spark, vectors.items(), VECTOR_SCHEMA), block_rows=block_rows
    )
    assert collect_by_id(result_df) == brute_force_dedup(vectors, 0.9)


def test_empty_table(spark):
    result_df = dedup_embeddings(table(spark, [], VECTOR_SCHEMA))
    assert (
        result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
        and result_df.isEmpty()
    )
    with pytest.raises(ValueError):
        dedup_embeddings(table(spark, [], VECTOR_SCHEMA), threshold=2)
