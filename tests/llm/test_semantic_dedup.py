import numpy as np
import pytest

from tests.llm.corpus import reference_component_ids, table
from tests.support import LARGE_SCALE_CONF, assert_same_rows, collect_tuples
from tillroll.llm import semantic_dedup
from tillroll.llm.vectors import normalise_vectors
from tillroll.session import overridden


@pytest.mark.parametrize("length", [4, 64])
def test_edges_are_counted_exactly_once_across_boundaries(spark, length):
    rng = np.random.default_rng(length)
    base_vectors = rng.normal(size=(800, length))
    perturbed = base_vectors[:300] + rng.normal(0, 0.19, (300, length))
    cluster = base_vectors[0] + rng.normal(0, 0.13, (400, length))
    vectors = np.float32(
        np.vstack(
            [base_vectors, perturbed, cluster, base_vectors[:50], 3 * base_vectors[:50]]
        )
    )
    labels = np.arange(len(vectors)) % 2
    unit_vectors, _ = normalise_vectors(vectors.astype(float))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    ids = rng.permutation(len(vectors)).tolist()
    components = reference_component_ids(ids, np.argwhere(adjacency).tolist())
    expected = [
        (i, degree, c, i == c)
        for i, degree, c in zip(ids, adjacency.sum(axis=1).tolist(), components)
    ]

    df = table(spark, "embeddings", zip(ids, vectors.tolist(), labels.tolist()))
    with overridden(spark, LARGE_SCALE_CONF):
        assert_same_rows(
            collect_tuples(semantic_dedup.near_duplicates(df, block_rows=64)), expected
        )


def test_dense_cluster_edges_are_counted_without_row_explosion(spark, monkeypatch):
    tiled_row_counts = []
    original_in_tiles = semantic_dedup._in_tiles

    def in_tiles_spy(*args):
        tiled_df = original_in_tiles(*args)
        tiled_row_counts.append(tiled_df.count())
        return tiled_df

    monkeypatch.setattr(semantic_dedup, "_in_tiles", in_tiles_spy)
    rng = np.random.default_rng(0)
    centre = rng.normal(size=32)
    background = rng.normal(size=(100, 32))
    cluster = centre + rng.normal(0, 0.02, (3000, 32))
    border_points = centre + rng.normal(0, 0.2, (20, 32))
    vectors = np.float32(np.vstack([cluster, cluster[:100], border_points, background]))
    unit_vectors, _ = normalise_vectors(vectors.astype(float))
    expected_degrees = (unit_vectors @ unit_vectors.T >= 0.98).sum(axis=1) - 1

    df = table(
        spark,
        "embeddings",
        [(i, vector, 1) for i, vector in enumerate(vectors.tolist())],
    )
    actual = sorted(semantic_dedup.near_duplicates(df, block_rows=64).collect())
    assert [row.n_links for row in actual] == expected_degrees.tolist()
    assert {row.component_id for row in actual[:3100]} == {0}
    # Comparing all block pairs would replicate each vector in the cluster to about 100 tiles.
    assert sum(tiled_row_counts) < 8 * len(vectors)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ] * 2
    singletons = [(i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    singletons += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    duplicates = [
        (31, [1.0, 0.0], 1),
        (31, [1.0, 0.0], 1),
        (None, [2.0, -0.0], 1),
        (30, [1e30, 1e28], 1),
    ]
    expected = [(i, 0, i, True) for i, _, _ in singletons] + [
        (i, 3, 30, i == 30) for i, _, _ in duplicates
    ]
    result_df = semantic_dedup.near_duplicates(
        table(spark, "embeddings", singletons + duplicates)
    )
    assert_same_rows(collect_tuples(result_df), expected)


def test_kmeans_recovers_orthogonal_centroids():
    rng = np.random.default_rng(0)
    unit_vectors, _ = normalise_vectors(
        np.tile(np.eye(3), (200, 1)) + rng.normal(0, 0.2, (600, 3))
    )
    assert semantic_dedup.spherical_kmeans(unit_vectors, 3) == pytest.approx(
        np.eye(3), abs=0.05
    )


def test_kmeans_returns_one_centroid_per_dense_cluster():
    rng = np.random.default_rng(0)
    unit_vectors, _ = normalise_vectors(
        np.tile(np.eye(2, 3), (200, 1)) + rng.normal(0, 0.01, (400, 3))
    )
    assert semantic_dedup.spherical_kmeans(
        unit_vectors, 10, same_from=0.98
    ) == pytest.approx(np.eye(2, 3), abs=0.01)
