import numpy as np
import pytest

from tests.llm.corpus import table
from tests.support import LARGE_SCALE_CONF, get_executed_plan, collect_tuples
from tillroll.llm import neighbours
from tillroll.llm.vectors import as_matrix
from tillroll.session import overridden


def build_test_index(spark, vectors):
    df = table(spark, "embeddings", enumerate(vectors.tolist()))
    return df, neighbours.build_index(df)


@pytest.mark.parametrize("length, offset", [(64, 0), (100, 50), (5, 0)])
def test_search_has_high_recall_and_exact_distances(spark, length, offset):
    rng = np.random.default_rng(length)
    vectors = np.float32(
        rng.normal(size=(3000, length)) * rng.uniform(0.8, 1.2, (3000, 1)) + offset
    )
    df, index = build_test_index(spark, vectors)
    with overridden(spark, LARGE_SCALE_CONF):
        result_df = neighbours.search(
            index, df.filter("vec_id % 100 = 0"), shard_rows=1100, block_rows=16
        )
        actual = sorted(collect_tuples(result_df))
    assert not any(
        operator in get_executed_plan(result_df)
        for operator in ("Cartesian", "Broadcast")
    )
    hits = 0
    for query_id in range(0, 3000, 100):
        exact_distances = np.linalg.norm(
            vectors.astype(float) - vectors[query_id], axis=1
        )
        _, ranks, ids, distances = zip(*(row for row in actual if row[0] == query_id))
        assert ranks == tuple(range(1, 11)) and list(distances) == sorted(distances)
        assert distances == pytest.approx(exact_distances[list(ids)], rel=1e-12)
        hits += len(set(ids) & set(np.argsort(exact_distances)[1:11]))
    assert hits / 300 >= 0.97


def test_reported_recall_is_accurate_when_error_bound_is_too_tight(spark):
    vectors = np.float32(np.random.default_rng(0).normal(size=(3000, 64)))
    df, index = build_test_index(spark, vectors)
    queries_df = df.filter("vec_id < 30")
    nearest_ids = (
        np.argsort(np.linalg.norm(vectors.astype(float) - query, axis=1))[1:11]
        for query in vectors[:30]
    )
    expected = {
        (query_id, vec_id) for query_id, ids in enumerate(nearest_ids) for vec_id in ids
    }
    actual = collect_tuples(
        neighbours.search(index, queries_df, confidence=0).select("query_id", "vec_id")
    )
    assert (
        neighbours.recall(index, queries_df, confidence=0)
        == len(expected.intersection(actual)) / 300
        < 0.97
    )


def test_cosine_estimates_are_unbiased_and_mostly_within_error_bound(spark):
    vectors = np.random.default_rng(0).normal(size=(2000, 128))
    _, index = build_test_index(spark, vectors)
    codes = index.codes.orderBy("vec_id").toArrow()
    unit_vectors, _ = index.quantisers[128].rotated(as_matrix(codes["embedding"]))
    alignment = codes["alignment"].to_numpy()
    estimates = neighbours.estimate_cosines(
        as_matrix(codes["bits"], np.uint64), alignment, unit_vectors[0]
    )
    error = estimates - unit_vectors @ unit_vectors[0]
    assert abs(error.mean()) < 0.01
    assert np.mean(np.abs(error) <= 2 * np.sqrt((alignment**-2 - 1) / 127)) > 0.93


def test_search_breaks_ties_by_smallest_id(spark):
    df, index = build_test_index(spark, np.tile([0.3, -2.0, 1.0], (300, 1)))
    result_df = neighbours.search(index, df.filter("vec_id = 2"), k=3)
    assert sorted(collect_tuples(result_df)) == [
        (2, 1, 0, 0.0),
        (2, 2, 1, 0.0),
        (2, 3, 3, 0.0),
    ]


def test_search_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (11, [4.0, 4.0]),
        (11, [4.0, 4.0]),
        (12, [1.0, -2.0]),
        (13, [1.0, 0.0, 0.0]),
    ]
    df = table(
        spark,
        "embeddings",
        [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 0.0])],
    )
    result_df = neighbours.search(
        neighbours.build_index(df), df.filter("vec_id NOT IN (11, 12)")
    )
    assert sorted(collect_tuples(result_df)) == [(10, 1, 12, 2.0), (10, 2, 11, 5.0)]
