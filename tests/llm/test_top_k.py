import numpy as np
import pytest
from pyspark.sql import functions as F

from meteospark.execution import create_small_dataframe
from meteospark.llm.ball_tree import NO_ID, NO_SCORE, BallTree, TopKCandidates
from meteospark.llm.top_k import SearchSettings, quantize, top_inner_products

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    queries: dict, vectors: dict, k: int, skip_own_id: bool
) -> list[tuple]:
    rows = []
    for query_id, query in sorted(queries.items()):
        candidates = {
            vec_id: vector
            for vec_id, vector in vectors.items()
            if vec_id != query_id or not skip_own_id
        }
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates.items()
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return rows


def test_ball_tree_prunes_clustered_points_with_and_without_score_bound():
    rng = np.random.default_rng(13)
    points = rng.integers(-200, 200, (32, 8)).repeat(128, axis=0) + rng.integers(
        -5, 5, (4_096, 8)
    )
    tree = BallTree.build(np.arange(len(points)), points, leaf_size=32)
    queries = points[::400]
    expected = -np.sort(-(queries @ points.T))[:, :5]

    unbounded_top_k = TopKCandidates(
        np.full(len(queries), NO_SCORE), np.full(len(queries), NO_ID), 5
    )
    bounded_top_k = TopKCandidates(expected[:, -1] - 1, np.full(len(queries), NO_ID), 5)
    assert (
        tree.search(queries, bounded_top_k)
        <= tree.search(queries, unbounded_top_k)
        < 0.3 * len(queries) * len(points)
    )
    assert (unbounded_top_k.scores == expected).all() and (
        bounded_top_k.scores == expected
    ).all()


def test_multi_round_sharded_search_matches_brute_force_with_ties(spark):
    points = np.random.default_rng(14).integers(-4, 5, (600, 6))
    points[::3] = 4
    vectors = dict(enumerate(points.tolist(), start=-100))
    df = create_small_dataframe(spark, vectors.items(), VECTORS_SCHEMA).withColumns(
        {"score": F.lit("mine"), "shard": F.lit("mine")}
    )
    settings = SearchSettings(shard_rows=50, block_rows=20, leaf_rows=4)
    actual = top_inner_products(
        df.filter("vec_id % 10 = 0"), df, 5, True, settings
    ).collect()
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 10 == 0}
    assert sorted(map(tuple, actual)) == brute_force_top_k(queries, vectors, 5, True)


@pytest.mark.parametrize("skip_own_id", [False, True])
def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark, skip_own_id):
    valid_vectors = {
        1: [2**31 + 1, 3],
        2: [2**31 - 1, -1, 7],
        3: [],
        4: [0, 0],
        5: [-1],
    }
    invalid_or_duplicate_rows = [
        (6, None),
        (7, [1, None]),
        (8, [2**40]),
        (None, [9, 9]),
        (5, [-1]),
        (4, [-3, 3]),
    ]
    df = create_small_dataframe(
        spark, [*valid_vectors.items(), *invalid_or_duplicate_rows], VECTORS_SCHEMA
    )
    actual = top_inner_products(df, df, 9, skip_own_id).collect()
    assert sorted(map(tuple, actual)) == brute_force_top_k(
        valid_vectors, valid_vectors, 9, skip_own_id
    )


def test_returns_no_neighbours_without_queries_or_candidates(spark):
    df = create_small_dataframe(spark, [(1, [1])], VECTORS_SCHEMA)
    for queries_df, vectors_df in ((df.limit(0), df), (df, df.limit(0)), (df, df)):
        assert (
            top_inner_products(queries_df, vectors_df, 5, skip_own_id=True).count() == 0
        )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = create_small_dataframe(
        spark,
        [([0.999, -0.001, float("nan"), float("-inf"), None],)],
        "embedding array<float>",
    )
    assert df.select(quantize(F.col("embedding"), 256)).first()[0] == [
        255,
        -1,
        None,
        None,
        None,
    ]
