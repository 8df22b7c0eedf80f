import numpy as np
import pytest

from roster_analytics.llm.metric_tree import MetricTree
from roster_analytics.llm.vector_search import quantize, top_k
from tests.support.tables import assert_same_rows, evaluate

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(scored[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def make_clustered_vectors(num_rows, seed=0):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(40, 12))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return (
        centroids[rng.integers(40, size=num_rows)] + rng.normal(0, 8, (num_rows, 12))
    ).astype(np.int64)


@pytest.mark.parametrize("page_size", [2, 5, 64])
@pytest.mark.parametrize("magnitude", [0, 1, 1000, 2**29])
def test_tree_search_matches_brute_force(page_size, magnitude):
    vectors = np.random.default_rng(page_size).integers(
        -magnitude, magnitude + 1, (300, 5)
    )
    ids = np.arange(300)[::-1] - 50
    rows = list(zip(ids.tolist(), vectors.tolist()))
    actual = MetricTree(ids, vectors, page_size).search(
        ids[:40], vectors[:40], 7, skip_own=True
    )
    expected = [
        [query_id, vec_id, score]
        for query_id, _, vec_id, score in brute_force_top_k(rows[:40], rows, 7)
    ]
    assert actual.tolist() == expected


def test_stored_bounds_prune_most_dot_products_on_clustered_vectors():
    vectors = make_clustered_vectors(8000)
    ids = np.arange(8000)
    tree = MetricTree(ids, vectors, 64)
    actual = tree.search(ids[:200], vectors[:200], 10, skip_own=False)
    expected_scores = np.sort(vectors[:200] @ vectors.T, axis=1)[:, :-11:-1]
    assert actual[:, 2].tolist() == expected_scores.ravel().tolist()
    assert tree.products < 0.1 * 200 * 8000


def test_pages_respect_size_limit_and_contain_each_row_once():
    def collect_leaf_rows(page):
        assert 1 <= len(page.rows) <= 8
        return (
            sum(map(collect_leaf_rows, page.children), [])
            if page.children
            else page.rows.tolist()
        )

    vectors = np.vstack([make_clustered_vectors(400), np.ones((600, 12), np.int64)])
    assert sorted(
        collect_leaf_rows(MetricTree(np.arange(1000), vectors, 8).root)
    ) == list(range(1000))


def test_int64_score_overflow_raises():
    ids = np.arange(2)
    vectors = np.full((2, 3), 2**31)
    with pytest.raises(OverflowError):
        MetricTree(ids, vectors, 4).search(ids, vectors, 1, skip_own=True)


def test_top_k_is_exact_across_shards_and_blocks(spark):
    rows = list(enumerate([*make_clustered_vectors(400).tolist(), *[[5] * 12] * 200]))
    df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    result_df = top_k(df.filter("vec_id % 20 = 0"), df, shard_rows=100, block_queries=8)
    assert_same_rows(result_df, brute_force_top_k(rows[::20], rows, 10))


def test_handles_edge_case_rows_and_column_collisions(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [1, 2, 9])]
    rows = [*valid_rows, *valid_rows, (5, None), (6, [1, None]), (None, [7, 7])]
    df = spark.createDataFrame(rows, VECTORS_SCHEMA).selectExpr(
        "*", "0 AS id", "0 AS shard"
    )
    assert_same_rows(top_k(df, df), brute_force_top_k(valid_rows, valid_rows, 10))
    assert top_k(df, df.limit(0)).isEmpty() and top_k(df.limit(0), df).isEmpty()


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.0001], [], None, [None], [float("nan")], [1.0, float("-inf")]]
    assert evaluate(spark, quantize, vectors, "array<float>") == [
        [512, -1],
        [],
        *[None] * 4,
    ]
