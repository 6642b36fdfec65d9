"""Tests that compare the pivot-distance vector search with brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazecast.llm import vector_search
from hazecast.llm.vector_search import SearchLimits, quantize, top_k_by_inner_product
from tests.llm.texts import table, with_clashes

VECTORS_SCHEMA = "vec_id long, embedding array<long>"
SMALL_SEARCH_SIZES = SearchLimits(shard_rows=64, annulus_rows=8, query_rows=10)


def brute_force_top_k(rows, queries, k):
    for query_id, query in queries:
        candidates = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(candidates[:k], 1)
        )


def search(spark, rows, queries, k=5):
    vectors, queries = (
        with_clashes(table(spark, records, VECTORS_SCHEMA))
        for records in (rows, queries)
    )
    return sorted(
        map(
            tuple,
            top_k_by_inner_product(
                vectors, queries, k, sizes=SMALL_SEARCH_SIZES
            ).collect(),
        )
    )


def test_matches_brute_force_with_unequal_norms_ties_and_duplicates(spark):
    rng = np.random.default_rng(1)
    matrix = rng.integers(-3, 4, (900, 6)) * rng.integers(0, 5, (900, 1))
    matrix[rng.random(900) < 0.35] = [12, -12, 12, 9, 0, 3]
    rows = list(enumerate(matrix.tolist()))
    assert search(spark, rows, rows[::15]) == list(
        brute_force_top_k(rows, rows[::15], 5)
    )


def test_clustered_queries_skip_most_shards(spark, monkeypatch):
    rng = np.random.default_rng(2)
    matrix = (
        1000 * np.eye(8)[rng.integers(0, 8, 2000)] + rng.normal(0, 20, (2000, 8))
    ).astype(int)
    rows = list(enumerate(matrix.tolist()))
    visits_per_shard = []
    original_search_shards = vector_search._search_shards

    def spy_search_shards(index, routed_df, *args):
        visits_per_shard.append(routed_df.count() / index.shards.sum())
        return original_search_shards(index, routed_df, *args)

    monkeypatch.setattr(vector_search, "_search_shards", spy_search_shards)
    assert search(spark, rows, rows[::50]) == list(
        brute_force_top_k(rows, rows[::50], 5)
    )
    assert sum(visits_per_shard) < 0.35 * len(rows[::50])


def test_duplicate_rows_are_distributed_across_shards(spark, monkeypatch):
    original_search_annuli = vector_search.search_annuli
    max_rows = 2 * SMALL_SEARCH_SIZES.shard_rows

    def search_with_size_check(pivot, shard_vectors, *args):
        if len(shard_vectors) > max_rows:
            raise MemoryError(f"one task holds {len(shard_vectors)} vectors")
        return original_search_annuli(pivot, shard_vectors, *args)

    monkeypatch.setattr(vector_search, "search_annuli", search_with_size_check)
    rows = [(1, [1, 0]), (2, [0, 1]), *[(3, [2, 2])] * 1000]
    assert search(spark, rows, rows[:3]) == list(brute_force_top_k(rows, rows[:3], 5))


def test_handles_edge_case_vectors(spark):
    int32_max = 2**31 - 1
    valid_rows = [
        (1, [3, -1]),
        (2, []),
        (3, [1, 2, 5]),
        (3, [1, 2, 5]),
        (4, [int32_max, int32_max]),
        (5, [int32_max, int32_max - 1]),
    ]
    invalid_rows = [(None, [1, 1]), (6, None), (7, [1, None]), (8, [2**40, 0])]
    queries = sorted(dict(valid_rows).items())
    assert search(
        spark, valid_rows + invalid_rows, valid_rows + invalid_rows, k=9
    ) == list(brute_force_top_k(valid_rows, queries, 9))


def test_quantize_rounds_down_and_maps_invalid_values_to_null(spark):
    df = table(
        spark,
        [([0.5, -0.001, float("nan"), float("-inf"), None, 1e30],)],
        "embedding array<float>",
    )
    assert df.select(quantize(F.col("embedding"))).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("rows", "queries"), [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])]
)
def test_returns_no_rows_without_candidates_or_queries(spark, rows, queries):
    assert search(spark, rows, queries) == []
