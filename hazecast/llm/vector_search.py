"""Exact top-k search by integer inner product, using a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to that pivot. A pivot's vectors are split into shards
of bounded size. A query first searches one shard of its nearest pivot to obtain a score threshold. It then
prunes the pivots, and the annuli within each shard, whose upper bound is below that threshold.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm.annuli import (
    NO_SCORE,
    Annuli,
    as_matrix,
    pairwise_distances,
    search_annuli,
    squared_norms,
)
from hazecast.llm.arrays import lengths_to_offsets
from hazecast.llm.columns import column, with_struct_fields
from hazecast.llm.ranges import bounded_sample, number_at
from hazecast.llm.tasks import broadcast_model
from hazecast.storage.scratch import materialize_as_parquet

_SAMPLES_PER_PIVOT = 16
_KMEANS_ITERATIONS = 4


class SearchLimits(NamedTuple):
    """Size limits for the index and for each task. They affect performance, never results.

    Pivots are fitted on at most 16 sampled vectors each. A task holds about `shard_rows` vectors and
    `query_rows` queries at a time.
    """

    max_pivots: int = 1024
    shard_rows: int = 8192
    annulus_rows: int = 256
    query_rows: int = 4096


class PivotIndex(NamedTuple):
    """The indexed `rows`, plus each pivot's coordinates, bounding annulus and shard count."""

    rows: DataFrame
    pivots: np.ndarray
    cells: Annuli
    shards: np.ndarray


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component to `floor(scale * x)`, or to null if it is null, non-finite or overflows a long."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_k_by_inner_product(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    sizes: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Return the top `k` vectors for each query, excluding its own id, as `query_id, rank, vec_id, score`.

    Both inputs contain integer vectors. Ties go to the smaller id; with fewer than `k` candidates, all are
    returned. Rows are skipped if the id, the vector or any component is null, or if the squared norm overflows
    a long. Shorter and empty vectors are zero-padded. Duplicate vectors remain separate candidates, while
    queries are deduplicated by id, keeping the lexicographically greatest vector. Other columns are ignored.
    The result is empty if either input is empty.
    """
    vectors = _filter_valid_vectors(vectors, id_column, vector_column)
    queries = (
        _filter_valid_vectors(queries, id_column, vector_column)
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )
    dim = vectors.union(queries).selectExpr("greatest(max(size(vector)), 1)").first()[0]
    index = build_index(vectors, dim, sizes)

    routed_queries = _with_nearest_pivot(
        queries, index.pivots, index.shards > 0
    ).select(
        "id",
        "vector",
        "pivot",
        _assign_shard(index, "id").alias("shard"),
        F.lit(NO_SCORE).alias("floor"),
    )
    routed_queries = materialize_as_parquet(routed_queries, "queries")
    initial_hits = materialize_as_parquet(
        _search_shards(index, routed_queries, k, sizes), "nearest"
    )
    thresholds = initial_hits.groupBy(F.col("query_id").alias("id")).agg(
        F.expr(f"if(count(*) = {k:d}, min(score), NULL) AS kth")
    )
    bounded_queries = routed_queries.join(thresholds, "id", "left").withColumn(
        "floor", F.coalesce("kth", "floor")
    )
    remaining_hits = _search_shards(
        index, _find_candidate_shards(index, bounded_queries), k, sizes
    )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        initial_hits.union(remaining_hits)
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


def build_index(
    vectors: DataFrame, dim: int, sizes: SearchLimits = SearchLimits()
) -> PivotIndex:
    """Index each (`id`, `vector`) row by pivot and distance. Only the pivots and their summaries are collected."""
    pivots = _fit_pivots(
        vectors, dim, min(sizes.max_pivots, math.isqrt(vectors.count()) // 4 + 1)
    )
    assigned = _with_nearest_pivot(vectors, pivots, np.ones(len(pivots), bool))
    rows = materialize_as_parquet(
        assigned.withColumn("serial", F.monotonically_increasing_id()), "pivot-index"
    )
    summaries = rows.groupBy("pivot").agg(
        F.count("*"), F.min("distance"), F.max("distance"), F.max("energy")
    )
    cell_stats = np.zeros((4, len(pivots)))
    for pivot, *summary in summaries.collect():
        cell_stats[:, pivot] = summary
    return PivotIndex(
        rows,
        pivots,
        Annuli(*cell_stats[1:]),
        np.ceil(cell_stats[0] / sizes.shard_rows).astype(int),
    )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        column(id_column).cast("long"), column(vector_column).cast("array<long>")
    ).toDF("id", "vector")
    return vectors.filter(
        "id IS NOT NULL AND aggregate(vector, 0D, (total, x) -> total + double(x) * x) < pow(2, 63)"
    )


def _fit_pivots(vectors: DataFrame, dim: int, num_pivots: int) -> np.ndarray:
    """Fit pivots by running a few k-means iterations on a sample of the vectors."""
    sample = (
        bounded_sample(vectors, "id", num_pivots * _SAMPLES_PER_PIVOT)
        .toArrow()["vector"]
        .combine_chunks()
    )
    sample = as_matrix(sample, dim) if len(sample) else np.zeros((1, dim))
    pivots = np.unique(sample[:num_pivots], axis=0).astype(np.float64)
    for _ in range(_KMEANS_ITERATIONS):
        assignments = pairwise_distances(sample, pivots).argmin(axis=1)
        pivots = np.array(
            [
                sample[assignments == pivot].mean(axis=0)
                for pivot in np.unique(assignments)
            ]
        )
    return pivots


def _with_nearest_pivot(
    df: DataFrame, pivots: np.ndarray, is_eligible: np.ndarray
) -> DataFrame:
    broadcast_pivots = broadcast_model(df.sparkSession, pivots)

    @F.arrow_udf("pivot int, distance double, energy double")
    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        matrix = as_matrix(vectors, broadcast_pivots.value.shape[1])
        distances = np.where(
            is_eligible, pairwise_distances(matrix, broadcast_pivots.value), np.inf
        )
        fields = [
            distances.argmin(axis=1).astype(np.int32),
            distances.min(axis=1),
            squared_norms(matrix),
        ]
        return pa.StructArray.from_arrays(fields, ["pivot", "distance", "energy"])

    return with_struct_fields(df, find_nearest_pivot("vector"))


def _assign_shard(index: PivotIndex, unique_column: str) -> Column:
    """Hash `unique_column` to one of the pivot's shards, so that even duplicate vectors are spread across shards."""
    return F.pmod(
        F.xxhash64(unique_column), number_at(index.shards.clip(1), F.col("pivot"))
    )


def _find_candidate_shards(index: PivotIndex, queries: DataFrame) -> DataFrame:
    """Return one row per query and shard that could contain a top-k result, excluding the shard already searched."""
    broadcast_index = broadcast_model(
        queries.sparkSession, (index.pivots, index.cells, index.shards > 0)
    )

    @F.arrow_udf("array<int>")
    def find_candidate_pivots(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
        pivots, cells, is_nonempty = broadcast_index.value
        upper_bounds = cells.score_bounds(as_matrix(vectors, pivots.shape[1]), pivots)
        is_candidate = is_nonempty & (upper_bounds >= thresholds.to_numpy()[:, None])
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_candidate.sum(axis=1)),
            np.nonzero(is_candidate)[1].astype(np.int32),
        )

    return (
        queries.select(
            "id", "vector", "floor", F.struct("pivot", "shard").alias("home")
        )
        .withColumn("pivot", F.explode(find_candidate_pivots("vector", "floor")))
        .withColumn(
            "shard",
            F.explode(
                F.sequence(F.lit(0), number_at(index.shards, F.col("pivot")) - 1)
            ),
        )
        .filter("struct(pivot, shard) != home")
        .drop("home")
    )


def _search_shards(
    index: PivotIndex, visits: DataFrame, k: int, sizes: SearchLimits
) -> DataFrame:
    """Return the top `k` results for each (query, shard) pair in `visits`.

    Each shard is replicated once per block of queries, so the shards of pivots with no queries are skipped.
    """
    query_counts = np.zeros(len(index.pivots))
    for pivot, count in visits.groupBy("pivot").count().collect():
        query_counts[pivot] = count
    num_blocks = number_at(
        np.ceil(query_counts / (index.shards.clip(1) * sizes.query_rows)),
        F.col("pivot"),
    )
    block_ids = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    shard_vectors = index.rows.filter(num_blocks > 0).withColumn(
        "shard", _assign_shard(index, "serial")
    )
    shard_vectors = shard_vectors.drop("serial").withColumn("block", block_ids)
    visits = visits.withColumn("block", F.pmod(F.xxhash64("id", "pivot"), num_blocks))
    broadcast_pivots = broadcast_model(visits.sparkSession, index.pivots)

    def search_shard(shard: pa.Table, queries: pa.Table) -> pa.Table:
        ids = scores = np.full((len(queries), k), NO_SCORE)
        if len(shard) and len(queries):
            ids, scores = search_annuli(
                broadcast_pivots.value[shard["pivot"][0].as_py()],
                shard,
                queries,
                k,
                sizes.annulus_rows,
            )
        hits = np.nonzero(scores != NO_SCORE)
        return pa.table(
            {
                "query_id": queries["id"].to_numpy()[hits[0]],
                "vec_id": ids[hits],
                "score": scores[hits],
            }
        )

    group_keys = ["pivot", "shard", "block"]
    cogrouped = shard_vectors.groupBy(*group_keys).cogroup(visits.groupBy(*group_keys))
    return cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )
