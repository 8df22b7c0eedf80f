"""Exact top-k inner product search, using one M-tree per shard of candidate vectors.

Each (query block, candidate shard) pair is searched independently, so neither side is broadcast or
has to fit on one machine. Each search returns at most k rows per query.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roster_analytics.llm.metric_tree import MetricTree
from roster_analytics.session import get_shuffle_partitions


def quantize(vector: Column | str, scale: int = 1024) -> Column:
    """Quantize each component x to floor(scale * x); return null if any is null, NaN or infinite."""

    def is_finite(component: Column) -> Column:
        return F.abs(component.cast("double")) < float("inf")

    quantized = F.transform(
        vector, lambda component: F.floor(component.cast("double") * scale)
    )
    return F.when(F.forall(vector, is_finite), quantized)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "vector",
    *,
    k: int = 10,
    skip_own: bool = True,
    shard_rows: int = 16_384,
    block_queries: int = 4096,
    page_size: int = 64,
) -> DataFrame:
    """Return the top `k` candidates per query: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have an id and an integer vector column. The score is the exact inner product, with
    shorter vectors zero-padded. Ties are broken by ascending id. `skip_own` excludes candidates
    with the same id as the query. Each task holds about `shard_rows` + `block_queries` vectors in
    memory.

    Rows with a null id, vector or component are dropped, and exact duplicates are removed. If an id
    has several distinct vectors, each is ranked separately.
    """
    if k < 1 or page_size < 2:
        raise ValueError("k must be at least 1 and page_size at least 2")
    queries, candidates = (
        _select_valid_vectors(df, vec_id, vector) for df in (queries, candidates)
    )
    bucket_counts = {
        "block": queries.count() // block_queries + 1,
        "shard": candidates.count() // shard_rows + 1,
    }

    def group_by_tile(df: DataFrame, hash_col: str, replica_col: str):
        return (
            df.withColumn(
                hash_col, F.pmod(F.hash("id"), F.lit(bucket_counts[hash_col]))
            )
            .withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), F.lit(bucket_counts[replica_col] - 1))),
            )
            .repartition(get_shuffle_partitions(df.sparkSession), *bucket_counts)
            .distinct()
            .groupBy(*bucket_counts)
        )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        matches = np.empty((0, 3), np.int64)
        if len(block) and len(shard):
            vectors = _to_matrix(
                pa.chunked_array(block["vector"].chunks + shard["vector"].chunks)
            )
            tree = MetricTree(shard["id"].to_numpy(), vectors[len(block) :], page_size)
            matches = tree.search(
                block["id"].to_numpy(), vectors[: len(block)], k, skip_own
            )
        return pa.table(list(matches.T), ["query_id", "vec_id", "score"])

    tiles = group_by_tile(queries, "block", "shard").cogroup(
        group_by_tile(candidates, "shard", "block")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        tiles.applyInArrow(search_tile, "query_id long, vec_id long, score long")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _select_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    vectors_df = df.select(
        F.col(vec_id).cast("long").alias("id"),
        F.col(vector).cast("array<long>").alias("vector"),
    )
    return vectors_df.filter(F.col("id").isNotNull() & F.forall("vector", F.isnotnull))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = list_array.flatten()
    return matrix
