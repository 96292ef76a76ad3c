"""Exact top-k search by inner product with Fagin's threshold algorithm.

Vectors and queries are dealt into tiles of bounded size. A tile keeps its vectors
sorted along every dimension. A query walks down these lists, from the end that
raises its score, and scores each vector it meets. No unseen vector can beat the
score of the values reached so far; once the k-th result is above that bound the
walk ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.sources.tables import load

TILE_VECTORS, TILE_QUERIES = 8192, 2048
#: Places read from every list in the first step; each further step doubles the depth.
FIRST_DEPTH = 4


def threshold_search(ids: np.ndarray, vectors: np.ndarray, own: np.ndarray, queries: np.ndarray,
                     k: int) -> Iterator[tuple[int, int, int]]:
    """Up to ``k`` best ``(query id, vector id, score)`` per query, ties to the smaller id, without the query itself."""
    order = np.argsort(vectors, axis=0, kind="stable")
    n, dims = vectors.shape
    every = np.arange(dims)
    wide = vectors.astype(np.float64)  # exact for these integers, and fast to multiply
    for name, query in zip(own, queries):
        used = every[query != 0]
        rising = query[used] < 0
        seen, depth, read = np.zeros(n, bool), FIRST_DEPTH, 0
        found = scores = np.zeros(0, np.int64)
        weights = query.astype(np.float64)
        while True:
            depth = min(depth, n) if len(used) else n
            if len(used):
                new = np.unique(np.where(rising, order[read:depth, used], order[n - depth : n - read, used]))
                new = new[~seen[new]]
            else:
                new = np.flatnonzero(~seen)
            seen[new] = True
            found = np.concatenate([found, new[ids[new] != name]])
            scores = np.concatenate([scores, (wide[new[ids[new] != name]] @ weights).astype(np.int64)])
            if len(found) > k:
                kth = np.partition(scores, len(scores) - k)[len(scores) - k]
                found, scores = found[scores >= kth], scores[scores >= kth]
            if depth == n:
                break
            last = np.where(rising, order[depth - 1, used], order[n - depth, used])
            if len(found) >= k and scores.min() > vectors[last, used] @ query[used]:
                break
            read, depth = depth, depth * 2
        for i in np.lexsort((ids[found], -scores))[:k]:
            yield int(name), int(ids[found[i]]), int(scores[i])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    Both tables have ``vec_id`` (long) and ``vector`` (array of whole numbers, all of one
    length, products below 2^53). Returns ``query_id, rank, vec_id, score``, rank from 1; a vector
    with the query's id is no result, ties go to the smaller id, and queries with fewer than
    ``k`` others get them all.
    """
    n_vectors, n_queries = vectors.count(), queries.count()
    columns, rows = -(-n_vectors // TILE_VECTORS) or 1, -(-n_queries // TILE_QUERIES) or 1
    left = (vectors.select("vec_id", "vector", F.expr(f"pmod(xxhash64(vec_id), {columns})").alias("c"))
            .withColumn("r", F.explode(F.sequence(F.lit(0), F.lit(rows - 1)))))
    right = (queries.select("vec_id", "vector", F.expr(f"pmod(xxhash64(vec_id, 1), {rows})").alias("r"))
             .withColumn("c", F.explode(F.sequence(F.lit(0), F.lit(columns - 1)))))

    def search(tile: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [] if tile.empty or asked.empty else threshold_search(
            tile["vec_id"].to_numpy(), np.stack(tile["vector"]), asked["vec_id"].to_numpy(), np.stack(asked["vector"]), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    found = (left.withColumn("c", F.col("c").cast("int")).groupBy("r", "c")
             .cogroup(right.withColumn("r", F.col("r").cast("int")).groupBy("r", "c"))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(f"rank <= {k}")
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches, over all embeddings, of every embedding whose id is divisible by 50.

    Components count as floor(256 * x); vectors that are null, or have null or non-finite components, are left out.
    """
    vectors = load(spark, tables_dir, "embeddings").where(
        "vec_id IS NOT NULL AND embedding IS NOT NULL AND "
        "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < CAST('Infinity' AS float))"
    ).select("vec_id", F.expr("transform(embedding, x -> floor(256 * CAST(x AS double)))").alias("vector"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
