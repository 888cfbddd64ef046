"""Exact search for the vectors with the highest inner products, by Fagin's threshold algorithm.

Every row can be searched and queries may be a share of the table, so both are cut into blocks
and each pair of blocks is one task of bounded memory. Within a block of candidates, a list for
each dimension orders them by that component. A query reads all lists from their favourable
ends in step and scores what it meets. The components at the current depth bound the score of
anything unseen; once the k-th best score beats that bound, the rest cannot matter.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlytics.llm.texts import table

BLOCK_ROWS = 8_192
QUERY_ROWS = 4_096
TOP = 20
SCALE = 64
FIRST_DEPTH = 16
FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


class Block:
    """Candidates of one length with a sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.lists = np.argsort(vectors, axis=0, kind="stable")

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best candidates other than `query_id`, ties to smaller ids."""
        rows = len(self.ids)
        used = np.flatnonzero(query)
        rising = query[used] < 0
        met = np.zeros(rows, bool)
        best, scores = np.empty(0, np.int64), np.empty(0, self.vectors.dtype)
        depth, done, seen = 0, 0, 0
        while seen < rows:
            depth = min(rows, max(FIRST_DEPTH, 4 * depth))
            now = np.zeros(rows, bool)
            if len(used):
                now[self.lists[done:depth, used[rising]]] = True
                now[self.lists[rows - depth:rows - done, used[~rising]]] = True
            else:
                now[done:depth] = True
            done = depth
            new = np.flatnonzero(now & ~met)
            fresh = len(new)
            met |= now
            new = new[self.ids[new] != query_id]
            best = np.append(best, new)
            # One product over the whole block takes less time than gathering many of its rows.
            scores = np.append(scores, self.vectors[new] @ query if len(new) < rows // 16
                               else (self.vectors @ query)[new])
            seen += fresh
            if len(best) > k:
                kth = np.partition(scores, len(scores) - k)[len(scores) - k]
                keep = scores >= kth
                best, scores = best[keep], scores[keep]
            if len(best) >= k:
                edge = np.where(rising, self.lists[depth - 1, used], self.lists[rows - depth, used])
                # An unseen candidate with an equal score could still have a smaller id.
                if scores.min() > self.vectors[edge, used] @ query[used]:
                    break
        order = np.lexsort((self.ids[best], -scores))[:k]
        return self.ids[best[order]], scores[order]


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(rows, -1)


def search_blocks(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The k best of one block of candidates for each query of one block."""
    if not queries.num_rows or not candidates.num_rows:
        return FOUND.empty_table()
    wanted = _matrix(queries["vector"], queries.num_rows)
    vectors = _matrix(candidates["vector"], candidates.num_rows)
    # Floating-point products are exact, and fast, while sums stay below 2**53.
    largest = float(np.abs(wanted).max(initial=0)) * float(np.abs(vectors).max(initial=0))
    exact = np.float64 if largest * max(1, vectors.shape[1]) < 2 ** 53 else object
    block = Block(candidates["vec_id"].to_numpy(), vectors.astype(exact))
    parts = []
    for query_id, query in zip(queries["vec_id"].to_pylist(), wanted.astype(exact)):
        ids, scores = block.search(query_id, query, k)
        parts.append((np.full(len(ids), query_id), ids, scores.astype(np.int64)))
    return pa.table([np.concatenate(c) for c in zip(*parts)], schema=FOUND)


def quantized(vector: Column, scale: int = SCALE) -> Column:
    """Whole-number components floor(scale * x)."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad


def top_k(queries: DataFrame, candidates: DataFrame, k: int = TOP) -> DataFrame:
    """For each query the k candidates with the highest inner products.

    Both need `vec_id` (long) and `vector` (array of long). Returns query_id, rank (from 1),
    vec_id and score; ties go to the smaller vec_id, and a row never finds its own vec_id.
    Only vectors of the same length meet. Rows without vec_id take no part. Of several queries
    with one vec_id the smallest vector counts; candidates that repeat are found as often.
    An empty side gives an empty result.
    """
    asked = (queries.filter("vec_id is not null").groupBy("vec_id")
             .agg(F.min("vector").alias("vector")))
    stored = candidates.filter("vec_id is not null").select("vec_id", "vector")
    blocks = max(1, math.ceil(stored.count() / BLOCK_ROWS))
    asking = max(1, math.ceil(asked.count() / QUERY_ROWS))

    def everywhere(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def own(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    keys = ["asked", "stored", "size"]
    left = asked.select("*", own(asking).alias("asked"), everywhere(blocks).alias("stored"),
                        F.size("vector").alias("size"))
    right = stored.select("*", own(blocks).alias("stored"), everywhere(asking).alias("asked"),
                          F.size("vector").alias("size"))

    def search(a: pa.Table, b: pa.Table) -> pa.Table:
        return search_blocks(a, b, k)

    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth one (by vec_id)."""
    embeddings = table(spark, base, "embeddings").filter(usable(F.col("embedding"))).select(
        "vec_id", quantized(F.col("embedding")).alias("vector"))
    return top_k(embeddings.filter(F.col("vec_id") % 20 == 0), embeddings)
