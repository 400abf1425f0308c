"""Exact top-k inner-product search with the threshold algorithm.

The vectors are dealt into blocks of bounded size.  In a block every dimension
has its own list of vectors sorted by value.  Reading all lists to some depth
bounds the score of any vector not yet seen; as soon as that bound falls below
a query's k-th best score, the query is done with the block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.llm.vectors import is_finite, matrix

BLOCK = 8_192  # vectors in a block, about
QUERY_BLOCK = 1_024
FIRST_DEPTH = 16


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """Positions (query, vector) and scores of each query's k best vectors; ``ids`` must ascend.

    Queries that stop at the same depth are scored together.  A query never
    meets a vector with its own id.
    """
    order = np.argsort(vectors, axis=0, kind="stable")
    count = len(vectors)
    depths = [FIRST_DEPTH]
    while 4 * depths[-1] < count:
        depths.append(4 * depths[-1])

    def seen(depth: int) -> np.ndarray:
        return np.unique(np.concatenate((order[:depth].ravel(), order[-depth:].ravel())))

    def scores(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        found = queries[rows] @ vectors[columns].T
        found[query_ids[rows][:, None] == ids[columns]] = -np.inf
        return found

    everything, every_query = np.arange(count), np.arange(len(queries))
    stop = np.full(len(queries), len(depths))
    head = seen(FIRST_DEPTH)
    if len(head) > k:
        reached = np.partition(scores(every_query, head), -k, axis=1)[:, -k]
        for level in reversed(range(len(depths))):
            lowest, highest = (np.take_along_axis(vectors, order[[at]], axis=0)[0] for at in (
                min(depths[level], count) - 1, max(count - depths[level], 0)))
            bound = np.maximum(queries, 0) @ highest + np.minimum(queries, 0) @ lowest
            stop[bound < reached] = level
    for level in np.unique(stop):
        rows = np.flatnonzero(stop == level)
        columns = seen(depths[level]) if level < len(depths) else everything
        for row, found in zip(rows, scores(rows, columns), strict=True):
            limit = np.partition(found, -k)[-k] if len(found) > k else -np.inf
            good = np.flatnonzero((found >= limit) & (found > -np.inf))
            good = good[np.argsort(-found[good], kind="stable")][:k]
            yield row, columns[good], found[good]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, vector: str = "vector", ident: str = "vec_id") -> DataFrame:
    """Each query's ``k`` highest inner products over all ``vectors`` with another id.

    Both tables hold ``ident`` and ``vector`` (whole numbers).  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores go
    to the smaller id.  Only vectors of equal length meet.  Scores are exact
    while they stay below 2**53.
    """
    blocks = max(1, -(-vectors.count() // BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return df.select(F.col(ident).cast("bigint").alias("id"), F.col(vector).alias("v"), F.size(vector).alias("length"),
                         F.pmod(F.xxhash64(ident), F.lit(parts)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        if not asked.num_rows or not block.num_rows:
            found = []
        else:
            block = block.sort_by("id")
            ids, query_ids = block["id"].to_numpy(), asked["id"].to_numpy()
            found = [(np.full(len(at), query_ids[row]), ids[at], score) for row, at, score in best_in_block(
                matrix(asked, "v", np.float64), query_ids, matrix(block, "v", np.float64), ids, k)]
        columns = [np.concatenate(c) if found else np.empty(0) for c in (zip(*found, strict=True) if found else ([],) * 3)]
        return pa.table([c.astype(np.int64) for c in columns], ["query_id", "vec_id", "score"])

    keys = ["length", "block", "asked"]
    pairs = dealt(queries, "asked", query_blocks, "block", blocks).groupBy(*keys).cogroup(
        dealt(vectors, "block", blocks, "asked", query_blocks).groupBy(*keys))
    found = pairs.applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """The vector with each component x turned into floor(scale * x)."""
    return F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))


def searchable(df: DataFrame, vector: str, ident: str = "vec_id") -> DataFrame:
    """``ident`` and whole-number ``vector`` of the rows that have an id and a finite vector."""
    usable = df.filter(F.col(ident).isNotNull() & is_finite(F.col(vector)))
    return usable.select(ident, whole_numbers(F.col(vector)).alias("vector"))
