"""Exact search for the vectors with the largest inner products.

Vectors and queries are dealt into blocks, and every block of vectors meets
every block of queries in one task. There each dimension has a list of the
vectors sorted by that component. A query reads all lists from their better end
at the same pace; whatever it meets is scored in full. What it has not met yet
cannot score more than the sum of the products at the current depth, so it
stops once that bound is below its k-th best score (the threshold algorithm).
The best of each block are merged per query.

Components are turned into integers, so scores are exact and ties are real:
they go to the smaller id. Where products outgrow 64 bits they are added up with
Python's integers; a score beyond 64 bits is given as the largest or smallest
such number. Vectors that are null or empty, or hold a null or a non-finite
component, take no part. Vectors of different length are not compared. An id that
several rows bear stands for one vector, the smallest of theirs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffwise.session import materialize

SCALE = 1024
BLOCK_ROWS = 8192
FIRST_DEPTH = 32
LIMIT = 1 << 63


def scaled(vector: Column, scale: int = SCALE) -> Column:
    """Components times ``scale``, rounded down, as whole numbers held in DOUBLE; null for vectors that take no part."""
    values = F.transform(vector, lambda x: x.cast("double") * scale)
    # NaN counts as larger than any number; a comparison with null makes the result null.
    usable = (F.size(vector) > 0) & F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    # Numbers from 2**52 on are whole already, and rounding down would first turn them into BIGINT.
    return F.when(usable, F.transform(values, lambda x: F.when(F.abs(x) < 2.0**52, F.floor(F.when(F.abs(x) < 2.0**52, x).otherwise(0.0)).cast("double")).otherwise(x)))


def _exact(numbers: np.ndarray, largest: int) -> np.ndarray:
    """Whole numbers in the fastest form in which sums up to ``largest`` are exact."""
    if largest < 2**53:
        return numbers.astype(np.float64)
    if largest < LIMIT:
        return numbers.astype(np.int64)
    return np.array([[int(x) for x in row] for row in numbers.tolist()], object).reshape(numbers.shape)


def _best_first(rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Order by falling score, then by row."""
    if scores.dtype == object:
        return np.array(sorted(range(len(rows)), key=lambda k: (-scores[k], rows[k])), np.int64)
    return np.lexsort((rows, -scores))


def search_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query id, id, score) of the ``k`` best vectors of a block for each query, itself excluded."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    sizes, dimensions = vectors.shape
    # Products of floating-point numbers are exact while all sums stay below 2**53.
    largest = int(np.abs(vectors).max(initial=0)) * int(np.abs(queries).max(initial=0)) * dimensions
    rising = np.argsort(vectors.T, axis=1, kind="stable").astype(np.int32)
    vectors, queries = (_exact(m, largest) for m in (vectors, queries))
    falling = np.ascontiguousarray(rising[:, ::-1])
    every = np.arange(dimensions)
    found: list[tuple[int, int, int]] = []
    for query, query_id in zip(queries, query_ids.tolist()):
        upwards = (query < 0)[:, None]
        met = np.zeros(sizes, bool)
        rows, scores = np.empty(0, np.int64), np.empty(0, vectors.dtype)
        depth = 0
        while depth < sizes:
            done, depth = depth, min(sizes, max(FIRST_DEPTH, depth * 8))
            if depth < sizes:
                reached = np.where(upwards, rising[:, done:depth], falling[:, done:depth])
                fresh = np.zeros(sizes, bool)
                fresh[reached.ravel()] = True
                fresh = np.flatnonzero(fresh & ~met)
                met[fresh] = True
            else:
                fresh = np.flatnonzero(~met)
            fresh = fresh[ids[fresh] != query_id]
            # Scoring all rows is cheaper than picking out more than a few of them.
            new = (vectors @ query)[fresh] if 4 * len(fresh) > sizes else vectors[fresh] @ query
            rows, scores = np.concatenate([rows, fresh]), np.concatenate([scores, new])
            if len(rows) > k:
                kept = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
                # Rows are in id order, so among equal scores the smaller id comes first.
                kept = kept[_best_first(rows[kept], scores[kept])[:k]]
                rows, scores = rows[kept], scores[kept]
            if depth < sizes and len(rows) == k:
                bound = vectors[reached[:, -1], every] @ query
                if scores.min() > bound:
                    break
        best = _best_first(rows, scores)
        found.extend((query_id, i, max(-LIMIT, min(LIMIT - 1, int(s)))) for i, s in zip(ids[rows[best]].tolist(), scores[best].tolist()))
    return found


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding",
          block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` best of ``vectors`` for each row of ``queries``: ``query_id``, ``rank`` from 1, the key and ``score``.

    Both tables have the columns ``key`` and ``vector``. A vector is not
    compared with a query of the same key.
    """

    def prepared(df: DataFrame) -> DataFrame:
        rows = df.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("id"), scaled(F.col(vector)).alias("v"))
        return materialize(rows.where(F.col("v").isNotNull()).groupBy("id").agg(F.min("v").alias("v")).withColumn("size", F.size("v")))

    def dealt(df: DataFrame, own: str, own_parts: int, other: str, other_parts: int, is_query: bool) -> DataFrame:
        """Each row once for every block of the other side."""
        return df.select("size", F.pmod(F.xxhash64("id"), F.lit(own_parts)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))).alias(other),
                         F.lit(is_query).alias("is_query"), "id", "v").select("size", "vectors", "queries", "is_query", "id", "v")

    def search(table: pa.Table) -> pa.Table:
        query = table.column("is_query").to_numpy()
        ids = table.column("id").to_numpy()
        values = table.column("v").combine_chunks()
        values = values.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        found = search_block(values[~query], ids[~query], values[query], ids[query], k) if query.any() and not query.all() else []
        columns = list(zip(*found)) if found else [[]] * 3
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "id", "score"), columns)})

    rows, asked = prepared(vectors), prepared(queries)
    row_parts, query_parts = (max(1, -(-df.count() // block_rows)) for df in (rows, asked))
    both = dealt(rows, "vectors", row_parts, "queries", query_parts, False).unionByName(
        dealt(asked, "queries", query_parts, "vectors", row_parts, True))
    found = both.groupBy("size", "vectors", "queries").applyInArrow(search, "query_id bigint, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
