"""Exact nearest neighbours by a block matrix join with 8-bit tiles.

Vectors are rounded to 8-bit numbers with one scale each. A tile multiplies a block of queries with a
block of rows in that form and knows how far each product can be from the true one. Only pairs that can
still be among a query's nearest are computed again in double precision and pass through a heap.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

NEIGHBOURS = 20
BLOCK_ROWS = 32_768
BLOCK_QUERIES = 8_192
STRIP_ROWS = 2_048  # rows of a tile multiplied at once


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers from -127 to 127 as float32, scales, and norms of the rounded vectors and of the rounding errors."""
    scales = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / scales[:, None])
    rounded = codes * scales[:, None]
    return codes.astype(np.float32), scales, np.linalg.norm(rounded, axis=1), np.linalg.norm(vectors - rounded, axis=1)


def tile_neighbours(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> list[tuple]:
    """``(query id, row id, inner product)`` of each query's ``k`` nearest rows of the tile.

    With x = x' + e and y = y' + f, where x' and y' are rounded, xy differs from x'y' by at most
    |x'||f| + |e||y'| + |e||f|.
    """
    q, q_scale, q_norm, q_error = quantise(queries)
    heaps: list[list] = [[] for _ in query_ids]
    least = np.full(len(query_ids), -np.inf)
    for start in range(0, len(ids), STRIP_ROWS):
        part, part_ids = rows[start : start + STRIP_ROWS], ids[start : start + STRIP_ROWS]
        r, r_scale, r_norm, r_error = quantise(part)
        about = (q @ r.T) * (q_scale[:, None] * r_scale[None, :])  # products of whole numbers below 2**24 are exact
        doubt = q_norm[:, None] * r_error + q_error[:, None] * (r_norm + r_error)
        doubt += 1e-9 * (1 + np.abs(about))
        about[query_ids[:, None] == part_ids[None, :]] = -np.inf
        if len(part_ids) > k:
            sure = -np.partition(-(about - doubt), k - 1, axis=1)[:, k - 1]
            bar = np.maximum(least, sure)
        else:
            bar = least
        which, row = np.nonzero((about + doubt >= bar[:, None]) & (about > -np.inf))
        exact = np.empty(len(which))
        for low in range(0, len(which), 65_536):
            pick = slice(low, low + 65_536)
            exact[pick] = (queries[which[pick]] * part[row[pick]]).sum(axis=1)
        order = np.lexsort((part_ids[row], -exact, which))
        which, row, exact = which[order], row[order], exact[order]
        bounds = np.searchsorted(which, np.arange(len(query_ids) + 1))
        for i in np.flatnonzero(np.diff(bounds)):
            own = slice(bounds[i], min(bounds[i + 1], bounds[i] + k))  # in order, so later ones can't enter
            heaps[i] = heapq.nlargest(k, heaps[i] + [(s, -int(v)) for s, v in zip(exact[own].tolist(), part_ids[row[own]])])
            if len(heaps[i]) == k:
                least[i] = heaps[i][-1][0]
    return [(int(query), -v, s) for query, heap in zip(query_ids, heaps) for s, v in heap]


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Each query's ``k`` vectors of largest inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` (a whole number) and ``embedding``; other columns are ignored. Every query meets every row, in
    tiles of bounded size, except rows of its own ``vec_id``. Nearest come first, ties by the smaller
    ``vec_id``; ``score`` is the double-precision product of the original vectors. Rows with a null id, and vectors that are null or
    zero or hold a null or a component that isn't finite, take no part. Vectors of different lengths
    never meet. A repeated row is found as often as it is there. Fewer than ``k`` candidates are all returned.
    """
    queries, vectors = _sound(queries), _sound(vectors)
    n_queries = queries.count() // BLOCK_QUERIES + 1
    n_rows = vectors.count() // BLOCK_ROWS + 1
    size = F.size("embedding").alias("size")
    left = queries.select(size, F.pmod(F.xxhash64("vec_id"), F.lit(n_queries)).alias("q"), _copies(n_rows).alias("r"), "vec_id", "embedding")
    right = vectors.select(size, _copies(n_queries).alias("q"), F.pmod(F.xxhash64("vec_id", F.lit("row")), F.lit(n_rows)).alias("r"), "vec_id", "embedding")

    def tile(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(rows):
            found = tile_neighbours(asked["vec_id"].to_numpy(), np.stack(asked["embedding"]).astype(float), rows["vec_id"].to_numpy(), np.stack(rows["embedding"]).astype(float), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["size", "q", "r"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(tile, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _copies(n: int) -> Column:
    """Repeats a row for every block number below ``n``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def _sound(vectors: DataFrame) -> DataFrame:
    """Rows whose vector takes part in the search."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    return vectors.where(sound).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth row of ``embeddings``, found among all rows."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors)
