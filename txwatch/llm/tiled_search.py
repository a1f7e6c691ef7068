"""Exact top-k search by tiled matrix products.

Queries and rows are cut into blocks. A task multiplies one block of queries with one block of rows, a tile
at a time, and keeps each query's best rows of the block. The short lists are then merged as a tree: every
step joins at most ``FAN_IN`` lists, so no task ever holds more than that for a query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NEIGHBOURS = 10
SCALE = 1024
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 16_384
TILE_ROWS = 4_096
TILE_QUERIES = 256
FAN_IN = 64

_LONGEST = (1 << 63) - 1
_KEYED = 1 << 50  # scores below it fit, together with a place in the tile, into 63 bits


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query number, row id, inner product)`` of each query's ``k`` best rows, ties to the smaller id.

    Rows that share the query's id are left out. All vectors are whole numbers; sums beyond the range of a long
    count as its ends.
    """
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], rows[order]
    reach = float(np.abs(queries.astype(float)).max()) * float(np.abs(rows.astype(float)).max()) * rows.shape[1]
    if reach >= _KEYED:
        return _best_of_large(query_ids, queries, ids, rows, k)
    queries, rows = queries.astype(float), rows.astype(float)  # sums of whole numbers below 2**53 are exact
    found = []
    for low in range(0, len(queries), TILE_QUERIES):
        part, best = queries[low : low + TILE_QUERIES], None
        for start in range(0, len(ids), TILE_ROWS):
            tile = ids[start : start + TILE_ROWS]
            # One number orders a tile's rows by score, then by id: all are different, so the selection is exact.
            keys = (part @ rows[start : start + TILE_ROWS].T).astype(np.int64) * TILE_ROWS + np.arange(TILE_ROWS - 1, TILE_ROWS - 1 - len(tile), -1)
            keys[tile[None, :] == query_ids[low : low + TILE_QUERIES, None]] = -_LONGEST
            if len(tile) > k:
                keys = np.partition(keys, len(tile) - k, axis=1)[:, len(tile) - k :]
            rank = np.where(keys == -_LONGEST, -1, start + TILE_ROWS - 1 - keys % TILE_ROWS)
            scores = keys // TILE_ROWS
            best = (scores, rank) if best is None else (np.hstack([best[0], scores]), np.hstack([best[1], rank]))
        scores, rank = best
        which, column = np.nonzero(rank >= 0)
        found.append(_first(which + low, scores[which, column], rank[which, column], k))
    which, scores, rank = (np.concatenate(x) for x in zip(*found))
    return which, ids[rank], scores


def _best_of_large(query_ids, queries, ids, rows, k):
    """The same for numbers of any size, with Python's whole numbers."""
    found, rows = [], rows.astype(object)
    for i, query in enumerate(queries.astype(object)):
        scores = np.array([min(max(s, -_LONGEST), _LONGEST) for s in rows @ query], dtype=np.int64)
        rank = np.flatnonzero(ids != query_ids[i])
        found.append(_first(np.full(len(rank), i), scores[rank], rank, k))
    which, scores, rank = (np.concatenate(x) for x in zip(*found))
    return which, ids[rank], scores


def _first(which: np.ndarray, scores: np.ndarray, rank: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` largest scores of each query, the smaller rank first among equal ones."""
    order = np.lexsort((rank, -scores, which))
    which, scores, rank = which[order], scores[order], rank[order]
    place = np.arange(len(which)) - np.searchsorted(which, which)
    return which[place < k], scores[place < k], rank[place < k]


def top_products(queries: DataFrame, vectors: DataFrame, k: int = NEIGHBOURS, scale: int = SCALE) -> DataFrame:
    """Each query's ``k`` vectors of largest whole-number inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` (a whole number) and ``embedding``; other columns are ignored. A component x counts
    as floor(``scale`` * x), limited to the range of a long, and so does a sum. Every query meets every row except
    those of its own ``vec_id``; the best come first, ties by the smaller ``vec_id``. Rows with a null id, and
    vectors that are null or empty or hold a null or a component that isn't finite, take no part. Vectors of
    different lengths never meet. Equal query rows are answered once, and queries that share an id but not a vector
    each on their own. A repeated row is found as often as it is there. Fewer than ``k`` candidates are all returned.
    """
    queries, vectors = _whole(queries, scale).distinct(), _whole(vectors, scale)
    n_queries = queries.count() // BLOCK_QUERIES + 1
    n_rows = vectors.count() // BLOCK_ROWS + 1
    asked = queries.select(F.pmod(F.xxhash64("vec_id", "codes"), F.lit(n_queries)).alias("q"), _every(n_rows).alias("r"), "vec_id", "codes")
    # Copies of one row come from many partitions and are dealt out by them too, so they fill no single block.
    dealt = F.pmod(F.xxhash64("vec_id", F.spark_partition_id()), F.lit(n_rows))
    rows = vectors.select(dealt.alias("r"), _every(n_queries).alias("q"), "vec_id", "codes")

    def tile(key: tuple, asked: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        width = key[2].as_py()
        if len(asked) and len(rows):
            ids, others = asked["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
            which, near, scores = best_of_block(ids, _matrix(asked, width), others, _matrix(rows, width), k)
            order = np.append(0, np.cumsum(np.bincount(which, minlength=len(ids)))).astype(np.int32)
            lists = pa.StructArray.from_arrays([pa.array(-scores), pa.array(near)], ["lost", "vec_id"])
            found = [asked["vec_id"], asked["variant"], pa.array(np.full(len(ids), key[1].as_py())), pa.ListArray.from_arrays(order, lists)]
        return pa.table(found or [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), near_type)], ["query_id", "variant", "r", "best"])

    near_type = pa.list_(pa.struct([("lost", pa.int64()), ("vec_id", pa.int64())]))
    asked, rows = (x.withColumns({"size": F.size("codes"), "variant": F.xxhash64("codes")}) for x in (asked, rows))
    keys = ["q", "r", "size"]
    lists = asked.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(tile, "query_id long, variant long, r long, best array<struct<lost: long, vec_id: long>>")
    while n_rows > 1:
        n_rows = -(-n_rows // FAN_IN)
        merged = F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k)
        lists = lists.groupBy("query_id", "variant", F.floor(F.col("r") / FAN_IN).alias("r")).agg(merged.alias("best"))
    ranked = lists.select("query_id", F.posexplode("best").alias("place", "near"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), F.col("near.vec_id").alias("vec_id"), (-F.col("near.lost")).alias("score"))


def _whole(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows that take part in the search, with whole numbers for components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    codes = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select(F.col("vec_id").cast("long").alias("vec_id"), codes.alias("codes"))


def _matrix(rows: pa.Table, width: int) -> np.ndarray:
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in rows["codes"].chunks]).reshape(-1, width)


def _every(n: int) -> Column:
    """Repeats a row for every block number below ``n``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best rows of every hundredth row of ``embeddings``, found among all rows."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_products(vectors.where("vec_id % 100 = 0"), vectors)
