"""A small filter that keeps rows without a partner out of a join's shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27  # 16 MB in all, however many keys there are


def mark_possible(rows: DataFrame, keys: DataFrame, column: str, name: str = "possible") -> DataFrame:
    """``rows`` with a boolean ``name``: false if ``column``'s value is surely not among the ``keys``.

    The keys' hashes are marked in bitmaps, which every task gets. One million keys give a wrong true for less than one in a
    hundred other values, so a join on ``column`` must follow; it then shuffles hardly more rows than it needs.
    """
    place = F.pmod(F.xxhash64(column), F.lit(BITS))
    marks = keys.select(F.bitmap_bucket_number(place).alias("_bucket"), F.bitmap_bit_position(place).alias("_bit"))
    bitmaps = marks.repartition("_bucket").groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    placed = rows.select("*", F.bitmap_bucket_number(place).alias("_bucket"), F.bitmap_bit_position(place).alias("_bit"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1
    return placed.join(F.broadcast(bitmaps), "_bucket", "left").select(*[F.col(f"`{c}`") for c in rows.columns], F.coalesce(marked, F.lit(False)).alias(name))
