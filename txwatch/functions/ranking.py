"""Global ranks without a single-partition window.

``row_number()`` over an unpartitioned window moves the whole result into
one task. ``global_rank`` instead range-partitions the rows on the sort key
(distributed sort), numbers rows inside each partition from the position
``monotonically_increasing_id`` encodes, and adds the row counts of all
earlier partitions (a table with one row per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txwatch.session import materialize


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", dtype: str = "int") -> DataFrame:
    """Add a 1-based ``name`` column of type ``dtype`` numbering rows in ``order`` (a total order)."""
    sorted_df = (
        df.repartitionByRange(_shuffle_partitions(df), *order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    )
    # Both the partition counts and the numbered rows must see the same partitions.
    sorted_df = materialize(sorted_df)
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window over it is bounded by the partition count.
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        sorted_df.join(F.broadcast(offsets), "_pid", "left")
        .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + local + 1).cast(dtype))
        .drop("_pid", "_mid", "_off")
    )


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k (bounded by ``k``)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
