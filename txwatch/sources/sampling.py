"""Seeded, exact-size samples that do not depend on partitioning.

Every row gets a uniform key in [0, 1) from a seeded hash of its content and
its ordinal among identical rows; the sample is the ``n`` rows with the
smallest keys. The cut-off key is found with the distributed order-statistic
search, so no task or driver ever holds the sample itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.functions.quantiles import kth_smallest

KEY_BITS = 53


def _keyed(df: DataFrame, seed: int) -> DataFrame:
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    expanded = counted.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_ord"))
    h = F.xxhash64(F.lit(int(seed)), F.to_json(F.struct(*[F.col(c) for c in cols])), F.col("_ord"))
    key = h.bitwiseAND(F.lit((1 << KEY_BITS) - 1)).cast("double") / F.lit(float(1 << KEY_BITS))
    return expanded.withColumn("_key", key)


def sample_rows(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, each row equally likely, chosen by ``seed`` and content."""
    keyed = _keyed(df, seed).persist()
    total = keyed.count()
    if total <= n:
        return keyed.drop("_ord", "_key")
    if n <= 0:
        return keyed.where(F.lit(False)).drop("_ord", "_key")
    cut = kth_smallest(keyed, "_key", n - 1)
    below = keyed.where(F.col("_key") < F.lit(cut))
    taken = below.count()
    # Keys equal to the cut-off (hash ties) fill the remaining places in a fixed order.
    ties = keyed.where(F.col("_key") == F.lit(cut)).orderBy("_ord", *df.columns).limit(n - taken)
    return below.unionByName(ties).drop("_ord", "_key")


def sample_keep_positives(df: DataFrame, max_rows: int, label: str, seed: int = 42) -> DataFrame:
    """At most ``max_rows`` rows: every positive plus a seeded sample of the negatives."""
    total = df.count()
    if total <= max_rows:
        return df
    positives = df.where(F.col(label) == 1)
    negatives = df.where(~(F.col(label) == 1) | F.col(label).isNull())
    room = max(0, max_rows - positives.count())
    return positives.unionByName(sample_rows(negatives, room, seed))
