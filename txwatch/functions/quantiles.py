"""Exact population quantiles that stay distributed.

Spark's ``percentile`` keeps every distinct value of the column in one task,
which does not survive a population of billions of customers. Here the
order statistics a linear-interpolated quantile needs are found by
successive histogram refinement: each pass groups the remaining candidate
values into a fixed number of equal-width buckets (a bounded aggregate,
combined map-side), keeps only the bucket that holds the wanted rank, and
narrows the value range to that bucket's own minimum and maximum. Once a
range holds a single value, or few enough rows, the exact order statistic
is read with a bounded top-k. Every pass reads only the one column, so the
input should be persisted or cheap to rescan.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Buckets per refinement pass and the range size read directly by top-k.
BUCKETS = 4096
DIRECT_LIMIT = 20000


def _positions(n: int, q: float) -> tuple[int, int, float]:
    pos = (n - 1) * q
    lo = math.floor(pos)
    hi = math.ceil(pos)
    return lo, hi, pos - lo


def _stats(values: DataFrame):
    return values.agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()


def _kth_values(values: DataFrame, ranks: list[int], stats=None) -> dict[int, float]:
    """Exact 0-based order statistics of column ``v`` of ``values``."""
    result: dict[int, float] = {}
    # Each pending item: (lo, hi, offset, count, ranks) meaning the values in
    # [lo, hi] occupy sorted positions offset .. offset + count - 1.
    stats = stats or _stats(values)
    pending = [(stats["lo"], stats["hi"], 0, stats["n"], sorted(set(ranks)))]
    while pending:
        next_pending = []
        refine = []
        for lo, hi, offset, count, rks in pending:
            if lo == hi:
                for r in rks:
                    result[r] = lo
            elif count <= DIRECT_LIMIT:
                first = min(rks) - offset
                last = max(rks) - offset
                rows = (
                    values.where(F.col("v").between(lo, hi))
                    .orderBy("v")
                    .limit(last + 1)
                    .offset(first)
                    .collect()
                )
                for r in rks:
                    result[r] = rows[r - offset - first]["v"]
            else:
                refine.append((lo, hi, offset, count, rks))
        if not refine:
            break
        # One pass refines every open range at once.
        range_id = None
        for i, (lo, hi, _, _, _) in enumerate(refine):
            cond = F.col("v").between(lo, hi)
            range_id = F.when(cond, F.lit(i)) if range_id is None else range_id.when(cond, F.lit(i))
        bucket = None
        for i, (lo, hi, _, _, _) in enumerate(refine):
            expr = F.least(
                F.floor((F.col("v") - F.lit(lo)) / F.lit(hi - lo) * F.lit(BUCKETS)),
                F.lit(BUCKETS - 1),
            )
            if math.isinf(hi - lo):
                # No finite width to divide: part the infinities and the signs first.
                expr = F.when(F.col("v") == -math.inf, 0).when(F.col("v") < 0, 1).when(F.col("v") < math.inf, 2).otherwise(3)
            bucket = F.when(F.col("rid") == i, expr) if bucket is None else bucket.when(F.col("rid") == i, expr)
        hist = (
            values.select("v", range_id.alias("rid"))
            .where(F.col("rid").isNotNull())
            .select("rid", bucket.alias("b"), "v")
            .groupBy("rid", "b")
            .agg(F.count("v").alias("c"), F.min("v").alias("lo"), F.max("v").alias("hi"))
            .collect()
        )
        by_range: dict[int, list] = {}
        for row in hist:
            by_range.setdefault(row["rid"], []).append(row)
        for i, (_, _, offset, _, rks) in enumerate(refine):
            buckets = sorted(by_range.get(i, []), key=lambda r: r["b"])
            start = offset
            groups: dict[int, list[int]] = {}
            spans = []
            for row in buckets:
                spans.append((start, row))
                start += row["c"]
            for r in rks:
                for j, (s, row) in enumerate(spans):
                    if s <= r < s + row["c"]:
                        groups.setdefault(j, []).append(r)
                        break
            for j, rlist in groups.items():
                s, row = spans[j]
                next_pending.append((row["lo"], row["hi"], s, row["c"], rlist))
        pending = next_pending
    return result


def kth_smallest(df: DataFrame, column: str, k: int) -> float:
    """The ``k``-th smallest (0-based) non-null value of a double column."""
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    return _kth_values(values, [k])[k]


def exact_quantiles(df: DataFrame, column: str, qs: list[float]) -> list[float | None]:
    """Linear-interpolated quantiles of ``column`` (nulls and NaN skipped).

    Position ``q * (n - 1)`` over the ``n`` sorted values, interpolating
    between the two neighbouring order statistics.
    """
    values = df.select(F.col(column).cast("double").alias("v")).where(
        F.col("v").isNotNull() & ~F.isnan("v")
    )
    stats = _stats(values)
    n = stats["n"]
    if n == 0:
        return [None for _ in qs]
    wanted = []
    for q in qs:
        lo, hi, _ = _positions(n, q)
        wanted += [lo, hi]
    kth = _kth_values(values, wanted, stats)
    out = []
    for q in qs:
        lo, hi, frac = _positions(n, q)
        a, b = kth[lo], kth[hi]
        out.append(a if lo == hi or a == b else a + (b - a) * frac)
    return out


def frequency_quantiles(df: DataFrame, column: str, qs: list[float]) -> list[float | None]:
    """Exact quantiles of a column with few distinct values (a score on a grid).

    Counts per distinct value (combined map-side), then reads the order
    statistics from the cumulative counts; the histogram has at most as many
    rows as the column has distinct values.
    """
    hist = (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("double").alias("v"))
        .count()
        .orderBy("v")
        .collect()
    )
    n = sum(r["count"] for r in hist)
    if n == 0:
        return [None for _ in qs]

    def kth(k: int) -> float:
        seen = 0
        for r in hist:
            seen += r["count"]
            if k < seen:
                return r["v"]
        return hist[-1]["v"]

    out = []
    for q in qs:
        lo, hi, frac = _positions(n, q)
        a, b = kth(lo), kth(hi)
        out.append(a if lo == hi or a == b else a + (b - a) * frac)
    return out
