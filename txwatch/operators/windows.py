"""Time slices of the ledger.

Bounds become zone-free timestamp literals so the predicate is pushed to the
Parquet reader and row groups outside the slice are skipped.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.functions.expressions import ntz


def newest_timestamp(ledger: DataFrame):
    """The newest transaction time of the ledger (the anchor of trailing windows)."""
    return ledger.agg(F.max("timestamp").alias("m")).first()["m"]


def trailing_days(ledger: DataFrame, days: float, anchor=None) -> DataFrame:
    """Rows with ``timestamp >= anchor - days`` where the anchor is the newest timestamp."""
    if anchor is None:
        anchor = newest_timestamp(ledger)
    if anchor is None:
        return ledger.where(F.lit(False))
    start = anchor - datetime.timedelta(days=days)
    return ledger.where(F.col("timestamp") >= ntz(start))


def _as_date(value) -> datetime.date:
    if isinstance(value, datetime.datetime):
        return value.date()
    if isinstance(value, datetime.date):
        return value
    return datetime.date.fromisoformat(str(value)[:10])


def date_range(ledger: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Rows with ``start 00:00 <= timestamp <= end 00:00``; a missing bound is open."""
    cond = F.col("timestamp").isNotNull()
    if start_date is not None:
        cond = cond & (F.col("timestamp") >= ntz(_as_date(start_date)))
    if end_date is not None:
        cond = cond & (F.col("timestamp") <= ntz(_as_date(end_date)))
    if start_date is None and end_date is None:
        return ledger
    return ledger.where(cond)


def slice_ledger(ledger: DataFrame, days=None, start_date=None, end_date=None, default_days: int = 30) -> DataFrame:
    """A date range when any date bound is given, else the trailing ``days`` window."""
    if start_date is not None or end_date is not None:
        return date_range(ledger, start_date, end_date)
    return trailing_days(ledger, default_days if days is None else days)
