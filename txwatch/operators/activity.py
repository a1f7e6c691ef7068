"""Customer activity over time, counted on current transaction versions."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txwatch.functions.expressions import MONEY, ntz
from txwatch.functions.ranking import global_rank
from txwatch.operators.profiles import first_names
from txwatch.operators.windows import newest_timestamp

BASELINE_DAYS = 90
SHIFT_PCT = 200.0
REPORTABLE_CASH = 10_000  # cash above this sum in one day has to be reported


def _volume(condition=None):
    """Exact decimal sum of the non-null amounts, 0 if there are none."""
    amount = F.col("amount").cast(MONEY)
    return F.coalesce(F.sum(amount if condition is None else F.when(condition, amount)), F.lit(0).cast(MONEY))


def customer_daily_activity(current: DataFrame) -> DataFrame:
    """Counts and volumes per customer, calendar day and transaction type, with the day's totals on each row.

    Types that differ only in case or outer spaces are one. The window for the day's totals runs over one row per type,
    so a customer with very many transactions in a day does not gather them in one task.
    """
    per_type = current.groupBy(
        "customer_id",
        F.to_date("timestamp").alias("day"),
        F.lower(F.trim("transaction_type")).alias("transaction_type"),
    ).agg(F.count(F.lit(1)).alias("tx_count"), _volume().alias("volume"))
    day = Window.partitionBy("customer_id", "day")
    return per_type.select(
        "customer_id",
        "day",
        "transaction_type",
        "tx_count",
        F.col("volume").cast("double").alias("tx_volume"),
        F.sum("tx_count").over(day).alias("day_count"),
        F.sum("volume").over(day).cast("double").alias("day_volume"),
    )


def behavior_shift(current: DataFrame, days: int = 30) -> DataFrame:
    """Each customer's volume per day in the last ``days`` days against the 90 days before them.

    ``is_shifted`` marks rises above 200 % and accounts with new volume after a baseline of none. An empty ledger gives
    an empty result.
    """
    newest = newest_timestamp(current)
    if newest is None:
        newest = datetime.datetime(1970, 1, 1)
    start = newest - datetime.timedelta(days=days)
    recent = F.col("timestamp") >= ntz(start)
    sums = (
        current.where(F.col("timestamp") >= ntz(start - datetime.timedelta(days=BASELINE_DAYS)))
        .groupBy("customer_id")
        .agg(
            F.count_if(recent).alias("recent_count"),
            F.count_if(~recent).alias("baseline_count"),
            F.round(_volume(recent), 2).cast("double").alias("recent_volume"),
            F.round(_volume(~recent), 2).cast("double").alias("baseline_volume"),
        )
    )
    base = F.col("baseline_volume") * days
    change = F.when(F.col("baseline_volume") > 0, (F.col("recent_volume") * BASELINE_DAYS - base) * 100 / base)
    return sums.withColumn("change_pct", change).withColumn(
        "is_shifted", F.coalesce(F.col("change_pct") > SHIFT_PCT, F.col("recent_volume") > 0)
    )


def currency_reports(current: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers whose cash in or cash out of one day sums to more than the reportable amount.

    Both directions are separate. ``is_split`` marks sums of which no single transaction would have had to be reported. Customer ids
    that differ only in case or outer spaces are one customer; amounts that aren't finite and positive are left out.
    """
    kind, amount = F.lower(F.trim("transaction_type")), F.col("amount")
    customer = F.upper(F.trim("customer_id")).alias("customer_id")
    direction = F.when(kind.isin("deposit", "cash deposit"), "in").when(kind.isin("withdrawal", "cash withdrawal"), "out")
    cash = current.where((amount > 0) & (amount < float("inf")) & direction.isNotNull())
    sums = cash.groupBy(customer, F.to_date("timestamp").alias("day"), direction.alias("direction")).agg(
        F.count(F.lit(1)).alias("tx_count"), F.round(_volume(), 2).alias("total"), F.max("amount").alias("largest_amount")
    )
    due = sums.where(F.col("total") > REPORTABLE_CASH)
    names = first_names(customers.select(customer, "customer_name"))
    return due.join(names, "customer_id", "left").select(
        "customer_id", "day", "direction", "customer_name", "tx_count", F.col("total").cast("double").alias("cash_total"), "largest_amount",
        (F.col("largest_amount") <= REPORTABLE_CASH).alias("is_split"),
    )


def peer_group_outliers(current: DataFrame, customers: DataFrame) -> DataFrame:
    """Each customer's turnover against the median and 95th percentile of customers with the same occupation.

    The quantiles are exact: all customers are ranked together by group and turnover in a distributed sort, so a group of any
    size needs no single task. Customers without an occupation form the group ``unknown``.
    """
    volumes = current.groupBy("customer_id").agg(F.round(_volume(), 2).cast("double").alias("total_volume"))
    job = F.nullif(F.lower(F.trim("occupation")), F.lit(""))
    first = F.min(F.struct("customer_name", F.col("occupation").isNull().alias("missing"), "occupation")).getField("occupation").alias("occupation")
    jobs = customers.groupBy("customer_id").agg(first)
    members = volumes.join(jobs, "customer_id", "left").select("customer_id", "total_volume", F.coalesce(job, F.lit("unknown")).alias("peer_group"))
    ranked = global_rank(members, [F.asc("peer_group"), F.asc("total_volume"), F.asc("customer_id")], "place", "long")
    groups = ranked.groupBy("peer_group").agg(F.count(F.lit(1)).alias("peer_count"), F.min("place").alias("first"))
    placed = ranked.join(groups, "peer_group").withColumn("place", F.col("place") - F.col("first"))

    def quantile(q: float):
        at = q * (F.col("peer_count") - 1)
        low = F.max(F.when(F.col("place") == F.floor(at), F.col("total_volume")))
        high = F.max(F.when(F.col("place") == F.ceil(at), F.col("total_volume")))
        return low + (high - low) * F.max(at - F.floor(at))

    bounds = placed.groupBy("peer_group", "peer_count").agg(quantile(0.5).alias("peer_median"), quantile(0.95).alias("peer_p95"))
    return members.join(bounds, "peer_group").select(
        "customer_id", "peer_group", "total_volume", "peer_count", "peer_median", "peer_p95",
        F.when(F.col("peer_median") > 0, F.col("total_volume") / F.col("peer_median")).alias("times_median"),
        (F.col("total_volume") > F.col("peer_p95")).alias("is_outlier"),
    )
