"""Where money went: accounts that payments reach in the order of time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.session import materialize


def trace_laundered_funds(payments: DataFrame) -> DataFrame:
    """Accounts that laundered money may have reached: ``account``, ``hops``, ``first_exposed_at``, ``tainted_received``.

    ``payments`` are ledger rows: ``customer_id`` pays ``destination_account`` at ``timestamp``. Payments labelled as laundering are
    tainted; so is every payment by an account that received a tainted one strictly earlier, over any number of
    steps. ``hops`` is the least number of steps from a labelled payment. Rows without a receiver or time are ignored.

    Each round follows the accounts whose first tainted receipt has just moved to an earlier time, and only through the payments
    between the new time and the old one. So every payment is tainted once, in the round of its step, and one table with a row per account
    is all that a round hands to the next.
    """
    sent = materialize(
        payments.where(F.col("destination_account").isNotNull() & F.col("timestamp").isNotNull()).select(
            F.col("customer_id").alias("sender"), F.col("destination_account").alias("account"), F.col("timestamp").alias("at"),
            F.coalesce(F.col("is_laundering") == 1, F.lit(False)).alias("labelled"),
        )
    )
    others = sent.where(~F.col("labelled"))
    reached, step = _received(sent.where("labelled"), 0).withColumn("before", F.lit(None).cast("timestamp_ntz")), 0
    while True:
        reached = materialize(reached)
        moved = reached.where("before is null or first_exposed_at < before")
        if moved.isEmpty():
            return reached.drop("before")
        step += 1
        exposed = moved.select(F.col("account").alias("sender"), "first_exposed_at", "before")
        next_paid = others.join(exposed, "sender").where("at > first_exposed_at and (before is null or at <= before)")
        received = _received(next_paid, step).withColumn("new", F.lit(True))
        known = reached.drop("before").withColumn("new", F.lit(False))
        reached = known.unionByName(received).groupBy("account").agg(
            F.min("hops").alias("hops"),
            F.min("first_exposed_at").alias("first_exposed_at"),
            F.sum("tainted_received").alias("tainted_received"),
            F.min(F.when(~F.col("new"), F.col("first_exposed_at"))).alias("before"),
        )


def _received(tainted: DataFrame, step: int) -> DataFrame:
    """Per account, when and how many of these payments it received."""
    return tainted.groupBy("account").agg(
        F.lit(step).alias("hops"), F.min("at").alias("first_exposed_at"), F.count(F.lit(1)).alias("tainted_received")
    )
