"""Rapid cash-out detection: a withdrawal right after an inbound wire or deposit.

The rule needs each transaction's immediate predecessor in the customer's
history (ordered by timestamp, transaction_id, received_at). A window
partitioned by customer alone would put a money-service business holding a
large share of the ledger into one task, so the history is cut into time
slices and the window runs over ``(customer_id, slice)``.

A predecessor only matters when it lies within the cash-out gap, so every
row that falls within the gap before a slice boundary is also sent, as a
context copy, into the slice(s) it could precede. The last context row of a
slice is then the true predecessor of the slice's first row whenever that
predecessor is close enough to count. One scan, one shuffle (plus the small
share of rows near slice ends) and one window, however the rows are skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txwatch.functions.expressions import hours_since_epoch
from txwatch.policy import Policy

SORTED_ROWS = 1_000_000  # ledger rows that a task sorts in memory, on average


def order_columns(ledger: DataFrame) -> list[str]:
    """The history order present in ``ledger``: time, transaction_id, then arrival or place in an upload."""
    return [c for c in ("timestamp", "transaction_id", "received_at", "upload_file", "line_no") if c in ledger.columns]


def _gap(policy: Policy) -> Column:
    return F.expr(f"INTERVAL '{int(policy.cashout_max_gap_seconds)}' SECOND")


def _is_event(policy: Policy, ttype: Column, ts: Column, prev_type: Column, prev_ts: Column) -> Column:
    return (
        (ttype == policy.cashout_outbound_type)
        & prev_type.isin(*policy.cashout_inbound_types)
        & (prev_ts >= ts - _gap(policy))
    )


def mark_rapid_cashouts(ledger: DataFrame, policy: Policy, rows: int = 0) -> DataFrame:
    """Every ledger row with its predecessor and a ``cashout_event`` flag (0/1).

    ``prev_transaction_id``, ``prev_type`` and ``prev_timestamp`` are filled
    whenever the predecessor lies within the cash-out gap (they may be null
    for an older predecessor, which can never make an event). With ``rows``,
    the ledger's row count, a large ledger is sorted in more partitions than
    the session's, so that no task has to spill.
    """
    order = order_columns(ledger)
    width = policy.cashout_slice_hours

    def slice_of(ts: Column) -> Column:
        return F.floor(hours_since_epoch(ts) / F.lit(width))

    own = slice_of(F.col("timestamp"))
    reach = slice_of(F.col("timestamp") + _gap(policy))
    copies = F.when(F.col("timestamp").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), (reach - own).cast("int")))
    expanded = ledger.select("*", F.explode(copies).alias("_copy")).withColumn("_slice", own + F.col("_copy"))
    partitions = rows // SORTED_ROWS + 1
    if partitions > int(ledger.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        expanded = expanded.repartition(partitions, "customer_id", "_slice")
    w = Window.partitionBy("customer_id", "_slice").orderBy(*order)
    marked = (
        expanded.withColumn("prev_transaction_id", F.lag("transaction_id").over(w))
        .withColumn("prev_type", F.lag("transaction_type").over(w))
        .withColumn("prev_timestamp", F.lag("timestamp").over(w))
        .where(F.col("_copy") == 0)
    )
    event = F.coalesce(
        _is_event(policy, F.col("transaction_type"), F.col("timestamp"), F.col("prev_type"), F.col("prev_timestamp")),
        F.lit(False),
    )
    return marked.withColumn("cashout_event", event.cast("int")).drop("_copy", "_slice")


def rapid_cashout_events(ledger: DataFrame, policy: Policy) -> DataFrame:
    """One row per rapid cash-out withdrawal with its predecessor."""
    marked = mark_rapid_cashouts(ledger, policy)
    minutes = F.timestamp_diff("MICROSECOND", F.col("prev_timestamp"), F.col("timestamp")).cast("double") / F.lit(6e7)
    return marked.where(F.col("cashout_event") == 1).select(
        "transaction_id",
        "customer_id",
        "timestamp",
        "prev_transaction_id",
        "prev_type",
        minutes.alias("minutes_since_prev"),
    )
