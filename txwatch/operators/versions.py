"""Current versions of resent and corrected transactions, and upserts.

The ledger feed resends rows and sends corrections that repeat a
transaction_id with a later ``received_at``. The current version of a
transaction is its row with the latest ``received_at``; it is picked with
``max_by`` inside a ``groupBy`` (partial aggregation per task), so a heavily
repeated transaction_id does not gather all its copies in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def dedupe_ledger_versions(ledger: DataFrame) -> DataFrame:
    """One row per transaction_id: the row with the latest received_at."""
    others = [c for c in ledger.columns if c != "transaction_id"]
    # Ordering by (received_at, whole row) makes the pick independent of input order.
    picked = ledger.groupBy("transaction_id").agg(
        F.max(F.struct(F.col("received_at").alias("_r"), *[F.col(c) for c in others])).alias("_v")
    )
    return picked.select("transaction_id", *[F.col(f"_v.{c}").alias(c) for c in others]).select(*ledger.columns)


def latest_upload_rows(parsed: DataFrame) -> DataFrame:
    """Within an upload, the row with the greatest (upload_file, line_no) per transaction_id."""
    others = [c for c in parsed.columns if c not in ("transaction_id", "upload_file", "line_no")]
    picked = parsed.groupBy("transaction_id").agg(
        F.max(F.struct("upload_file", "line_no", *others)).alias("_v")
    )
    return picked.select("transaction_id", *[F.col(f"_v.{c}").alias(c) for c in ["upload_file", "line_no"] + others])


def _latest_by_trimmed_id(current: DataFrame) -> DataFrame:
    """One row per id without its outer spaces (``_key``), the latest received one."""
    row = F.struct("received_at", *[F.col(c) for c in current.columns if c != "received_at"])
    picked = current.groupBy(F.trim("transaction_id").alias("_key")).agg(F.max(row).alias("_v"))
    return picked.select("_key", *[F.col("_key" if c == "transaction_id" else f"_v.{c}").alias(c) for c in current.columns])


def merge_upload(current: DataFrame, parsed_upload: DataFrame) -> DataFrame:
    """Upsert conformed upload rows into the current-version ledger by trimmed transaction_id."""
    up = latest_upload_rows(parsed_upload).select(
        F.col("transaction_id").alias("_key"),
        F.col("transaction_id").alias("u_id"),
        *[F.col(c).alias(f"u_{c}") for c in ("customer_id", "timestamp", "amount", "transaction_type",
                                              "channel", "destination_account", "country_code", "is_laundering")],
    )
    led = _latest_by_trimmed_id(current)
    joined = led.join(up, "_key", "full_outer")
    in_ledger = F.col("transaction_id").isNotNull()
    in_upload = F.col("u_id").isNotNull()
    origin = F.when(in_ledger & in_upload, "updated").when(in_ledger, "ledger").otherwise("inserted")

    def pick(c: str):
        return F.when(in_upload, F.col(f"u_{c}")).otherwise(F.col(c))

    def keep(c: str):
        return F.when(in_ledger, F.col(c)).otherwise(F.col(f"u_{c}"))

    return joined.select(
        F.coalesce(F.col("transaction_id"), F.col("u_id")).alias("transaction_id"),
        pick("customer_id").alias("customer_id"),
        pick("timestamp").alias("timestamp"),
        pick("amount").alias("amount"),
        pick("transaction_type").alias("transaction_type"),
        keep("channel").alias("channel"),
        keep("destination_account").alias("destination_account"),
        keep("country_code").alias("country_code"),
        keep("is_laundering").cast("int").alias("is_laundering"),
        F.when(in_ledger & ~in_upload, F.col("received_at")).alias("received_at"),
        origin.alias("origin"),
    )
