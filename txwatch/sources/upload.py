"""Branch uploads: all-text exports in the standard column names.

Each row is parsed strictly; rows whose customer, time or amount do not
parse go to a quarantine table with the file, line and reason instead of
being guessed at. Columns the export lacks are added with the conformed
defaults (counterparty ``ACC-EXTERNAL``, everything else null); those it has are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.sources.feeds import PLAIN_DECIMAL

EXTERNAL_ACCOUNT = "ACC-EXTERNAL"
TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):([0-5]\d(\.\d+)?)\z"

UPLOAD_COLUMNS = [
    "transaction_id",
    "customer_id",
    "timestamp",
    "amount",
    "transaction_type",
    "channel",
    "destination_account",
    "country_code",
    "is_laundering",
    "upload_file",
    "line_no",
]


def _col_or_null(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def parse_upload_time(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` (or with ``T``), optional fraction; anything else is null."""
    parts = [F.regexp_extract(text, TIME_PATTERN, i) for i in range(1, 7)]
    return F.when(
        text.rlike(TIME_PATTERN),
        F.try_make_timestamp_ntz(
            parts[0].try_cast("int"),
            parts[1].try_cast("int"),
            parts[2].try_cast("int"),
            parts[3].try_cast("int"),
            parts[4].try_cast("int"),
            parts[5].try_cast("decimal(16,6)"),
        ),
    )


def parse_upload(upload: DataFrame) -> DataFrame:
    """Every upload row with typed fields and a ``reject_reason`` (null when it parses)."""
    cust = F.trim(_col_or_null(upload, "customer_id"))
    amount_text = F.trim(_col_or_null(upload, "amount"))
    ts = parse_upload_time(_col_or_null(upload, "timestamp"))
    amount = F.when(amount_text.rlike(PLAIN_DECIMAL), amount_text.try_cast("double"))
    txid = F.trim(_col_or_null(upload, "transaction_id"))
    fallback_id = F.concat(F.lit("UPL-"), F.col("upload_file"), F.lit(":"), F.col("line_no").cast("string"))
    reasons = F.concat_ws(
        "; ",
        F.when(cust.isNull() | (cust == ""), F.lit("customer_id missing")),
        F.when(ts.isNull(), F.lit("timestamp unparsable")),
        F.when(amount.isNull(), F.lit("amount unparsable")),
    )
    return upload.select(
        F.when(txid.isNull() | (txid == ""), fallback_id).otherwise(txid).alias("transaction_id"),
        cust.alias("customer_id"),
        ts.alias("timestamp"),
        amount.alias("amount"),
        _col_or_null(upload, "transaction_type").alias("transaction_type"),
        _col_or_null(upload, "channel").alias("channel"),
        (F.col("destination_account") if "destination_account" in upload.columns else F.lit(EXTERNAL_ACCOUNT)).alias("destination_account"),
        _col_or_null(upload, "country_code").alias("country_code"),
        _col_or_null(upload, "is_laundering").try_cast("int").alias("is_laundering"),
        F.col("upload_file"),
        F.col("line_no").cast("long").alias("line_no"),
        F.when(reasons != "", reasons).alias("reject_reason"),
    )


def conform_ledger_upload(upload: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(parsed, quarantine)``: typed ledger rows and the rejected rows with their reason."""
    parsed = parse_upload(upload)
    good = parsed.where(F.col("reject_reason").isNull()).select(*UPLOAD_COLUMNS)
    bad = parsed.where(F.col("reject_reason").isNotNull()).select(
        "upload_file", "line_no", F.col("reject_reason").alias("reason")
    )
    return good, bad


def upload_report(upload: DataFrame) -> DataFrame:
    """Parsed and rejected row counts per upload file."""
    parsed = parse_upload(upload)
    return parsed.groupBy("upload_file").agg(
        F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("parsed_rows"),
        F.count(F.when(F.col("reject_reason").isNotNull(), 1)).alias("rejected_rows"),
    )
