"""Readers for the monitoring tables stored as Parquet.

A data folder holds one Parquet dataset per table (``<folder>/<table>.parquet``).
Readers select columns by name and cast them to the canonical types, so a
later ``select`` prunes columns at the scan and filters reach the Parquet
reader as pushed predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("destination_account", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("is_laundering", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]
# The standard eight columns every ledger source must provide.
STANDARD_COLUMNS = LEDGER_COLUMNS[:8]

CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("risk_rating", T.StringType()),
        T.StructField("account_opened_date", T.DateType()),
        T.StructField("kyc_status", T.StringType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)
CUSTOMER_COLUMNS = [f.name for f in CUSTOMER_SCHEMA.fields]


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: cast present columns, add absent ones as null."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_ledger(spark: SparkSession, data_dir: str, name: str = "txn_ledger") -> DataFrame:
    """The transaction ledger with canonical column types."""
    return conform(read_table(spark, data_dir, name), LEDGER_SCHEMA)


def read_customers(spark: SparkSession, data_dir: str, name: str = "customer_master") -> DataFrame:
    """The customer master with canonical column types (re-submitted rows kept)."""
    return conform(read_table(spark, data_dir, name), CUSTOMER_SCHEMA)


def validate_ledger(df: DataFrame) -> list[str]:
    """Names of standard ledger columns missing from ``df``."""
    return [c for c in STANDARD_COLUMNS if c not in df.columns]


EXTERNAL_ACCOUNT = "ACC-EXTERNAL"


def read_csv(spark: SparkSession, paths) -> DataFrame:
    """CSV files with a header as text, every value as it was written: line breaks, quotes and outer spaces included."""
    raw = spark.read.csv(paths, header=True, multiLine=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return raw.toDF(*[c.strip() for c in raw.columns])


def read_ledger_csv(spark: SparkSession, paths) -> DataFrame:
    """A standard-layout ledger CSV (with header) read as text and typed leniently.

    Columns are selected by name; values that do not parse become null
    (``try_cast``), and missing standard columns are added by ``conform_ledger``.
    """
    raw = read_csv(spark, paths)
    typed = []
    for field in LEDGER_SCHEMA.fields:
        if field.name in raw.columns:
            col = F.trim(F.col(field.name)) if field.dataType != T.StringType() else F.col(field.name)
            typed.append(col.try_cast(field.dataType).alias(field.name))
    return conform_ledger(raw.select(*typed))


def conform_ledger(df: DataFrame) -> DataFrame:
    """Add the standard columns a source lacks: counterparty ``ACC-EXTERNAL``, everything else null.

    Nothing is invented: a missing country or channel stays null, so it can
    never raise a high-risk alert.
    """
    out = conform(df, LEDGER_SCHEMA)
    if "destination_account" not in df.columns:
        out = out.withColumn("destination_account", F.lit(EXTERNAL_ACCOUNT))
    return out


def read_customers_csv(spark: SparkSession, paths) -> DataFrame:
    """A customer master CSV (with header), typed leniently."""
    raw = read_csv(spark, paths)
    typed = [
        F.col(f.name).try_cast(f.dataType).alias(f.name) for f in CUSTOMER_SCHEMA.fields if f.name in raw.columns
    ]
    return conform(raw.select(*typed), CUSTOMER_SCHEMA)
