"""Foreign transaction feeds mapped to standard ledger rows.

Two export layouts are recognised by their (lower-cased, trimmed) column
names: a mobile-money export with hourly ``step`` numbers and an inter-bank
payment export where every value arrives as text. Each feed row becomes one
ledger row; nothing is invented, so columns a feed lacks stay null.

Transaction IDs are built from a prefix, a hash of the row's content and an
ordinal among identical rows, so re-ingesting the same file gives the same
IDs whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.sources.tables import LEDGER_SCHEMA, conform

MOBILE_EPOCH = "2026-06-01 00:00:00"
PLAIN_DECIMAL = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Header markers of the two foreign layouts (lower-cased, trimmed names).
MOBILE_MARKERS = {"nameorig", "namedest"}
WIRE_MARKERS = {"amount paid", "amount_paid", "payment format", "payment_format", "from bank", "from_bank"}
LEDGER_MARKERS = {"transaction_id", "customer_id", "amount"}


def recognise_layout(columns: list[str]) -> str | None:
    """'mobile', 'wire', 'ledger' or None from a header."""
    names = {c.strip().lower() for c in columns}
    if names & MOBILE_MARKERS:
        return "mobile"
    if names & WIRE_MARKERS:
        return "wire"
    if LEDGER_MARKERS <= names:
        return "ledger"
    return None


def normalise_headers(df: DataFrame) -> DataFrame:
    """Lower-case and trim column names; spaces become underscores.

    The inter-bank export names both accounts ``Account`` (the CSV reader
    makes the repeat unique by appending its position); by position the
    first is the sender's and the second the receiver's.
    """
    names = [c.strip().lower().replace(" ", "_") for c in df.columns]
    accounts = [i for i, n in enumerate(names) if n == "account" or (n.startswith("account") and n[7:].isdigit())]
    if len(accounts) == 2 and "from_account" not in names:
        names[accounts[0]] = "from_account"
        names[accounts[1]] = "to_account"
    return df.toDF(*names)


def plain_amount(text: Column) -> Column:
    """A trimmed plain decimal number as a double, else null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(PLAIN_DECIMAL), trimmed.try_cast("double"))


def content_ids(df: DataFrame, prefix: str, name: str = "transaction_id") -> DataFrame:
    """Add ``prefix + content hash + '-' + ordinal among identical rows``.

    Identical rows are counted with a map-side-combined ``groupBy`` and
    expanded back with their ordinals, so a row repeated many times never
    needs a window over all its copies.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256).substr(1, 16)
    return counted.select(
        *cols,
        digest.alias("_digest"),
        F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_ordinal"),
    ).select(
        F.concat(F.lit(prefix), F.col("_digest"), F.lit("-"), F.col("_ordinal").cast("string")).alias(name),
        *cols,
    )


def normalize_paysim(feed: DataFrame) -> DataFrame:
    """Mobile-money rows as ledger rows (sender is the customer)."""
    feed = normalise_headers(feed)
    base = feed.select(
        F.col("nameorig").alias("customer_id"),
        F.timestamp_add("HOUR", F.col("step").cast("long"), F.lit(MOBILE_EPOCH).cast("timestamp_ntz")).alias(
            "timestamp"
        ),
        F.col("amount").cast("double").alias("amount"),
        F.col("type").alias("transaction_type"),
        F.col("namedest").alias("destination_account"),
        F.col("isfraud").cast("int").alias("is_laundering") if "isfraud" in feed.columns else F.lit(None).cast("int").alias("is_laundering"),
        F.col("step").alias("_step"),
    )
    with_ids = content_ids(base, "PS-TX-")
    return conform(with_ids, LEDGER_SCHEMA).drop("received_at")


def _wire_timestamp(text: Column) -> Column:
    pattern = r"^(\d{4})/(\d{2})/(\d{2}) (\d{2}):(\d{2})$"
    parts = [F.regexp_extract(text, pattern, i).try_cast("int") for i in range(1, 6)]
    return F.when(
        text.rlike(pattern),
        F.try_make_timestamp_ntz(parts[0], parts[1], parts[2], parts[3], parts[4], F.lit(0)),
    )


def normalize_ibm(feed: DataFrame) -> DataFrame:
    """Inter-bank payment rows (all text) as ledger rows (sender account is the customer)."""
    feed = normalise_headers(feed)
    customer = F.coalesce(F.col("from_account"), F.col("from_bank").cast("string"))
    base = feed.select(
        customer.alias("customer_id"),
        _wire_timestamp(F.col("timestamp")).alias("timestamp"),
        F.coalesce(plain_amount(F.col("amount_paid")), F.lit(0.0)).alias("amount"),
        F.col("payment_format").alias("transaction_type"),
        F.col("to_account").alias("destination_account"),
        F.col("is_laundering").cast("int").alias("is_laundering"),
        F.col("timestamp").alias("_raw_ts"),
        F.col("amount_paid").alias("_raw_amount"),
        F.col("from_bank").alias("_from_bank"),
        F.col("to_bank").alias("_to_bank"),
        F.col("amount_received").alias("_raw_received"),
        F.col("receiving_currency").alias("_rc"),
        F.col("payment_currency").alias("_pc"),
    )
    with_ids = content_ids(base, "IBM-TX-")
    return conform(with_ids, LEDGER_SCHEMA).drop("received_at")


def wire_payments(feed: DataFrame) -> DataFrame:
    """Who paid whom and when in the inter-bank feed, in ledger columns but without an id for each row."""
    feed = normalise_headers(feed)
    return feed.select(
        F.col("from_account").alias("customer_id"),
        F.col("to_account").alias("destination_account"),
        _wire_timestamp(F.col("timestamp")).alias("timestamp"),
        F.col("is_laundering").cast("int").alias("is_laundering"),
    )


def union_sources(frames: dict[str, DataFrame]) -> DataFrame:
    """Union-all of ledger-shaped frames by column name, tagged with their source."""
    out = None
    for source, df in frames.items():
        tagged = conform(df, LEDGER_SCHEMA).drop("received_at").withColumn("source", F.lit(source))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def ingest_tables(tables: dict[str, DataFrame]) -> tuple[DataFrame | None, list[tuple[str, str]]]:
    """Normalise every recognised table and union them; report the skipped ones.

    ``tables`` maps a name (file or table) to its DataFrame. Returns the
    unified ledger (None if nothing was recognised) and ``(name, reason)``
    for each table that was skipped as unknown or empty.
    """
    feeds: dict[str, DataFrame] = {}
    skipped = []
    for name, df in tables.items():
        layout = recognise_layout(df.columns)
        if layout is None:
            skipped.append((name, "unknown layout"))
        elif df.isEmpty():
            skipped.append((name, "empty"))
        else:
            # United before rows are numbered, so that equal rows of two files have ids of their own.
            feed = conform(df, LEDGER_SCHEMA) if layout not in ("mobile", "wire") else normalise_headers(df)
            feeds[layout] = feeds[layout].unionByName(feed, allowMissingColumns=True) if layout in feeds else feed
    normalise = {"mobile": normalize_paysim, "wire": normalize_ibm}
    frames = {layout: normalise[layout](feed) if layout in normalise else feed.drop("received_at") for layout, feed in feeds.items()}
    if not frames:
        return None, skipped
    return union_sources(frames), skipped


# File names of the standard ledger and customer exports, which are not foreign feeds.
RESERVED_FILES = ("transactions.csv", "customers.csv", "customers_processed.csv")


def read_csv_directory(spark: SparkSession, paths: list[str]) -> dict[str, DataFrame]:
    """Read each CSV file as text columns, keyed by path; files that fail to read are left out."""
    out = {}
    for path in paths:
        if not path.lower().endswith(".csv"):
            continue
        try:
            out[path] = spark.read.option("header", True).option("inferSchema", False).csv(path)
        except Exception:
            continue
    return out


def list_feed_files(spark: SparkSession, folder: str) -> list[str]:
    """The CSV files directly in ``folder`` other than the standard exports (listed by Spark)."""
    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder).select("path").collect()
    )
    paths = sorted(r["path"] for r in listing)
    return [p for p in paths if p.rsplit("/", 1)[-1].lower() not in RESERVED_FILES]


def ingest_directory(spark: SparkSession, folder: str) -> tuple[DataFrame | None, list[tuple[str, str]]]:
    """Normalise every foreign feed CSV in ``folder``; returns the unified ledger and the skipped files."""
    paths = list_feed_files(spark, folder)
    frames = read_csv_directory(spark, paths)
    unreadable = [(p, "unreadable") for p in paths if p not in frames]
    unified, skipped = ingest_tables(frames)
    return unified, unreadable + skipped
