"""Ingestion, versioning and sampling jobs over a data folder.

Each function takes ``(spark, data_dir, ...)``. Jobs whose purpose is a table write it to a ``TableStore``, by
default one of their own below the warehouse folder, and return it as read from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.functions.expressions import money_sum
from txwatch.operators import activity, flows
from txwatch.operators import features as feat
from txwatch.operators import ledger_views as views
from txwatch.operators import versions
from txwatch.policy import DEFAULT_POLICY, Policy
from txwatch.sources import feeds, sampling, upload
from txwatch.sources.store import TableStore
from txwatch.sources.tables import read_customers, read_ledger, read_table


def normalize_paysim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mobile-money feed as standard ledger rows."""
    return feeds.normalize_paysim(read_table(spark, data_dir, "mobile_money_feed"))


def normalize_ibm(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inter-bank payment feed as standard ledger rows."""
    return feeds.normalize_ibm(read_table(spark, data_dir, "bank_wire_feed"))


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard ledger and both normalised feeds, tagged by source."""
    return feeds.union_sources(
        {
            "ledger": read_ledger(spark, data_dir),
            "mobile": feeds.normalize_paysim(read_table(spark, data_dir, "mobile_money_feed")),
            "wire": feeds.normalize_ibm(read_table(spark, data_dir, "bank_wire_feed")),
        }
    )


def ingest_foreign_feeds(
    spark: SparkSession,
    data_dir: str,
    tables: tuple[str, ...] = ("mobile_money_feed", "bank_wire_feed"),
    store: TableStore | None = None,
) -> DataFrame:
    """Recognise each feed's layout from its header, normalise and union them.

    Writes the unified ledger (table ``ledger``) and the names of unknown or empty tables with the reason they were left
    out (``skipped``).
    """
    frames = {name: read_table(spark, data_dir, name) for name in tables}
    unified, skipped = feeds.ingest_tables(frames)
    if unified is None:
        unified = spark.createDataFrame(
            [],
            "transaction_id string, customer_id string, timestamp timestamp_ntz, amount double, "
            "transaction_type string, channel string, destination_account string, country_code string, "
            "is_laundering int, source string",
        )
    store = store or TableStore.of_job(spark, "foreign-feeds", data_dir)
    store.replace(ledger=unified, skipped=spark.createDataFrame(skipped, "name string, reason string"))
    return store.read("ledger")


def conform_ledger_upload(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Typed ledger rows of the branch upload (table ``rows``).

    Also writes the rows that can't be parsed (``quarantine``) and the counts per file (``files``).
    """
    raw = read_table(spark, data_dir, "ledger_upload")
    good, bad = upload.conform_ledger_upload(raw)
    store = store or TableStore.of_job(spark, "upload", data_dir)
    store.replace(rows=good, quarantine=bad, files=upload.upload_report(raw))
    return store.read("rows")


def dedupe_ledger_versions(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The current version (latest received_at) of every transaction (table ``ledger``)."""
    store = store or TableStore.of_job(spark, "current-ledger", data_dir)
    store.replace(ledger=versions.dedupe_ledger_versions(read_ledger(spark, data_dir)))
    return store.read("ledger")


def customer_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and volumes per customer, day and transaction type, as the base of daily-limit rules."""
    return activity.customer_daily_activity(versions.dedupe_ledger_versions(read_ledger(spark, data_dir)))


def behavior_shift(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Customers' recent volume against their own preceding 90 days."""
    return activity.behavior_shift(versions.dedupe_ledger_versions(read_ledger(spark, data_dir)), days)


def merge_upload_into_ledger(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Upsert the conformed branch upload into the current ledger by transaction_id.

    The merged ledger (table ``ledger``) and the rows that can't be parsed (``quarantine``) are replaced together.
    """
    current = versions.dedupe_ledger_versions(read_ledger(spark, data_dir))
    good, bad = upload.conform_ledger_upload(read_table(spark, data_dir, "ledger_upload"))
    store = store or TableStore.of_job(spark, "merged-ledger", data_dir)
    store.replace(ledger=versions.merge_upload(current, good), quarantine=bad)
    return store.read("ledger")


def currency_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The currency transaction reports that are due."""
    return activity.currency_reports(versions.dedupe_ledger_versions(read_ledger(spark, data_dir)), read_customers(spark, data_dir))


def peer_group_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers' turnover against that of their occupation."""
    return activity.peer_group_outliers(versions.dedupe_ledger_versions(read_ledger(spark, data_dir)), read_customers(spark, data_dir))


def trace_laundered_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that the inter-bank feed's laundering payments may have reached."""
    return flows.trace_laundered_funds(feeds.wire_payments(read_table(spark, data_dir, "bank_wire_feed")))


def derive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """A customer table built from the ledger's distinct ids."""
    return views.derive_customers(read_ledger(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str, n: int = 500000, seed: int = 42) -> DataFrame:
    """A uniform seeded sample of exactly ``min(n, rows)`` mobile-money rows."""
    feed = read_table(spark, data_dir, "mobile_money_feed").select(
        "step", "type", "amount", "nameOrig", "nameDest", "isFraud"
    )
    return sampling.sample_rows(feed, n, seed)


def sample_keep_positives(spark: SparkSession, data_dir: str, max_rows: int = 500000, seed: int = 42) -> DataFrame:
    """The inter-bank feed capped at ``max_rows`` while keeping every laundering row."""
    feed = read_table(spark, data_dir, "bank_wire_feed").select(
        "timestamp", "from_account", "amount_paid", "is_laundering"
    )
    return sampling.sample_keep_positives(feed, max_rows, "is_laundering", seed)


def approx_distinct_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct destination counts per customer."""
    return views.approx_distinct_counterparties(read_ledger(spark, data_dir))


def approx_population_thresholds(
    spark: SparkSession, data_dir: str, accuracy: int = 10000, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Volume p85/p95 and amount p95 from rank-bounded approximate quantiles."""
    ledger = read_ledger(spark, data_dir)
    vols = feat.customer_amount_stats(ledger).agg(
        F.percentile_approx("total_tx_volume", [policy.high_volume_quantile, policy.volume_p95_quantile], accuracy).alias("v")
    ).first()["v"] or [None, None]
    amt = ledger.agg(F.percentile_approx("amount", policy.large_amount_quantile, accuracy).alias("a")).first()["a"]
    return spark.createDataFrame(
        [(vols[0], vols[1], amt)], "volume_p85 double, volume_p95 double, amount_p95 double"
    )


def ledger_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total ledger volume as one row (exact decimal sum)."""
    return read_ledger(spark, data_dir).agg(money_sum(F.col("amount")).alias("total_volume"))


def upload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch-upload rows that cannot be parsed, with file, line and reason."""
    _, bad = upload.conform_ledger_upload(read_table(spark, data_dir, "ledger_upload"))
    return bad


def upload_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed and rejected row counts per branch-upload file."""
    return upload.upload_report(read_table(spark, data_dir, "ledger_upload"))
