"""Structured Streaming over the ledger feed: current versions, alerts, tiers.

The feed delivers ledger rows in arrival order, some days late, and
corrections that repeat a transaction_id with a later ``received_at``. A
streaming query reads the feed folder and hands each micro-batch to
``LedgerStreamStore.process_batch`` (``foreachBatch``), which

1. keeps the batch rows that are at least as new as the stored version of
   their transaction (a transaction-id index holds the latest received_at
   and event day of every transaction, in buckets by the month of its first
   arrival and the hash of its id, so that a batch rewrites few of them);
2. records the batch's change set (new versions and the versions they
   replace) under ``changes/batch_id=N``;
3. upserts the current-version table, which is partitioned by event day:
   only the days the batch's rows enter or leave are rewritten (an emptied
   day keeps one placeholder row without an id), then the touched index
   buckets; merging keeps the latest ``received_at``, so applying a batch
   twice changes nothing;
4. recomputes the alerts the change set can affect, reading only the days
   and customers concerned, and appends the differences (raised or
   retracted) to an alert log under ``<alerts>/batch_id=N``;
5. optionally rescores the whole population's tiers (they depend on
   population quantiles) and replaces the tier table.

Every write of a batch replaces that batch's own output, and the change set
of a replayed batch is read back rather than recomputed. Days and buckets are
replaced from a complete staged copy; if a stop leaves only some of them in
place, the replayed batch first puts the staged copy in place again. So a query that is
stopped and restarted from its checkpoint neither loses nor repeats output.
No state is dropped for lateness: a correction arriving at any time is
merged. The current view of an alert log is the latest entry per key.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.functions.expressions import money_sum, ntz
from txwatch.functions.membership import mark_possible
from txwatch.operators.cashout import mark_rapid_cashouts
from txwatch.operators.profiles import risk_profiles
from txwatch.policy import DEFAULT_POLICY, Policy
from txwatch.sources.tables import LEDGER_COLUMNS, LEDGER_SCHEMA


# Largest number of affected customers filtered by a literal id list.
LITERAL_CUSTOMERS = 10000
# The tables that batches replace in part, and the column whose partitions are replaced.
PARTITION_COLUMNS = {"current": "_day", "index": "_bucket"}


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _latest(log: DataFrame, keys: list[str]) -> DataFrame:
    """The last entry per key of an alert log: latest batch, and within a batch a raise over a retraction."""
    others = [c for c in log.columns if c not in keys and c != "batch_id"]
    seq = F.when(F.col("status") == "raised", 1).otherwise(0).alias("_seq")
    picked = log.groupBy(*keys).agg(F.max(F.struct("batch_id", seq, *others)).alias("_l"))
    return picked.select(*keys, *[F.col(f"_l.{c}").alias(c) for c in ["batch_id"] + others])


@dataclass
class LedgerStreamStore:
    """Folder layout and per-batch processing of the ledger stream."""

    root: str
    buckets: int = 64
    policy: Policy = DEFAULT_POLICY
    cashout_alerts: bool = False
    structuring_alerts: bool = False
    tiers: bool = False

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    # ----- current versions -------------------------------------------------
    def _bucket(self) -> F.Column:
        """The index bucket of a new transaction: ``buckets`` of them per month of arrival."""
        month = F.coalesce(F.year("received_at") * 12 + F.month("received_at"), F.lit(0))
        return (month * self.buckets + F.pmod(F.xxhash64(F.col("transaction_id")), F.lit(self.buckets))).cast("int")

    def current_versions(self, spark: SparkSession) -> DataFrame | None:
        df = _read(spark, self.path("current"))
        if df is None:
            return None
        # Rows without an id only keep an emptied day's folder replaced.
        return df.where(F.col("transaction_id").isNotNull()).drop("_day")

    def _winners(self, spark, batch: DataFrame) -> DataFrame:
        """Batch rows at least as new as the stored version, with the day of that version (``_old_day``)."""
        index = _read(spark, self.path("index"))
        if index is None:
            return batch.withColumn("_old_day", F.lit(None).cast("date")).withColumn("_known", F.lit(False))
        # Most of the index has nothing to do with the batch and is left out of the join's shuffle.
        stored = index.select(
            "transaction_id", F.col("_day").alias("_old_day"), F.col("received_at").alias("_old_r"), F.col("_bucket").alias("_old_bucket")
        )
        prior = mark_possible(stored, batch.select("transaction_id"), "transaction_id").where("possible").drop("possible")
        joined = batch.join(prior, "transaction_id", "left")
        # ">=" keeps a replayed batch's rows, so replaying it repeats the same writes.
        return (
            joined.where(F.col("_old_r").isNull() | (F.col("received_at") >= F.col("_old_r")))
            .withColumn("_known", F.col("_old_r").isNotNull())
            .withColumn("_bucket", F.coalesce("_old_bucket", "_bucket"))
            .drop("_old_r", "_old_bucket")
        )

    def _change_set(self, spark, winners: DataFrame, batch_id: int) -> DataFrame:
        """New versions and the versions they replace (customer, time), recorded once per batch."""
        path = self.path(f"changes/batch_id={batch_id}")
        done = _read(spark, path)
        if done is not None:
            return done
        new = winners.select("transaction_id", "customer_id", "timestamp")
        current = _read(spark, self.path("current"))
        replaced = winners.where(F.col("_known"))
        if current is not None:
            old_days = [r["_old_day"] for r in replaced.select("_old_day").distinct().collect()]
            old = (
                current.where(_day_filter(old_days))
                .join(replaced.select("transaction_id"), "transaction_id", "left_semi")
                .select("transaction_id", "customer_id", "timestamp")
            )
            new = new.unionByName(old)
        new.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    def _replace(self, spark, rows: DataFrame, name: str, batch_id: int, order: tuple[str, ...] = ()) -> None:
        """Replace the partitions of table ``name`` that ``rows`` holds.

        The rows are staged first, because they are computed from the partitions being replaced, and
        marked as complete before anything of the table changes.
        """
        column = PARTITION_COLUMNS[name]
        staged = rows.hint("rebalance", F.col(column))  # splits a day that holds much of the batch
        ordered = staged.sortWithinPartitions(column, *order)
        ordered.write.mode("overwrite").partitionBy(column).parquet(self.path(f"_staging/{name}"), compression="zstd")
        self._mark_staged(spark, name, batch_id)
        _publish(spark, self.path(f"_staging/{name}"), self.path(name), column)

    def _mark_staged(self, spark, name: str, batch_id: int | None) -> None:
        marker = spark.createDataFrame([(batch_id,)], "batch_id long").coalesce(1)
        marker.write.mode("overwrite").parquet(self.path(f"_staging/{name}_complete"))

    def _finish_replacements(self, spark, batch_id: int) -> None:
        """Put the staged copies of an earlier try of this batch in place, all of them.

        Their marks go afterwards, as the batch is about to stage anew.
        """
        for name, column in PARTITION_COLUMNS.items():
            complete = _read(spark, self.path(f"_staging/{name}_complete"))
            if complete is not None and not complete.where(F.col("batch_id") == batch_id).isEmpty():
                _publish(spark, self.path(f"_staging/{name}"), self.path(name), column)
                self._mark_staged(spark, name, None)

    def _upsert(self, spark, winners: DataFrame, batch_id: int) -> None:
        """Rewrite the event days the winners leave or enter, then their index buckets."""
        days = [
            r["d"]
            for r in winners.select(F.col("_day").alias("d"))
            .unionByName(winners.where(F.col("_known")).select(F.col("_old_day").alias("d")))
            .distinct()
            .collect()
        ]
        rows = winners.select(*LEDGER_COLUMNS, "_day")
        current = _read(spark, self.path("current"))
        if current is not None:
            kept = (
                current.where(_day_filter(days) & F.col("transaction_id").isNotNull())
                .join(winners.select("transaction_id"), "transaction_id", "left_anti")
            )
            rows = kept.select(*LEDGER_COLUMNS, "_day").unionByName(rows)
        present = {r["_day"] for r in rows.select("_day").distinct().collect()}
        emptied = [(d,) for d in days if d not in present]
        if emptied:
            # A placeholder row per emptied day, so overwriting replaces its folder too.
            holder = spark.createDataFrame(emptied, "_day date")
            for field in LEDGER_SCHEMA.fields:
                holder = holder.withColumn(field.name, F.lit(None).cast(field.dataType))
            rows = rows.unionByName(holder.select(*LEDGER_COLUMNS, "_day"))
        self._replace(spark, rows, "current", batch_id, order=("customer_id", "timestamp"))
        index = _read(spark, self.path("index"))
        entries = winners.select("transaction_id", "_day", "received_at", "_bucket")
        if index is not None:
            touched = [r["_bucket"] for r in winners.select("_bucket").distinct().collect()]
            entries = _max_merge(index.where(F.col("_bucket").isin(touched)).unionByName(entries))
        self._replace(spark, entries, "index", batch_id)

    # ----- alerts -------------------------------------------------------------
    def _affected_rows(self, spark, customers: DataFrame, lo, hi) -> DataFrame:
        """Current rows of the affected customers between ``lo`` and ``hi``.

        When the affected customers are few (a checked count) their ids and
        the time bounds become literal filters that reach the Parquet reader;
        otherwise a semi-join selects them.
        """
        current = _read(spark, self.path("current")).where(F.col("transaction_id").isNotNull())
        if lo is not None and hi is not None:
            # The day bounds prune whole folders; the time bounds reach the row groups.
            current = current.where(
                F.col("_day").between(F.lit(lo.date()), F.lit(hi.date()))
                & F.col("timestamp").between(ntz(lo), ntz(hi))
            )
        current = current.drop("_day")
        ids = customers.select("customer_id").distinct()
        if ids.count() <= LITERAL_CUSTOMERS:
            wanted = [r["customer_id"] for r in ids.collect()]
            return current.where(F.col("customer_id").isin(wanted))
        return current.join(ids, "customer_id", "left_semi")

    def _cashout_alerts(self, spark, changes: DataFrame, batch_id: int) -> None:
        gap = F.expr(f"INTERVAL '{int(self.policy.cashout_max_gap_seconds)}' SECOND")
        # Rows whose event status a change can alter: the changed rows and
        # the rows up to one gap after them, per customer.
        ranges = changes.groupBy("customer_id").agg(
            F.min("timestamp").alias("_lo"), (F.max("timestamp") + gap).alias("_hi")
        )
        bounds = ranges.agg(F.min("_lo").alias("lo"), F.max("_hi").alias("hi")).first()
        lo = None if bounds["lo"] is None else bounds["lo"] - dt.timedelta(seconds=self.policy.cashout_max_gap_seconds)
        current = self._affected_rows(spark, ranges, lo, bounds["hi"])
        # Predecessors of rows in [lo, hi] that can count lie at most one gap before lo.
        rows = current.join(ranges, "customer_id").where(F.col("timestamp").between(F.col("_lo") - gap, F.col("_hi")))
        cols = ["transaction_id", "customer_id", "timestamp", "prev_transaction_id"]
        events = (
            mark_rapid_cashouts(rows, self.policy)
            .where((F.col("cashout_event") == 1) & F.col("timestamp").between(F.col("_lo"), F.col("_hi")))
            .select(*cols)
        )
        log_path = self.path("cashout_alerts")
        log = _read(spark, log_path)
        if log is not None:
            prior = _latest(log.where(F.col("batch_id") < batch_id), ["transaction_id"]).where(
                F.col("status") == "raised"
            )
            prior = (
                prior.join(ranges, "customer_id")
                .where(F.col("timestamp").between(F.col("_lo"), F.col("_hi")))
                .select(*cols)
            )
        else:
            prior = events.where(F.lit(False))
        raised = events.join(prior, cols, "left_anti").withColumn("status", F.lit("raised"))
        retracted = prior.join(events.select("transaction_id"), "transaction_id", "left_anti").withColumn(
            "status", F.lit("retracted")
        )
        out = raised.unionByName(retracted).withColumn("batch_id", F.lit(batch_id).cast("long"))
        out.write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")

    def _structuring_alerts(self, spark, changes: DataFrame, batch_id: int) -> None:
        p = self.policy
        keys = changes.select("customer_id", F.to_date("timestamp").alias("day")).distinct()
        span = changes.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).first()
        lo = None if span["lo"] is None else dt.datetime.combine(span["lo"].date(), dt.time())
        hi = None if span["hi"] is None else dt.datetime.combine(span["hi"].date(), dt.time.max)
        current = self._affected_rows(spark, keys, lo, hi)
        band = F.col("amount").between(p.tag_band_low, p.tag_band_high)
        counts = (
            current.withColumn("day", F.to_date("timestamp"))
            .join(keys, ["customer_id", "day"], "left_semi")
            .where(band)
            .groupBy("customer_id", "day")
            .agg(F.count(F.lit(1)).alias("band_count"), money_sum(F.col("amount")).alias("band_volume"))
        )
        now = keys.join(counts, ["customer_id", "day"], "left").select(
            "customer_id",
            "day",
            F.coalesce(F.col("band_count"), F.lit(0)).cast("long").alias("band_count"),
            F.coalesce(F.col("band_volume"), F.lit(0.0)).alias("band_volume"),
        )
        now = now.withColumn(
            "status", F.when(F.col("band_count") >= p.structuring_rule_min, "raised").otherwise("retracted")
        )
        log_path = self.path("structuring_alerts")
        log = _read(spark, log_path)
        if log is None:
            emit = now.where(F.col("status") == "raised")
        else:
            prior = _latest(log.where(F.col("batch_id") < batch_id), ["customer_id", "day"]).select(
                "customer_id", "day",
                F.col("band_count").alias("_pc"), F.col("band_volume").alias("_pv"), F.col("status").alias("_ps"),
            )
            j = now.join(prior, ["customer_id", "day"], "left")
            changed = F.when(
                F.col("_ps").isNull(), F.col("status") == "raised"
            ).otherwise(
                (F.col("status") != F.col("_ps"))
                | ((F.col("status") == "raised") & ((F.col("band_count") != F.col("_pc")) | (F.col("band_volume") != F.col("_pv"))))
            )
            emit = j.where(changed).select("customer_id", "day", "band_count", "band_volume", "status")
        emit.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{log_path}/batch_id={batch_id}"
        )

    def _tiers(self, spark, batch_id: int) -> None:
        current = self.current_versions(spark)
        profiles = risk_profiles(current, self.policy).select(
            "customer_id", "composite_risk_score", "risk_level", "recommended_action"
        ).withColumn("batch_id", F.lit(batch_id).cast("long"))
        profiles.write.mode("overwrite").parquet(self.path("tiers"))

    # ----- the foreachBatch entry point ------------------------------------------
    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        self._finish_replacements(spark, batch_id)
        batch = _max_merge(batch_df.select(*LEDGER_COLUMNS)).select(
            *LEDGER_COLUMNS, F.to_date("timestamp").alias("_day"), self._bucket().alias("_bucket")
        )
        winners = self._winners(spark, batch).persist()
        if winners.limit(1).count() == 0:
            winners.unpersist()
            return
        changes = self._change_set(spark, winners, batch_id)
        self._upsert(spark, winners, batch_id)
        if self.cashout_alerts:
            self._cashout_alerts(spark, changes, batch_id)
        if self.structuring_alerts:
            self._structuring_alerts(spark, changes, batch_id)
        if self.tiers:
            self._tiers(spark, batch_id)
        winners.unpersist()

    # ----- reading the results -----------------------------------------------
    def current_cashout_alerts(self, spark: SparkSession) -> DataFrame:
        log = _read(spark, self.path("cashout_alerts"))
        if log is None:
            return spark.createDataFrame(
                [], "transaction_id string, customer_id string, timestamp timestamp_ntz, prev_transaction_id string"
            )
        latest = _latest(log, ["transaction_id"])
        return latest.where(F.col("status") == "raised").select(
            "transaction_id", "customer_id", "timestamp", "prev_transaction_id"
        )

    def current_structuring_alerts(self, spark: SparkSession) -> DataFrame:
        log = _read(spark, self.path("structuring_alerts"))
        if log is None:
            return spark.createDataFrame([], "customer_id string, day date, band_count bigint, band_volume double")
        latest = _latest(log, ["customer_id", "day"])
        return latest.where(F.col("status") == "raised").select("customer_id", "day", "band_count", "band_volume")

    def current_tiers(self, spark: SparkSession) -> DataFrame | None:
        return _read(spark, self.path("tiers"))


def _day_filter(days: list) -> F.Column:
    """Rows of the given event days (a null day is the folder of rows without a time)."""
    known = [d for d in days if d is not None]
    cond = F.col("_day").isin(known) if known else F.lit(False)
    if any(d is None for d in days):
        cond = cond | F.col("_day").isNull()
    return cond


def _publish(spark: SparkSession, staged: str, target: str, column: str) -> None:
    """Replace the ``column`` partitions of ``target`` that ``staged`` holds; doing so twice changes nothing."""
    rows = spark.read.parquet(staged)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(target, compression="zstd")


def _max_merge(df: DataFrame) -> DataFrame:
    """Keep the row with the latest received_at per transaction_id (idempotent)."""
    others = ["received_at", *[c for c in df.columns if c not in ("transaction_id", "received_at")]]
    picked = df.groupBy("transaction_id").agg(F.max(F.struct(*others)).alias("_v"))
    return picked.select(*["transaction_id" if c == "transaction_id" else F.col(f"_v.{c}").alias(c) for c in df.columns])


def ledger_feed(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of ledger rows arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(LEDGER_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def start(feed: DataFrame, store: LedgerStreamStore, checkpoint: str, available_now: bool = True):
    """Start the streaming query that feeds ``store``; returns the StreamingQuery."""
    writer = feed.writeStream.foreachBatch(store.process_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

