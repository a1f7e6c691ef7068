"""The streaming store converges to the batch results across restarts.

The feed here is made up for the test: a few customers, a correction that
arrives late and turns a deposit into a wire, and a withdrawal that arrives
after the alert it completes.
"""

from __future__ import annotations

import datetime as dt
import glob
import shutil
import tempfile

import pytest

from txwatch.operators.cashout import rapid_cashout_events
from txwatch.operators.versions import dedupe_ledger_versions
from txwatch.policy import DEFAULT_POLICY
from txwatch.sources.tables import LEDGER_SCHEMA
from txwatch.streaming import ledger_stream
from txwatch.streaming.ledger_stream import LedgerStreamStore, ledger_feed, start

T0 = dt.datetime(2026, 3, 1, 9, 0)


def _row(tid, cust, minutes, amount, kind, received_minutes):
    ts = T0 + dt.timedelta(minutes=minutes)
    return (tid, cust, ts, amount, kind, "Branch", "ACC-1", "US", 0, T0 + dt.timedelta(minutes=received_minutes))


def test_correction_that_moves_a_row_to_another_day(spark):
    # Made-up rows: the only row of 1 March is corrected to 3 March.
    root = tempfile.mkdtemp(prefix="txwatch-move-")
    store = LedgerStreamStore(root=f"{root}/store", buckets=2)
    first = [_row("M1", "M", 0, 10.0, "Deposit", 1), _row("M2", "M", 2 * 24 * 60, 20.0, "Deposit", 2)]
    moved = [_row("M1", "M", 2 * 24 * 60 + 5, 11.0, "Deposit", 10)]
    for i, batch in enumerate([first, moved]):
        spark.createDataFrame(batch, LEDGER_SCHEMA).write.parquet(f"{root}/feed/{i:03d}")
        start(ledger_feed(spark, f"{root}/feed/*"), store, f"{root}/ckpt").awaitTermination()
    rows = sorted((r["transaction_id"], r["amount"]) for r in store.current_versions(spark).collect())
    assert rows == [("M1", 11.0), ("M2", 20.0)]


def test_batch_rewrites_only_index_buckets_of_its_transactions(spark, monkeypatch):
    # Made-up rows: two months of arrivals, then one correction of the second month.
    month = 31 * 24 * 60
    store = LedgerStreamStore(root=tempfile.mkdtemp(prefix="txwatch-index-"), buckets=1)
    written, publish = [], ledger_stream._publish

    def count(spark, staged, target, column):
        if target.endswith("index"):
            written.append(spark.read.parquet(staged).count())
        publish(spark, staged, target, column)

    monkeypatch.setattr(ledger_stream, "_publish", count)
    old = [_row(f"I{i}", "I", i, 10.0, "Deposit", i) for i in range(5)]
    new = [_row(f"J{i}", "I", month + i, 10.0, "Deposit", month + i) for i in range(2)]
    for i, batch in enumerate([old, new, [_row("J1", "I", month, 11.0, "Deposit", 2 * month)]]):
        store.process_batch(spark.createDataFrame(batch, LEDGER_SCHEMA), i)
    assert written == [5, 2, 2]
    assert sorted(r["amount"] for r in store.current_versions(spark).collect()) == [10.0] * 6 + [11.0]


@pytest.mark.parametrize("stopped_at", ["current", "index"])
def test_stop_while_days_are_replaced_loses_nothing(spark, monkeypatch, stopped_at):
    # Made-up rows: both batches have rows of 1 March, and the stop comes when its old rows are gone already.
    root = tempfile.mkdtemp(prefix="txwatch-stop-")
    store = LedgerStreamStore(root=root, buckets=1, structuring_alerts=True)
    first = [_row("S1", "S", 0, 9100.0, "Deposit", 1), _row("S2", "S", 10, 9200.0, "Deposit", 2)]
    second = [_row("S3", "S", 20, 9300.0, "Deposit", 30), _row("S2", "S", 10, 9250.0, "Deposit", 31)]
    store.process_batch(spark.createDataFrame(first, LEDGER_SCHEMA), 0)
    publish = ledger_stream._publish

    def stop(spark, staged, target, column):
        if not target.endswith(stopped_at):
            return publish(spark, staged, target, column)
        for folder in glob.glob(f"{target}/{column}=*"):
            shutil.rmtree(folder)
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(ledger_stream, "_publish", stop)
        with pytest.raises(InterruptedError):
            store.process_batch(spark.createDataFrame(second, LEDGER_SCHEMA), 1)
    store.process_batch(spark.createDataFrame(second, LEDGER_SCHEMA), 1)
    rows = sorted((r["transaction_id"], r["amount"]) for r in store.current_versions(spark).collect())
    assert rows == [("S1", 9100.0), ("S2", 9250.0), ("S3", 9300.0)]
    assert spark.read.parquet(f"{root}/index").count() == 3
    assert [r["band_count"] for r in store.current_structuring_alerts(spark).collect()] == [3]


BATCHES = [
    [_row("A1", "A", 0, 9100.0, "Deposit", 1), _row("A2", "A", 30, 9200.0, "Payment", 2),
     _row("B1", "B", 0, 500.0, "Deposit", 1)],
    [_row("A3", "A", 60, 9300.0, "Deposit", 70), _row("B2", "B", 90, 400.0, "Withdrawal", 95),
     _row("A2", "A", 30, 9200.0, "Withdrawal", 100)],
    [_row("B1", "B", 0, 500.0, "Payment", 3000), _row("B0", "B", 80, 500.0, "Wire", 3001)],
]


def test_stream_matches_batch(spark):
    root = tempfile.mkdtemp(prefix="txwatch-stream-")
    store = LedgerStreamStore(root=f"{root}/store", buckets=4, cashout_alerts=True, structuring_alerts=True)
    all_rows = []
    for i, batch in enumerate(BATCHES):
        all_rows += batch
        spark.createDataFrame(batch, LEDGER_SCHEMA).write.parquet(f"{root}/feed/{i:03d}")
        query = start(ledger_feed(spark, f"{root}/feed/*"), store, f"{root}/ckpt")
        query.awaitTermination()
    ledger = spark.createDataFrame(all_rows, LEDGER_SCHEMA)
    current = dedupe_ledger_versions(ledger)
    got = sorted(tuple(r) for r in store.current_versions(spark).select("transaction_id", "transaction_type").collect())
    want = sorted(tuple(r) for r in current.select("transaction_id", "transaction_type").collect())
    assert got == want
    alerts = {r["transaction_id"]: r["prev_transaction_id"] for r in store.current_cashout_alerts(spark).collect()}
    batch_alerts = {r["transaction_id"]: r["prev_transaction_id"] for r in rapid_cashout_events(current, DEFAULT_POLICY).collect()}
    assert alerts == batch_alerts == {"A2": "A1", "B2": "B0"}
    days = {(r["customer_id"], r["band_count"]) for r in store.current_structuring_alerts(spark).collect()}
    assert days == {("A", 3)}


def test_random_feed_converges_to_batch_results(spark):
    import random

    from pyspark.sql import functions as F

    # A made-up feed: deposits in the structuring band, wires and withdrawals
    # minutes apart, and corrections that change type, amount or day.
    rnd = random.Random(11)
    rows, received = [], 0
    for i in range(160):
        received += rnd.randint(1, 30)
        cust = rnd.choice("PQRS")
        minutes = rnd.randint(0, 5 * 24 * 60)
        kind = rnd.choice(["Deposit", "Wire", "Withdrawal", "Withdrawal", "Payment"])
        amount = rnd.choice([9100.0, 9500.0, 9980.0, 120.0, 50000.0])
        rows.append(_row(f"R{i:03d}", cust, minutes, amount, kind, received))
    for _ in range(40):
        received += rnd.randint(1, 30)
        base = rnd.choice(rows)
        minutes = int((base[2] - T0).total_seconds() // 60) + rnd.choice([0, 5, 24 * 60])
        rows.append(_row(base[0], base[1], minutes, rnd.choice([9200.0, 10.0]), rnd.choice(["Deposit", "Withdrawal"]), received))
    rows.sort(key=lambda r: r[9])
    batches = [rows[i:i + 50] for i in range(0, len(rows), 50)]
    root = tempfile.mkdtemp(prefix="txwatch-random-")
    store = LedgerStreamStore(root=f"{root}/store", buckets=3, cashout_alerts=True, structuring_alerts=True)
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, LEDGER_SCHEMA).write.parquet(f"{root}/feed/{i:03d}")
        start(ledger_feed(spark, f"{root}/feed/*"), store, f"{root}/ckpt").awaitTermination()
    current = dedupe_ledger_versions(spark.createDataFrame(rows, LEDGER_SCHEMA))
    got = sorted(tuple(r) for r in store.current_versions(spark).select("transaction_id", "timestamp", "amount").collect())
    want = sorted(tuple(r) for r in current.select("transaction_id", "timestamp", "amount").collect())
    assert got == want
    alerts = {(r[0], r[1]) for r in store.current_cashout_alerts(spark).select("transaction_id", "prev_transaction_id").collect()}
    batch_alerts = {(r[0], r[1]) for r in rapid_cashout_events(current, DEFAULT_POLICY).select("transaction_id", "prev_transaction_id").collect()}
    assert alerts == batch_alerts
    band = current.where(F.col("amount").between(9000, 9990)).groupBy("customer_id", F.to_date("timestamp").alias("day"))
    want_days = {(r[0], r[1], r[2]) for r in band.count().where("count >= 3").collect()}
    got_days = {(r[0], r[1], r[2]) for r in store.current_structuring_alerts(spark).select("customer_id", "day", "band_count").collect()}
    assert got_days == want_days
