"""Feed normalisation, upload parsing, versions, sampling and export round trips."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import normalise
from txwatch.operators.versions import dedupe_ledger_versions, merge_upload
from txwatch.plans import ingestion, reporting
from txwatch.sources import feeds, sampling, upload
from txwatch.sources.tables import read_table


def test_ibm_text_parsing(spark):
    # Made-up inter-bank rows with the dirty values the feed is known to carry.
    rows = [
        ("2025/08/30 06:33", 1, "A1", 2, "B1", "10", "USD", " 12.50 ", "USD", "Wire", 0),
        ("2025/02/30 06:33", 1, "A1", 2, None, "10", "USD", "1,234.00", "USD", "Cash", 1),
        ("", 1, "A2", 2, "B2", "10", "USD", "NaN", "USD", "ACH", 0),
        (None, 1, "A2", 2, "B2", "10", "USD", None, "USD", "ACH", 0),
        ("2025/08/30 06:33", 1, "A1", 2, "B1", "10", "USD", " 12.50 ", "USD", "Wire", 0),
    ]
    cols = "timestamp string, from_bank long, from_account string, to_bank long, to_account string, " \
           "amount_received string, receiving_currency string, amount_paid string, payment_currency string, " \
           "payment_format string, is_laundering int"
    out = feeds.normalize_ibm(spark.createDataFrame(rows, cols)).orderBy("transaction_id").collect()
    assert len(out) == 5 and len({r["transaction_id"] for r in out}) == 5
    assert all(r["transaction_id"].startswith("IBM-TX-") for r in out)
    amounts = sorted(r["amount"] for r in out)
    assert amounts == [0.0, 0.0, 0.0, 12.5, 12.5]
    stamps = [r["timestamp"] for r in out]
    assert stamps.count(dt.datetime(2025, 8, 30, 6, 33)) == 2 and stamps.count(None) == 3
    assert {r["channel"] for r in out} == {None} and {r["country_code"] for r in out} == {None}


def test_paysim_ids_are_stable(spark, small_dir):
    feed = read_table(spark, small_dir, "mobile_money_feed")
    a = feeds.normalize_paysim(feed).select("transaction_id").toPandas()
    b = feeds.normalize_paysim(feed.repartition(5)).select("transaction_id").toPandas()
    assert sorted(a.transaction_id) == sorted(b.transaction_id)
    assert a.transaction_id.is_unique and len(a) == feed.count()
    first = feeds.normalize_paysim(feed).where(F.col("customer_id") == feed.first()["nameOrig"]).first()
    assert first["timestamp"] >= dt.datetime(2026, 6, 1)


def test_upload_parsing(spark):
    # Made-up branch export lines covering every accepted and rejected form.
    rows = [
        ("f1", 2, " TX1 ", " CUST-1 ", "2025-01-02 03:04:05", "1234.56", "Deposit"),
        ("f1", 3, "", "CUST-2", "2025-01-02T03:04:05.250", " -12.50 ", None),
        ("f1", 4, None, "CUST-3", "02/01/2025 03:04", "10", "Wire"),
        ("f1", 5, "TX4", "   ", "2025-01-02 03:04:05", "10", "Wire"),
        ("f1", 6, "TX5", "CUST-5", "2025-01-02 03:04:05", "$12.00", "Wire"),
        ("f1", 7, "TX6", "CUST-6", "unknown", "1,234.56", "Wire"),
        ("f1", 8, "TX7", "CUST-7", "2025-02-30 03:04:05", "5", "Wire"),
    ]
    df = spark.createDataFrame(rows, "upload_file string, line_no long, transaction_id string, customer_id string, "
                                     "timestamp string, amount string, transaction_type string")
    good, bad = upload.conform_ledger_upload(df)
    g = {r["line_no"]: r for r in good.collect()}
    assert set(g) == {2, 3}
    assert g[2]["transaction_id"] == "TX1" and g[2]["customer_id"] == "CUST-1" and g[2]["amount"] == 1234.56
    assert g[3]["transaction_id"] == "UPL-f1:3" and g[3]["amount"] == -12.5
    assert g[3]["timestamp"] == dt.datetime(2025, 1, 2, 3, 4, 5, 250000)
    assert g[2]["destination_account"] == "ACC-EXTERNAL" and g[2]["channel"] is None
    assert {r["line_no"] for r in bad.collect()} == {4, 5, 6, 7, 8}
    report = upload.upload_report(df).first()
    assert (report["parsed_rows"], report["rejected_rows"]) == (2, 5)


def test_merge_upload_is_an_upsert(spark, small_dir):
    merged = ingestion.merge_upload_into_ledger(spark, small_dir)
    current = dedupe_ledger_versions(read_table(spark, small_dir, "txn_ledger"))
    assert merged.select("transaction_id").distinct().count() == merged.count()
    counts = {r["origin"]: r["count"] for r in merged.groupBy("origin").count().collect()}
    assert counts.get("ledger", 0) + counts.get("updated", 0) == current.count()
    again = merge_upload(merged.drop("origin"), upload.conform_ledger_upload(read_table(spark, small_dir, "ledger_upload"))[0])
    assert again.where("origin = 'inserted'").count() == 0


def test_sampling_is_exact_and_stable(spark, small_dir):
    feed = read_table(spark, small_dir, "mobile_money_feed")
    a = sampling.sample_rows(feed, 100, seed=7).toPandas()
    b = sampling.sample_rows(feed.repartition(6), 100, seed=7).toPandas()
    assert len(a) == 100 and normalise(a).equals(normalise(b))
    wire = read_table(spark, small_dir, "bank_wire_feed")
    positives = wire.where("is_laundering = 1").count()
    capped = sampling.sample_keep_positives(wire, positives + 20, "is_laundering", seed=1)
    assert capped.count() == positives + 20 and capped.where("is_laundering = 1").count() == positives


def test_layout_recognition_and_csv_ingest(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="txwatch-csv-")
    read_table(spark, small_dir, "mobile_money_feed").limit(50).toPandas().to_csv(os.path.join(folder, "paysim.csv"), index=False)
    wire = read_table(spark, small_dir, "bank_wire_feed").limit(40).toPandas()
    # The export's own header: both account columns are called "Account".
    wire.columns = ["Timestamp", "From Bank", "Account", "To Bank", "Account", "Amount Received",
                    "Receiving Currency", "Amount Paid", "Payment Currency", "Payment Format", "Is Laundering"]
    wire.to_csv(os.path.join(folder, "ibm.csv"), index=False)
    with open(os.path.join(folder, "notes.csv"), "w") as fh:
        fh.write("a,b\n1,2\n")
    with open(os.path.join(folder, "transactions.csv"), "w") as fh:
        fh.write("transaction_id,customer_id,timestamp,amount\nT1,C1,2026-01-01 00:00:00,1\n")
    unified, skipped = feeds.ingest_directory(spark, folder)
    assert unified.count() == 90
    assert {r["source"] for r in unified.select("source").distinct().collect()} == {"mobile", "wire"}
    assert [name.endswith("notes.csv") for name, _ in skipped] == [True]
    wires = unified.where("source = 'wire'").select("customer_id", "destination_account").collect()
    assert {r["customer_id"] for r in wires} <= set(wire.iloc[:, 2]) and all(r["destination_account"] for r in wires[:5])


def test_equal_rows_of_two_files_have_ids_of_their_own(spark, small_dir):
    tables = {name: spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("mobile_money_feed", "bank_wire_feed")}
    once, _ = feeds.ingest_tables(tables)
    twice, skipped = feeds.ingest_tables({f"{name} {i}": df for name, df in tables.items() for i in (1, 2)})
    assert not skipped and twice.count() == 2 * once.count() == twice.select("transaction_id").distinct().count()


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_export_round_trip(spark, small_dir, fmt):
    out = tempfile.mkdtemp(prefix=f"txwatch-{fmt}-")
    counts = {r["table_name"]: r["rows_written"] for r in getattr(reporting, f"export_{fmt}")(spark, small_dir, out).collect()}
    from txwatch.plans import investigation

    source = investigation.suspicious_subjects(spark, small_dir)
    assert counts["suspicious_subjects"] == source.count()
    if fmt == "csv":
        back = spark.read.option("header", True).csv(f"{out}/suspicious_subjects")
    else:
        back = spark.read.json(f"{out}/suspicious_subjects")
    cols = ["customer_id", "rank"]
    assert normalise(back.select(*cols).toPandas().astype(str)).equals(normalise(source.select(*cols).toPandas().astype(str)))


def test_ledger_csv_and_refresh(spark):
    from txwatch.plans.scoring_job import UploadTypeError, read_upload, refresh_ledger
    from txwatch.sources.store import TableStore

    folder = tempfile.mkdtemp(prefix="txwatch-upload-")
    path = os.path.join(folder, "ledger.csv")
    # A made-up one-row upload without counterparty, channel or country columns.
    with open(path, "w") as fh:
        fh.write("transaction_id,customer_id,timestamp,amount,transaction_type,is_laundering\n")
        fh.write("TX1,CUST-0001,2026-01-05 10:00:00,5000.00,Deposit,0\n")
    ledger = read_upload(spark, path)
    row = ledger.first()
    assert row["amount"] == 5000.0 and row["destination_account"] == "ACC-EXTERNAL" and row["country_code"] is None
    report = refresh_ledger(ledger, None, TableStore(spark, os.path.join(folder, "store"))).first()
    assert (report["total_transactions"], report["unique_customers"], report["model_type"]) == (1, 1, "unsupervised")
    assert report["customers_supplied"] is False
    with pytest.raises(UploadTypeError):
        read_upload(spark, os.path.join(folder, "notes.txt"))
