"""Upload rows at the edges of what parses, and columns that an upload brings along. All rows are made up."""

from __future__ import annotations

from txwatch.plans.reporting import export_csv
from txwatch.sources.upload import conform_ledger_upload


def test_times_and_given_columns(spark):
    times = ["2025-07-01 10:00:59", "2025-07-01 10:00:60", "2025-07-01 10:00:00\n", "2025-07-01T10:00:00.5"]
    rows = [("f.csv", i, f"T{i}", "C", t, "1.5", "Wire", "ATM", "ACC-1", "KY", "1") for i, t in enumerate(times)]
    names = "upload_file string, line_no long, transaction_id string, customer_id string, timestamp string, amount string, transaction_type string"
    given = names + ", channel string, destination_account string, country_code string, is_laundering string"
    good, bad = conform_ledger_upload(spark.createDataFrame(rows, given))
    assert sorted(r["line_no"] for r in bad.collect()) == [1, 2]
    kept = [(r["channel"], r["destination_account"], r["country_code"], r["is_laundering"]) for r in good.collect()]
    assert kept == [("ATM", "ACC-1", "KY", 1)] * 2
    good, _ = conform_ledger_upload(spark.createDataFrame([r[:7] for r in rows], names))
    assert {(r["channel"], r["destination_account"]) for r in good.collect()} == {(None, "ACC-EXTERNAL")}


def test_csv_export_keeps_outer_spaces(spark, medium_dir, tmp_path):
    export_csv(spark, medium_dir, str(tmp_path))
    table = spark.read.option("header", True).csv(f"{tmp_path}/annotate_transactions")
    assert table.where("transaction_type <> trim(transaction_type)").count() > 0
