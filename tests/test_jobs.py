"""The scoring job writes its tables, reuses a matching model and replaces its output on rerun."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from txwatch.plans import ingestion, investigation, modeling
from txwatch.plans.scoring_job import LedgerSchemaError, UploadTypeError, reload_from_csv, run_scoring
from txwatch.sources.store import TableStore
from txwatch.sources.tables import read_customers, read_ledger


def test_scoring_job_writes_and_reuses(spark, small_dir):
    out = TableStore(spark, tempfile.mkdtemp(prefix="txwatch-score-"))
    first = run_scoring(spark, small_dir, out)
    n = first.count()
    before = {r["customer_id"]: r["ml_score"] for r in first.collect()}
    assert n == read_ledger(spark, small_dir).select("customer_id").distinct().count()
    assert first.where("ml_score < 0 OR ml_score > 100").count() == 0
    synced = out.read("customers_synced")
    assert synced.count() == read_customers(spark, small_dir).count()
    report = json.loads(out.read("model_report").first()["report"])
    assert report["reused"] is False
    again = run_scoring(spark, small_dir, out)
    assert again.count() == n
    report = json.loads(out.read("model_report").first()["report"])
    assert report["reused"] is True
    assert {r["customer_id"]: r["ml_score"] for r in again.collect()} == before


def test_command_line(spark, small_dir, capsys):
    from txwatch.cli import main

    out = tempfile.mkdtemp(prefix="txwatch-cli-")
    assert main(["run", "ledger_summary", small_dir, "--out", f"{out}/summary"]) == 0
    assert spark.read.parquet(f"{out}/summary").count() == 1
    assert main(["run", "top_jurisdictions", small_dir, "--show", "3"]) == 0
    assert "country_code" in capsys.readouterr().out


def test_failed_update_leaves_the_old_tables(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="txwatch-store-"))
    assert store.read("a") is None
    store.replace(a=spark.range(3), b=spark.range(4))
    store.replace(b=store.read("b").where("id > 0"))  # from its own old version
    with pytest.raises(Exception, match="broken"):
        store.replace(a=spark.range(9), b=spark.range(1).select(F.raise_error(F.lit("broken")).alias("id")))
    assert (store.read("a").count(), store.read("b").count()) == (3, 3)


def test_jobs_leave_their_tables(spark, small_dir):
    expected = {
        ("foreign-feeds", "ledger"): ingestion.ingest_foreign_feeds,
        ("upload", "rows"): ingestion.conform_ledger_upload,
        ("current-ledger", "ledger"): ingestion.dedupe_ledger_versions,
        ("merged-ledger", "ledger"): ingestion.merge_upload_into_ledger,
        ("ratings", "customers"): investigation.sync_risk_rating,
        ("model", "report"): modeling.fit_risk_model,
    }
    for (job, table), run in expected.items():
        assert run(spark, small_dir).count() == TableStore.of_job(spark, job, small_dir).read(table).count()
    assert modeling.feature_fingerprint(spark, small_dir).first()["reuse"]  # of the model just saved


def test_reload_from_csv(spark, tmp_path):
    # Made-up files: a name with a line break, quotes and commas, and rows that can't be parsed.
    (tmp_path / "ledger.csv").write_text(
        "upload_file,line_no,transaction_id,customer_id,timestamp,amount,transaction_type\n"
        'f,2,T1,C1,2025-03-01 10:00:00,9000,Deposit\nf,3,T1,C1,2025-03-01 10:00:00,100,Withdrawal\n'
        'f,4,,"C,2",2025-03-01 10:00:00,50.5,"Cash\nDeposit"\nf,5,T4,C1,yesterday,5,Deposit\n'
    )
    (tmp_path / "people.csv").write_text('customer_id,customer_name\nC1,"Zoe"\nC1," Ann ""A"", of\nBath "\n')
    store = TableStore(spark, str(tmp_path / "store"))
    found = {r["customer_id"]: r for r in reload_from_csv(spark, str(tmp_path / "ledger.csv"), str(tmp_path / "people.csv"), store).collect()}
    assert found["C1"]["customer_name"] == ' Ann "A", of\nBath ' and found["C,2"]["customer_name"] is None
    assert (found["C1"]["total_tx_count"], found["C1"]["rapid_cashout_count"]) == (2, 1)
    assert [r["line_no"] for r in store.read("quarantine").collect()] == [5]
    report = store.read("report").first()
    assert (report["total_transactions"], report["unique_customers"], report["model_type"]) == (3, 2, "isolation_forest")
    with pytest.raises(UploadTypeError):
        reload_from_csv(spark, str(tmp_path / "ledger.csv"), str(tmp_path / "people.txt"), store)
    assert store.read("ledger").count() == 3
    derived = reload_from_csv(spark, str(tmp_path / "ledger.csv"), None, store)
    assert {r["customer_name"] for r in derived.collect()} == {"Customer_C1", "Customer_C,2"}


def test_ledger_without_a_standard_column_is_refused(spark, tmp_path):
    spark.createDataFrame([("T1", "C1")], "transaction_id string, customer_id string").write.parquet(str(tmp_path / "txn_ledger.parquet"))
    with pytest.raises(LedgerSchemaError):
        run_scoring(spark, str(tmp_path), TableStore(spark, str(tmp_path / "store")))


def test_exported_csv_files_have_bounded_length(spark, small_dir, tmp_path, monkeypatch):
    from txwatch.plans import reporting

    monkeypatch.setattr(reporting, "CSV_FILE_ROWS", 50)
    counts = {r["table_name"]: r["rows_written"] for r in reporting.export_csv(spark, small_dir, str(tmp_path / "out")).collect()}
    lengths = [len(f.read_text().splitlines()) - 1 for f in (tmp_path / "out" / "annotate_transactions").glob("*.csv")]
    assert sum(lengths) == counts["annotate_transactions"] > 50 and max(lengths) <= 50
