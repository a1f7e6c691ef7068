"""The start-up scoring job, the ledger refresh and the reload from uploaded files.

Each job computes everything first and then switches all its tables to their new versions at once, so a
job that is stopped half way leaves the old tables as they were, and one that runs again replaces its output.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.functions.expressions import money_sum_nullable, round_half_up
from txwatch.ml import model as M
from txwatch.operators import features as feat
from txwatch.operators.ledger_views import derive_customers, sync_risk_rating
from txwatch.operators.profiles import first_names
from txwatch.operators.scoring import score_features
from txwatch.policy import DEFAULT_POLICY, Policy
from txwatch.sources.store import TableStore, Update
from txwatch.sources.tables import (
    CUSTOMER_SCHEMA,
    LEDGER_SCHEMA,
    conform,
    read_csv,
    read_customers,
    read_customers_csv,
    read_ledger_csv,
    read_table,
    validate_ledger,
)
from txwatch.sources.upload import conform_ledger_upload


class LedgerSchemaError(ValueError):
    """The ledger lacks standard columns."""


class UploadTypeError(ValueError):
    """An upload that is not a CSV file."""


def _typed_ledger(raw: DataFrame) -> DataFrame:
    missing = validate_ledger(raw)
    if missing:
        raise LedgerSchemaError(f"ledger lacks columns: {', '.join(missing)}")
    ledger = conform(raw, LEDGER_SCHEMA)
    ts = dict(raw.dtypes).get("timestamp")
    if ts == "string":
        ledger = ledger.withColumn("timestamp", raw["timestamp"].try_cast("timestamp_ntz"))
    return ledger


def score_into(
    store: TableStore,
    new: Update,
    ledger: DataFrame,
    customers: DataFrame,
    params: M.ModelParams = M.ModelParams(),
    policy: Policy = DEFAULT_POLICY,
    refit: bool = False,
) -> tuple[DataFrame, M.RiskModel]:
    """Adds profiles, synced ratings, model and model report to an update of ``store``.

    The store's model is used again if it was fitted on the same features, labels and parameters, unless ``refit`` is set.
    """
    from txwatch.plans.modeling import fit_or_load, save_model

    spark = store.spark
    features = feat.customer_features(ledger, policy).persist()
    labels = feat.customer_labels(ledger)
    model, reused = fit_or_load(spark, features, labels, params, None if refit else store, refit)
    if not reused:
        save_model(new, model)
    profiles = new.write("profiles", score_features(features, policy, M.hybrid_ml_score(model, features)))
    new.write("customers_synced", sync_risk_rating(customers, profiles))
    new.write("model_report", spark.createDataFrame([(json.dumps(dict(model.report(), reused=reused)),)], "report string"))
    features.unpersist()
    return profiles, model


def run_scoring(
    spark: SparkSession,
    data_dir: str,
    store: TableStore,
    params: M.ModelParams = M.ModelParams(),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Scores the ledger and customers of ``data_dir`` into ``store`` and returns the profiles."""
    ledger = _typed_ledger(read_table(spark, data_dir, "txn_ledger"))
    with store.update() as new:
        profiles, _ = score_into(store, new, ledger, read_customers(spark, data_dir), params, policy)
    return profiles


def refresh_summary(ledger: DataFrame, customers_supplied: bool) -> DataFrame:
    """Row count, customers, volume, positive customers and the model mode of a new ledger."""
    labels = feat.customer_labels(ledger).agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("label") == 1, 1)).alias("positives")).first()
    row = ledger.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.coalesce(round_half_up(money_sum_nullable(F.col("amount")), 2), F.lit(0.0)).alias("total_volume"),
    ).first()
    mode = "supervised" if labels["n"] and labels["positives"] >= M.MIN_POSITIVES else "unsupervised"
    return ledger.sparkSession.createDataFrame(
        [(row["total_transactions"], row["unique_customers"], row["total_volume"], labels["positives"], mode, customers_supplied)],
        "total_transactions bigint, unique_customers bigint, total_volume double, positive_customers bigint, "
        "model_type string, customers_supplied boolean",
    )


def _require_csv(*paths: str | None) -> None:
    for path in paths:
        if path is not None and not path.rstrip("/").lower().endswith(".csv"):
            raise UploadTypeError(f"not a CSV file: {path}")


def read_upload(spark: SparkSession, path: str, customers: bool = False) -> DataFrame:
    """An uploaded ledger (or customer) CSV with a header; only ``.csv`` files are accepted."""
    _require_csv(path)
    return read_customers_csv(spark, path) if customers else read_ledger_csv(spark, path)


def refresh_ledger(
    transactions: DataFrame,
    customers: DataFrame | None,
    store: TableStore,
    params: M.ModelParams = M.ModelParams(),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Replaces the stored ledger and customers, rescores, and reports.

    Without a customer table one is derived from the ledger's ids. Tables: ``ledger``, ``customers`` and those of ``score_into``.
    """
    ledger = _typed_ledger(transactions)
    supplied = customers is not None
    with store.update() as new:
        ledger = new.write("ledger", ledger)
        stored = new.write("customers", conform(customers, CUSTOMER_SCHEMA) if supplied else derive_customers(ledger))
        score_into(store, new, ledger, stored, params, policy)
    return refresh_summary(ledger, supplied)


def reload_from_csv(
    spark: SparkSession,
    transactions: str,
    customers: str | None,
    store: TableStore,
    params: M.ModelParams = M.ModelParams(),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Replaces ledger and customers with uploaded CSV files, fits a new model and returns the new risk profiles with names.

    Transactions come in the layout of a branch upload and are parsed strictly. Whatever fails goes to ``quarantine``; the rest,
    repeats included, is the new ``ledger``. Without a customer file, ``customers`` is derived from the ledger's ids. ``report`` has one row with the
    file, rows, customers, volume and model type. Files not named ``.csv`` are refused before anything is read.
    """
    _require_csv(transactions, customers)
    good, bad = conform_ledger_upload(read_csv(spark, transactions))
    with store.update() as new:
        new.write("quarantine", bad)
        ledger = new.write("ledger", good)
        stored = new.write("customers", read_customers_csv(spark, customers) if customers else derive_customers(ledger))
        profiles, model = score_into(store, new, ledger, stored, params, policy, refit=True)
        report = refresh_summary(ledger, customers is not None).drop("model_type")
        new.write("report", report.select(F.lit(transactions).alias("file"), "*", F.lit(model.model_type).alias("model_type")))
    named = profiles.join(first_names(stored), "customer_id", "left")
    return named.select("customer_id", "customer_name", *[c for c in profiles.columns if c != "customer_id"])
