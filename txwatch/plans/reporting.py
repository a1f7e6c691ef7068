"""ID resolution, explanations, report drafts and exports over a data folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.operators import ledger_views as views
from txwatch.operators import reports as R
from txwatch.operators import resolve as RS
from txwatch.operators import searches as S
from txwatch.operators.profiles import risk_profiles as _profiles
from txwatch.operators.profiles import windowed_risk_profiles
from txwatch.operators.windows import slice_ledger
from txwatch.functions.ranking import global_rank
from txwatch.policy import DEFAULT_POLICY, Policy
from txwatch.sources.tables import read_csv, read_customers, read_ledger, read_table

REPORT_MATCHES = ("exact", "padded")
CSV_FILE_ROWS = 200_000  # a CSV file with line breaks in its values can't be split, so one task reads it whole


def _requests(spark, data_dir):
    return read_table(spark, data_dir, "id_requests")


def resolve_ids(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every request resolved by exact, padded, nearest-number or fuzzy match."""
    return RS.resolve_ids(_requests(spark, data_dir), read_customers(spark, data_dir), policy)


def resolve_ids_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-number matches for requests with a number that match neither exactly nor padded."""
    return RS.resolve_ids_nearest(_requests(spark, data_dir), read_customers(spark, data_dir))


def resolve_ids_fuzzy(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Fuzzy matches (similarity >= 0.6) for requests without a number."""
    return RS.resolve_ids_fuzzy(_requests(spark, data_dir), read_customers(spark, data_dir), policy)


def sar_narratives(spark: SparkSession, data_dir: str, with_model: bool = False,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Draft SAR text for each HIGH customer with the facts it states.

    By default profiles carry the neutral model score; with ``with_model``
    they are scored by the fitted (or reused) model and the draft names the
    model, its held-out metrics and its strongest features.
    """
    ledger, customers = read_ledger(spark, data_dir), read_customers(spark, data_dir)
    if not with_model:
        return R.sar_narratives(_profiles(ledger, policy), customers)
    from txwatch.ml.model import model_note
    from txwatch.plans.modeling import scored_profiles

    profiles, model, _ = scored_profiles(spark, data_dir, policy=policy)
    return R.sar_narratives(profiles, customers, model_note(model))


def risk_reasons(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Ordered reasons per customer, or a baseline reason."""
    return R.risk_reasons(_profiles(read_ledger(spark, data_dir), policy))


def subject_verdicts(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One-line verdict per analyst request (exact or padded matches)."""
    ledger, customers = read_ledger(spark, data_dir), read_customers(spark, data_dir)
    resolved = RS.resolve_ids(_requests(spark, data_dir), customers, policy, REPORT_MATCHES)
    return R.subject_verdicts(resolved, _profiles(ledger, policy), customers)


def subject_dossier(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per request: found flag, customer record, profile and history, newest first."""
    ledger, customers = read_ledger(spark, data_dir), read_customers(spark, data_dir)
    resolved = RS.resolve_ids(_requests(spark, data_dir), customers, policy, REPORT_MATCHES)
    return R.subject_dossier(resolved, ledger, _profiles(ledger, policy), customers)


def investigation_report(spark: SparkSession, data_dir: str, days: int | None = None, start_date=None, end_date=None,
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per 'report' request: full-history summary, draft and the windowed evidence count."""
    ledger, customers = read_ledger(spark, data_dir), read_customers(spark, data_dir)
    requests = _requests(spark, data_dir).where(F.col("purpose") == "report")
    resolved = RS.resolve_ids(requests, customers, policy, REPORT_MATCHES)
    prof = R.with_master(_profiles(ledger, policy), customers).withColumn("narrative", R.narrative())
    window = slice_ledger(ledger, days, start_date, end_date, policy.default_window_days)
    evidence = window.groupBy("customer_id").agg(F.count(F.lit(1)).alias("evidence_count"))
    out = (
        resolved.select("request_id", F.col("resolved_id").alias("customer_id"))
        .join(prof.select("customer_id", "risk_level", "composite_risk_score", "total_tx_count", "narrative"),
              "customer_id", "left")
        .join(evidence, "customer_id", "left")
    )
    found = F.col("customer_id").isNotNull()
    return out.select(
        "request_id", found.alias("found"), "customer_id", "risk_level", "composite_risk_score", "total_tx_count",
        F.when(found, F.coalesce(F.col("evidence_count"), F.lit(0))).cast("long").alias("evidence_count"),
        "narrative",
    )


def portfolio_report(spark: SparkSession, data_dir: str, days: int | None = None, start_date=None, end_date=None,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """HIGH customers of the window, their count, and a draft for the top one."""
    ledger, customers = read_ledger(spark, data_dir), read_customers(spark, data_dir)
    _, windowed = windowed_risk_profiles(ledger, policy, days, start_date, end_date)
    high = windowed.where(F.col("risk_level") == "HIGH").select("customer_id", "composite_risk_score").persist()
    n_high = high.count()
    ranked = global_rank(high, S.by_composite())
    full = R.with_master(_profiles(ledger, policy), customers)
    full = full.select("customer_id", F.col("composite_risk_score").alias("full_composite"),
                       R.narrative().alias("_draft"))
    out = ranked.join(full, "customer_id", "left")
    return out.select(
        "customer_id", "rank", "composite_risk_score", F.lit(n_high).cast("long").alias("high_count"),
        "full_composite", F.when(F.col("rank") == 1, F.col("_draft")).alias("narrative"),
    )


def findings_digest(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Match count, HIGH and MEDIUM counts and first five ids of each default search."""
    ledger, customers = read_ledger(spark, data_dir), read_customers(spark, data_dir)
    full = _profiles(ledger, policy).persist()
    results = {
        "structuring_search": S.structuring_search(ledger, customers, policy),
        "velocity_search": S.velocity_search(ledger, customers, policy),
        "cash_activity_search": S.cash_activity_search(ledger, customers, policy),
        "suspicious_subjects": S.suspicious_subjects(ledger, customers, policy, profiles=full),
        "escalation_queue": S.escalation_queue(ledger, customers, policy, profiles=full),
    }
    out = None
    for name, df in results.items():
        row = R.findings_row(name, df)
        out = row if out is None else out.unionByName(row)
    return out


def request_batch_reports(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """All analyst requests: resolution, verdict, reasons and, for SAR and report requests, a draft."""
    ledger, customers = read_ledger(spark, data_dir), read_customers(spark, data_dir)
    requests = _requests(spark, data_dir)
    prof = _profiles(ledger, policy).persist()
    resolved = RS.resolve_ids(requests, customers, policy).persist()
    verdicts = R.subject_verdicts(resolved, prof, customers).select("request_id", "risk_level", "verdict")
    reasons = R.risk_reasons(prof).groupBy("customer_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("reason_no", "reason"))), lambda s: s["reason"]),
                     ", ").alias("reasons")
    )
    drafts = R.with_master(prof, customers).select("customer_id", R.narrative().alias("_draft"))
    # Texts on all customers are never held whole, however well they compress.
    out = (
        resolved.join(requests.select("request_id", "purpose", "requested_by"), "request_id")
        .join(verdicts.hint("merge"), "request_id", "left")
        .join(reasons.hint("merge"), F.col("resolved_id") == F.col("customer_id"), "left").drop("customer_id")
        .join(drafts.hint("merge"), F.col("resolved_id") == F.col("customer_id"), "left").drop("customer_id")
    )
    # A guessed id is named for the analyst to confirm, but nobody gets another customer's verdict by a typing error.
    firm = F.col("match_type").isin(*REPORT_MATCHES) | F.col("resolved_id").isNull()
    return out.select(
        "request_id", "requested_id", "requested_by", "purpose", "resolved_id", "match_type",
        *[F.when(firm, F.col(c)).alias(c) for c in ("risk_level", "verdict", "reasons")],
        F.when(F.col("purpose").isin("sar", "report") & firm, F.col("_draft")).alias("narrative"),
    )


def _export_root(spark: SparkSession, output_dir: str | None) -> str:
    if output_dir is not None:
        return output_dir.rstrip("/")
    # The session's shared table folder, one new subfolder per run.
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{base}/txwatch_exports/{uuid.uuid4().hex}"


def _export(spark: SparkSession, data_dir: str, fmt: str, output_dir: str | None, policy: Policy) -> DataFrame:
    ledger, customers = read_ledger(spark, data_dir), read_customers(spark, data_dir)
    prof = _profiles(ledger, policy).persist()
    tables = {
        "suspicious_subjects": S.suspicious_subjects(ledger, customers, policy, profiles=prof),
        "annotate_transactions": views.annotate_transactions(ledger, prof, customers, policy).drop("received_at"),
    }
    root = _export_root(spark, output_dir)
    counts = []
    for name, df in tables.items():
        path = f"{root}/{name}"
        if fmt == "csv":
            (
                df.write.mode("overwrite")
                .option("header", True)
                .option("maxRecordsPerFile", CSV_FILE_ROWS)
                .option("nullValue", "")
                .option("emptyValue", "")
                .option("escape", '"')
                .option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False)
                .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
                .csv(path)
            )
            written = read_csv(spark, path).count()
        else:
            # ISO timestamps with all six fraction digits, so reading back loses nothing.
            df.write.mode("overwrite").option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)
            written = spark.read.json(path).count()
        counts.append((name, written))
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")


def export_csv(spark: SparkSession, data_dir: str, output_dir: str | None = None,
               policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Flagged customers and their transactions as CSV folders with a header row."""
    return _export(spark, data_dir, "csv", output_dir, policy)


def export_json(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Flagged customers and their transactions as JSON Lines folders."""
    return _export(spark, data_dir, "json", output_dir, policy)
