"""Analyst searches, summaries and what-if tests over a data folder.

Each function takes ``(spark, data_dir, ...)`` and returns a DataFrame.
Searches marked windowed recompute profiles on a trailing window (``days``)
or a date range (``start_date``/``end_date``); the others use full-history
profiles with the neutral model score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.operators import backtest, evidence
from txwatch.operators import ledger_views as views
from txwatch.operators import searches as S
from txwatch.operators import stress
from txwatch.operators.profiles import risk_profiles as _profiles
from txwatch.operators.windows import date_range, trailing_days
from txwatch.policy import DEFAULT_POLICY, Policy
from txwatch.sources.store import TableStore
from txwatch.sources.tables import read_customers, read_ledger, read_table


def _ledger_and_customers(spark, data_dir):
    return read_ledger(spark, data_dir), read_customers(spark, data_dir)


def structuring_search(spark: SparkSession, data_dir: str, days=None, start_date=None, end_date=None,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Windowed: customers with any structuring, highest composite first (top-10 fallback)."""
    ledger, customers = _ledger_and_customers(spark, data_dir)
    return S.structuring_search(ledger, customers, policy, days, start_date, end_date)


def velocity_search(spark: SparkSession, data_dir: str, days=None, start_date=None, end_date=None,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Windowed: customers with a rapid cash-out, highest composite first (top-10 fallback)."""
    ledger, customers = _ledger_and_customers(spark, data_dir)
    return S.velocity_search(ledger, customers, policy, days, start_date, end_date)


def large_amount_search(spark: SparkSession, data_dir: str, days=None, start_date=None, end_date=None,
                        min_amount=None, max_amount=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Windowed: customers with a transaction at or above ``min_amount`` (default slice p95)."""
    ledger, customers = _ledger_and_customers(spark, data_dir)
    return S.large_amount_search(ledger, customers, policy, days, start_date, end_date, min_amount, max_amount)


def jurisdiction_search(spark: SparkSession, data_dir: str, days=None, start_date=None, end_date=None,
                        policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Windowed: customers with high-risk jurisdiction activity, by high-risk volume."""
    ledger, customers = _ledger_and_customers(spark, data_dir)
    return S.jurisdiction_search(ledger, customers, policy, days, start_date, end_date)


def country_search(spark: SparkSession, data_dir: str, country_code: str = "AE", days=None,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Trailing window: customers with transactions in one country."""
    ledger, customers = _ledger_and_customers(spark, data_dir)
    return S.country_search(ledger, customers, policy, country_code, days)


def transaction_type_search(spark: SparkSession, data_dir: str, transaction_type: str = "Wire",
                            policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Customers using a transaction type, by total volume, with the type's totals."""
    ledger, customers = _ledger_and_customers(spark, data_dir)
    return S.transaction_type_search(ledger, customers, policy, transaction_type)


def repeated_below_threshold(spark: SparkSession, data_dir: str, max_amount: float | None = None, min_count: int = 5,
                             policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Customers with at least ``min_count`` rows strictly below ``max_amount`` (default: the reporting limit)."""
    ledger, customers = _ledger_and_customers(spark, data_dir)
    limit = policy.reporting_limit if max_amount is None else max_amount
    return S.repeated_below_threshold(ledger, customers, policy, limit, min_count)


def frequent_transactors(spark: SparkSession, data_dir: str, n: int = 5, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Customers with many structuring hits or many transactions of moderate mean size."""
    ledger, customers = _ledger_and_customers(spark, data_dir)
    return S.frequent_transactors(ledger, customers, policy, n)


def risk_level_filter(spark: SparkSession, data_dir: str, risk_level: str = "HIGH",
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """All customers of one tier, highest composite first."""
    ledger, customers = _ledger_and_customers(spark, data_dir)
    return S.risk_level_filter(ledger, customers, policy, risk_level)


def suspicious_subjects(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Default query: HIGH and MEDIUM customers, highest composite first."""
    ledger, customers = _ledger_and_customers(spark, data_dir)
    return S.suspicious_subjects(ledger, customers, policy)


def score_range_filter(spark: SparkSession, data_dir: str, min_score=None, max_score=None,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Customers whose composite lies within the given inclusive bounds."""
    ledger, customers = _ledger_and_customers(spark, data_dir)
    return S.score_range_filter(ledger, customers, policy, min_score, max_score)


def daily_monitoring(spark: SparkSession, data_dir: str, days=1, start_date=None, end_date=None,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """HIGH and MEDIUM customers of the last day (or a date range), rescored, with tier counts and totals."""
    ledger, customers = _ledger_and_customers(spark, data_dir)
    return S.daily_monitoring(ledger, customers, policy, days, start_date, end_date)


def cash_activity_search(spark: SparkSession, data_dir: str, days=None, start_date=None, end_date=None,
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Windowed: cash-type activity, structuring or rapid cash-outs, by structuring count."""
    ledger, customers = _ledger_and_customers(spark, data_dir)
    return S.cash_activity_search(ledger, customers, policy, days, start_date, end_date)


def escalation_queue(spark: SparkSession, data_dir: str, customer_id: str | None = None,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """HIGH customers queued for a SAR, or the decision for one named customer."""
    ledger, customers = _ledger_and_customers(spark, data_dir)
    return S.escalation_queue(ledger, customers, policy, customer_id)


def risk_population_summary(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Count and percentage of customers per tier."""
    return S.risk_population_summary(_profiles(read_ledger(spark, data_dir), policy))


def top_risk_subjects(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The ten highest composites with their names."""
    ledger, customers = _ledger_and_customers(spark, data_dir)
    return S.top_risk_subjects(_profiles(ledger, policy), customers, policy.fallback_size)


def lowest_risk_subjects(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The ten lowest composites with their names."""
    ledger, customers = _ledger_and_customers(spark, data_dir)
    return S.top_risk_subjects(_profiles(ledger, policy), customers, policy.fallback_size, lowest=True)


def flagged_or_top_k(spark: SparkSession, data_dir: str, predicate=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Customers matching a profile predicate, or the top ten marked as fallback."""
    pred = F.col("structuring_count") > 0 if predicate is None else predicate
    return S.flagged_or_top_k(_profiles(read_ledger(spark, data_dir), policy), pred, policy)


def customers_with_activity(spark: SparkSession, data_dir: str, transaction_type: str | None = "Wire",
                            min_amount=None, country_code=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Profiles of customers with at least one transaction meeting every given condition."""
    ledger = read_ledger(spark, data_dir)
    return S.customers_with_activity(ledger, _profiles(ledger, policy), transaction_type, min_amount, country_code)


def enrich_profiles(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Profiles left-joined to every matching master row."""
    ledger, customers = _ledger_and_customers(spark, data_dir)
    prof = _profiles(ledger, policy).select("customer_id", "composite_risk_score", "risk_level")
    return prof.join(customers, "customer_id", "left").select(
        "customer_id", "composite_risk_score", "risk_level", "customer_name", "risk_rating",
        "account_opened_date", "kyc_status", "occupation", "country",
    )


def search_evidence(spark: SparkSession, data_dir: str, days=None, start_date=None, end_date=None,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The twenty most suspicious transactions behind every analyst search."""
    return evidence.search_evidence(*_ledger_and_customers(spark, data_dir), policy, days, start_date, end_date)


def detection_backtest(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """True and false positives of every rule, tier and structuring scenario."""
    return backtest.detection_backtest(read_ledger(spark, data_dir), read_table(spark, data_dir, "stress_scenarios"), policy)


def sync_risk_rating(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY,
                     store: TableStore | None = None) -> DataFrame:
    """Master rows with risk_rating set to the computed tier where the customer transacts (table ``customers``)."""
    ledger, customers = _ledger_and_customers(spark, data_dir)
    store = store or TableStore.of_job(spark, "ratings", data_dir)
    store.replace(customers=views.sync_risk_rating(customers, _profiles(ledger, policy)))
    return store.read("customers")


def ledger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row ledger totals."""
    return views.ledger_summary(read_ledger(spark, data_dir))


def approx_ledger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger totals with an approximate distinct customer count."""
    return views.approx_ledger_summary(read_ledger(spark, data_dir))


def ledger_distributions(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Row counts by type and channel, customers by synced rating."""
    ledger, customers = _ledger_and_customers(spark, data_dir)
    return views.ledger_distributions(ledger, views.sync_risk_rating(customers, _profiles(ledger, policy)))


def ledger_eda(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Long-form exploratory summary of ledger and customers."""
    ledger, customers = _ledger_and_customers(spark, data_dir)
    return views.ledger_eda(ledger, views.sync_risk_rating(customers, _profiles(ledger, policy)))


def top_jurisdictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight countries with the largest volume."""
    return views.top_jurisdictions(read_ledger(spark, data_dir))


def top_volume_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five customers with the largest total amount."""
    return views.top_volume_customers(read_ledger(spark, data_dir))


def tag_transaction_pattern(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each transaction with its first matching pattern label."""
    return views.tag_transaction_pattern(read_ledger(spark, data_dir), policy)


def annotate_transactions(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """All transactions of HIGH and MEDIUM customers with tier, score, action, name and tag."""
    ledger, customers = _ledger_and_customers(spark, data_dir)
    return views.annotate_transactions(ledger, _profiles(ledger, policy), customers, policy).drop("received_at")


def top_suspicious_transactions(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The twenty most suspicious transactions of flagged customers."""
    ledger, customers = _ledger_and_customers(spark, data_dir)
    return views.top_suspicious_transactions(
        views.annotate_transactions(ledger, _profiles(ledger, policy), customers, policy), policy.evidence_size
    )


def sanitize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger made safe for export (non-finite to null, nulls to '' or 0)."""
    return views.sanitize_records(read_ledger(spark, data_dir))


def window_trailing_days(spark: SparkSession, data_dir: str, days: float = 30) -> DataFrame:
    """Ledger rows of the trailing window before the newest transaction."""
    return trailing_days(read_ledger(spark, data_dir), days)


def window_date_range(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Ledger rows between two dates, both at midnight; a missing bound is open."""
    return date_range(read_ledger(spark, data_dir), start_date, end_date)


def threshold_stress_test(spark: SparkSession, data_dir: str, lower_bound=None, upper_bound=None,
                          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Customers flagged under a different structuring band than today's."""
    return stress.threshold_stress_test(read_ledger(spark, data_dir), policy, lower_bound, upper_bound)


def threshold_sweep(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The stress test for every scenario's band in one pass over the ledger."""
    return stress.threshold_sweep(read_ledger(spark, data_dir), read_table(spark, data_dir, "stress_scenarios"), policy)


def structuring_evidence(spark: SparkSession, data_dir: str, days=None, start_date=None, end_date=None,
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The twenty most suspicious transactions of the structuring search's customers, from the same slice."""
    from txwatch.operators.profiles import windowed_risk_profiles

    ledger, customers = _ledger_and_customers(spark, data_dir)
    part, prof = windowed_risk_profiles(ledger, policy, days, start_date, end_date)
    listed = S.subject_list(
        prof, customers, F.col("structuring_count") > 0, S.by_composite(), [], policy, fallback=True
    )
    return views.evidence_for(listed, part, prof, customers, policy, policy.evidence_size)
