"""Jobs over a data folder: ledger features, rules, scores and tiers.

Every function here takes ``(spark, data_dir, ...)``, reads the tables it
needs from ``data_dir`` and returns a DataFrame; keyword arguments carry the
analyst's parameters with the policy's defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from txwatch.functions.quantiles import exact_quantiles
from txwatch.operators import features as feat
from txwatch.operators.cashout import rapid_cashout_events as _events
from txwatch.operators.profiles import risk_profiles as _profiles
from txwatch.operators.profiles import windowed_risk_profiles as _windowed
from txwatch.operators.scoring import (
    composite_risk_score as _composite,
    rule_flags as _rule_flags,
    tier_thresholds,
    with_ml_score,
)
from txwatch.policy import DEFAULT_POLICY, Policy
from txwatch.sources.tables import read_ledger


def customer_features(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per-customer volume statistics, structuring, cash-outs, high-risk exposure and counterparties."""
    return feat.customer_features(read_ledger(spark, data_dir), policy)


def customer_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer row count, sum, mean, sample deviation and maximum of amounts."""
    return feat.customer_amount_stats(read_ledger(spark, data_dir))


def structuring_band(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Ledger rows inside the adaptive just-below-the-limit band."""
    return feat.structuring_band(read_ledger(spark, data_dir), policy)


def structuring_features(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per customer, the number and share of rows in the adaptive band."""
    return feat.structuring_features(read_ledger(spark, data_dir), policy)


def rapid_cashout_events(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Withdrawals that immediately follow an inbound wire or deposit within two hours."""
    return _events(read_ledger(spark, data_dir), policy)


def rapid_cashout_counts(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Number of rapid cash-out events per customer."""
    return feat.rapid_cashout_counts(read_ledger(spark, data_dir), policy)


def high_risk_exposure(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per-customer count and volume of rows in high-risk jurisdictions."""
    return feat.high_risk_exposure(read_ledger(spark, data_dir), policy)


def distinct_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer number of distinct destination accounts."""
    return feat.distinct_counterparties(read_ledger(spark, data_dir))


def customer_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-level laundering label from transaction labels."""
    return feat.customer_labels(read_ledger(spark, data_dir))


def align_labels(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Customer features with the training label; missing labels are 0."""
    ledger = read_ledger(spark, data_dir)
    aligned = feat.align_labels(feat.customer_features(ledger, policy), feat.customer_labels(ledger))
    return aligned.select(
        "customer_id",
        "total_tx_count",
        "total_tx_volume",
        "structuring_count",
        "rapid_cashout_count",
        "high_risk_country_tx_count",
        "label",
    )


def risk_profiles(
    spark: SparkSession, data_dir: str, ml_score: float | None = None, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Full-history profiles: features, rules, composite, tier and action (neutral model score)."""
    return _profiles(read_ledger(spark, data_dir), policy, ml_score)


def windowed_risk_profiles(
    spark: SparkSession, data_dir: str, days=None, start_date=None, end_date=None, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Profiles recomputed on a trailing window or a date range of the ledger."""
    _, prof = _windowed(read_ledger(spark, data_dir), policy, days, start_date, end_date)
    return prof


def rule_flags(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The five rule flags and their hit count per customer."""
    features = feat.customer_features(read_ledger(spark, data_dir), policy).persist()
    (p85,) = exact_quantiles(features, "total_tx_volume", [policy.high_volume_quantile])
    return _rule_flags(features, policy, p85).select(
        "customer_id",
        "rule_structuring",
        "rule_velocity",
        "rule_high_volume",
        "rule_high_risk_country",
        "rule_smurfing_fan_in",
        "rule_hits_count",
    )


def composite_risk_score(
    spark: SparkSession, data_dir: str, ml_score: float | None = None, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Composite 0-100 score from model score, rule hits, structuring and high-risk exposure."""
    prof = _profiles(read_ledger(spark, data_dir), policy, ml_score)
    return prof.select("customer_id", "ml_score", "rule_hits_count", "composite_risk_score")


def classify_risk(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Relative tiers and actions from the composite distribution."""
    prof = _profiles(read_ledger(spark, data_dir), policy)
    return prof.select("customer_id", "composite_risk_score", "risk_level", "recommended_action")


def population_thresholds(spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Exact volume p85/p95, composite p40/p75 and amount p95 as one row."""
    ledger = read_ledger(spark, data_dir)
    features = feat.customer_features(ledger, policy).persist()
    p85, p95 = exact_quantiles(features, "total_tx_volume", [policy.high_volume_quantile, policy.volume_p95_quantile])
    scored = _composite(_rule_flags(with_ml_score(features, policy.neutral_ml_score), policy, p85), policy)
    p40, p75 = tier_thresholds(scored, policy)
    (amount_p95,) = exact_quantiles(ledger, "amount", [policy.large_amount_quantile])
    row = [(p85, p95, p40, p75, amount_p95)]
    return spark.createDataFrame(
        row, "volume_p85 double, volume_p95 double, composite_p40 double, composite_p75 double, amount_p95 double"
    )

