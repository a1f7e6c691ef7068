"""Per-customer behavioural features.

Sums, counts and extremes are combined on the map side before the shuffle, so
a customer holding a large share of the ledger costs no more than any other.
Cash-outs and distinct counterparties need whole rows shuffled. They are
computed apart, each from the few columns it needs: in one aggregate with a
distinct count, Spark would send all partial sums once per counterparty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.functions.expressions import exact_deviation, exact_mean, high_risk, money_sum
from txwatch.operators.cashout import mark_rapid_cashouts
from txwatch.policy import Policy

FEATURE_COLUMNS = [
    "customer_id",
    "total_tx_count",
    "total_tx_volume",
    "avg_amount",
    "std_amount",
    "max_amount",
    "structuring_count",
    "structuring_ratio",
    "rapid_cashout_count",
    "high_risk_country_tx_count",
    "high_risk_country_volume",
    "distinct_destination_accounts",
]

# The ten model features (the table above without the id and max_amount).
MODEL_FEATURES = [c for c in FEATURE_COLUMNS if c not in ("customer_id", "max_amount")]


def band_limits(ledger: DataFrame, policy: Policy) -> tuple[float, float] | None:
    """The adaptive structuring band ``(0.9 L, 0.999 L)``; None for an amount-free ledger.

    ``L`` is the reporting limit when any amount reaches it, else 95% of the
    largest amount. The existence test is a pushed-down filter with a limit,
    so Parquet row groups whose statistics lie below the limit are skipped.
    """
    reaches = ledger.where(F.col("amount") >= F.lit(policy.reporting_limit)).limit(1).count() > 0
    if reaches:
        limit = policy.reporting_limit
    else:
        top = ledger.agg(F.max("amount").alias("m")).first()["m"]
        if top is None:
            return None
        limit = policy.adaptive_limit_share * top
    return (policy.band_low_share * limit, policy.band_high_share * limit)


def in_band(band: tuple[float, float] | None):
    """True for amounts inside ``band`` (inclusive); always false without a band."""
    if band is None:
        return F.lit(False)
    return F.col("amount").between(F.lit(band[0]), F.lit(band[1]))


def structuring_band(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Ledger rows inside the adaptive band, with the band edges on each row."""
    band = band_limits(ledger, policy)
    if band is None:
        return ledger.where(F.lit(False)).withColumn("band_lower", F.lit(None).cast("double")).withColumn(
            "band_upper", F.lit(None).cast("double")
        )
    return ledger.where(in_band(band)).withColumn("band_lower", F.lit(band[0])).withColumn("band_upper", F.lit(band[1]))


def customer_features(ledger: DataFrame, policy: Policy, band=None) -> DataFrame:
    """One row per customer_id with the eleven behavioural features.

    The ledger is read once for each of three tables: totals, cash-outs and counterparties.
    """
    if band is None:
        band = band_limits(ledger, policy)
    amount = F.col("amount")
    hr = high_risk(policy)
    totals = ledger.groupBy("customer_id").agg(
        F.count("transaction_id").alias("total_tx_count"),
        money_sum(amount).alias("total_tx_volume"),
        exact_mean(amount).alias("avg_amount"),
        exact_deviation(amount).alias("std_amount"),
        F.max(amount).alias("max_amount"),
        F.count(F.when(in_band(band), F.lit(1))).alias("structuring_count"),
        F.count(F.when(hr, F.lit(1))).alias("high_risk_country_tx_count"),
        money_sum(F.when(hr, amount)).alias("high_risk_country_volume"),
    )
    parts = [totals, rapid_cashout_counts(ledger, policy), distinct_counterparties(ledger)]
    # Put together by grouping, not by joins, which would lose the rows without a customer.
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    measures = [c for c in stacked.columns if c != "customer_id"]
    merged = stacked.groupBy("customer_id").agg(*[F.max(c).alias(c) for c in measures])
    ratio = F.try_divide(F.col("structuring_count").cast("double"), F.col("total_tx_count").cast("double"))
    return merged.withColumn("structuring_ratio", ratio).select(*FEATURE_COLUMNS)


def customer_amount_stats(ledger: DataFrame) -> DataFrame:
    """Per customer: row count, exact volume, mean, sample deviation (0 below two amounts) and maximum."""
    return ledger.groupBy("customer_id").agg(
        F.count("transaction_id").alias("total_tx_count"),
        money_sum(F.col("amount")).alias("total_tx_volume"),
        exact_mean(F.col("amount")).alias("avg_amount"),
        exact_deviation(F.col("amount")).alias("std_amount"),
        F.max("amount").alias("max_amount"),
    )


def structuring_features(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per customer: rows in the adaptive structuring band and their share of the customer's rows."""
    band = band_limits(ledger, policy)
    agg = ledger.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(in_band(band), F.lit(1))).alias("structuring_count")
    )
    return agg.select(
        "customer_id",
        "structuring_count",
        F.try_divide(F.col("structuring_count").cast("double"), F.col("_n").cast("double")).alias("structuring_ratio"),
    )


def rapid_cashout_counts(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per customer: number of rapid cash-out withdrawals (0 if none)."""
    rows = mark_rapid_cashouts(ledger, policy, ledger.count())
    return rows.groupBy("customer_id").agg(F.sum("cashout_event").cast("long").alias("rapid_cashout_count"))


def high_risk_exposure(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per customer: count and exact volume of rows in high-risk jurisdictions."""
    hr = high_risk(policy)
    return ledger.groupBy("customer_id").agg(
        F.count(F.when(hr, F.lit(1))).alias("high_risk_country_tx_count"),
        money_sum(F.when(hr, F.col("amount"))).alias("high_risk_country_volume"),
    )


def distinct_counterparties(ledger: DataFrame) -> DataFrame:
    """Per customer: distinct non-null destination accounts."""
    return ledger.groupBy("customer_id").agg(
        F.count_distinct("destination_account").alias("distinct_destination_accounts")
    )


def customer_labels(ledger: DataFrame) -> DataFrame:
    """Customer label: 1 if any of its rows is labelled laundering; unlabelled customers omitted."""
    return (
        ledger.where(F.col("is_laundering").isNotNull())
        .groupBy("customer_id")
        .agg(F.max(F.when(F.col("is_laundering") == 1, 1).otherwise(0)).cast("int").alias("label"))
    )


def align_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Features with the training label; a customer without a label is negative."""
    return features.join(labels, "customer_id", "left").withColumn(
        "label", F.coalesce(F.col("label"), F.lit(0)).cast("int")
    )
