"""Ledger-level summaries, tags and annotated views.

Totals are single global aggregates (partial sums per task, one tiny final
merge); distributions and top-k lists are ``groupBy`` results whose size is
bounded by the number of distinct values, and top-k keeps only k rows per
task before the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txwatch.functions.expressions import money_sum_nullable, pattern_code, pattern_label, round_half_up
from txwatch.functions.ranking import top_k
from txwatch.operators.profiles import first_names
from txwatch.policy import Policy


def ledger_summary(ledger: DataFrame) -> DataFrame:
    """One row: row count, volume, mean, max and min amount (2 decimals, half up), distinct customers."""
    amount = F.col("amount")
    return ledger.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        round_half_up(money_sum_nullable(amount), 2).alias("total_volume"),
        round_half_up(F.try_divide(money_sum_nullable(amount), F.count(amount).cast("double")), 2).alias(
            "average_amount"
        ),
        round_half_up(F.max(amount), 2).alias("max_amount"),
        round_half_up(F.min(amount), 2).alias("min_amount"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )


def approx_ledger_summary(ledger: DataFrame, lg_k: int = 16) -> DataFrame:
    """Row count and volume, with a HyperLogLog sketch estimate of distinct customers.

    Sketches are built per task and merged (fixed size, 2^lg_k registers), so
    the distinct count needs no shuffle of customer ids; lg_k = 16 gives a
    relative standard error of about 0.4%.
    """
    return ledger.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        round_half_up(money_sum_nullable(F.col("amount")), 2).alias("total_volume"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("approx_unique_customers"),
    )


def sync_risk_rating(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Master rows with risk_rating replaced by the computed tier where one exists."""
    tiers = profiles.select("customer_id", F.col("risk_level").alias("_tier"))
    own = F.upper(F.trim(F.col("risk_rating")))
    return customers.join(tiers, "customer_id", "left").select(
        "customer_id",
        "customer_name",
        F.coalesce(F.col("_tier"), own).alias("risk_rating"),
        "account_opened_date",
        "kyc_status",
        "occupation",
        "country",
    )


def ledger_distributions(ledger: DataFrame, synced: DataFrame) -> DataFrame:
    """(dimension, value, count) rows by transaction type, channel and synced risk rating."""
    by_type = (
        ledger.where(F.col("transaction_type").isNotNull())
        .groupBy(F.col("transaction_type").alias("value"))
        .count()
        .select(F.lit("transaction_type").alias("dimension"), "value", "count")
    )
    by_channel = (
        ledger.where(F.col("channel").isNotNull())
        .groupBy(F.col("channel").alias("value"))
        .count()
        .select(F.lit("channel").alias("dimension"), "value", "count")
    )
    by_rating = (
        synced.where(F.col("risk_rating").isNotNull())
        .groupBy(F.col("risk_rating").alias("value"))
        .count()
        .select(F.lit("risk_rating").alias("dimension"), "value", "count")
    )
    return by_type.unionByName(by_channel).unionByName(by_rating)


def top_jurisdictions(ledger: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` countries with the largest exact volume (ties by code), volume rounded to cents."""
    volumes = (
        ledger.where(F.col("country_code").isNotNull())
        .groupBy("country_code")
        .agg(F.sum(F.col("amount").cast("decimal(28,8)")).alias("_v"))
        .withColumn("_v", F.coalesce(F.col("_v"), F.lit(0).cast("decimal(38,8)")))
    )
    ranked = top_k(volumes, [F.col("_v").desc(), F.col("country_code").asc()], k)
    return ranked.select("country_code", F.round(F.col("_v"), 2).cast("double").alias("volume"), "rank")


def top_volume_customers(ledger: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` customers with the largest exact volume (ties by id), with their row counts."""
    totals = ledger.groupBy("customer_id").agg(
        F.coalesce(F.sum(F.col("amount").cast("decimal(28,8)")), F.lit(0).cast("decimal(38,8)")).alias("_t"),
        F.count(F.lit(1)).alias("tx_count"),
    )
    ranked = top_k(totals, [F.col("_t").desc(), F.col("customer_id").asc()], k)
    return ranked.select("customer_id", F.col("_t").cast("double").alias("total"), "tx_count", "rank")


def ledger_eda(ledger: DataFrame, synced: DataFrame) -> DataFrame:
    """Long-form (section, item, count, amount) summary of ledger and customers."""
    s = ledger_summary(ledger).first()
    summary_rows = [
        ("summary", "total_transactions", s["total_transactions"], None),
        ("summary", "total_volume", None, s["total_volume"]),
        ("summary", "average_amount", None, s["average_amount"]),
        ("summary", "max_amount", None, s["max_amount"]),
        ("summary", "min_amount", None, s["min_amount"]),
        ("summary", "unique_customers", s["unique_customers"], None),
    ]
    schema = "section string, item string, count bigint, amount double"
    summary = ledger.sparkSession.createDataFrame(summary_rows, schema)
    dist = ledger_distributions(ledger, synced).select(
        F.col("dimension").alias("section"),
        F.col("value").alias("item"),
        F.col("count").cast("long").alias("count"),
        F.lit(None).cast("double").alias("amount"),
    )
    jur = top_jurisdictions(ledger).select(
        F.lit("jurisdiction").alias("section"),
        F.col("country_code").alias("item"),
        F.lit(None).cast("long").alias("count"),
        F.col("volume").alias("amount"),
    )
    top = top_volume_customers(ledger).select(
        F.lit("top_customer").alias("section"),
        F.col("customer_id").alias("item"),
        F.col("tx_count").cast("long").alias("count"),
        F.col("total").alias("amount"),
    )
    return summary.unionByName(dist).unionByName(jur).unionByName(top)


def tag_transaction_pattern(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Every ledger row with the number and label of its first matching pattern."""
    code = pattern_code(policy)
    return ledger.withColumn("pattern_code", code.cast("int")).withColumn(
        "aml_pattern", pattern_label(F.col("pattern_code"))
    ).select(*ledger.columns, "aml_pattern", "pattern_code")


def annotate_transactions(ledger: DataFrame, profiles: DataFrame, customers: DataFrame, policy: Policy) -> DataFrame:
    """Every ledger row of HIGH and MEDIUM customers with tier, score, action, name and tag."""
    flagged = profiles.where(F.col("risk_level").isin("HIGH", "MEDIUM")).select(
        "customer_id", "risk_level", "composite_risk_score", F.col("recommended_action").alias("suggested_action")
    )
    rows = ledger.join(flagged, "customer_id", "inner").join(first_names(customers), "customer_id", "left")
    code = pattern_code(policy)
    cols = ["transaction_id", "customer_id", "timestamp", "amount", "transaction_type", "country_code"]
    if "received_at" in ledger.columns:
        cols.append("received_at")
    return rows.select(
        *cols,
        "risk_level",
        "composite_risk_score",
        "suggested_action",
        F.coalesce(F.col("customer_name"), F.col("customer_id")).alias("customer_name"),
        pattern_label(code).alias("aml_pattern"),
    )


def top_suspicious_transactions(annotated: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` annotated rows by composite, then amount, numbered from 1."""
    order = [
        F.col("composite_risk_score").desc(),
        F.col("amount").desc_nulls_last(),
        F.col("transaction_id").asc(),
    ]
    if "received_at" in annotated.columns:
        order.append(F.col("received_at").asc())
    ranked = top_k(annotated, order, k)
    return ranked.select(
        "rank", "transaction_id", "customer_id", "amount", "composite_risk_score", "risk_level", "aml_pattern"
    )


def sanitize_records(df: DataFrame) -> DataFrame:
    """Non-finite doubles to null, then null text to '' and null numbers to 0."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            finite = F.when(F.isnan(c) | c.isin(float("inf"), float("-inf")), F.lit(None)).otherwise(c)
            cols.append(F.coalesce(finite, F.lit(0.0)).cast(field.dataType).alias(field.name))
        elif isinstance(field.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DecimalType)):
            cols.append(F.coalesce(c, F.lit(0).cast(field.dataType)).alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            cols.append(F.coalesce(c, F.lit("")).alias(field.name))
        else:
            cols.append(c)
    return df.select(*cols)



def derive_customers(ledger: DataFrame) -> DataFrame:
    """A customer table from the ledger's distinct ids when no master is supplied.

    The name is ``Customer_`` plus the id without a leading ``CUST-``; no
    other attribute is invented.
    """
    ids = ledger.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return ids.select(
        "customer_id",
        F.concat(F.lit("Customer_"), F.regexp_replace("customer_id", "^CUST-", "")).alias("customer_name"),
        F.lit(None).cast("string").alias("risk_rating"),
        F.lit(None).cast("date").alias("account_opened_date"),
        F.lit(None).cast("string").alias("kyc_status"),
        F.lit(None).cast("string").alias("occupation"),
        F.lit(None).cast("string").alias("country"),
    )


def approx_distinct_counterparties(ledger: DataFrame, lg_k: int = 14) -> DataFrame:
    """HyperLogLog sketch estimate of distinct destinations per customer.

    One ``groupBy`` with map-side sketches replaces the two-level distinct
    aggregation. Small groups stay in the sketch's exact coupon mode, so
    counts in the hundreds are exact in practice; large ones have a relative
    standard error of about 0.8% (lg_k = 14).
    """
    return ledger.groupBy("customer_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("destination_account", lg_k)).alias("approx_distinct_destinations")
    )


def evidence_for(
    listed: DataFrame, ledger: DataFrame, profiles: DataFrame, customers: DataFrame, policy: Policy, k: int = 20
) -> DataFrame:
    """The ``k`` most suspicious transactions of the customers in a result list.

    The ledger (or slice) is semi-joined with the listed ids, annotated with
    each customer's tier, score, action, name and pattern tag, and cut to
    the top ``k`` by composite, then amount.
    """
    ids = listed.select("customer_id").distinct()
    rows = ledger.join(ids, "customer_id", "left_semi")
    subjects = profiles.join(ids, "customer_id", "left_semi")
    tiers = subjects.select(
        "customer_id", "risk_level", "composite_risk_score", F.col("recommended_action").alias("suggested_action")
    )
    annotated = rows.join(tiers, "customer_id", "inner").join(first_names(customers), "customer_id", "left")
    cols = ["transaction_id", "customer_id", "timestamp", "amount", "transaction_type", "country_code"]
    if "received_at" in ledger.columns:
        cols.append("received_at")
    annotated = annotated.select(
        *cols, "risk_level", "composite_risk_score", "suggested_action",
        F.coalesce(F.col("customer_name"), F.col("customer_id")).alias("customer_name"),
        pattern_label(pattern_code(policy)).alias("aml_pattern"),
    )
    return top_suspicious_transactions(annotated, k)
