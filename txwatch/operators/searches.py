"""Analyst searches over risk profiles.

Each search filters profiles (full history or a time slice), attaches the
customer name, ranks the result with a distributed global rank and, where a
search has a fallback, returns the ten highest composites flagged
``is_fallback`` when nothing matches. Searches over transactions aggregate
the qualifying rows per customer first and join that (customer-level) table
to the profiles.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.functions.expressions import money_sum
from txwatch.functions.quantiles import exact_quantiles
from txwatch.functions.ranking import global_rank, top_k
from txwatch.operators.profiles import first_names, risk_profiles, windowed_risk_profiles
from txwatch.policy import Policy

# What a customer's profile must show to be found by a search.
CONDITIONS = {
    "structuring_search": "structuring_count > 0",
    "velocity_search": "rapid_cashout_count > 0",
    "jurisdiction_search": "high_risk_country_tx_count > 0",
    "cash_activity_search": "cash_count > 0 or structuring_count > 0 or rapid_cashout_count > 0",
    "daily_monitoring": "risk_level in ('HIGH', 'MEDIUM')",
    "suspicious_subjects": "risk_level in ('HIGH', 'MEDIUM')",
    "escalation_queue": "risk_level = 'HIGH'",
}

SUBJECT_COLUMNS = ["customer_id", "customer_name", "composite_risk_score", "risk_level", "rank"]


def by_composite() -> list[Column]:
    """Highest composite first, ties by customer_id."""
    return [F.col("composite_risk_score").desc(), F.col("customer_id").asc()]


def _named(df: DataFrame, customers: DataFrame) -> DataFrame:
    return df.join(first_names(customers), "customer_id", "left")


def subject_list(
    profiles: DataFrame,
    customers: DataFrame,
    predicate: Column,
    order: list[Column],
    extra: list[str],
    policy: Policy,
    fallback: bool = False,
) -> DataFrame:
    """Profiles matching ``predicate``, named and ranked; optional top-10 fallback."""
    matches = profiles.where(predicate)
    used_fallback = False
    if fallback and matches.limit(1).count() == 0:
        matches = profiles.orderBy(*by_composite()).limit(policy.fallback_size)
        used_fallback = True
    ranked = global_rank(_named(matches, customers), order)
    cols = SUBJECT_COLUMNS + extra
    out = ranked.select(*cols)
    if fallback:
        out = out.withColumn("is_fallback", F.lit(used_fallback))
    return out


def flagged_or_top_k(profiles: DataFrame, predicate: Column, policy: Policy) -> DataFrame:
    """Profiles matching ``predicate`` ranked by composite, or the top ten flagged as fallback."""
    matches = profiles.where(predicate)
    used_fallback = False
    if matches.limit(1).count() == 0:
        matches = profiles.orderBy(*by_composite()).limit(policy.fallback_size)
        used_fallback = True
    return global_rank(matches.select("customer_id", "composite_risk_score"), by_composite()).withColumn(
        "is_fallback", F.lit(used_fallback)
    )


def structuring_search(ledger, customers, policy, days=None, start_date=None, end_date=None):
    """Windowed: customers with structuring in the slice, highest composite first."""
    _, prof = windowed_risk_profiles(ledger, policy, days, start_date, end_date)
    return subject_list(
        prof, customers, F.expr(CONDITIONS["structuring_search"]), by_composite(), ["structuring_count"], policy, fallback=True
    )


def velocity_search(ledger, customers, policy, days=None, start_date=None, end_date=None):
    """Windowed: customers with a rapid cash-out in the slice, highest composite first."""
    _, prof = windowed_risk_profiles(ledger, policy, days, start_date, end_date)
    return subject_list(
        prof, customers, F.expr(CONDITIONS["velocity_search"]), by_composite(), ["rapid_cashout_count"], policy, fallback=True
    )


def _with_matches(prof: DataFrame, per_customer: DataFrame) -> DataFrame:
    """Profiles of the customers in a per-customer match table, with its columns."""
    return prof.join(per_customer, "customer_id", "inner")


def large_amount_search(
    ledger, customers, policy, days=None, start_date=None, end_date=None, min_amount=None, max_amount=None
):
    """Windowed: customers with a row at or above ``min_amount`` (default the slice's p95), by volume."""
    part, prof = windowed_risk_profiles(ledger, policy, days, start_date, end_date)
    if min_amount is None:
        (min_amount,) = exact_quantiles(part, "amount", [policy.large_amount_quantile])
    if min_amount is None:
        cond = F.lit(False)
    else:
        cond = F.col("amount") >= F.lit(min_amount)
        if max_amount is not None:
            cond = cond & (F.col("amount") <= F.lit(max_amount))
    large = (
        part.where(cond)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("large_count"), money_sum(F.col("amount")).alias("large_volume"))
    )
    order = [F.col("total_tx_volume").desc(), F.col("customer_id").asc()]
    return subject_list(
        _with_matches(prof, large), customers, F.lit(True), order, ["total_tx_volume", "large_count", "large_volume"], policy
    )


def jurisdiction_search(ledger, customers, policy, days=None, start_date=None, end_date=None):
    """Windowed: customers with high-risk jurisdiction rows, by high-risk volume."""
    _, prof = windowed_risk_profiles(ledger, policy, days, start_date, end_date)
    order = [F.col("high_risk_country_volume").desc(), F.col("customer_id").asc()]
    return subject_list(
        prof,
        customers,
        F.expr(CONDITIONS["jurisdiction_search"]),
        order,
        ["high_risk_country_tx_count", "high_risk_country_volume"],
        policy,
    )


def country_search(ledger, customers, policy, country_code: str, days=None):
    """Trailing window: customers with rows in one country, with their count and volume there."""
    part, prof = windowed_risk_profiles(ledger, policy, days)
    code = (country_code or "").upper()
    rows = (
        part.where(F.col("country_code") == F.lit(code))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("country_count"), money_sum(F.col("amount")).alias("country_volume"))
    )
    order = [F.col("high_risk_country_volume").desc(), F.col("customer_id").asc()]
    return subject_list(
        _with_matches(prof, rows),
        customers,
        F.lit(True),
        order,
        ["country_count", "country_volume", "high_risk_country_volume"],
        policy,
    )


def transaction_type_search(ledger, customers, policy, transaction_type: str = "Wire", profiles=None):
    """Customers with rows of one type (case-insensitive), by volume, with the type's totals."""
    prof = profiles if profiles is not None else risk_profiles(ledger, policy)
    match = ledger.where(F.lower(F.col("transaction_type")) == F.lit((transaction_type or "").lower()))
    per_customer = match.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("type_count"), money_sum(F.col("amount")).alias("type_volume")
    )
    totals = per_customer.agg(
        F.coalesce(F.sum("type_count"), F.lit(0)).cast("long").alias("all_count"),
        money_sum(F.col("type_volume")).alias("all_volume"),
        F.count(F.lit(1)).alias("all_customers"),
    ).first()
    order = [F.col("total_tx_volume").desc(), F.col("customer_id").asc()]
    listed = subject_list(
        _with_matches(prof, per_customer),
        customers,
        F.lit(True),
        order,
        ["total_tx_volume", "type_count", "type_volume"],
        policy,
    )
    return listed.select(
        "*",
        F.lit(totals["all_count"]).cast("long").alias("all_count"),
        F.lit(totals["all_volume"]).cast("double").alias("all_volume"),
        F.lit(totals["all_customers"]).cast("long").alias("all_customers"),
    )


def repeated_below_threshold(ledger, customers, policy, max_amount: float, min_count: int = 5, profiles=None):
    """Customers with at least ``min_count`` rows strictly below ``max_amount``, by volume."""
    prof = profiles if profiles is not None else risk_profiles(ledger, policy)
    below = (
        ledger.where(F.col("amount") < F.lit(max_amount))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("below_count"))
        .where(F.col("below_count") >= min_count)
    )
    order = [F.col("total_tx_volume").desc(), F.col("customer_id").asc()]
    return subject_list(
        _with_matches(prof, below), customers, F.lit(True), order, ["total_tx_volume", "below_count"], policy
    )


def transacts_often(ledger: DataFrame, n: int) -> Column:
    """True for profiles with ``n`` structuring rows, or ``n`` rows whose mean lies below the ledger's largest amount."""
    top = ledger.agg(F.max("amount").alias("m")).first()["m"]
    moderate = (F.col("total_tx_count") >= n) & (
        F.lit(False) if top is None else (F.col("avg_amount") < F.lit(0.99 * top))
    )
    return (F.col("structuring_count") >= n) | F.coalesce(moderate, F.lit(False))


def frequent_transactors(ledger, customers, policy, n: int = 5, profiles=None):
    """Customers with many structuring rows, or many rows of moderate mean size, by volume."""
    prof = profiles if profiles is not None else risk_profiles(ledger, policy)
    pred = transacts_often(ledger, n)
    order = [F.col("total_tx_volume").desc(), F.col("customer_id").asc()]
    return subject_list(prof, customers, pred, order, ["total_tx_volume", "total_tx_count", "structuring_count"], policy)


def risk_level_filter(ledger, customers, policy, risk_level: str = "HIGH", profiles=None):
    """All customers of one tier, highest composite first."""
    prof = profiles if profiles is not None else risk_profiles(ledger, policy)
    return subject_list(prof, customers, F.col("risk_level") == F.lit((risk_level or "").upper()), by_composite(), [], policy)


def suspicious_subjects(ledger, customers, policy, profiles=None):
    """HIGH and MEDIUM customers, highest composite first."""
    prof = profiles if profiles is not None else risk_profiles(ledger, policy)
    return subject_list(prof, customers, F.expr(CONDITIONS["suspicious_subjects"]), by_composite(), [], policy)


def score_range_filter(ledger, customers, policy, min_score=None, max_score=None, profiles=None):
    """Customers whose composite lies within the given inclusive bounds."""
    prof = profiles if profiles is not None else risk_profiles(ledger, policy)
    pred = F.lit(True)
    if min_score is not None:
        pred = pred & (F.col("composite_risk_score") >= F.lit(float(min_score)))
    if max_score is not None:
        pred = pred & (F.col("composite_risk_score") <= F.lit(float(max_score)))
    return subject_list(prof, customers, pred, by_composite(), [], policy)


def daily_monitoring(ledger, customers, policy, days=1, start_date=None, end_date=None):
    """HIGH and MEDIUM customers of the last ``days`` (or a date range), with tier counts and slice totals."""
    part, prof = windowed_risk_profiles(ledger, policy, days, start_date, end_date)
    tiers = prof.agg(
        F.count(F.when(F.col("risk_level") == "HIGH", 1)).alias("high_count"),
        F.count(F.when(F.col("risk_level") == "MEDIUM", 1)).alias("medium_count"),
        F.count(F.when(F.col("risk_level") == "LOW", 1)).alias("low_count"),
    ).first()
    totals = part.agg(F.count(F.lit(1)).alias("slice_rows"), money_sum(F.col("amount")).alias("slice_volume")).first()
    listed = subject_list(
        prof, customers, F.expr(CONDITIONS["daily_monitoring"]), by_composite(), [], policy, fallback=True
    )
    return listed.select(
        "*",
        *[F.lit(tiers[c]).cast("long").alias(c) for c in ("high_count", "medium_count", "low_count")],
        F.lit(totals["slice_rows"]).cast("long").alias("slice_rows"),
        F.lit(totals["slice_volume"]).cast("double").alias("slice_volume"),
    )


def cash_activity_search(ledger, customers, policy, days=None, start_date=None, end_date=None):
    """Windowed: cash-type rows, structuring or rapid cash-outs, by structuring count."""
    part, prof = windowed_risk_profiles(ledger, policy, days, start_date, end_date)
    cash = (
        part.where(F.lower(F.col("transaction_type")).contains("cash"))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("cash_count"), money_sum(F.col("amount")).alias("cash_volume"))
    )
    joined = prof.join(cash, "customer_id", "left").withColumn("cash_count", F.coalesce(F.col("cash_count"), F.lit(0)).cast("long")).withColumn(
        "cash_volume", F.coalesce(F.col("cash_volume"), F.lit(0.0))
    )
    pred = F.expr(CONDITIONS["cash_activity_search"])
    order = [F.col("structuring_count").desc(), F.col("composite_risk_score").desc(), F.col("customer_id").asc()]
    return subject_list(
        joined, customers, pred, order, ["structuring_count", "cash_count", "cash_volume"], policy, fallback=True
    )


def escalation_queue(ledger, customers, policy, customer_id: str | None = None, profiles=None):
    """HIGH customers queued for a SAR, or the decision for one named customer."""
    prof = profiles if profiles is not None else risk_profiles(ledger, policy)
    if customer_id is None:
        out = subject_list(prof, customers, F.expr(CONDITIONS["escalation_queue"]), by_composite(), ["recommended_action"], policy)
        return out.withColumn("decision", F.lit("FILE_SAR"))
    spark = ledger.sparkSession
    req = spark.createDataFrame([(customer_id,)], "customer_id string")
    found = req.join(prof, "customer_id", "left")
    decision = (
        F.when(F.col("risk_level").isNull(), "NOT_FOUND")
        .when(F.col("risk_level") == "HIGH", "FILE_SAR")
        .otherwise("INTERNAL_REVIEW")
    )
    named = found.join(first_names(customers), "customer_id", "left")
    return named.select(
        "customer_id",
        F.when(F.col("risk_level").isNotNull(), F.col("customer_name")).alias("customer_name"),
        "composite_risk_score",
        "risk_level",
        F.when(F.col("risk_level").isNotNull(), F.lit(1)).cast("int").alias("rank"),
        "recommended_action",
        decision.alias("decision"),
    )


def risk_population_summary(profiles: DataFrame) -> DataFrame:
    """Count and percentage of customers per tier; always three rows."""
    spark = profiles.sparkSession
    row = profiles.agg(
        *[F.count(F.when(F.col("risk_level") == t, 1)).alias(t) for t in ("HIGH", "MEDIUM", "LOW")],
        F.count(F.lit(1)).alias("_total"),
    ).first()
    total = row["_total"]
    rows = []
    for tier in ("HIGH", "MEDIUM", "LOW"):
        exact = Decimal(row[tier] * 100) / Decimal(total) if total else Decimal(0)
        pct = float(exact.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))
        rows.append((tier, row[tier], pct))
    return spark.createDataFrame(rows, "risk_level string, count bigint, percent double")


def top_risk_subjects(profiles: DataFrame, customers: DataFrame, k: int = 10, lowest: bool = False) -> DataFrame:
    """The ``k`` highest (or lowest) composites with their names, numbered from 1."""
    order = (
        [F.col("composite_risk_score").asc(), F.col("customer_id").asc()] if lowest else by_composite()
    )
    head = top_k(profiles.select("customer_id", "composite_risk_score", "risk_level"), order, k)
    named = head.join(first_names(customers), "customer_id", "left")
    return named.select("rank", "customer_id", "customer_name", "composite_risk_score", "risk_level").orderBy("rank")


def customers_with_activity(
    ledger: DataFrame, profiles: DataFrame, transaction_type=None, min_amount=None, country_code=None
) -> DataFrame:
    """Profiles of customers with a row meeting every given condition, with match totals."""
    cond = F.lit(True)
    if transaction_type is not None:
        cond = cond & (F.lower(F.col("transaction_type")) == F.lit(transaction_type.lower()))
    if min_amount is not None:
        cond = cond & (F.col("amount") >= F.lit(float(min_amount)))
    if country_code is not None:
        cond = cond & (F.col("country_code") == F.lit(country_code))
    hits = (
        ledger.where(cond)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("match_count"), money_sum(F.col("amount")).alias("match_volume"))
    )
    return profiles.join(hits, "customer_id", "inner").select(
        "customer_id", "match_count", "match_volume", "composite_risk_score", "risk_level"
    )
