"""The most suspicious transactions behind every analyst search, found together.

Searches over the same period share its slice, its profiles and one aggregate of the rows that matter to
them, instead of one run each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txwatch.functions.expressions import pattern_code, pattern_label
from txwatch.functions.quantiles import exact_quantiles
from txwatch.operators.profiles import first_names, risk_profiles
from txwatch.operators.searches import CONDITIONS, transacts_often
from txwatch.operators.windows import slice_ledger
from txwatch.policy import Policy
from txwatch.session import materialize

RECENT = ["structuring_search", "velocity_search", "large_amount_search", "jurisdiction_search", "cash_activity_search"]
LAST_DAY = ["daily_monitoring"]
HISTORY = [
    "transaction_type_search", "frequent_transactors", "risk_level_filter", "score_range_filter", "suspicious_subjects",
    "escalation_queue", "top_risk_subjects", "lowest_risk_subjects",
]
#: Searches that show the customers of highest risk when nobody matches.
WITH_FALLBACK = {"structuring_search", "velocity_search", "cash_activity_search", "daily_monitoring"}


def search_evidence(ledger: DataFrame, customers: DataFrame, policy: Policy, days=None, start_date=None, end_date=None) -> DataFrame:
    """Per search, the ``evidence_size`` transactions of highest risk among the customers that it finds with its defaults.

    Each search looks at its own period, unless ``days`` or a date range gives one for all. Evidence comes from all rows of that period, and
    scores and tiers are the period's. A search that finds nobody has no rows.
    """
    if days is not None or start_date is not None or end_date is not None:
        periods = [(slice_ledger(ledger, days, start_date, end_date, policy.default_window_days), RECENT + LAST_DAY + HISTORY)]
    else:
        periods = [(slice_ledger(ledger, policy.default_window_days), RECENT), (slice_ledger(ledger, 1), LAST_DAY), (ledger, HISTORY)]
    found = reduce(DataFrame.unionByName, [_evidence(rows, searches, policy) for rows, searches in periods])
    named = found.join(first_names(customers), "customer_id", "left")
    return named.select(
        "search", "rank", "transaction_id", "customer_id", F.coalesce("customer_name", "customer_id").alias("customer_name"),
        "timestamp", "amount", "composite_risk_score", "risk_level", "aml_pattern",
    )


def _evidence(rows: DataFrame, searches: list[str], policy: Policy) -> DataFrame:
    size = policy.evidence_size
    listed = _listed(rows, searches, policy)
    # A customer has a row at least, so nobody ranked below the first ones can add evidence; equal scores all stay.
    top = F.rank().over(Window.partitionBy("search").orderBy(F.desc("composite_risk_score")))
    subjects = listed.withColumn("place", top).where(F.col("place") <= size).drop("place")
    order = [F.desc("composite_risk_score"), F.desc_nulls_last("amount"), F.asc("transaction_id"), F.asc("received_at")]
    ranked = rows.join(subjects, "customer_id").withColumn("rank", F.row_number().over(Window.partitionBy("search").orderBy(*order)))
    return ranked.where(F.col("rank") <= size).withColumn("aml_pattern", pattern_label(pattern_code(policy)))


def _listed(rows: DataFrame, searches: list[str], policy: Policy) -> DataFrame:
    """``search``, ``customer_id``, score and tier of everyone that the searches find in these rows."""
    kind = F.lower("transaction_type")
    (large,) = exact_quantiles(rows, "amount", [policy.large_amount_quantile]) if "large_amount_search" in searches else (None,)
    seen = rows.groupBy("customer_id").agg(
        F.count_if(kind.contains("cash")).alias("cash_count"),
        F.count_if(kind == "wire").alias("wire_count"),
        F.count_if(F.col("amount") >= F.lit(large).cast("double")).alias("large_count"),
    )
    profiles = materialize(risk_profiles(rows, policy).join(seen, "customer_id"))
    by_score = [F.desc("composite_risk_score"), F.asc("customer_id")]
    first = {"top_risk_subjects": by_score, "lowest_risk_subjects": [F.asc("composite_risk_score"), F.asc("customer_id")]}
    conditions = {name: F.expr(text) for name, text in CONDITIONS.items()} | {
        "large_amount_search": F.col("large_count") > 0,
        "transaction_type_search": F.col("wire_count") > 0,
        "frequent_transactors": transacts_often(rows, 5) if "frequent_transactors" in searches else F.lit(False),
        "risk_level_filter": F.col("risk_level") == "HIGH",
        "score_range_filter": F.lit(True),
    }
    tests = {name: conditions[name] for name in searches if name not in first}
    matches = profiles.agg(*[F.count_if(test).alias(name) for name, test in tests.items()]).first()
    for name in tests.keys() & WITH_FALLBACK:
        if not matches[name]:
            first[name] = by_score
            del tests[name]
    columns = ["customer_id", "composite_risk_score", "risk_level"]
    hits = F.array_compact(F.array(*[F.when(test, name) for name, test in tests.items()])) if tests else F.array().cast("array<string>")
    listed = [profiles.select(F.explode(hits).alias("search"), *columns)]
    listed += [profiles.orderBy(*order).limit(policy.fallback_size).select(F.lit(name).alias("search"), *columns) for name, order in first.items() if name in searches]
    return reduce(DataFrame.union, listed)
