"""Risk profiles: features, model score, rules, composite, tier and action.

The full-history profile and the profile of a time slice run the same
transforms; a slice recomputes the band, the volume p85 and the tier
quantiles from its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.operators.features import customer_features
from txwatch.operators.scoring import score_features
from txwatch.operators.windows import slice_ledger
from txwatch.policy import Policy


def risk_profiles(ledger: DataFrame, policy: Policy, ml_score=None) -> DataFrame:
    """One profile per customer of the ledger; ``ml_score`` is a constant or a table."""
    return score_features(customer_features(ledger, policy), policy, ml_score)


def windowed_risk_profiles(
    ledger: DataFrame, policy: Policy, days=None, start_date=None, end_date=None, ml_score=None
) -> tuple[DataFrame, DataFrame]:
    """``(slice, profiles)`` for a trailing window or a date range (a range wins).

    An empty slice gives an empty profile table: its band and quantiles are
    undefined and no customer row exists to carry them.
    """
    part = slice_ledger(ledger, days, start_date, end_date, policy.default_window_days)
    return part, risk_profiles(part, policy, ml_score)


def first_names(customers: DataFrame) -> DataFrame:
    """customer_id and the smallest customer_name of its master rows."""
    return customers.groupBy("customer_id").agg(F.min("customer_name").alias("customer_name"))


def first_master_rows(customers: DataFrame) -> DataFrame:
    """One master row per customer_id: the one with the smallest name (then other fields)."""
    cols = [c for c in customers.columns if c != "customer_id"]
    ordered = ["customer_name"] + [c for c in cols if c != "customer_name"]
    picked = customers.groupBy("customer_id").agg(F.min(F.struct(*ordered)).alias("_m"))
    return picked.select("customer_id", *[F.col(f"_m.{c}").alias(c) for c in cols])
