"""Rules, composite score and relative risk tiers.

Population statistics (volume p85, composite p40 and p75) are exact
linear-interpolated quantiles computed by bounded Spark jobs and then used
as literals, so the per-customer steps stay narrow projections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.functions.expressions import action_for
from txwatch.functions.quantiles import exact_quantiles, frequency_quantiles
from txwatch.operators.features import FEATURE_COLUMNS
from txwatch.policy import Policy
from txwatch.session import materialize

RULE_COLUMNS = [
    "rule_structuring",
    "rule_velocity",
    "rule_high_volume",
    "rule_high_risk_country",
    "rule_smurfing_fan_in",
]

PROFILE_COLUMNS = (
    FEATURE_COLUMNS
    + ["ml_score"]
    + RULE_COLUMNS
    + ["rule_hits_count", "composite_risk_score", "risk_level", "recommended_action"]
)


def rule_flags(features: DataFrame, policy: Policy, volume_p85: float | None) -> DataFrame:
    """Add the five rule flags and their hit count."""
    high_volume = (
        F.lit(False)
        if volume_p85 is None
        else (F.col("total_tx_volume") >= F.lit(volume_p85)) & (F.col("structuring_count") >= 1)
    )
    out = features.select(
        "*",
        (F.col("structuring_count") >= policy.structuring_rule_min).alias("rule_structuring"),
        (F.col("rapid_cashout_count") >= policy.velocity_rule_min).alias("rule_velocity"),
        F.coalesce(high_volume, F.lit(False)).alias("rule_high_volume"),
        (F.col("high_risk_country_volume") > 0).alias("rule_high_risk_country"),
        (
            (F.col("distinct_destination_accounts") >= policy.fan_in_min_destinations)
            & (F.col("total_tx_count") >= policy.fan_in_min_transactions)
        ).alias("rule_smurfing_fan_in"),
    )
    hits = sum(F.col(c).cast("int") for c in RULE_COLUMNS)
    return out.withColumn("rule_hits_count", hits.cast("int"))


def composite_tenths(policy: Policy):
    """Composite score in tenths, rounded half up with integer arithmetic.

    With ``m`` the model score in tenths: ``(4m + 600 hits + 300 min(s, 5) +
    500 min(h, 3) + 5) div 10`` for the default weights, clipped to 0..1000.
    """
    m = F.round(F.col("ml_score") * 10).cast("long")
    weight_num = int(round(policy.ml_weight * 10))
    raw = (
        m * weight_num
        + F.col("rule_hits_count").cast("long") * (policy.rule_hit_points * 100)
        + F.least(F.col("structuring_count"), F.lit(policy.structuring_cap)).cast("long") * (policy.structuring_points * 100)
        + F.least(F.col("high_risk_country_tx_count"), F.lit(policy.high_risk_cap)).cast("long")
        * (policy.high_risk_points * 100)
    )
    tenths = F.floor((raw + 5) / 10).cast("long")
    return F.greatest(F.lit(0), F.least(F.lit(1000), tenths))


def with_ml_score(features: DataFrame, ml_score) -> DataFrame:
    """Attach the model score: a constant, or a (customer_id, ml_score) table."""
    if isinstance(ml_score, DataFrame):
        return features.join(ml_score.select("customer_id", "ml_score"), "customer_id", "left")
    return features.withColumn("ml_score", F.lit(float(ml_score)))


def composite_risk_score(flagged: DataFrame, policy: Policy) -> DataFrame:
    """Add the composite score (0 to 100, one decimal, halves rounded up)."""
    return flagged.withColumn("composite_risk_score", (composite_tenths(policy) / F.lit(10.0)).cast("double"))


def tier_thresholds(scored: DataFrame, policy: Policy) -> tuple[float | None, float | None]:
    """Composite p40 and p75 (the composite lives on a 0.1 grid, so a frequency table is exact)."""
    p40, p75 = frequency_quantiles(scored, "composite_risk_score", [policy.medium_quantile, policy.high_quantile])
    return p40, p75


def classify_risk(scored: DataFrame, policy: Policy, p40: float | None, p75: float | None) -> DataFrame:
    """Add the tier (HIGH, MEDIUM, LOW) and the recommended action from the cut-offs."""
    score = F.col("composite_risk_score")
    high = F.col("rule_hits_count") >= policy.high_min_hits
    if p75 is not None:
        high = high | (score >= F.lit(p75))
    medium = (F.col("structuring_count") >= 1) | F.col("rule_high_risk_country")
    if p40 is not None:
        medium = medium | (score > F.lit(p40))
    level = F.when(high, "HIGH").when(medium, "MEDIUM").otherwise("LOW")
    return scored.withColumn("risk_level", level).withColumn("recommended_action", action_for(F.col("risk_level")))


def score_features(features: DataFrame, policy: Policy, ml_score=None) -> DataFrame:
    """Rules, composite and tiers for a feature table (persisted here for its statistics)."""
    features = materialize(features)
    (p85,) = exact_quantiles(features, "total_tx_volume", [policy.high_volume_quantile])
    ml = policy.neutral_ml_score if ml_score is None else ml_score
    scored = composite_risk_score(rule_flags(with_ml_score(features, ml), policy, p85), policy)
    if isinstance(ml, DataFrame):
        scored = materialize(scored)
    p40, p75 = tier_thresholds(scored, policy)
    return classify_risk(scored, policy, p40, p75).select(*PROFILE_COLUMNS)
