"""How well rules, tiers and structuring scenarios find the customers that are labelled as laundering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.operators.features import customer_labels
from txwatch.operators.profiles import risk_profiles
from txwatch.operators.scoring import RULE_COLUMNS
from txwatch.operators.stress import flagged_by_band, scenario_bounds
from txwatch.policy import Policy


def detection_backtest(ledger: DataFrame, scenarios: DataFrame, policy: Policy) -> DataFrame:
    """One row per detector: true and false positives, missed positives, precision and recall.

    Detectors are the five rules, the tiers ``HIGH`` and ``HIGH_OR_MEDIUM``, and every scenario's amount band
    (``scenario:`` and its id). Only labelled customers count. Thresholds come from all customers, labelled or not.
    """
    labels = customer_labels(ledger)
    tiers = {"HIGH": F.col("risk_level") == "HIGH", "HIGH_OR_MEDIUM": F.col("risk_level").isin("HIGH", "MEDIUM")}
    detectors = {name: F.col(name) for name in RULE_COLUMNS} | tiers
    flags = F.array(*[F.struct(F.lit(name).alias("detector"), test.alias("hit")) for name, test in detectors.items()])
    each = risk_profiles(ledger, policy).join(labels, "customer_id").select("label", F.inline(flags))
    by_rule = each.groupBy("detector").agg(F.count_if(F.expr("hit and label = 1")).alias("hits"), F.count_if(F.expr("hit and label <> 1")).alias("others"))
    none = ledger.sparkSession.createDataFrame([(name, 0, 0) for name in detectors], by_rule.schema)

    asked = scenario_bounds(scenarios, policy)
    bands = asked.select(F.struct("lower_bound", "upper_bound").alias("band"), F.col("lower_bound").alias("lower"), F.col("upper_bound").alias("upper")).distinct()
    flagged = flagged_by_band(ledger, bands, policy.stress_min_rows, labels).select("band.*", "label", "customers")
    by_scenario = asked.join(flagged, ["lower_bound", "upper_bound"], "left").groupBy("scenario_id").agg(
        F.coalesce(F.sum(F.when(F.col("label") == 1, F.col("customers"))), F.lit(0)).alias("hits"),
        F.coalesce(F.sum(F.when(F.col("label") != 1, F.col("customers"))), F.lit(0)).alias("others"),
    ).select(F.concat(F.lit("scenario:"), F.col("scenario_id").cast("string")).alias("detector"), "hits", "others")

    positives = labels.where(F.col("label") == 1).count()
    found = by_rule.union(none).groupBy("detector").agg(F.max("hits").alias("hits"), F.max("others").alias("others")).union(by_scenario)
    hits, others = F.col("hits"), F.col("others")
    return found.select(
        "detector", hits.alias("true_positives"), others.alias("false_positives"), (F.lit(positives) - hits).cast("long").alias("missed"),
        F.coalesce(F.try_divide(hits, hits + others), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(hits, F.lit(positives)), F.lit(0.0)).alias("recall"),
    )
