"""What-if tests of the structuring amount band.

A customer is flagged when at least ``min_rows`` of its ledger rows fall in
the band. Any number of bands is tested in one pass over the ledger: the
bands' ends cut the amounts into elementary intervals, and only the number of
a customer's rows per interval is kept. A band is a run of intervals. For
every interval that can be the first one with rows, the interval in
which the ``min_rows``-th row falls decides which bands flag the customer, so customers
with the same answer are counted together before bands are looked at.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txwatch.operators.features import band_limits
from txwatch.policy import Policy


def flagged_by_band(ledger: DataFrame, bands: DataFrame, min_rows: int, labels: DataFrame | None = None) -> DataFrame:
    """``band``, ``label`` and ``customers``: how many customers have ``min_rows`` or more amounts within each band.

    ``bands`` has ``band``, ``lower`` and ``upper`` (both included). With ``labels`` (``customer_id``, ``label``), only
    labelled customers count, by label; otherwise ``label`` is null. Bands that flag nobody have no row. The
    bands' ends are collected on the driver, as they are the intervals' definition.
    """
    ends = bands.select(F.col("lower").alias("v")).union(bands.select("upper")).where("v is not null and not isnan(v)").distinct().collect()
    values = {0.0, *(e["v"] for e in ends)}
    # Half-open intervals; an upper end belongs to its band, so the next number begins the interval after it.
    edges = sorted((values | {math.nextafter(v, math.inf) for v in values}) - {math.inf, -math.inf})
    cuts = Bucketizer(splits=[-math.inf, *edges, math.inf], handleInvalid="skip")

    def interval(rows: DataFrame, column: str, name: str) -> DataFrame:
        return cuts.setParams(inputCol=column, outputCol=name).transform(rows).withColumn(name, F.col(name).cast("int"))

    counts = interval(ledger.where("amount is not null").select("customer_id", "amount"), "amount", "first").groupBy("customer_id", "first").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.join(labels, "customer_id") if labels else counts.withColumn("label", F.lit(None).cast("int"))
    order = Window.partitionBy("customer_id").orderBy("first")
    reach = F.lit(None).cast("int")
    for ahead in reversed(range(min_rows)):  # every interval kept has a row, so min_rows of them are enough
        rows = F.sum("n").over(order.rowsBetween(0, ahead))
        reach = F.when(rows >= min_rows, F.lead("first", ahead).over(order)).otherwise(reach)
    answers = counts.select("label", F.coalesce(F.lag("first").over(order), F.lit(-1)).alias("before"), "first", reach.alias("reach"))
    answers = answers.where("reach is not null").groupBy("label", "before", "first", "reach").agg(F.count(F.lit(1)).alias("customers"))
    from_interval = answers.select("label", "reach", "customers", F.explode(F.sequence(F.col("before") + 1, F.col("first"))).alias("start"))
    indexed = interval(interval(bands.where("lower is not null and upper is not null"), "lower", "start"), "upper", "stop")
    found = from_interval.join(indexed.select("band", "start", "stop"), "start").where("reach <= stop")
    return found.groupBy("band", "label").agg(F.sum("customers").alias("customers"))


def scenario_bounds(scenarios: DataFrame, policy: Policy) -> DataFrame:
    """``scenario_id`` and both bounds, an open upper one being the policy's default."""
    return scenarios.select(
        F.col("scenario_id").cast("long").alias("scenario_id"),
        F.col("lower_bound").cast("double").alias("lower_bound"),
        F.coalesce(F.col("upper_bound").cast("double"), F.lit(policy.stress_upper)).alias("upper_bound"),
    )


def threshold_sweep(ledger: DataFrame, scenarios: DataFrame, policy: Policy) -> DataFrame:
    """One row per scenario: customers flagged under today's adaptive band, under the scenario's, and the difference."""
    asked = scenario_bounds(scenarios, policy)
    bands = asked.select(F.struct("lower_bound", "upper_bound").alias("band"), F.col("lower_bound").alias("lower"), F.col("upper_bound").alias("upper")).distinct()
    today = band_limits(ledger, policy)
    if today is not None:
        own = F.struct(F.lit(None).cast("double").alias("lower_bound"), F.lit(None).cast("double").alias("upper_bound"))
        bands = bands.union(ledger.sparkSession.range(1).select(own, F.lit(today[0]), F.lit(today[1])))
    flagged = flagged_by_band(ledger, bands, policy.stress_min_rows).select("band.*", "customers").persist()
    baseline = flagged.where("lower_bound is null").select("customers").first()
    found = asked.join(flagged, ["lower_bound", "upper_bound"], "left")
    new, before = F.coalesce("customers", F.lit(0)).cast("long"), F.lit(baseline[0] if baseline else 0).cast("long")
    return found.select(
        "scenario_id", "lower_bound", "upper_bound", before.alias("baseline_flagged_customers"),
        new.alias("new_flagged_customers"), (new - before).alias("customer_count_delta"),
    )


def threshold_stress_test(ledger: DataFrame, policy: Policy, lower_bound=None, upper_bound=None) -> DataFrame:
    """Customers flagged under a given band against today's adaptive band, with a sentence."""
    lower = policy.stress_lower if lower_bound is None else float(lower_bound)
    upper = policy.stress_upper if upper_bound is None else float(upper_bound)
    one = ledger.sparkSession.createDataFrame([(0, lower, upper)], "scenario_id long, lower_bound double, upper_bound double")
    row = threshold_sweep(ledger, one, policy).first()
    new, baseline, delta = row["new_flagged_customers"], row["baseline_flagged_customers"], row["customer_count_delta"]
    text = (
        f"With the band {lower:,.2f} to {upper:,.2f}, {new} customers would have "
        f"{policy.stress_min_rows} or more transactions in it, against {baseline} flagged "
        f"for structuring today (change {delta:+d})."
    )
    return ledger.sparkSession.createDataFrame(
        [(lower, upper, baseline, new, delta, text)],
        "lower_bound double, upper_bound double, baseline_flagged_customers bigint, "
        "new_flagged_customers bigint, customer_count_delta bigint, interpretation string",
    )
