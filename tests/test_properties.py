"""Property checks on random inputs: quantiles, ranks and the score/tier laws."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from txwatch.functions import quantiles
from txwatch.functions.ranking import global_rank
from txwatch.operators.profiles import risk_profiles
from txwatch.policy import DEFAULT_POLICY
from txwatch.sources.tables import read_ledger

values = st.lists(st.one_of(st.integers(-50, 50).map(float), st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vals=values, q=st.sampled_from([0.0, 0.25, 0.4, 0.75, 0.85, 0.95, 1.0]))
def test_exact_quantile_property(spark, monkeypatch, vals, q):
    monkeypatch.setattr(quantiles, "DIRECT_LIMIT", 3)
    monkeypatch.setattr(quantiles, "BUCKETS", 3)
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    (got,) = quantiles.exact_quantiles(df, "v", [q])
    assert math.isclose(got, float(np.quantile(np.array(vals), q)), rel_tol=1e-12, abs_tol=1e-9)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.integers(0, 5), min_size=1, max_size=80), parts=st.integers(1, 9))
def test_global_rank_property(spark, keys, parts):
    rows = [(f"id{i:03d}", k) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "customer_id string, k int").repartition(parts)
    got = {r["customer_id"]: r["rank"] for r in global_rank(df, [F.col("k").desc(), F.col("customer_id")]).collect()}
    want = {cid: i + 1 for i, (cid, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want


def test_score_and_tier_laws_with_a_model_score(spark, small_dir):
    ledger = read_ledger(spark, small_dir)
    ids = ledger.select("customer_id").distinct()
    # A made-up model score that varies by customer, on the 0.1 grid.
    ml = ids.select("customer_id", (F.abs(F.xxhash64("customer_id")) % 1001 / 10.0).alias("ml_score"))
    prof = risk_profiles(ledger, DEFAULT_POLICY, ml).toPandas()
    tenths = (
        4 * np.round(prof.ml_score * 10).astype(int)
        + 600 * prof.rule_hits_count
        + 300 * np.minimum(prof.structuring_count, 5)
        + 500 * np.minimum(prof.high_risk_country_tx_count, 3)
        + 5
    ) // 10
    assert (np.clip(tenths, 0, 1000) / 10.0 == prof.composite_risk_score).all()
    p40, p75 = np.quantile(prof.composite_risk_score, [0.4, 0.75])
    high = (prof.composite_risk_score >= p75) | (prof.rule_hits_count >= 2)
    medium = ~high & ((prof.composite_risk_score > p40) | (prof.structuring_count >= 1) | prof.rule_high_risk_country)
    want = np.where(high, "HIGH", np.where(medium, "MEDIUM", "LOW"))
    assert (prof.risk_level == want).all()
    assert (prof.risk_level == "HIGH").mean() >= 0.25
