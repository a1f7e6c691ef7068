"""Distributed building blocks checked against brute force on made-up data."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from txwatch.functions import quantiles
from txwatch.functions.membership import mark_possible
from txwatch.functions.quantiles import exact_quantiles, frequency_quantiles, kth_smallest
from txwatch.functions.ranking import global_rank, top_k
from txwatch.operators import cashout
from txwatch.operators.cashout import mark_rapid_cashouts
from txwatch.policy import Policy
from txwatch.sources.tables import LEDGER_SCHEMA


@pytest.fixture()
def tiny_direct_limit(monkeypatch):
    # Forces several refinement passes on small inputs.
    monkeypatch.setattr(quantiles, "DIRECT_LIMIT", 5)
    monkeypatch.setattr(quantiles, "BUCKETS", 4)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quantiles_match_numpy(spark, tiny_direct_limit, seed):
    rng = np.random.default_rng(seed)
    values = [float(v) for v in np.round(rng.lognormal(8, 2, 500), 2)] + [5.0] * 40 + [None] * 7 + [float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    qs = [0.0, 0.4, 0.75, 0.85, 0.95, 1.0]
    got = exact_quantiles(df, "v", qs)
    clean = np.array([v for v in values if v is not None and not np.isnan(v)])
    want = np.quantile(clean, qs)
    assert np.allclose(got, want, rtol=1e-12, atol=1e-9)


def test_exact_quantiles_with_infinite_values(spark, tiny_direct_limit):
    values = [float("-inf")] * 7 + [-1e308, 1e308] + [float(v) for v in range(-20, 20)] + [float("inf")] * 7
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [kth_smallest(df, "v", k) for k in (0, 7, 20, 48, 55)] == [sorted(values)[k] for k in (0, 7, 20, 48, 55)]


def test_kth_smallest_and_frequency(spark, tiny_direct_limit):
    vals = [3.0, 1.0, 2.0, 2.0, 9.0, 7.5, 7.5, 7.5]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    assert [kth_smallest(df, "v", k) for k in range(len(vals))] == sorted(vals)
    assert np.allclose(frequency_quantiles(df, "v", [0.4, 0.75]), np.quantile(vals, [0.4, 0.75]))


def test_empty_quantiles(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert exact_quantiles(df, "v", [0.5]) == [None]


def test_global_rank_is_a_total_order(spark):
    random.seed(7)
    rows = [(f"C{i:03d}", float(random.randint(0, 20))) for i in range(300)]
    df = spark.createDataFrame(rows, "customer_id string, score double").repartition(7)
    order = [F.col("score").desc(), F.col("customer_id").asc()]
    got = {r["customer_id"]: r["rank"] for r in global_rank(df, order).collect()}
    want = {cid: i + 1 for i, (cid, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want
    head = [r["customer_id"] for r in top_k(df, order, 5).orderBy("rank").collect()]
    assert head == [cid for cid, _ in sorted(rows, key=lambda r: (-r[1], r[0]))[:5]]


def _brute_force_events(rows, gap_seconds=7200):
    by_customer = {}
    for r in rows:
        by_customer.setdefault(r[1], []).append(r)
    events = set()
    for cust_rows in by_customer.values():
        cust_rows.sort(key=lambda r: (r[2], r[0], r[9]))
        for prev, cur in zip(cust_rows, cust_rows[1:]):
            if (
                cur[4] == "Withdrawal"
                and prev[4] in ("Wire", "Deposit")
                and (cur[2] - prev[2]).total_seconds() <= gap_seconds
            ):
                events.add(cur[0])
    return events


@pytest.mark.parametrize("slice_hours", [1, 3, 12])
def test_sliced_predecessor_search_matches_brute_force(spark, slice_hours):
    # Random made-up histories with bursts around slice edges; one customer is hot.
    rnd = random.Random(slice_hours)
    start = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(1500):
        cust = "HOT" if rnd.random() < 0.4 else f"C{rnd.randint(0, 30)}"
        ts = start + dt.timedelta(minutes=rnd.choice([0, 30, 59, 60, 61, 119, 120, 121, 180]) + 60 * rnd.randint(0, 100))
        kind = rnd.choice(["Wire", "Deposit", "Withdrawal", "Withdrawal", "Payment"])
        rows.append((f"T{i:05d}", cust, ts, 100.0, kind, "Online", "ACC", "US", 0, ts))
    df = spark.createDataFrame(rows, LEDGER_SCHEMA).repartition(5)
    policy = Policy(cashout_slice_hours=slice_hours)
    got = {r["transaction_id"] for r in mark_rapid_cashouts(df, policy).where("cashout_event = 1").collect()}
    assert got == _brute_force_events(rows)


def test_large_histories_are_sorted_in_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(cashout, "SORTED_ROWS", 20)
    start = dt.datetime(2026, 1, 1)
    rows = [(f"T{i:04d}", f"C{i % 7}", start + dt.timedelta(minutes=i), 1.0, ("Wire", "Withdrawal")[i // 7 % 2], "Online", "ACC", "US", 0, start) for i in range(2000)]
    df = spark.createDataFrame(rows, LEDGER_SCHEMA)
    marked = mark_rapid_cashouts(df, Policy(), df.count())
    assert marked.select(F.spark_partition_id()).distinct().count() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert {r["transaction_id"] for r in marked.where("cashout_event = 1").collect()} == _brute_force_events(rows)


def test_approximate_counts_are_close(spark, medium_dir):
    from txwatch.operators.features import distinct_counterparties
    from txwatch.operators.ledger_views import approx_distinct_counterparties, approx_ledger_summary
    from txwatch.sources.tables import read_ledger

    ledger = read_ledger(spark, medium_dir)
    approx = {r[0]: r[1] for r in approx_distinct_counterparties(ledger).collect()}
    for cid, exact in distinct_counterparties(ledger).collect():
        if exact <= 100:
            assert approx[cid] == exact
        else:
            assert abs(approx[cid] - exact) <= 0.05 * exact
    exact_customers = ledger.select("customer_id").distinct().count()
    est = approx_ledger_summary(ledger).first()["approx_unique_customers"]
    assert abs(est - exact_customers) <= 0.02 * exact_customers


def test_mark_possible_keeps_all_keys_and_few_others(spark):
    keys = spark.range(0, 40_000, 4).withColumnRenamed("id", "key")
    rows = spark.range(40_000).selectExpr("id as key", "id as `a.b`").union(spark.sql("select cast(null as long), 1L"))
    marked = mark_possible(rows, keys.selectExpr("key"), "key")
    assert marked.columns == ["key", "a.b", "possible"] and marked.count() == 40_001
    assert marked.where("possible and key % 4 = 0").count() == 10_000
    assert marked.where("possible").count() < 10_100
    assert mark_possible(rows, keys.where("false"), "key").where("possible").count() == 0
