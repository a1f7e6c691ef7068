"""A hand-checked 13-row ledger at the edges of every rule.

The ledger is made up for the test: band edges (9,000 and 9,990), a
withdrawal exactly two hours after a wire, one a second too late, a
high-risk transfer without volume, and the stress band's edges.
"""

from __future__ import annotations

import datetime as dt

import pytest

from txwatch.operators.features import customer_features
from txwatch.operators.profiles import risk_profiles
from txwatch.operators.stress import threshold_stress_test
from txwatch.policy import DEFAULT_POLICY
from txwatch.sources.tables import LEDGER_SCHEMA

ROWS = [
    ("T01", "A", "2026-01-01 09:00:00", 9000.0, "Deposit", "X", "US"),
    ("T02", "A", "2026-01-02 09:00:00", 9500.0, "Deposit", "X", "US"),
    ("T03", "A", "2026-01-03 09:00:00", 9990.0, "Deposit", "X", "US"),
    ("T04", "A", "2026-01-04 09:00:00", 9995.0, "Deposit", "X", "US"),
    ("T05", "B", "2026-01-05 10:00:00", 200000.0, "Wire", "X", "KY"),
    ("T06", "B", "2026-01-05 12:00:00", 90000.0, "Withdrawal", "Y", "PA"),
    ("T07", "B", "2026-01-05 12:15:00", 90000.0, "Withdrawal", "Z", "PA"),
    ("T08", "C", "2026-01-06 10:00:00", 100.0, "Deposit", "X", "US"),
    ("T09", "C", "2026-01-06 12:00:01", 50.0, "Withdrawal", "X", "US"),
    ("T10", "D", "2026-01-07 10:00:00", 0.0, "Transfer", None, "AE"),
    ("T11", "E", "2026-01-08 10:00:00", 8500.0, "Payment", "X", "GB"),
    ("T12", "E", "2026-01-09 10:00:00", 8600.0, "Payment", "X", "GB"),
    ("T13", "E", "2026-01-10 10:00:00", 9999.0, "Payment", "Y", "GB"),
]


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [
        (t, c, dt.datetime.fromisoformat(ts), a, ty, "Branch", d, cc, 0, dt.datetime.fromisoformat(ts))
        for t, c, ts, a, ty, d, cc in ROWS
    ]
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def test_features(ledger):
    f = {r["customer_id"]: r for r in customer_features(ledger, DEFAULT_POLICY).collect()}
    assert f["A"]["total_tx_count"] == 4 and f["A"]["total_tx_volume"] == 38485.0
    assert round(f["A"]["std_amount"], 2) == 474.80
    assert f["A"]["structuring_count"] == 3
    assert f["B"]["rapid_cashout_count"] == 1
    assert f["B"]["high_risk_country_tx_count"] == 3 and f["B"]["distinct_destination_accounts"] == 3
    assert round(f["B"]["std_amount"], 2) == 63508.53
    assert f["C"]["rapid_cashout_count"] == 0
    assert f["D"]["high_risk_country_tx_count"] == 1 and f["D"]["high_risk_country_volume"] == 0.0
    assert f["D"]["distinct_destination_accounts"] == 0 and f["D"]["std_amount"] == 0.0
    assert f["E"]["structuring_count"] == 0


def test_profiles(ledger):
    p = {r["customer_id"]: r for r in risk_profiles(ledger, DEFAULT_POLICY).collect()}
    expected = {"A": (35.0, "HIGH"), "B": (47.0, "HIGH"), "C": (20.0, "LOW"), "D": (25.0, "MEDIUM"), "E": (20.0, "LOW")}
    for cid, (score, tier) in expected.items():
        assert p[cid]["composite_risk_score"] == score, cid
        assert p[cid]["risk_level"] == tier, cid
    assert p["A"]["rule_structuring"] and not p["A"]["rule_velocity"]
    assert p["B"]["rule_velocity"] and p["B"]["rule_high_risk_country"]
    assert not p["D"]["rule_high_risk_country"]


def test_stress(ledger):
    row = threshold_stress_test(ledger, DEFAULT_POLICY, 8500).first()
    assert (row["baseline_flagged_customers"], row["new_flagged_customers"], row["customer_count_delta"]) == (1, 2, 1)


def test_empty_slice_gives_no_profiles(ledger):
    from txwatch.operators.profiles import windowed_risk_profiles

    part, prof = windowed_risk_profiles(ledger, DEFAULT_POLICY, start_date="2030-01-01", end_date="2030-02-01")
    assert part.count() == 0 and prof.count() == 0
    assert "risk_level" in prof.columns
