"""The evidence of all searches together equals each search's own list with its evidence."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from txwatch.operators import searches as S
from txwatch.operators.evidence import search_evidence
from txwatch.operators.ledger_views import evidence_for
from txwatch.operators.profiles import risk_profiles
from txwatch.operators.windows import slice_ledger
from txwatch.policy import DEFAULT_POLICY as POLICY
from txwatch.sources.tables import read_customers, read_ledger

WINDOWED = {"structuring_search": 30, "large_amount_search": 30, "jurisdiction_search": 30, "cash_activity_search": 30, "daily_monitoring": 1}
HISTORY = ["transaction_type_search", "frequent_transactors", "suspicious_subjects"]
COLUMNS = ["transaction_id", "customer_id", "amount", "composite_risk_score", "risk_level", "aml_pattern"]


@pytest.mark.parametrize("dates", [{}, {"start_date": "2025-09-01", "end_date": "2025-09-12"}])
def test_evidence_of_all_searches(spark, small_dir, dates):
    ledger, customers = read_ledger(spark, small_dir), read_customers(spark, small_dir)
    found = search_evidence(ledger, customers, POLICY, **dates).toPandas().sort_values(["search", "rank"])
    assert len(found["search"].unique()) == 14 and found.groupby("search").size().max() == 20
    for name in [*WINDOWED, *HISTORY]:
        rows = slice_ledger(ledger, WINDOWED.get(name), **dates) if dates or name in WINDOWED else ledger
        profiles = risk_profiles(rows, POLICY).persist()
        search = getattr(S, name)
        listed = search(ledger, customers, POLICY, **dates) if name in WINDOWED else search(rows, customers, POLICY, profiles=profiles)
        expected = evidence_for(listed, rows, profiles, customers, POLICY, POLICY.evidence_size).orderBy("rank").select(*COLUMNS)
        own = found[found["search"] == name][COLUMNS].to_dict("split")["data"]
        assert own == [list(r) for r in expected.collect()], name


def test_nobody_found_gives_no_rows(spark, small_dir):
    ledger, customers = read_ledger(spark, small_dir), read_customers(spark, small_dir)
    assert search_evidence(ledger.where(F.lit(False)), customers, POLICY).count() == 0
