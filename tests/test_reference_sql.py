"""Every query with reference SQL returns what the SQL states (DuckDB over the same tables)."""

from __future__ import annotations

import os

import pytest

from conftest import duck, normalise
from txwatch.plans import ingestion, investigation, profiling, reference_sql, reporting

MODULES = [profiling, investigation, ingestion, reporting]


def _job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(reference_sql.statements()))
def test_matches_reference_sql(spark, small_dir, name):
    got = _job(name)(spark, small_dir).toPandas()
    want = duck(small_dir).execute(reference_sql.statements()[name]).df()
    shared = [c for c in got.columns if c in want.columns]
    if name not in reference_sql.PARTIAL:
        assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    assert normalise(got, shared).equals(normalise(want, shared))


@pytest.mark.parametrize(
    "name", ["customer_features", "risk_profiles", "structuring_search", "daily_monitoring", "threshold_sweep"]
)
def test_matches_reference_sql_medium(spark, medium_dir, name):
    got = _job(name)(spark, medium_dir).toPandas()
    want = duck(medium_dir).execute(reference_sql.statements()[name]).df()
    assert normalise(got).equals(normalise(want[list(got.columns)]))


@pytest.mark.parametrize(
    "name",
    [
        "customer_features",
        "risk_profiles",
        "dedupe_ledger_versions",
        "customer_daily_activity",
        "behavior_shift",
        "merge_upload_into_ledger",
        "conform_ledger_upload",
        "subject_dossier",
        "ledger_eda",
        "tag_transaction_pattern",
    ],
)
def test_matches_reference_sql_on_dirty_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no folder of dirty rows")
    got = _job(name)(spark, odd).toPandas()
    want = duck(odd).execute(reference_sql.statements()[name]).df()
    assert normalise(got).equals(normalise(want[list(got.columns)]))
