"""Physical plan checks: pruned scans, pushed filters, no Python in the hot path."""

from __future__ import annotations

from txwatch.operators.features import customer_features
from txwatch.operators.windows import trailing_days
from txwatch.policy import DEFAULT_POLICY
from txwatch.sources.tables import read_ledger


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_features_stay_in_the_jvm_and_prune_columns(spark, small_dir):
    plan = _plan(customer_features(read_ledger(spark, small_dir), DEFAULT_POLICY))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "is_laundering" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_window_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(trailing_days(read_ledger(spark, small_dir), 14))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _no_python(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not any(node in plan for node in PYTHON_NODES)


def test_rule_and_search_plans_have_no_python(spark, small_dir):
    from txwatch.plans import ingestion, investigation, profiling, reporting

    jobs = [
        profiling.risk_profiles,
        profiling.rapid_cashout_events,
        investigation.structuring_search,
        investigation.daily_monitoring,
        investigation.top_suspicious_transactions,
        ingestion.dedupe_ledger_versions,
        ingestion.merge_upload_into_ledger,
        ingestion.normalize_ibm,
        reporting.resolve_ids,
        reporting.subject_dossier,
        reporting.sar_narratives,
    ]
    for job in jobs:
        assert _no_python(job(spark, small_dir)), job.__name__


def test_search_ranks_are_not_single_partition_windows(spark, small_dir):
    from txwatch.plans import investigation

    plan = investigation.suspicious_subjects(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    lines = plan.split("\n")
    # The only single-partition step is the running sum over one count per partition.
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            assert any("_pid" in above for above in lines[max(0, i - 3) : i])


def test_distinct_counterparties_do_not_multiply_the_partial_sums(spark, small_dir):
    plan = _plan(customer_features(read_ledger(spark, small_dir), DEFAULT_POLICY))
    grouped = [line for line in plan.split("\n") if "keys=[customer_id" in line and "destination_account" in line.split("functions=")[0]]
    assert grouped and all("functions=[]" in line for line in grouped)
