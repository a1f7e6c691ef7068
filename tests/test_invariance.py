"""Results do not depend on row order or partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import normalise
from txwatch.ml.model import ModelParams, fingerprint
from txwatch.operators.features import customer_features, customer_labels
from txwatch.operators.profiles import risk_profiles
from txwatch.operators.versions import dedupe_ledger_versions
from txwatch.policy import DEFAULT_POLICY
from txwatch.sources.tables import read_ledger


def test_profiles_do_not_depend_on_partitioning(spark, small_dir):
    ledger = read_ledger(spark, small_dir)
    a = risk_profiles(ledger, DEFAULT_POLICY).toPandas()
    shuffled = ledger.orderBy(F.rand(3)).repartition(13)
    b = risk_profiles(shuffled, DEFAULT_POLICY).toPandas()
    assert a.sort_values("customer_id", ignore_index=True).equals(b.sort_values("customer_id", ignore_index=True))


def test_fingerprint_does_not_depend_on_partitioning(spark, small_dir):
    ledger = read_ledger(spark, small_dir)
    found = set()
    for parts in (5, 8, 16):
        dealt = ledger.orderBy(F.rand(parts)).repartition(parts)
        found.add(fingerprint(customer_features(dealt, DEFAULT_POLICY), customer_labels(dealt), ModelParams()))
    assert len(found) == 1


def test_dedupe_is_idempotent(spark, small_dir):
    ledger = read_ledger(spark, small_dir)
    once = dedupe_ledger_versions(ledger)
    twice = dedupe_ledger_versions(once)
    assert normalise(once.toPandas()).equals(normalise(twice.toPandas()))
    assert once.count() == once.select("transaction_id").distinct().count()
