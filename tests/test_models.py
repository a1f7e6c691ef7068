"""Model properties: score ranges, determinism, outliers first, mode switch, exact evaluation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from txwatch.ml import model as M
from txwatch.ml.forest import fit_isolation_forest, scaled_anomaly
from txwatch.ml.walk_forward import walk_forward_evaluation
from txwatch.operators.features import MODEL_FEATURES
from txwatch.policy import DEFAULT_POLICY
from txwatch.sources.tables import read_ledger


def _features(spark, n=120, outliers=3, seed=42):
    # Made-up customers: standard-normal features with a few planted extremes.
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        x = rng.normal(size=len(MODEL_FEATURES))
        if i < outliers:
            x = x + 25.0
        rows.append((f"C{i:04d}", *[float(v) for v in x]))
    schema = "customer_id string, " + ", ".join(f"{c} double" for c in MODEL_FEATURES)
    return spark.createDataFrame(rows, schema)


def test_forest_scores_range_and_outliers(spark):
    f = _features(spark)
    forest = fit_isolation_forest(f, MODEL_FEATURES, n_trees=50, seed=1)
    scores = scaled_anomaly(forest, f).toPandas().set_index("customer_id")["anomaly_score"]
    assert scores.max() == 100.0 and scores.min() == 0.0
    assert set(scores.nlargest(3).index) == {"C0000", "C0001", "C0002"}


def test_forest_ignores_partitioning(spark):
    f = _features(spark, seed=5)
    a = scaled_anomaly(fit_isolation_forest(f, MODEL_FEATURES, 30, seed=3), f).toPandas()
    g = f.repartition(7)
    b = scaled_anomaly(fit_isolation_forest(g, MODEL_FEATURES, 30, seed=3), g).toPandas()
    assert a.sort_values("customer_id").anomaly_score.tolist() == b.sort_values("customer_id").anomaly_score.tolist()


@pytest.mark.parametrize("positives,mode", [(9, "unsupervised"), (10, "supervised")])
def test_mode_switch(spark, positives, mode):
    f = _features(spark, n=80)
    labels = spark.createDataFrame([(f"C{i:04d}", 1 if i < positives else 0) for i in range(80)], "customer_id string, label int")
    model = M.fit_risk_model(f, labels, M.ModelParams(forest_trees=20, fallback_trees=10))
    assert model.mode == mode
    scores = M.hybrid_ml_score(model, f).toPandas()["ml_score"]
    assert scores.between(0, 100).all() and len(scores) == 80


def test_random_forest_trains_in_few_partitions(spark, monkeypatch):
    train = _features(spark).withColumn("label", (F.substring("customer_id", 5, 1) == "0").cast("int")).repartition(40)
    seen, fit = [], M.Pipeline.fit
    monkeypatch.setattr(M.Pipeline, "fit", lambda self, data: seen.append(data.rdd.getNumPartitions()) or fit(self, data))
    M.train_random_forest(train, M.ModelParams(fallback_trees=5))
    assert seen == [1]


def test_no_model_scores_fifty(spark):
    f = _features(spark, n=10)
    assert set(M.hybrid_ml_score(None, f).toPandas()["ml_score"]) == {50.0}


def test_evaluation_is_exact(spark):
    # Made-up scores with ties across classes.
    rows = [("a", 1, 0.9), ("b", 0, 0.9), ("c", 1, 0.7), ("d", 0, 0.2), ("e", 0, 0.7), ("f", 1, 0.1)]
    df = spark.createDataFrame(rows, "customer_id string, label int, probability double")
    got = M.evaluate_classifier(df).first()
    pos = [p for _, y, p in rows if y == 1]
    neg = [p for _, y, p in rows if y == 0]
    auc = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert got["auc"] == round(auc, 4)
    tp = sum(1 for _, y, p in rows if y == 1 and p >= 0.5)
    fp = sum(1 for _, y, p in rows if y == 0 and p >= 0.5)
    assert got["precision"] == round(tp / (tp + fp), 4)
    assert got["recall"] == round(tp / len(pos), 4)


def test_split_is_stratified_and_stable(spark):
    f = _features(spark, n=100)
    labels = spark.createDataFrame([(f"C{i:04d}", 1 if i % 10 == 0 else 0) for i in range(100)], "customer_id string, label int")
    from txwatch.operators.features import align_labels

    aligned = align_labels(f, labels)
    a = M.prepare_training_set(aligned, M.ModelParams()).toPandas()
    b = M.prepare_training_set(aligned.repartition(5), M.ModelParams()).toPandas()
    test = a[a.split == "test"]
    assert (test.label == 1).sum() == 2 and (test.label == 0).sum() == 18
    assert set(test.customer_id) == set(b[b.split == "test"].customer_id)
    train = a[a.split == "train"]
    assert train[train.label == 1].weight.iloc[0] == 72 / 8


def test_fingerprint_changes_with_content(spark):
    f = _features(spark, n=30)
    labels = spark.createDataFrame([("C0001", 1)], "customer_id string, label int")
    p = M.ModelParams()
    a, n = M.fingerprint(f, labels, p)
    b, _ = M.fingerprint(f.repartition(4).orderBy("total_tx_count"), labels, p)
    c, _ = M.fingerprint(f.limit(29), labels, p)
    d, _ = M.fingerprint(f, labels, M.ModelParams(trees=10))
    assert n == 30 and a == b and a != c and a != d


def test_walk_forward_learns_from_earlier_months_only(spark, small_dir):
    params = M.ModelParams(forest_trees=10, fallback_trees=5)
    ledger = read_ledger(spark, small_dir)
    found = walk_forward_evaluation(ledger, DEFAULT_POLICY, params).collect()
    assert [str(r["month"]) for r in found][:2] == ["2025-08-01", "2025-09-01"]
    examples = ledger.selectExpr("customer_id", "trunc(timestamp, 'month') as month").distinct()
    for row in found:
        assert row["test_examples"] == examples.where(F.col("month") == row["month"]).count()
        assert row["train_examples"] == examples.where(F.col("month") < row["month"]).count()
        assert (row["mode"] == "supervised") == (row["train_positives"] >= 10) == (row["f1"] is not None)
        assert 0 <= row["auc"] <= 1
    changed = ledger.withColumn("amount", F.when(F.col("timestamp") >= "2025-10-01", 1.0).otherwise(F.col("amount")))
    assert walk_forward_evaluation(changed, DEFAULT_POLICY, params).collect()[:2] == found[:2]
    assert walk_forward_evaluation(ledger.limit(0), DEFAULT_POLICY, params).count() == 0
