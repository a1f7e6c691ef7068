"""Would a model fitted on the past have found next month's laundering customers?"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.ml import model as M
from txwatch.ml.forest import fit_isolation_forest, scaled_anomaly
from txwatch.operators.features import MODEL_FEATURES, align_labels, customer_features, customer_labels
from txwatch.policy import Policy
from txwatch.session import materialize

SCHEMA = (
    "month date, train_examples long, train_positives long, test_examples long, test_positives long, mode string, "
    "auc double, precision double, recall double, f1 double"
)


def monthly_examples(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Features and label of every customer and calendar month, both from that month's rows alone."""
    month = F.trunc("timestamp", "month")
    months = sorted(r["month"] for r in ledger.where("timestamp is not null").select(month.alias("month")).distinct().collect())
    examples = []
    for first in months:
        rows = ledger.where(month == F.lit(first))
        examples.append(align_labels(customer_features(rows, policy), customer_labels(rows)).withColumn("month", F.lit(first)))
    if not examples:
        return align_labels(customer_features(ledger, policy), customer_labels(ledger)).withColumn("month", F.lit(None).cast("date")).where("false")
    return reduce(DataFrame.unionByName, examples)


def walk_forward_evaluation(ledger: DataFrame, policy: Policy, params: M.ModelParams = M.ModelParams()) -> DataFrame:
    """Per month but the first: a model fitted on all earlier months, measured on this one.

    With fewer than ten positives to learn from, only the isolation forest scores, and precision, recall and F1 are null. What a month
    reports depends on its own and earlier rows only. Trees split on order alone, so features aren't scaled.
    """
    inputs = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in MODEL_FEATURES]
    examples = materialize(monthly_examples(ledger, policy).select("month", F.concat_ws("@", "month", "customer_id").alias("customer_id"), "label", *inputs))
    counts = examples.groupBy("month").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("positives")).orderBy("month").collect()
    rows, seen, positives = [], 0, 0
    for month in counts:
        if seen:
            train, test = examples.where(F.col("month") < month["month"]), examples.where(F.col("month") == month["month"])
            supervised = positives >= M.MIN_POSITIVES
            if supervised:
                fit = M.train_random_forest if params.classifier == "rf" else M.train_boosted_classifier
                scored = M.positive_probability(fit(train.withColumn("weight", F.lit(1.0)), params), test)
            else:
                forest = fit_isolation_forest(train, MODEL_FEATURES, params.forest_trees, params.forest_samples, params.seed)
                scores = scaled_anomaly(forest, test).select("customer_id", (F.col("anomaly_score") / 100).alias("probability"))
                scored = test.select("customer_id", "label").join(scores, "customer_id")
            found = M.evaluate_classifier(scored).first()
            measures = [found[c] if supervised else None for c in ("precision", "recall", "f1")]
            rows.append((month["month"], seen, positives, month["n"], month["positives"], "supervised" if supervised else "unsupervised", found["auc"], *measures))
        seen, positives = seen + month["n"], positives + month["positives"]
    return ledger.sparkSession.createDataFrame(rows, SCHEMA)
