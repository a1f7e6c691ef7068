"""Supervised risk model, its evaluation and the hybrid model score.

Training data is the customer feature table with customer labels. The split,
scaling and weights are computed with Spark aggregates; classifiers are
Spark ML tree ensembles, so training is distributed too. The model score is
``100 * (0.7 * probability + 0.3 * anomaly / 100)`` when a classifier exists,
the isolation-forest score alone otherwise, and 50 when there is no model.
"""

from __future__ import annotations

import hashlib
import json
import math
from dataclasses import asdict, dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.functions.quantiles import kth_smallest
from txwatch.ml.forest import IsolationForestModel, fit_isolation_forest, scaled_anomaly
from txwatch.operators.features import MODEL_FEATURES, align_labels

MIN_POSITIVES = 10


@dataclass(frozen=True)
class ModelParams:
    trees: int = 300
    depth: int = 6
    learning_rate: float = 0.05
    subsample: float = 0.8
    feature_subsample: float = 0.8
    forest_trees: int = 100
    forest_samples: int = 256
    fallback_trees: int = 200
    test_share: float = 0.2
    seed: int = 42
    # Random forest trains every tree in the same passes over the data; "gbt"
    # (boosting, one pass per round) is available for comparison.
    classifier: str = "rf"


def _key(seed: int, salt: str) -> F.Column:
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), F.col("customer_id"))
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))


def stratified_split(labelled: DataFrame, share: float, seed: int) -> DataFrame:
    """Add ``split``: per label class, round(share x class size) rows go to 'test'.

    A class with two or more rows keeps at least one test row. The rows with
    the smallest seeded hash keys are chosen, so the split does not depend on
    partitioning; the cut-off key is found with a distributed order statistic.
    """
    keyed = labelled.withColumn("_key", _key(seed, "split"))
    sizes = {r["label"]: r["count"] for r in keyed.groupBy("label").count().collect()}
    cond = F.lit(False)
    for label, size in sizes.items():
        n_test = int(round(share * size))
        if size >= 2:
            n_test = max(1, n_test)
        n_test = min(n_test, size)
        if n_test == 0:
            continue
        cut = kth_smallest(keyed.where(F.col("label") == label), "_key", n_test - 1)
        cond = cond | ((F.col("label") == label) & (F.col("_key") <= F.lit(cut)))
    return keyed.withColumn("split", F.when(cond, "test").otherwise("train")).drop("_key")


def prepare_training_set(aligned: DataFrame, params: ModelParams, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Split, standardise with train-split statistics and weight positives by the class ratio."""
    return prepare_with_scaling(aligned, params, features)[0]


def prepare_with_scaling(
    aligned: DataFrame, params: ModelParams, features: list[str] = MODEL_FEATURES
) -> tuple[DataFrame, dict]:
    """The prepared training set and the train-split mean and deviation per feature."""
    base = aligned.select(
        "customer_id", "label", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features]
    )
    split = stratified_split(base, params.test_share, params.seed).persist()
    train = split.where(F.col("split") == "train")
    stats = train.agg(
        *[F.avg(c).alias(f"m_{c}") for c in features],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in features],
        F.count(F.when(F.col("label") == 1, 1)).alias("pos"),
        F.count(F.when(F.col("label") != 1, 1)).alias("neg"),
    ).first()
    pos, neg = stats["pos"], stats["neg"]
    pos_weight = (neg / pos) if pos else 1.0
    scaling = {c: [stats[f"m_{c}"] or 0.0, stats[f"s_{c}"] or 0.0] for c in features}
    scaled = []
    for c in features:
        mean, sd = stats[f"m_{c}"] or 0.0, stats[f"s_{c}"] or 0.0
        scaled.append((((F.col(c) - F.lit(mean)) / F.lit(sd)) if sd > 0 else F.lit(0.0)).alias(c))
    weight = F.when(F.col("label") == 1, F.lit(float(pos_weight))).otherwise(F.lit(1.0))
    prepared = split.select("customer_id", "label", "split", weight.alias("weight"), *scaled)
    return prepared, scaling


def _assembler(features: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=features, outputCol="features_vec")


ROWS_PER_TRAINING_PARTITION = 100000
ROWS_PER_FOREST_PARTITION = 10000  # every row is counted for 200 trees


def _sized_for_training(df: DataFrame, rows_per_partition: int = ROWS_PER_TRAINING_PARTITION) -> DataFrame:
    """About ``rows_per_partition`` rows per partition (at least one, at most 4 per core).

    Boosting runs several jobs per round, so on a small training set the
    per-task overhead of many near-empty partitions dominates. For every level
    of its trees, a random forest shuffles the statistics of all open nodes from
    each partition, however few rows it has.
    """
    rows = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    parts = max(1, min(4 * cores, math.ceil(rows / rows_per_partition)))
    return df.repartition(parts)


def train_boosted_classifier(train: DataFrame, params: ModelParams, features: list[str] = MODEL_FEATURES) -> PipelineModel:
    """Gradient-boosted trees on the weighted training split."""
    gbt = GBTClassifier(
        featuresCol="features_vec",
        labelCol="label",
        weightCol="weight",
        maxIter=params.trees,
        maxDepth=params.depth,
        stepSize=params.learning_rate,
        subsamplingRate=params.subsample,
        featureSubsetStrategy=str(params.feature_subsample),
        lossType="logistic",
        seed=params.seed,
    )
    data = _sized_for_training(train.withColumn("label", F.col("label").cast("double"))).persist()
    return Pipeline(stages=[_assembler(features), gbt]).fit(data)


def train_random_forest(train: DataFrame, params: ModelParams, features: list[str] = MODEL_FEATURES) -> PipelineModel:
    """Random forest with balanced class weights ``n / (2 * class size)``."""
    sizes = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    n = sum(sizes.values())
    weight = F.lit(1.0)
    for label, size in sizes.items():
        weight = F.when(F.col("label") == label, F.lit(n / (2.0 * size))).otherwise(weight)
    rf = RandomForestClassifier(
        featuresCol="features_vec",
        labelCol="label",
        weightCol="balanced_weight",
        numTrees=params.fallback_trees,
        seed=params.seed,
    )
    weighted = train.withColumn("label", F.col("label").cast("double")).withColumn("balanced_weight", weight)
    data = _sized_for_training(weighted, ROWS_PER_FOREST_PARTITION)
    return Pipeline(stages=[_assembler(features), rf]).fit(data)


def positive_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """customer_id, label (if present) and the positive-class probability."""
    out = model.transform(df)
    cols = ["customer_id"] + (["label"] if "label" in df.columns else [])
    return out.select(*cols, vector_to_array("probability")[1].alias("probability"))


def evaluate_classifier(scored: DataFrame) -> DataFrame:
    """Exact ROC AUC (ties count half) and positive-class precision, recall and F1."""
    counts = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count(F.when(F.col("label") == 1, 1)).alias("n_positive"),
        F.count(F.when((F.col("probability") >= 0.5) & (F.col("label") == 1), 1)).alias("tp"),
        F.count(F.when((F.col("probability") >= 0.5) & (F.col("label") != 1), 1)).alias("fp"),
        F.count(F.when((F.col("probability") < 0.5) & (F.col("label") == 1), 1)).alias("fn"),
    ).first()
    n, pos = counts["n_test"], counts["n_positive"]
    if pos == 0 or pos == n:
        auc = 0.0
    else:
        # numBins=0 keeps every distinct score: the exact trapezoidal ROC area.
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC", numBins=0
        )
        auc = evaluator.evaluate(scored.withColumn("label", F.col("label").cast("double")))
    tp, fp, fn = counts["tp"], counts["fp"], counts["fn"]
    precision = tp / (tp + fp) if tp + fp else 0.0
    recall = tp / (tp + fn) if tp + fn else 0.0
    f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
    return scored.sparkSession.createDataFrame(
        [(round(auc, 4), round(precision, 4), round(recall, 4), round(f1, 4), n, pos)],
        "auc double, precision double, recall double, f1 double, n_test bigint, n_positive bigint",
    )


def feature_importance(model: PipelineModel | None, features: list[str] = MODEL_FEATURES, top_n: int = 10):
    """(feature, importance, rank) rows of the classifier, largest first; empty without one."""
    if model is None:
        return []
    weights = model.stages[-1].featureImportances.toArray()
    pairs = sorted(zip(features, weights), key=lambda p: (-p[1], p[0]))[:top_n]
    return [(f, round(float(w), 4), i + 1) for i, (f, w) in enumerate(pairs)]


@dataclass
class RiskModel:
    """The fitted models and their report."""

    mode: str
    model_type: str
    n_customers: int
    n_positive: int
    auc: float | None = None
    f1: float | None = None
    fallback_reason: str | None = None
    fingerprint: str | None = None
    forest: IsolationForestModel | None = field(default=None, repr=False)
    classifier: PipelineModel | None = field(default=None, repr=False)
    scaling: dict | None = field(default=None, repr=False)

    def report(self) -> dict:
        keys = ("mode", "model_type", "n_customers", "n_positive", "auc", "f1", "fallback_reason", "fingerprint")
        return {k: getattr(self, k) for k in keys}

    def save(self, spark, path: str) -> None:
        """Write both models and the report under ``path`` (replacing what is there)."""
        spark_path = path.rstrip("/")
        if self.classifier is not None:
            self.classifier.write().overwrite().save(f"{spark_path}/classifier")
        meta = {"report": self.report(), "scaling": self.scaling,
                "forest": self.forest.to_json() if self.forest is not None else None}
        _write_text(spark, f"{spark_path}/model.json", json.dumps(meta))

    @staticmethod
    def load(spark, path: str) -> "RiskModel | None":
        spark_path = path.rstrip("/")
        text = _read_text(spark, f"{spark_path}/model.json")
        if text is None:
            return None
        meta = json.loads(text)
        model = RiskModel(**meta["report"])
        model.scaling = meta["scaling"]
        if meta["forest"]:
            model.forest = IsolationForestModel.from_json(meta["forest"])
        if model.mode == "supervised":
            model.classifier = PipelineModel.load(f"{spark_path}/classifier")
        return model


def _write_text(spark, path: str, text: str) -> None:
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def _read_text(spark, path: str) -> str | None:
    try:
        rows = spark.read.text(path).collect()
    except Exception:
        return None
    return rows[0]["value"] if rows else None


def fingerprint(features: DataFrame, labels: DataFrame, params: ModelParams) -> tuple[str, int]:
    """Order-free content hash of features, labels and parameters, and the row count.

    Each row is hashed to 128 bits (two seeded 64-bit hashes); the sums of
    the halves as exact decimals and the row count do not depend on order
    or partitioning, and any change of a value, label or row changes them.
    """
    cols = sorted(features.columns)
    row = F.to_json(F.struct(*[F.col(c) for c in cols]))
    lab = F.to_json(F.struct("customer_id", "label"))

    def digest(df: DataFrame, text: F.Column) -> tuple:
        r = df.agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.xxhash64(F.lit(1), text).cast("decimal(38,0)")).alias("a"),
            F.sum(F.xxhash64(F.lit(2), text).cast("decimal(38,0)")).alias("b"),
        ).first()
        return r["n"], str(r["a"]), str(r["b"])

    fn, fa, fb = digest(features, row)
    ln, la, lb = digest(labels, lab)
    blob = json.dumps([fn, fa, fb, ln, la, lb, asdict(params), cols], sort_keys=True)
    return hashlib.sha256(blob.encode()).hexdigest(), fn


def fit_risk_model(
    features: DataFrame, labels: DataFrame, params: ModelParams = ModelParams(), fp: str | None = None
) -> RiskModel:
    """Supervised with 10 or more positives, else isolation forest only."""
    features = features.persist()
    n_customers = features.count()
    counts = labels.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("label") == 1, 1)).alias("pos")).first()
    have_labels = counts["n"] > 0
    n_positive = counts["pos"]
    forest = fit_isolation_forest(features, MODEL_FEATURES, params.forest_trees, params.forest_samples, params.seed)
    if fp is None:
        fp, _ = fingerprint(features, labels, params)
    if not have_labels or n_positive < MIN_POSITIVES:
        reason = "no labels" if not have_labels else f"fewer than {MIN_POSITIVES} positives"
        return RiskModel("unsupervised", "isolation_forest", n_customers, n_positive,
                         fallback_reason=reason, fingerprint=fp, forest=forest)
    prepared, scaling = prepare_with_scaling(align_labels(features, labels), params)
    prepared = prepared.persist()
    train = prepared.where(F.col("split") == "train")
    test = prepared.where(F.col("split") == "test")
    if params.classifier == "gbt":
        clf, model_type = train_boosted_classifier(train, params), "gradient_boosted_trees"
    else:
        clf, model_type = train_random_forest(train, params), "random_forest"
    metrics = evaluate_classifier(positive_probability(clf, test)).first()
    return RiskModel("supervised", model_type, n_customers, n_positive, auc=metrics["auc"], f1=metrics["f1"],
                     fingerprint=fp, forest=forest, classifier=clf, scaling=scaling)


def hybrid_ml_score(model: RiskModel | None, features: DataFrame) -> DataFrame:
    """customer_id and ml_score (0..100, one decimal)."""
    if model is None or model.forest is None:
        return features.select("customer_id", F.lit(50.0).alias("ml_score"))
    anomaly = scaled_anomaly(model.forest, features)
    if model.classifier is None:
        return anomaly.select("customer_id", F.col("anomaly_score").alias("ml_score"))
    scaled = features.select(
        "customer_id",
        *[
            (
                (F.coalesce(F.col(c).cast("double"), F.lit(0.0)) - F.lit(model.scaling[c][0])) / F.lit(model.scaling[c][1])
                if model.scaling[c][1] > 0
                else F.lit(0.0)
            ).alias(c)
            for c in MODEL_FEATURES
        ],
    )
    prob = positive_probability(model.classifier, scaled)
    joined = prob.join(anomaly, "customer_id", "inner")
    score = F.round(F.lit(100.0) * (F.lit(0.7) * F.col("probability") + F.lit(0.3) * F.col("anomaly_score") / 100.0), 1)
    return joined.select("customer_id", score.alias("ml_score"))


def model_note(model: RiskModel | None, top_n: int = 3) -> str | None:
    """One sentence on a supervised model for report drafts; None otherwise."""
    if model is None or model.mode != "supervised":
        return None
    top = ", ".join(f for f, _, _ in feature_importance(model.classifier, MODEL_FEATURES, top_n))
    return (
        f"Model: {model.model_type} (held-out AUC {model.auc:.4f}, F1 {model.f1:.4f}); "
        f"strongest features: {top}."
    )


def model_exists(spark, path: str) -> bool:
    """Whether a saved model is stored under ``path``."""
    return _read_text(spark, f"{path.rstrip('/')}/model.json") is not None

