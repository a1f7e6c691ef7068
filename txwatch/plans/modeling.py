"""Model jobs over a data folder: forest, classifier, evaluation and scoring.

``fit_or_load`` decides whether a saved model can be reused: it computes the
order-free fingerprint of features, labels and parameters and reuses a model
whose fingerprint matches, from a table store or fitted earlier in the same session; otherwise it fits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.ml import forest as iforest
from txwatch.ml import model as M
from txwatch.ml import walk_forward
from txwatch.operators import features as feat
from txwatch.operators.scoring import score_features
from txwatch.policy import DEFAULT_POLICY, Policy
from txwatch.sources.store import TableStore, Update
from txwatch.sources.tables import read_customers, read_ledger, read_table

INLINE_FEATURES = [
    "total_tx_count",
    "total_tx_volume",
    "avg_amount",
    "structuring_count",
    "rapid_cashout_count",
    "high_risk_country_tx_count",
    "distinct_destination_accounts",
]

# The last models fitted in this session, by fingerprint.
_SESSION_MODELS: dict[str, M.RiskModel] = {}
SESSION_MODELS_KEPT = 4


def _inputs(spark: SparkSession, data_dir: str, policy: Policy):
    ledger = read_ledger(spark, data_dir)
    features = feat.customer_features(ledger, policy).persist()
    return ledger, features, feat.customer_labels(ledger)


def load_model(store: TableStore) -> M.RiskModel | None:
    """The store's current model; None if it has none."""
    path = store.path("model")
    return M.RiskModel.load(store.spark, path) if path else None


def save_model(new: Update, model: M.RiskModel) -> None:
    """Adds the model to an update of a table store."""
    model.save(new.spark, new.folder("model"))


def fit_or_load(spark, features, labels, params: M.ModelParams, store: TableStore | None = None, refit: bool = False):
    """``(model, saved)`` for these features, labels and parameters; ``saved`` says that it is the store's own."""
    fp, _ = M.fingerprint(features, labels, params)
    saved = load_model(store) if store else None
    if saved is not None and saved.fingerprint == fp:
        return saved, True
    model = None if refit else _SESSION_MODELS.get(fp)
    if model is None:
        model = M.fit_risk_model(features, labels, params, fp)
        _SESSION_MODELS[fp] = model
        for old in list(_SESSION_MODELS)[:-SESSION_MODELS_KEPT]:
            del _SESSION_MODELS[old]
    return model, False


def isolation_forest_fit(spark: SparkSession, data_dir: str, params: M.ModelParams = M.ModelParams(),
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The node table of a 100-tree isolation forest on the ten customer features."""
    _, features, _ = _inputs(spark, data_dir, policy)
    forest = iforest.fit_isolation_forest(features, feat.MODEL_FEATURES, params.forest_trees,
                                          params.forest_samples, params.seed)
    return spark.createDataFrame(forest.nodes, iforest.NODE_SCHEMA)


def anomaly_score(spark: SparkSession, data_dir: str, params: M.ModelParams = M.ModelParams(),
                  policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Isolation-forest score per customer, scaled so the most anomalous is 100."""
    _, features, _ = _inputs(spark, data_dir, policy)
    forest = iforest.fit_isolation_forest(features, feat.MODEL_FEATURES, params.forest_trees,
                                          params.forest_samples, params.seed)
    return iforest.scaled_anomaly(forest, features)


def inline_anomaly_score(spark: SparkSession, data_dir: str, params: M.ModelParams = M.ModelParams(),
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Isolation-forest score on seven features, used when no model score is supplied."""
    _, features, _ = _inputs(spark, data_dir, policy)
    forest = iforest.fit_isolation_forest(features, INLINE_FEATURES, params.forest_trees,
                                          params.forest_samples, params.seed)
    return iforest.scaled_anomaly(forest, features, "ml_score")


def prepare_training_set(spark: SparkSession, data_dir: str, params: M.ModelParams = M.ModelParams(),
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Labelled customers with their split and class weight."""
    _, features, labels = _inputs(spark, data_dir, policy)
    prepared = M.prepare_training_set(feat.align_labels(features, labels), params)
    return prepared.select("customer_id", "label", "split", "weight")


def _training(spark, data_dir, params, policy):
    _, features, labels = _inputs(spark, data_dir, policy)
    prepared = M.prepare_training_set(feat.align_labels(features, labels), params).persist()
    return prepared.where(F.col("split") == "train"), prepared.where(F.col("split") == "test")


def _summary(spark, name, clf, test, params_text) -> DataFrame:
    metrics = M.evaluate_classifier(M.positive_probability(clf, test)).first()
    return spark.createDataFrame(
        [(name, params_text, metrics["auc"], metrics["f1"], metrics["n_test"])],
        "classifier string, parameters string, test_auc double, test_f1 double, n_test bigint",
    )


def train_boosted_classifier(spark: SparkSession, data_dir: str, params: M.ModelParams = M.ModelParams(),
                             policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Boosted trees (300 rounds, depth 6, rate 0.05, sampling 0.8) on the weighted train split."""
    train, test = _training(spark, data_dir, params, policy)
    clf = M.train_boosted_classifier(train, params)
    text = f"rounds={params.trees} depth={params.depth} rate={params.learning_rate} sampling={params.subsample}"
    return _summary(spark, "gradient_boosted_trees", clf, test, text)


def train_random_forest(spark: SparkSession, data_dir: str, params: M.ModelParams = M.ModelParams(),
                        policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Random forest (200 trees, balanced class weights) on the train split."""
    train, test = _training(spark, data_dir, params, policy)
    clf = M.train_random_forest(train, params)
    return _summary(spark, "random_forest", clf, test, f"trees={params.fallback_trees} weights=balanced")


def evaluate_classifier(spark: SparkSession, data_dir: str, params: M.ModelParams = M.ModelParams(),
                        policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Held-out AUC, precision, recall and F1 of the supervised model."""
    train, test = _training(spark, data_dir, params, policy)
    clf = M.train_random_forest(train, params) if params.classifier == "rf" else M.train_boosted_classifier(train, params)
    return M.evaluate_classifier(M.positive_probability(clf, test))


def feature_importance(spark: SparkSession, data_dir: str, top_n: int = 10, params: M.ModelParams = M.ModelParams(),
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Top-N feature importances of the supervised model (empty when unsupervised)."""
    _, features, labels = _inputs(spark, data_dir, policy)
    model, _ = fit_or_load(spark, features, labels, params)
    rows = M.feature_importance(model.classifier, feat.MODEL_FEATURES, top_n)
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def fit_risk_model(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                   params: M.ModelParams = M.ModelParams(), policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Mode, model type, counts and metrics (or the fallback reason) of the fitted model.

    Saves the model (``model``) and this report (``report``), unless the store's model still fits.
    """
    _, features, labels = _inputs(spark, data_dir, policy)
    store = store or TableStore.of_job(spark, "model", data_dir)
    model, saved = fit_or_load(spark, features, labels, params, store)
    r = model.report()
    report = spark.createDataFrame(
        [(r["mode"], r["model_type"], r["n_customers"], r["n_positive"], r["auc"], r["f1"], r["fallback_reason"])],
        "mode string, model_type string, n_customers bigint, n_positive bigint, auc double, f1 double, "
        "fallback_reason string",
    )
    if not saved:
        with store.update() as new:
            save_model(new, model)
            new.write("report", report)
    return store.read("report")


def hybrid_ml_score(spark: SparkSession, data_dir: str, params: M.ModelParams = M.ModelParams(),
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Model score per customer from the fitted models."""
    _, features, labels = _inputs(spark, data_dir, policy)
    model, _ = fit_or_load(spark, features, labels, params)
    return M.hybrid_ml_score(model, features)


def feature_fingerprint(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                        params: M.ModelParams = M.ModelParams(), policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Order-free content hash of features, labels and parameters, and whether the model that ``fit_risk_model`` saved matches."""
    _, features, labels = _inputs(spark, data_dir, policy)
    fp, n = M.fingerprint(features, labels, params)
    saved = load_model(store or TableStore.of_job(spark, "model", data_dir))
    reuse = saved is not None and saved.fingerprint == fp
    return spark.createDataFrame([(fp, n, reuse)], "fingerprint string, row_count bigint, reuse boolean")


def scored_profiles(spark: SparkSession, data_dir: str, params: M.ModelParams = M.ModelParams(), policy: Policy = DEFAULT_POLICY):
    """``(profiles, model, reused)`` with the fitted model score."""
    _, features, labels = _inputs(spark, data_dir, policy)
    model, reused = fit_or_load(spark, features, labels, params)
    ml = M.hybrid_ml_score(model, features).persist()
    return score_features(features, policy, ml), model, reused


def score_ledger_profiles(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                          params: M.ModelParams = M.ModelParams(), policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Start-up job: features, fitted (or reused) model score, rules and tiers per customer.

    Writes ``profiles``, ``customers_synced``, ``model`` and ``model_report``.
    """
    from txwatch.plans.scoring_job import run_scoring

    return run_scoring(spark, data_dir, store or TableStore.of_job(spark, "scores", data_dir), params, policy)


def behavior_anomaly_ranking(spark: SparkSession, data_dir: str, customer_id: str | None = None,
                             params: M.ModelParams = M.ModelParams(), policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Customers ranked by model score, or one customer's score and counts."""
    from txwatch.functions.ranking import global_rank

    profiles, _, _ = scored_profiles(spark, data_dir, params, policy)
    cols = ["customer_id", "ml_score", "total_tx_count", "structuring_count", "rapid_cashout_count"]
    ranked = global_rank(profiles.select(*cols), [F.col("ml_score").desc(), F.col("customer_id").asc()])
    if customer_id is not None:
        ranked = ranked.where(F.col("customer_id") == F.lit(customer_id))
    return ranked.select(*cols, "rank")


def walk_forward_evaluation(spark: SparkSession, data_dir: str, params: M.ModelParams = M.ModelParams(),
                            policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Month by month, how well a model fitted on the past finds the month's laundering customers."""
    return walk_forward.walk_forward_evaluation(read_ledger(spark, data_dir), policy, params)


def refresh_ledger(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                   with_customers: bool = True, params: M.ModelParams = M.ModelParams(),
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Replace the stored ledger (and customers) with the folder's tables, rescore and report."""
    from txwatch.plans.scoring_job import refresh_ledger as refresh

    customers = read_customers(spark, data_dir) if with_customers else None
    store = store or TableStore.of_job(spark, "refreshed", data_dir)
    return refresh(read_table(spark, data_dir, "txn_ledger"), customers, store, params, policy)
