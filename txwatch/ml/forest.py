"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) on Spark.

Fitting: every tree draws ``m = min(256, n)`` customers by the smallest
seeded hash of (seed, tree, customer_id). Candidates are first cut with a
hash threshold that keeps a few times ``m`` per tree, so the per-tree sample
is found without materialising (customer x tree) pairs. Each tree is grown
in one task with ``groupBy('tree').applyInPandas`` on its ``m`` rows; the
forest is a node table of at most ``trees x (2m - 1)`` rows, small enough to
collect and broadcast.

Scoring: ``mapInPandas`` walks every tree for a batch of customers at once
(vectorised over the batch), giving ``2 ** (-mean path / c(m))``.
"""

from __future__ import annotations

import json
import math
import sys
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Python workers receive this module's functions by value, so executors do
# not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EULER_GAMMA = 0.5772156649

NODE_SCHEMA = "tree int, node int, feature int, threshold double, left int, right int, size long, depth int"
NODE_COLUMNS = [c.split()[0] for c in NODE_SCHEMA.split(", ")]


def average_path(k) -> np.ndarray:
    """c(k): average path length of an unsuccessful search in a BST of k points."""
    k = np.asarray(k, dtype="float64")
    out = np.zeros_like(k)
    big = k > 2
    out[big] = 2.0 * (np.log(k[big] - 1.0) + EULER_GAMMA) - 2.0 * (k[big] - 1.0) / k[big]
    out[k == 2] = 1.0
    return out


def grow_tree(x: np.ndarray, tree: int, seed: int, max_depth: int) -> list[tuple]:
    """Grow one isolation tree on the rows of ``x``; returns node tuples."""
    rng = np.random.default_rng([seed, tree])
    nodes: list[list] = []

    def build(idx: np.ndarray, depth: int) -> int:
        node_id = len(nodes)
        nodes.append([tree, node_id, -1, 0.0, -1, -1, int(len(idx)), depth])
        if depth >= max_depth or len(idx) <= 1:
            return node_id
        sub = x[idx]
        lo = sub.min(axis=0)
        hi = sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            return node_id
        feature = int(usable[rng.integers(usable.size)])
        cut = float(rng.uniform(lo[feature], hi[feature]))
        if not (lo[feature] < cut < hi[feature]):
            cut = float((lo[feature] + hi[feature]) / 2.0)
        goes_left = sub[:, feature] < cut
        nodes[node_id][2] = feature
        nodes[node_id][3] = cut
        left = build(idx[goes_left], depth + 1)
        right = build(idx[~goes_left], depth + 1)
        nodes[node_id][4] = left
        nodes[node_id][5] = right
        return node_id

    build(np.arange(x.shape[0]), 0)
    return [tuple(n) for n in nodes]


@dataclass
class IsolationForestModel:
    """A fitted forest: feature names, sample size and the node table."""

    features: list[str]
    sample_size: int
    seed: int
    nodes: pd.DataFrame = field(repr=False)

    def to_json(self) -> str:
        return json.dumps(
            {
                "features": self.features,
                "sample_size": self.sample_size,
                "seed": self.seed,
                "nodes": self.nodes.to_dict(orient="list"),
            }
        )

    @staticmethod
    def from_json(text: str) -> "IsolationForestModel":
        d = json.loads(text)
        return IsolationForestModel(d["features"], d["sample_size"], d["seed"], pd.DataFrame(d["nodes"]))

    def tree_arrays(self) -> list[tuple[np.ndarray, ...]]:
        """Per tree: feature, threshold, left, right, size and depth arrays indexed by node."""
        out = []
        for _, tn in self.nodes.sort_values(["tree", "node"]).groupby("tree", sort=True):
            out.append(
                tuple(tn[c].to_numpy() for c in ("feature", "threshold", "left", "right", "size", "depth"))
            )
        return out

    def raw_scores(self, x: np.ndarray, arrays=None) -> np.ndarray:
        """``2 ** (-mean path / c(m))`` for each row of ``x``."""
        n = x.shape[0]
        total = np.zeros(n)
        arrays = self.tree_arrays() if arrays is None else arrays
        for feature, threshold, left, right, size, depth in arrays:
            pos = np.zeros(n, dtype=np.int64)
            active = feature[pos] >= 0
            while active.any():
                f = feature[pos[active]]
                go_left = x[np.flatnonzero(active), f] < threshold[pos[active]]
                pos[active] = np.where(go_left, left[pos[active]], right[pos[active]])
                active = feature[pos] >= 0
            total += depth[pos] + average_path(size[pos])
        mean_path = total / max(len(arrays), 1)
        norm = average_path(np.array([self.sample_size]))[0]
        if norm <= 0:
            return np.ones(n)
        return np.power(2.0, -mean_path / norm)


def feature_matrix(df: DataFrame, features: list[str]) -> DataFrame:
    """customer_id and the features as doubles with nulls as 0."""
    return df.select(
        "customer_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features]
    )


def _hash_key(seed: int, tree: F.Column) -> F.Column:
    h = F.xxhash64(F.lit(int(seed)), tree, F.col("customer_id"))
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))


def fit_isolation_forest(
    features_df: DataFrame, features: list[str], n_trees: int = 100, max_samples: int = 256, seed: int = 42
) -> IsolationForestModel:
    """Fit ``n_trees`` isolation trees on ``features`` of the feature table."""
    x = feature_matrix(features_df, features).persist()
    n = x.count()
    m = min(max_samples, n)
    if m == 0:
        return IsolationForestModel(features, 0, seed, pd.DataFrame(columns=NODE_COLUMNS))
    max_depth = int(math.ceil(math.log2(m))) if m > 1 else 0
    cols = ["tree", "_key"] + features

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_key")
        tree = int(pdf["tree"].iloc[0])
        rows = grow_tree(pdf[features].to_numpy(dtype="float64"), tree, seed, max_depth)
        return pd.DataFrame(rows, columns=NODE_COLUMNS)

    # Keep about 4m hash candidates per tree; in the rare case a tree gets
    # fewer than m (its root is smaller), widen the cut and refit.
    share = min(1.0, 4.0 * m / n)
    while True:
        # A customer gets a row only for the trees that may draw it.
        drawn = F.filter(F.sequence(F.lit(0), F.lit(n_trees - 1)), lambda tree: _hash_key(seed, tree) < F.lit(share))
        cand = x.select("*", F.explode(drawn).alias("tree")).withColumn("_key", _hash_key(seed, F.col("tree")))
        # At most a few times m rows per tree survive the cut, so this window is small.
        by_tree = Window.partitionBy("tree").orderBy("_key", "customer_id")
        ranked = cand.withColumn("_rn", F.row_number().over(by_tree)).where(F.col("_rn") <= m)
        nodes = ranked.select(*cols).groupBy("tree").applyInPandas(fit, NODE_SCHEMA).toPandas()
        roots = nodes[nodes["node"] == 0]
        if share >= 1.0 or (len(roots) == n_trees and int(roots["size"].min()) >= m):
            break
        share = min(1.0, share * 4.0)
    x.unpersist()
    return IsolationForestModel(features, m, seed, nodes)


def raw_anomaly(model: IsolationForestModel, features_df: DataFrame) -> DataFrame:
    """customer_id and the raw forest score (higher is more anomalous)."""
    spark = features_df.sparkSession
    payload = spark.sparkContext.broadcast(model.to_json())
    feats = model.features

    def score(batches):
        forest = IsolationForestModel.from_json(payload.value)
        arrays = forest.tree_arrays()
        for pdf in batches:
            x = pdf[feats].to_numpy(dtype="float64")
            yield pd.DataFrame({"customer_id": pdf["customer_id"], "raw": forest.raw_scores(x, arrays)})

    return feature_matrix(features_df, feats).mapInPandas(score, "customer_id string, raw double")


def scaled_anomaly(model: IsolationForestModel, features_df: DataFrame, column: str = "anomaly_score") -> DataFrame:
    """Raw scores min-max scaled to 0..100 (one decimal); 50.0 when all are equal."""
    raw = raw_anomaly(model, features_df).persist()
    stats = raw.agg(F.min("raw").alias("lo"), F.max("raw").alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    if lo is None or hi is None or hi == lo:
        return raw.select("customer_id", F.lit(50.0).alias(column))
    scaled = (F.col("raw") - F.lit(lo)) / F.lit(hi - lo) * 100.0
    return raw.select("customer_id", F.round(scaled, 1).alias(column))
