"""Document quality from its text and from the site it stands on.

A logistic classifier turns features of the text (shares of letter case, digits
and symbols, immediate repetition) into evidence for one document.  How good a
host's documents are, and those below one of its paths, is estimated by
hierarchical empirical Bayes: a host's mean is shrunk towards the global mean
and a path's towards its host's, the more so the fewer documents it has and
the less groups differ at that level.  The document's evidence then updates
the mean of its path.

Host and path statistics are plain grouped aggregations over all documents;
only the labelled documents for the classifier are bounded, by ``MAX_LABELLED``.
"""

from __future__ import annotations

import operator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import few_at_a_time, stored, unused, without

MAX_LABELLED = 20_000
GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'-", b"!?", b"|", b"#$%&*@^~_=+<>\\/[]{}()"]
_CLASS = np.full(256, len(GROUPS), np.int64)
for _i, _group in enumerate(GROUPS):
    _CLASS[list(_group)] = _i


def text_features(text: str | None) -> np.ndarray:
    """Shares of the character groups, of long words and of repeated words."""
    text = text or ""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    shares = np.bincount(_CLASS[data], minlength=len(GROUPS) + 1)[:-1] / max(1, len(data))
    words = text.split()
    again = sum(map(operator.eq, words, words[1:])) / max(1, len(words))
    return np.append(np.sqrt(shares), [again, min(len(data) / max(1, len(words)), 30) / 30])


def fit(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Logistic regression by Newton steps; the last weight is the intercept."""
    design = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (labels - p) / len(labels) - ridge * weights
        curve = (design * (p * (1 - p))[:, None]).T @ design / len(labels)
        step = np.linalg.solve(curve + ridge * np.eye(len(weights)), slope)
        weights = weights + step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def learn(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
    label: str = "quality", max_labelled: int = MAX_LABELLED,
) -> np.ndarray:
    """Classifier weights from labelled documents; NULL labels are ignored.

    Of more than ``max_labelled`` keys, those with the smallest hashes are used.
    Without labels of both kinds every document has the same evidence.
    """
    chosen = (
        labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(key).alias("key")).agg(F.min(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("key"), "key").limit(max_labelled)
    )

    @F.arrow_udf("array<double>")
    def extract(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t) for t in few_at_a_time(texts)], pa.list_(pa.float64()))

    rows = (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .join(F.broadcast(chosen), "key")
        .select("label", extract("text").alias("features"))
        .toPandas()
    )
    width = len(text_features(""))
    if rows["label"].nunique() < 2:
        mean = rows["label"].mean() if len(rows) else 0.5
        return np.append(np.zeros(width), np.log((mean + 0.01) / (1.01 - mean)))
    return fit(np.stack(rows["features"]), rows["label"].to_numpy())


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, mean: str, prior: Column) -> float:
    """How many documents a level's prior is worth (method of moments).

    Groups that differ little from what stands above them get a strong prior.
    """
    row = groups.agg(
        F.sum("n").alias("n"), F.count("*").alias("groups"),
        F.sum(F.col("n") * F.pow(F.col(mean) - prior, 2)).alias("between"),
        F.sum("within").alias("within"),
    ).first()
    if not row["n"] or row["n"] <= row["groups"]:
        return 1e6
    noise = max(row["within"], 0.0) / (row["n"] - row["groups"])
    spread = (row["between"] - row["groups"] * noise) / row["n"]
    return min(1e6, noise / spread) if spread > 0 else 1e6


def score_sites(
    docs: DataFrame, weights: np.ndarray, host: Column, path: Column, text: str = "text"
) -> DataFrame:
    """``docs`` with ``evidence``, ``host_mean``, ``path_mean``, ``score`` and ``kept``.

    ``score`` is the probability that a document is good; ``kept`` is true from
    0.5 on.  A NULL host or path is a group of its own.  Columns of these names
    are replaced; an empty table gives an empty result.
    """
    docs = without(docs, "evidence", "host_mean", "path_mean", "score", "kept")
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    h, p = unused(docs, "_host", "_path")

    @F.arrow_udf("double")
    def classify(texts: pa.Array) -> pa.Array:
        w = shared.value
        margins = [float(text_features(t) @ w[:-1] + w[-1]) for t in few_at_a_time(texts)]
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(margins, float), -30, 30))), pa.float64())

    rows = docs.withColumns({
        h: F.coalesce(F.concat(F.lit("="), host.cast("string")), F.lit("")),
        p: F.coalesce(F.concat(F.lit("="), path.cast("string")), F.lit("")),
        "evidence": classify(F.col(text)),
    })
    paths = stored(
        rows.groupBy(h, p).agg(F.count("*").alias("n"), F.sum("evidence").alias("total"),
                               F.sum(F.pow("evidence", F.lit(2))).alias("squares")),
        "path-statistics",
    )
    hosts = paths.groupBy(h).agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")])
    spread = F.col("squares") - F.col("total") * F.col("total") / F.col("n")
    own_mean = F.col("total") / F.col("n")
    whole = paths.agg((F.sum("total") / F.sum("n")).alias("mean")).first()["mean"]
    whole = 0.5 if whole is None else whole

    hosts = hosts.withColumns({"own": own_mean, "within": spread})
    k = _strength(hosts, "own", F.lit(whole))
    hosts = hosts.select(h, ((F.col("total") + k * whole) / (F.col("n") + k)).alias("host_mean"))
    paths = paths.withColumns({"own": own_mean, "within": spread}).join(hosts, h)
    k = _strength(paths, "own", F.col("host_mean"))
    means = stored(
        paths.select(h, p, "host_mean",
                     ((F.col("total") + k * F.col("host_mean")) / (F.col("n") + k))
                     .alias("path_mean")),
        "path-means",
    )
    posterior = _logit(F.col("evidence")) - _logit(F.lit(whole)) + _logit(F.col("path_mean"))
    return (
        rows.join(means, [h, p])
        .withColumn("score", 1 / (1 + F.exp(-posterior)))
        .withColumn("kept", F.col("score") >= 0.5)
        .drop(h, p)
    )
