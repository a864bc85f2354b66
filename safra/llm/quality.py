"""Text quality by learning from good texts and unlabelled ones.

Only good texts are trusted as labels. The whole collection is a mixture of good and bad in an estimated proportion, the
class prior. The risk of a classifier can be estimated from these two sets alone, and the part of it that stands for bad
texts is kept from turning negative (non-negative risk). With squared loss that risk depends on the texts only through
averages of products of features. Spark sums those over all texts, so the fit needs no sample.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safra.llm.labels import held_out
from safra.llm.tasks import map_batches, stored

HIDDEN = 111
RIDGE = 1e-4
SIGNS = "#%$&*|!~^<>{}[]=+_@\\/"
COMMON_SIGNS = ".,;:?'\"()-"


def features(text: str | None) -> list[float]:
    """What a text looks like: shares of letter cases, signs, repeats and line forms, over the whole text."""
    text = text or ""
    words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
    n, size = max(len(words), 1), max(len(text), 1)
    counts = Counter(words)
    upper = sum(w.isupper() and len(w) > 1 for w in words)
    signed = sum(w[-1] in SIGNS for w in words)
    repeated = sum(a == b for a, b in zip(words, words[1:], strict=False))
    pairs = len(set(zip(words, words[1:], strict=False))) / max(n - 1, 1)
    return [
        np.log1p(len(words)),
        len(text) / n,
        upper / n,
        signed / n,
        repeated / n,
        len(counts) / n,
        pairs,
        max(counts.values(), default=0) / n,
        sum(map(text.count, SIGNS)) / size,
        sum(map(text.count, COMMON_SIGNS)) / size,
        sum(map(text.count, "0123456789")) / size,
        sum(map(str.isalpha, counts)) / max(len(counts), 1),
        len(set(lines)) / max(len(lines), 1),
        np.log1p(len(lines)),
        n / max(len(lines), 1) / 100,
        float(not words),
    ]


@dataclass
class Model:
    """Weights of fixed random curves over standardised features; `score` gives the chance that a text is good."""

    middle: np.ndarray
    spread: np.ndarray
    weights: np.ndarray | None = None

    def curves(self, rows: np.ndarray) -> np.ndarray:
        """The features, a constant and `HIDDEN` curves of random mixtures of the features."""
        x = np.clip((rows - self.middle) / self.spread, -8, 8)
        random = np.random.default_rng(0)
        mixed = x @ random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)) + random.normal(0, 1, HIDDEN)
        return np.hstack([np.ones((len(x), 1)), x, np.tanh(mixed)])

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-2 * self.curves(rows) @ self.weights))


def least_risk(good: np.ndarray, every: np.ndarray, prior: float) -> np.ndarray:
    """Weights of the least non-negative risk with squared loss.

    `good` and `every` are the mean products of all pairs of curves, the constant first, over good and over all texts.
    The risk is that of good texts plus the larger of zero and the risk of bad texts. That larger one is the most that
    any share from 0 to 1 of the latter gives, so the share at which it reaches zero, or else 1, has the least risk.
    """

    def best(share: float) -> np.ndarray:
        products = prior * (1 - share) * good + share * every
        return np.linalg.solve(products + RIDGE * np.eye(len(good)), prior * (1 + share) * good[0] - share * every[0])

    def bad_risk(weights: np.ndarray) -> float:
        squared = lambda products: 1 + 2 * products[0] @ weights + weights @ products @ weights
        return squared(every) - prior * squared(good)

    if bad_risk(best(1.0)) >= 0:
        return best(1.0)
    low, high = 0.0, 1.0
    for _ in range(40):
        share = (low + high) / 2
        low, high = (share, high) if bad_risk(best(share)) >= 0 else (low, share)
    return best(low)


def describe(documents: DataFrame) -> DataFrame:
    """The features of each whole text: `doc_id, looks`. Null texts count as empty; other columns are ignored."""

    def step(batches):
        for batch in batches:
            looks = pa.array([features(t) for t in batch["text"].to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], looks], names=["doc_id", "looks"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), step, f"doc_id {kind}, looks array<double>")


def _rows(looks: pa.Array) -> np.ndarray:
    return looks.flatten().to_numpy().reshape(len(looks), -1)


def _mean_products(described: DataFrame, model: Model) -> np.ndarray | None:
    """The mean product of every pair of curves over all rows; None without rows."""

    def step(batches):
        total = 0
        for batch in batches:
            if batch.num_rows:
                curves = model.curves(_rows(batch["looks"]))
                total = total + curves.T @ curves
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int64()), pa.array(total.ravel())], names=["place", "part"])

    sums = map_batches(described.select("looks"), step, "place long, part double").groupBy("place").agg(F.sum("part").alias("sum"))
    found = sums.toPandas().sort_values("place")["sum"].to_numpy()
    return found.reshape(int(len(found) ** 0.5), -1) / found[0] if len(found) else None


def learn(described: DataFrame, labels: DataFrame) -> Model | None:
    """A model from all described texts and the `quality` labels that are not held out.

    Those labels also give the class prior. Without texts, or without any text labelled good, the result is None.
    """
    known = labels.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max(F.col("quality").cast("int")).alias("quality"))
    prior = known.agg(F.avg("quality")).first()[0]
    size = len(features(""))
    facts = described.agg(*[f(F.col("looks")[n]) for f in (F.avg, F.stddev_pop) for n in range(size)]).first()
    if not prior or facts[0] is None:
        return None
    model = Model(np.array(facts[:size]), np.array(facts[size:]) + 1e-6)
    good = _mean_products(described.join(known.where("quality = 1"), "doc_id"), model)
    if good is None:
        return None
    model.weights = least_risk(good, _mean_products(described, model), min(prior, 0.99))
    return model


def learn_from_tables(documents: DataFrame, labels: DataFrame) -> Model | None:
    """`learn` from texts that are not described yet."""
    return learn(stored(describe(documents)), labels)


def score_quality(described: DataFrame, model: Model | None) -> DataFrame:
    """The chance that each described text is good: `doc_id, score`, a row for each row. Without a model it is 0.5."""

    def step(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(_scores(model, _rows(batch["looks"])))], names=["doc_id", "score"])

    kind = described.schema["doc_id"].dataType.simpleString()
    return map_batches(described, step, f"doc_id {kind}, score double")


def _scores(model: Model | None, rows: np.ndarray) -> np.ndarray:
    return model.score(rows) if model and len(rows) else np.full(len(rows), 0.5)


def drop_poor(documents: DataFrame, model: Model | None) -> DataFrame:
    """`documents` whose text scores at least 0.5, with all their columns.

    Null texts count as empty. Without a model all rows stay.
    """

    def step(batches):
        for batch in batches:
            rows = np.array([features(t) for t in batch["text"].to_pylist()])
            yield batch.filter(pa.array(_scores(model, rows) >= 0.5, pa.bool_()))

    return map_batches(documents, step, documents.schema)


def query_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all `documents` for quality."""
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    described = stored(describe(documents))
    return score_quality(described, learn(described, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
