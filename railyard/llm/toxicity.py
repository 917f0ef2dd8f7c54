"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.sources.tables import read_table

SIZES = (3, 4, 5)  # characters in an n-gram
BUCKETS = 1 << 21  # n-grams are told apart by hash
MAX_PER_CLASS = 4000  # labelled documents of each class that the model is fitted on
LEAST_DOCS = 3  # a feature occurs in so many documents of the sample at least
LEAST_Z = 4.0  # and its share differs between the classes by so many standard errors
STEPS = 400


class Model(NamedTuple):
    """Weights of n-gram buckets; a text's logit is the bias and the weight of each bucket that it has."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def gram_buckets(text: str | None) -> np.ndarray:
    """The bucket of every n-gram of the lower-cased text, with a space at either end."""
    chars = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le"), np.uint32)
    out, code = [], chars
    for size in range(2, max(SIZES) + 1):
        if len(chars) < size:
            break
        code = code[:len(chars) - size + 1] * np.uint32(0x01000193) + chars[size - 1:]
        if size in SIZES:
            mixed = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            out.append(mixed >> np.uint32(32 - BUCKETS.bit_length() + 1))
    return np.concatenate(out) if out else np.empty(0, np.uint32)


def fit(texts: list[str | None], toxic: np.ndarray, toxic_share: float) -> Model:
    """Fit the classifier; ``toxic_share`` is the share of toxic documents outside the sample."""
    docs = np.zeros((2, BUCKETS), np.int32)
    for text, label in zip(texts, toxic):
        docs[int(label), np.unique(gram_buckets(text))] += 1
    n = np.array([(~toxic).sum(), toxic.sum()], np.float64)
    prior = float(np.log(toxic_share / (1 - toxic_share)))
    if not n.all():
        return Model(np.empty(0, np.int64), np.empty(0), prior)
    share = docs.sum(axis=0) / n.sum()
    error = np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / n).sum())
    z = np.abs(docs[1] / n[1] - docs[0] / n[0]) / error
    chosen = np.flatnonzero((docs.sum(axis=0) >= LEAST_DOCS) & (z >= LEAST_Z))
    ratio = np.log((docs[1, chosen] + 1) / (n[1] + 2)) - np.log((docs[0, chosen] + 1) / (n[0] + 2))
    column = np.full(BUCKETS, -1, np.int32)
    column[chosen] = np.arange(len(chosen))
    found = [np.unique(column[gram_buckets(text)]) for text in texts]
    found = [f[f >= 0] for f in found]
    row, col = np.repeat(np.arange(len(texts)), [len(f) for f in found]), np.concatenate(found)
    # Logistic regression on the scaled features, by gradient steps with momentum and a weight penalty.
    weight, bias, speed, bias_speed = np.zeros(len(chosen)), 0.0, np.zeros(len(chosen)), 0.0
    rate = 4.0 / max(1.0, (np.bincount(row, ratio[col] ** 2, len(texts))).mean())
    for _ in range(STEPS):
        logit = bias + np.bincount(row, (ratio * weight)[col], len(texts))
        wrong = 1 / (1 + np.exp(-np.clip(logit, -50, 50))) - toxic
        slope = ratio * np.bincount(col, wrong[row], len(chosen)) / len(texts) + 1e-4 * weight
        speed, bias_speed = 0.9 * speed - rate * slope, 0.9 * bias_speed - 0.5 * rate * wrong.mean()
        weight, bias = weight + speed, bias + bias_speed
    return Model(chosen, ratio * weight, bias + prior - float(np.log(n[1] / n[0])))


def train(docs: DataFrame, labels: DataFrame, max_per_class: int = MAX_PER_CLASS) -> Model:
    """Fit on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) marks.

    At most about ``max_per_class`` documents of each class, chosen by a hash
    of doc_id, go to one task; rows without a label are left out. With one
    class alone, or none, every text gets the share of toxic rows (one half
    if there are none).
    """
    labels = labels.where("toxic is not null").select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    n = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = (n.get(True, 0) + 1) / (sum(n.values()) + 2)
    part = F.when(F.col("toxic"), max_per_class / max(1, n.get(True, 0))).otherwise(
        max_per_class / max(1, n.get(False, 0)))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < part * 1_000_003)
    sample = docs.join(F.broadcast(chosen), "doc_id")  # at most about twice max_per_class short rows

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"text": [], "toxic": []}), *batches])
        model = fit(rows["text"].tolist(), rows["toxic"].to_numpy(bool), share)
        yield pd.DataFrame({"bucket": np.append(model.buckets, -1), "weight": np.append(model.weights, model.bias)})

    rows = sample.select("text", "toxic").repartition(1).mapInPandas(learn, "bucket long, weight double").collect()
    weights = {r["bucket"]: r["weight"] for r in rows}
    bias = weights.pop(-1, float(np.log(share / (1 - share))))
    return Model(np.array(list(weights), np.int64), np.array(list(weights.values()), np.float64), bias)


def toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score``, the chance from 0 to 1 that the whole ``text`` is toxic; it replaces a column of that name."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        buckets, weights, bias = shared.value
        used, weight = np.zeros(BUCKETS, bool), np.zeros(BUCKETS)
        used[buckets], weight[buckets] = True, weights
        for texts in batches:
            logits = []
            for text in texts:
                grams = gram_buckets(text)
                logits.append(bias + weight[np.unique(grams[used[grams]])].sum())
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(logits, np.float64), -50, 50))))

    return docs.withColumn("score", score("text"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a fifth of them, by a checksum of doc_id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out)
    model = train(docs, labels)
    return toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
