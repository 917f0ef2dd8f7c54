"""Quality classifier with hierarchical empirical Bayes: a document's evidence and its site's record."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railyard.llm.storage import stored
from railyard.sources.tables import read_table

# Kinds of characters whose shares of a text describe its form.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".", ",", "!?", "'\"-:;()",
         "|", "#$%&*+/<=>@[\\]^_`{}~"]


def _kind_table() -> np.ndarray:
    table = np.full(256, len(KINDS), np.uint8)  # the last kind: everything else, such as letters with accents
    for kind, chars in enumerate(KINDS):
        table[list(chars.encode())] = kind
    return table


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def form_features(text: pd.Series) -> pd.Series:
    """Square roots of the shares of each kind of character, log length, and bytes per word."""
    table, out = _kind_table(), []
    for one in text.fillna(""):
        data = np.frombuffer(one.encode(), np.uint8)
        n = np.bincount(table[data], minlength=len(KINDS) + 1)
        words = n[3] + n[4] + 1
        out.append([*np.sqrt(n / max(1, len(data))), np.log1p(len(data)), np.log1p(len(data) / words)])
    return pd.Series(out, dtype=object)


class Prior(NamedTuple):
    """The mean of all documents, and how many documents a host's or a path's parent counts for."""

    mean: float
    host: float
    path: float


def _strength(groups: DataFrame, n: str, mean: str, parent: Column, within: float) -> float:
    """Documents that the parent's mean is worth: spread inside groups over true spread between them."""
    gap = (F.col(mean) - parent) * (F.col(mean) - parent)
    row = groups.where(F.col(n) > 1).agg(F.sum(F.col(n) * gap), F.count("*"), F.sum(n)).first()
    if not row[1]:
        return 1e6
    between = (row[0] - within * row[1]) / row[2]
    return min(1e6, within / between) if between > 0 and within > 0 else (1e6 if between <= 0 else 1.0)


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang",
            carried: Sequence[str] = ()) -> DataFrame:
    """Score ``docs`` (doc_id, text, a host and a path column) by their text and by their site.

    A logistic classifier, fitted on all of ``labels`` (doc_id, quality 0 or
    1), turns the form of a text into a chance. The mean chance of a host is
    shrunk toward that of all documents, and that of a path toward its host,
    the more the fewer documents there are; both spreads are estimated from
    the groups themselves. A document's own chance is left out of its site's
    mean. The site then takes the place of the general mean as the prior.

    Returns the columns ``carried``, ``doc_id``, ``text_score``, ``site_score``, ``score`` (all from 0
    to 1) and ``accepted`` (score >= 0.5). A text without a visible character
    scores 0. Rows without a host, or without a path, form one host or path.
    Without labels of both classes every text scores the share of good labels.
    """
    key = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))
    forms = stored(docs.select(
        *carried, "doc_id", key(host).alias("host"), key(path).alias("path"), form_features("text").alias("form"),
        F.coalesce(F.col("text").rlike(r"\S"), F.lit(False)).alias("visible")), "quality")
    labelled = forms.where("visible").join(labels.where("quality is not null").select(
        "doc_id", F.col("quality").cast("double").alias("label")), "doc_id").select(
        array_to_vector("form").alias("features"), "label")
    known = labelled.groupBy("label").count().collect()
    if len(known) == 2:
        model = LogisticRegression(regParam=1e-4, maxIter=50).fit(labelled)
        logit = F.lit(float(model.intercept))
        for i, weight in enumerate(model.coefficients):
            logit = logit + F.col("form")[i] * float(weight)
        chance = 1 / (1 + F.exp(-logit))
    else:
        chance = F.lit((sum(r["count"] for r in known if r["label"]) + 1) / (sum(r["count"] for r in known) + 2))
    scored = forms.withColumn("p", chance)
    paths = scored.where("visible").groupBy("host", "path").agg(
        F.count("*").alias("n"), F.sum("p").alias("s"), F.sum(F.col("p") * F.col("p")).alias("ss"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("s").alias("host_s"))
    sites = stored(paths.join(hosts, "host"), "sites")
    n, s, inside = sites.agg(F.sum("n"), F.sum("s"), F.sum(F.col("ss") - F.col("s") * F.col("s") / F.col("n"))).first()
    mean, within = (s / n, max(0.0, inside / n)) if n else (0.5, 0.0)
    by_host = sites.select("host", "host_n", (F.col("host_s") / F.col("host_n")).alias("m")).distinct()
    prior = Prior(mean, _strength(by_host, "host_n", "m", F.lit(mean), within),
                  _strength(sites.withColumn("m", F.col("s") / F.col("n")), "n", "m",
                            F.col("host_s") / F.col("host_n"), within))
    own = F.when(F.col("visible"), F.col("p")).otherwise(0.0)
    one = F.col("visible").cast("int")
    host_mean = (F.coalesce("host_s", F.lit(0.0)) - own + prior.host * prior.mean) / (
        F.coalesce("host_n", F.lit(0)) - one + prior.host)
    site = (F.coalesce("s", F.lit(0.0)) - own + prior.path * host_mean) / (F.coalesce("n", F.lit(0)) - one + prior.path)
    score = 1 / (1 + F.exp(-(_logit(F.col("p")) + _logit(site) - _logit(F.lit(prior.mean)))))
    score = F.when(F.col("visible"), score).otherwise(0.0)
    return scored.join(sites, ["host", "path"], "left").select(
        *carried, "doc_id", F.when(F.col("visible"), F.col("p")).otherwise(0.0).alias("text_score"), site.alias("site_score"),
        score.alias("score"), (score >= 0.5).alias("accepted"))


def drop_rejected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, source, lang) that ``quality`` accepts, with all columns.

    Each row is judged by itself, also where ids repeat or are null.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    scored = quality(rows.select("doc", "doc.doc_id", "doc.text", "doc.source", "doc.lang"), labels, carried=["doc"])
    return scored.where("accepted").select("doc.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, with its source as host and its language section as path."""
    return quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
