"""Embedding whitening by shifted CholeskyQR: distributed Gram passes orthogonalise the centred rows."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.storage import stored
from railyard.sources.tables import read_table

EPS = np.finfo(np.float64).eps
ORTHOGONAL = 1e-8  # how far the last Gram matrix may be from a projection before its own factor is taken


class Whitening(NamedTuple):
    """What ``fit_whitening`` learned from ``n`` vectors."""

    n: int
    sums: list  # per dimension, exact for whole numbers
    components: np.ndarray  # unit eigenvectors of the covariance as rows, by falling variance
    variances: np.ndarray  # of the components
    total_variance: float


def _centred(values: np.ndarray, n: int, sums: list) -> np.ndarray:
    """``values`` minus their mean, without losing digits where both are large whole numbers."""
    if values.dtype.kind == "i":
        base = np.array([s // n for s in sums], np.int64)
        return (values - base) - np.array([(s % n) / n for s in sums])
    return values - np.array(sums) / n


def _solved(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of the upper triangular ``factor``, by forward substitution."""
    out = np.empty_like(rows)
    for j in range(len(factor)):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def _matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    for batch in batches:
        yield batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _sums(vectors: DataFrame, size: int) -> list:
    """The sum of each dimension."""
    whole = vectors.schema[0].dataType.elementType.typeName() in ("long", "integer", "short", "byte")
    kind = np.int64 if whole else np.float64

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((m.sum(axis=0, dtype=kind) for m in _matrices(batches, size)), np.zeros(size, kind))
        yield pa.RecordBatch.from_pydict({"i": np.arange(size), "value": total})

    parts = vectors.mapInArrow(add, f"i long, value {'long' if whole else 'double'}")
    return [r["value"] for r in parts.groupBy("i").agg(F.sum("value").alias("value")).orderBy("i").collect()]


def _gram(vectors: DataFrame, n: int, sums: list, factors: list[np.ndarray]) -> np.ndarray:
    """The products of all pairs of columns of the centred rows after solving for each of ``factors``.

    Each partition adds up its own products; only one small matrix per
    partition is shuffled and one reaches the driver.
    """
    size = len(sums)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for values in _matrices(batches, size):
            rows = _centred(values, n, sums)
            for factor in factors:
                rows = _solved(rows, factor)
            total += rows.T @ rows
        i, j = np.tril_indices(size)
        yield pa.RecordBatch.from_pydict({"i": i, "j": j, "value": total[i, j]})

    gram = np.zeros((size, size))
    for r in vectors.mapInArrow(multiply, "i long, j long, value double").groupBy("i", "j").agg(
            F.sum("value").alias("value")).collect():
        gram[r["i"], r["j"]] = gram[r["j"], r["i"]] = r["value"]
    return gram


def _factor(gram: np.ndarray, first: bool) -> np.ndarray:
    """The upper triangular Cholesky factor of ``gram``, shifted at first and wherever it would break down."""
    size, norm = len(gram), np.linalg.norm(gram, 2)
    shift = 11 * size * (size + 1) * EPS * norm if first else 0.0
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(size)).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, size * EPS * norm)


def fit_whitening(vectors: DataFrame, column: str, components: int | None = None) -> Whitening | None:
    """Learn the whitening of the arrays in ``column``, which must hold finite numbers and be equally long.

    The centred rows are divided by the Cholesky factor of their Gram matrix,
    and again, until their columns are orthonormal. The product of the factors
    has the singular values and right singular vectors of all rows, so the
    covariance, whose condition is the square of theirs, is never decomposed.
    Dimensions that depend on others are sound: there are then fewer
    components. ``components`` keeps the first few. Without rows or dimensions
    there is nothing to learn: None.
    """
    vectors = vectors.select(column)
    n, size = vectors.agg(F.count("*"), F.max(F.size(column))).first()
    if not n or not size:
        return None
    sums = _sums(vectors, size)
    factors: list[np.ndarray] = []
    gram = _gram(vectors, n, sums, factors)
    if not gram.any():
        return Whitening(n, sums, np.empty((0, size)), np.empty(0), 0.0)
    product = np.eye(size)
    while True:
        # Independent directions have eigenvalue 1 in the end and dependent ones 0.
        off = np.abs(gram @ gram - gram).max() if factors else np.inf
        factors.append(_factor(gram, first=not factors))
        product = factors[-1] @ product
        if off <= ORTHOGONAL:
            break
        gram = _gram(vectors, n, sums, factors)
    rank = round(np.trace(gram))
    _, singular, directions = np.linalg.svd(product)
    variances = singular[:rank] ** 2 / n
    keep = min(rank, components or rank)
    return Whitening(n, sums, directions[:keep], variances[:keep], float(variances.sum()))


def whiten(column: str, fitted: Whitening) -> Column:
    """The arrays of ``column`` on the components of ``fitted``, each with variance 1 over the fitted rows."""
    scaled = (fitted.components / np.sqrt(fitted.variances)[:, None]).T
    n, sums = fitted.n, fitted.sums

    @F.pandas_udf("array<double>")
    def project(values: pd.Series) -> pd.Series:
        if not len(values):
            return pd.Series([], dtype=object)
        return pd.Series(list(_centred(np.stack(values.to_list()), n, sums) @ scaled))

    return project(column)


def identity_error(vectors: DataFrame, column: str, size: int) -> float:
    """The largest absolute entry of the covariance of whitened rows minus the identity."""
    vectors = vectors.select(column)
    n, sums = vectors.count(), _sums(vectors, size)
    return float(np.abs(_gram(vectors, n, sums, []) / n - np.eye(size)).max())


def usable(vector: Column) -> Column:
    """Whether an array is present, not empty, and holds finite numbers only."""
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, fine), F.lit(False))


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 32) -> DataFrame:
    """Every embedding on the strongest components of all embeddings, whitened.

    Embeddings are taken in steps of 1/64. Rows without a vector, or with null
    or non-finite entries, are left out; repeated rows count as often as they
    occur. Returns one row per embedding and component, with the squared
    distance from the mean (in units of 1/n; null beyond the range of a long),
    the share of variance explained and the error of the whole whitening.
    """
    table = read_table(spark, folder, "embeddings").where(usable(F.col("embedding")))
    steps = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    table = stored(table.select("vec_id", steps.alias("x")), "embedding-steps")
    kind = "vec_id {}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    fitted = fit_whitening(table, "x", components)
    if fitted is None or not len(fitted.components):
        return spark.createDataFrame([], kind.format(table.schema["vec_id"].dataType.simpleString()))
    squared = F.zip_with("x", F.lit(fitted.sums), lambda x, s: F.try_multiply(fitted.n * x - s, fitted.n * x - s))
    rows = stored(table.select(
        "vec_id", F.aggregate(squared, F.lit(0).cast("long"), F.try_add).alias("deviation"),
        whiten("x", fitted).alias("whitened")), "whitened-embeddings")
    error = identity_error(rows, "whitened", len(fitted.components))
    explained = F.lit((fitted.variances / fitted.total_variance).tolist())
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
        "whitened", explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))
