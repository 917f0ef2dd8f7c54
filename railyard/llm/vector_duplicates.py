"""Near-duplicate embeddings: random-hyperplane tables, exact cosines, connected components."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.storage import stored
from railyard.operators.graph import connected_components
from railyard.sources.tables import read_table

BLOCK_ROWS = 1024  # vectors on one side of a comparison
LEAST_PLANES = 4
SEED = 7


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length 1, in double precision."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # no square may overflow or vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def tables_for(rows: int, min_cosine: float, miss: float) -> tuple[int, int]:
    """(planes, tables): buckets of about a block, and a pair at the threshold lost with chance ``miss``."""
    planes = max(LEAST_PLANES, math.ceil(math.log2(max(rows, 1) / BLOCK_ROWS)))
    together = (1 - math.acos(min_cosine) / math.pi) ** planes
    return planes, math.ceil(math.log(miss) / math.log1p(-together)) if together < 1 else 1


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position in the component of each of ``n`` nodes, under the links a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _links(vectors: DataFrame, min_cosine: float, miss: float) -> DataFrame:
    """Per vector and comparison, its number of links found there and a root it is joined to.

    ``vectors`` holds distinct vectors: group, id, copies, vector. Every pair
    is counted once: in the first table that puts it into one bucket.
    """
    largest = vectors.groupBy("group").count().agg(F.max("count")).first()[0] or 0
    planes, tables = tables_for(largest, min_cosine, miss)

    @F.pandas_udf("array<long>")
    def signature(vector: pd.Series) -> pd.Series:
        out = np.empty(len(vector), dtype=object)
        for size, part in vector.reset_index(drop=True).groupby(vector.str.len().to_numpy()):
            normals = np.random.default_rng([SEED, size]).standard_normal((size, tables * planes))
            above = (unit_rows(part) @ normals >= 0).reshape(len(part), tables, planes)
            codes = above @ (1 << np.arange(planes, dtype=np.int64))
            for i, code in zip(part.index, codes):
                out[i] = code
        return pd.Series(out)

    rows = vectors.withColumn("codes", signature("vector")).select(
        "*", F.posexplode("codes").alias("table", "code"))
    bucket = ["group", "table", "code"]
    blocks = rows.groupBy(*bucket).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")).where("blocks > 0")
    rows = rows.join(blocks, bucket).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"i": F.least("block", "other"), "j": F.greatest("block", "other")})

    def compare(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("id")
        table, i, j = int(key[1]), key[3], key[4]
        unit, codes = unit_rows(part["vector"]), np.stack(part["codes"].to_numpy())[:, :table]
        block, copies, ids = (part[c].to_numpy() for c in ("block", "copies", "id"))
        left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
        a, b = np.nonzero(unit[left] @ unit[right].T >= min_cosine)
        a, b = left[a], right[b]
        once = a < b if i == j else np.ones(len(a), dtype=bool)
        a, b = a[once], b[once]
        new = ~(codes[a] == codes[b]).any(axis=1)
        a, b = a[new], b[new]
        n = len(part)
        links = np.bincount(a, copies[b], n) + np.bincount(b, copies[a], n)
        found = np.flatnonzero(links)
        return pd.DataFrame({"id": ids[found], "links": links[found].astype(np.int64),
                             "root": ids[local_roots(n, a, b)[found]]})

    id_type = vectors.schema["id"].dataType.simpleString()
    return rows.select(*bucket, "i", "j", "block", "id", "copies", "vector", "codes").groupBy(
        *bucket, "i", "j").applyInPandas(compare, f"id {id_type}, links long, root {id_type}")


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.98, miss: float = 1e-6) -> DataFrame:
    """Link vectors (vec_id, embedding, label) of one label whose cosine is at least ``min_cosine``.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest vec_id reachable by links) and
    ``kept`` (it is that vector). A vector that is null, empty or all zero, or
    holds null or non-finite numbers, or has no label, links with nothing;
    vectors of different lengths don't link. Other columns are ignored.

    Equal vectors are compared once. The others share a bucket if they lie on
    one side of several random planes; cosines are exact, so no link is wrong,
    and a pair at the threshold is missed with chance ``miss``. Large buckets
    are compared block by block, and only counts and one root per vector
    leave a comparison, never its pairs.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    group = F.struct("label", F.size("embedding").alias("size"))
    distinct = stored(vectors.where(usable).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    links = stored(_links(distinct.select(group.alias("group"), "id", "copies", F.col("embedding").alias("vector")),
                          min_cosine, miss), "links")
    edges = links.where("id != root").select(F.col("id").alias("src"), F.col("root").alias("dst")).distinct()
    found = distinct.join(connected_components(distinct.select("id"), edges), "id").join(
        links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "component")
    return vectors.withColumn("_usable", usable).join(
        found.withColumn("_usable", F.lit(True)), ["_usable", "label", "embedding"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias(
            "component_id"), (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"))


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of the embeddings table."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
