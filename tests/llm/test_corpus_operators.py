"""Operators that compare or learn from many rows: shards, near-duplicates, classifiers."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from railyard.llm import sharding, site_quality, toxicity, vector_duplicates


def test_shards_are_even_and_gapless(spark):
    rows = [(i, "hot" if i % 3 else None, float(i % 7), i % 50 + 1) for i in range(2000)]
    items = spark.createDataFrame(rows, "id long, site string, x double, size long").withColumn("slot", F.lit("clash"))
    shards = sharding.kd_tree_shards(items, "size", ["site", "x"], 6).groupBy("shard").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("n"), F.max("slot").alias("last"),
        F.countDistinct("slot").alias("slots")).collect()
    assert len(shards) == 6 and all(s.n == s.slots == s.last + 1 for s in shards)
    assert max(s.bytes for s in shards) - min(s.bytes for s in shards) <= 200
    assert sharding.kd_tree_shards(items.where("false"), "size", ["site", "x"], 6).count() == 0


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    base = draw.standard_normal((40, 8))
    near = np.repeat(base, 5, axis=0) + 0.06 * draw.standard_normal((200, 8))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(near)] + [(200, near[0].tolist(), 0)]
    odd = [(300, None, 0), (301, [0.0] * 8, 0), (302, [float("nan")] * 8, 0), (303, near[0].tolist(), None), (304, [], 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in vector_duplicates.near_duplicate_vectors(df).collect()}
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    reach = linked.copy()
    for _ in range(8):
        reach = reach @ reach
    for i in range(len(rows)):
        assert (found[i].n_links, found[i].component_id) == (linked[i].sum() - 1, np.flatnonzero(reach[i])[0])
    assert all(found[v[0]].n_links == 0 and found[v[0]].kept for v in odd)


def test_classifiers_on_held_out_rows(spark):
    # Invented texts; "zorgle" stands for an insult, upper case for junk.
    rng = random.Random(4)
    words = lambda: [rng.choice(["river", "stone", "cloud", "green", "walks"]) for _ in range(30)]
    rows = []
    for i in range(600):
        text = words() + ["zorgle"] * (i % 5 == 0)
        rng.shuffle(text)
        text = " ".join(text)
        rows.append((i, text.upper() + "!!" if i % 4 == 0 else text, "s", "p", int(i % 5 == 0), int(i % 4 != 0)))
    rows += [(700, None, None, None, None, None), (701, "", "s", None, None, None)]
    data = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, toxic int, quality int")
    docs, labels = data.drop("toxic", "quality"), data.select("doc_id", "toxic", "quality").where("doc_id < 400")
    scores = {r.doc_id: r.score for r in toxicity.toxicity(docs, toxicity.train(docs, labels)).collect()}
    assert np.mean([(scores[r[0]] >= 0.5) == r[4] for r in rows[400:600]]) > 0.95
    assert 0 <= scores[700] <= 1 and 0 <= scores[701] <= 1
    kept = {r.doc_id: r.accepted for r in site_quality.quality(docs, labels).collect()}
    assert np.mean([kept[r[0]] == r[5] for r in rows[400:600]]) > 0.95 and not kept[700] and not kept[701]
    assert site_quality.quality(docs, labels.where("false")).count() == len(rows)
    assert toxicity.train(docs, labels.where("false")).bias == 0
