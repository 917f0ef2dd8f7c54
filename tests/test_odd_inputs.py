"""Inputs that are valid but unusual: long polygons, text after a JSON object, a span without a full hour."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from railyard.functions.geometry import wkt_rings
from railyard.operators.messages import allow_repeated_keys, json_object


def test_polygon_of_many_points(spark):
    points = [f"{i} {i % 7}" for i in range(100_000)] + ["0 0"]
    texts = [f"POLYGON(({','.join(points)}))", "polygon ((0 0, 1 0, 1 1, 0 0), (0 0,1 0,1 1,0 0) )", "POLYGON((0 0,1 0,1 1,0 0),)",
             "POLYGON((0 0,1 0,1 1,0 0,))", "POLYGON((0 0,1 0,1 x,0 0))", "POLYGON()"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, geom string")
    sizes = df.select("i", F.transform(wkt_rings(F.col("geom")), F.size).alias("n")).orderBy("i").collect()
    assert [r.n for r in sizes] == [[100_001], [4, 4], None, None, None, None]


def test_exactly_one_json_object(spark):
    texts = ['{"a":1}', ' {"a":{"b":[1]}} ', '{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1},"end":{}',
             "[1]", "null", "", "{", '{"a":1,"a":2}']
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    allow_repeated_keys(df)
    found = df.select("i", json_object(F.col("t")).isNotNull().alias("ok")).orderBy("i").collect()
    assert [r.ok for r in found] == [True, True] + [False] * 8 + [True]
