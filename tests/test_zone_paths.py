"""Zones of very different sizes are found by the points strictly inside them."""

from __future__ import annotations

import math
import random

import helpers
import numpy as np

from railyard.operators.zones import CELL_EDGES, ZoneSet


def box(zone_id, multiplier, x1, y1, x2, y2):
    return (zone_id, f"zone {zone_id}", multiplier, f"POLYGON(({x1} {y1}, {x2} {y1}, {x2} {y2}, {x1} {y2}, {x1} {y1}))")


def test_zones_of_all_sizes(spark):
    boxes = {1: (2, -74.0, 40.7, -73.999, 40.701), 2: (5, -74.1, 40.6, -73.9, 40.8), 3: (None, -180.0, -90.0, 180.0, 90.0),
             4: (9, -73.9995, 40.7005, -73.98, 40.72)}
    zones = ZoneSet(helpers.zones(spark, [box(i, *b) for i, b in boxes.items()]))
    points = [(i, -74.05 + i * 0.0013, 40.65 + i * 0.0013) for i in range(80)] + [
        (100, -74.0, 40.7005), (101, -73.9993, 40.7007), (102, 10.0, 10.0), (103, None, 40.7), (104, 180.0, 0.0)]
    expected = {}
    for seq, x, y in points:
        expected[seq] = [i for i, (_, x1, y1, x2, y2) in boxes.items() if x is not None and x1 < x < x2 and y1 < y < y2]
    df = spark.createDataFrame(points, "seq long, lon double, lat double")
    assert {r.seq: r.zone_ids for r in zones.with_zone_ids(df).collect()} == expected
    assert sorted((r.seq, r.zone_id) for r in zones.pairs(df).collect()) == sorted(
        (s, z) for s, found in expected.items() for z in found)
    best = {s: max([boxes[z][0] for z in found if boxes[z][0]], default=1) for s, found in expected.items()}
    assert {r.seq: r.multiplier for r in zones.with_multiplier(df).collect()} == best


def test_zone_with_a_long_border(spark):
    # A made-up jagged coast line around a hole with jagged edges of its own.
    def ring(n, radius):
        angle = np.arange(n) * 2 * math.pi / n
        r = radius * (1 + 0.2 * np.sin(angle * 7) + 0.05 * np.sin(angle * 201))
        points = np.round(np.c_[-73.9 + r * np.cos(angle), 40.7 + r * np.sin(angle)], 7)
        return np.vstack([points, points[:1]])

    rings = [ring(12_000, 0.4), ring(1_500, 0.1)]
    text = ", ".join("(" + ", ".join(f"{x:.7f} {y:.7f}" for x, y in r) + ")" for r in rings)
    square = box(2, 5, -74.0, 40.6, -73.8, 40.8)
    zones = ZoneSet(helpers.zones(spark, [(1, "coast", 3, f"POLYGON({text})"), square]))
    assert zones.most_edges <= CELL_EDGES and len(zones.levels) > 2

    draw = random.Random(5)
    points = [(draw.uniform(-74.45, -73.35), draw.uniform(40.2, 41.2)) for _ in range(1500)]
    points += [(x + draw.choice([0, 1e-5, -1e-5]), y) for r in rings for x, y in r[::len(r) // 250].tolist()]
    a, b = (np.vstack([r[i:len(r) - 1 + i] for r in rings]) for i in (0, 1))
    expected = {}
    for i, (x, y) in enumerate(points):
        over = (a[:, 1] > y) != (b[:, 1] > y)
        p, q = a[over], b[over]
        inside = int(np.sum(x < p[:, 0] + (y - p[:, 1]) * (q[:, 0] - p[:, 0]) / (q[:, 1] - p[:, 1]))) % 2 == 1
        on_point = bool(np.any((a[:, 0] == x) & (a[:, 1] == y)))
        expected[i] = [1] * (inside and not on_point) + [2] * (-74.0 < x < -73.8 and 40.6 < y < 40.8)
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "seq int, lon double, lat double")
    got = {r.seq: r.zone_ids for r in zones.with_zone_ids(df).collect()}
    assert got == expected
    assert {len(found) for found in expected.values()} == {0, 1, 2}
