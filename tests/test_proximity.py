"""Neighbour counts equal a count of joined pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from railyard.operators.enrich import kept_positions
from railyard.operators.proximity import few_copies, proximity_counts, proximity_pairs, with_proximity_count
from railyard.operators.scoring import collapse
from railyard.plans.scoring import proximity_pairs as listed_pairs
from railyard.sources.tables import read_table


def _by_place(counts):
    return {(r.seq, r.lon, r.lat): r.proximity_count for r in counts.collect()}


def _joined(points, **options):
    return proximity_pairs(points, points, **options).groupBy("seq", "lon", "lat").agg(
        F.sum("near_weight").alias("proximity_count"))


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_sweep_equals_joined_pairs(spark, request, scale):
    folder = request.getfixturevalue(scale)
    points = collapse(kept_positions(
        read_table(spark, folder, "vehicle_positions"), read_table(spark, folder, "stops"))).cache()
    swept = _by_place(proximity_counts(points, points))
    assert swept and swept == _by_place(_joined(points)) == _by_place(_joined(points, sub_key_rows=3))


def test_sweep_on_crowded_places_and_ties(spark):
    draw = random.Random(6)
    rows = []
    for seq in range(400):
        batch = 1_000_000 + seq // 8 * 40
        age = draw.choice([0, 0, 40, 80, 119, 120, 121, -60, -100_000])
        place = draw.choice([(-73.98, 40.75)] * 5 + [(-73.98, 40.7527), (-73.9773, 40.75), (-73.9, 40.7)])
        rows.append((seq, batch, draw.choice("ABCDE"), *place, batch - age, draw.choice([1, 1, 2])))
    points = spark.createDataFrame(rows, "seq long, b long, train_id string, lon double, lat double, e long, weight long").select(
        "seq", F.timestamp_seconds("b").alias("batch_ts"), "train_id", "lon", "lat",
        F.timestamp_seconds("e").alias("event_timestamp"), "weight")
    joined = _by_place(_joined(points))
    assert _by_place(proximity_counts(points, points)) == joined
    with few_copies(spark):
        assert _by_place(proximity_counts(points, points)) == _by_place(_joined(points, sub_key_rows=3)) == joined


def test_copies_for_cells_are_made_after_the_shuffle(spark, sf01):
    kept = kept_positions(read_table(spark, sf01, "vehicle_positions"), read_table(spark, sf01, "stops"))

    def dealt_by():
        plan = _unbroadcast_plan(spark, lambda: with_proximity_count(kept, kept))
        return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "_part" in line]

    with few_copies(spark):
        assert len(dealt_by()) == 2 and not any("_cx" in line for line in dealt_by())
    assert len(dealt_by()) == 2 and all("_cx" in line for line in dealt_by())


def _unbroadcast_plan(spark, make):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return make()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_pairs_are_counted_where_they_are_found(spark, sf01):
    kept = kept_positions(read_table(spark, sf01, "vehicle_positions"), read_table(spark, sf01, "stops"))
    plan = _unbroadcast_plan(spark, lambda: proximity_counts(collapse(kept), collapse(kept)))
    assert "Join" in plan and "Exchange" not in plan[:plan.index("Join")]


def test_listed_pairs_are_not_shuffled(spark, sf01):
    plan = _unbroadcast_plan(spark, lambda: listed_pairs(spark, sf01))
    assert "Join" in plan and "Exchange" not in plan[:plan.index("Join")]


def test_repeated_rows_keep_their_counts(spark):
    rows = [(1, 100, "A", 90), (2, 110, "B", 105), (2, 110, "B", 105), (3, 120, "A", 119)]
    points = spark.createDataFrame(rows, "seq long, b long, train_id string, e long").selectExpr(
        "seq", "timestamp_seconds(b) AS batch_ts", "train_id", "-73.98D AS lon", "40.75D AS lat",
        "timestamp_seconds(e) AS event_timestamp")
    counted = with_proximity_count(points, points, sub_key_rows=2)
    assert sorted((r.seq, r.proximity_count) for r in counted.collect()) == [(1, 0), (2, 1), (2, 1), (3, 2)]
