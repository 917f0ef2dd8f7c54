"""Map matching of positions to route shapes."""

from __future__ import annotations

import math

from railyard.operators.enrich import distinct_kept_positions, kept_positions
from railyard.operators.shapes import off_route, snap_to_shapes
from railyard.sources.tables import read_table


def test_positions_are_snapped_without_being_grouped(spark):
    shape = [("R", "s1", 1, -73.98, 40.75), ("R", "s1", 2, -73.97, 40.75), ("R", "s0", 7, -73.97, 40.75)]
    places = [(1, "R", -73.9795, 40.7501), (2, "R", -73.971, 40.752), (3, "R", -70.0, 41.0), (4, "none", -73.98, 40.75)]
    snapped = snap_to_shapes(
        spark.createDataFrame(places, "seq long, route_id string, lon double, lat double"),
        spark.createDataFrame(shape, "route_id string, shape_id string, shape_pt_sequence int, s_lon double, s_lat double"))
    assert "Aggregate" not in snapped._jdf.queryExecution().executedPlan().toString()
    rows = {r.seq: r for r in snapped.collect()}
    assert {k: (r.shape_id, r.shape_pt_sequence) for k, r in rows.items()} == {1: ("s1", 1), 2: ("s0", 7), 3: ("s0", 7)}
    assert math.isclose(rows[3].distance, math.hypot(3.97, 0.25))


def test_distinct_positions_equal_those_made_distinct_later(spark, odd):
    positions, stops = read_table(spark, odd, "vehicle_positions"), read_table(spark, odd, "stops")
    found, expected = distinct_kept_positions(positions, stops), kept_positions(positions, stops).distinct()
    assert found.count() == expected.count() and found.exceptAll(expected).isEmpty()


def test_positions_off_their_route_are_found_without_being_grouped(spark):
    shape = [("R", "s1", 1, -73.98, 40.75), ("R", "s1", 2, -73.90, 40.75)]
    places = [(1, "R", -73.94, 40.7549), (2, "R", -73.94, 40.756), (3, "R", -73.9, 41.75), (4, "none", -73.98, 40.75)]
    found = off_route(
        spark.createDataFrame(places, "seq long, route_id string, lon double, lat double"),
        spark.createDataFrame(shape, "route_id string, shape_id string, shape_pt_sequence int, s_lon double, s_lat double"))
    assert "Aggregate" not in found._jdf.queryExecution().executedPlan().toString()
    distances = {r.seq: r.distance for r in found.collect()}
    assert distances.keys() == {2, 3, 4} and distances[4] is None
    assert math.isclose(distances[2], 0.006, abs_tol=1e-9) and math.isclose(distances[3], 1.0)
