"""Map-matching queries over scored positions and route shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railyard.operators.shapes import off_route, route_shape_points, snap_to_shapes
from railyard.plans.scoring import distinct_kept_rows
from railyard.sources.tables import read_table


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_kept_rows(spark, folder).select("seq", "route_id", "lon", "lat")


def _route_points(spark: SparkSession, folder: str) -> DataFrame:
    return route_shape_points(read_table(spark, folder, "trips"), read_table(spark, folder, "shapes"))


def shape_snapping(spark: SparkSession, folder: str) -> DataFrame:
    """Each scored position snapped to the nearest point of its route's shapes."""
    return snap_to_shapes(_points(spark, folder), _route_points(spark, folder))


def off_route_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Scored positions far from every shape line of their route, or on a route without shapes."""
    return off_route(_points(spark, folder), _route_points(spark, folder))
