"""Builders for small hand-made inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

POSITION_SCHEMA = (
    "seq long, batch_s long, train_id string, route_id string, latitude double, longitude double, "
    "current_status string, current_stop_id string, event_epoch long"
)
STOP_SCHEMA = "stop_id string, stop_name string, stop_lat double, stop_lon double, location_type int, parent_station string"
ZONE_SCHEMA = "zone_id int, zone_name string, multiplier int, geom string"
ORIGIN = 1_772_400_000


def positions(spark, rows):
    """Rows of (seq, batch_s, train, route, lat, lon, status, stop, event_s); seconds from ORIGIN."""
    shifted = [
        (r[0], ORIGIN + r[1], *r[2:8], None if r[8] is None else ORIGIN + r[8]) for r in rows
    ]
    df = spark.createDataFrame(shifted, POSITION_SCHEMA)
    return df.withColumn("batch_ts", F.timestamp_seconds("batch_s")).drop("batch_s").select(
        "seq", "batch_ts", "train_id", "route_id", "latitude", "longitude", "current_status",
        "current_stop_id", "event_epoch")


def stops(spark, rows=()):
    return spark.createDataFrame(list(rows), STOP_SCHEMA)


def zones(spark, rows):
    return spark.createDataFrame(list(rows), ZONE_SCHEMA)


ZONE_ONE = (1, "Zone one", 3,
            "POLYGON((-73.992 40.750, -73.972 40.750, -73.972 40.765, -73.992 40.765, -73.992 40.750))")
