"""Realtime feed snapshots: status, decoding, entities and flat vehicle events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.sources.gtfs_realtime import DECODED_DDL, decode_batches

SNAPSHOT_TYPES = {"snapshot_id": "long", "feed": "string", "cycle": "long", "fetched_at": "timestamp", "status_code": "int"}
SNAPSHOT_COLUMNS = tuple(SNAPSHOT_TYPES)
# Vehicle stop status codes of the GTFS-Realtime schema; absent means IN_TRANSIT_TO.
STATUS_NAMES = {0: "INCOMING_AT", 1: "STOPPED_AT", 2: "IN_TRANSIT_TO"}


def status_name(code: Column) -> Column:
    """Stop status name for a code; absent or unknown codes read as IN_TRANSIT_TO."""
    return F.when(code == 0, "INCOMING_AT").when(code == 1, "STOPPED_AT").otherwise("IN_TRANSIT_TO")


def classify_snapshots(snapshots: DataFrame) -> DataFrame:
    """Every snapshot with ``reason`` (null when usable), ``feed_ts`` and decoded ``entities``.

    One scan: only HTTP-200 bodies are handed to the decoder, the others arrive there as null.
    Tables whose writer chose other widths for the numbers are read alike: the
    decoder passes the columns on as they are, and Spark takes them only in the
    types that are declared.
    """
    unusable = F.when(F.coalesce(F.col("status_code") != 200, F.lit(True)), "http_status").when(
        F.col("content").isNull() | (F.length("content") == 0), "empty")
    checked = snapshots.select(
        *[F.col(name).cast(kind).alias(name) for name, kind in SNAPSHOT_TYPES.items()], unusable.alias("unusable"),
        F.when(unusable.isNull(), F.col("content")).cast("binary").alias("content"))
    schema = ", ".join([*map(" ".join, SNAPSHOT_TYPES.items()), "unusable string", DECODED_DDL])
    return checked.mapInArrow(decode_batches, schema).select(
        *SNAPSHOT_COLUMNS, F.coalesce("unusable", F.when(~F.col("decoded"), "undecodable")).alias("reason"),
        "feed_ts", "entities")


def usable_entities(classified: DataFrame) -> DataFrame:
    """One row per entity of a usable snapshot, with the snapshot's columns."""
    return classified.where(F.col("reason").isNull()).select(
        *SNAPSHOT_COLUMNS, "feed_ts", F.explode("entities").alias("e"))


def vehicle_events(entities: DataFrame) -> DataFrame:
    """Flat vehicle events: '' for absent ids, 0.0 for absent coordinates, fetch time for absent time."""
    v = entities.where(F.col("e.has_vehicle"))
    ts = F.col("e.vehicle_timestamp")
    return v.select(
        "snapshot_id", "feed", "cycle", "fetched_at",
        F.col("e.entity_index").alias("entity_index"),
        F.coalesce(F.col("e.trip_id"), F.lit("")).alias("train_id"),
        F.coalesce(F.col("e.route_id"), F.lit("")).alias("route_id"),
        F.coalesce(F.col("e.latitude"), F.lit(0.0)).alias("latitude"),
        F.coalesce(F.col("e.longitude"), F.lit(0.0)).alias("longitude"),
        status_name(F.col("e.current_status")).alias("current_status"),
        F.coalesce(F.col("e.stop_id"), F.lit("")).alias("current_stop_id"),
        F.when(ts.isNull() | (ts == 0), F.unix_seconds("fetched_at")).otherwise(ts).alias("event_epoch"),
    )


def event_json(events: DataFrame) -> Column:
    """The topic message for an event: a JSON object with exactly the seven event keys."""
    return F.to_json(F.struct(
        "train_id", "route_id", "latitude", "longitude", "current_status", "current_stop_id",
        F.col("event_epoch").alias("timestamp"),
    ), {"ignoreNullFields": "false"})
