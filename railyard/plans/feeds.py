"""Realtime feed queries: decoded events, quarantine, entities, cycle counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.operators import feeds, views
from railyard.operators.delivery import with_refusal
from railyard.operators.enrich import kept_positions
from railyard.operators.graph import RoundTables
from railyard.operators.scoring import score_rows
from railyard.operators.zones import ZoneSet
from railyard.session import run_dir, written
from railyard.sources.tables import read_table
from railyard.sources.topics import publish


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.classify_snapshots(read_table(spark, folder, "feed_snapshots"))


def realtime_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle events decoded from usable downloads, each with its JSON topic message.

    All four feeds land in one result (duplicates kept). Each download is
    decoded once; the run's folder keeps ``quarantine`` (downloads that cannot
    be used, with the reason) and ``cycles`` (updates per polling cycle). The
    messages are published as text files; a service gives
    ``railyard.sources.topics.publish`` the servers of its topic instead.
    """
    tables = RoundTables(spark, "realtime_feed_ingest")
    snapshots = tables.save(_classified(spark, folder), "snapshots", 0)
    tables.save(_rejected(snapshots), "quarantine", 0)
    tables.save(_cycle_counts(snapshots), "cycles", 0)
    events = feeds.vehicle_events(feeds.usable_entities(snapshots))
    events = written(events.select(
        "snapshot_id", F.col("entity_index").cast("int").alias("entity_index"), "train_id", "route_id",
        "latitude", "longitude", "current_status", "current_stop_id", "event_epoch",
        feeds.event_json(events).alias("value")), "realtime_feed_ingest")
    publish(events, path=run_dir(spark, "vehicle-topic"))
    return events


def _rejected(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "snapshot_id", "feed", "cycle", "status_code", "reason")


def snapshot_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Downloads that cannot be used, with the reason."""
    return _rejected(_classified(spark, folder))


def snapshot_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Every entity of the usable downloads with its kind and trip."""
    e = feeds.usable_entities(_classified(spark, folder))
    kind = (F.when(F.col("e.has_vehicle"), "vehicle").when(F.col("e.has_trip_update"), "trip_update")
            .when(F.col("e.has_alert"), "alert").otherwise("other"))
    return e.select(
        "snapshot_id", F.col("e.entity_index").alias("entity_index"), F.col("e.entity_id").alias("entity_id"),
        kind.alias("kind"), F.col("e.trip_id").alias("trip_id"), F.col("e.route_id").alias("route_id"), "feed_ts")


def _cycle_counts(classified: DataFrame) -> DataFrame:
    usable = F.col("reason").isNull()
    vehicles = F.when(usable, F.size(F.filter("entities", lambda e: e["has_vehicle"]))).otherwise(0)
    return classified.groupBy("cycle").agg(
        F.count(F.lit(1)).cast("int").alias("feeds_total"),
        F.sum(usable.cast("int")).cast("int").alias("feeds_ok"),
        F.sum(vehicles).cast("long").alias("vehicle_updates"),
        F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"))


def ingest_cycle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle updates per polling cycle, with downloads attempted and usable."""
    return _cycle_counts(_classified(spark, folder))


def feed_to_live_map(spark: SparkSession, folder: str) -> DataFrame:
    """Archived realtime downloads turned into the live map: each train's latest retained position.

    The job keeps its tables in one run folder: ``quarantine`` (unusable
    downloads with the reason), ``backlog`` (rows scored while the store
    refused writes) and ``fact`` (stored rows). Rows fetched after the last
    accepted write are still waiting in the backlog; retention then replaces
    the fact table by the rows that have not expired.
    """
    tables = RoundTables(spark, "feed_to_live_map")
    snapshots = tables.save(_classified(spark, folder), "snapshots", 0)
    tables.save(snapshots.where(F.col("reason").isNotNull()).drop("entities"), "quarantine", 0)
    events = feeds.vehicle_events(feeds.usable_entities(snapshots))
    positions = events.withColumn("seq", F.struct("snapshot_id", "entity_index")).withColumnRenamed(
        "fetched_at", "batch_ts")
    kept = kept_positions(positions, read_table(spark, folder, "stops"))
    scored = score_rows(kept, None, ZoneSet(read_table(spark, folder, "zones")))
    refusal = with_refusal(positions.select("batch_ts").distinct(), read_table(spark, folder, "sink_outages"))
    arrived = tables.save(scored.join(refusal, "batch_ts"), "scored", 0)
    accepted = arrived.where(~F.col("failed"))
    now = views.newest_batch(accepted)
    backlog = tables.save(arrived.where("failed"), "backlog", 0)
    delivered = accepted if now is None else accepted.unionByName(backlog.where(F.unix_micros("batch_ts") < F.lit(now)))
    fact = tables.save(delivered.repartitionByRange("batch_ts", "seq").sortWithinPartitions("batch_ts", "seq"), "fact", 0)
    served = tables.save(views.retained(fact, now), "fact", 1)
    tables.drop_before("fact", 1)
    return views.latest_per_key(served, "train_id", views.LIVE_COLUMNS)
