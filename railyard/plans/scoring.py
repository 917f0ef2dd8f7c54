"""Scoring queries: located and scored positions, zones, pairs, live view."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from railyard.operators import enrich, scoring, views
from railyard.operators.fact_store import FactStore
from railyard.operators.proximity import few_copies, proximity_pairs as _pairs
from railyard.operators.zones import ZoneSet, zone_geometry_report
from railyard.session import run_dir, written
from railyard.sources.tables import read_table


def _inputs(spark: SparkSession, folder: str):
    return (read_table(spark, folder, "vehicle_positions"), read_table(spark, folder, "stops"),
            read_table(spark, folder, "zones"))


def located_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Positions enriched with their stop, absent coordinates filled, unlocated rows dropped."""
    positions, stops, _ = _inputs(spark, folder)
    return enrich.located_positions(positions, stops)


def kept_rows(spark: SparkSession, folder: str) -> DataFrame:
    positions, stops, _ = _inputs(spark, folder)
    return enrich.kept_positions(positions, stops)


def distinct_kept_rows(spark: SparkSession, folder: str) -> DataFrame:
    positions, stops, _ = _inputs(spark, folder)
    return enrich.distinct_kept_positions(positions, stops)


def position_scoring(spark: SparkSession, folder: str, columns: Sequence[str] = scoring.SCORED_COLUMNS) -> DataFrame:
    """Every kept position scored by zone multiplier and earlier nearby trains."""
    positions, stops, zones = _inputs(spark, folder)
    return scoring.score_positions(positions, stops, zones, columns)


def stored_scores(spark: SparkSession, folder: str, columns: Sequence[str] = scoring.SCORED_COLUMNS) -> DataFrame:
    """``position_scoring`` computed once, for reports that read it several times."""
    return written(position_scoring(spark, folder, columns), "scores")


def unscored_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Kept positions stored without scoring, with default score, flag and status."""
    return scoring.unscored(kept_rows(spark, folder))


def staging_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Positions that break the fact table's column rules, with the first broken rule.

    They are written to a quarantine table in the run's folder and read from there.
    """
    return written(enrich.staging_rejects(read_table(spark, folder, "vehicle_positions")), "quarantined-positions")


def zone_geometry_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each zone's WKT parsed into ring count, outer vertex count and bounds."""
    return zone_geometry_report(read_table(spark, folder, "zones"))


def zone_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept position paired with every valid zone strictly containing it."""
    zones = ZoneSet(read_table(spark, folder, "zones"))
    points = kept_rows(spark, folder).select("seq", "lon", "lat").distinct()
    return zones.pairs(points).select("seq", "lon", "lat", "zone_id", "multiplier")


def proximity_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each kept position with every earlier nearby position of another train."""
    # Distinct positions give distinct pairs, so the pairs, which are many more, need no shuffle.
    kept = distinct_kept_rows(spark, folder)
    return _pairs(kept, kept).select("seq", "lon", "lat", "near_seq", "near_lon", "near_lat", "near_train_id", "distance")


def _pruned_store(spark: SparkSession, folder: str, base: str, archive: str | None = None) -> tuple[FactStore, int | None]:
    """All scored rows stored under ``base``, then what has expired at the newest arrival archived, if asked for, and deleted.

    Returns the store and that arrival.
    """
    with few_copies(spark):
        scored = position_scoring(spark, folder)
        store = FactStore(spark, f"{base}/fact", f"seq {scored.schema['seq'].dataType.simpleString()}, {scoring.SCORED_TYPES}")
        store.write(scored, 0)
    stored = store.read()
    now = None if stored is None else views.newest_batch(stored)
    if now is not None:
        store.expire(now, archive)
    return store, now


def fact_retention(spark: SparkSession, folder: str) -> DataFrame:
    """What is left in the stored fact table after the last micro-batch's pruning."""
    store, now = _pruned_store(spark, folder, run_dir(spark, "fact_retention"))
    left = None if now is None else store.read(now - views.RETENTION_S * views.SECOND_US)
    if left is None:
        return spark.createDataFrame([], store.schema).select(*scoring.SCORED_COLUMNS)
    return left.select(*scoring.SCORED_COLUMNS)


def position_archive(spark: SparkSession, folder: str) -> DataFrame:
    """What the permanent archive of expired positions holds, per hour of their event time."""
    base = run_dir(spark, "position_archive")
    archive = f"{base}/archive"
    store, _ = _pruned_store(spark, folder, base, archive)
    try:
        held = spark.read.schema(f"{store.schema}, event_hour long").parquet(archive)
    except AnalysisException:  # nothing has expired yet
        held = spark.createDataFrame([], f"{store.schema}, event_hour long")
    return held.groupBy(F.timestamp_seconds("event_hour").alias("hour_start")).agg(
        F.count("*").alias("rows"), F.countDistinct("train_id").alias("trains"), F.sum("current_score").alias("score_sum"),
        F.min("event_timestamp").alias("first_event"), F.max("event_timestamp").alias("last_event"))


def live_tracker(spark: SparkSession, folder: str) -> DataFrame:
    """Latest retained scored position of each train.

    Only rows that retention leaves are scored, since no other can be shown.
    """
    left = scoring.score_retained(kept_rows(spark, folder), ZoneSet(read_table(spark, folder, "zones")))
    return views.latest_per_key(left, "train_id", views.LIVE_COLUMNS)


def leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Top-10 live trains by current score."""
    return views.leaderboard(live_tracker(spark, folder))
