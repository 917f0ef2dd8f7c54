"""Places for reports that arrive without usable coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.functions.text import normalized_id
from railyard.operators.enrich import fallback
from railyard.operators.ordered import hour_chunk_of_epoch, with_next_value
from railyard.plans.service import MAX_INTERPOLATED_GAP_S, train_points
from railyard.plans.stops import stop_position_clustering
from railyard.session import written
from railyard.sources.tables import read_table


def stop_places(ids: DataFrame, stops: DataFrame, clusters: DataFrame) -> DataFrame:
    """What is known about the place of each of ``ids`` (current_stop_id).

    ``own``: coordinates of the stops with exactly this id, null for each
    missing one; ``alike``: of a stop whose normalised id is the same;
    ``learned``: where trains mostly stop, for known stops.
    """
    place = F.struct(F.col("stop_lat").alias("latitude"), F.col("stop_lon").alias("longitude"))
    own = stops.groupBy(F.col("stop_id").alias("current_stop_id")).agg(F.collect_set(place).alias("own"))
    alike = stops.where("stop_lat <> 0 AND stop_lon <> 0").withColumn("norm", normalized_id("stop_id")).where(
        "norm <> ''").groupBy("norm").agg(F.min(place).alias("alike"))
    learned = clusters.where("cluster_rank = 1").join(stops, "stop_id", "left_semi").select(
        F.col("stop_id").alias("current_stop_id"),
        F.struct(F.col("inferred_lat").alias("latitude"), F.col("inferred_lon").alias("longitude")).alias("learned"))
    return ids.withColumn("norm", normalized_id("current_stop_id")).join(alike, "norm", "left").drop("norm").join(
        own, "current_stop_id", "left").join(learned, "current_stop_id", "left")


def places_between(positions: DataFrame) -> DataFrame:
    """Each train's place at its reports' event times, as ``between``: reported, or interpolated over short gaps."""
    keys = ["train_id", "event_epoch"]
    times = positions.where(F.col("train_id").isNotNull() & F.col("event_epoch").isNotNull()).select(*keys).distinct()
    known = times.join(train_points(positions).withColumn(
        "point", F.struct("event_epoch", "latitude", "longitude")).select(*keys, "point"), keys, "left")
    hour = hour_chunk_of_epoch(F.col("event_epoch"))
    after = with_next_value(known, ["train_id"], ["event_epoch"], hour, "point", "after")
    both = with_next_value(after.withColumn("back", -F.col("event_epoch")), ["train_id"], ["back"], -hour, "point", "before")
    start, end = F.col("before.event_epoch"), F.col("after.event_epoch")
    share = F.when(end > start, (F.col("event_epoch") - start) / (end - start)).otherwise(F.lit(0.0))

    def on_the_way(axis: str):
        return (F.col(f"before.{axis}") + (F.col(f"after.{axis}") - F.col(f"before.{axis}")) * share).alias(axis)

    return both.where(end - start <= MAX_INTERPOLATED_GAP_S).select(
        *keys, F.struct(on_the_way("latitude"), on_the_way("longitude")).alias("between"))


def position_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Every report with the best place that can be found for it, and where that comes from.

    Sources in order: 'located' (reported, or filled from the stop as the map
    does), 'stop' (a stop whose id differs only in case, width or white space),
    'learned' (where trains mostly stop for that id), 'between' (interpolated
    between the train's other reports) and 'lost'.
    """
    positions = read_table(spark, folder, "vehicle_positions").select(
        "seq", "batch_ts", "train_id", "event_epoch", "latitude", "longitude", "current_stop_id")
    stops = read_table(spark, folder, "stops").select("stop_id", "stop_lat", "stop_lon")
    ids = positions.where("current_stop_id <> ''").select("current_stop_id").distinct()
    known = written(stop_places(ids, stops, stop_position_clustering(spark, folder)), "stop-places")
    unknown = F.array(F.struct(F.lit(None).cast("double").alias("latitude"), F.lit(None).cast("double").alias("longitude")))
    filled = F.transform(F.coalesce("own", unknown), lambda p: F.struct(
        fallback(F.col("latitude"), p["latitude"]).alias("latitude"),
        fallback(F.col("longitude"), p["longitude"]).alias("longitude")))
    located = F.array_min(F.filter(filled, lambda p: (p["latitude"] != 0.0) & (p["longitude"] != 0.0)))
    placed = written(positions.join(known, "current_stop_id", "left").select(
        "seq", "train_id", "event_epoch", located.alias("located"), F.col("alike").alias("stop"), "learned"), "placed-reports")
    sources = ("located", "stop", "learned", "between")
    named = placed.join(places_between(positions), ["train_id", "event_epoch"], "left")
    source = F.coalesce(*[F.when(F.col(s).isNotNull(), F.lit(s)) for s in sources], F.lit("lost"))
    return named.select("seq", F.coalesce(*sources).alias("place"), source.alias("source")).select(
        "seq", "place.latitude", "place.longitude", "source")
