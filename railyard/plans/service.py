"""Service reports for riders and operators: delays per route, train places by minute, earliest arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.functions.timefn import epoch_to_timestamp
from railyard.operators.enrich import MAX_TRAIN_ID
from railyard.operators.graph import earliest_arrivals
from railyard.operators.ordered import hour_chunk_of_epoch, with_previous
from railyard.operators.quantiles import exact_quantile
from railyard.plans.network import busiest_stop
from railyard.plans.trains import dwells
from railyard.sources.tables import read_table

MAX_INTERPOLATED_GAP_S = 300
MINUTE_S = 60


def route_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Median arrival delay and median dwell length per route and hour of the event time.

    A dwell belongs to the route of its first report and the hour of its
    arrival. Routes are taken as reported; a null route is a group of its own.
    """
    reports = read_table(spark, folder, "vehicle_positions").where(F.col("event_epoch").isNotNull())
    keys = ["route_id", "hour"]
    lag = reports.select(
        "route_id", F.floor(F.col("event_epoch") / 3600).alias("hour"),
        (F.unix_micros("batch_ts") - F.col("event_epoch") * 1_000_000).alias("lag_us"))
    stays = dwells(reports.where(F.col("train_id").isNotNull())).select(
        "route_id", F.floor(F.col("arrive_epoch") / 3600).alias("hour"),
        (F.col("depart_epoch") - F.col("arrive_epoch")).alias("dwell_s"))
    parts = [
        lag.groupBy(*keys).agg(F.count(F.lit(1)).alias("reports")),
        exact_quantile(lag, keys, "lag_us", "median_lag_us", width=60_000_000),
        stays.groupBy(*keys).agg(F.count(F.lit(1)).alias("dwells")),
        exact_quantile(stays, keys, "dwell_s", "median_dwell_s", width=3600),
    ]
    # One row per group and part, brought together by grouping, which treats null routes as equal.
    columns = ["reports", "median_lag_us", "dwells", "median_dwell_s"]
    stacked = None
    for part, column in zip(parts, columns):
        row = part.select(*keys, *[(F.col(c) if c == column else F.lit(None)).cast("long").alias(c) for c in columns])
        stacked = row if stacked is None else stacked.unionByName(row)
    out = stacked.groupBy(*keys).agg(*[F.max(c).alias(c) for c in columns])
    return out.select(
        "route_id", epoch_to_timestamp(F.col("hour") * 3600).alias("hour_start"), "reports",
        (F.col("median_lag_us") / 1_000_000).alias("median_lag_s"),
        F.coalesce("dwells", F.lit(0).cast("long")).alias("dwells"), "median_dwell_s")


def train_points(positions: DataFrame) -> DataFrame:
    """Each train's reported places, one per event time: the latest to arrive."""
    usable = (F.length("train_id").between(1, MAX_TRAIN_ID) & F.col("event_epoch").isNotNull()
              & (F.col("latitude") != 0.0) & (F.col("longitude") != 0.0))
    latest = F.max(F.struct("batch_ts", "seq", "latitude", "longitude")).alias("p")
    return positions.where(usable).groupBy("train_id", "event_epoch").agg(latest).select(
        "train_id", "event_epoch", "p.latitude", "p.longitude")


def train_positions_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Each train's place at every full minute, interpolated between reports at most 300 seconds apart."""
    points = train_points(read_table(spark, folder, "vehicle_positions"))
    legs = with_previous(points, ["train_id"], ["event_epoch"], hour_chunk_of_epoch(F.col("event_epoch")),
                         ["event_epoch", "latitude", "longitude"])
    start, end = F.col("prev_event_epoch"), F.col("event_epoch")
    exact = points.where(F.pmod("event_epoch", F.lit(MINUTE_S)) == 0).select(
        "train_id", F.col("event_epoch").alias("minute"), "latitude", "longitude", F.lit(False).alias("interpolated"))
    # Full minutes strictly between two neighbouring points.
    first = (F.floor(start / MINUTE_S) + 1) * MINUTE_S
    last = (F.ceil(end / MINUTE_S) - 1) * MINUTE_S
    between = legs.where(F.col("has_prev") & (end - start <= MAX_INTERPOLATED_GAP_S) & (first <= last)).withColumn(
        "minute", F.explode(F.sequence(first, last, F.lit(MINUTE_S).cast("long"))))
    share = (F.col("minute") - start) / (end - start)

    def at_minute(axis: str):
        return (F.col(f"prev_{axis}") + (F.col(axis) - F.col(f"prev_{axis}")) * share).alias(axis)

    filled = between.select("train_id", "minute", at_minute("latitude"), at_minute("longitude"),
                            F.lit(True).alias("interpolated"))
    return exact.unionByName(filled).select(
        "train_id", epoch_to_timestamp(F.col("minute")).alias("minute_start"), "latitude", "longitude", "interpolated")


def earliest_stop_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """How soon a rider starting at the busiest stop could have reached every other stop.

    The rider sets out at the first arrival time in the data, boards any
    observed dwell that departs at or after their own time, alights at a later
    dwell of that train, and walks transfers and station-platform links.
    """
    positions = read_table(spark, folder, "vehicle_positions")
    source = busiest_stop(positions)
    if source is None:
        return spark.createDataFrame([], "stop_id string, earliest_arrival timestamp, travel_s long")
    start = positions.agg(F.floor(F.unix_micros(F.min("batch_ts")) / 1_000_000)).first()[0]
    stops = read_table(spark, folder, "stops")
    reports = positions.where(F.length("train_id").between(1, MAX_TRAIN_ID) & F.col("event_epoch").isNotNull())
    calls = dwells(reports).join(stops.select(F.col("stop_id").alias("current_stop_id")).distinct(),
                                 "current_stop_id", "left_semi").select(
        F.col("current_stop_id").alias("stop_id"), "train_id", F.col("run_index").alias("call"),
        F.col("arrive_epoch").alias("arrive"), F.col("depart_epoch").alias("depart"))
    transfers = read_table(spark, folder, "transfers").select(
        F.col("from_stop_id").alias("src"), F.col("to_stop_id").alias("dst"),
        F.greatest(F.coalesce("min_transfer_time", F.lit(0)), F.lit(0)).cast("long").alias("walk_s"))
    parents = stops.where(F.col("parent_station").isNotNull())
    links = parents.select(F.col("stop_id").alias("src"), F.col("parent_station").alias("dst"),
                           F.lit(0).cast("long").alias("walk_s"))
    back = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "walk_s")
    walks = transfers.unionByName(links).unionByName(back).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull()).groupBy("src", "dst").agg(F.min("walk_s").alias("walk_s"))
    reached = earliest_arrivals(calls, walks, source, start)
    return reached.select("stop_id", epoch_to_timestamp(F.col("at")).alias("earliest_arrival"),
                          (F.col("at") - F.lit(start)).alias("travel_s"))
