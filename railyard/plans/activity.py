"""Reports over raw vehicle positions: activity, lateness, re-sends, gaps, stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.functions.timefn import epoch_to_timestamp, hour_start
from railyard.operators import enrich
from railyard.operators.ordered import hour_chunk_of_epoch, hour_chunk_of_ts, with_previous
from railyard.sources.tables import read_table

ON_TIME_S = 120
RETAINED_S = 600


def _positions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vehicle_positions")


def _lag_s():
    """Arrival minus report time in seconds (double, microsecond precise)."""
    return (F.unix_micros("batch_ts") - F.col("event_epoch") * F.lit(1_000_000)).cast("double") / F.lit(1e6)


def route_hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct trains, located rows and stopped rows per route and arrival hour."""
    pos = enrich.with_located_flag(_positions(spark, folder), read_table(spark, folder, "stops"))
    return pos.groupBy("route_id", hour_start(F.col("batch_ts")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("train_id").alias("trains"),
        F.sum(F.col("located").cast("long")).alias("located"),
        F.sum(F.coalesce((F.col("current_status") == "STOPPED_AT").cast("long"), F.lit(0))).alias("stopped"),
    )


# HLL sketch precision: lg_k = 14 gives about 0.8% relative standard error;
# small sets stay in the sketch's exact list mode.
HLL_LG_K = 14


def approx_distinct_trains(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trains per route and event hour from mergeable HLL sketches."""
    pos = _positions(spark, folder).where(F.col("event_epoch").isNotNull())
    # The sketch ignores empty strings, so every id gets a one-character prefix.
    keyed = F.when(F.col("train_id").isNotNull(), F.concat(F.lit("#"), F.col("train_id")))
    return pos.groupBy("route_id", hour_start(epoch_to_timestamp(F.col("event_epoch"))).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(keyed, HLL_LG_K)).cast("double").alias("approx_trains"),
    )


def arrival_lag_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival lag per route."""
    pos = _positions(spark, folder).where(F.col("event_epoch").isNotNull()).withColumn("lag", _lag_s())
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], 10_000)
    return pos.groupBy("route_id").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "route_id", "rows", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p90_s"), F.col("_q")[2].alias("p99_s"))


def lateness_class():
    lag = _lag_s()
    return (F.when(lag < 0, "ahead").when(lag <= ON_TIME_S, "on_time")
            .when(lag <= RETAINED_S, "late").otherwise("expired"))


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, trains and largest lag per route and lateness class."""
    pos = _positions(spark, folder).where(F.col("event_epoch").isNotNull())
    return pos.groupBy("route_id", lateness_class().alias("lateness")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("train_id").alias("trains"),
        F.max(_lag_s()).alias("max_lag_s"))


_RESEND_COLUMNS = ("route_id", "latitude", "longitude", "current_status", "current_stop_id", "event_epoch")


def duplicate_update_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per train: updates, unchanged re-sends of the previous update, longest re-send run."""
    from railyard.operators.ordered import runs

    pos = _positions(spark, folder).where(F.col("train_id").isNotNull()).select(
        "train_id", "batch_ts", "seq", *_RESEND_COLUMNS)
    order = ["batch_ts", "seq"]
    chunk = hour_chunk_of_ts(F.col("batch_ts"))
    d = with_previous(pos, ["train_id"], order, chunk, list(_RESEND_COLUMNS))
    same = F.col("has_prev")
    for c in _RESEND_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    d = d.withColumn("resend", same).drop(*[f"prev_{c}" for c in _RESEND_COLUMNS], "has_prev")
    totals = d.groupBy("train_id").agg(
        F.count(F.lit(1)).alias("updates"), F.sum(F.col("resend").cast("long")).alias("resends"))
    # A run of re-sends plus the row before it; its length is resends in the run + 1.
    streaks = runs(d, ["train_id"], order, chunk, F.col("resend"))
    longest = streaks.groupBy("train_id", "run_index").agg(F.count(F.lit(1)).alias("n")).groupBy(
        "train_id").agg((F.max("n") + 1).alias("longest_run"))
    return totals.join(longest, "train_id", "left").select(
        "train_id", "updates", "resends", F.coalesce("longest_run", F.lit(1)).cast("long").alias("longest_run"))


def train_route_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Trains reporting two or more distinct routes."""
    pos = _positions(spark, folder).where(F.col("train_id").isNotNull() & F.col("route_id").isNotNull())
    return pos.groupBy("train_id").agg(
        F.array_sort(F.collect_set("route_id")).alias("routes"), F.count(F.lit(1)).alias("rows"),
    ).where(F.size("routes") >= 2)


def train_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """First and last report per train and the longest silence between distinct report times."""
    times = (_positions(spark, folder)
             .where(F.col("train_id").isNotNull() & F.col("event_epoch").isNotNull())
             .select("train_id", "event_epoch").distinct())
    d = with_previous(times, ["train_id"], ["event_epoch"], hour_chunk_of_epoch(F.col("event_epoch")), ["event_epoch"])
    return d.groupBy("train_id").agg(
        epoch_to_timestamp(F.min("event_epoch")).alias("first_event"),
        epoch_to_timestamp(F.max("event_epoch")).alias("last_event"),
        F.count(F.lit(1)).alias("distinct_events"),
        F.max(F.col("event_epoch") - F.col("prev_event_epoch")).alias("max_gap_s"),
    )


def _known_stop_ids(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stops").select(F.col("stop_id").alias("_known")).distinct()


def busiest_stops(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k known stops where the most distinct trains were reported stopped."""
    pos = _positions(spark, folder).where(
        (F.col("current_status") == "STOPPED_AT") & F.col("train_id").isNotNull())
    known = _known_stop_ids(spark, folder)
    at_known = pos.join(known, pos["current_stop_id"] == known["_known"], "left_semi")
    per_stop = at_known.groupBy("current_stop_id").agg(
        F.countDistinct("train_id").alias("trains"), F.count(F.lit(1)).alias("rows"))
    top = per_stop.orderBy(F.col("trains").desc(), F.col("rows").desc(), F.col("current_stop_id").asc()).limit(k)
    from pyspark.sql import Window
    w = Window.orderBy(F.col("trains").desc(), F.col("rows").desc(), F.col("current_stop_id").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", "current_stop_id", "trains", "rows")


HEAVY_SHARE = 0.01


def approx_heavy_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Stop ids carrying at least 1% of the reports with a stop id.

    Counts are exact: a grouped count with map-side combining costs one scan
    and a shuffle of one row per stop id per task, well inside the allowed error.
    """
    pos = _positions(spark, folder).where(F.col("current_stop_id").isNotNull())
    counts = pos.groupBy("current_stop_id").agg(F.count(F.lit(1)).alias("n"))
    total = pos.count()
    return counts.where(F.col("n") >= F.lit(HEAVY_SHARE * total)).select(
        "current_stop_id", F.col("n").cast("double").alias("est_rows"))


def fallback_report(spark: SparkSession, folder: str) -> DataFrame:
    """How positions got their coordinates, per route: reported, filled, or lost."""
    e = enrich.enrich(_positions(spark, folder), read_table(spark, folder, "stops"))
    lat0 = F.coalesce(F.col("latitude") == 0.0, F.lit(False))
    lon0 = F.coalesce(F.col("longitude") == 0.0, F.lit(False))
    source = (F.when(~enrich.is_located(), "lost").when(lat0 & lon0, "filled_both")
              .when(lat0 | lon0, "filled_one").otherwise("reported"))
    return e.groupBy("route_id", source.alias("source")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("train_id").alias("trains"))


def micro_batch_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch: rows, located, rejected, late, very late and ahead-of-arrival rows."""
    pos = enrich.with_located_flag(_positions(spark, folder), read_table(spark, folder, "stops"))
    lag_us = F.unix_micros("batch_ts") - F.col("event_epoch") * F.lit(1_000_000)

    def count_if(cond):
        return F.sum(F.coalesce(cond, F.lit(False)).cast("long"))

    return pos.groupBy("batch_ts").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(F.col("located")).alias("located"),
        count_if(enrich.reject_reason().isNotNull()).alias("rejected"),
        count_if(lag_us > ON_TIME_S * 1_000_000).alias("late"),
        count_if(lag_us > RETAINED_S * 1_000_000).alias("very_late"),
        count_if(lag_us < 0).alias("ahead"),
    )
