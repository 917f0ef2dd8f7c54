"""Stop enrichment, coordinate fallback and the fact table's column rules.

A position joins every stops row with exactly its ``current_stop_id`` (case,
spaces and Unicode matter). A coordinate that is exactly ``0.0`` means absent
and is replaced by the stop's value for that axis alone; a null coordinate
stays null. Rows without both coordinates are never stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.functions.timefn import epoch_to_timestamp

# Column width limits of the fact table (characters).
MAX_TRAIN_ID = 100
MAX_ROUTE_ID = 10
MAX_STATUS = 50
MAX_STOP_ID = 50

# Order matters: a rejected row reports the first rule it breaks.
REJECT_RULES = (
    ("null_train", lambda: F.col("train_id").isNull()),
    ("null_time", lambda: F.col("event_epoch").isNull()),
    ("train_too_long", lambda: F.length("train_id") > MAX_TRAIN_ID),
    ("route_too_long", lambda: F.length("route_id") > MAX_ROUTE_ID),
    ("status_too_long", lambda: F.length("current_status") > MAX_STATUS),
    ("stop_too_long", lambda: F.length("current_stop_id") > MAX_STOP_ID),
)


def stop_coordinates(stops: DataFrame) -> DataFrame:
    """The stops columns enrichment needs, renamed to avoid clashes."""
    return stops.select(
        F.col("stop_id").alias("_stop_id"),
        F.col("stop_lat").alias("stop_lat"),
        F.col("stop_lon").alias("stop_lon"),
    )


def join_stops(positions: DataFrame, stops: DataFrame) -> DataFrame:
    """Left equi-join of positions to stops; repeated stop ids repeat the row.

    Spark broadcasts the stops when they are small and shuffles on the stop id
    otherwise.
    """
    s = stop_coordinates(stops)
    return positions.join(s, positions["current_stop_id"] == s["_stop_id"], "left").drop("_stop_id")


def fallback(reported: Column, from_stop: Column) -> Column:
    """Per axis: exactly 0.0 takes the stop's value; anything else, null included, stays."""
    return F.when(reported == 0.0, from_stop).otherwise(reported)


def with_final_coordinates(enriched: DataFrame) -> DataFrame:
    return enriched.withColumns({
        "final_lat": fallback(F.col("latitude"), F.col("stop_lat")),
        "final_lon": fallback(F.col("longitude"), F.col("stop_lon")),
    })


def is_located() -> Column:
    return F.col("final_lat").isNotNull() & F.col("final_lon").isNotNull()


def passes_column_rules() -> Column:
    """Train and time present; widths within the fact table's limits (nulls pass widths)."""
    cond = F.lit(True)
    for _, rule in REJECT_RULES:
        cond = cond & ~F.coalesce(rule(), F.lit(False))
    return cond


def reject_reason() -> Column:
    """The first column rule a row breaks, or null when it passes."""
    expr = None
    for reason, rule in REJECT_RULES:
        cond = F.coalesce(rule(), F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def enrich(positions: DataFrame, stops: DataFrame) -> DataFrame:
    """Every position with its stop (or null stop values) and final coordinates."""
    return with_final_coordinates(join_stops(positions, stops)).withColumn(
        "event_timestamp", epoch_to_timestamp(F.col("event_epoch")))


def located_positions(positions: DataFrame, stops: DataFrame) -> DataFrame:
    """Enriched rows that end up with both coordinates, in staging layout."""
    return enrich(positions, stops).where(is_located()).select(
        "seq", "batch_ts", "train_id", "route_id", "current_status", "current_stop_id",
        "event_timestamp", "final_lat", "final_lon",
    )


def kept_positions(positions: DataFrame, stops: DataFrame) -> DataFrame:
    """Located rows that also satisfy the fact table's column rules.

    These are the rows the scorer stores. Columns: seq, batch_ts, train_id,
    route_id, current_status, current_stop_id, event_timestamp, lon, lat.
    """
    return _kept(enrich(positions, stops))


def distinct_kept_positions(positions: DataFrame, stops: DataFrame) -> DataFrame:
    """``kept_positions`` without the repetitions that come from repeated stop ids.

    Each position meets all places of its stop at once and keeps the different
    ones, so positions need no shuffle to become distinct.
    """
    places = stop_coordinates(stops).groupBy("_stop_id").agg(
        F.collect_set(F.struct("stop_lat", "stop_lon")).alias("_places"))
    nowhere = F.array(F.struct(F.lit(None).cast("double").alias("stop_lat"), F.lit(None).cast("double").alias("stop_lon")))
    final = F.transform(F.coalesce("_places", nowhere), lambda s: F.struct(
        fallback(F.col("latitude"), s["stop_lat"]).alias("lat"), fallback(F.col("longitude"), s["stop_lon"]).alias("lon")))
    d = positions.join(places, positions["current_stop_id"] == places["_stop_id"], "left").withColumn(
        "_place", F.explode(F.array_distinct(final)))
    return _kept(d.withColumns({"final_lat": F.col("_place.lat"), "final_lon": F.col("_place.lon"),
                                "event_timestamp": epoch_to_timestamp(F.col("event_epoch"))}))


def _kept(enriched: DataFrame) -> DataFrame:
    return (
        enriched
        .where(is_located() & passes_column_rules())
        .select(
            "seq", "batch_ts", "train_id", "route_id",
            F.col("final_lon").alias("lon"), F.col("final_lat").alias("lat"),
            "current_status", "current_stop_id", "event_timestamp",
        )
    )


def staging_rejects(positions: DataFrame) -> DataFrame:
    """Rows breaking a column rule, with the first broken rule as ``reason``."""
    return (
        positions.select("seq", "train_id", "route_id", "event_epoch", "current_status", "current_stop_id")
        .withColumn("reason", reject_reason())
        .where(F.col("reason").isNotNull())
        .select("seq", "reason", "train_id", "route_id")
    )


def stop_coverage(stops: DataFrame) -> DataFrame:
    """Per stop id: whether some row has a latitude, a longitude, and both."""
    return stops.groupBy(F.col("stop_id").alias("_cov_id")).agg(
        F.max(F.col("stop_lat").isNotNull()).alias("_has_lat"),
        F.max(F.col("stop_lon").isNotNull()).alias("_has_lon"),
        F.max(F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull()).alias("_has_both"),
    )


def with_located_flag(positions: DataFrame, stops: DataFrame, out: str = "located") -> DataFrame:
    """Flag positions having at least one enriched row with both coordinates.

    Uses one row per stop id, so no position is repeated.
    """
    cov = stop_coverage(stops)
    d = positions.join(cov, positions["current_stop_id"] == cov["_cov_id"], "left")
    lat0 = F.col("latitude") == 0.0
    lon0 = F.col("longitude") == 0.0
    both_present = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    flag = (
        F.when(~both_present, F.lit(False))
        .when(lat0 & lon0, F.coalesce("_has_both", F.lit(False)))
        .when(lat0, F.coalesce("_has_lat", F.lit(False)))
        .when(lon0, F.coalesce("_has_lon", F.lit(False)))
        .otherwise(F.lit(True))
    )
    return d.withColumn(out, flag).drop("_cov_id", "_has_lat", "_has_lon", "_has_both")
