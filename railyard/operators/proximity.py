"""Proximity self-join: earlier nearby positions of other trains.

A position ``r`` counts a stored position ``p`` when ``p`` arrived strictly
earlier (by ``(batch_ts, seq)``), belongs to another train, was reported after
``r.batch_ts - horizon`` and lies within ``radius`` degrees (planar, inclusive).

The theta join is turned into an equi-join on (grid cell, arrival bucket):

* space: cells of ``CELL`` degrees; ``r`` stays in its own cell, ``p`` is
  copied to every cell its ``radius`` box touches;
* time: buckets of ``BUCKET_S`` seconds of arrival time; ``r`` sits in the
  bucket of its ``batch_ts``; ``p`` is copied to the buckets of the arrival
  times it can still be a neighbour for, ``[p.batch_ts, p.event_ts + horizon)``,
  capped at the newest arrival (so a far-future clock cannot explode it). A
  ``p`` already stale on arrival is dropped before the shuffle.

Where the session lets a join keep a coarser distribution (``few_copies``), both
sides are dealt out by areas, ``AREA_CELLS`` cells wide and ``AREA_BUCKETS``
buckets long. Few positions lie at the edge of an area, so few are copied before
the shuffle; the copies for cells are made after it, in the task that joins them.

Every ``r`` thus meets all its neighbours in one (cell, bucket), where they are
counted as they are found: pairs are neither shuffled nor stored, so what is
moved grows with the positions, however crowded they are. Large keys, such as
stations where many positions fall back to the same stop coordinates, are split
into sub-keys in proportion to their rows (``split_keys``).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.functions.geometry import planar_distance
from railyard.session import written

RADIUS = 0.0027          # degrees, planar
HORIZON_S = 120          # a neighbour must be reported after now - 2 minutes
CELL = 0.009             # grid cell: a candidate is copied to 2.6 of them on average
BUCKET_S = 240           # arrival-time bucket
AREA_CELLS = 4           # cells along each side of an area
AREA_BUCKETS = 5         # arrival-time buckets in an area
_EPS = 1e-9              # widen the radius box against rounding

POINT_COLS = ("seq", "batch_ts", "train_id", "lon", "lat", "event_timestamp")
AREA_KEYS = ["_ax", "_ay", "_at"]
JOIN_KEYS = ["_cx", "_cy", "_tb"]

# Rows per sub-key: a join key is split into as many sub-keys as it needs.
SUB_KEY_ROWS = 20_000

# Whether a join needs its sides dealt out by all of its keys.
ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


@contextmanager
def few_copies(spark: SparkSession) -> Iterator[None]:
    """Positions that are matched and written inside the block move between machines with few copies."""
    before = spark.conf.get(ALL_KEYS)
    spark.conf.set(ALL_KEYS, "false")
    try:
        yield
    finally:
        spark.conf.set(ALL_KEYS, before)


def split_keys(r: DataFrame, p: DataFrame, keys: list[str], sub_key_rows: int) -> tuple[DataFrame, DataFrame]:
    """Add ``_part`` to both sides so that no join key holds more than its share of the work.

    A key with n rows in ``r`` gets ceil(n / sub_key_rows) parts: each row of
    ``r`` goes to one of them by a hash, each candidate to all of them, so
    every pair still meets exactly once. Only keys with more than one part are
    written to the table of parts, which Spark broadcasts if it is small.
    """
    parts = F.ceil(F.count(F.lit(1)) / F.lit(sub_key_rows))
    split = written(r.groupBy(*keys).agg(parts.alias("_parts")).where("_parts > 1"), "proximity_parts")
    r = r.join(split, keys, "left").withColumn(
        "_part", F.pmod(F.xxhash64("seq", "lon", "lat"), F.coalesce("_parts", F.lit(1)))).drop("_parts")
    p = p.join(split, keys, "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_parts", F.lit(1)) - 1))).drop("_parts")
    return r, p


def newest_arrival_us(rows: DataFrame) -> int | None:
    """Largest batch_ts of ``rows`` in epoch microseconds."""
    return rows.agg(F.max(F.unix_micros("batch_ts")).alias("m")).first()["m"]


def _with_neighbours(r_rows: DataFrame, p_rows: DataFrame, how: str, radius: float, horizon_s: int,
                     newest_us: int | None, sub_key_rows: int, match: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """``r_rows`` joined with the near_* columns of their neighbours, and the keys that hold all of a row's."""
    if newest_us is None:
        newest_us = newest_arrival_us(r_rows) or 0
    second = 1_000_000
    bucket = lambda us: F.floor(us / F.lit(BUCKET_S * second))
    reach = radius + _EPS
    p = p_rows.select(
        F.col("seq").alias("near_seq"), F.col("batch_ts").alias("near_batch_ts"), F.col("train_id").alias("near_train_id"),
        F.col("lon").alias("near_lon"), F.col("lat").alias("near_lat"),
        (F.unix_micros("event_timestamp") + horizon_s * second).alias("near_until"),
        (F.col("weight") if "weight" in p_rows.columns else F.lit(1)).cast("long").alias("near_weight"), *match)
    by_area = r_rows.sparkSession.conf.get(ALL_KEYS) == "false"
    # For each join key its area, how many of it an area has, its value for r, and the first and last that p reaches.
    places = [("_tb", "_at", AREA_BUCKETS, bucket(F.unix_micros("batch_ts")), bucket(F.unix_micros("near_batch_ts")),
               bucket(F.least(F.col("near_until") - 1, F.lit(newest_us))))]
    for key, area, axis in (("_cx", "_ax", "lon"), ("_cy", "_ay", "lat")):
        near = F.col(f"near_{axis}")
        places.append((key, area, AREA_CELLS, F.floor(F.col(axis) / CELL), F.floor((near - reach) / CELL),
                       F.floor((near + reach) / CELL)))
    r, p = r_rows, p.where(places[0][5] >= places[0][4])
    for key, area, size, own, first, last in places:
        name, size = (area, size) if by_area else (key, 1)
        r = r.withColumn(name, F.floor(own / size))
        p = p.withColumn(name, F.explode(F.sequence(F.floor(first / size), F.floor(last / size))))
    keys = [*(AREA_KEYS if by_area else JOIN_KEYS), *match]
    r, p = split_keys(r, p, keys, sub_key_rows)
    keys.append("_part")
    if by_area:
        r, p = r.repartition(*keys), p.repartition(*keys)
        for key, area, size, own, first, last in places:
            start = F.col(area) * size
            r = r.withColumn(key, own)
            p = p.withColumn(key, F.explode(F.sequence(F.greatest(first, start), F.least(last, start + size - 1))))
        keys += JOIN_KEYS
    p = p.withColumnsRenamed({k: f"near{k}" if k.startswith("_") else f"near_{k}" for k in keys})
    earlier = (F.col("near_batch_ts") < F.col("batch_ts")) | (
        (F.col("near_batch_ts") == F.col("batch_ts")) & (F.col("near_seq") < F.col("seq")))
    near = planar_distance(F.col("lon"), F.col("lat"), F.col("near_lon"), F.col("near_lat")) <= F.lit(radius)
    meets = earlier & (F.col("near_train_id") != F.col("train_id")) & (
        F.col("near_until") > F.unix_micros("batch_ts")) & near
    for k in keys:
        meets &= F.col(k) == F.col(f"near{k}" if k.startswith("_") else f"near_{k}")
    return r.join(p, meets, how), keys


def proximity_pairs(r_rows: DataFrame, p_rows: DataFrame, radius: float = RADIUS,
                    horizon_s: int = HORIZON_S, newest_us: int | None = None,
                    sub_key_rows: int = SUB_KEY_ROWS, match: Sequence[str] = ()) -> DataFrame:
    """All (r, p) pairs where p counts toward r's proximity score.

    Columns: seq, lon, lat, train_id, batch_ts (of r) and near_seq, near_lon,
    near_lat, near_train_id, near_batch_ts, near_weight, distance (of p).
    ``near_weight`` is p's ``weight`` column (its multiplicity) when present,
    else 1. Rows repeated in the inputs give repeated pairs. Columns named in
    ``match`` must be equal on both sides; they join the keys and the result.
    """
    pairs, _ = _with_neighbours(r_rows.select("seq", "batch_ts", "train_id", "lon", "lat", *match), p_rows, "inner", radius,
                                horizon_s, newest_us, sub_key_rows, match)
    distance = planar_distance(F.col("lon"), F.col("lat"), F.col("near_lon"), F.col("near_lat"))
    return pairs.select("seq", "lon", "lat", "train_id", "batch_ts", "near_seq", "near_lon", "near_lat", "near_train_id",
                        "near_batch_ts", "near_weight", distance.alias("distance"), *match)


def with_proximity_count(rows: DataFrame, stored: DataFrame, radius: float = RADIUS, horizon_s: int = HORIZON_S,
                         sub_key_rows: int = SUB_KEY_ROWS) -> DataFrame:
    """``rows`` with ``proximity_count``, the number of rows in ``stored`` that count toward their score.

    A stored row counts ``weight`` times if it has that column. Repeated rows
    are kept, each with its count.
    """
    # The number tells repeated rows apart; rows and join share their keys, so the counts need no further shuffle.
    found, keys = _with_neighbours(rows.withColumn("_row", F.monotonically_increasing_id()), stored, "left", radius,
                                   horizon_s, None, sub_key_rows, ())
    return found.groupBy(*keys, "_row", *rows.columns).agg(
        F.coalesce(F.sum("near_weight"), F.lit(0)).cast("long").alias("proximity_count")).drop(*keys, "_row")


def proximity_counts(r_points: DataFrame, p_points: DataFrame, radius: float = RADIUS,
                     horizon_s: int = HORIZON_S) -> DataFrame:
    """Counting neighbours per (seq, lon, lat) of ``r_points`` that has any."""
    return with_proximity_count(r_points, p_points, radius, horizon_s).where("proximity_count > 0").select(
        "seq", "lon", "lat", "proximity_count")
