"""Position scoring: zone multiplier and proximity count per stored position.

score = (10 + 50 * proximity_count) * multiplier, per row (not cumulative);
the crowding flag (stored in ``in_zone``) is proximity_count >= 2. A stored
row also carries ``potato_status = 'SAFE'`` and ``processed_at = batch_ts``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.operators.enrich import kept_positions
from railyard.operators.proximity import HORIZON_S, with_proximity_count
from railyard.operators.views import SECOND_US, retained
from railyard.operators.zones import ZoneSet

BASE_POINTS = 10
POINTS_PER_NEIGHBOUR = 50
CROWDED_AT = 2

# Types of the scored columns besides seq.
SCORED_TYPES = (
    "batch_ts timestamp, train_id string, route_id string, lon double, lat double, current_status string, "
    "current_stop_id string, event_timestamp timestamp, multiplier int, proximity_count long, current_score long, "
    "in_zone boolean, potato_status string, processed_at timestamp"
)
SCORED_COLUMNS = (
    "seq", "batch_ts", "train_id", "route_id", "lon", "lat", "current_status", "current_stop_id",
    "event_timestamp", "multiplier", "proximity_count", "current_score", "in_zone",
    "potato_status", "processed_at",
)


def with_score(rows: DataFrame) -> DataFrame:
    """Add current_score, in_zone, potato_status and processed_at from count and multiplier."""
    count = F.col("proximity_count")
    return rows.withColumns({
        "current_score": ((F.lit(BASE_POINTS) + F.lit(POINTS_PER_NEIGHBOUR) * count) * F.col("multiplier")).cast("long"),
        "in_zone": count >= CROWDED_AT,
        "potato_status": F.lit("SAFE"),
        "processed_at": F.col("batch_ts"),
    })


KEPT_COLUMNS = (
    "seq", "batch_ts", "train_id", "route_id", "lon", "lat",
    "current_status", "current_stop_id", "event_timestamp",
)


def collapse(kept: DataFrame) -> DataFrame:
    """Distinct (seq, lon, lat) with ``weight``, the number of kept rows sharing them.

    A stop id repeated in stops repeats a position; copies with equal
    coordinates are equal in every stored column.
    """
    # Every other column is determined by seq, so grouping by all of them is the
    # same grouping; it keeps the aggregate a hash aggregate.
    return kept.groupBy(*KEPT_COLUMNS).agg(F.count(F.lit(1)).alias("weight"))


def score_rows(new_rows: DataFrame, history: DataFrame | None, zones: ZoneSet) -> DataFrame:
    """Score ``new_rows`` (kept positions) against ``history`` plus themselves.

    ``history`` holds stored rows that arrived before every new row (None for
    a whole-table run). Result columns are ``SCORED_COLUMNS``, one row per
    kept row.
    """
    rows = new_rows.select(*KEPT_COLUMNS)
    return score_against(rows, rows if history is None else history.select(*KEPT_COLUMNS).unionByName(rows), zones)


# What finding a row's neighbours takes.
_PLACED = ("seq", "batch_ts", "train_id", "lon", "lat")


def score_against(rows: DataFrame, candidates: DataFrame, zones: ZoneSet,
                  columns: Sequence[str] = SCORED_COLUMNS) -> DataFrame:
    """Score kept ``rows`` by their zones and their earlier neighbours among ``candidates``.

    Only what the wanted ``columns`` need travels with the rows.
    """
    rows = rows.select(*[c for c in KEPT_COLUMNS if c in columns or c in _PLACED])
    return with_score(zones.with_multiplier(with_proximity_count(rows, candidates))).select(*columns)


def score_positions(positions: DataFrame, stops: DataFrame, zones: DataFrame,
                    columns: Sequence[str] = SCORED_COLUMNS) -> DataFrame:
    """Score every kept vehicle position against all earlier ones (whole table)."""
    kept = kept_positions(positions, stops)
    return score_against(kept, kept, ZoneSet(zones), columns)


def score_retained(kept: DataFrame, zones: ZoneSet) -> DataFrame:
    """Score only the kept rows that retention leaves in the table.

    Their neighbours come from all kept rows, but none reported more than the
    proximity horizon before the earliest retained arrival can count.
    """
    rows = retained(kept)
    first = rows.agg(F.min(F.unix_micros("batch_ts"))).first()[0]
    near = kept if first is None else kept.where(
        F.unix_micros("event_timestamp") > F.lit(first - HORIZON_S * SECOND_US))
    return score_against(rows, near, zones)


def unscored(kept: DataFrame) -> DataFrame:
    """Kept rows stored without scoring: score 0, no flag, status SAFE."""
    return kept.select(
        "seq", "train_id", "route_id", "lon", "lat", "current_status", "current_stop_id", "event_timestamp",
        F.lit("SAFE").alias("potato_status"), F.lit(0).cast("int").alias("current_score"),
        F.lit(False).alias("in_zone"), F.col("batch_ts").alias("processed_at"),
    )
