"""Time helpers: epoch seconds, microseconds and hour/minute floors (UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_to_timestamp(epoch_seconds: Column) -> Column:
    """Epoch seconds to a UTC timestamp, without a local-time detour."""
    return F.timestamp_seconds(epoch_seconds)


def micros(ts: Column) -> Column:
    """Timestamp to epoch microseconds (long)."""
    return F.unix_micros(ts)


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return F.date_trunc("hour", ts)


def minute_start(ts: Column) -> Column:
    """Start of the UTC minute holding ``ts``."""
    return F.date_trunc("minute", ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, microsecond precise."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1_000_000.0)


def timestamp_default(epoch_seconds: Column, fetched_at: Column) -> Column:
    """A zero or missing feed time becomes the download time, in whole seconds."""
    return F.coalesce(F.nullif(epoch_seconds, F.lit(0)), F.unix_seconds(fetched_at))
