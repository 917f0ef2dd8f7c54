"""Named Parquet tables of a dataset folder.

Each table lives at ``<folder>/<name>.parquet``. Readers return the whole
table; callers select columns so Catalyst prunes the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRANSIT_TABLES = (
    "vehicle_positions", "feed_messages", "feed_snapshots", "spool_entries",
    "stops", "routes", "trips", "shapes", "transfers", "zones", "sink_outages",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy accessors for the transit tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TRANSIT_TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)


def table_stream_path(folder: str, name: str) -> str:
    """A path a file stream can watch for one named table.

    File streams need a folder or a glob; this glob matches exactly the
    table's Parquet file (or folder), and files added under the same name.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"
