"""Realtime feed downloads kept as files, one per download."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# <feed>/<polling cycle>/<download id>_<HTTP status>_<fetch time in epoch microseconds>.pb
_NAME = r"([^/]+)/([0-9]+)/([0-9]+)_([0-9]+)_([0-9]+)\.pb$"


def downloaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """The downloads under ``folder`` in the columns of the feed_snapshots table.

    Files are named ``<feed>/<cycle>/<snapshot_id>_<status_code>_<fetched_at in
    epoch microseconds>.pb``; files with other names are ignored. Spark skips
    empty files, so a download without a body is kept as a single line break.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option(
        "pathGlobFilter", "*.pb").load(folder).where(F.col("path").rlike(_NAME))

    def part(i: int, kind: str):
        return F.regexp_extract("path", _NAME, i).cast(kind)

    return files.select(
        part(3, "long").alias("snapshot_id"), part(1, "string").alias("feed"), part(2, "long").alias("cycle"),
        F.timestamp_micros(part(5, "long")).alias("fetched_at"), part(4, "int").alias("status_code"),
        F.when(F.col("content") == F.lit(b"\n"), F.lit(b"")).otherwise(F.col("content")).alias("content"))
