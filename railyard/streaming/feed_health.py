"""Feed download health per feed and ten-minute window, as a streaming aggregation.

Windows are tumbling, epoch-aligned, by download time. No download is dropped
as late, so window state is kept for the life of the query (a few rows per
feed and window). Every micro-batch emits the windows it updated; the newest
emitted row per window is the current value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.operators.feeds import classify_snapshots

WINDOW = "600 seconds"
SNAPSHOT_SCHEMA = "snapshot_id long, feed string, cycle long, fetched_at timestamp, status_code int, content binary"


def health_aggregate(snapshots: DataFrame) -> DataFrame:
    """Per feed and window: downloads, HTTP errors, undecodable bodies, vehicle updates."""
    c = classify_snapshots(snapshots)
    vehicles = F.when(F.col("reason").isNull(), F.size(F.filter("entities", lambda e: e["has_vehicle"]))).otherwise(0)
    return c.groupBy("feed", F.window("fetched_at", WINDOW).alias("w")).agg(
        F.count(F.lit(1)).alias("downloads"),
        F.sum(F.coalesce(F.col("reason") == "http_status", F.lit(False)).cast("long")).alias("http_errors"),
        F.sum(F.coalesce(F.col("reason").isin("empty", "undecodable"), F.lit(False)).cast("long"))
        .alias("undecodable"),
        F.sum(vehicles.cast("long")).alias("vehicle_updates"),
    ).select("feed", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "downloads", "http_errors", "undecodable", "vehicle_updates")


class HealthSink:
    """foreachBatch sink keeping every emitted window update, one folder per micro-batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("overwrite").parquet(f"{self.path}/mb={batch_id}")

    def current(self) -> DataFrame:
        """The newest value of every window."""
        u = self.spark.read.parquet(self.path)
        cols = ["downloads", "http_errors", "undecodable", "vehicle_updates", "window_end"]
        newest = u.groupBy("feed", "window_start").agg(F.max(F.struct("mb", *cols)).alias("n"))
        return newest.select("feed", "window_start", "n.window_end",
                             *[F.col(f"n.{c}").alias(c) for c in cols if c != "window_end"])


def run_health_stream(spark: SparkSession, source_path: str, state_dir: str, available_now: bool = True,
                      files_per_trigger: int | None = None):
    """Start (and with ``available_now`` finish) the health aggregation; returns the sink."""
    reader = spark.readStream.schema(SNAPSHOT_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    sink = HealthSink(spark, f"{state_dir}/updates")
    writer = health_aggregate(reader.parquet(source_path)).writeStream.outputMode("update").foreachBatch(sink) \
        .option("checkpointLocation", f"{state_dir}/checkpoint")
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return sink
