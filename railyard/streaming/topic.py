"""Raw topic messages to the scored fact table, as a checkpointed stream.

Messages are decoded, copies of a (partition, offset) dropped, invalid ones
written to a quarantine table with their raw bytes, and the rest enriched and
scored exactly like vehicle positions, with the broker time as arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.operators import enrich, messages
from railyard.operators.scoring import SCORED_COLUMNS
from railyard.session import written
from railyard.streaming.scoring import PositionStreamJob

MESSAGE_SCHEMA = "msg_offset long, topic_partition int, received_at timestamp, value binary"

TOPIC_FACT_COLUMNS = (
    "topic_partition", "msg_offset", "train_id", "route_id", "lon", "lat", "current_status", "current_stop_id",
    "event_timestamp", "multiplier", "proximity_count", "current_score", "in_zone", "potato_status", "processed_at",
)


def message_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def kafka_message_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
                         fail_on_data_loss: bool = False) -> DataFrame:
    """The vehicle topic read from Kafka, in the same columns as ``message_stream``.

    Needs Spark's Kafka connector on the classpath. A checkpointed query
    resumes from its committed offsets whatever ``starting_offsets`` says.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .option("failOnDataLoss", str(fail_on_data_loss).lower())
           .load())
    return raw.select(F.col("offset").alias("msg_offset"), F.col("partition").alias("topic_partition"),
                      F.col("timestamp").alias("received_at"), "value")


def topic_fact_view(scored: DataFrame) -> DataFrame:
    """Scored rows keyed by topic partition and offset instead of seq and batch_ts."""
    return scored.select(
        F.col("seq.topic_partition").alias("topic_partition"), F.col("seq.msg_offset").alias("msg_offset"),
        *[c for c in SCORED_COLUMNS if c not in ("seq", "batch_ts")])


class TopicStreamJob(PositionStreamJob):
    """foreachBatch body for raw messages; rejected messages go to ``quarantine``."""

    seq_type = "struct<topic_partition:int,msg_offset:bigint>"

    def __init__(self, spark: SparkSession, state_dir: str, stops: DataFrame, zones: DataFrame, **options):
        super().__init__(spark, state_dir, stops, zones, **options)
        self.quarantine_path = f"{self.state_dir}/quarantine"
        self._batch_id = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self._batch_id = batch_id
        super().__call__(batch, batch_id)

    def kept(self, batch: DataFrame) -> DataFrame:
        decoded = messages.decode_messages(batch).withColumn("reason", messages.quarantine_reason())
        decoded.where(F.col("reason").isNotNull()).select(
            "topic_partition", "msg_offset", "received_at", "reason", "value",
        ).write.mode("overwrite").parquet(f"{self.quarantine_path}/mb={self._batch_id}")
        positions = messages.as_positions(decoded.where(F.col("reason").isNull()))
        # A copy of a message stored by an earlier micro-batch carries the same broker time.
        fact = self.store.read()
        if fact is not None:
            arrival = F.unix_micros("batch_ts")
            span = positions.agg(F.min(arrival).alias("lo"), F.max(arrival).alias("hi")).first()
            if span["lo"] is not None:
                stored = fact.where((F.col("mb") < self._batch_id) & arrival.between(span["lo"], span["hi"]))
                positions = positions.join(stored.select("seq").distinct(), "seq", "left_anti")
        # Scoring reads these rows several times; decoding and dropping copies is done once.
        return written(enrich.kept_positions(positions, self.stops), "kept-messages")

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(self.quarantine_path).drop("mb")

    def topic_fact(self) -> DataFrame:
        return topic_fact_view(self.fact())
