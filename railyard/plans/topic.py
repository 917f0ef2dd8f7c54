"""Queries over the raw vehicle topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.operators import enrich, messages
from railyard.session import written
from railyard.sources.tables import read_table


def message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Topic messages that cannot become fact rows, with the first reason.

    They are written with their raw bytes to a side table of the run.
    """
    decoded = messages.decode_messages(read_table(spark, folder, "feed_messages"), unique=False)
    rejected = decoded.withColumn("reason", messages.quarantine_reason()).where(F.col("reason").isNotNull()).select(
        "topic_partition", "msg_offset", "received_at", "reason", "value").dropDuplicates(messages.MESSAGE_KEY)
    return written(rejected, "message_quarantine").drop("value")


def message_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Located positions from the messages that the topic stream loses over repairable faults.

    The run's folder keeps the messages that stay unusable, with their raw
    bytes and the reason: a broken rule, or no place ("not_located").
    """
    stops = read_table(spark, folder, "stops")
    decoded = enrich.with_located_flag(messages.decode_messages(read_table(spark, folder, "feed_messages")), stops)
    lost = decoded.where(messages.quarantine_reason().isNotNull() | ~F.col("located")).select(
        *messages.MESSAGE_KEY, "received_at", "value")
    repaired = enrich.with_located_flag(messages.repair_messages(lost), stops)
    reason = F.coalesce(messages.quarantine_reason(), F.when(~F.col("located"), "not_located"))
    outcome = written(repaired.withColumn("reason", reason), "repaired-messages")
    written(outcome.where("reason IS NOT NULL").select(
        *messages.MESSAGE_KEY, "received_at", "reason", "value"), "unrepaired-messages")
    kept = enrich.kept_positions(messages.as_positions(outcome.where("reason IS NULL")), stops)
    return kept.select("seq.topic_partition", "seq.msg_offset", "train_id", "route_id", "current_status",
                       "current_stop_id", "event_timestamp", "lon", "lat")


def scored_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The whole topic scored at once: the result the topic stream converges to."""
    from railyard.operators.scoring import score_rows
    from railyard.operators.zones import ZoneSet
    from railyard.streaming.topic import topic_fact_view

    decoded = messages.decode_messages(read_table(spark, folder, "feed_messages"))
    valid = decoded.where(messages.quarantine_reason().isNull())
    kept = enrich.kept_positions(messages.as_positions(valid), read_table(spark, folder, "stops"))
    return topic_fact_view(score_rows(kept, None, ZoneSet(read_table(spark, folder, "zones"))))
