"""Publishing events to a message topic, or to files of the same shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish(events: DataFrame, value_col: str = "value", servers: str | None = None, topic: str | None = None,
            path: str | None = None) -> None:
    """Write each row's JSON value as one unkeyed message.

    With ``servers`` and ``topic`` the rows go to a Kafka topic through Spark's
    Kafka sink (its connector must be on the classpath); with ``path`` they are
    appended as text files, one message per line, for offline use.
    """
    values = events.select(F.col(value_col).cast("string").alias("value"))
    if servers and topic:
        values.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    elif path:
        values.write.mode("append").text(path)
    else:
        raise ValueError("give servers and topic, or a path")
