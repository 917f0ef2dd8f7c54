"""The topic stream and the feed-health stream end equal to their whole-table results."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from compare import rows_of
from railyard.sources.tables import read_table
from railyard.streaming.feed_health import health_aggregate, run_health_stream
from railyard.streaming.topic import TopicStreamJob


def split(folder, name, order, out, parts):
    """Write a table as ``parts`` files in arrival order (test input)."""
    table = pq.read_table(os.path.join(folder, f"{name}.parquet")).sort_by([(c, "ascending") for c in order])
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), os.path.join(out, f"part-{i:03d}.parquet"))


def rows(df, cols):
    return rows_of([r.asDict() for r in df.select(*cols).collect()], cols)


def test_health_stream_equals_batch(spark, sf001):
    work = tempfile.mkdtemp(prefix="health-stream-")
    source = os.path.join(work, "in")
    os.makedirs(source)
    split(sf001, "feed_snapshots", ["fetched_at", "snapshot_id"], source, 3)
    sink = run_health_stream(spark, source, os.path.join(work, "state"), files_per_trigger=1)
    cols = ["feed", "window_start", "window_end", "downloads", "http_errors", "undecodable", "vehicle_updates"]
    assert rows(sink.current(), cols) == rows(health_aggregate(read_table(spark, sf001, "feed_snapshots")), cols)


def test_messages_are_decoded_once(spark, sf001, tmp_path):
    job = TopicStreamJob(spark, str(tmp_path), read_table(spark, sf001, "stops"), read_table(spark, sf001, "zones"))
    job._batch_id = 0
    kept = job.kept(read_table(spark, sf001, "feed_messages"))
    assert kept.count() > 0 and not any("feed_messages" in f for f in kept.inputFiles())
