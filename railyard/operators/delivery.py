"""Outage-tolerant delivery: spool failed micro-batches, drain the backlog first.

``FailoverSink`` is a ``foreachBatch`` body around any sink write. When the
write fails, the whole micro-batch is appended to a durable Parquet backlog
and the stream keeps running. When a write succeeds, the backlog is delivered
first, oldest micro-batch first, and marked delivered only after its write
succeeded; then the micro-batch itself is written. Rows carry their arrival
key so order is total.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from railyard.operators.ordered import hour_chunk_of_ts, with_running_sum
from railyard.session import written


def with_refusal(times: DataFrame, outages: DataFrame) -> DataFrame:
    """Add ``failed`` to distinct ``batch_ts`` values: whether the sink refused writes then.

    Outages may overlap; one ordered pass counts how many are open at each time.
    """
    real = outages.where(F.col("ends_at").isNull() | (F.col("ends_at") > F.col("starts_at")))
    # Openings and closings sort before the writes of the same instant.
    marks = real.select(F.col("starts_at").alias("batch_ts"), F.lit(1).alias("_open")).unionByName(
        real.where(F.col("ends_at").isNotNull()).select(F.col("ends_at").alias("batch_ts"), F.lit(-1).alias("_open")))
    steps = marks.groupBy("batch_ts").agg(F.sum("_open").alias("_open")).withColumn("_write", F.lit(0)).unionByName(
        times.select("batch_ts", F.lit(0).cast("long").alias("_open"), F.lit(1).alias("_write")))
    seen = with_running_sum(steps.withColumn("_all", F.lit(0)), ["_all"], ["batch_ts", "_write"],
                            hour_chunk_of_ts(F.col("batch_ts")), "_open", "_now_open")
    return seen.where("_write = 1").select("batch_ts", (F.col("_now_open") > 0).alias("failed"))


class FailoverSink:
    """foreachBatch body delivering every row once, in arrival order, across outages.

    ``write`` gets rows and a number. It must replace an earlier write of the
    same number, so that a write repeated after a crash is stored once. Any
    error it raises counts as an outage; its text is kept in ``status``.

    The whole backlog goes out in one ordered write, under the number of its
    first micro-batch. After a failed write the sink opens its circuit: for
    ``pause_s`` seconds, doubled with each further failure up to
    ``most_pause_s``, micro-batches are spooled without a try. The next one
    after that tries again, and a success closes the circuit. All of this is
    stored, so a restarted stream goes on where it stopped.
    """

    def __init__(self, spark: SparkSession, state_dir: str, write: Callable[[DataFrame, int], None],
                 order: tuple[str, ...] = ("batch_ts", "seq"), pause_s: float = 0, most_pause_s: float = 60,
                 clock: Callable[[], float] = time.time):
        self.spark = spark
        self.write = write
        self.order = list(order)
        self.pause_s, self.most_pause_s, self.clock = pause_s, most_pause_s, clock
        self.backlog_path = f"{state_dir.rstrip('/')}/backlog"
        self.acks_path = f"{state_dir.rstrip('/')}/acks"
        self.status_path = f"{state_dir.rstrip('/')}/status"
        last = self._read(self.status_path)
        last = None if last is None else last.orderBy(F.col("mb").desc()).first()
        self.failures, self.retry_at = (last["failures"], last["retry_at"]) if last else (0, 0.0)
        pending = self.pending()
        self.waiting = {} if pending is None else {r["mb"]: r["count"] for r in pending.groupBy("mb").count().collect()}

    def _read(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException:
            return None

    def pending(self) -> DataFrame | None:
        """Spooled micro-batches not yet acknowledged as delivered."""
        backlog = self._read(self.backlog_path)
        acks = self._read(self.acks_path)
        if backlog is None or acks is None:
            return backlog
        return backlog.join(acks.select("spooled_mb").distinct(), backlog["mb"] == acks["spooled_mb"], "left_anti")

    def _deliver(self, batch: DataFrame, batch_id: int) -> None:
        if self.waiting:
            first = min(self.waiting)
            self.write(self.pending().drop("mb").repartitionByRange(*self.order).sortWithinPartitions(*self.order), first)
            acks = F.explode(F.lit(list(self.waiting)).cast("array<bigint>")).alias("spooled_mb")
            self.spark.range(0, 1, 1, 1).select(acks, F.lit(batch_id).cast("long").alias("delivered_by")).write.mode(
                "append").parquet(self.acks_path)
            self.waiting = {}
        self.write(batch.sortWithinPartitions(*self.order), batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            rows, error = batch.count(), None
            if not rows:
                return
            delivered = False
            if self.clock() >= self.retry_at:
                try:
                    self._deliver(batch, batch_id)
                    delivered, self.failures, self.retry_at = True, 0, 0.0
                except Exception as e:  # whatever the store raised, the rows wait in the backlog
                    error = f"{type(e).__name__}: {e}"
                    self.failures += 1
                    self.retry_at = self.clock() + min(self.most_pause_s, self.pause_s * 2 ** (self.failures - 1))
            if not delivered:
                batch.write.mode("overwrite").parquet(f"{self.backlog_path}/mb={batch_id}")
                self.waiting[batch_id] = rows
            self.spark.range(0, 1, 1, 1).select(
                F.lit(batch_id).cast("long").alias("mb"), F.lit(sum(self.waiting.values())).cast("long").alias("backlog_rows"),
                F.lit(self.failures).alias("failures"), F.lit(float(self.retry_at)).alias("retry_at"),
                F.lit(error).cast("string").alias("error")).write.mode("overwrite").parquet(f"{self.status_path}/of={batch_id}")
        finally:
            batch.unpersist()

    def status(self) -> DataFrame:
        """After each micro-batch: backlog rows, failed writes in a row, when the next is tried, and the error if one was raised."""
        return self.spark.read.parquet(self.status_path).drop("of")


class BacklogReplayer:
    """Replays parsed backlog entries into a sink in FIFO order, once each.

    Entries are written in chunks of consecutive ``replay_pos``; a chunk is
    acknowledged only after its write succeeds, so a rerun after a failure
    resumes with the first unacknowledged chunk. ``write`` gets the rows and
    the chunk's first position; it must replace an earlier write of the same
    position, so that a chunk repeated after a crash is stored once. Rejected
    entries are kept for inspection.
    """

    def __init__(self, spark: SparkSession, state_dir: str, write: Callable[[DataFrame, int], None],
                 chunk_rows: int = 100_000_000):
        self.spark = spark
        self.write = write
        self.chunk_rows = chunk_rows
        self.acks_path = f"{state_dir.rstrip('/')}/replay_acks"
        self.rejected_path = f"{state_dir.rstrip('/')}/rejected"

    def acknowledged_through(self) -> int:
        try:
            return self.spark.read.parquet(self.acks_path).agg(F.max("through")).first()[0] or 0
        except AnalysisException:
            return 0

    def run(self, replay: DataFrame) -> int:
        """Replay every entry of ``replay`` (with ``replay_pos`` and ``outcome``); returns entries written."""
        replay = written(replay, "backlog-entries")  # each chunk then reads its own rows only
        replay.where(F.col("outcome") == "rejected").write.mode("overwrite").parquet(self.rejected_path)
        done = self.acknowledged_through()
        total = replay.agg(F.max("replay_pos")).first()[0] or 0
        start = done + 1
        while start <= total:
            end = min(start + self.chunk_rows - 1, total)
            chunk = replay.where(F.col("replay_pos").between(start, end))
            self.write(chunk.repartitionByRange("replay_pos").sortWithinPartitions("replay_pos"), start)
            self.spark.createDataFrame([(start, end)], "start long, through long").write.mode("append").parquet(
                self.acks_path)
            start = end + 1
        return total - done

    def rejected(self) -> DataFrame:
        """Entries that could not be read."""
        return self.spark.read.parquet(self.rejected_path)
