"""Failover delivery: a sink refusing micro-batches 2 and 3 of 5 still gets every row once, in order."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from railyard.operators.delivery import FailoverSink
from railyard.sources.tables import read_table


def test_outage_spools_and_drains_in_order(spark, sf001):
    work = tempfile.mkdtemp(prefix="delivery-")
    out = os.path.join(work, "store")
    state = {"down": False, "writes": 0}

    def store(df, micro_batch):
        # A made-up output store: refuses writes while "down", else stores them with a write counter.
        if state["down"]:
            raise ConnectionError("store refused the write")
        state["writes"] += 1
        df.withColumn("write_no", F.lit(state["writes"])).write.mode("overwrite").parquet(f"{out}/mb={micro_batch}")

    sink = FailoverSink(spark, os.path.join(work, "state"), store)
    positions = read_table(spark, sf001, "vehicle_positions").select("seq", "batch_ts", "train_id")
    bounds = positions.agg(F.min("seq"), F.max("seq")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // 5 + 1
    for i in range(5):
        state["down"] = i in (1, 2)
        batch = positions.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
        sink(batch, i)
    sink(batch, i)  # the last micro-batch repeated after a crash
    delivered = spark.read.parquet(out)
    assert delivered.count() == positions.count()
    assert delivered.select("seq").distinct().count() == positions.count()
    # Micro-batches 2 and 3 arrive with the drain at micro-batch 4, before micro-batch 4 itself.
    order = [r.seq for r in delivered.orderBy("write_no", "seq").collect()]
    assert order == sorted(order)
    depths = {r.mb: r.backlog_rows for r in sink.status().collect()}
    assert depths[0] == 0 and depths[1] > 0 and depths[2] > depths[1] and depths[3] == 0 and depths[4] == 0


def test_long_outage_is_tried_rarely_and_drained_at_once(spark, tmp_path):
    # A made-up store that is down for 20 of 24 micro-batches, one of which arrives each second.
    clock, tried, out = [0.0], [], str(tmp_path / "store")

    def store(df, number):
        tried.append((clock[0], number))
        if 2 <= clock[0] < 22:
            raise ConnectionError("store refused the write")
        df.write.mode("overwrite").parquet(f"{out}/number={number}")

    def sink():
        return FailoverSink(spark, str(tmp_path / "state"), store, order=("seq",), pause_s=1, most_pause_s=4,
                            clock=lambda: clock[0])

    delivery = sink()
    for mb in range(26):
        clock[0] = float(mb)
        if mb == 10:
            delivery = sink()  # a restart
        delivery(spark.range(mb * 10, mb * 10 + 10).withColumnRenamed("id", "seq"), mb)
    failed = [at for at, _ in tried if 2 <= at < 22]
    assert failed == [2, 3, 5, 9, 13, 17, 21]
    assert [number for at, number in tried if at >= 22] == [2, 25]  # one write for everything that waited
    assert sorted(r.seq for r in spark.read.parquet(out).collect()) == list(range(260))
    assert delivery.status().where("error like '%refused%'").count() == len(failed)


def test_backlog_replay_resumes_after_failure(spark, sf001):
    from railyard.operators.delivery import BacklogReplayer
    from railyard.plans.delivery import replay_order

    work = tempfile.mkdtemp(prefix="replay-")
    out = os.path.join(work, "store")
    calls = {"n": 0, "fail_at": 2}

    def store(df, first):
        # A made-up staging store that fails after its second write, before the acknowledgement.
        calls["n"] += 1
        df.write.mode("overwrite").parquet(f"{out}/first={first}")
        if calls["n"] == calls["fail_at"]:
            raise ConnectionError("store refused the write")

    replay = replay_order(read_table(spark, sf001, "spool_entries"))
    replayer = BacklogReplayer(spark, os.path.join(work, "state"), store, chunk_rows=200)
    try:
        replayer.run(replay)
    except ConnectionError:
        pass
    replayer.run(replay)                         # resumes with the unacknowledged chunk
    stored = spark.read.parquet(out)
    expected = replay.where("outcome = 'replayed'").count()
    assert stored.count() == expected
    assert stored.select("replay_pos").distinct().count() == expected
    rejected = spark.read.parquet(os.path.join(work, "state", "rejected")).count()
    assert rejected == replay.where("outcome = 'rejected'").count()
