"""Delivery and backlog queries: outcomes of failover delivery, outages, backlog replay."""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.operators.delivery import BacklogReplayer, FailoverSink
from railyard.operators.messages import allow_repeated_keys, json_object
from railyard.operators.ordered import global_running_sum
from railyard.session import run_dir
from railyard.sources.tables import read_table


FOREVER = 2**63 - 1  # in place of the end of an outage that still lasts


def outage_bounds(outages: DataFrame) -> list[int]:
    """Moments (epoch microseconds) at which the store goes down and comes back, in turn; overlapping outages are one."""
    spans = outages.select(F.unix_micros("starts_at").alias("lo"), F.coalesce(
        F.unix_micros("ends_at"), F.lit(FOREVER)).alias("hi")).where("lo < hi").orderBy("lo").collect()
    bounds: list[int] = []
    for lo, hi in spans:
        if bounds and lo <= bounds[-1]:
            bounds[-1] = max(bounds[-1], hi)
        else:
            bounds += [lo, hi]
    return bounds


def failover_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """When each position is delivered and its place in delivery order.

    The positions go through a ``FailoverSink`` in arrival order, to a store
    that refuses writes while it is down. What arrives between two changes of
    the store's state forms one call. The result is read from the store and
    from what still waits in the backlog.
    """
    state = run_dir(spark, "failover_delivery")
    bounds = outage_bounds(read_table(spark, folder, "sink_outages"))
    at = F.unix_micros("batch_ts")
    passed = F.size(F.filter(F.lit(bounds).cast("array<bigint>"), lambda bound: bound <= at))
    read_table(spark, folder, "vehicle_positions").select("seq", "batch_ts", passed.alias("part")).hint("rebalance", "part").write.partitionBy(
        "part").parquet(f"{state}/arrivals")
    arrivals = spark.read.schema("seq long, batch_ts timestamp, part int").parquet(f"{state}/arrivals")
    parts = {r["part"]: r["first"] for r in arrivals.groupBy("part").agg(F.min(at).alias("first")).collect()}
    now = {}

    def store(rows: DataFrame, number: int) -> None:
        if now["part"] % 2:
            raise ConnectionError("the store is down")
        # Waiting rows leave with the first write that succeeds, all others when they arrive.
        delivered_at = F.greatest("batch_ts", F.timestamp_micros(F.lit(now["first"])))
        rows.withColumn("delivered_at", delivered_at).write.mode("overwrite").parquet(f"{state}/store/number={number}")

    sink = FailoverSink(spark, state, store)
    for part, first in sorted(parts.items()):
        now.update(part=part, first=first)
        sink(arrivals.where(F.col("part") == part).drop("part"), part)
    columns = "seq long, batch_ts timestamp, delivered_at timestamp"
    delivered = spark.createDataFrame([], columns)
    if any(part % 2 == 0 for part in parts):
        delivered = spark.read.schema(columns).parquet(f"{state}/store")
    ranked = global_running_sum(delivered, ["delivered_at", "batch_ts", "seq"], F.lit(1), "delivery_rank")
    left = sink.pending()
    columns = ["seq", "batch_ts", "delivered_at", F.col("delivery_rank").cast("long").alias("delivery_rank")]
    if left is None:
        return ranked.select(columns)
    none = {"delivered_at": F.lit(None).cast("timestamp"), "delivery_rank": F.lit(None)}
    return ranked.select(columns).unionByName(left.withColumns(none).select(columns))


def outage_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per outage: refused micro-batches, spooled rows, recovery time and longest wait.

    Starts and ends of outages cut time into parts, in each of which the store
    is either up or down. One pass over the positions counts what arrived in
    each part; the few parts are then put together for each outage.
    """
    micros = lambda column: F.unix_micros(column).alias(column)
    outages = read_table(spark, folder, "sink_outages").select("outage_id", micros("starts_at"), micros("ends_at")).collect()
    spans = [(o["outage_id"], o["starts_at"], FOREVER if o["ends_at"] is None else o["ends_at"]) for o in outages]
    bounds = sorted({at for _, *span in spans for at in span})
    batches = read_table(spark, folder, "vehicle_positions").groupBy(F.unix_micros("batch_ts").alias("at")).agg(
        F.count("*").alias("rows"))
    part = F.size(F.filter(F.lit(bounds).cast("array<bigint>"), lambda bound: bound <= F.col("at")))
    found = {r["part"]: r for r in batches.groupBy(part.alias("part")).agg(
        F.count("*").alias("batches"), F.sum("rows").alias("rows"), F.min("at").alias("first")).collect()}
    up = {p for p in found if p == 0 or not any(lo <= bounds[p - 1] < hi for _, lo, hi in spans)}
    report = []
    for outage, lo, hi in spans:
        begin, end = bisect_right(bounds, lo), bisect_right(bounds, hi)
        inside = [found[p] for p in range(begin, end) if p in found]
        recovered = min((r["first"] for p, r in found.items() if p >= begin and p in up), default=None)
        wait = (recovered - inside[0]["first"]) / 1e6 if inside and recovered else None
        report.append((outage, sum(r["batches"] for r in inside), sum(r["rows"] for r in inside), recovered, wait))
    return spark.createDataFrame(
        report, "outage_id int, failed_batches long, spooled_rows long, recovered_at long, max_wait_s double").withColumn(
        "recovered_at", F.timestamp_micros("recovered_at"))


def backlog_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Per spooled micro-batch: rows it spooled, distinct records, times and backlog length after it."""
    spool = read_table(spark, folder, "spool_entries").select("list_pos", "batch_id", "spooled_at", "record")
    per_batch = spool.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("spooled_rows"), F.countDistinct("record").alias("distinct_rows"),
        F.min("spooled_at").alias("first_spooled"), F.max("spooled_at").alias("last_spooled"),
        F.max("list_pos").alias("last_pos"))
    positions = _running_position(spool.select("list_pos"), "list_pos", "depth_after")
    return per_batch.join(positions, per_batch["last_pos"] == positions["list_pos"]).select(
        "batch_id", "spooled_rows", "distinct_rows", "first_spooled", "last_spooled",
        F.col("depth_after").cast("long"))


def _running_position(df: DataFrame, order_col: str, out: str, weight: str | None = None) -> DataFrame:
    """Running count (or weighted sum) along a column over the whole table."""
    return global_running_sum(df, [order_col], F.lit(1) if weight is None else F.col(weight), out)


ISO_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
_STRINGS = ("train_id", "route_id", "current_status", "current_stop_id", "event_timestamp")


def parse_backlog_records(entries: DataFrame) -> DataFrame:
    """Parse spooled staging records; adds the staging columns and ``readable``."""
    allow_repeated_keys(entries)
    entries = entries.withColumn("_v", json_object(F.col("record")))  # parsed once for all fields
    v = F.col("_v")
    is_object = v.isNotNull()

    def typ(k):
        return F.schema_of_variant(F.variant_get(v, f"$.{k}", "variant"))

    cols = {}
    for k in _STRINGS:
        cols[k] = F.when(is_object & (typ(k) == "STRING"), F.variant_get(v, f"$.{k}", "string"))
    for k in ("final_lat", "final_lon"):
        t = typ(k)
        number = t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | t.startswith("DECIMAL")
        cols[k] = F.when(is_object & number, F.variant_get(v, f"$.{k}", "double"))
    d = entries.withColumn("_obj", is_object).withColumns(cols)
    text = F.col("event_timestamp")
    ts = F.when(text.rlike(ISO_TIME), F.col("event_timestamp").try_cast("timestamp"))
    d = d.withColumn("event_timestamp", ts)
    return d.withColumn("readable", F.col("_obj") & F.col("event_timestamp").isNotNull()
                        & F.col("train_id").isNotNull()).drop("_obj", "_v")


def backlog_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the existing backlog into a staging table in FIFO order, once per entry.

    Returns what the staging table holds afterwards, and the entries that were
    rejected because they cannot be read.
    """
    state = run_dir(spark, "backlog_replay")

    def store(chunk: DataFrame, first: int) -> None:
        chunk.write.mode("overwrite").parquet(f"{state}/staging/first={first}")

    replayer = BacklogReplayer(spark, state, store)
    replayed = replayer.run(replay_order(read_table(spark, folder, "spool_entries")))
    rejected = replayer.rejected()
    if not replayed:
        return rejected
    return spark.read.parquet(f"{state}/staging").select(rejected.columns).unionByName(rejected)


def replay_order(spool: DataFrame) -> DataFrame:
    """Each distinct entry of a backlog, parsed, with its place in the replay or its rejection."""
    entries = spool.groupBy("batch_id", "record").agg(F.min("list_pos").alias("list_pos"))
    parsed = parse_backlog_records(entries).withColumn("_ok", F.col("readable").cast("int"))
    ranked = _running_position(parsed, "list_pos", "_replay", weight="_ok")
    ok = F.col("readable")
    fields = ["train_id", "route_id", "current_status", "current_stop_id", "event_timestamp", "final_lat", "final_lon"]
    return ranked.select(
        "list_pos", "batch_id", F.when(ok, F.col("_replay")).cast("long").alias("replay_pos"),
        F.when(ok, "replayed").otherwise("rejected").alias("outcome"),
        *[F.when(ok, F.col(c)).alias(c) for c in fields])
