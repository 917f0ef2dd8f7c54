"""Order-dependent operators per key that stay parallel for very hot keys.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task; a
single trip id can hold a large share of all rows. These operators split each
key's ordered rows into chunks (a monotone function of the order, such as the
hour of the event time), work inside ``(key, chunk)`` windows, and stitch the
chunk boundaries together through small per-chunk aggregates, so one task
sees at most one chunk of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000


def hour_chunk_of_epoch(epoch_seconds: Column) -> Column:
    """Chunk id for rows ordered by an epoch-seconds column."""
    return F.floor(epoch_seconds / F.lit(3600))


def hour_chunk_of_ts(ts: Column) -> Column:
    """Chunk id for rows ordered by a timestamp column."""
    return F.floor(F.unix_micros(ts) / F.lit(HOUR_US))


def _order_struct(order: Sequence[str], values: Sequence[str]) -> Column:
    cols = list(dict.fromkeys([*order, *values]))
    return F.struct(*[F.col(c).alias(c) for c in cols])


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
                  values: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<v>`` for each value column: the value on the key's previous row in ``order``.

    ``order`` must be unique within a key and ``chunk`` non-decreasing along it.
    ``has_prev`` is false on each key's first row (where the prev_ columns are null).
    """
    keys, order, values = list(keys), list(order), list(values)
    d = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    d = d.withColumn("_first_in_chunk", F.row_number().over(w) == 1)
    for v in values:
        d = d.withColumn(prefix + v, F.lag(v).over(w))
    last = d.groupBy(*keys, "_chunk").agg(F.max(_order_struct(order, values)).alias("_last"))
    wc = Window.partitionBy(*keys).orderBy("_chunk")
    boundary = last.withColumn("_prev_last", F.lag("_last").over(wc)).select(*keys, "_chunk", "_prev_last")
    d = d.join(boundary, [*keys, "_chunk"], "left")
    first = F.col("_first_in_chunk")
    for v in values:
        d = d.withColumn(prefix + v, F.when(first, F.col("_prev_last")[v]).otherwise(F.col(prefix + v)))
    d = d.withColumn("has_prev", F.when(first, F.col("_prev_last").isNotNull()).otherwise(F.lit(True)))
    return d.drop("_chunk", "_first_in_chunk", "_prev_last")


def with_running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
                     value: Column | str, out: str) -> DataFrame:
    """Add ``out``: the inclusive running sum of ``value`` along ``order`` within each key."""
    keys, order = list(keys), list(order)
    d = df.withColumn("_chunk", chunk).withColumn("_v", F.col(value) if isinstance(value, str) else value)
    w = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_local", F.sum("_v").over(w))
    totals = d.groupBy(*keys, "_chunk").agg(F.sum("_v").alias("_total"))
    wc = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_total").over(wc), F.lit(0))).select(
        *keys, "_chunk", "_offset")
    return d.join(offsets, [*keys, "_chunk"], "left").withColumn(
        out, F.col("_local") + F.col("_offset")).drop("_chunk", "_v", "_local", "_offset")


def runs(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
         member: Column, same_run: Sequence[str] = ()) -> DataFrame:
    """Label maximal runs of consecutive rows (per key, along ``order``) that satisfy ``member``.

    Consecutive member rows belong to one run while the ``same_run`` columns
    stay equal. Adds ``run_index`` (1-based among the key's runs) to member
    rows; non-member rows are dropped.
    """
    d = df.withColumn("_member", F.coalesce(member, F.lit(False)))
    d = with_previous(d, keys, order, chunk, ["_member", *same_run], prefix="_p_")
    cont = F.col("has_prev") & F.coalesce(F.col("_p__member"), F.lit(False))
    for c in same_run:
        cont = cont & F.col(f"_p_{c}").eqNullSafe(F.col(c))
    d = d.withColumn("_start", F.when(F.col("_member") & ~cont, 1).otherwise(0))
    d = with_running_sum(d, keys, order, chunk, "_start", "run_index")
    drop = ["_member", "_start", "has_prev", "_p__member", *[f"_p_{c}" for c in same_run]]
    return d.where("_member").drop(*drop)


def with_next_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
                    value: str, out: str) -> DataFrame:
    """Add ``out``: the first non-null ``value`` at or after each row along ``order`` within each key."""
    keys, order = list(keys), list(order)
    d = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    d = d.withColumn("_local_next", F.first(value, ignorenulls=True).over(w))
    firsts = d.groupBy(*keys, "_chunk").agg(
        F.min_by(value, F.struct(*order)).alias("_head"),
        F.min(F.when(F.col(value).isNotNull(), F.struct(*order, F.col(value).alias("_v")))).alias("_first"))
    wc = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(1, Window.unboundedFollowing)
    later = firsts.withColumn("_later", F.first(F.col("_first._v"), ignorenulls=True).over(wc)).select(
        *keys, "_chunk", "_later")
    return d.join(later, [*keys, "_chunk"], "left").withColumn(
        out, F.coalesce("_local_next", "_later")).drop("_chunk", "_local_next", "_later")


def global_running_sum(df: DataFrame, order: Sequence[str], value: Column | str, out: str,
                       partitions: int | None = None) -> DataFrame:
    """Add ``out``: the inclusive running sum of ``value`` along ``order`` over the whole table.

    The table is range-partitioned on ``order`` (balanced by sampled bounds,
    so no task holds more than its share), materialised so partition ids are
    fixed, summed within each partition, and offset by the totals of all
    earlier partitions (one small row per partition).
    """
    from railyard.session import materialize

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    d = df.withColumn("_v", F.col(value) if isinstance(value, str) else value)
    ranged = materialize(d.repartitionByRange(n, *order)).withColumn("_pid", F.spark_partition_id())
    totals = ranged.groupBy("_pid").agg(F.sum("_v").alias("_t"))
    w_p = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_t").over(w_p), F.lit(0))).select("_pid", "_offset")
    w = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum("_v").over(w))
    return local.join(F.broadcast(offsets), "_pid").withColumn(out, F.col("_local") + F.col("_offset")).drop(
        "_pid", "_v", "_local", "_offset")
