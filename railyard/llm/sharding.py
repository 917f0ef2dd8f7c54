"""K-d tree partitioning: shards of near-equal bytes whose rows lie close together in their metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railyard.llm.storage import stored
from railyard.sources.tables import read_table

# Coordinates and tie-breakers are whole numbers below this; it is also the width of a histogram.
STEPS = 1 << 16
# Rows that one task numbers within a shard.
ROWS_PER_RUN = 100_000


def _coordinates(items: DataFrame, dims: list[str]) -> list[Column]:
    """Each dimension scaled to 0..STEPS-1 over all rows; null is 0. Texts enter by hash: equal values stay together."""
    numeric = [d for d in dims if isinstance(items.schema[d].dataType, T.NumericType)]
    number = {d: F.nanvl(F.col(f"`{d}`").cast("double"), F.lit(None)) for d in numeric}
    ends = items.agg(F.lit(0), *[f(number[d]) for d in numeric for f in (F.min, F.max)]).first()[1:]
    out = []
    for d in dims:
        if d in numeric:
            low, high = ends[2 * numeric.index(d):][:2]
            width = (high - low) if low is not None and high > low else 1.0
            out.append(F.coalesce(F.floor((number[d] - F.lit(low)) / width * (STEPS - 1)), F.lit(0)))
        else:
            out.append(F.when(F.col(f"`{d}`").isNull(), 0).otherwise(F.pmod(F.xxhash64(f"`{d}`"), F.lit(STEPS))))
    return [c.cast("int") for c in out]


def _crossing(rows: DataFrame, digit: str) -> DataFrame:
    """Per node, the value of ``digit`` at which the running bytes reach ``goal``, and the bytes before it."""
    sums = rows.groupBy("first", "dim", "goal", digit).agg(F.sum("size").alias("bytes"))
    running = F.sum("bytes").over(Window.partitionBy("first").orderBy(digit))
    return sums.withColumn("before", running - F.col("bytes")).where(
        (F.col("before") < F.col("goal")) & (F.col("before") + F.col("bytes") >= F.col("goal"))).select(
        "first", "dim", "goal", F.col(digit).alias("at"), "before", "bytes")


def kd_tree_shards(items: DataFrame, size: str, dims: list[str], n_shards: int | None = None,
                   target_bytes: int | None = None) -> DataFrame:
    """Put every row into a shard of near-equal bytes by recursive weighted-median splits.

    A node that holds several shards is split along the dimension of ``dims``
    in which its rows spread widest, at the point that gives each side bytes
    for its number of shards, until every leaf is one shard: ``n_shards`` of
    them, or as many as ``target_bytes`` asks for. Rows with equal coordinates
    are ordered by a hash of the whole row, so one value that holds most rows
    is split as well.

    Returns all columns and ``shard`` (from 0) and ``slot`` (gapless from 0 in
    each shard); columns of these names are replaced. A null size counts as 0.
    No rows give no rows. Only counts and sums of histograms are shuffled, but
    for the last numbering; the texts themselves should not be among ``items``.
    """
    spark = items.sparkSession
    items = items.drop("shard", "slot")
    row = F.struct(*[F.col(f"`{c}`") for c in items.columns])
    rows = stored(items.select(
        row.alias("item"), F.coalesce(F.col(f"`{size}`").cast("long"), F.lit(0)).alias("size"),
        F.array(*_coordinates(items, dims)).alias("at"), F.xxhash64(row).alias("hash"), F.lit(0).alias("first")), "shards")
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    n_shards = n_shards or max(1, -(-total // target_bytes))
    # A node is the shards first..first+leaves-1.
    nodes = rows.withColumn("leaves", F.lit(n_shards))
    tie = F.pmod("hash", F.lit(STEPS)).cast("int")
    widest = n_shards if count else 1
    while widest > 1:
        spread = nodes.where("leaves > 1").groupBy("first", "leaves").agg(
            F.sum("size").alias("bytes"),
            *[(F.max(F.col("at")[i]) - F.min(F.col("at")[i])).alias(f"d{i}") for i in range(len(dims))])
        order = F.array(*[F.struct(F.col(f"d{i}").alias("width"), F.lit(-i).alias("i")) for i in range(len(dims))])
        plan = spread.select("first", (-F.array_max(order)["i"]).alias("dim"),
                             (F.col("bytes") * F.floor(F.col("leaves") / 2) / F.col("leaves")).alias("goal"))
        plan = _local(spark, plan)
        cut = _local(spark, _crossing(nodes.join(plan, "first").withColumn(
            "value", F.col("at")[F.col("dim")]), "value")).withColumnRenamed("at", "cut").drop("bytes")
        # Among the rows with the value at the cut, the tie-breaker decides.
        tied = nodes.join(cut, "first").where(F.col("at")[F.col("dim")] == F.col("cut")).withColumns(
            {"goal": F.col("goal") - F.col("before"), "tie": tie})
        fine = _local(spark, _crossing(tied, "tie").join(cut.select("first", "cut"), "first"))
        # What crosses the goal goes to the side that it misses by less.
        over = (2 * (F.col("goal") - F.col("before")) < F.col("bytes")).cast("int")
        fine = fine.select("first", "dim", "cut", (F.col("at") - over).alias("tie_cut"))
        key, end = F.struct(F.col("at")[F.col("dim")], tie), F.struct("cut", "tie_cut")
        half = F.floor(F.col("leaves") / 2).cast("int")
        right = F.coalesce(key > end, F.lit(False)) & (F.col("leaves") > 1)
        nodes = nodes.join(fine, "first", "left").select(
            "item", "size", "at", "hash", F.when(right, F.col("first") + half).otherwise(F.col("first")).alias("first"),
            F.when(F.col("leaves") == 1, 1).when(right, F.col("leaves") - half).otherwise(half).alias("leaves"))
        widest -= widest // 2
    return _numbered(nodes.select("item", "hash", F.col("first").alias("shard")), count, n_shards)


def _local(spark: SparkSession, small: DataFrame) -> DataFrame:
    """A table of at most one row per shard, computed now."""
    return spark.createDataFrame(small.collect(), small.schema)


def _numbered(rows: DataFrame, count: int, n_shards: int) -> DataFrame:
    """Number the rows of each shard from 0, in runs of bounded length."""
    runs = max(1, -(-count // (n_shards * ROWS_PER_RUN)))
    rows = rows.withColumn("run", F.pmod("hash", F.lit(runs)))
    starts = rows.groupBy("shard", "run").agg(F.count("*").alias("n")).withColumn(
        "start", F.sum("n").over(Window.partitionBy("shard").orderBy("run")) - F.col("n")).drop("n")
    place = F.row_number().over(Window.partitionBy("shard", "run").orderBy("hash")) - 1
    return rows.withColumn("place", place).join(starts, ["shard", "run"]).select(
        "item.*", "shard", (F.col("start") + F.col("place")).alias("slot"))


def document_shards(spark: SparkSession, folder: str, n_shards: int = 16) -> DataFrame:
    """All documents in ``n_shards`` shards of near-equal bytes, split by source, language and crawl order.

    A document's size is the bytes of its text and one more. ``text_crc32``
    lets a reader check the text; ``law`` names what is kept equal.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "utf-8")
    items = read_table(spark, folder, "documents").select(
        "doc_id", "source", "lang", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return kd_tree_shards(items, "size", ["source", "lang", "doc_id"], n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
