"""Iterative graph algorithms as Spark jobs: connected components and BFS hop counts.

Each round is a join plus an aggregate over the current frontier. Every
round's tables are written to the run's folder under the shared folder and
read back, so the plan of round k does not carry the plans of rounds 1..k-1
(planning time stays flat) and a lost executor costs a re-read, not a re-run.
Round tables this run wrote are deleted once a later round supersedes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from railyard.session import run_dir


class RoundTables:
    """Parquet tables of an iterative job's rounds, in a fresh folder of this run."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.base = run_dir(spark, job)
        self.written: list[str] = []

    def save(self, df: DataFrame, name: str, round_no: int) -> DataFrame:
        path = f"{self.base}/{name}-{round_no}"
        df.write.mode("overwrite").parquet(path)
        self.written.append(path)
        return self.spark.read.parquet(path)

    def drop_before(self, name: str, round_no: int) -> None:
        """Delete this run's tables of ``name`` older than ``round_no``."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        keep = []
        for path in self.written:
            stem, _, r = path.rpartition("-")
            if stem.endswith(f"/{name}") and int(r) < round_no:
                p = jvm.org.apache.hadoop.fs.Path(path)
                p.getFileSystem(conf).delete(p, True)
            else:
                keep.append(path)
        self.written = keep


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has column ``id`` (any orderable type); ``edges`` has ``src`` and
    ``dst`` (undirected). Returns ``id``, ``component``.

    Each round spreads labels along edges from the nodes whose label changed
    in the previous round, then lets every node take its label's label
    (pointer jumping), which shortens label chains geometrically. Labels only
    ever move to smaller ids of the same component; the loop ends when no edge
    joins two different labels.
    """
    rounds = RoundTables(nodes.sparkSession, "connected_components")
    und = rounds.save(edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct(), "edges", 0)
    # Nodes without edges are their own component and take no part in the rounds.
    linked = und.select(F.col("src").alias("id")).distinct()
    alone = nodes.select("id").join(linked, "id", "left_anti").select("id", F.col("id").alias("component"))
    labels = rounds.save(linked.select("id", F.col("id").alias("component")), "labels", 0)
    frontier = labels
    round_no = 0
    while True:
        round_no += 1
        offers = frontier.join(und, frontier["id"] == und["src"]).select(
            F.col("dst").alias("id"), F.col("component").alias("offer"))
        best = offers.groupBy("id").agg(F.min("offer").alias("offer"))
        improved = best.join(labels, "id").where(F.col("offer") < F.col("component")).select(
            "id", F.col("offer").alias("component"))
        labels = labels.join(improved.withColumnRenamed("component", "_new"), "id", "left").select(
            "id", F.coalesce("_new", "component").alias("component"), F.col("_new").isNotNull().alias("_moved"))
        parent = labels.select(F.col("id").alias("_pid"), F.col("component").alias("_pc"))
        jumped = labels.join(parent, labels["component"] == parent["_pid"], "left").select(
            "id", F.least("component", F.coalesce("_pc", "component")).alias("component"),
            (F.col("_moved") | (F.coalesce("_pc", "component") < F.col("component"))).alias("_changed"))
        jumped = rounds.save(jumped, "labels", round_no)
        rounds.drop_before("labels", round_no - 1)
        frontier = jumped.where("_changed").select("id", "component")
        labels = jumped.select("id", "component")
        if frontier.isEmpty():
            return labels.unionByName(alone)


def bfs_hops(edges: DataFrame, source) -> DataFrame:
    """Fewest directed hops from ``source`` to every reachable node: ``node``, ``hops``."""
    spark = edges.sparkSession
    rounds = RoundTables(spark, "bfs_hops")
    e = rounds.save(edges.select("src", "dst").distinct(), "edges", 0)
    reached = rounds.save(spark.createDataFrame([(source, 0)], "node string, hops int"), "reached", 0)
    frontier = reached
    hops = 0
    while True:
        hops += 1
        step = frontier.join(e, frontier["node"] == e["src"]).select(F.col("dst").alias("node")).distinct()
        new = rounds.save(step.join(reached, "node", "left_anti").withColumn("hops", F.lit(hops)), "new", hops)
        if new.isEmpty():
            return reached
        reached = rounds.save(reached.unionByName(new), "reached", hops)
        rounds.drop_before("reached", hops - 1)
        rounds.drop_before("new", hops - 1)
        frontier = new


def earliest_arrivals(calls: DataFrame, walks: DataFrame, source: str, start: int) -> DataFrame:
    """Earliest time each stop can be reached from ``source`` at ``start``: ``stop_id``, ``at``.

    ``calls`` are train stops in order (stop_id, train_id, call, arrive,
    depart), ``walks`` footpaths (src, dst, walk_s). Each round takes the stops
    whose time improved, boards the trains leaving them from then on and walks
    their footpaths. Per train the earliest boarded call is kept, so a later
    round only looks at the calls that it newly opens up.
    """
    spark = calls.sparkSession
    rounds = RoundTables(spark, "earliest_arrivals")
    calls = rounds.save(calls, "calls", 0)
    walks = rounds.save(walks, "walks", 0)
    reached = rounds.save(spark.createDataFrame([(source, start)], "stop_id string, at long"), "reached", 0)
    boarded = rounds.save(spark.createDataFrame([], "train_id string, boarded long"), "boarded", 0)
    improved = reached
    round_no = 0
    while True:
        round_no += 1
        opened = calls.join(improved, "stop_id").where(F.col("depart") >= F.col("at")).groupBy("train_id").agg(
            F.min("call").alias("first_call"))
        opened = rounds.save(opened.join(boarded, "train_id", "left").where(
            F.col("boarded").isNull() | (F.col("first_call") < F.col("boarded"))), "opened", round_no)
        rides = calls.join(opened, "train_id").where(
            (F.col("call") > F.col("first_call")) & (F.col("boarded").isNull() | (F.col("call") <= F.col("boarded"))))
        on_foot = improved.join(walks, improved["stop_id"] == walks["src"]).select(
            F.col("dst").alias("stop_id"), (F.col("at") + F.col("walk_s")).alias("at"))
        offers = rides.select("stop_id", F.col("arrive").alias("at")).unionByName(on_foot).groupBy("stop_id").agg(
            F.min("at").alias("at"))
        known = reached.withColumnRenamed("at", "_known")
        improved = rounds.save(offers.join(known, "stop_id", "left").where(
            F.col("_known").isNull() | (F.col("at") < F.col("_known"))).select("stop_id", "at"), "improved", round_no)
        if improved.isEmpty():
            return reached
        reached = rounds.save(reached.unionByName(improved).groupBy("stop_id").agg(F.min("at").alias("at")),
                              "reached", round_no)
        now = opened.select("train_id", F.col("first_call").cast("long").alias("boarded"))
        boarded = rounds.save(boarded.unionByName(now).groupBy("train_id").agg(F.min("boarded").alias("boarded")),
                              "boarded", round_no)
        for name in ("reached", "boarded", "opened", "improved"):
            rounds.drop_before(name, round_no)
