"""Spark session settings and the shared state folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session clock, adaptive execution with
# skew-join splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "railyard",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``; when that is unset the SparkContext
    checkpoint folder is used. A local session may fall back to the warehouse
    folder; on a cluster that could be one machine's disk, so it is refused.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that every machine can reach")
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/railyard/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared folder if it is not set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/railyard/rdd-checkpoints")
    return spark.sparkContext.getCheckpointDir()


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` into a fresh folder of the shared folder and read it from there.

    Unlike a checkpoint, the table's size is known to the planner, so Spark
    broadcasts it in later joins when it is small and shuffles it otherwise.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    For intermediates that several later jobs read: they are not recomputed,
    and their lineage is cut, so a lost executor costs a re-read, not a re-run.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
