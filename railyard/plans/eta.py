"""Arrival-time model: seconds until a moving train stops at the stop it is heading to.

Labels come from the position history itself: a report heading to stop ``s``
is labelled with the time until the train's first later STOPPED_AT report at
``s``, provided no report in between names another stop. The model is a
hierarchy of training medians that minimises absolute error within each group:
by route, status and how long the train has already been heading to the stop
(groups that widen with that time), then by route and status, then overall. It is trained on
the earliest 80% of labelled reports and evaluated on the rest.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from railyard.operators.ordered import hour_chunk_of_epoch, runs, with_next_value
from railyard.operators.quantiles import exact_quantile
from railyard.session import materialize, run_dir
from railyard.sources.tables import read_table, table_stream_path
from railyard.streaming.scoring import position_stream

MOVING = ("IN_TRANSIT_TO", "INCOMING_AT")
ORDER = ["event_epoch", "batch_ts", "seq"]
TRAIN_SHARE = "0.8"
PRIOR_ROWS = 5             # a group's median counts as its rows against this many at the route's median
MEDIAN_ACCURACY = 10_000
ELAPSED_UNIT_S = 15        # elapsed-time groups start this wide and grow by about a fifth each
ELAPSED_GROWTH = 1.2


def labelled_reports(positions: DataFrame) -> DataFrame:
    """Moving reports with ``target_s``: seconds until the train stops at the stop it heads to."""
    named = positions.where(
        F.col("train_id").isNotNull() & F.col("event_epoch").isNotNull()
        & F.col("current_stop_id").isNotNull() & (F.col("current_stop_id") != "")
    ).select("seq", "train_id", "route_id", "current_status", "current_stop_id", "event_epoch", "batch_ts")
    chunk = hour_chunk_of_epoch(F.col("event_epoch"))
    # Runs of consecutive reports naming the same stop; reports without a stop do not break them.
    same_stop = runs(named, ["train_id"], ORDER, chunk, F.lit(True), same_run=["current_stop_id"])
    # How long the train has been naming this stop when it reports: known at prediction time.
    starts = same_stop.groupBy("train_id", "run_index").agg(F.min("event_epoch").alias("_run_start"))
    same_stop = same_stop.join(starts, ["train_id", "run_index"])
    stopped = same_stop.withColumn(
        "_stop_ev", F.when(F.col("current_status") == "STOPPED_AT", F.col("event_epoch")))
    nxt = with_next_value(stopped, ["train_id", "run_index"], ORDER, chunk, "_stop_ev", "_arrive")
    elapsed = F.col("event_epoch") - F.col("_run_start")
    return nxt.where(F.col("current_status").isin(*MOVING) & F.col("_arrive").isNotNull()).select(
        "seq", "train_id", "route_id", "current_status", "current_stop_id", "event_epoch",
        F.floor(F.log(elapsed / ELAPSED_UNIT_S + 1) / math.log(ELAPSED_GROWTH)).alias("elapsed_bucket"),
        (F.col("_arrive") - F.col("event_epoch")).alias("target_s"))


def split_by_time(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows up to the 80th-percentile report time; test rows after it."""
    row = exact_quantile(labelled, [], "event_epoch", "cut", width=3600, share=TRAIN_SHARE).first()
    if row is None:
        return labelled, labelled.limit(0)
    return labelled.where(F.col("event_epoch") <= row["cut"]), labelled.where(F.col("event_epoch") > row["cut"])


def _median(col: str):
    return F.percentile_approx(col, 0.5, MEDIAN_ACCURACY).cast("double")


def fit_medians(train: DataFrame) -> dict[str, DataFrame]:
    """Median training target overall, per route and status, and per elapsed-time group within these."""
    group = ["route_id", "current_status"]
    fine = train.groupBy(*group, "elapsed_bucket").agg(
        _median("target_s").alias("m_fine"), F.count(F.lit(1)).alias("n_fine"))
    coarse = train.groupBy(*group).agg(_median("target_s").alias("m_coarse"))
    return {"fine": fine, "coarse": coarse, "overall": train.agg(_median("target_s").alias("m_all"))}


def predict(rows: DataFrame, model: dict[str, DataFrame]) -> DataFrame:
    """Add ``predicted_s``: the group's median, drawn towards its route's median when the group is small."""
    overall = F.lit(model["overall"].first()["m_all"])
    d = rows.join(model["fine"], ["route_id", "current_status", "elapsed_bucket"], "left") \
        .join(model["coarse"], ["route_id", "current_status"], "left")
    n = F.coalesce("n_fine", F.lit(0))
    base = F.coalesce("m_coarse", overall)
    return d.withColumn("predicted_s", (
        (n * F.coalesce("m_fine", F.lit(0.0)) + PRIOR_ROWS * base) / (n + PRIOR_ROWS)).cast("double"))


def next_stop_eta_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out predictions of seconds to the next stop, with the true value."""
    labelled = materialize(labelled_reports(read_table(spark, folder, "vehicle_positions")))
    train, test = split_by_time(labelled)
    return predict(test, fit_medians(train)).select("seq", "target_s", "predicted_s")


def moving_reports(positions: DataFrame) -> DataFrame:
    """Reports of trains on their way to a named stop."""
    return positions.where(
        F.col("train_id").isNotNull() & F.col("event_epoch").isNotNull() & F.col("current_status").isin(*MOVING)
        & (F.col("current_stop_id") != ""))


def fit_stop_medians(train: DataFrame) -> DataFrame:
    """One table of medians for single reports: per route and status, overall where both are null.

    Columns: route_id, current_status, overall, median_s. It needs no history
    of the train, so a report's prediction depends on that report alone.
    """
    median = F.expr("median(target_s)").cast("double").alias("median_s")
    per_group = train.groupBy("route_id", "current_status").agg(median).withColumn("overall", F.lit(False))
    return per_group.unionByName(train.agg(median).select(
        F.lit(None).cast("string").alias("route_id"), F.lit(None).cast("string").alias("current_status"),
        F.lit(True).alias("overall"), "median_s"))


def stop_arrival_predictions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds until each moving report's train is stopped at its next stop, predicted as the reports stream in.

    The model is fitted on the training rows and stored before the stream
    starts; the stream joins it and appends to a Parquet sink. Its checkpoint
    makes a restart resume without loss or duplicates.
    """
    state = run_dir(spark, "stop_arrival_predictions")
    train, _ = split_by_time(materialize(labelled_reports(read_table(spark, folder, "vehicle_positions"))))
    fit_stop_medians(train).write.parquet(f"{state}/model")
    stream = position_stream(spark, table_stream_path(folder, "vehicle_positions"))
    return predict_stream(stream, state)


def predict_stream(positions: DataFrame, state: str) -> DataFrame:
    """Run the stream over everything available with the model under ``state``; returns all its predictions."""
    spark = positions.sparkSession
    model = spark.read.parquet(f"{state}/model")
    overall = model.where("overall").first()
    fallback = F.lit((overall and overall["median_s"]) or 0.0)
    groups = model.where("NOT overall").select("route_id", "current_status", "median_s")
    moving = moving_reports(positions)
    same_group = moving["route_id"].eqNullSafe(groups["route_id"]) & (
        moving["current_status"] == groups["current_status"])
    predictions = moving.join(groups, same_group, "left").select(
        "seq", "train_id", "current_stop_id", F.coalesce("median_s", fallback).alias("predicted_s"))
    query = predictions.writeStream.format("parquet").option("path", f"{state}/predictions").option(
        "checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.read.schema(predictions.schema).parquet(f"{state}/predictions")
