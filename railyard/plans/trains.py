"""Per-train movement reports: dwells, segments, headways and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.functions.timefn import epoch_to_timestamp
from railyard.operators.ordered import hour_chunk_of_epoch, with_previous, with_running_sum, runs
from railyard.operators.quantiles import exact_quantile
from railyard.session import written
from railyard.sources.tables import read_table

EVENT_ORDER = ["event_epoch", "batch_ts", "seq"]
SESSION_GAP_S = 300


def _reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vehicle_positions").where(
        F.col("train_id").isNotNull() & F.col("event_epoch").isNotNull()).select(
        "train_id", "seq", "batch_ts", "event_epoch", "current_status", "current_stop_id")


def dwells(reports: DataFrame) -> DataFrame:
    """Maximal runs of a train's consecutive STOPPED_AT reports at one non-empty stop id.

    Columns: train_id, run_index, current_stop_id, arrive_epoch, depart_epoch, reports,
    the first report's route_id if the reports have one, and the sessions of the
    first and last report if these are numbered.
    """
    member = (F.col("current_status") == "STOPPED_AT") & F.col("current_stop_id").isNotNull() & (
        F.col("current_stop_id") != "")
    labelled = runs(reports, ["train_id"], EVENT_ORDER, hour_chunk_of_epoch(F.col("event_epoch")), member,
                    same_run=["current_stop_id"])
    route = [F.min_by("route_id", F.struct(*EVENT_ORDER)).alias("route_id")] if "route_id" in reports.columns else []
    sessions = [F.min("session").alias("arrive_session"), F.max("session").alias("depart_session")] if (
        "session" in reports.columns) else []
    return labelled.groupBy("train_id", "run_index").agg(
        *route, *sessions, F.first("current_stop_id").alias("current_stop_id"),
        F.min("event_epoch").alias("arrive_epoch"), F.max("event_epoch").alias("depart_epoch"),
        F.count(F.lit(1)).alias("reports"),
    )


def stop_dwell_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each dwell of each train at a stop, with arrival, departure and length."""
    d = dwells(_reports(spark, folder))
    return d.select(
        "train_id", F.col("run_index").cast("int").alias("run_index"), "current_stop_id",
        epoch_to_timestamp(F.col("arrive_epoch")).alias("arrive"),
        epoch_to_timestamp(F.col("depart_epoch")).alias("depart"),
        "reports", (F.col("depart_epoch") - F.col("arrive_epoch")).alias("dwell_s"),
    )


def traversals(stays: DataFrame) -> DataFrame:
    """Moves of a train between consecutive dwells at different stops.

    Adds from_stop_id, to_stop_id and travel_s to the later dwell, and the
    earlier dwell's columns with the prefix ``prev_``.
    """
    values = [c for c in stays.columns if c not in ("train_id", "run_index", "reports")]
    prev = with_previous(stays, ["train_id"], ["run_index"], F.floor(F.col("arrive_epoch") / F.lit(3600)), values)
    return prev.where(F.col("has_prev") & (F.col("prev_current_stop_id") != F.col("current_stop_id"))).withColumns({
        "from_stop_id": F.col("prev_current_stop_id"), "to_stop_id": F.col("current_stop_id"),
        "travel_s": F.col("arrive_epoch") - F.col("prev_depart_epoch")})


def segment_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Travel times between consecutive dwells of a train at different stops."""
    legs = traversals(dwells(_reports(spark, folder))).select("from_stop_id", "to_stop_id", "travel_s")
    keys = ["from_stop_id", "to_stop_id"]
    spread = legs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("traversals"), F.min("travel_s").alias("min_s"), F.max("travel_s").alias("max_s"))
    return spread.join(exact_quantile(legs, keys, "travel_s", "median_s", width=3600), keys).select(
        *keys, "traversals", "min_s", "median_s", "max_s")


def stop_headways(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals per stop with mean and largest gap between successive arrivals."""
    d = dwells(_reports(spark, folder)).select("current_stop_id", "arrive_epoch", "train_id", "run_index")
    prev = with_previous(d, ["current_stop_id"], ["arrive_epoch", "train_id", "run_index"],
                         hour_chunk_of_epoch(F.col("arrive_epoch")), ["arrive_epoch"])
    gap = F.col("arrive_epoch") - F.col("prev_arrive_epoch")
    return prev.groupBy("current_stop_id").agg(
        F.count(F.lit(1)).alias("arrivals"),
        # Successive gaps telescope: their mean is (last - first) / (arrivals - 1).
        F.when(F.count(F.lit(1)) > 1,
               (F.max("arrive_epoch") - F.min("arrive_epoch")).cast("double") / (F.count(F.lit(1)) - 1))
        .alias("mean_headway_s"),
        F.max(gap).alias("max_headway_s"),
    )


def with_sessions(reports: DataFrame) -> DataFrame:
    """Add ``session``: the number of the train's activity session, split by more than five minutes of silence."""
    chunk = hour_chunk_of_epoch(F.col("event_epoch"))
    prev = with_previous(reports, ["train_id"], EVENT_ORDER, chunk, ["event_epoch"])
    starts = prev.withColumn("_start", F.when(
        ~F.col("has_prev") | (F.col("event_epoch") - F.col("prev_event_epoch") > SESSION_GAP_S), 1).otherwise(0))
    return with_running_sum(starts, ["train_id"], EVENT_ORDER, chunk, "_start", "session").drop(
        "_start", "has_prev", "prev_event_epoch")


def train_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Activity sessions per train, split by more than five minutes of silence."""
    return with_sessions(_reports(spark, folder)).groupBy("train_id", "session").agg(
        epoch_to_timestamp(F.min("event_epoch")).alias("session_start"),
        epoch_to_timestamp(F.max("event_epoch")).alias("session_end"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("current_stop_id").alias("distinct_stops"),
    ).drop("session")


def delay_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Where and when trains were held up between two stops, with the trains and the time they lost.

    A move is slow when it takes more than twice its segment's median while the
    train keeps reporting. Slow moves that overlap or touch are one incident.
    """
    segment = ["from_stop_id", "to_stop_id"]
    moves = written(traversals(dwells(with_sessions(_reports(spark, folder)))).select(
        *segment, "train_id", "travel_s", F.col("prev_depart_epoch").alias("depart"), F.col("arrive_epoch").alias("arrive"),
        (F.col("prev_depart_session") == F.col("arrive_session")).alias("reporting")), "train-moves")
    usual = exact_quantile(moves, segment, "travel_s", "median_s", width=3600)
    slow = written(moves.where("reporting").join(usual, segment).where("travel_s > 2 * median_s").select(
        *segment, "train_id", "depart", "arrive", (F.col("travel_s") - F.col("median_s")).alias("lost_s")), "slow-moves")
    # An incident begins where trains are held up and none was before; one that ends then still counts.
    ends = F.explode(F.array(F.struct(F.col("depart").alias("at"), F.lit(1).alias("held")),
                             F.struct(F.col("arrive").alias("at"), F.lit(-1).alias("held")))).alias("e")
    changes = slow.select(*segment, ends).groupBy(*segment, F.col("e.at").alias("at")).agg(
        F.sum("e.held").alias("change"), F.max("e.held").alias("opens"))
    chunk = hour_chunk_of_epoch(F.col("at"))
    held = with_running_sum(changes, segment, ["at"], chunk, "change", "held")
    begins = ((F.col("opens") == 1) & (F.col("held") == F.col("change"))).cast("int")
    numbered = with_running_sum(held, segment, ["at"], chunk, begins, "incident").select(
        *segment, F.col("at").alias("depart"), "incident")
    return slow.join(numbered, [*segment, "depart"]).groupBy(*segment, "incident").agg(
        epoch_to_timestamp(F.min("depart")).alias("started"), epoch_to_timestamp(F.max("arrive")).alias("ended"),
        F.countDistinct("train_id").alias("trains"), F.sum("lost_s").alias("lost_s")).drop("incident")
