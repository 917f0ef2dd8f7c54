"""Stop-level reports: unknown ids, static-feed checks, stop location audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.functions.geometry import planar_distance
from railyard.functions.text import normalized_id
from railyard.operators.graph import connected_components
from railyard.operators.quantiles import exact_quantile
from railyard.session import written
from railyard.sources.tables import read_table


def unknown_stop_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stop ids in positions matching no static stop, with volume and a normalised-match hint."""
    pos = read_table(spark, folder, "vehicle_positions")
    stop_ids = read_table(spark, folder, "stops").select(F.col("stop_id").alias("_sid")).distinct()
    unknown = pos.join(stop_ids, pos["current_stop_id"] == F.col("_sid"), "left_anti")
    per_id = unknown.groupBy("current_stop_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("train_id").alias("trains"),
        F.sum(F.coalesce((F.col("latitude") == 0.0) | (F.col("longitude") == 0.0), F.lit(False)).cast("long"))
        .alias("zero_coordinate_rows"),
    )
    # Normalisation runs once per distinct id on each side, never per position.
    known_norm = stop_ids.select(normalized_id(F.col("_sid")).alias("_norm")).distinct()
    with_norm = per_id.withColumn("_norm", normalized_id(F.col("current_stop_id")))
    matched = with_norm.join(known_norm.withColumn("_hit", F.lit(True)), "_norm", "left")
    return matched.select(
        "current_stop_id", "rows", "trains", "zero_coordinate_rows",
        (F.col("current_stop_id").isNotNull() & F.coalesce("_hit", F.lit(False))).alias("near_match"),
    )


def static_feed_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Broken references, repeated ids and unusable coordinates in the static tables."""
    stops = read_table(spark, folder, "stops")
    routes = read_table(spark, folder, "routes")
    trips = read_table(spark, folder, "trips")
    transfers = read_table(spark, folder, "transfers")
    stop_ids = stops.select(F.col("stop_id").alias("_id")).distinct()

    dup = stops.groupBy("stop_id").count().where("count > 1").select(
        F.lit("stops").alias("table_name"), F.col("stop_id").alias("item"), F.lit("duplicate_id").alias("check_name"))
    parents = stops.where(F.col("parent_station").isNotNull())
    missing_parent = parents.join(stop_ids, parents["parent_station"] == F.col("_id"), "left_anti").select(
        F.lit("stops"), F.col("stop_id"), F.lit("missing_parent"))
    bad = F.col("stop_lat").isNull() | F.col("stop_lon").isNull() | (F.col("stop_lat") == 0.0) | (F.col("stop_lon") == 0.0)
    bad_coords = stops.where(bad).select(F.lit("stops"), F.col("stop_id"), F.lit("bad_coordinates"))
    route_ids = routes.select(F.col("route_id").alias("_rid")).distinct()
    unknown_route = trips.join(route_ids, trips["route_id"] == F.col("_rid"), "left_anti").select(
        F.lit("trips"), F.col("trip_id"), F.lit("unknown_route"))
    pair = F.concat(F.col("from_stop_id"), F.lit(">"), F.col("to_stop_id"))
    from_unknown = transfers.join(stop_ids, transfers["from_stop_id"] == F.col("_id"), "left_anti")
    to_unknown = transfers.join(stop_ids, transfers["to_stop_id"] == F.col("_id"), "left_anti")
    unknown_stop = from_unknown.unionByName(to_unknown).select(F.lit("transfers"), pair, F.lit("unknown_stop"))
    repeated = transfers.groupBy(*transfers.columns).count().where("count > 1").select(
        F.lit("transfers"), pair, F.lit("repeated_row"))
    parts = [missing_parent, bad_coords, unknown_route, unknown_stop, repeated]
    out = dup
    for p in parts:
        out = out.union(p.toDF("table_name", "item", "check_name"))
    return out.distinct()


def stop_location_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Static stop coordinates against positions reported while stopped there."""
    stops = read_table(spark, folder, "stops")
    usable = (F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull()
              & (F.col("stop_lat") != 0.0) & (F.col("stop_lon") != 0.0))
    single = stops.groupBy("stop_id").agg(
        F.count(F.lit(1)).alias("_n"), F.first("stop_lat").alias("stop_lat"), F.first("stop_lon").alias("stop_lon"),
    ).where((F.col("_n") == 1) & usable).drop("_n")
    pos = read_table(spark, folder, "vehicle_positions").where(
        (F.col("current_status") == "STOPPED_AT") & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & (F.col("latitude") != 0.0) & (F.col("longitude") != 0.0))
    s = single
    reports = pos.join(s, pos["current_stop_id"] == s["stop_id"]).withColumn(
        "offset", planar_distance(F.col("longitude"), F.col("latitude"), F.col("stop_lon"), F.col("stop_lat")))
    spread = reports.groupBy("stop_id").agg(F.count(F.lit(1)).alias("reports"), F.max("offset").alias("max_offset"))
    return spread.join(exact_quantile(reports, ["stop_id"], "offset", "median_offset", width=0.0001), "stop_id").select(
        "stop_id", "reports", "median_offset", "max_offset")


CLUSTER_CELL = 0.0005          # about 50 m
MOVED_STOP_OFFSET = 0.001      # static location farther than this from every cluster of the stop: suggest a correction


def stop_position_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Where trains really stop: every cluster of stopped-report coordinates per stop id.

    Reports (STOPPED_AT, non-zero coordinates) are counted on a 0.0005-degree
    grid; cells of a stop that touch, corners included, form a cluster, and the
    mean of its reports is an inferred location. ``cluster_rank`` orders a
    stop's clusters by reports. The suggestion compares the stop with its
    static location: 'fill' when that is missing or zero, 'correct' when it
    lies more than 0.001 degrees from every cluster, else 'ok'.
    """
    pos = read_table(spark, folder, "vehicle_positions").where(
        (F.col("current_status") == "STOPPED_AT") & (F.col("current_stop_id") != "")
        & (F.col("latitude") != 0.0) & (F.col("longitude") != 0.0))
    cells = written(pos.groupBy(
        F.struct(F.col("current_stop_id").alias("stop_id"), F.floor(F.col("longitude") / CLUSTER_CELL).alias("cx"),
                 F.floor(F.col("latitude") / CLUSTER_CELL).alias("cy")).alias("id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("latitude").alias("lat_sum"), F.sum("longitude").alias("lon_sum")),
        "stop_cells")
    # Half of the eight neighbours: each touching pair is named once.
    ahead = F.explode(F.array(*[F.struct((F.col("id.cx") + dx).alias("cx"), (F.col("id.cy") + dy).alias("cy"))
                                for dx, dy in ((1, -1), (1, 0), (1, 1), (0, 1))]))
    beside = cells.select(F.col("id").alias("src"), ahead.alias("c")).select(
        "src", F.struct(F.col("src.stop_id").alias("stop_id"), "c.cx", "c.cy").alias("dst"))
    touching = beside.join(cells.select(F.col("id").alias("dst")), "dst", "left_semi")
    clusters = cells.join(connected_components(cells.select("id"), touching), "id").groupBy("component").agg(
        F.sum("n").alias("cluster_reports"), (F.sum("lat_sum") / F.sum("n")).alias("inferred_lat"),
        (F.sum("lon_sum") / F.sum("n")).alias("inferred_lon")).withColumn("stop_id", F.col("component.stop_id"))
    static = read_table(spark, folder, "stops").groupBy("stop_id").agg(
        F.min("stop_lat").alias("static_lat"), F.min("stop_lon").alias("static_lon"))
    missing = ~F.coalesce((F.col("static_lat") != 0.0) & (F.col("static_lon") != 0.0), F.lit(False))
    offset = F.when(~missing, planar_distance(F.col("inferred_lon"), F.col("inferred_lat"),
                                              F.col("static_lon"), F.col("static_lat")))
    per_stop = Window.partitionBy("stop_id")
    ranked = clusters.join(static, "stop_id", "left").withColumn("offset", offset).withColumn(
        "cluster_rank", F.row_number().over(per_stop.orderBy(F.col("cluster_reports").desc(), "component")))
    return ranked.select(
        "stop_id", "cluster_rank", F.sum("cluster_reports").over(per_stop).alias("reports"), "cluster_reports",
        "inferred_lat", "inferred_lon", "static_lat", "static_lon", "offset",
        F.when(missing, "fill").when(F.min("offset").over(per_stop) > MOVED_STOP_OFFSET, "correct")
        .otherwise("ok").alias("suggestion"))
