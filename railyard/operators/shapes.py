"""Map matching against route shapes: nearest shape point and distance to shape lines.

Route geometry is a small dimension that Spark broadcasts, so positions are
matched where they are, without shuffling them by route.
Grid cells prune candidates; a candidate closer than the cell size is provably
the nearest, and only unresolved positions are compared with every point or
segment of their route.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions.geometry import planar_distance
from railyard.session import written

SNAP_LEVELS = (0.002, 0.02)


def route_shape_points(trips: DataFrame, shapes: DataFrame) -> DataFrame:
    """(route_id, shape_id, shape_pt_sequence, lon, lat) for every shape used by a route's trips."""
    route_shapes = trips.select("route_id", "shape_id").where(F.col("shape_id").isNotNull()).distinct()
    pts = shapes.dropDuplicates(["shape_id", "shape_pt_sequence"]).select(
        "shape_id", "shape_pt_sequence", F.col("shape_pt_lon").alias("s_lon"), F.col("shape_pt_lat").alias("s_lat"))
    return route_shapes.join(pts, "shape_id")


def _cells(lon: Column, lat: Column, size: float, reach: float):
    return (F.explode(F.sequence(F.floor((lon - reach) / size), F.floor((lon + reach) / size))),
            F.explode(F.sequence(F.floor((lat - reach) / size), F.floor((lat + reach) / size))))


def _nearest(shape_points: str) -> Column:
    """The nearest of a position's ``shape_points``; ties to smaller shape_id, then sequence."""
    return F.array_min(F.transform(shape_points, lambda p: F.struct(
        planar_distance(F.col("lon"), F.col("lat"), p["s_lon"], p["s_lat"]).alias("distance"),
        p["shape_id"].alias("shape_id"), p["shape_pt_sequence"].alias("shape_pt_sequence"))))


def snap_to_shapes(points: DataFrame, route_points: DataFrame) -> DataFrame:
    """Nearest route shape point per (seq, route_id, lon, lat); ties to smaller shape_id, then sequence.

    A cell holds every shape point that may be nearest to a position in it, so
    each position is settled by its own row: positions are never grouped.
    """
    route_points = written(route_points, "route-points")
    held = F.collect_list(F.struct("shape_id", "shape_pt_sequence", "s_lon", "s_lat")).alias("_near")
    number = route_points.schema["shape_pt_sequence"].dataType.simpleString()
    found = points.select("seq", "route_id", "lon", "lat", F.lit(None).cast(
        f"struct<distance:double,shape_id:string,shape_pt_sequence:{number}>").alias("best"))
    for size in SNAP_LEVELS:
        cx, cy = _cells(F.col("s_lon"), F.col("s_lat"), size, size + 1e-9)
        cells = written(route_points.withColumn("_cx", cx).withColumn("_cy", cy).groupBy("route_id", "_cx", "_cy").agg(held),
                        "shape-cells")
        # Settled positions have no cell, so they meet nothing further.
        open_cell = lambda axis: F.when(F.col("best").isNull(), F.floor(F.col(axis) / size))
        found = found.withColumns({"_cx": open_cell("lon"), "_cy": open_cell("lat")}).join(
            cells, ["route_id", "_cx", "_cy"], "left").withColumn("_found", _nearest("_near")).withColumn(
            "best", F.coalesce("best", F.when(F.col("_found.distance") <= F.lit(size), F.col("_found")))).drop(
            "_cx", "_cy", "_near", "_found")
    routes = written(route_points.groupBy(F.col("route_id").alias("_route")).agg(held), "route-shapes")
    rest = found.join(routes, F.when(F.col("best").isNull(), F.col("route_id")) == F.col("_route"), "left").withColumn(
        "best", F.coalesce("best", _nearest("_near"))).where(F.col("best").isNotNull())
    return rest.select("seq", "lon", "lat", F.col("best.shape_id").alias("shape_id"),
                       F.col("best.shape_pt_sequence").alias("shape_pt_sequence"),
                       F.col("best.distance").alias("distance"))


def route_segments(route_points: DataFrame) -> DataFrame:
    """Consecutive points of each route shape as segments; a one-point shape is a zero-length segment."""
    w = Window.partitionBy("route_id", "shape_id").orderBy("shape_pt_sequence")
    d = route_points.withColumn("x2", F.lead("s_lon").over(w)).withColumn("y2", F.lead("s_lat").over(w)) \
        .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("route_id", "shape_id")))
    return d.where(F.col("x2").isNotNull() | (F.col("_n") == 1)).select(
        "route_id", F.col("s_lon").alias("x1"), F.col("s_lat").alias("y1"),
        F.coalesce("x2", "s_lon").alias("x2"), F.coalesce("y2", "s_lat").alias("y2"))


def segment_cells(segs: DataFrame, size: float) -> DataFrame:
    """Each segment with the grid cells (_cx, _cy) along it.

    The segment is walked in steps of at most one cell, so a long one (a shape
    point at 0, 0) costs cells in proportion to its length, not to its box.
    """
    dx, dy = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    steps = F.greatest(F.lit(1), F.ceil(F.greatest(F.abs(dx), F.abs(dy)) / size)).cast("int")
    d = segs.withColumn("_n", steps).withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
    for out, start, length in (("_cx", "x1", dx), ("_cy", "y1", dy)):
        a = F.col(start) + length * F.col("_i") / F.col("_n")
        b = F.col(start) + length * (F.col("_i") + 1) / F.col("_n")
        d = d.withColumn(out, F.explode(F.sequence(F.floor((F.least(a, b) - 1e-9) / size),
                                                   F.floor((F.greatest(a, b) + 1e-9) / size))))
    return d.drop("_n", "_i").distinct()


def segment_distance(px: Column, py: Column, segment: Column) -> Column:
    """Planar distance from (px, py) to a segment (x1, y1)-(x2, y2)."""
    x1, y1 = segment["x1"], segment["y1"]
    dx, dy = segment["x2"] - x1, segment["y2"] - y1
    len2 = dx * dx + dy * dy
    t = F.when(len2 == 0, F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), ((px - x1) * dx + (py - y1) * dy) / len2)))
    return planar_distance(px, py, x1 + t * dx, y1 + t * dy)


def off_route(points: DataFrame, route_points: DataFrame, threshold: float = 0.005) -> DataFrame:
    """Positions farther than ``threshold`` from every shape line of their route, or with no shape (null).

    A cell holds every segment within the threshold of a position in it, so
    each position is settled by its own row: positions are never grouped.
    """
    key = ["seq", "route_id", "lon", "lat"]
    segs = written(route_segments(route_points).distinct(), "route-segments")
    held = F.collect_list(F.struct("x1", "y1", "x2", "y2"))
    around = segment_cells(segs, threshold)
    for axis in ("_cx", "_cy"):
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    cells = written(around.distinct().groupBy("route_id", "_cx", "_cy").agg(held.alias("_near")), "segment-cells")
    routes = written(segs.groupBy("route_id").agg(held.alias("_line")), "route-lines")
    distance = lambda s: segment_distance(F.col("lon"), F.col("lat"), s)
    close = F.exists("_near", lambda s: distance(s) <= F.lit(threshold))
    far = points.select(*key, F.floor(F.col("lon") / threshold).alias("_cx"), F.floor(F.col("lat") / threshold).alias("_cy")).join(
        cells, ["route_id", "_cx", "_cy"], "left").where(~F.coalesce(close, F.lit(False))).select(*key)
    return far.join(routes, "route_id", "left").select(*key, F.array_min(F.transform("_line", distance)).alias("distance")).where(
        F.col("distance").isNull() | (F.col("distance") > F.lit(threshold)))
