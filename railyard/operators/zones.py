"""Scoring zones: WKT parsing, point-in-zone membership and the multiplier.

Zones and points meet on a grid whose cells grow with the zones: an equi-join
on the cell, followed by the exact test. The cells of a zone with many edges
are split like a quadtree: those inside the zone need no edges, those outside
are dropped, and those on its border hold only the edges that pass through.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.functions.geometry import (EDGE_TYPE, in_box, meets_square, odd_crossings, ring_edges, strictly_contains,
                                         wkt_rings)
from railyard.session import written

# Cell size in degrees at level 0; each level above doubles it. Being irrational, it keeps
# written coordinates off the cell borders.
BASE_CELL = 0.01 * math.sqrt(2)
CELL_EDGES = 64            # a cell with more edges of one zone is split
SPLIT_LEVELS = 2           # ... into 4 x 4 cells
FINEST_LEVEL = -14         # about 0.1 m: many edges may meet in one point, which no split parts

CELL_ZONE_TYPE = (
    "struct<zone_id:int,multiplier:int,min_lon:double,min_lat:double,max_lon:double,max_lat:double,"
    f"edges:array<{EDGE_TYPE}>,right:double,top:double,odd:boolean>"
)


def parse_zones(zones: DataFrame) -> DataFrame:
    """One row per zone: validity, ring and vertex counts, outer-ring bounds, edges."""
    parsed = zones.select("zone_id", "zone_name", "multiplier", "geom").withColumn("rings", wkt_rings(F.col("geom")))
    outer = F.col("rings")[0]
    return parsed.select(
        "zone_id", "zone_name", "multiplier",
        F.col("rings").isNotNull().alias("valid"),
        F.size("rings").alias("ring_count"),
        F.size(outer).alias("vertex_count"),
        F.array_min(F.transform(outer, lambda p: p["lon"])).alias("min_lon"),
        F.array_min(F.transform(outer, lambda p: p["lat"])).alias("min_lat"),
        F.array_max(F.transform(outer, lambda p: p["lon"])).alias("max_lon"),
        F.array_max(F.transform(outer, lambda p: p["lat"])).alias("max_lat"),
        "rings",
    ).withColumn("edges", F.when(F.col("valid"), ring_edges(F.col("rings"))))


def zone_geometry_report(zones: DataFrame) -> DataFrame:
    """Validity flag, ring count, outer vertex count and bounds per zone."""
    p = parse_zones(zones)
    valid = F.col("valid")
    return p.select(
        "zone_id", "valid",
        F.when(valid, F.col("ring_count")).cast("int").alias("ring_count"),
        F.when(valid, F.col("vertex_count")).cast("int").alias("vertex_count"),
        *[F.when(valid, F.col(c)).alias(c) for c in ("min_lon", "min_lat", "max_lon", "max_lat")],
    )


def usable_zones(zones: DataFrame) -> DataFrame:
    """Valid zones with their bounds and edges; null multipliers are kept."""
    return parse_zones(zones).where("valid").select(
        "zone_id", "multiplier", "min_lon", "min_lat", "max_lon", "max_lat", "edges")


def _cell_size(level: Column) -> Column:
    return F.lit(BASE_CELL) * F.pow(F.lit(2.0), level)


def zone_cells(zones: DataFrame) -> DataFrame:
    """One row per zone and grid cell that it touches: (level, gx, gy, zone).

    A zone lies on the level whose cells are at least as large as its bounding
    box, so it touches at most four of them, however large it is.
    """
    z = usable_zones(zones)
    extent = F.greatest(F.col("max_lon") - F.col("min_lon"), F.col("max_lat") - F.col("min_lat"))
    level = F.greatest(F.lit(0), F.ceil(F.log2(F.greatest(extent, F.lit(BASE_CELL)) / BASE_CELL))).cast("int")
    placed = z.withColumn("level", level)
    size = _cell_size(F.col("level"))
    for out, low, high in (("gx", "min_lon", "max_lon"), ("gy", "min_lat", "max_lat")):
        placed = placed.withColumn(out, F.explode(F.sequence(F.floor(F.col(low) / size), F.floor(F.col(high) / size))))
    far = F.lit(math.inf)
    zone = F.struct("zone_id", "multiplier", "min_lon", "min_lat", "max_lon", "max_lat", "edges",
                    far.alias("right"), far.alias("top"), F.lit(False).alias("odd"))
    return placed.select("level", "gx", "gy", zone.alias("zone"))


def split_cells(cells: DataFrame) -> DataFrame:
    """Each row of ``cells`` as the smaller cells that the zone covers at least partly."""
    parts = 2 ** SPLIT_LEVELS
    small = cells.withColumn("level", F.col("level") - SPLIT_LEVELS)
    for axis in ("gx", "gy"):
        small = small.withColumn(axis, F.explode(F.sequence(
            F.col(axis) * parts, F.col(axis) * parts + parts - 1)))
    size, zone = _cell_size(F.col("level")), F.col("zone")
    x, y = (F.col("gx") + 0.5) * size, (F.col("gy") + 0.5) * size
    right, top = (F.col("gx") + 1) * size, (F.col("gy") + 1) * size
    half = size * (0.5 + 1e-6)  # an edge along the border belongs to both sides
    inside = odd_crossings(zone["edges"], right, top, zone["right"], zone["top"], zone["odd"])
    part = zone.withField("edges", F.filter(zone["edges"], lambda e: meets_square(e, x, y, half))).withField(
        "right", right).withField("top", top).withField("odd", inside)
    return small.select("level", "gx", "gy", part.alias("zone")).where("size(zone.edges) > 0 OR zone.odd")


def subdivided(cells: DataFrame) -> DataFrame:
    """``cells`` with every cell split that holds more than ``CELL_EDGES`` edges of a zone."""
    crowded = (F.size("zone.edges") > CELL_EDGES) & (F.col("level") - SPLIT_LEVELS >= FINEST_LEVEL)
    done = []
    while not cells.where(crowded).isEmpty():
        done.append(cells.where(~crowded))
        cells = written(split_cells(cells.where(crowded)), "zone_cells")
    return reduce(DataFrame.unionByName, done, cells)


class ZoneSet:
    """Valid zones prepared for membership tests against many points.

    The cells are written once; a point looks up its cell on each level in use
    (zone sizes that differ by 2x share a level, so these are few). Spark
    broadcasts the cells when they are small, so points are then matched where
    they are.
    """

    def __init__(self, zones: DataFrame):
        self._store(zone_cells(zones))
        if self.most_edges > CELL_EDGES:
            self._store(subdivided(self.cells.select("level", "gx", "gy", F.explode("zones").alias("zone"))))

    def _store(self, cells: DataFrame) -> None:
        self.cells = written(cells.groupBy("level", "gx", "gy").agg(F.collect_list("zone").alias("zones")), "zone_cells")
        edges = F.array_max(F.transform("zones", lambda z: F.size(z["edges"])))
        levels = self.cells.groupBy("level").agg(F.max(edges).alias("edges")).collect()
        self.levels = sorted(r["level"] for r in levels)
        self.most_edges = max((r["edges"] for r in levels), default=0)

    def _with_hits(self, points: DataFrame, lon: str, lat: str) -> DataFrame:
        """Add ``_hits``: the zones strictly containing each point."""
        x, y = F.col(lon), F.col(lat)
        d = points.withColumn("_hits", F.array().cast(f"array<{CELL_ZONE_TYPE}>"))
        for level in self.levels:
            size = BASE_CELL * 2.0 ** level
            cells = self.cells.where(F.col("level") == level).select(
                F.col("gx").alias("_gx"), F.col("gy").alias("_gy"), F.col("zones").alias("_zones"))
            inside = F.filter("_zones", lambda z: in_box(
                x, y, z["min_lon"], z["min_lat"], z["max_lon"], z["max_lat"]) & strictly_contains(
                z["edges"], x, y, z["right"], z["top"], z["odd"]))
            d = d.withColumn("_gx", F.floor(x / size)).withColumn("_gy", F.floor(y / size)).join(
                cells, ["_gx", "_gy"], "left").withColumn(
                "_hits", F.when(F.col("_zones").isNull(), F.col("_hits")).otherwise(F.concat("_hits", inside))).drop(
                "_gx", "_gy", "_zones")
        return d

    def with_multiplier(self, points: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
        """Add ``multiplier``: the largest non-null multiplier of containing zones, else 1."""
        best = F.array_max(F.transform("_hits", lambda z: z["multiplier"]))
        return self._with_hits(points, lon, lat).withColumn(
            "multiplier", F.coalesce(best, F.lit(1)).cast("int")).drop("_hits")

    def pairs(self, points: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
        """Each point row with each zone containing it: adds ``zone_id``, ``multiplier``."""
        return self._with_hits(points, lon, lat).withColumn("_zone", F.explode("_hits")).withColumns({
            "zone_id": F.col("_zone.zone_id"), "multiplier": F.col("_zone.multiplier")}).drop("_hits", "_zone")

    def with_zone_ids(self, points: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
        """Add ``zone_ids``: sorted ids of the valid zones strictly containing each point."""
        ids = F.array_sort(F.transform("_hits", lambda z: z["zone_id"]))
        return self._with_hits(points, lon, lat).withColumn("zone_ids", ids).drop("_hits")
