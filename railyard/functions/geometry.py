"""Planar geometry on longitude/latitude degrees as column expressions.

Points are ``struct<lon: double, lat: double>``. Polygons are parsed from WKT
into rings (outer ring first, then holes) and a flat edge list, so that
containment is a vectorised array expression rather than a per-row library.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# WKT grammar accepted for a zone: optional SRID prefix, POLYGON in any case,
# rings of "lon lat" decimal pairs; spaces are free around parentheses and commas.
# Every pattern matches a short text or a plain run, so a ring may have any length.
_NUM = r"[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_PAIR = rf"^\s*{_NUM}\s+{_NUM}\s*$"
_POLYGON = r"(?s)^(?:SRID=4326;)?\s*(?i:POLYGON)\s*\((.*)\)$"

POINT_TYPE = "struct<lon:double,lat:double>"
EDGE_TYPE = "struct<x1:double,y1:double,x2:double,y2:double>"


def planar_distance(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Euclidean distance in degrees."""
    dx = lon1 - lon2
    dy = lat1 - lat2
    return F.sqrt(dx * dx + dy * dy)


def wkt_rings(geom: Column) -> Column:
    """Parse polygon WKT into ``array<array<point>>``; null when the text is not valid.

    Valid means the grammar above plus at least four points per ring with the
    first point equal to the last.
    """
    text = F.trim(geom)
    body = F.regexp_extract(text, _POLYGON, 1)
    ring_texts = F.regexp_extract_all(body, F.lit(r"\(([^()]*)\)"), 1)
    between = F.split(F.regexp_replace(body, r"\([^()]*\)", "ring"), ",", -1)
    ok = F.forall(between, lambda part: part.rlike(r"^\s*ring\s*$")) & F.forall(
        ring_texts, lambda ring: F.forall(F.split(ring, ",", -1), lambda pair: pair.rlike(_PAIR)))
    rings = F.transform(
        ring_texts,
        lambda ring: F.transform(
            F.split(F.trim(ring), r"\s*,\s*"),
            lambda pair: F.struct(
                F.split(F.trim(pair), r"\s+")[0].try_cast("double").alias("lon"),
                F.split(F.trim(pair), r"\s+")[1].try_cast("double").alias("lat"),
            ),
        ),
    )
    closed = F.forall(
        rings,
        lambda r: (F.size(r) >= 4)
        & (r[0]["lon"] == F.element_at(r, -1)["lon"])
        & (r[0]["lat"] == F.element_at(r, -1)["lat"]),
    )
    parsed = F.when(ok, rings)
    return F.when(ok & F.coalesce(F.when(ok, closed), F.lit(False)), parsed)


def ring_edges(rings: Column) -> Column:
    """All edges of all rings as ``array<struct<x1,y1,x2,y2>>``."""
    return F.flatten(
        F.transform(
            rings,
            lambda r: F.zip_with(
                F.slice(r, 1, F.size(r) - 1),
                F.slice(r, 2, F.size(r) - 1),
                lambda a, b: F.struct(
                    a["lon"].alias("x1"), a["lat"].alias("y1"),
                    b["lon"].alias("x2"), b["lat"].alias("y2"),
                ),
            ),
        )
    )


def _crosses(e: Column, px: Column, py: Column, right: Column, top: Column) -> Column:
    """Edge ``e`` is crossed once on the way from (px, py) straight to x = ``right``, then up to ``top``.

    Both legs use the half-open rule: an end point on a leg's line counts as below or left of it.
    """
    x_at = e["x1"] + (py - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"])
    y_at = e["y1"] + (right - e["x1"]) * (e["y2"] - e["y1"]) / (e["x2"] - e["x1"])
    across = F.when((e["y1"] > py) != (e["y2"] > py), (px < x_at) & (x_at <= right)).otherwise(F.lit(False))
    upward = F.when((e["x1"] > right) != (e["x2"] > right), (py < y_at) & (y_at <= top)).otherwise(F.lit(False))
    return across != upward


def _on_edge(e: Column, px: Column, py: Column) -> Column:
    """(px, py) lies on the closed segment ``e``."""
    cross = (px - e["x1"]) * (e["y2"] - e["y1"]) - (py - e["y1"]) * (e["x2"] - e["x1"])
    return (
        (cross == 0.0)
        & (px >= F.least(e["x1"], e["x2"])) & (px <= F.greatest(e["x1"], e["x2"]))
        & (py >= F.least(e["y1"], e["y2"])) & (py <= F.greatest(e["y1"], e["y2"]))
    )


def odd_crossings(edges: Column, px: Column, py: Column, right: Column, top: Column, odd: Column) -> Column:
    """Even-odd rule over outer ring and holes together: inside the outer ring and outside every hole.

    ``odd`` says whether the point (``right``, ``top``) is inside, so only edges
    on the way there matter. With infinite ``right`` the way is a plain ray.
    """
    crossings = F.size(F.filter(edges, lambda e: _crosses(e, px, py, right, top)))
    return ((crossings % 2) == 1) != odd


def strictly_contains(edges: Column, px: Column, py: Column, right: Column, top: Column, odd: Column) -> Column:
    """As ``odd_crossings``, but a point on any edge or vertex is outside."""
    return odd_crossings(edges, px, py, right, top, odd) & ~F.exists(edges, lambda e: _on_edge(e, px, py))


def meets_square(e: Column, x: Column, y: Column, half: float | Column) -> Column:
    """Segment ``e`` has a point in the square around (x, y) that reaches ``half`` to each side."""
    dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
    return (
        (F.least(e["x1"], e["x2"]) <= x + half) & (F.greatest(e["x1"], e["x2"]) >= x - half)
        & (F.least(e["y1"], e["y2"]) <= y + half) & (F.greatest(e["y1"], e["y2"]) >= y - half)
        & (F.abs((x - e["x1"]) * dy - (y - e["y1"]) * dx) <= half * (F.abs(dx) + F.abs(dy)))
    )


def in_box(px: Column, py: Column, min_x: Column, min_y: Column, max_x: Column, max_y: Column) -> Column:
    """Open bounding-box test, a cheap filter before containment."""
    return (px > min_x) & (px < max_x) & (py > min_y) & (py < max_y)
