"""Geometry on longitude/latitude boxes and polygon rings, as column expressions.

Rings are ``array<array<double>>`` of ``[lon, lat]`` positions, polygons
are arrays of rings (outer ring first, then holes), and a polygon set is an
array of polygons.  All tests use Spark's higher-order array functions, so
they run in the JVM without Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from terrapane.functions.columns import col

#: WGS 84 semi-major axis (m) and squared eccentricity.
WGS84_A = 6378137.0
WGS84_E2 = 0.00669437999014


def _authalic_q(lat_deg: Column) -> Column:
    """Snyder's q(phi) on the WGS 84 ellipsoid (equal-area projections)."""
    e = math.sqrt(WGS84_E2)
    s = F.sin(F.radians(lat_deg))
    return (1 - WGS84_E2) * (s / (1 - WGS84_E2 * s * s)
                             - F.log((1 - e * s) / (1 + e * s)) / (2 * e))


def box_area(minx, miny, maxx, maxy) -> Column:
    """Equal-area size, in square metres, of a lon/lat box on WGS 84."""
    dlon = F.radians(col(maxx) - col(minx))
    return WGS84_A * WGS84_A * dlon * (_authalic_q(col(maxy)) - _authalic_q(col(miny))) / 2


def boxes_meet(a: tuple, b: tuple) -> Column:
    """True when two boxes (minx, miny, maxx, maxy) share a point; edges count."""
    aminx, aminy, amaxx, amaxy = [col(c) if isinstance(c, (str, Column)) else F.lit(c) for c in a]
    bminx, bminy, bmaxx, bmaxy = [col(c) if isinstance(c, (str, Column)) else F.lit(c) for c in b]
    return (aminx <= bmaxx) & (amaxx >= bminx) & (aminy <= bmaxy) & (amaxy >= bminy)


def strip_count(area: Column, limit: float) -> Column:
    """Number of equal strips that bring a box under ``limit`` m^2 (1 at the limit)."""
    return F.when(area <= limit, F.lit(1)).otherwise(F.floor(area / limit).cast("int") + 1)


def _edges(ring: Column) -> Column:
    """Consecutive position pairs of a ring, as structs (x1, y1, x2, y2)."""
    return F.zip_with(F.slice(ring, 1, F.size(ring) - 1), F.slice(ring, 2, F.size(ring)),
                      lambda p, q: F.struct(p[0].alias("x1"), p[1].alias("y1"),
                                            q[0].alias("x2"), q[1].alias("y2")))


def _segment_meets_box(e: Column, minx: Column, miny: Column, maxx: Column, maxy: Column) -> Column:
    """A segment meets a filled box when their boxes overlap and the box's
    corners are not all strictly on one side of the segment's line."""
    x1, y1, x2, y2 = e["x1"], e["y1"], e["x2"], e["y2"]
    overlap = ((F.least(x1, x2) <= maxx) & (F.greatest(x1, x2) >= minx)
               & (F.least(y1, y2) <= maxy) & (F.greatest(y1, y2) >= miny))
    dx, dy = x2 - x1, y2 - y1
    sides = [dx * (cy - y1) - dy * (cx - x1)
             for cx, cy in ((minx, miny), (maxx, miny), (maxx, maxy), (minx, maxy))]
    all_pos = sides[0] > 0
    all_neg = sides[0] < 0
    for s in sides[1:]:
        all_pos = all_pos & (s > 0)
        all_neg = all_neg & (s < 0)
    return overlap & ~all_pos & ~all_neg


def _ring_contains(ring: Column, px: Column, py: Column) -> Column:
    """Even-odd ray test of a point against one ring (boundary not decided here)."""
    crossings = F.aggregate(
        _edges(ring), F.lit(0),
        lambda acc, e: acc + F.when(
            ((e["y1"] > py) != (e["y2"] > py))
            & (px < (e["x2"] - e["x1"]) * (py - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]),
            1).otherwise(0))
    return (crossings % 2) == 1


def polygon_meets_box(polygon: Column, minx, miny, maxx, maxy) -> Column:
    """True when a polygon (outer ring minus holes, edges included) and a box share a point.

    Either some edge of some ring meets the box, or, with no edge touching
    it, the whole box lies on one side of every ring, so one corner decides:
    inside the outer ring and in no hole.
    """
    minx, miny, maxx, maxy = col(minx), col(miny), col(maxx), col(maxy)
    edge_hit = F.exists(polygon, lambda ring: F.exists(
        _edges(ring), lambda e: _segment_meets_box(e, minx, miny, maxx, maxy)))
    inside_outer = _ring_contains(F.element_at(polygon, 1), minx, miny)
    holes = F.slice(polygon, 2, F.greatest(F.size(polygon) - 1, F.lit(0)))
    in_hole = F.exists(holes, lambda ring: _ring_contains(ring, minx, miny))
    return edge_hit | (inside_outer & ~in_hole)


def polygons_meet_box(polygons: Column, minx, miny, maxx, maxy) -> Column:
    return F.exists(polygons, lambda p: polygon_meets_box(p, minx, miny, maxx, maxy))
