"""Areas of interest as tiles of a zone's pixel grid.

An area is cut into tiles of 64 x 64 pixels.  A tile that lies inside counts
whole; a tile on the border keeps one 64-bit mask per pixel row.  A pixel
table then meets an area through an equi-join on the tile and, on the border
only, a test of one bit, so no pixel is ever compared with a polygon.

Tiles come from the rows that a polygon covers (a scanline fill):

1. areas are paired with the zones whose pixels they may reach;
2. each polygon edge is laid over the pixel rows that it touches.  Sorted
   along a row, the crossings bound the stretches inside the polygon; edges
   count as inside, also where they only touch a pixel's centre;
3. with a buffer, each edge adds the stretch of the row within that distance
   (a capsule around the edge is convex, so it meets a row in one stretch);
4. a tile that all 64 pixel rows cross from end to end is whole; the rows of
   the others become masks.  So the work follows the length of the border and
   the number of tiles, not the area in pixels.

Positions are rounded to 1e-7 of a pixel (a micrometre), so that an edge
drawn through pixel centres is not missed by the last bit of a coordinate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrapane.functions.geometry import WGS84_A, WGS84_E2
from terrapane.functions.tiles import TILE, TILE_BITS, in_mask, mask_of, tile_key, tile_row
from terrapane.operators.morphology import merge_intervals
from terrapane.session import shared_dir

#: Digits after the point to which pixel positions are rounded.
PLACES = 7
#: Cell size (degrees) of the grid that pairs boxes with areas.
PAIRING_CELL_DEG = 1.0
_ROW = ["path", "zone", "y"]


def box_cells(boxes: DataFrame, cell: float = PAIRING_CELL_DEG) -> DataFrame:
    """Grid cells that each box (minx, miny, maxx, maxy) covers, one row per cell (cx, cy)."""
    cx = F.sequence(F.floor(F.col("minx") / cell).cast("int"), F.floor(F.col("maxx") / cell).cast("int"))
    cy = F.sequence(F.floor(F.col("miny") / cell).cast("int"), F.floor(F.col("maxy") / cell).cast("int"))
    return boxes.select("*", F.explode(cx).alias("cx")).select("*", F.explode(cy).alias("cy"))


def polygon_edges(areas: DataFrame) -> DataFrame:
    """Edges (lon1, lat1, lon2, lat2) of every ring, tagged with (path, poly)."""
    polys = areas.select("path", F.posexplode("polygons").alias("poly", "rings"))
    rings = polys.select("path", "poly", F.explode("rings").alias("ring"))
    pairs = F.zip_with(F.slice("ring", 1, F.size("ring") - 1), F.slice("ring", 2, F.size("ring")),
                       lambda p, q: F.struct(p[0].alias("lon1"), p[1].alias("lat1"),
                                             q[0].alias("lon2"), q[1].alias("lat2")))
    return rings.select("path", "poly", F.explode(pairs).alias("e")).select("path", "poly", "e.*")


def pixel_extents(px: DataFrame, grids: DataFrame) -> DataFrame:
    """Per zone with pixels: the pixel extent, its box in degrees, and the zone's grid."""
    g = px.groupBy("zone").agg(F.min("x").alias("x_lo"), F.max("x").alias("x_hi"),
                               F.min("y").alias("y_lo"), F.max("y").alias("y_hi")).join(
        grids.select("zone", "x0", "y0", "dx", "dy"), "zone")
    return g.withColumns({
        "minx": F.col("x0") + F.col("x_lo") * F.col("dx"), "maxx": F.col("x0") + (F.col("x_hi") + 1) * F.col("dx"),
        "maxy": F.col("y0") - F.col("y_lo") * F.col("dy"), "miny": F.col("y0") - (F.col("y_hi") + 1) * F.col("dy")})


def _metres_per_degree(lat: Column) -> tuple[Column, Column]:
    """(east-west, north-south) metres per degree at latitude ``lat``."""
    s = F.sin(F.radians(lat))
    w = F.sqrt(1 - WGS84_E2 * s * s)
    return (WGS84_A / w * F.cos(F.radians(lat)) * (math.pi / 180),
            WGS84_A * (1 - WGS84_E2) / (w * w * w) * (math.pi / 180))


def _edges_on_grids(areas: DataFrame, extents: DataFrame, buffer_m: float) -> DataFrame:
    """Polygon edges in the pixel coordinates (u east, v south) of every zone that the area may reach."""
    widest = F.greatest(F.abs("miny"), F.abs("maxy"))
    pad_x = buffer_m / (F.lit(110_000) * F.greatest(F.cos(F.radians(widest)), F.lit(0.01)))
    pad_y = F.lit(buffer_m / 110_000)
    boxes = areas.select("path", (F.col("minx") - pad_x).alias("minx"), (F.col("miny") - pad_y).alias("miny"),
                         (F.col("maxx") + pad_x).alias("maxx"), (F.col("maxy") + pad_y).alias("maxy"))
    pairs = box_cells(boxes).select("path", "cx", "cy").join(
        box_cells(extents).drop("minx", "miny", "maxx", "maxy"), ["cx", "cy"]).drop("cx", "cy").distinct()
    column = lambda lon: F.round((F.col(lon) - F.col("x0")) / F.col("dx") - 0.5, PLACES)
    row = lambda lat: F.round((F.col("y0") - F.col(lat)) / F.col("dy") - 0.5, PLACES)
    return polygon_edges(areas).join(pairs, "path").select(
        "*", column("lon1").alias("u1"), row("lat1").alias("v1"), column("lon2").alias("u2"), row("lat2").alias("v2"))


def capsule_span(ax, ay, bx, by, d: float):
    """(lo, hi) of the stretch of the line y = 0 within distance ``d`` of the
    segments from (ax, ay) to (bx, by), as NumPy arrays; NaN where the line
    misses a segment's capsule.

    The capsule's trace is the hull of the traces of the two end discs and of
    the band along the segment (points whose perpendicular foot lies on it).
    """
    ax, ay, bx, by = (np.asarray(v, dtype=float) for v in (ax, ay, bx, by))
    vx, vy = bx - ax, by - ay
    length = np.hypot(vx, vy)
    los, his = [], []
    for px, py in ((ax, ay), (bx, by)):
        half = np.sqrt(np.clip(d * d - py * py, 0.0, None))
        hit = np.abs(py) <= d
        los.append(np.where(hit, px - half, np.inf))
        his.append(np.where(hit, px + half, -np.inf))
    with np.errstate(divide="ignore", invalid="ignore"):
        # Perpendicular distance |c0 - vy t| <= d * length, with c0 = vy ax - vx ay.
        c0 = vy * ax - vx * ay
        p1, p2 = (c0 - d * length) / vy, (c0 + d * length) / vy
        flat = np.abs(ay) <= d
        p_lo = np.where(vy != 0, np.minimum(p1, p2), np.where(flat, -np.inf, np.inf))
        p_hi = np.where(vy != 0, np.maximum(p1, p2), np.where(flat, np.inf, -np.inf))
        # Foot on the segment: 0 <= (t - ax) vx - ay vy <= length^2.
        q1, q2 = ax + ay * vy / vx, ax + (length * length + ay * vy) / vx
        along = (-ay * vy >= 0) & (-ay * vy <= length * length)
        q_lo = np.where(vx != 0, np.minimum(q1, q2), np.where(along, -np.inf, np.inf))
        q_hi = np.where(vx != 0, np.maximum(q1, q2), np.where(along, np.inf, -np.inf))
    b_lo, b_hi = np.maximum(p_lo, q_lo), np.minimum(p_hi, q_hi)
    band = (length > 0) & (b_lo <= b_hi)
    los.append(np.where(band, b_lo, np.inf))
    his.append(np.where(band, b_hi, -np.inf))
    lo, hi = np.minimum.reduce(los), np.maximum.reduce(his)
    miss = lo > hi
    return np.where(miss, np.nan, lo), np.where(miss, np.nan, hi)


def row_stretches(edges: DataFrame, buffer_m: float = 0.0) -> DataFrame:
    """Stretches (path, zone, y, lo, hi) of pixel columns, as fractions, that lie inside an area or its buffer."""
    reach = F.ceil(buffer_m / (F.lit(110_000) * F.col("dy"))) if buffer_m else F.lit(0)
    top = F.greatest(F.ceil(F.least("v1", "v2") - reach), F.col("y_lo")).cast("int")
    bottom = F.least(F.floor(F.greatest("v1", "v2") + reach), F.col("y_hi")).cast("int")
    rows = edges.where(top <= bottom).select("*", F.explode(F.sequence(top, bottom)).alias("y"))
    at = F.round(F.col("u1") + (F.col("y") - F.col("v1")) * (F.col("u2") - F.col("u1")) / (F.col("v2") - F.col("v1")), PLACES)

    crossed = (F.col("v1") > F.col("y")) != (F.col("v2") > F.col("y"))
    along = Window.partitionBy(*_ROW, "poly").orderBy("u")
    inside = (rows.where(crossed).select(*_ROW, "poly", at.alias("u"))
              .select(*_ROW, F.col("u").alias("lo"), F.lead("u").over(along).alias("hi"), F.row_number().over(along).alias("k"))
              .where("k % 2 = 1").drop("k"))
    flat = F.col("v1") == F.col("v2")
    touched = (F.least("v1", "v2") <= F.col("y")) & (F.greatest("v1", "v2") >= F.col("y"))
    on_edge = rows.where(touched).select(*_ROW, F.when(flat, F.least("u1", "u2")).otherwise(at).alias("lo"),
                                         F.when(flat, F.greatest("u1", "u2")).otherwise(at).alias("hi"))
    found = inside.unionByName(on_edge)
    if not buffer_m:
        return found
    mx, my = _metres_per_degree(F.col("y0") - (F.col("y") + 0.5) * F.col("dy"))
    metres = rows.select(*_ROW, "u1", (mx * F.col("dx")).alias("mx"), ((F.col("v1") - F.col("y")) * F.col("dy") * my).alias("ay"),
                         ((F.col("u2") - F.col("u1")) * F.col("dx") * mx).alias("bx"),
                         ((F.col("v2") - F.col("y")) * F.col("dy") * my).alias("by"))

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            lo, hi = capsule_span(np.zeros(len(rows)), rows["ay"], rows["bx"], rows["by"], buffer_m)
            out = rows[_ROW].assign(lo=rows["u1"] + lo / rows["mx"], hi=rows["u1"] + hi / rows["mx"])
            yield out[~np.isnan(lo)]

    return found.unionByName(metres.mapInPandas(near, "path string, zone string, y int, lo double, hi double"))


def area_tiles(areas: DataFrame, extents: DataFrame, buffer_m: float = 0.0, merged: bool = False) -> DataFrame:
    """Tiles (path, zone, tx, ty) of every area grown by ``buffer_m``, within the zones' pixel extents.

    With ``merged``, all areas count as one and there is no path.

    ``mask`` has the 64 rows of a tile, bit ``x mod 64`` set where the pixel's
    centre is inside; it is NULL where the whole tile is.  Edges and rows,
    which several steps read, are kept in the shared folder.
    """
    shared_dir(areas.sparkSession)
    extents = extents.checkpoint()
    stretches = row_stretches(_edges_on_grids(areas, extents, buffer_m).checkpoint(), buffer_m).join(
        F.broadcast(extents.select("zone", "x_lo", "x_hi")), "zone")
    keys = ["zone"] if merged else ["path", "zone"]
    lo = F.greatest(F.ceil("lo"), F.col("x_lo")).cast("int")
    hi = F.least(F.floor("hi"), F.col("x_hi")).cast("int")
    spans = merge_intervals(stretches.select(*keys, "y", lo.alias("lo"), hi.alias("hi")).where("lo <= hi"), keys).checkpoint()
    # The tiles that a row crosses from end to end, and those that it enters.
    rows = spans.select(*keys, F.shiftright("y", TILE_BITS).alias("ty"), tile_row().alias("row"), "lo", "hi",
                        F.shiftright(F.col("lo") + (TILE - 1), TILE_BITS).alias("a"),
                        (F.shiftright(F.col("hi") + 1, TILE_BITS) - 1).alias("b"))
    entered = F.array_distinct(F.array(F.shiftright("lo", TILE_BITS), F.shiftright("hi", TILE_BITS)))
    first = F.greatest("lo", F.col("tx") * TILE) - F.col("tx") * TILE
    last = F.least("hi", F.col("tx") * TILE + TILE - 1) - F.col("tx") * TILE
    bits = F.call_function("shiftleft", F.call_function("shiftrightunsigned", F.lit(-1).cast("long"), TILE - 1 - last + first), first)
    parts = (rows.select("*", F.explode(entered).alias("tx")).where("tx < a or tx > b")
             .select(*keys, "tx", "ty", "row", bits.alias("bits")))

    # Along a row of tiles, count the pixel rows that cross each tile: all 64 make it whole.
    crossing = rows.where("a <= b").select(*keys, "ty", "row", "a", "b")
    ends = crossing.select(*keys, "ty", F.inline(F.array(F.struct(F.col("a").alias("from"), F.lit(1).alias("step")),
                                                         F.struct((F.col("b") + 1).alias("from"), F.lit(-1).alias("step")))))
    along = Window.partitionBy(*keys, "ty").orderBy("from")
    runs = (ends.groupBy(*keys, "ty", "from").agg(F.sum("step").alias("step"))
            .select(*keys, "ty", "from", (F.lead("from").over(along) - 1).alias("to"), F.sum("step").over(along).alias("rows")))
    whole = runs.where(F.col("rows") == TILE).select(*keys, F.explode(F.sequence("from", "to")).alias("tx"), "ty")
    mixed = runs.where((F.col("rows") > 0) & (F.col("rows") < TILE)).join(crossing, [*keys, "ty"]).where("a <= to and b >= from")
    crossed = mixed.select(*keys, F.explode(F.sequence(F.greatest("a", "from"), F.least("b", "to"))).alias("tx"), "ty", "row",
                           F.lit(-1).cast("long").alias("bits"))
    border = (parts.unionByName(crossed).groupBy(*keys, "tx", "ty", "row").agg(F.bit_or("bits").alias("bits"))
              .groupBy(*keys, "tx", "ty").agg(mask_of(F.collect_list(F.struct("row", "bits"))).alias("mask")))
    return border.unionByName(whole.withColumn("mask", F.lit(None).cast("array<long>")))


def pixels_in_areas(px: DataFrame, areas: DataFrame, grids: DataFrame, buffer_m: float = 0.0) -> DataFrame:
    """The pixels (``zone``, ``x``, ``y``, ...) inside areas, once for each area, with its ``path``."""
    tiles = area_tiles(areas, pixel_extents(px, grids), buffer_m)
    return px.select("*", *tile_key()).join(tiles, ["zone", "tx", "ty"]).where(in_mask()).drop("tx", "ty", "mask")
