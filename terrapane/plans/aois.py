"""Jobs over areas of interest: parsing, boxes, strips and scene footprints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapane.functions.geometry import box_area, polygons_meet_box, strip_count
from terrapane.functions.periods import period_of
from terrapane.operators.areas import PAIRING_CELL_DEG, box_cells, pixels_in_areas
from terrapane.operators.clip import clip_to_areas
from terrapane.operators.composite import with_cloud_status
from terrapane.session import output_dir
from terrapane.sources import geojson as G
from terrapane.sources.tables import read_table, task_count

#: Largest box area (m^2) of one export strip.
STRIP_AREA_LIMIT = 2.5e10
#: Buffer (m) around the areas when clipping pixels; 300 is the other setting in use.
CLIP_BUFFER_M = 100.0


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "aoi_files")


def load_aois(spark: SparkSession, root: str) -> DataFrame:
    """Accepted areas with polygons and box; rejected files go to a quarantine table."""
    files = _files(spark, root)
    G.rejected_aois(files).write.mode("overwrite").parquet(output_dir(spark, root, "aoi_quarantine"))
    return G.load_aois(files)


def export_aois(spark: SparkSession, root: str) -> DataFrame:
    """Each area's box as a closed-ring GeoJSON polygon, one text file per area."""
    areas = G.load_aois(_files(spark, root))
    out = areas.select("path", G.box_geojson().alias("geojson"))
    folder = output_dir(spark, root, "aoi_boxes")
    # The digest keeps paths apart that differ only in replaced characters.
    area = F.concat_ws("-", F.regexp_replace("path", r"[^A-Za-z0-9_.-]", "_"), F.substring(F.sha2("path", 256), 1, 12))
    (out.withColumn("area", area)
     .repartition("area").select("area", "geojson")
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("area").text(folder))
    return out


def split_aoi(spark: SparkSession, root: str) -> DataFrame:
    """Each area's box halved at its middle latitude: part 1 north, part 2 south."""
    a = G.load_aois(_files(spark, root))
    mid = (F.col("miny") + F.col("maxy")) / 2
    halves = F.array(
        F.struct(F.lit(1).alias("part"), mid.alias("lo"), F.col("maxy").alias("hi")),
        F.struct(F.lit(2).alias("part"), F.col("miny").alias("lo"), mid.alias("hi")))
    return (a.select("path", "minx", "maxx", F.explode(halves).alias("h"))
            .select("path", "h.part", "minx", F.col("h.lo").alias("miny"), "maxx",
                    F.col("h.hi").alias("maxy")))


def tile_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Boxes cut into equal-latitude strips of at most 2.5e10 m^2, numbered from the south."""
    return cut_strips(G.load_aois(_files(spark, root)), STRIP_AREA_LIMIT)


def cut_strips(a: DataFrame, limit: float) -> DataFrame:
    """Each box cut into ``n`` equal-latitude strips, numbered from 0 in the south.

    ``n`` is 1 when the box's equal-area size is at most ``limit``, else
    ``floor(area / limit) + 1``.
    """
    n = strip_count(box_area("minx", "miny", "maxx", "maxy"), limit)
    s = a.select("path", "minx", "miny", "maxx", "maxy", n.alias("n"))
    s = s.select("*", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("strip"))
    h = (F.col("maxy") - F.col("miny"))
    return s.select("path", F.col("strip").cast("int").alias("strip"), "minx",
                    (F.col("miny") + h * F.col("strip") / F.col("n")).alias("miny"), "maxx",
                    (F.col("miny") + h * (F.col("strip") + 1) / F.col("n")).alias("maxy"))


def scenes_meeting_areas(scenes: DataFrame, areas: DataFrame,
                         cell: float = PAIRING_CELL_DEG) -> DataFrame:
    """(scene_id, product, path) where a scene box shares a point with an area polygon.

    Boxes are paired through a coarse grid: both sides are exploded to the
    cells their boxes cover and equi-joined on the cell.  Each candidate pair
    is kept only in the cell holding the lower-left corner of the two boxes'
    overlap, so no pair is produced twice and no distinct over pairs is
    needed.  Then the exact test (edges, containment, holes) runs on the
    surviving pairs.  Many scenes and many areas scale through the join;
    nothing is broadcast without a bound.
    """
    boxes = scenes.select("scene_id", "product", "minx", "miny", "maxx", "maxy").distinct()
    s = box_cells(boxes, cell).alias("s")
    a = box_cells(areas.select("path", "polygons", "minx", "miny", "maxx", "maxy"), cell).alias("a")
    j = s.join(a, ["cx", "cy"])
    ox = F.greatest(F.col("s.minx"), F.col("a.minx"))
    oy = F.greatest(F.col("s.miny"), F.col("a.miny"))
    meets = ((F.col("s.minx") <= F.col("a.maxx")) & (F.col("s.maxx") >= F.col("a.minx"))
             & (F.col("s.miny") <= F.col("a.maxy")) & (F.col("s.maxy") >= F.col("a.miny")))
    home = (F.floor(ox / cell) == F.col("cx")) & (F.floor(oy / cell) == F.col("cy"))
    cand = j.where(meets & home)
    hit = cand.where(polygons_meet_box(F.col("a.polygons"), F.col("s.minx"), F.col("s.miny"),
                                       F.col("s.maxx"), F.col("s.maxy")))
    return hit.select("s.scene_id", "s.product", "a.path").distinct()


def clip_to_aoi(spark: SparkSession, root: str, buffer_m: float = CLIP_BUFFER_M) -> DataFrame:
    """Scene pixels with bands blanked outside every area grown by ``buffer_m`` metres."""
    zones = read_table(spark, root, "scenes").groupBy("scene_id").agg(F.min("zone").alias("zone"))
    return clip_to_areas(read_table(spark, root, "scene_px"), zones, G.load_aois(_files(spark, root)),
                         read_table(spark, root, "grids"), buffer_m)


def vegetation_by_area(scene_px: DataFrame, cloud_px: DataFrame, scenes: DataFrame, areas: DataFrame,
                       grids: DataFrame) -> DataFrame:
    """Mean vegetation index and clear-sky coverage per area and quarter.

    Counted are distinct pixel rows with both bands, a defined index and a
    clear sky.  Pixels outside every area are dropped first, before any pixel
    is shuffled for its cloud status.  A scene delivered as several products
    has the smallest zone and time among them.
    """
    times = scenes.groupBy("scene_id").agg(F.min("zone").alias("zone"), F.min("acquired").alias("acquired"))
    red, infrared = F.col("B4").cast("double"), F.col("B8").cast("double")
    px = scene_px.where(red.isNotNull() & infrared.isNotNull() & (red + infrared != 0)).join(times, "scene_id")
    tasks = task_count(scene_px, cloud_px)
    inside = pixels_in_areas(px, areas, grids).repartition(tasks, "scene_id", "x", "y").distinct()
    clear = with_cloud_status(inside, cloud_px.repartition(tasks, "scene_id", "x", "y")).where("clear")
    ndvi = (infrared - red) / (infrared + red)
    by_pixel = clear.groupBy("path", period_of("acquired").alias("period"), "zone", "x", "y").agg(
        F.count("*").alias("n"), F.sum(ndvi).alias("total"))
    return by_pixel.groupBy("path", "period").agg(
        F.count("*").alias("pixels"), F.sum("n").alias("observations"), (F.sum("total") / F.sum("n")).alias("ndvi"))


def aoi_vegetation(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly vegetation index and clear-sky coverage of the administrative areas and the sites."""
    files = _files(spark, root).unionByName(read_table(spark, root, "site_aois"))
    return vegetation_by_area(*(read_table(spark, root, t) for t in ("scene_px", "cloud_px", "scenes")),
                              G.load_aois(files), read_table(spark, root, "grids"))


def filter_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Scenes whose footprint meets an accepted area-of-interest polygon."""
    return scenes_meeting_areas(read_table(spark, root, "scenes"), G.load_aois(_files(spark, root)))


# --- DuckDB statements that state the same results -------------------------------
# DuckDB's JSON functions parse the files; the acceptance rules are the same.

_AREAS = """
WITH f AS (SELECT path, try_cast(content AS JSON) AS j FROM aoi_files),
t AS (SELECT path, j, j->>'$.type' AS top FROM f WHERE j IS NOT NULL),
g AS (
  SELECT path, 0 AS fi, j->'$.geometry' AS geom FROM t WHERE top = 'Feature'
  UNION ALL
  SELECT path, fi, feat->'$.geometry' AS geom FROM (
    SELECT path, unnest(range(CAST(json_array_length(j->'$.features') AS BIGINT))) AS fi,
           unnest(CAST(j->'$.features' AS JSON[])) AS feat FROM t WHERE top = 'FeatureCollection') u),
bad AS (SELECT DISTINCT path FROM g WHERE geom IS NULL OR coalesce(geom->>'$.type', '') NOT IN ('Polygon', 'MultiPolygon')),
pos AS (
  SELECT path, unnest(CAST(geom->'$.coordinates' AS DOUBLE[][][])) AS ring FROM g WHERE geom->>'$.type' = 'Polygon'
  UNION ALL
  SELECT path, unnest(CAST(geom->'$.coordinates' AS DOUBLE[][][][]), max_depth := 2) FROM g WHERE geom->>'$.type' = 'MultiPolygon'),
pts AS (SELECT path, unnest(ring) AS p FROM pos),
areas AS (SELECT path, min(p[1]) AS minx, min(p[2]) AS miny, max(p[1]) AS maxx, max(p[2]) AS maxy
          FROM pts WHERE path NOT IN (SELECT path FROM bad) GROUP BY path)
"""

SPLIT_AOI_SQL = _AREAS + """
SELECT path, 1 AS part, minx, (miny + maxy) / 2 AS miny, maxx, maxy FROM areas
UNION ALL SELECT path, 2, minx, miny, maxx, (miny + maxy) / 2 FROM areas
"""

TILE_BOUNDS_SQL = _AREAS + """
, q AS (SELECT *, sin(radians(miny)) AS s0, sin(radians(maxy)) AS s1, sqrt(0.00669437999014) AS e FROM areas),
a AS (SELECT path, minx, miny, maxx, maxy,
  6378137.0 * 6378137.0 * radians(maxx - minx) *
  ((1 - 0.00669437999014) * (s1 / (1 - 0.00669437999014 * s1 * s1) - ln((1 - e * s1) / (1 + e * s1)) / (2 * e))
 - (1 - 0.00669437999014) * (s0 / (1 - 0.00669437999014 * s0 * s0) - ln((1 - e * s0) / (1 + e * s0)) / (2 * e))) / 2 AS area
  FROM q),
n AS (SELECT *, CASE WHEN area <= 2.5e10 THEN 1 ELSE CAST(floor(area / 2.5e10) AS INT) + 1 END AS n FROM a),
s AS (SELECT *, unnest(range(n)) AS strip FROM n)
SELECT path, CAST(strip AS INT) AS strip, minx, miny + (maxy - miny) * strip / n AS miny, maxx,
       miny + (maxy - miny) * (strip + 1) / n AS maxy FROM s
"""

_POLYGONS = """
, polys AS (
  SELECT path, 0 AS grp, fi, 0 AS pi, CAST(geom->'$.coordinates' AS DOUBLE[][][]) AS poly
  FROM g WHERE geom->>'$.type' = 'Polygon'
  UNION ALL
  SELECT path, 1 AS grp, fi, unnest(range(len(mp))) AS pi, unnest(mp) AS poly FROM (
    SELECT path, fi, CAST(geom->'$.coordinates' AS DOUBLE[][][][]) AS mp
    FROM g WHERE geom->>'$.type' = 'MultiPolygon') m)
"""

LOAD_AOIS_SQL = _AREAS + _POLYGONS + """
SELECT a.path, list(p.poly ORDER BY p.grp, p.fi, p.pi) AS polygons, a.minx, a.miny, a.maxx, a.maxy
FROM areas a JOIN polys p USING (path)
GROUP BY a.path, a.minx, a.miny, a.maxx, a.maxy
"""

#: Point by point: every pixel centre against every edge of the areas whose box holds it.
AOI_VEGETATION_SQL = _AREAS.replace("FROM aoi_files", "FROM (FROM aoi_files UNION ALL FROM site_aois)") + _POLYGONS + """
, rings AS (SELECT path, (grp, fi, pi) AS id, unnest(poly) AS ring FROM polys WHERE path NOT IN (SELECT path FROM bad)),
edges AS (SELECT path, id, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings),
z AS (SELECT scene_id, min(zone) AS zone, min(acquired) AS acquired FROM scenes GROUP BY scene_id),
obs AS (SELECT DISTINCT p.* FROM scene_px p JOIN (
          SELECT scene_id, x, y FROM cloud_px GROUP BY ALL HAVING max(probability) <= 30) c USING (scene_id, x, y)
        WHERE B4 + B8 <> 0),
o AS (SELECT zone, x, y, CAST(year(acquired) * 4 + quarter(acquired) - 1 AS INT) AS period,
             (B8 - B4) / CAST(B8 + B4 AS DOUBLE) AS ndvi FROM obs JOIN z USING (scene_id)),
c AS (SELECT DISTINCT zone, x, y, x0 + (x + 0.5) * dx AS lon, y0 - (y + 0.5) * dy AS lat FROM o JOIN grids USING (zone)),
near AS (SELECT c.*, path FROM c JOIN areas ON lon BETWEEN minx AND maxx AND lat BETWEEN miny AND maxy),
inside AS (SELECT DISTINCT path, zone, x, y FROM (SELECT path, id, zone, x, y FROM near JOIN edges USING (path)
           WHERE (a[2] > lat) <> (b[2] > lat) AND lon < a[1] + (lat - a[2]) * (b[1] - a[1]) / (b[2] - a[2])
           GROUP BY ALL HAVING count(*) % 2 = 1))
SELECT path, period, count(DISTINCT (zone, x, y)) AS pixels, count(*) AS observations, avg(ndvi) AS ndvi
FROM o JOIN inside USING (zone, x, y) GROUP BY path, period
"""
