"""Jobs over scenes, scene pixels and cloud probability.

Scene selection (dates, cloud cover, footprint, cloud data), per-pixel flags
and masks, morphology of the cloud mask, and clear-sky composites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapane.operators import cloudestimate as CE
from terrapane.operators import cloudmask as CM
from terrapane.operators import composite as C
from terrapane.operators import masking as MK
from terrapane.operators import morphology as MO
from terrapane.operators import scenes as S
from terrapane.functions.periods import period_of
from terrapane.session import output_dir
from terrapane.sources.sinks import read_layers, write_layers
from terrapane.sources.tables import SCENE_BANDS, deal_out, read_table, task_count

#: Search parameters of the scene-selection job: the southern area's box and
#: the third quarter of 2021.
SEARCH_BOX = (34.3, -15.25, 35.85, -13.55)
SEARCH_START, SEARCH_END = "2021-07-01", "2021-10-01"


def _t(spark, root, name):
    return read_table(spark, root, name)


def _by_pixel(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Pixel tables shuffled by pixel once, for all steps that group or join by pixel."""
    return deal_out(MK.PIXEL, *[_t(spark, root, n) for n in names])


def filter_dates(spark: SparkSession, root: str) -> DataFrame:
    """Scenes acquired in the third quarter of 2021 (end exclusive)."""
    rows = S.filter_dates(_t(spark, root, "scenes"), SEARCH_START, SEARCH_END)
    return rows.select("scene_id", "product", "acquired").distinct()


def filter_cloud_cover(spark: SparkSession, root: str) -> DataFrame:
    """Scenes with at most 75 % cloudy pixels, with their largest passing share."""
    rows = S.filter_cloud_cover(_t(spark, root, "scenes"))
    return rows.groupBy("scene_id", "product").agg(F.max("cloud_pct").alias("cloud_pct"))


def union_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Envelope of all scene footprints per zone."""
    return S.union_bounds(_t(spark, root, "scenes"))


def bounds_area(spark: SparkSession, root: str) -> DataFrame:
    """Equal-area size in m^2 of each scene footprint box."""
    return S.footprint_areas(_t(spark, root, "scenes"))


def select_scenes(spark: SparkSession, root: str) -> DataFrame:
    """S2_SR scenes over the search box and quarter, under 75 % cloud, with cloud data."""
    return S.select_scenes(_t(spark, root, "scenes"), _t(spark, root, "cloud_px"),
                           SEARCH_BOX, SEARCH_START, SEARCH_END)


def join_cloud_probability(spark: SparkSession, root: str) -> DataFrame:
    """Distinct scene pixels with their (largest) cloud probability; unmatched drop out."""
    return pixels_with_probability(*_by_pixel(spark, root, "scene_px", "cloud_px"))


def pixels_with_probability(scene_px: DataFrame, cloud_px: DataFrame) -> DataFrame:
    """Scene and cloud pixels joined; no shuffle if both were filed with :func:`~terrapane.sources.sinks.file_pixels`."""
    prob = MK.cloud_cells(cloud_px).drop("clouds")
    return MK.distinct_pixels(scene_px).join(prob, MK.PIXEL).select(*MK.PIXEL, *SCENE_BANDS, "SCL", "probability")


def cloud_flag(spark: SparkSession, root: str) -> DataFrame:
    """Cloud flag per cloud-probability cell: probability above 30."""
    return MK.cloud_cells(*_by_pixel(spark, root, "cloud_px"))


def estimate_clouds(spark: SparkSession, root: str) -> DataFrame:
    """Estimated cloudiness of every scene pixel, learned from other scenes with cloud probability."""
    return CE.estimate_clouds(_t(spark, root, "scene_px"), _t(spark, root, "cloud_px"))


def dark_pixels(spark: SparkSession, root: str) -> DataFrame:
    """Dark, non-water pixels (B8 < 2000 and SCL != 6), NULL on a NULL band."""
    px = MK.distinct_pixels(*_by_pixel(spark, root, "scene_px"))
    return px.select(*MK.PIXEL, MK.dark_flag().alias("dark"))


def valid_mask(spark: SparkSession, root: str) -> DataFrame:
    """Pixels whose six reflectance bands are all non-null and non-zero."""
    px = MK.distinct_pixels(*_by_pixel(spark, root, "scene_px"))
    return px.select(*MK.PIXEL, MK.valid_flag().alias("valid"))


def mask_water_class(spark: SparkSession, root: str) -> DataFrame:
    """Bands blanked on water pixels (scene class 6)."""
    px = MK.distinct_pixels(*_by_pixel(spark, root, "scene_px"))
    return MK.mask_water_class(px).select(*MK.PIXEL, *SCENE_BANDS, "SCL")


def mask_water_index(spark: SparkSession, root: str) -> DataFrame:
    """Bands blanked where (B3 - B11) / (B3 + B11) is positive."""
    px = MK.distinct_pixels(*_by_pixel(spark, root, "scene_px"))
    return MK.mask_water_index(px).select(*MK.PIXEL, *SCENE_BANDS)


def apply_mask(spark: SparkSession, root: str) -> DataFrame:
    """Reflectance bands only, blanked under the cloud flag."""
    px, cloud = _by_pixel(spark, root, "scene_px", "cloud_px")
    return MK.apply_cloud_mask(MK.distinct_pixels(px), MK.cloud_cells(cloud))


def resample(spark: SparkSession, root: str) -> DataFrame:
    """Scene pixels down-sampled to 100 m cells, nearest to each cell centre."""
    px = _t(spark, root, "scene_px").select("scene_id", "x", "y")
    return MO.resample_nearest(px, 10)


def _cloud_raster(spark: SparkSession, root: str) -> DataFrame:
    return MK.cloud_cells(_t(spark, root, "cloud_px")).select("scene_id", "x", "y", "clouds")


def erode(spark: SparkSession, root: str) -> DataFrame:
    """Cloud cells whose whole disc of radius 2 is cloudy."""
    return MO.erode(_cloud_raster(spark, root), "clouds", 2)


def dilate(spark: SparkSession, root: str) -> DataFrame:
    """Cloud-probability cells within a disc of radius 8 of a cloud cell."""
    return MO.dilate(_cloud_raster(spark, root), "clouds", 8)


def project_shadows(spark: SparkSession, root: str) -> DataFrame:
    """Cells shaded by cloud pixels, 0..20 steps away from the sun."""
    clouds = _cloud_raster(spark, root).where("clouds")
    return MO.project_shadows(clouds, MO.scene_angles(_t(spark, root, "scenes")), 20)


def shadow_flag(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct pixel: clouds, shadows (projected and dark) and their union."""
    scene_px, cloud_px = _t(spark, root, "scene_px"), _t(spark, root, "cloud_px")
    tasks = task_count(scene_px, cloud_px)
    # Both tables in one shuffle by raster row, which the runs of clouds along a row need as well.
    flags = scene_px.select(*MK.PIXEL, MK.dark_flag(nulls_false=True).alias("dark"), F.lit(None).cast("int").alias("probability"))
    flags = flags.unionByName(cloud_px.select(*MK.PIXEL, F.lit(None).cast("boolean").alias("dark"), "probability"))
    flags = (flags.repartition(tasks, "scene_id", "y").groupBy(*MK.PIXEL)
             .agg(F.max("dark").alias("dark"), F.max("probability").alias("probability"))
             .withColumn("clouds", F.coalesce(F.col("probability") > MK.CLOUD_PROBABILITY, F.lit(False))))
    px = flags.where("dark is not null").drop("probability")
    cloud_runs = MO.runs(flags.where("clouds").select(*MK.PIXEL))
    shade = MO.shadow_intervals(cloud_runs, MO.scene_angles(_t(spark, root, "scenes")), 20)
    flagged = MO.covered(px, shade, name="projected", tasks=tasks)
    return flagged.select(*MK.PIXEL, "clouds",
                          (F.col("projected") & F.col("dark")).alias("shadows"),
                          (F.col("clouds") | (F.col("projected") & F.col("dark"))).alias("mask"))


def cloud_shadow_mask(spark: SparkSession, root: str) -> DataFrame:
    """Full cloud and shadow mask per scene pixel, with the composite preset."""
    return CM.cloud_shadow_mask(_t(spark, root, "scene_px"), _t(spark, root, "cloud_px"),
                                _t(spark, root, "scenes"))


def mask_scene(spark: SparkSession, root: str) -> DataFrame:
    """All bands masked in one step with the second preset."""
    return CM.mask_scene(_t(spark, root, "scene_px"), _t(spark, root, "cloud_px"),
                         _t(spark, root, "scenes"))


def _composite_inputs(spark, root, limit=S.CLOUD_LIMIT):
    scenes = S.quality_scenes(_t(spark, root, "scenes"), S.PRODUCT, limit)
    return _t(spark, root, "scene_px"), _t(spark, root, "cloud_px"), scenes


def write_composite(comp: DataFrame, out: str):
    """Write by zone and quarter; a rerun replaces only the partitions it writes."""
    return write_layers(comp, out, ("zone", "period"), dynamic=True)


COMPOSITE_COLUMNS = ["zone", "period", "x", "y", *SCENE_BANDS, "nodata"]


def clear_sky_composite(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly clear-sky medians of six bands with a no-data flag, filed by zone and quarter."""
    comp = C.clear_sky_composite(*_composite_inputs(spark, root))
    out = output_dir(spark, root, "clear_sky_composite")
    schema = write_composite(comp, out)
    return read_layers(spark, out, schema).select(*COMPOSITE_COLUMNS)


def annual_composite(spark: SparkSession, root: str) -> DataFrame:
    """Yearly clear-sky medians of six bands."""
    return C.annual_composite(*_composite_inputs(spark, root))


def mosaic_latest(spark: SparkSession, root: str) -> DataFrame:
    """Bands of the latest S2_SR scene with a valid B2, per pixel and quarter."""
    scenes = S.quality_scenes(_t(spark, root, "scenes"), S.PRODUCT, None)
    return C.latest_valid(_t(spark, root, "scene_px"), scenes)


def cloud_free_composites(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly medians of pixels kept by the full cloud and shadow mask, filed by zone and quarter.

    Scenes are S2_SR under the 75 % cloud limit; pixels without cloud
    probability add nothing, since their sky is unknown.  The mask is the composite
    preset (cloud, projected shadow, erosion and dilation on coarse grids).
    Values are stored as float, with a no-data flag on B2.  A rerun replaces
    only the partitions it writes.
    """
    px, cloud, scenes = _composite_inputs(spark, root)
    px = px.join(scenes.select("scene_id"), "scene_id", "left_semi")
    px = px.join(cloud.select(*MK.PIXEL).distinct(), MK.PIXEL, "left_semi")
    mask = CM.cloud_shadow_mask(px, cloud, _t(spark, root, "scenes")).select(*MK.PIXEL, "cloudmask")
    obs = C.observations(px, scenes).join(mask, MK.PIXEL)
    obs = obs.withColumn("clear", ~F.col("cloudmask"))
    comp = C.median_composite(obs, period_of("acquired"), "period")
    comp = comp.select("zone", "period", "x", "y",
                       *[F.col(b).cast("float").alias(b) for b in SCENE_BANDS],
                       F.col("B2").isNull().cast("byte").alias("nodata"))
    out = output_dir(spark, root, "cloud_free_composites")
    schema = write_layers(comp, out, ("zone", "period"), dynamic=True)
    return read_layers(spark, out, schema).select(*COMPOSITE_COLUMNS)


# --- DuckDB statements that state the same results -------------------------------

FILTER_DATES_SQL = """
SELECT DISTINCT scene_id, product, acquired FROM scenes
WHERE acquired >= TIMESTAMPTZ '2021-07-01 00:00:00+00' AND acquired < TIMESTAMPTZ '2021-10-01 00:00:00+00'
"""

FILTER_CLOUD_COVER_SQL = """
SELECT scene_id, product, max(cloud_pct) AS cloud_pct FROM scenes WHERE cloud_pct <= 75
GROUP BY scene_id, product
"""

UNION_BOUNDS_SQL = """
SELECT zone, min(minx) AS minx, min(miny) AS miny, max(maxx) AS maxx, max(maxy) AS maxy
FROM scenes GROUP BY zone
"""

BOUNDS_AREA_SQL = """
WITH b AS (SELECT DISTINCT scene_id, minx, miny, maxx, maxy FROM scenes),
q AS (SELECT *, sin(radians(miny)) AS s0, sin(radians(maxy)) AS s1, sqrt(0.00669437999014) AS e FROM b)
SELECT scene_id, minx, miny, maxx, maxy,
  6378137.0 * 6378137.0 * radians(maxx - minx) *
  ((1 - 0.00669437999014) * (s1 / (1 - 0.00669437999014 * s1 * s1) - ln((1 - e * s1) / (1 + e * s1)) / (2 * e))
 - (1 - 0.00669437999014) * (s0 / (1 - 0.00669437999014 * s0 * s0) - ln((1 - e * s0) / (1 + e * s0)) / (2 * e))) / 2
  AS area_m2
FROM q
"""

SELECT_SCENES_SQL = """
SELECT scene_id, max(zone) AS zone, max(acquired) AS acquired, max(cloud_pct) AS cloud_pct,
       max(solar_azimuth) AS solar_azimuth
FROM scenes s
WHERE product = 'S2_SR' AND minx <= 35.85 AND maxx >= 34.3 AND miny <= -13.55 AND maxy >= -15.25
  AND acquired >= TIMESTAMPTZ '2021-07-01 00:00:00+00' AND acquired < TIMESTAMPTZ '2021-10-01 00:00:00+00'
  AND cloud_pct <= 75
  AND EXISTS (SELECT 1 FROM cloud_px c WHERE c.scene_id = s.scene_id)
GROUP BY scene_id
"""

JOIN_CLOUD_PROBABILITY_SQL = """
WITH p AS (SELECT DISTINCT * FROM scene_px),
c AS (SELECT scene_id, x, y, max(probability) AS probability FROM cloud_px GROUP BY ALL)
SELECT p.scene_id, p.x, p.y, B2, B3, B4, B8, B11, B12, SCL, c.probability
FROM p JOIN c USING (scene_id, x, y)
"""

CLOUD_FLAG_SQL = """
SELECT scene_id, x, y, max(probability) AS probability, max(probability) > 30 AS clouds
FROM cloud_px GROUP BY scene_id, x, y
"""

DARK_PIXELS_SQL = """
SELECT scene_id, x, y,
       CASE WHEN B8 IS NULL OR SCL IS NULL THEN NULL ELSE B8 < 2000 AND SCL <> 6 END AS dark
FROM (SELECT DISTINCT * FROM scene_px)
"""

VALID_MASK_SQL = """
SELECT scene_id, x, y,
       coalesce(B2 <> 0 AND B3 <> 0 AND B4 <> 0 AND B8 <> 0 AND B11 <> 0 AND B12 <> 0, false) AS valid
FROM (SELECT DISTINCT * FROM scene_px)
"""

MASK_WATER_CLASS_SQL = """
SELECT scene_id, x, y,
  CASE WHEN SCL = 6 THEN NULL ELSE B2 END AS B2, CASE WHEN SCL = 6 THEN NULL ELSE B3 END AS B3,
  CASE WHEN SCL = 6 THEN NULL ELSE B4 END AS B4, CASE WHEN SCL = 6 THEN NULL ELSE B8 END AS B8,
  CASE WHEN SCL = 6 THEN NULL ELSE B11 END AS B11, CASE WHEN SCL = 6 THEN NULL ELSE B12 END AS B12, SCL
FROM (SELECT DISTINCT * FROM scene_px)
"""

MASK_WATER_INDEX_SQL = """
WITH p AS (SELECT *, CASE WHEN B3 + B11 <> 0 THEN (B3 - B11)::DOUBLE / (B3 + B11) END > 0 AS w
           FROM (SELECT DISTINCT * FROM scene_px))
SELECT scene_id, x, y,
  CASE WHEN w THEN NULL ELSE B2 END AS B2, CASE WHEN w THEN NULL ELSE B3 END AS B3,
  CASE WHEN w THEN NULL ELSE B4 END AS B4, CASE WHEN w THEN NULL ELSE B8 END AS B8,
  CASE WHEN w THEN NULL ELSE B11 END AS B11, CASE WHEN w THEN NULL ELSE B12 END AS B12
FROM p
"""

APPLY_MASK_SQL = """
WITH p AS (SELECT DISTINCT * FROM scene_px),
c AS (SELECT scene_id, x, y, max(probability) > 30 AS m FROM cloud_px GROUP BY ALL),
j AS (SELECT p.*, coalesce(c.m, false) AS m FROM p LEFT JOIN c USING (scene_id, x, y))
SELECT scene_id, x, y,
  CASE WHEN m THEN NULL ELSE B2 END AS B2, CASE WHEN m THEN NULL ELSE B3 END AS B3,
  CASE WHEN m THEN NULL ELSE B4 END AS B4, CASE WHEN m THEN NULL ELSE B8 END AS B8,
  CASE WHEN m THEN NULL ELSE B11 END AS B11, CASE WHEN m THEN NULL ELSE B12 END AS B12
FROM j
"""

RESAMPLE_SQL = """
WITH p AS (SELECT DISTINCT scene_id, x, y, CAST(floor(x / 10) AS INT) AS cx, CAST(floor(y / 10) AS INT) AS cy
           FROM scene_px),
r AS (SELECT *, row_number() OVER (PARTITION BY scene_id, cx, cy
        ORDER BY (x + 0.5 - (10 * cx + 5)) ^ 2 + (y + 0.5 - (10 * cy + 5)) ^ 2, y, x) AS rn FROM p)
SELECT scene_id, cx, cy, x, y FROM r WHERE rn = 1
"""

_CLOUD_CELLS = """
c AS (SELECT scene_id, x, y, max(probability) > 30 AS s FROM cloud_px GROUP BY scene_id, x, y)
"""

ERODE_SQL = f"""
WITH {_CLOUD_CELLS},
d AS (SELECT dx, dy FROM range(-2, 3) a(dx), range(-2, 3) b(dy) WHERE dx * dx + dy * dy <= 4)
SELECT scene_id, x, y FROM c WHERE s AND NOT EXISTS (
  SELECT 1 FROM d, c n WHERE n.scene_id = c.scene_id AND n.x = c.x + d.dx AND n.y = c.y + d.dy AND NOT n.s)
"""

DILATE_SQL = f"""
WITH {_CLOUD_CELLS},
d AS (SELECT dx, dy FROM range(-8, 9) a(dx), range(-8, 9) b(dy) WHERE dx * dx + dy * dy <= 64),
h AS (SELECT DISTINCT c.scene_id, CAST(c.x + d.dx AS INT) AS x, CAST(c.y + d.dy AS INT) AS y FROM c, d WHERE c.s)
SELECT c.scene_id, c.x, c.y FROM c JOIN h USING (scene_id, x, y)
"""

PROJECT_SHADOWS_SQL = """
WITH a AS (SELECT scene_id, max(solar_azimuth) AS az FROM scenes GROUP BY scene_id HAVING max(solar_azimuth) IS NOT NULL),
c AS (SELECT DISTINCT scene_id, x, y FROM cloud_px WHERE probability > 30),
k AS (SELECT range AS k FROM range(0, 21))
SELECT DISTINCT c.scene_id,
  CAST(c.x - round(k.k * cos(radians(90 - a.az))) AS INT) AS x,
  CAST(c.y + round(k.k * sin(radians(90 - a.az))) AS INT) AS y
FROM c JOIN a USING (scene_id), k
"""

SHADOW_FLAG_SQL = f"""
WITH a AS (SELECT scene_id, max(solar_azimuth) AS az FROM scenes GROUP BY scene_id HAVING max(solar_azimuth) IS NOT NULL),
{_CLOUD_CELLS},
k AS (SELECT range AS k FROM range(0, 21)),
sh AS (SELECT DISTINCT c.scene_id,
         CAST(c.x - round(k.k * cos(radians(90 - a.az))) AS INT) AS x,
         CAST(c.y + round(k.k * sin(radians(90 - a.az))) AS INT) AS y
       FROM c JOIN a USING (scene_id), k WHERE c.s),
p AS (SELECT scene_id, x, y, bool_or(coalesce(B8 < 2000 AND SCL <> 6, false)) AS dark
      FROM scene_px GROUP BY scene_id, x, y),
j AS (SELECT p.*, coalesce(c.s, false) AS clouds, sh.x IS NOT NULL AS projected
      FROM p LEFT JOIN c USING (scene_id, x, y) LEFT JOIN sh USING (scene_id, x, y))
SELECT scene_id, x, y, clouds, projected AND dark AS shadows, clouds OR (projected AND dark) AS mask FROM j
"""

_OBS = """
q AS (SELECT DISTINCT scene_id, zone, acquired FROM scenes WHERE product = 'S2_SR' AND cloud_pct <= 75),
o AS (SELECT DISTINCT p.*, q.zone, q.acquired FROM scene_px p JOIN q USING (scene_id)),
c AS (SELECT scene_id, x, y, max(probability) <= 30 AS clear FROM cloud_px GROUP BY ALL),
oc AS (SELECT o.*, c.clear FROM o JOIN c USING (scene_id, x, y))
"""


def _median_cols() -> str:
    return ", ".join(f"median(CASE WHEN clear AND {b} <> 0 THEN {b} END)::DOUBLE AS {b}"
                     for b in SCENE_BANDS)


CLEAR_SKY_COMPOSITE_SQL = f"""
WITH {_OBS},
m AS (SELECT zone, CAST(year(acquired) * 4 + quarter(acquired) - 1 AS INT) AS period, x, y, {_median_cols()}
      FROM oc GROUP BY ALL)
SELECT *, CAST(CASE WHEN B2 IS NULL THEN 1 ELSE 0 END AS TINYINT) AS nodata FROM m
"""

ANNUAL_COMPOSITE_SQL = f"""
WITH {_OBS}
SELECT zone, CAST(year(acquired) AS INT) AS year, x, y, {_median_cols()} FROM oc GROUP BY ALL
"""

MOSAIC_LATEST_SQL = """
WITH q AS (SELECT DISTINCT scene_id, zone, acquired FROM scenes WHERE product = 'S2_SR'),
o AS (SELECT DISTINCT p.*, q.zone, q.acquired, CAST(year(acquired) * 4 + quarter(acquired) - 1 AS INT) AS period
      FROM scene_px p JOIN q USING (scene_id) WHERE p.B2 IS NOT NULL AND p.B2 <> 0),
r AS (SELECT *, row_number() OVER (PARTITION BY zone, period, x, y ORDER BY acquired DESC, scene_id DESC,
  B2 DESC NULLS LAST, B3 DESC NULLS LAST, B4 DESC NULLS LAST, B8 DESC NULLS LAST, B11 DESC NULLS LAST,
  B12 DESC NULLS LAST) AS rn FROM o)
SELECT zone, period, x, y, scene_id, B2, B3, B4, B8, B11, B12 FROM r WHERE rn = 1
"""
