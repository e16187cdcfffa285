"""Mosaic jobs over the quarterly composite tiles (``tile_px``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapane.functions.columns import nan_to_null
from terrapane.functions.periods import period_label
from terrapane.operators import mosaic as M
from terrapane.operators import series as S
from terrapane.operators import temporal as T
from terrapane.session import output_dir
from terrapane.sources.sinks import read_layers, write_layers
from terrapane.sources.tables import read_table


def _tiles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tile_px")


def mosaic_max(spark: SparkSession, root: str) -> DataFrame:
    """Tiles merged per cell: the larger value wins, gaps are skipped."""
    return M.mosaic_max(_tiles(spark, root))


def fill_mean(spark: SparkSession, root: str) -> DataFrame:
    """Merged cells with gaps filled by their layer's mean, and a ``filled`` flag."""
    filled = M.fill_mean(M.mosaic_max(_tiles(spark, root)))
    return filled.select(*M.CELL, "value", "filled")


def align_extent(spark: SparkSession, root: str) -> DataFrame:
    """Every layer on its zone's full extent, with padded cells flagged."""
    return M.align_extent(_tiles(spark, root)).select(
        "zone", "band", "period", "x", "y", "value", "padded")


def stack_bands(spark: SparkSession, root: str) -> DataFrame:
    """B2, B3, B4 and B8 of each tile pixel and quarter side by side."""
    return M.stack_bands(_tiles(spark, root))


def nodata_mask(spark: SparkSession, root: str) -> DataFrame:
    """1 where the B2 composite of a tile pixel and quarter has no value, else 0."""
    b2 = _tiles(spark, root).where(F.col("band") == "B2")
    return (b2.groupBy("zone", "tile_id", "period", "x", "y")
            .agg(F.max(nan_to_null("value").isNull().cast("byte")).alias("nodata")))


def quantize_int16(spark: SparkSession, root: str) -> DataFrame:
    """Composite values times 10,000 as 16-bit integers, overflow as NULL."""
    t = _tiles(spark, root)
    return t.select("zone", "tile_id", "band", "period", "x", "y",
                    M.quantize_int16("value", 10_000.0).alias("value16"))


def require_rows(df: DataFrame, what: str) -> None:
    """Fail with a clear message when ``df`` is empty (reads at most one row)."""
    if df.isEmpty():
        raise ValueError(f"no input rows for {what}")


def write_multiband_mosaics(image: DataFrame, out: str):
    """One image per zone and quarter: a partition folder ``zone=/period=``."""
    return write_layers(image, out, ("zone", "period"))


def multiband_mosaics(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free four-band float image per zone and quarter, written by zone and quarter."""
    tiles = _tiles(spark, root).where(F.col("band").isin(list(M.MULTIBAND)))
    require_rows(tiles, "multiband mosaics")
    out = output_dir(spark, root, "multiband_mosaics")
    schema = write_multiband_mosaics(M.multiband_image(tiles), out)
    return read_layers(spark, out, schema).select("zone", "period", "x", "y", *M.MULTIBAND)


def single_band_layers(tiles: DataFrame, factor: float = 1.0) -> DataFrame:
    """Merged, mean-filled, scaled 16-bit layers per zone, band and quarter."""
    filled = M.fill_mean(M.mosaic_max(tiles, M.SINGLE_BAND))
    return filled.select(*M.CELL, M.quantize_int16("value", factor).alias("value"))


def single_band_mosaics(spark: SparkSession, root: str) -> DataFrame:
    """16-bit layers of B8, B11 and B12, written one per zone, band and quarter.

    The tiles already hold reflectance times 10,000, so the scale factor is 1.
    """
    tiles = _tiles(spark, root)
    out = output_dir(spark, root, "single_band_mosaics")
    schema = write_layers(single_band_layers(tiles, 1.0), out, ("zone", "band", "period"))
    return read_layers(spark, out, schema).select(*M.CELL, "value")


def interpolate_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Linear gap filling along time, written as one stack per zone, tile and band."""
    filled = T.interpolate_gaps(_tiles(spark, root))
    out = output_dir(spark, root, "interpolated_stacks")
    schema = write_layers(filled, out, ("zone", "tile_id", "band"), sort_cols=("period",))
    return read_layers(spark, out, schema).select("zone", "tile_id", "band", "period", "x", "y",
                                          "value", "observed")


def label_periods(spark: SparkSession, root: str, skip: tuple[int, ...] = (8096, 8097)) -> DataFrame:
    """Gap-filled stacks as quarterly layers: the k-th layer gets the k-th quarter, then ``skip`` drops out.

    Skipped by default are the first two quarters of 2024.
    """
    stacks = S.stacked_values(T.interpolate_gaps(_tiles(spark, root)))
    layers = S.label_periods(stacks, F.col("first_period"), skip)
    return layers.select("zone", "tile_id", "band", "x", "y", period_label("period").alias("quarter"), "value")


def vegetation_condition(spark: SparkSession, root: str) -> DataFrame:
    """Each pixel's vegetation against the same quarter of all years, to find drought and clearing."""
    return S.yearly_condition(_tiles(spark, root))


# --- DuckDB statements that state the same results -------------------------------

_CLEAN = "CASE WHEN isnan(value) THEN NULL ELSE value END"

MOSAIC_MAX_SQL = f"""
SELECT zone, band, period, x, y, max({_CLEAN}) AS value
FROM tile_px GROUP BY zone, band, period, x, y
"""

FILL_MEAN_SQL = f"""
WITH m AS ({MOSAIC_MAX_SQL}),
a AS (SELECT zone, band, period, avg(value) AS mu FROM m GROUP BY zone, band, period)
SELECT m.zone, m.band, m.period, m.x, m.y, coalesce(m.value, a.mu) AS value,
       (m.value IS NULL AND a.mu IS NOT NULL) AS filled
FROM m JOIN a USING (zone, band, period)
"""

ALIGN_EXTENT_SQL = f"""
WITH m AS ({MOSAIC_MAX_SQL}),
e AS (SELECT zone, min(x) x0, max(x) x1, min(y) y0, max(y) y1 FROM tile_px GROUP BY zone),
l AS (SELECT DISTINCT zone, band, period FROM tile_px),
g AS (SELECT l.zone, l.band, l.period, gx.x, gy.y FROM l JOIN e USING (zone),
        LATERAL (SELECT unnest(range(e.x0, e.x1 + 1)) AS x) gx,
        LATERAL (SELECT unnest(range(e.y0, e.y1 + 1)) AS y) gy)
SELECT g.zone, g.band, g.period, CAST(g.x AS INT) AS x, CAST(g.y AS INT) AS y, m.value,
       (m.x IS NULL) AS padded
FROM g LEFT JOIN m ON m.zone = g.zone AND m.band = g.band AND m.period = g.period
                  AND m.x = g.x AND m.y = g.y
"""

STACK_BANDS_SQL = f"""
SELECT zone, tile_id, period, x, y,
  max(CASE WHEN band = 'B2' THEN {_CLEAN} END) AS B2,
  max(CASE WHEN band = 'B3' THEN {_CLEAN} END) AS B3,
  max(CASE WHEN band = 'B4' THEN {_CLEAN} END) AS B4,
  max(CASE WHEN band = 'B8' THEN {_CLEAN} END) AS B8
FROM tile_px WHERE band IN ('B2', 'B3', 'B4', 'B8')
GROUP BY zone, tile_id, period, x, y
"""

NODATA_MASK_SQL = """
SELECT zone, tile_id, period, x, y,
       CAST(max(CASE WHEN value IS NULL OR isnan(value) THEN 1 ELSE 0 END) AS TINYINT) AS nodata
FROM tile_px WHERE band = 'B2' GROUP BY zone, tile_id, period, x, y
"""

QUANTIZE_INT16_SQL = """
SELECT zone, tile_id, band, period, x, y,
       CASE WHEN value IS NULL OR isnan(value) THEN NULL
            WHEN trunc(value * 10000.0) BETWEEN -32768 AND 32767
            THEN CAST(trunc(value * 10000.0) AS SMALLINT) END AS value16
FROM tile_px
"""

MULTIBAND_MOSAICS_SQL = f"""
WITH m AS (
  SELECT zone, period, x, y,
    max(CASE WHEN band = 'B2' THEN {_CLEAN} END) AS B2,
    max(CASE WHEN band = 'B3' THEN {_CLEAN} END) AS B3,
    max(CASE WHEN band = 'B4' THEN {_CLEAN} END) AS B4,
    max(CASE WHEN band = 'B8' THEN {_CLEAN} END) AS B8
  FROM tile_px WHERE band IN ('B2', 'B3', 'B4', 'B8') GROUP BY zone, period, x, y),
a AS (SELECT zone, period, avg(B2) a2, avg(B3) a3, avg(B4) a4, avg(B8) a8 FROM m GROUP BY zone, period)
SELECT zone, period, x, y,
  CAST(coalesce(B2, a2) AS FLOAT) AS B2, CAST(coalesce(B3, a3) AS FLOAT) AS B3,
  CAST(coalesce(B4, a4) AS FLOAT) AS B4, CAST(coalesce(B8, a8) AS FLOAT) AS B8
FROM m JOIN a USING (zone, period)
"""

SINGLE_BAND_MOSAICS_SQL = f"""
WITH m AS (SELECT zone, band, period, x, y, max({_CLEAN}) AS value
           FROM tile_px WHERE band IN ('B8', 'B11', 'B12') GROUP BY zone, band, period, x, y),
a AS (SELECT zone, band, period, avg(value) AS mu FROM m GROUP BY zone, band, period),
f AS (SELECT m.zone, m.band, m.period, m.x, m.y, coalesce(m.value, a.mu) AS v
      FROM m JOIN a USING (zone, band, period))
SELECT zone, band, period, x, y,
       CASE WHEN trunc(v) BETWEEN -32768 AND 32767 THEN CAST(trunc(v) AS SMALLINT) END AS value
FROM f
"""

INTERPOLATE_GAPS_SQL = f"""
WITH r AS (SELECT zone, tile_id, band, period, x, y, max({_CLEAN}) AS value
           FROM tile_px GROUP BY zone, tile_id, band, period, x, y),
b AS (SELECT zone, tile_id, band, min(period) p0, max(period) p1 FROM tile_px GROUP BY zone, tile_id, band),
px AS (SELECT DISTINCT zone, tile_id, band, x, y FROM tile_px),
g AS (SELECT px.*, CAST(unnest(range(b.p0, b.p1 + 1)) AS INT) AS period FROM px JOIN b USING (zone, tile_id, band)),
d AS (SELECT g.zone, g.tile_id, g.band, g.period, g.x, g.y, r.value FROM g LEFT JOIN r
        USING (zone, tile_id, band, period, x, y)),
n AS (SELECT d.*,
        (SELECT max(o.period) FROM r o WHERE o.zone = d.zone AND o.tile_id = d.tile_id AND o.band = d.band
           AND o.x = d.x AND o.y = d.y AND o.value IS NOT NULL AND o.period <= d.period) AS pt,
        (SELECT min(o.period) FROM r o WHERE o.zone = d.zone AND o.tile_id = d.tile_id AND o.band = d.band
           AND o.x = d.x AND o.y = d.y AND o.value IS NOT NULL AND o.period >= d.period) AS nt
      FROM d),
v AS (SELECT n.*, p.value AS pv, q.value AS nv FROM n
        LEFT JOIN r p ON p.zone = n.zone AND p.tile_id = n.tile_id AND p.band = n.band AND p.x = n.x
                     AND p.y = n.y AND p.period = n.pt
        LEFT JOIN r q ON q.zone = n.zone AND q.tile_id = n.tile_id AND q.band = n.band AND q.x = n.x
                     AND q.y = n.y AND q.period = n.nt)
SELECT zone, tile_id, band, period, x, y,
       CASE WHEN value IS NOT NULL THEN value
            WHEN pv IS NOT NULL AND nv IS NOT NULL THEN pv + (nv - pv) * (period - pt) / (nt - pt)
            ELSE coalesce(pv, nv) END AS value,
       value IS NOT NULL AS observed
FROM v
"""

LABEL_PERIODS_SQL = f"""
SELECT zone, tile_id, band, x, y, printf('%04d_Q%02d', period // 4, period % 4 + 1) AS quarter, value
FROM ({INTERPOLATE_GAPS_SQL}) WHERE period NOT IN (8096, 8097)
"""

VEGETATION_CONDITION_SQL = f"""
WITH m AS ({MOSAIC_MAX_SQL}),
n AS (SELECT zone, period, x, y, (b.value - a.value) / (b.value + a.value) AS ndvi
      FROM (FROM m WHERE band = 'B4') a JOIN (FROM m WHERE band = 'B8') b USING (zone, period, x, y) WHERE a.value + b.value <> 0),
q AS (SELECT zone, x, y, period % 4 AS q, CAST(count(*) AS INT) AS years, min(ndvi) AS lowest, max(ndvi) AS highest FROM n GROUP BY ALL)
SELECT zone, period, x, y, ndvi, years, lowest, highest,
       CASE WHEN highest > lowest THEN 100 * (ndvi - lowest) / (highest - lowest) END AS condition
FROM n JOIN q USING (zone, x, y) WHERE period % 4 = q
"""
