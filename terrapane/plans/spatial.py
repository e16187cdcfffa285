"""Spatial texture jobs over the four-band mosaics (``mosaic_px``).

Six families (``mean``, ``ndvi``, ``lac``, ``pantex``, ``hog``, ``lbpm``) have
native window-function plans (:mod:`terrapane.operators.focal`); all ten have
array kernels, which run per block with a halo
(:mod:`terrapane.operators.blocks`).  Families with few sums per window
(``mean``, ``ndvi``, ``lac``) use the native plan on their own.  The others
would carry dozens of sums through two shuffles, and use the blocks, as does
the table of all ten.  The jobs on one family return one row per mosaic pixel
and window size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapane.operators import blocks as B
from terrapane.operators import focal as FO
from terrapane.operators.features import FAMILY_SCALES
from terrapane.session import output_dir
from terrapane.sources.sinks import read_layers
from terrapane.sources.tables import read_table

PIXEL = ["zone", "period", "x", "y", "scale"]


def _mosaic(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "mosaic_px")


def _native(spark: SparkSession, root: str, family: str) -> DataFrame:
    f = FO.focal_features(_mosaic(spark, root), (family,), FAMILY_SCALES[family])
    return f.select(*PIXEL, *[F.col(f"{family}_{o}").alias(o) for o in FO.OUTPUTS[family]])


def _blocked(spark: SparkSession, root: str, family: str) -> DataFrame:
    f = B.block_features(_mosaic(spark, root), family, FAMILY_SCALES[family])
    return f.select(*PIXEL, *B.OUTPUTS[family])


def focal_mean(spark: SparkSession, root: str) -> DataFrame:
    """Windowed mean and variance of the visible brightness at sizes 3, 5, 7."""
    return _native(spark, root, "mean")


def focal_ndvi(spark: SparkSession, root: str) -> DataFrame:
    """Windowed mean and variance of the vegetation index at sizes 3, 5, 7."""
    return _native(spark, root, "ndvi")


def lacunarity(spark: SparkSession, root: str) -> DataFrame:
    """Gliding-box lacunarity of quantized brightness at sizes 3, 5, 7."""
    return _native(spark, root, "lac")


def pantex(spark: SparkSession, root: str) -> DataFrame:
    """Least co-occurrence contrast over ten displacement vectors at sizes 3, 5, 7."""
    return _blocked(spark, root, "pantex")


def hog(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of the normalised gradient-orientation histogram at sizes 3, 5, 7."""
    return _blocked(spark, root, "hog")


def lbp_moments(spark: SparkSession, root: str) -> DataFrame:
    """Local binary pattern share and code moments at sizes 3, 5, 7."""
    return _blocked(spark, root, "lbpm")


def gabor(spark: SparkSession, root: str) -> DataFrame:
    """Mean response of 14 oriented filters, with their mean and variance, at sizes 3, 5, 7."""
    return _blocked(spark, root, "gabor")


def fourier(spark: SparkSession, root: str) -> DataFrame:
    """Mean and variance of the radial power spectrum at sizes 31, 51, 71."""
    return _blocked(spark, root, "fourier")


def structural_features(spark: SparkSession, root: str) -> DataFrame:
    """Line-length statistics along eight directions at sizes 31, 51, 71."""
    return _blocked(spark, root, "sfs")


def orb_keypoints(spark: SparkSession, root: str) -> DataFrame:
    """Corner keypoint score statistics at sizes 31, 51, 71."""
    return _blocked(spark, root, "orb")


def spatial_long(mosaic: DataFrame, spec: dict[str, Sequence[int]] | None = None) -> DataFrame:
    """Every requested family in long form: one row per pixel, family, scale and output.

    ``spec`` maps family names to window sizes (default: all ten families at
    their usual sizes).  All families share one shuffle of the pixels.  Rows
    are ``zone, period, x, y, feature, scale, output, value``.
    """
    spec = checked_spec(spec)
    return B.block_features_long(mosaic, spec)


def checked_spec(spec: dict[str, Sequence[int]] | None) -> dict[str, Sequence[int]]:
    unknown = [f for f in spec or () if f not in B.OUTPUTS]
    if unknown:
        raise ValueError(f"unknown texture families: {unknown}")
    return {f: tuple(s) for f, s in (spec or FAMILY_SCALES).items()}


def write_spatial_features(mosaic: DataFrame, out: str, spec: dict[str, Sequence[int]] | None = None) -> DataFrame:
    """File the layers by zone, family and quarter, and return them as :func:`spatial_long` does.

    The blocks are written where they were computed, a row per pixel and
    family, so nothing is shuffled after the pixels; a file holds square
    blocks.  Rows are split into layers when they are read.
    """
    spec = checked_spec(spec)
    vectors = B.texture_vectors(mosaic, spec)
    (vectors.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("zone", "feature", "period").parquet(out))
    return B.layer_labels(read_layers(mosaic.sparkSession, out, vectors.schema), spec)


def spatial_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """All ten texture families at their three window sizes, filed by zone, family and quarter."""
    return write_spatial_features(_mosaic(spark, root), output_dir(spark, root, "spatial_features"))


# --- DuckDB statements that state the same results -------------------------------

_CELLS = """
m AS (SELECT zone, period, x, y,
        CASE WHEN NOT (isfinite(B2) AND isfinite(B3) AND isfinite(B4)) THEN NULL
             ELSE (CAST(B2 AS DOUBLE) + CAST(B3 AS DOUBLE) + CAST(B4 AS DOUBLE)) / 3 END AS g,
        CASE WHEN NOT (isfinite(B8) AND isfinite(B4)) OR CAST(B8 AS DOUBLE) + CAST(B4 AS DOUBLE) = 0 THEN NULL
             ELSE (CAST(B8 AS DOUBLE) - CAST(B4 AS DOUBLE)) / (CAST(B8 AS DOUBLE) + CAST(B4 AS DOUBLE)) END AS nd
      FROM mosaic_px),
s(scale, r) AS (VALUES (3, 1), (5, 2), (7, 3)),
c AS (SELECT zone, period, x, y, CAST(floor(255.0 * least(greatest(g, 0.0), 4000.0) / 4000.0) AS INT) AS g8
      FROM m WHERE g IS NOT NULL)
"""

_WINDOW = """q.zone = p.zone AND q.period = p.period
  AND q.x BETWEEN p.x - s.r AND p.x + s.r AND q.y BETWEEN p.y - s.r AND p.y + s.r"""

FOCAL_MEAN_SQL = f"""
WITH {_CELLS}
SELECT p.zone, p.period, p.x, p.y, s.scale, avg(q.g) AS mean, var_pop(q.g) AS variance
FROM m p CROSS JOIN s JOIN m q ON {_WINDOW}
GROUP BY p.zone, p.period, p.x, p.y, s.scale
"""

FOCAL_NDVI_SQL = f"""
WITH {_CELLS}
SELECT p.zone, p.period, p.x, p.y, s.scale, avg(q.nd) AS mean, var_pop(q.nd) AS variance
FROM m p CROSS JOIN s JOIN m q ON {_WINDOW}
GROUP BY p.zone, p.period, p.x, p.y, s.scale
"""

LACUNARITY_SQL = f"""
WITH {_CELLS},
b AS (SELECT a.zone, a.period, a.x, a.y,
        CAST(greatest(a.g8, e.g8, f.g8, h.g8) - least(a.g8, e.g8, f.g8, h.g8) + 1 AS DOUBLE) AS mm
      FROM c a
      JOIN c e ON e.zone = a.zone AND e.period = a.period AND e.x = a.x + 1 AND e.y = a.y
      JOIN c f ON f.zone = a.zone AND f.period = a.period AND f.x = a.x AND f.y = a.y + 1
      JOIN c h ON h.zone = a.zone AND h.period = a.period AND h.x = a.x + 1 AND h.y = a.y + 1)
SELECT p.zone, p.period, p.x, p.y, s.scale,
       CASE WHEN count(b.mm) > 0 THEN count(b.mm) * sum(b.mm * b.mm) / (sum(b.mm) * sum(b.mm)) END AS lac
FROM m p CROSS JOIN s LEFT JOIN b ON b.zone = p.zone AND b.period = p.period
  AND b.x BETWEEN p.x - s.r AND p.x + s.r - 1 AND b.y BETWEEN p.y - s.r AND p.y + s.r - 1
GROUP BY p.zone, p.period, p.x, p.y, s.scale
"""

PANTEX_SQL = f"""
WITH {_CELLS},
v(dx, dy) AS (VALUES (1, 0), (2, 0), (0, 1), (0, 2), (1, 1), (1, -1), (2, 1), (2, -1), (1, 2), (1, -2)),
d AS (SELECT a.zone, a.period, a.x, a.y, v.dx, v.dy, CAST((a.g8 - b.g8) * (a.g8 - b.g8) AS DOUBLE) AS d2
      FROM c a CROSS JOIN v JOIN c b ON b.zone = a.zone AND b.period = a.period
        AND b.x = a.x + v.dx AND b.y = a.y + v.dy),
w AS (SELECT p.zone, p.period, p.x, p.y, s.scale, d.dx, d.dy, avg(d.d2) AS contrast
      FROM m p CROSS JOIN s JOIN d ON d.zone = p.zone AND d.period = p.period
        AND d.x BETWEEN p.x - s.r AND p.x + s.r AND d.x + d.dx BETWEEN p.x - s.r AND p.x + s.r
        AND d.y BETWEEN p.y - s.r AND p.y + s.r AND d.y + d.dy BETWEEN p.y - s.r AND p.y + s.r
      GROUP BY ALL)
SELECT p.zone, p.period, p.x, p.y, s.scale, min(w.contrast) AS "min"
FROM m p CROSS JOIN s LEFT JOIN w ON w.zone = p.zone AND w.period = p.period AND w.x = p.x
  AND w.y = p.y AND w.scale = s.scale
GROUP BY p.zone, p.period, p.x, p.y, s.scale
"""
