"""Per-pixel cloud, shadow, water and validity flags, and masking of bands.

Thresholds follow the settings in use for scene masking: a pixel is cloudy
above a cloud probability of 30 (strictly), and dark (a possible shadow)
below a near-infrared reflectance of 0.2, i.e. ``B8 < 2000`` on the
10,000 scale, unless it is classed as water (scene class 6).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrapane.sources.tables import SCENE_BANDS

PIXEL = ["scene_id", "x", "y"]
#: Cloud probability threshold (strict) and dark near-infrared threshold.
CLOUD_PROBABILITY = 30
NIR_DARK = 0.2
#: Scene classification code for water.
SCL_WATER = 6
REFLECTANCE_SCALE = 10_000


def distinct_pixels(scene_px: DataFrame) -> DataFrame:
    """Distinct scene pixel rows (exact repeats count once)."""
    return scene_px.distinct()


def cloud_cells(cloud_px: DataFrame, threshold: int = CLOUD_PROBABILITY) -> DataFrame:
    """One row per (scene_id, x, y): the largest probability and the cloud flag."""
    return (cloud_px.groupBy(*PIXEL).agg(F.max("probability").alias("probability"))
            .withColumn("clouds", F.col("probability") > threshold))


def dark_flag(nir_dark: float = NIR_DARK, scale: int = REFLECTANCE_SCALE,
              nulls_false: bool = False) -> Column:
    """Dark and not water: ``B8 < nir_dark * scale`` and ``SCL != 6``.

    A NULL band gives NULL, or false with ``nulls_false``.
    """
    dark = (F.col("B8") < F.lit(nir_dark * scale)) & (F.col("SCL") != SCL_WATER)
    unknown = F.col("B8").isNull() | F.col("SCL").isNull()
    return F.when(unknown, F.lit(False) if nulls_false else F.lit(None)).otherwise(dark)


def valid_flag(bands: Sequence[str] = SCENE_BANDS) -> Column:
    """True when every band is non-null and non-zero."""
    return F.coalesce(F.forall(F.array(*[F.col(b) for b in bands]),
                               lambda v: v.isNotNull() & (v != 0)), F.lit(False))


def water_index(green: str = "B3", swir: str = "B11") -> Column:
    """(green - swir) / (green + swir); NULL on a zero sum or a NULL band."""
    g, s = F.col(green).cast("double"), F.col(swir).cast("double")
    return F.try_divide(g - s, g + s)


def blank_where(df: DataFrame, condition: Column, bands: Sequence[str] = SCENE_BANDS) -> DataFrame:
    """Set ``bands`` to NULL where ``condition`` is true (NULL keeps the bands)."""
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns({b: F.when(~hit, F.col(b)) for b in bands})


def mask_water_index(px: DataFrame, bands: Sequence[str] = SCENE_BANDS) -> DataFrame:
    """Blank the bands where the water index is positive."""
    return blank_where(px, water_index() > 0, bands)


def mask_water_class(px: DataFrame, bands: Sequence[str] = SCENE_BANDS,
                     invert: bool = False) -> DataFrame:
    """Blank the bands of water pixels (scene class 6); ``invert`` keeps only water."""
    water = F.col("SCL") == SCL_WATER
    return blank_where(px, ~F.coalesce(water, F.lit(False)) if invert else water, bands)


def apply_cloud_mask(px: DataFrame, clouds: DataFrame, flag: str = "clouds",
                     bands: Sequence[str] = SCENE_BANDS) -> DataFrame:
    """Keep only the bands, blanked where the pixel's ``flag`` is set.

    ``clouds`` has one row per (scene_id, x, y); pixels without a row stay
    unmasked.
    """
    joined = px.join(clouds.select(*PIXEL, flag), PIXEL, "left")
    return blank_where(joined, F.col(flag), bands).select(*PIXEL, *bands)
