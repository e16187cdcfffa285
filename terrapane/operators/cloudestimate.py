"""Cloudiness of pixels whose scene came without cloud probability.

A naive Bayes model over binned reflectance and scene class, learned from the
pixels that do have a cloud probability.  Its counts add up, so the model for
a scene is the sum over all scenes less those of its own fold: a scene's own
probabilities never reach its estimates, and can be used to judge them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrapane.operators.masking import PIXEL, cloud_cells
from terrapane.sources.tables import SCENE_BANDS

#: Groups of scenes that are left out together; with more groups, fewer scenes are left out.
FOLDS = 64
#: Reflectance bins per band, each BIN_WIDTH wide on the 10,000 scale; the last one is open.
BINS, BIN_WIDTH = 32, 300
#: Scene classes run from 0 to 11.
CLASSES = 12
_CLASS_SLOT = BINS * len(SCENE_BANDS)
#: The last slot counts every pixel.
_ANY_SLOT = _CLASS_SLOT + CLASSES


def _band_slot(k: int, band: str) -> Column:
    return F.greatest(F.lit(0), F.least(F.lit(BINS - 1), F.floor(F.col(band) / BIN_WIDTH))) + k * BINS


def _slots() -> Column:
    """Places of a pixel's features in the table of weights; null where a band or the class is missing."""
    bands = [F.when(F.col(b).isNotNull(), _band_slot(k, b)) for k, b in enumerate(SCENE_BANDS)]
    known = F.when(F.col("SCL").between(0, CLASSES - 1), F.col("SCL") + _CLASS_SLOT)
    return F.array(*[c.cast("int") for c in (*bands, known, F.lit(_ANY_SLOT))])


def _fold_weights(pixels: DataFrame) -> DataFrame:
    """Log-odds that each feature value adds (``weights``, by slot), one row per fold, learned from the other folds."""
    # Pixels without a probability count as neither; filtering them would keep Spark from reusing the pixels' shuffle.
    counts = (pixels.select("fold", "clouds", F.explode("slots").alias("slot")).where(F.col("slot").isNotNull())
              .groupBy("fold", "slot").agg(F.count_if("clouds").alias("cloudy"), F.count_if(~F.col("clouds")).alias("clear")))
    # One row per slot with its counts by fold, so that totals and own counts come from one pass.
    by_slot = counts.groupBy("slot").agg(F.sum("cloudy").alias("all_cloudy"), F.sum("clear").alias("all_clear"),
                                         F.collect_list(F.struct("fold", "cloudy", "clear")).alias("own"))
    slots = pixels.sparkSession.range(_ANY_SLOT + 1).select(F.col("id").cast("int").alias("slot"))
    own = F.filter(F.coalesce("own", F.array()), lambda o: o["fold"] == F.col("fold"))
    others = (slots.join(by_slot, "slot", "left")
              .withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(FOLDS - 1))))
              .select("fold", "slot", *[(F.coalesce(f"all_{c}", F.lit(0)) - F.coalesce(F.get(own, F.lit(0))[c], F.lit(0))).alias(c)
                                        for c in ("cloudy", "clear")]))
    table = others.groupBy("fold").agg(F.array_sort(F.collect_list(F.struct("slot", "cloudy", "clear"))).alias("t"))
    every = F.element_at("t", -1)
    odds = F.log((every["cloudy"] + 1) / (every["clear"] + 1))
    return table.select("fold", F.transform("t", lambda s: F.when(s["slot"] == _ANY_SLOT, odds).otherwise(
        F.log((s["cloudy"] + 1) / (s["clear"] + 1)) - odds)).alias("weights"))


def estimate_clouds(scene_px: DataFrame, cloud_px: DataFrame) -> DataFrame:
    """Estimated chance that each scene pixel's cloud probability is above the limit.

    Returns scene_id, x, y, score (0 to 1), cloudy (score above 0.5) and
    covered (the pixel has a cloud probability of its own).  Rows of one pixel
    count once, with the largest value of each band.  Missing bands are left
    out of the sum; with no other scene to learn from, the score is 0.5.
    """
    bands = [*SCENE_BANDS, "SCL"]
    pixels = (scene_px.groupBy(*PIXEL).agg(*[F.max(b).alias(b) for b in bands])
              .join(cloud_cells(cloud_px).select(*PIXEL, "clouds"), PIXEL, "left")
              .select(*PIXEL, "clouds", F.pmod(F.xxhash64("scene_id"), F.lit(FOLDS)).cast("int").alias("fold"),
                      _slots().alias("slots")))
    # FOLDS rows of fixed length, whatever the input's size.
    scored = pixels.join(F.broadcast(_fold_weights(pixels)), "fold", "left")
    values = [F.coalesce(F.get("weights", F.get("slots", F.lit(k))), F.lit(0.0)) for k in range(len(bands) + 1)]
    # Bands of one pixel rise and fall together, so they share one vote.
    total = sum(values[:len(SCENE_BANDS)]) / len(SCENE_BANDS) + values[-2] + values[-1]
    return (scored.withColumn("score", 1 / (1 + F.exp(-total)))
            .select(*PIXEL, "score", (F.col("score") > 0.5).alias("cloudy"), F.col("clouds").isNotNull().alias("covered")))
