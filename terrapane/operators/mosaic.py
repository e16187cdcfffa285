"""Mosaicking of quarterly composite tiles.

Tiles of a zone overlap in a few columns.  They are merged cell by cell
with the larger value winning, which makes the result independent of tile
order and count.  Gaps are then filled with the mean of the layer (zone,
band, quarter).  The layer means are a small aggregate, one row per layer,
joined back by broadcast; a window over the layer would put a whole raster
into one task.  Merging and means share one shuffle of the tiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrapane.functions.columns import nan_to_null, truncate_to_short
from terrapane.sources.tables import TASK_ROWS, task_count

CELL = ["zone", "band", "period", "x", "y"]
LAYER = ["zone", "band", "period"]
MULTIBAND = ("B2", "B3", "B4", "B8")
SINGLE_BAND = ("B8", "B11", "B12")


def clean_values(tile_px: DataFrame, bands: Sequence[str] | None = None) -> DataFrame:
    """Tile rows with NaN as NULL, optionally restricted to ``bands``."""
    rows = tile_px if bands is None else tile_px.where(F.col("band").isin(list(bands)))
    return rows.withColumn("value", nan_to_null("value"))


def mosaic_max(tile_px: DataFrame, bands: Sequence[str] | None = None,
               propagate_nulls: bool = False) -> DataFrame:
    """One value per (zone, band, period, x, y): the largest over tiles.

    Gaps are skipped, so (3, NULL) gives 3.  With ``propagate_nulls`` a gap
    in any covering tile gives NULL, as NumPy's ``maximum`` does.
    """
    rows = clean_values(tile_px, bands)
    value = F.max("value")
    if propagate_nulls:
        value = F.when(F.count("value") == F.count("*"), value)
    return rows.groupBy(*CELL).agg(value.alias("value"))


def layer_means(cells: DataFrame, value: str = "value",
                layer: Sequence[str] = LAYER) -> DataFrame:
    return cells.groupBy(*layer).agg(F.avg(value).alias("layer_mean"))


def _with_layer_rows(cells: DataFrame, rows: DataFrame, layer: Sequence[str]) -> DataFrame:
    """Add to each cell the columns of its layer's row.

    ``rows`` has one row per layer, whatever the number of cells, and is
    broadcast.  Comparing the keys null-safely adds no filter to either side,
    so both read the cells from one shuffle instead of merging the tiles twice.
    """
    named = rows.select(*[F.col(k).alias(f"_{k}") for k in layer], *[c for c in rows.columns if c not in layer])
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in layer]
    return cells.join(F.broadcast(named), same, "left").drop(*[f"_{k}" for k in layer])


def fill_mean(cells: DataFrame, value: str = "value",
              layer: Sequence[str] = LAYER) -> DataFrame:
    """Replace NULL values by the mean of the non-null values of their layer.

    Adds ``filled``: true where the mean was used.  A layer without any
    value stays NULL.
    """
    means = layer_means(cells, value, layer)
    joined = _with_layer_rows(cells, means, layer)
    return (joined.withColumn("filled", F.col(value).isNull() & F.col("layer_mean").isNotNull())
            .withColumn(value, F.coalesce(F.col(value), F.col("layer_mean")))
            .drop("layer_mean"))


def stack_bands(tile_px: DataFrame, bands: Sequence[str] = MULTIBAND,
                keys: Sequence[str] = ("zone", "tile_id", "period", "x", "y")) -> DataFrame:
    """Bands side by side in the given order, one row per pixel and quarter.

    A conditional aggregate per band: no pivot pass to discover the band
    values, and the column order is fixed by the caller.
    """
    rows = clean_values(tile_px, bands)
    cols = [F.max(F.when(F.col("band") == b, F.col("value"))).alias(b) for b in bands]
    return rows.groupBy(*keys).agg(*cols)


def multiband_image(tile_px: DataFrame, bands: Sequence[str] = MULTIBAND) -> DataFrame:
    """Gap-free multi-band image per zone and quarter, values as float.

    Cells are merged by maximum per band, bands are placed side by side, and
    each remaining gap takes the mean of its (zone, band, period) layer.
    """
    rows = clean_values(tile_px, bands)
    cols = [F.max(F.when(F.col("band") == b, F.col("value"))).alias(b) for b in bands]
    image = rows.groupBy("zone", "period", "x", "y").agg(*cols)
    means = (image.groupBy("zone", "period")
                       .agg(*[F.avg(b).alias(f"mean_{b}") for b in bands]))
    joined = _with_layer_rows(image, means, ("zone", "period"))
    return joined.select("zone", "period", "x", "y",
                         *[F.coalesce(F.col(b), F.col(f"mean_{b}")).cast("float").alias(b)
                           for b in bands])


def quantize_int16(value: str | Column, factor: float = 10_000.0, overflow: str = "null") -> Column:
    """Scale and store as 16-bit integer, truncating toward zero.

    ``overflow`` chooses what happens outside -32768..32767: ``null`` (the
    default), ``clip`` to the range, ``wrap`` modulo 2^16, or ``error``.
    NaN and NULL give NULL.
    """
    scaled = nan_to_null(value) * F.lit(float(factor))
    if overflow == "null":
        return truncate_to_short(scaled)
    if overflow == "clip":
        return F.least(F.greatest(scaled, F.lit(-32768.0)), F.lit(32767.0)).try_cast("short")
    if overflow == "wrap":
        t = scaled.try_cast("long")
        return (F.pmod(t + 32768, F.lit(65536)) - 32768).cast("short")
    if overflow == "error":
        return scaled.cast("short")
    raise ValueError(f"unknown overflow mode {overflow!r}")


def align_extent(tile_px: DataFrame) -> DataFrame:
    """Every layer of a zone on the zone's full extent, padding uncovered cells.

    The extent is the bounding rectangle of all rows of the zone.  Grid
    cells of every (zone, band, period) present are generated and unioned
    with the tile rows, and one aggregate gives both the merged value and
    whether any tile covered the cell; no join of grid against tiles.  Grid
    rows are produced one raster row at a time after a repartition, so no
    single task generates a whole layer.  Tile rows are dealt out by raster row
    as well, into as many partitions as the rows of the tiles or the grid need.
    """
    rows = clean_values(tile_px).select(*CELL, "value", F.lit(1).alias("n"))
    extent = (tile_px.groupBy("zone").agg(
        F.min("x").alias("x0"), F.max("x").alias("x1"),
        F.min("y").alias("y0"), F.max("y").alias("y1")))
    layers = tile_px.select(*LAYER).distinct().join(extent, "zone")
    cells = layers.agg(F.sum((F.col("x1") - F.col("x0") + 1).cast("long") * (F.col("y1") - F.col("y0") + 1))).first()[0]
    tasks = max(task_count(tile_px), -(-(cells or 0) // TASK_ROWS))
    lines = (layers.select(*LAYER, "x0", "x1", F.explode(F.sequence("y0", "y1")).alias("y"))
             .repartition(tasks, *LAYER, "y"))
    grid = lines.select(*LAYER, F.explode(F.sequence("x0", "x1")).alias("x"), "y",
                        F.lit(None).cast("double").alias("value"), F.lit(0).alias("n"))
    both = rows.repartition(tasks, *LAYER, "y").unionByName(grid.select(*CELL, "value", "n"))
    return (both.groupBy(*CELL)
            .agg(F.max("value").alias("value"), (F.sum("n") == 0).alias("padded")))
