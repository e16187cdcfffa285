"""Clipping scene pixels to areas of interest grown by a buffer.

A pixel is kept when its centre lies in some polygon of an area (outer ring
minus holes, edges included) or within ``buffer_m`` metres of one of its
edges; the bands of the other pixels are blanked.  The areas are tiles of the
zone's pixel grid (see :mod:`terrapane.operators.areas`), made once per zone
and not once per scene.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapane.functions.tiles import in_mask, tile_key
from terrapane.operators.areas import area_tiles, pixel_extents
from terrapane.operators.masking import blank_where
from terrapane.sources.tables import SCENE_BANDS


def clip_to_areas(scene_px: DataFrame, zones: DataFrame, areas: DataFrame, grids: DataFrame,
                  buffer_m: float = 100.0) -> DataFrame:
    """Distinct scene pixel rows with bands blanked outside the buffered areas, and ``inside``.

    ``zones`` has the zone of each scene_id.  Pixels whose zone or grid is
    unknown cannot be placed and count as outside.
    """
    px = scene_px.join(zones, "scene_id", "left").distinct()
    tiles = area_tiles(areas, pixel_extents(px.where(F.col("zone").isNotNull()), grids), buffer_m, merged=True)
    found = px.select("*", *tile_key()).join(tiles.withColumn("near", F.lit(True)), ["zone", "tx", "ty"], "left")
    flagged = found.withColumn("inside", F.col("near").isNotNull() & in_mask())
    return blank_where(flagged, ~F.col("inside"), SCENE_BANDS).select("scene_id", "x", "y", *SCENE_BANDS, "inside")
