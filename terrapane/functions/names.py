"""Layer file names: the naming conventions of the imagery workflow, as patterns.

Every file of the workflow carries its metadata in its name.  The patterns
below match whole names (after the last ``/``), case-sensitively; quarters
are two digits 01-04.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from terrapane.functions.columns import col

#: Band token: 'B', digits and an optional 'A' (B8A is a band of its own).
BAND = r"B\d+A?"
YEAR_QUARTER = r"(\d{4})_Q(0[1-4])"

# Whole-name patterns of each kind of layer file, with their capture groups.
#: ``{band}_S2_SR_{yyyy}_Q{qq}_{zone}.tif``, zone north, south, south1 or south2.
BAND_QUARTER = rf"^({BAND})_S2_SR_{YEAR_QUARTER}_(north|south|south1|south2)\.tif$"
#: ``{band}_S2_SR_{yyyy}_Q{qq}_{zone}-{row offset}-{column offset}.tif``
BAND_TILE = rf"^({BAND})_S2_SR_{YEAR_QUARTER}_(north|south)-(\d{{10}})-(\d{{10}})\.tif$"
#: ``NoDataMask_{yyyy}_Q{qq}_{zone}.tif``, zone as for band quarters.
NODATA_MASK = rf"^NoDataMask_{YEAR_QUARTER}_(north|south|south1|south2)\.tif$"
#: ``{band}_S2_SR_interp_linear_{zone}.tif``
INTERP_STACK = rf"^({BAND})_S2_SR_interp_linear_(north|south)\.tif$"
#: ``S2_SR_{yyyy}_Q{qq}_{zone}.tif``
MOSAIC = rf"^S2_SR_{YEAR_QUARTER}_(north|south)\.tif$"
#: ``S2_SR_{yyyy}_Q{qq}_{zone}_{family}_SC{scale}_{output}.tif``
FEATURE_LAYER = r"^S2_SR_(\d{4})_Q(0[1-4])_(north|south)_([a-z]+)_SC(\d+)_([a-zA-Z0-9_]+)\.tif$"
#: Latest-layer listing: band is 'B' plus digits only.
PLAIN_BAND_QUARTER = rf"^(B\d+)_S2_SR_{YEAR_QUARTER}_(north|south|south1|south2)\.tif$"

#: First tile code (row offset, column offset) and first quarter label anywhere in a path.
TILE_CODE = r"\d{10}-\d{10}"
QUARTER_LABEL = r"\d{4}_Q\d{2}"
VALID_QUARTER_LABEL = r"\d{4}_Q0[1-4]"

#: Grids whose composites form time series: the whole north, and the tiles of the south.
SERIES_GRID = rf"north|south-{TILE_CODE}"

#: Feature stack file parts: scale list token and family token.
STACK_SCALES = r"_SC(\d+(?:-\d+)*)_"
STACK_FAMILY = r"TR(.+)\.vrt$"


def file_name(path: str | Column) -> Column:
    """The part of a path after its last ``/``."""
    return F.substring_index(col(path), "/", -1)


def parent_name(path: str | Column) -> Column:
    """The last directory name of a path (empty string when there is none)."""
    parent = F.regexp_extract(col(path), r"^(.*)/[^/]*$", 1)
    return F.substring_index(parent, "/", -1)


def group(name: Column, pattern: str, idx: int) -> Column:
    """Capture group ``idx`` of ``pattern``, NULL when the pattern does not match."""
    return F.when(name.rlike(pattern), F.regexp_extract(name, pattern, idx))


def first_match(text: str | Column, pattern: str) -> Column:
    """First match of ``pattern`` in ``text``, NULL without one."""
    return F.nullif(F.regexp_extract(col(text), f"({pattern})", 1), F.lit(""))


def _quarter_label(period: Column) -> Column:
    return F.format_string("%04d_Q%02d", F.floor(period / 4).cast("int"),
                           (F.pmod(period, F.lit(4)) + 1).cast("int"))


def format_layer_name(kind: str, **cols: Column) -> Column:
    """The file name of a layer of ``kind`` from its fields; the inverse of the patterns above.

    Fields by kind: ``band_quarter`` band, period, zone (and an optional
    tile_id '1' or '2' appended to south); ``band_tile`` band, period, zone,
    tile_id; ``nodata_mask`` period, zone; ``interp_stack`` band, zone;
    ``mosaic`` period, zone; ``feature_layer`` period, zone, feature, scale,
    output.
    """
    c = cols
    if kind == "band_quarter":
        zone = c["zone"] if "tile_id" not in c else F.concat(c["zone"], F.coalesce(c["tile_id"], F.lit("")))
        return F.format_string("%s_S2_SR_%s_%s.tif", c["band"], _quarter_label(c["period"]), zone)
    if kind == "band_tile":
        return F.format_string("%s_S2_SR_%s_%s-%s.tif", c["band"], _quarter_label(c["period"]),
                               c["zone"], c["tile_id"])
    if kind == "nodata_mask":
        return F.format_string("NoDataMask_%s_%s.tif", _quarter_label(c["period"]), c["zone"])
    if kind == "interp_stack":
        return F.format_string("%s_S2_SR_interp_linear_%s.tif", c["band"], c["zone"])
    if kind == "mosaic":
        return F.format_string("S2_SR_%s_%s.tif", _quarter_label(c["period"]), c["zone"])
    if kind == "feature_layer":
        return F.format_string("S2_SR_%s_%s_%s_SC%d_%s.tif", _quarter_label(c["period"]), c["zone"],
                               c["feature"], c["scale"], c["output"])
    raise ValueError(f"unknown layer kind {kind!r}")
