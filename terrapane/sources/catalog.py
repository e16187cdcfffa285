"""Raster file listings and the catalog of layers parsed from their names.

A listing has one row per file: ``path``, ``length``, ``modification_time``.
:func:`list_files` builds it with Spark's ``binaryFile`` source without
reading file contents (the content column is never selected, so the
source only lists).  :func:`build_catalog` turns a listing into typed
columns: kind, band, zone, tile, quarter, family, scale and output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrapane.functions import names as N
from terrapane.functions.periods import period_from_parts, period_label

LISTING_COLUMNS = ["path", "length", "modification_time"]


def list_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Listing of the files below ``folder`` whose names match ``glob``."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", glob).load(folder)
            .select("path", "length", F.col("modificationTime").alias("modification_time")))


def _period(name: Column, pattern: str, year_group: int) -> Column:
    return period_from_parts(N.group(name, pattern, year_group),
                             N.group(name, pattern, year_group + 1))


def build_catalog(listing: DataFrame) -> DataFrame:
    """One row per listed file with the fields its name carries; NULL where it has none."""
    name = N.file_name("path")
    df = listing.withColumn("name", name)
    n = F.col("name")
    bq, bt, nm, it, mo, fl = (n.rlike(N.BAND_QUARTER), n.rlike(N.BAND_TILE), n.rlike(N.NODATA_MASK),
                              n.rlike(N.INTERP_STACK), n.rlike(N.MOSAIC), n.rlike(N.FEATURE_LAYER))
    kind = (F.when(bq, "band_quarter").when(bt, "band_tile").when(nm, "nodata_mask")
            .when(it, "interp_stack").when(mo, "mosaic").when(fl, "feature_layer"))
    bq_zone = F.coalesce(N.group(n, N.BAND_QUARTER, 4), N.group(n, N.NODATA_MASK, 3))
    band = F.coalesce(N.group(n, N.BAND_QUARTER, 1), N.group(n, N.BAND_TILE, 1),
                      N.group(n, N.INTERP_STACK, 1))
    zone = F.coalesce(F.regexp_replace(bq_zone, r"[12]$", ""), N.group(n, N.BAND_TILE, 4),
                      N.group(n, N.INTERP_STACK, 2), N.group(n, N.MOSAIC, 3), N.group(n, N.FEATURE_LAYER, 3))
    tile_id = F.coalesce(F.nullif(F.regexp_extract(bq_zone, r"([12])$", 1), F.lit("")),
                         F.concat_ws("-", N.group(n, N.BAND_TILE, 5), N.group(n, N.BAND_TILE, 6)))
    tile_id = F.when(kind.isin("band_quarter", "band_tile", "nodata_mask"), F.nullif(tile_id, F.lit("")))
    period = F.coalesce(_period(n, N.BAND_QUARTER, 2), _period(n, N.BAND_TILE, 2),
                        _period(n, N.NODATA_MASK, 1), _period(n, N.MOSAIC, 1),
                        _period(n, N.FEATURE_LAYER, 1))
    return df.select(
        "path", "name", kind.alias("kind"), band.alias("band"), zone.alias("zone"),
        tile_id.alias("tile_id"), period.alias("period"),
        N.group(n, N.FEATURE_LAYER, 4).alias("feature"),
        N.group(n, N.FEATURE_LAYER, 5).try_cast("int").alias("scale"),
        N.group(n, N.FEATURE_LAYER, 6).alias("output"), "length")


def unparsed(catalog: DataFrame) -> DataFrame:
    """Files whose names fit no known kind, to be reported."""
    return catalog.where(F.col("kind").isNull()).select("path", "name")


def distinct_matches(listing: DataFrame) -> DataFrame:
    """Sorted distinct tile codes and quarter labels found in paths, ranked per kind.

    Only distinct values reach the ranking window, so a kind holds one row
    per tile code or quarter label, not per file.
    """
    tiles = listing.select(F.lit("tile").alias("kind"), N.first_match("path", N.TILE_CODE).alias("value"))
    quarters = listing.select(F.lit("quarter").alias("kind"),
                              N.first_match("path", N.QUARTER_LABEL).alias("value"))
    values = tiles.unionByName(quarters).where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("kind").orderBy("value")
    return values.select("kind", "value", F.row_number().over(w).cast("int").alias("rank"))


def newest_files(listing: DataFrame) -> DataFrame:
    """One row per file name: the path of its latest version (the smallest path if times are equal)."""
    newest = F.min(F.struct(-F.unix_micros("modification_time"), "path"))["path"]
    return listing.groupBy(N.file_name("path").alias("name")).agg(newest.alias("path"))


def series_files(listing: DataFrame, bands: Sequence[str], declared: DataFrame) -> DataFrame:
    """The composites that form each band's and grid's time series: band, grid, quarters, paths.

    The grids are those found in the names of composites and those of
    ``declared`` (column ``grid``); each has a row per band, with empty lists
    if it has no files.  The lists run in quarter order and hold the newest
    file of each name.
    """
    pattern = rf"^({'|'.join(bands)})_S2_SR_({N.VALID_QUARTER_LABEL})_({N.SERIES_GRID})\.tif\z"
    files = newest_files(listing.where(N.file_name("path").rlike(pattern)))
    part = lambda i: F.regexp_extract("name", pattern, i)
    files = files.select(part(1).alias("band"), part(3).alias("grid"), part(2).alias("quarter"), "path")
    series = files.groupBy("band", "grid").agg(F.array_sort(F.collect_list(F.struct("quarter", "path"))).alias("s"))
    grids = union_tiles(files, declared, ("grid",))
    planned = grids.select(F.explode(F.array(*[F.lit(b) for b in bands])).alias("band"), "grid")
    listed = lambda field: F.coalesce(F.col(f"s.{field}"), F.array().cast("array<string>"))
    return planned.join(series, ["band", "grid"], "left").select(
        "band", "grid", listed("quarter").alias("quarters"), listed("path").alias("paths"))


#: What each processing stage reads: the kind of file, its bands (None: all), and whether tiles are left out.
STAGES = {
    "multiband": ("interp_stack", ("B2", "B3", "B4", "B8"), False),
    "single_band": ("interp_stack", ("B8", "B11", "B12"), False),
    "texture": ("mosaic", None, False),
    "temporal": ("band_quarter", ("B8", "B11", "B12"), True),
    "filing": ("feature_layer", None, False),
}
#: Leading characters by which names are grouped while they are numbered.
NAME_PREFIX = 26


def filter_catalog(listing: DataFrame) -> DataFrame:
    """The files that each of :data:`STAGES` reads, in reading order: stage, zone, position, name, path.

    The newest file of each name counts.  Positions are counted within groups
    of names that begin alike, after the sizes of the groups before them, so
    that no task sorts all files of a stage.
    """
    newest = newest_files(listing)
    catalog = build_catalog(newest.withColumn("length", F.lit(None).cast("long")))
    takes = lambda kind, bands, whole: ((F.col("kind") == kind) & (F.col("band").isin(list(bands)) if bands else F.lit(True))
                                        & (F.col("tile_id").isNull() if whole else F.lit(True)))
    stages = F.filter(F.array(*[F.when(takes(*rule), F.lit(stage)) for stage, rule in STAGES.items()]), lambda s: s.isNotNull())
    files = catalog.select(F.explode(stages).alias("stage"), "zone", F.substring("name", 1, NAME_PREFIX).alias("start"), "name", "path")
    group = ["stage", "zone", "start"]
    before = Window.partitionBy("stage", "zone").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    ahead = files.groupBy(*group).agg(F.count("*").alias("n")).select(*group, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    rank = F.row_number().over(Window.partitionBy(*group).orderBy("name"))
    return files.join(ahead, group).select("stage", "zone", (F.col("ahead") + rank).cast("int").alias("position"), "name", "path")


def format_layer_names(listing: DataFrame, layers: Sequence[tuple[str, int, str]]) -> DataFrame:
    """Every texture layer due from each listed mosaic, with the newest file that holds it.

    ``layers`` are (feature, scale, output).  Returns image, feature, scale,
    output, name, path; path is NULL where the layer has no file.
    """
    newest = newest_files(listing)
    due = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(s).alias("scale"), F.lit(o).alias("output")) for f, s, o in layers])
    images = newest.where(F.col("name").rlike(N.MOSAIC)).select(F.regexp_replace("name", r"\.tif$", "").alias("image"))
    names = (images.select("image", F.inline(due))
             .withColumn("name", F.format_string("%s_%s_SC%d_%s.tif", "image", "feature", "scale", "output")))
    return names.join(newest, "name", "left").select("image", "feature", "scale", "output", "name", "path")


def export_status(listing: DataFrame, sites: Sequence[str], bands: Sequence[str],
                  first_period: int, last_period: int) -> DataFrame:
    """Every planned layer with the number, total size and newest path of its files.

    Planned are one composite per band and one no-data mask, for each site
    and quarter.  A large export arrives in parts, whose names end in a tile
    code; all parts count.  Layers without a file have 0, 0 and NULL.
    """
    planned = (listing.sparkSession.range(1)
               .select(F.explode(F.array(*[F.lit(s) for s in sites])).alias("site"))
               .select("site", F.explode(F.array(*[F.lit(b) for b in bands], F.lit(None))).alias("band"))
               .select("site", "band", F.explode(F.sequence(F.lit(first_period), F.lit(last_period))).alias("period")))
    prefix = F.coalesce(F.concat("band", F.lit("_S2_SR")), F.lit("NoDataMask"))
    planned = planned.withColumn("layer", F.concat_ws("_", prefix, period_label("period"), "site"))
    layer = F.regexp_extract(N.file_name("path"), rf"^(.*?)(-{N.TILE_CODE})?\.tif\z", 1)
    newest = F.min(F.struct(-F.unix_micros("modification_time"), "path"))["path"]
    files = (listing.groupBy(layer.alias("layer"))
             .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"), newest.alias("newest")))
    return planned.join(files, "layer", "left").select(
        "layer", "band", "site", "period", F.coalesce("files", F.lit(0)).cast("long").alias("files"),
        F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"), "newest")


def latest_layers(listing: DataFrame) -> DataFrame:
    """Latest quarterly band layer per zone and band, with the count of such files.

    Among files of the latest quarter the smallest path wins.  One aggregate:
    the minimum of (negated period, path) picks both at once.
    """
    n = N.file_name("path")
    p = N.PLAIN_BAND_QUARTER
    rows = listing.where(n.rlike(p)).select(
        "path", F.regexp_replace(N.group(n, p, 4), r"[12]$", "").alias("zone"),
        N.group(n, p, 1).alias("band"), _period(n, p, 2).alias("period"))
    best = rows.groupBy("zone", "band").agg(
        F.min(F.struct((-F.col("period")).alias("np"), F.col("path"))).alias("b"),
        F.count("*").alias("files"))
    return best.select("zone", "band", (-F.col("b.np")).cast("int").alias("period"),
                       F.col("b.path").alias("path"), "files")


def order_layers(catalog: DataFrame, keys: tuple[str, ...] = ("zone", "band")) -> DataFrame:
    """Add ``order``: the position of each dated layer in time within ``keys``, from 1.

    Undated rows get no position.  A (zone, band) holds one row per quarter
    and file, so each window partition stays small.
    """
    w = Window.partitionBy(*keys).orderBy("period", "path")
    dated = F.col("period").isNotNull()
    return catalog.withColumn("order", F.when(dated, F.row_number().over(w)))


def preview(catalog: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` listed layers by path, for a quick look."""
    return catalog.orderBy("path").limit(n)


def union_tiles(discovered: DataFrame, declared: DataFrame, keys: Sequence[str] = ("zone", "tile_id")) -> DataFrame:
    """Tiles found in the listing plus those declared by hand, each once.

    Both sides have ``keys``; a declared tile may have no file yet, which is
    why it is added rather than discovered.
    """
    return discovered.select(*keys).unionByName(declared.select(*keys)).distinct()
