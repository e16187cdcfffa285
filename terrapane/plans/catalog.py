"""Jobs over file listings and feature stacks.

The listing jobs read only file metadata (path, length, modification time);
the feature-stack jobs label the bands of texture stacks and file them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapane.functions import names as N
from terrapane.functions.periods import (day_label, label_period, period_first_day, period_label,
                                         period_last_day)
from terrapane.operators import features as FE
from terrapane.operators.correlation import pairwise_correlation
from terrapane.session import output_dir
from terrapane.sources.sinks import read_layers, write_layers
from terrapane.sources import catalog as CA
from terrapane.sources.tables import SCENE_BANDS, read_table


def _listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raster_files")


def build_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalog of layers parsed from the listed file names.

    Names that fit no known kind are written to an ``unparsed`` report next
    to the job output.
    """
    catalog = CA.build_catalog(_listing(spark, root))
    CA.unparsed(catalog).write.mode("overwrite").parquet(
        output_dir(spark, root, "catalog_unparsed"))
    return catalog


def distinct_matches(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct tile codes and quarter labels found in file paths."""
    return CA.distinct_matches(_listing(spark, root))


def quarter_dates(spark: SparkSession, root: str) -> DataFrame:
    """First and last day (``yyyy_mm_dd``) of each quarter label found in paths."""
    labels = (_listing(spark, root)
              .select(N.first_match("path", N.VALID_QUARTER_LABEL).alias("label"))
              .where(F.col("label").isNotNull()).distinct())
    p = label_period("label")
    return labels.select("label", day_label(period_first_day(p)).alias("start"),
                         day_label(period_last_day(p)).alias("end"))


def quarter_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every quarter of 2020-2024, with first and last day, per zone and band to export."""
    zones = read_table(spark, root, "scenes").select("zone").distinct()
    bands = F.array(*[F.lit(b) for b in SCENE_BANDS])
    periods = F.sequence(F.lit(2020 * 4), F.lit(2024 * 4 + 3))
    grid = (zones.select("zone", F.explode(bands).alias("band"))
            .select("zone", "band", F.explode(periods).alias("period")))
    return grid.select("zone", "band", period_label("period").alias("label"),
                       F.col("period").cast("int").alias("period"),
                       period_first_day("period").alias("first_day"),
                       period_last_day("period").alias("last_day"))


def export_status(spark: SparkSession, root: str) -> DataFrame:
    """Planned composites and no-data masks of 2020-2024, with the files that arrived for each."""
    return CA.export_status(_listing(spark, root), ("south1", "south2", "north"), SCENE_BANDS, 2020 * 4, 2024 * 4 + 3)


def latest_layers(spark: SparkSession, root: str) -> DataFrame:
    """Latest quarterly band layer per zone and band in the listing."""
    return CA.latest_layers(_listing(spark, root))


def file_feature_layers(spark: SparkSession, root: str) -> DataFrame:
    """Routing of each listed file: filed target path or an error reason.

    The accepted files are copied to their targets below the job's output
    folder, and the copy report is written beside it; the routing itself is
    returned.
    """
    routed = FE.route_layers(_listing(spark, root))
    (FE.file_layers(routed, root, output_dir(spark, root, "filed_layers"))
     .write.mode("overwrite").parquet(output_dir(spark, root, "filed_layers_report")))
    return routed


def routing_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the routing: total, accepted, unknown family and mismatched."""
    s = FE.routing_summary(FE.route_layers(_listing(spark, root)))
    return s.select("total", "accepted", "failed", "not_recognized", "mismatched")


def parse_feature_paths(spark: SparkSession, root: str) -> DataFrame:
    """Image folder, family and scale list of each feature stack path."""
    return FE.parse_feature_paths(read_table(spark, root, "feature_stacks"))


def label_feature_bands(spark: SparkSession, root: str) -> DataFrame:
    """Texture stacks split into named layers; bad stacks are quarantined.

    The layers are written partitioned by layer name, and the quarantine
    (path, pixel, reason) beside them.
    """
    stacks = read_table(spark, root, "feature_stacks")
    FE.quarantined_stacks(stacks).write.mode("overwrite").parquet(
        output_dir(spark, root, "feature_stack_quarantine"))
    out = output_dir(spark, root, "feature_layers")
    schema = write_layers(stacks, out, ("layer",), cluster_cols=("path",), unpivot=FE.label_feature_bands)
    return read_layers(spark, out, schema).select("path", "x", "y", "feature", "scale", "output",
                                          "layer", "value")


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """One vector of 135 texture layers per image pixel, ready for a model; bad stacks are quarantined."""
    stacks = read_table(spark, root, "feature_stacks")
    FE.quarantined_stacks(stacks).write.mode("overwrite").parquet(output_dir(spark, root, "feature_matrix_quarantine"))
    return FE.feature_matrix(stacks)


def feature_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of every two texture layers over all pixels, to find layers that a model can do without."""
    names = [f"{f}_SC{s}_{o}" for f, s, o in FE.LAYERS]
    return pairwise_correlation(FE.feature_matrix(read_table(spark, root, "feature_stacks")), names)


def series_files(spark: SparkSession, root: str) -> DataFrame:
    """The composite files that form the time series of each band and grid, in quarter order."""
    declared = spark.createDataFrame([("north",)], "grid string")
    return CA.series_files(_listing(spark, root), SCENE_BANDS, declared)


def filter_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The files that each processing stage reads, in reading order; stages without any are reported."""
    files = CA.filter_catalog(_listing(spark, root))
    stages = spark.createDataFrame([(s,) for s in CA.STAGES], "stage string")
    stages.join(files, "stage", "left_anti").write.mode("overwrite").parquet(output_dir(spark, root, "stages_without_input"))
    return files


def format_layer_names(spark: SparkSession, root: str) -> DataFrame:
    """The 135 texture layers due from each listed mosaic, and the file that holds each."""
    return CA.format_layer_names(_listing(spark, root), FE.LAYERS)


# --- DuckDB statements that state the same results -------------------------------

_NAME = "regexp_extract(path, '[^/]*$')"

BUILD_CATALOG_SQL = rf"""
WITH n AS (SELECT path, length, {_NAME} AS name FROM raster_files),
k AS (SELECT *,
  CASE WHEN regexp_full_match(name, '(B\d+A?)_S2_SR_(\d{{4}})_Q(0[1-4])_(north|south|south1|south2)\.tif') THEN 'band_quarter'
       WHEN regexp_full_match(name, '(B\d+A?)_S2_SR_(\d{{4}})_Q(0[1-4])_(north|south)-(\d{{10}})-(\d{{10}})\.tif') THEN 'band_tile'
       WHEN regexp_full_match(name, 'NoDataMask_(\d{{4}})_Q(0[1-4])_(north|south|south1|south2)\.tif') THEN 'nodata_mask'
       WHEN regexp_full_match(name, '(B\d+A?)_S2_SR_interp_linear_(north|south)\.tif') THEN 'interp_stack'
       WHEN regexp_full_match(name, 'S2_SR_(\d{{4}})_Q(0[1-4])_(north|south)\.tif') THEN 'mosaic'
       WHEN regexp_full_match(name, 'S2_SR_(\d{{4}})_Q(0[1-4])_(north|south)_([a-z]+)_SC(\d+)_([a-zA-Z0-9_]+)\.tif') THEN 'feature_layer'
  END AS kind FROM n)
SELECT path, name, kind,
  CASE WHEN kind IN ('band_quarter', 'band_tile', 'interp_stack') THEN regexp_extract(name, '^(B\d+A?)_', 1) END AS band,
  CASE WHEN kind IN ('band_quarter', 'nodata_mask') THEN regexp_replace(regexp_extract(name, '_(north|south|south1|south2)\.tif$', 1), '[12]$', '')
       WHEN kind = 'band_tile' THEN regexp_extract(name, '_(north|south)-', 1)
       WHEN kind IN ('interp_stack', 'mosaic') THEN regexp_extract(name, '_(north|south)\.tif$', 1)
       WHEN kind = 'feature_layer' THEN regexp_extract(name, '_Q\d\d_(north|south)_', 1) END AS zone,
  CASE WHEN kind IN ('band_quarter', 'nodata_mask') THEN nullif(regexp_extract(name, 'south([12])\.tif$', 1), '')
       WHEN kind = 'band_tile' THEN regexp_extract(name, '-(\d{{10}}-\d{{10}})\.tif$', 1) END AS tile_id,
  CASE WHEN kind IN ('band_quarter', 'band_tile', 'nodata_mask', 'mosaic', 'feature_layer')
       THEN CAST(CAST(regexp_extract(name, '(\d{{4}})_Q(\d\d)', 1) AS INT) * 4
                 + CAST(regexp_extract(name, '(\d{{4}})_Q(\d\d)', 2) AS INT) - 1 AS INT) END AS period,
  CASE WHEN kind = 'feature_layer' THEN regexp_extract(name, '_(north|south)_([a-z]+)_SC', 2) END AS feature,
  CASE WHEN kind = 'feature_layer' THEN CAST(regexp_extract(name, '_SC(\d+)_', 1) AS INT) END AS scale,
  CASE WHEN kind = 'feature_layer' THEN regexp_extract(name, '_SC\d+_([a-zA-Z0-9_]+)\.tif$', 1) END AS output,
  length
FROM k
"""

DISTINCT_MATCHES_SQL = r"""
WITH v AS (
  SELECT DISTINCT 'tile' AS kind, regexp_extract(path, '\d{10}-\d{10}') AS value FROM raster_files
  UNION SELECT DISTINCT 'quarter', regexp_extract(path, '\d{4}_Q\d{2}') FROM raster_files)
SELECT kind, value, CAST(row_number() OVER (PARTITION BY kind ORDER BY value) AS INT) AS rank
FROM v WHERE value <> ''
"""

QUARTER_DATES_SQL = r"""
WITH l AS (SELECT DISTINCT regexp_extract(path, '\d{4}_Q0[1-4]') AS label FROM raster_files),
d AS (SELECT label, make_date(CAST(left(label, 4) AS INT), (CAST(right(label, 2) AS INT) - 1) * 3 + 1, 1) AS d0
      FROM l WHERE label <> '')
SELECT label, strftime(d0, '%Y_%m_%d') AS start, strftime(last_day(d0 + INTERVAL 2 MONTH), '%Y_%m_%d') AS "end"
FROM d
"""

QUARTER_CALENDAR_SQL = """
WITH z AS (SELECT DISTINCT zone FROM scenes),
b(band) AS (VALUES ('B2'), ('B3'), ('B4'), ('B8'), ('B11'), ('B12')),
p AS (SELECT CAST(range AS INT) AS period FROM range(8080, 8100)),
d AS (SELECT period, make_date(CAST(period // 4 AS INT), CAST((period % 4) * 3 + 1 AS INT), 1) AS d0 FROM p)
SELECT zone, band, printf('%04d_Q%02d', period // 4, period % 4 + 1) AS label, period,
       d0 AS first_day, CAST(last_day(d0 + INTERVAL 2 MONTH) AS DATE) AS last_day
FROM z, b, d
"""

LATEST_LAYERS_SQL = rf"""
WITH f AS (
  SELECT path, {_NAME} AS name FROM raster_files),
m AS (
  SELECT path, regexp_replace(regexp_extract(name, '_(north|south|south1|south2)\.tif$', 1), '[12]$', '') AS zone,
         regexp_extract(name, '^(B\d+)_', 1) AS band,
         CAST(regexp_extract(name, '_(\d{{4}})_Q', 1) AS INT) * 4 + CAST(regexp_extract(name, '_Q(\d\d)_', 1) AS INT) - 1 AS period
  FROM f WHERE regexp_full_match(name, '(B\d+)_S2_SR_(\d{{4}})_Q(0[1-4])_(north|south|south1|south2)\.tif'))
SELECT zone, band, CAST(max(period) AS INT) AS period,
       min(path) FILTER (WHERE period = (SELECT max(period) FROM m m2 WHERE m2.zone = m.zone AND m2.band = m.band)) AS path,
       count(*) AS files
FROM m GROUP BY zone, band
"""

_ROUTE = rf"""
WITH f AS (SELECT path, {_NAME} AS name FROM raster_files),
r AS (SELECT path, name,
        regexp_full_match(name, 'S2_SR_(\d{{4}})_Q(0[1-4])_(north|south)_([a-z]+)_SC(\d+)_([a-zA-Z0-9_]+)\.tif') AS m,
        regexp_extract(name, '^S2_SR_\d{{4}}_Q\d\d_(north|south)_([a-z]+)_SC', 2) AS fam FROM f),
s AS (SELECT *, m AND fam IN ('fourier', 'gabor', 'hog', 'lac', 'lbpm', 'mean', 'ndvi', 'orb', 'pantex', 'sfs') AS ok FROM r)
"""

FILE_FEATURE_LAYERS_SQL = _ROUTE + r"""
, t AS (SELECT *, make_date(CAST(substr(name, 7, 4) AS INT), (CAST(substr(name, 13, 2) AS INT) - 1) * 3 + 1, 1) AS d0 FROM s WHERE ok)
SELECT s.path, CASE WHEN s.ok THEN 'success' ELSE 'error' END AS status,
       CASE WHEN s.ok THEN NULL WHEN s.m THEN 'Feature not recognized' ELSE 'Filename pattern mismatch' END AS reason,
       CASE WHEN s.ok THEN regexp_extract(s.name, '_Q\d\d_(north|south)_', 1) || '/' || s.fam || '_'
            || strftime(t.d0, '%Y_%m_%d') || '_' || strftime(last_day(t.d0 + INTERVAL 2 MONTH), '%Y_%m_%d') || '/'
            || s.fam || '_sc' || regexp_extract(s.name, '_SC(\d+)_', 1) || '_'
            || regexp_extract(s.name, '_SC\d+_([a-zA-Z0-9_]+)\.tif$', 1) || '.tif' END AS target
FROM s LEFT JOIN t USING (path)
"""

ROUTING_SUMMARY_SQL = _ROUTE + """
SELECT count(*) AS total, count(*) FILTER (WHERE ok) AS accepted, count(*) FILTER (WHERE NOT ok) AS failed,
       count(*) FILTER (WHERE m AND NOT ok) AS not_recognized, count(*) FILTER (WHERE NOT m) AS mismatched
FROM s
"""

PARSE_FEATURE_PATHS_SQL = r"""
WITH p AS (SELECT DISTINCT path FROM feature_stacks),
q AS (SELECT path, regexp_extract(path, '[^/]*$') AS file,
             regexp_extract(path, '([^/]*)/[^/]*$', 1) AS folder FROM p),
r AS (SELECT *, nullif(regexp_extract(file, '_SC(\d+(-\d+)*)_', 1), '') AS sc,
             nullif(regexp_extract(file, 'TR([A-Za-z0-9]+)\.vrt$', 1), '') AS fam FROM q)
SELECT path, folder, fam AS feature,
       CASE WHEN sc IS NOT NULL THEN list_transform(string_split(sc, '-'), lambda s: CAST(s AS INT)) END AS scales,
       CASE WHEN sc IS NULL THEN 'no scales' WHEN fam IS NULL THEN 'no family' END AS reason
FROM r
"""

LABEL_FEATURE_BANDS_SQL = r"""
WITH o(feature, outputs) AS (VALUES
  ('fourier', ['mean', 'variance']),
  ('gabor', ['mean', 'variance', 'filter_1', 'filter_2', 'filter_3', 'filter_4', 'filter_5', 'filter_6', 'filter_7',
             'filter_8', 'filter_9', 'filter_10', 'filter_11', 'filter_12', 'filter_13', 'filter_14']),
  ('hog', ['max', 'mean', 'variance', 'skew', 'kurtosis']), ('lac', ['lac']),
  ('lbpm', ['max', 'mean', 'variance', 'skew', 'kurtosis']), ('mean', ['mean', 'variance']),
  ('ndvi', ['mean', 'variance']), ('orb', ['max', 'mean', 'variance', 'skew', 'kurtosis']),
  ('pantex', ['min']),
  ('sfs', ['max_line_length', 'min_line_length', 'mean', 'w_mean', 'std', 'max_ratio_of_orthogonal_angles'])),
s AS (SELECT path, x, y, "values", regexp_extract(path, '[^/]*$') AS file,
             regexp_extract(path, '([^/]*)/[^/]*$', 1) AS folder FROM feature_stacks),
p AS (SELECT *, nullif(regexp_extract(file, '_SC(\d+(-\d+)*)_', 1), '') AS sc,
             nullif(regexp_extract(file, 'TR([A-Za-z0-9]+)\.vrt$', 1), '') AS feature FROM s),
g AS (SELECT p.*, o.outputs, list_transform(string_split(sc, '-'), lambda v: CAST(v AS INT)) AS scales
      FROM p JOIN o USING (feature) WHERE sc IS NOT NULL AND len("values") = len(o.outputs) * len(string_split(sc, '-'))),
e AS (SELECT g.*, unnest(generate_series(1, len("values"))) AS k FROM g)
SELECT path, x, y, feature, scales[(k - 1) // len(outputs) + 1] AS scale, outputs[(k - 1) % len(outputs) + 1] AS output,
       CASE WHEN suffix(folder, '_' || feature) THEN left(folder, length(folder) - length(feature) - 1) ELSE folder END
         || '_' || feature || '_SC' || CAST(scales[(k - 1) // len(outputs) + 1] AS VARCHAR) || '_'
         || outputs[(k - 1) % len(outputs) + 1] AS layer,
       CASE WHEN isnan("values"[k]) THEN NULL ELSE "values"[k] END AS value
FROM e
"""

_SLOTS = """
slots AS (SELECT feature, scale, output, CAST(row_number() OVER (ORDER BY feature, scale, k) AS INT) AS slot FROM (
  SELECT feature, unnest(CASE WHEN feature IN ('fourier', 'orb', 'sfs') THEN [31, 51, 71] ELSE [3, 5, 7] END) AS scale, outputs FROM o),
  LATERAL (SELECT unnest(outputs) AS output, unnest(range(len(outputs))) AS k))
"""
_OUTPUTS = LABEL_FEATURE_BANDS_SQL[:LABEL_FEATURE_BANDS_SQL.index("s AS (SELECT path")]

FEATURE_MATRIX_SQL = _OUTPUTS + _SLOTS + rf"""
, l AS (SELECT *, regexp_extract(path, '([^/]*)/[^/]*$', 1) AS folder FROM ({LABEL_FEATURE_BANDS_SQL})),
v AS (SELECT CASE WHEN suffix(folder, '_' || feature) THEN left(folder, length(folder) - length(feature) - 1) ELSE folder END AS image,
             x, y, feature, scale, output, value FROM l),
p AS (SELECT DISTINCT image, x, y FROM v),
m AS (SELECT image, x, y, slot, max(value) AS value FROM v JOIN slots USING (feature, scale, output) GROUP BY ALL)
SELECT image, x, y, list(value ORDER BY slot) AS features, CAST(count(value) AS INT) AS present
FROM (SELECT p.*, slot FROM p, slots) LEFT JOIN m USING (image, x, y, slot) GROUP BY image, x, y
"""

FEATURE_CORRELATION_SQL = _OUTPUTS + _SLOTS + f"""
, v AS (SELECT image, x, y, unnest(features) AS value, unnest(range(1, 136)) AS slot FROM ({FEATURE_MATRIX_SQL})),
f AS (SELECT v.*, feature || '_SC' || scale || '_' || output AS layer FROM v JOIN slots USING (slot) WHERE isfinite(value))
SELECT a.layer AS layer_a, b.layer AS layer_b, count(*) AS pixels,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS correlation
FROM f a JOIN f b ON a.image = b.image AND a.x = b.x AND a.y = b.y AND a.slot < b.slot
GROUP BY a.layer, b.layer HAVING count(*) >= 2
"""

_NEWEST = f"(SELECT {_NAME} AS name, arg_min(path, (-epoch_us(modification_time), path)) AS path FROM raster_files GROUP BY 1)"

SERIES_FILES_SQL = rf"""
WITH f AS (SELECT name, path, string_split(name, '_S2_SR_') AS part FROM {_NEWEST}
           WHERE regexp_full_match(name, '(B2|B3|B4|B8|B11|B12)_S2_SR_\d{{4}}_Q0[1-4]_(north|south-\d{{10}}-\d{{10}})\.tif')),
g AS (SELECT part[1] AS band, left(part[2], 8) AS quarter, replace(substr(part[2], 10), '.tif', '') AS grid, path FROM f),
planned AS (SELECT band, grid FROM (SELECT unnest(['B2', 'B3', 'B4', 'B8', 'B11', 'B12']) AS band),
            (SELECT grid FROM g UNION SELECT 'north'))
SELECT band, grid, coalesce(list(quarter ORDER BY quarter) FILTER (quarter IS NOT NULL), []) AS quarters,
       coalesce(list(path ORDER BY quarter) FILTER (path IS NOT NULL), []) AS paths
FROM planned LEFT JOIN g USING (band, grid) GROUP BY band, grid
"""

FILTER_CATALOG_SQL = f"""
WITH c AS (SELECT b.* FROM ({BUILD_CATALOG_SQL}) b JOIN {_NEWEST} USING (name, path)),
t AS (SELECT 'multiband' AS stage, * FROM c WHERE kind = 'interp_stack' AND band IN ('B2', 'B3', 'B4', 'B8')
      UNION ALL SELECT 'single_band', * FROM c WHERE kind = 'interp_stack' AND band IN ('B8', 'B11', 'B12')
      UNION ALL SELECT 'texture', * FROM c WHERE kind = 'mosaic'
      UNION ALL SELECT 'temporal', * FROM c WHERE kind = 'band_quarter' AND tile_id IS NULL AND band IN ('B8', 'B11', 'B12')
      UNION ALL SELECT 'filing', * FROM c WHERE kind = 'feature_layer')
SELECT stage, zone, CAST(row_number() OVER (PARTITION BY stage, zone ORDER BY name) AS INT) AS position, name, path FROM t
"""

FORMAT_LAYER_NAMES_SQL = _OUTPUTS + _SLOTS + f"""
, m AS (SELECT DISTINCT replace(name, '.tif', '') AS image FROM ({BUILD_CATALOG_SQL}) WHERE kind = 'mosaic'),
d AS (SELECT image, feature, scale, output, image || '_' || feature || '_SC' || scale || '_' || output || '.tif' AS name FROM m, slots)
SELECT d.*, path FROM d LEFT JOIN {_NEWEST} USING (name)
"""
