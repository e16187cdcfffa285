"""Temporal jobs over the quarterly composite tiles (``tile_px``).

The tiles of a zone are merged by maximum into one series per (zone, band,
x, y), cut into full five-quarter windows labelled by their last quarter,
and described by the rolling statistics of
:mod:`terrapane.functions.series`.  One plan computes every statistic; the
single-statistic jobs are projections of it, so Spark prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrapane.functions.columns import nan_to_null
from terrapane.functions.series import feature_columns
from terrapane.operators import series as S
from terrapane.operators import temporal as T
from terrapane.session import output_dir
from terrapane.sources.sinks import read_layers, write_layers
from terrapane.sources.tables import read_table

KEYS = ["zone", "band", "x", "y", "period"]


def _windows(spark: SparkSession, root: str) -> DataFrame:
    return T.rolling_windows(T.merged_series(read_table(spark, root, "tile_px")))


def _features(spark: SparkSession, root: str) -> DataFrame:
    return T.rolling_features(_windows(spark, root))


def _stat(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return _features(spark, root).select(*KEYS, *cols)


def rolling_statistics(spark: SparkSession, root: str) -> DataFrame:
    """All rolling statistics of each full window, one column per output."""
    return _features(spark, root)


def rolling_windows(spark: SparkSession, root: str) -> DataFrame:
    """Five-quarter windows per pixel series: ``start``, end ``period`` and ``values``."""
    w = _windows(spark, root)
    return w.select("zone", "band", "x", "y", "period", "start",
                    T.window_array(w).alias("values"))


def abs_energy(spark, root):
    """Sum of squares of each window."""
    return _stat(spark, root, "abs_energy")


def absolute_sum_of_changes(spark, root):
    """Sum of absolute quarter-to-quarter changes."""
    return _stat(spark, root, "absolute_sum_of_changes")


def autocorr(spark, root):
    """Autocorrelation at lags 1, 2 and 3."""
    return _stat(spark, root, "autocorr_lag_1", "autocorr_lag_2", "autocorr_lag_3")


def kurtosis(spark, root):
    """Excess kurtosis (population moments)."""
    return _stat(spark, root, "kurtosis")


def large_standard_deviation(spark, root):
    """1 when the deviation exceeds 0.4 of the range."""
    return _stat(spark, root, "large_standard_deviation")


def maximum(spark, root):
    """Largest value of each five-quarter window."""
    return _stat(spark, root, "maximum")


def mean_abs_change(spark, root):
    """Mean absolute change between consecutive quarters of each window."""
    return _stat(spark, root, "mean_abs_change")


def mean_change(spark, root):
    """Mean change between consecutive quarters: (last - first) / 4."""
    return _stat(spark, root, "mean_change")


def mean_second_derivative_central(spark, root):
    """Mean central second derivative of each window."""
    return _stat(spark, root, "mean_second_derivative_central")


def median(spark, root):
    """Median (third of five sorted values) of each window."""
    return _stat(spark, root, "median")


def minimum(spark, root):
    """Smallest value of each five-quarter window."""
    return _stat(spark, root, "minimum")


def quantile(spark, root):
    """5 % and 95 % quantiles, interpolated linearly."""
    return _stat(spark, root, "quantile_q_0_05", "quantile_q_0_95")


def ratio_beyond_r_sigma(spark, root):
    """Share of values beyond 1 and 2 standard deviations."""
    return _stat(spark, root, "ratio_beyond_r_sigma_r_1", "ratio_beyond_r_sigma_r_2")


def skewness(spark, root):
    """Skewness of each window (population moments)."""
    return _stat(spark, root, "skewness")


def standard_deviation(spark, root):
    """Population standard deviation of each window."""
    return _stat(spark, root, "standard_deviation")


def ts_complexity_cid_ce(spark, root):
    """Complexity estimate: square root of the sum of squared changes."""
    return _stat(spark, root, "ts_complexity_cid_ce")


def variance(spark, root):
    """Population variance of each window."""
    return _stat(spark, root, "variance")


#: Statistics and parameters of the ``temporal_features`` job.
CHOSEN_FEATURES = {"median": [], "quantile": [0.25, 0.75], "autocorr": [4], "ratio_beyond_r_sigma": [1.5]}
#: Quarters left out of the time cube: the first two of 2024.
SKIPPED_QUARTERS = (8096, 8097)


def temporal_features(spark: SparkSession, root: str) -> DataFrame:
    """A chosen list of rolling statistics with parameters of one's own, in long form."""
    return T.chosen_features(_windows(spark, root), CHOSEN_FEATURES)


def apply_series(spark: SparkSession, root: str) -> DataFrame:
    """Each pixel series of the tiles beside its fitted trend with a yearly cycle."""
    tiles = read_table(spark, root, "tile_px").withColumn("value", nan_to_null("value"))
    fitted = S.apply_series(tiles, S.seasonal_trend, result="fitted")
    return fitted.select("zone", "tile_id", "band", "period", "x", "y", "value", "fitted")


def stack_series(spark: SparkSession, root: str) -> DataFrame:
    """Time cube of the tiles: every pixel's values side by side, labelled by quarter."""
    return S.side_by_side(read_table(spark, root, "tile_px"), SKIPPED_QUARTERS)


def temporal_layer_paths(spark: SparkSession, root: str) -> DataFrame:
    """Filing path of every temporal layer the feature job can produce.

    A layer exists for (zone, band, period) when the five quarters ending at
    ``period`` all occur in the tiles of that zone and band.  Only the
    distinct (zone, band, period) triples reach the window, never pixels; a
    zone and band has one row per quarter.
    """
    tiles = read_table(spark, root, "tile_px")
    layers = (tiles.where(F.col("band").isin(list(T.TEMPORAL_BANDS)))
              .select("zone", "band", "period").distinct())
    recent = Window.partitionBy("zone", "band").orderBy("period").rangeBetween(-4, 0)
    full = (layers.select("*", F.count("*").over(recent).alias("n"))
            .where(F.col("n") == 5))
    stats = F.array(*[F.struct(F.lit(stat).alias("feature"),
                               F.lit(param).cast("string").alias("param"))
                      for _, stat, param in feature_columns()])
    out = full.select("zone", "band", "period", F.explode(stats).alias("s"))
    return out.select("zone", "band", "period", "s.feature", "s.param",
                      T.layer_path(F.col("zone"), F.col("band"), F.col("period"),
                                   F.col("s.feature"), F.col("s.param")).alias("path"))


def write_temporal_features(features: DataFrame, out: str):
    """File the statistics in long form, partitioned by zone, band, statistic and quarter.

    Windows are clustered by zone, band, quarter and a block of the raster before
    they are unpivoted, so the shuffle carries one row per window and each
    folder is written by a few tasks.
    """
    return write_layers(features, out, ("zone", "band", "feature", "period"), sort_cols=("param",),
                        cluster_cols=("zone", "band", "period"), unpivot=T.features_long)


def temporal_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """All rolling statistics for B8, B11 and B12, filed as a partitioned table."""
    out = output_dir(spark, root, "temporal_features")
    schema = write_temporal_features(_features(spark, root), out)
    return read_layers(spark, out, schema).select("zone", "band", "x", "y", "period", "feature", "param",
                                          "value")


# --- DuckDB statements that state the same results -------------------------------

ROLLING_WINDOWS_SQL = """
WITH s AS (
  SELECT zone, band, period, x, y,
         max(CASE WHEN isnan(value) THEN NULL ELSE value END) AS value
  FROM tile_px WHERE band IN ('B8', 'B11', 'B12')
  GROUP BY zone, band, period, x, y
  HAVING max(CASE WHEN isnan(value) THEN NULL ELSE value END) IS NOT NULL
)
SELECT e.zone, e.band, e.x, e.y, e.period, e.period - 4 AS start,
       [a.value, b.value, c.value, d.value, e.value] AS "values",
       a.value AS x1, b.value AS x2, c.value AS x3, d.value AS x4, e.value AS x5
FROM s e
JOIN s d ON d.zone = e.zone AND d.band = e.band AND d.x = e.x AND d.y = e.y AND d.period = e.period - 1
JOIN s c ON c.zone = e.zone AND c.band = e.band AND c.x = e.x AND c.y = e.y AND c.period = e.period - 2
JOIN s b ON b.zone = e.zone AND b.band = e.band AND b.x = e.x AND b.y = e.y AND b.period = e.period - 3
JOIN s a ON a.zone = e.zone AND a.band = e.band AND a.x = e.x AND a.y = e.y AND a.period = e.period - 4
"""

_STATS_SQL = f"""
WITH w AS ({ROLLING_WINDOWS_SQL}),
m AS (SELECT *, (x1 + x2 + x3 + x4 + x5) / 5.0 AS mu,
             list_sort([x1, x2, x3, x4, x5]) AS s FROM w),
c AS (SELECT *,
        ((x1-mu)^2 + (x2-mu)^2 + (x3-mu)^2 + (x4-mu)^2 + (x5-mu)^2) / 5.0 AS m2,
        ((x1-mu)^3 + (x2-mu)^3 + (x3-mu)^3 + (x4-mu)^3 + (x5-mu)^3) / 5.0 AS m3,
        ((x1-mu)^4 + (x2-mu)^4 + (x3-mu)^4 + (x4-mu)^4 + (x5-mu)^4) / 5.0 AS m4
      FROM m),
f AS (SELECT zone, band, x, y, period,
  x1*x1 + x2*x2 + x3*x3 + x4*x4 + x5*x5 AS abs_energy,
  abs(x2-x1) + abs(x3-x2) + abs(x4-x3) + abs(x5-x4) AS absolute_sum_of_changes,
  CASE WHEN m2 <> 0 THEN ((x1-mu)*(x2-mu) + (x2-mu)*(x3-mu) + (x3-mu)*(x4-mu) + (x4-mu)*(x5-mu)) / (4 * m2) END AS autocorr_lag_1,
  CASE WHEN m2 <> 0 THEN ((x1-mu)*(x3-mu) + (x2-mu)*(x4-mu) + (x3-mu)*(x5-mu)) / (3 * m2) END AS autocorr_lag_2,
  CASE WHEN m2 <> 0 THEN ((x1-mu)*(x4-mu) + (x2-mu)*(x5-mu)) / (2 * m2) END AS autocorr_lag_3,
  CASE WHEN m2 <> 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis,
  CASE WHEN sqrt(m2) - 0.4 * (s[5] - s[1]) > 1e-9 * 0.4 * (s[5] - s[1]) THEN 1 ELSE 0 END AS large_standard_deviation,
  s[5] AS maximum,
  (abs(x2-x1) + abs(x3-x2) + abs(x4-x3) + abs(x5-x4)) / 4 AS mean_abs_change,
  (x5 - x1) / 4 AS mean_change,
  (x5 - x4 - x2 + x1) / 6 AS mean_second_derivative_central,
  s[3] AS median,
  s[1] AS minimum,
  s[1] + 0.2 * (s[2] - s[1]) AS quantile_q_0_05,
  s[4] + 0.8 * (s[5] - s[4]) AS quantile_q_0_95,
  ((CASE WHEN abs(x1-mu) - sqrt(m2) > 1e-9 * sqrt(m2) THEN 1 ELSE 0 END)
   + (CASE WHEN abs(x2-mu) - sqrt(m2) > 1e-9 * sqrt(m2) THEN 1 ELSE 0 END)
   + (CASE WHEN abs(x3-mu) - sqrt(m2) > 1e-9 * sqrt(m2) THEN 1 ELSE 0 END)
   + (CASE WHEN abs(x4-mu) - sqrt(m2) > 1e-9 * sqrt(m2) THEN 1 ELSE 0 END)
   + (CASE WHEN abs(x5-mu) - sqrt(m2) > 1e-9 * sqrt(m2) THEN 1 ELSE 0 END)) / 5.0 AS ratio_beyond_r_sigma_r_1,
  ((CASE WHEN abs(x1-mu) - 2*sqrt(m2) > 1e-9 * 2*sqrt(m2) THEN 1 ELSE 0 END)
   + (CASE WHEN abs(x2-mu) - 2*sqrt(m2) > 1e-9 * 2*sqrt(m2) THEN 1 ELSE 0 END)
   + (CASE WHEN abs(x3-mu) - 2*sqrt(m2) > 1e-9 * 2*sqrt(m2) THEN 1 ELSE 0 END)
   + (CASE WHEN abs(x4-mu) - 2*sqrt(m2) > 1e-9 * 2*sqrt(m2) THEN 1 ELSE 0 END)
   + (CASE WHEN abs(x5-mu) - 2*sqrt(m2) > 1e-9 * 2*sqrt(m2) THEN 1 ELSE 0 END)) / 5.0 AS ratio_beyond_r_sigma_r_2,
  CASE WHEN m2 <> 0 THEN m3 / pow(m2, 1.5) END AS skewness,
  sqrt(m2) AS standard_deviation,
  sqrt((x2-x1)^2 + (x3-x2)^2 + (x4-x3)^2 + (x5-x4)^2) AS ts_complexity_cid_ce,
  m2 AS variance
  FROM c)
"""


def _stat_sql(*cols: str) -> str:
    return _STATS_SQL + f"SELECT zone, band, x, y, period, {', '.join(cols)} FROM f"


ROLLING_STATISTICS_SQL = _stat_sql(*[name for name, _, _ in feature_columns()])
ROLLING_WINDOWS_RESULT_SQL = (f"SELECT zone, band, x, y, period, start, \"values\" "
                              f"FROM ({ROLLING_WINDOWS_SQL})")
ABS_ENERGY_SQL = _stat_sql("abs_energy")
ABSOLUTE_SUM_OF_CHANGES_SQL = _stat_sql("absolute_sum_of_changes")
AUTOCORR_SQL = _stat_sql("autocorr_lag_1", "autocorr_lag_2", "autocorr_lag_3")
KURTOSIS_SQL = _stat_sql("kurtosis")
LARGE_STANDARD_DEVIATION_SQL = _stat_sql("large_standard_deviation")
MAXIMUM_SQL = _stat_sql("maximum")
MEAN_ABS_CHANGE_SQL = _stat_sql("mean_abs_change")
MEAN_CHANGE_SQL = _stat_sql("mean_change")
MEAN_SECOND_DERIVATIVE_CENTRAL_SQL = _stat_sql("mean_second_derivative_central")
MEDIAN_SQL = _stat_sql("median")
MINIMUM_SQL = _stat_sql("minimum")
QUANTILE_SQL = _stat_sql("quantile_q_0_05", "quantile_q_0_95")
RATIO_BEYOND_R_SIGMA_SQL = _stat_sql("ratio_beyond_r_sigma_r_1", "ratio_beyond_r_sigma_r_2")
SKEWNESS_SQL = _stat_sql("skewness")
STANDARD_DEVIATION_SQL = _stat_sql("standard_deviation")
TS_COMPLEXITY_CID_CE_SQL = _stat_sql("ts_complexity_cid_ce")
VARIANCE_SQL = _stat_sql("variance")

STACK_SERIES_SQL = """
WITH b AS (SELECT min(period) p0, max(period) p1 FROM tile_px),
q AS (SELECT CAST(unnest(range(p0, p1 + 1)) AS INT) AS period FROM b),
k AS (SELECT DISTINCT zone, tile_id, band, x, y FROM tile_px WHERE period NOT IN (8096, 8097)),
v AS (SELECT zone, tile_id, band, x, y, period, max(CASE WHEN isfinite(value) THEN value END) AS value
      FROM tile_px GROUP BY ALL)
SELECT zone, tile_id, band, x, y,
       list(printf('%04d_Q%02d', period // 4, period % 4 + 1) ORDER BY period) AS quarters,
       list(value ORDER BY period) AS "values"
FROM k CROSS JOIN (SELECT * FROM q WHERE period NOT IN (8096, 8097)) LEFT JOIN v USING (zone, tile_id, band, x, y, period)
GROUP BY zone, tile_id, band, x, y
"""

TEMPORAL_LAYER_PATHS_SQL = """
WITH l AS (SELECT DISTINCT zone, band, period FROM tile_px WHERE band IN ('B8', 'B11', 'B12')),
k AS (SELECT a.zone, a.band, a.period FROM l a JOIN l b
        ON a.zone = b.zone AND a.band = b.band AND b.period BETWEEN a.period - 4 AND a.period
      GROUP BY a.zone, a.band, a.period HAVING count(*) = 5),
d AS (SELECT *, make_date(CAST(floor(period / 4) AS INT), CAST((period % 4) * 3 + 1 AS INT), 1) AS d0 FROM k),
n AS (SELECT zone, band, period, strftime(d0, '%Y_%m_%d') AS s,
             strftime(last_day(d0 + INTERVAL 2 MONTH), '%Y_%m_%d') AS e FROM d),
st(feature, pkey, pval) AS (VALUES
  ('abs_energy', NULL, NULL), ('absolute_sum_of_changes', NULL, NULL),
  ('autocorr', 'lag', '1'), ('autocorr', 'lag', '2'), ('autocorr', 'lag', '3'),
  ('kurtosis', NULL, NULL), ('large_standard_deviation', NULL, NULL), ('maximum', NULL, NULL),
  ('mean_abs_change', NULL, NULL), ('mean_change', NULL, NULL),
  ('mean_second_derivative_central', NULL, NULL), ('median', NULL, NULL), ('minimum', NULL, NULL),
  ('quantile', 'q', '0.05'), ('quantile', 'q', '0.95'),
  ('ratio_beyond_r_sigma', 'r', '1'), ('ratio_beyond_r_sigma', 'r', '2'),
  ('skewness', NULL, NULL), ('standard_deviation', NULL, NULL),
  ('ts_complexity_cid_ce', NULL, NULL), ('variance', NULL, NULL))
SELECT zone, band, period, feature,
       CASE WHEN pkey IS NULL THEN NULL ELSE pkey || '_' || pval END AS param,
       CASE WHEN pkey IS NULL
            THEN zone || '/' || band || '/' || feature || '_' || s || '_' || e || '/' || band || '_' || feature || '.tif'
            ELSE zone || '/' || band || '/' || band || '_' || feature || '-' || pkey || '-' || pval || '_' || s || '_' || e
                 || '/' || band || '_' || feature || '_' || pkey || '_' || pval || '.tif' END AS path
FROM n, st
"""

TEMPORAL_FEATURE_TABLE_SQL = _STATS_SQL + "\nUNION ALL\n".join(
    f"SELECT zone, band, x, y, period, '{stat}' AS feature, "
    f"{'CAST(NULL AS VARCHAR)' if param is None else repr(param)} AS param, "
    f"CAST({name} AS DOUBLE) AS value FROM f"
    for name, stat, param in feature_columns())
