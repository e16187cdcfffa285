"""Operators along time: merged series, gap filling and rolling windows.

Every operator here is keyed by one pixel series, ``(zone, band, x, y)`` or
``(zone, tile_id, band, x, y)``, and only ever looks along ``period``.  A
series holds at most a few dozen quarters, so a window partition is tiny
whatever the size of the raster, and hash partitioning on the series key
spreads the work evenly.  The merge over tiles (a group-by on the series
key plus ``period``) is satisfied by the same hash partitioning, so the
whole chain costs a single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrapane.functions.columns import nan_to_null
from terrapane.functions.periods import day_label, period_first_day, period_last_day
from terrapane.functions.series import TEMPORAL_FEATURES, column_name, feature_columns, window_statistics
from terrapane.sources.tables import task_count

#: Bands that the temporal feature job describes.
TEMPORAL_BANDS = ("B8", "B11", "B12")
SERIES_KEYS = ("zone", "band", "x", "y")


def merged_series(tile_px: DataFrame, bands: Sequence[str] = TEMPORAL_BANDS,
                  keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Per (zone, band, period, x, y), the largest non-null value over tiles.

    The input is hash partitioned on the series key first: the merge then
    needs no shuffle of its own, and neither do the windows that follow.
    """
    rows = (tile_px.where(F.col("band").isin(list(bands)))
            .select("zone", "band", "period", "x", "y", nan_to_null("value").alias("value")))
    return (rows.repartition(*keys)
            .groupBy(*keys[:2], "period", *keys[2:])
            .agg(F.max("value").alias("value")))


def rolling_windows(series: DataFrame, size: int = 5,
                    keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Full windows of ``size`` consecutive quarters, labelled by the last one.

    Rows without a value are dropped first; then ``size`` consecutive rows
    whose periods span exactly ``size - 1`` quarters are a full window.
    Output columns ``x1 .. x{size}`` hold the values oldest first, and
    ``start`` is the first period of the window.
    """
    w = Window.partitionBy(*keys).orderBy("period")
    valued = series.where(F.col("value").isNotNull())
    lags = [F.lag("value", size - 1 - i).over(w).alias(f"x{i + 1}") for i in range(size)]
    framed = valued.select(*keys, "period", *lags,
                           F.lag("period", size - 1).over(w).alias("start"))
    return framed.where(F.col("start") == F.col("period") - (size - 1))


def window_array(windows: DataFrame, size: int = 5) -> Column:
    return F.array(*[F.col(f"x{i + 1}") for i in range(size)])


def rolling_features(windows: DataFrame, size: int = 5,
                     keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """All rolling statistics of each window, one column per output."""
    xs = [F.col(f"x{i + 1}") for i in range(size)]
    stats = window_statistics(xs)
    return windows.select(*keys, "period", *[c.alias(name) for name, c in stats.items()])


def features_long(features: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Unpivot the wide statistics into one row per (pixel, period, statistic)."""
    names = feature_columns()
    pairs = [F.struct(F.lit(stat).alias("feature"), F.lit(param).cast("string").alias("param"),
                      F.col(colname).cast("double").alias("value"))
             for colname, stat, param in names]
    return (features.select(*keys, "period", F.explode(F.array(*pairs)).alias("f"))
            .select(*keys, "period", "f.feature", "f.param", "f.value"))


def chosen_features(windows: DataFrame, spec: dict[str, Sequence], size: int = 5,
                    keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Chosen statistics with the caller's own parameters, one row per window and entry.

    ``spec`` maps a statistic to its parameter values, or to an empty list if
    it takes none.  Unknown statistics, and parameters out of range, are
    errors when the plan is built.  ``param`` is the parameter's name and
    value (``q_0.25``), or empty.
    """
    known = {name: key for name, key, _ in TEMPORAL_FEATURES}
    valid = {"lag": lambda v: v in range(1, size), "q": lambda v: 0 <= v <= 1, "r": lambda v: v >= 0}
    for name, params in spec.items():
        if name not in known:
            raise ValueError(f"unknown statistic {name!r}")
        key = known[name]
        if bool(params) != (key is not None) or not all(valid[key](v) for v in params):
            raise ValueError(f"{name} does not take the parameters {list(params)!r}")
    stats = window_statistics([F.col(f"x{i + 1}") for i in range(size)], lags=spec.get("autocorr", ()),
                              quantiles=spec.get("quantile", ()), ratios=spec.get("ratio_beyond_r_sigma", ()))
    rows = []
    for name, params in spec.items():
        key = known[name]
        for column, param in [(column_name(name, key, v), f"{key}_{v}") for v in params] or [(name, "")]:
            rows.append(F.struct(F.lit(name).alias("feature"), F.lit(param).alias("param"),
                                 stats[column].cast("double").alias("value")))
    return windows.select(*keys, "period", F.inline(F.array(*rows)))


def layer_path(zone: Column, band: Column, period: Column, feature: Column,
               param: Column) -> Column:
    """Filing path of a temporal layer.

    ``{zone}/{band}/{fn}_{start}_{end}/{band}_{fn}.tif`` for a statistic
    without a parameter, and
    ``{zone}/{band}/{band}_{fn}-{k}-{v}_{start}_{end}/{band}_{fn}_{k}_{v}.tif``
    with one, where start and end are the quarter's first and last days.
    """
    start = day_label(period_first_day(period))
    end = day_label(period_last_day(period))
    key = F.substring_index(param, "_", 1)
    val = F.substring(param, F.instr(param, "_") + 1, 1 << 20)
    plain = F.format_string("%s/%s/%s_%s_%s/%s_%s.tif", zone, band, feature, start, end,
                            band, feature)
    with_param = F.format_string("%s/%s/%s_%s-%s-%s_%s_%s/%s_%s_%s_%s.tif", zone, band, band,
                                 feature, key, val, start, end, band, feature, key, val)
    return F.when(param.isNull(), plain).otherwise(with_param)


def interpolate_gaps(tile_px: DataFrame) -> DataFrame:
    """Linear gap filling along time, per tile pixel and band.

    For each (zone, tile_id, band) the output covers every period from the
    first to the last present in that tile and band, for every pixel with
    any row there.  Observed values are kept; a gap between observations is
    interpolated linearly in time; before the first or after the last
    observation the nearest observed value is held; a pixel without any
    observation stays NULL.  ``observed`` marks the input values.

    Each observed row emits itself plus the missing periods that follow it,
    so densification is a ``sequence`` explode inside the partition rather
    than a join with a generated grid.  The period bounds have one row per
    stack (zone, tile and band), whatever its pixels, and are broadcast, so
    that the series stay spread by pixel.
    """
    keys = ["zone", "tile_id", "band", "x", "y"]
    rows = (tile_px.select("zone", "tile_id", "band", "period", "x", "y",
                           nan_to_null("value").alias("value"))
            .repartition(task_count(tile_px), *keys)
            .groupBy(*keys[:3], "period", *keys[3:])
            .agg(F.max("value").alias("value")))
    bounds = (tile_px.groupBy("zone", "tile_id", "band")
              .agg(F.min("period").alias("pmin"), F.max("period").alias("pmax")))
    rows = rows.join(F.broadcast(bounds), ["zone", "tile_id", "band"])

    w = Window.partitionBy(*keys).orderBy("period")
    before = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after_incl = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    after_excl = w.rowsBetween(1, Window.unboundedFollowing)
    obs_period = F.when(F.col("value").isNotNull(), F.col("period"))
    framed = rows.select(
        *keys, "period", "value", "pmin", "pmax",
        F.last("value", ignorenulls=True).over(before).alias("pv"),
        F.last(obs_period, ignorenulls=True).over(before).alias("pt"),
        F.first("value", ignorenulls=True).over(after_incl).alias("nv_incl"),
        F.first(obs_period, ignorenulls=True).over(after_incl).alias("nt_incl"),
        F.first("value", ignorenulls=True).over(after_excl).alias("nv"),
        F.first(obs_period, ignorenulls=True).over(after_excl).alias("nt"),
        F.lag("period").over(w).alias("prev_period"),
        F.lead("period").over(w).alias("next_period"),
    )
    first = F.when(F.col("prev_period").isNull(), F.col("pmin")).otherwise(F.col("period"))
    last = F.coalesce(F.col("next_period") - 1, F.col("pmax"))
    t = F.col("t")
    # Periods before this row (only on a series' first row) look ahead to the
    # first observation at or after it; periods after it look strictly ahead.
    leading = t < F.col("period")
    pv = F.when(leading, F.lit(None)).otherwise(F.col("pv"))
    pt = F.when(leading, F.lit(None)).otherwise(F.col("pt"))
    nv = F.when(leading, F.col("nv_incl")).otherwise(F.col("nv"))
    nt = F.when(leading, F.col("nt_incl")).otherwise(F.col("nt"))
    is_obs = (t == F.col("period")) & F.col("value").isNotNull()
    interp = pv + (nv - pv) * F.try_divide((t - pt).cast("double"), (nt - pt).cast("double"))
    filled = F.when(is_obs, F.col("value")).otherwise(F.coalesce(interp, pv, nv))
    dense = framed.select("*", F.explode(F.sequence(first, last)).alias("t"))
    return dense.select("zone", "tile_id", "band", F.col("t").cast("int").alias("period"),
                        "x", "y", filled.cast("double").alias("value"),
                        is_obs.alias("observed"))
