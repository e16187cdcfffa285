"""User functions along time, and stacks labelled with their quarters.

:func:`apply_series` runs a NumPy function over each pixel's series.  The
series are gathered with one aggregate per pixel (``collect_list`` of
(period, value) structs, sorted by period), so a group is one pixel's few
dozen quarters whatever the raster size, and the function runs on Arrow
batches of many series at once, never row by row.

:func:`label_periods` gives the k-th layer of a stack the k-th quarter, and
:func:`stack_series` turns ingested single-band layers into a time cube by
joining them with the catalog parsed from their file names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from terrapane.functions.columns import nan_to_null
from terrapane.functions.periods import period_label

SERIES_KEYS = ("zone", "tile_id", "band", "x", "y")


def apply_series(cube: DataFrame, fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
                 keys: Sequence[str] = SERIES_KEYS, same_length: bool = True,
                 result: str = "value") -> DataFrame:
    """Apply ``fn(periods, values) -> values`` to every pixel series of ``cube``.

    ``cube`` has ``keys``, ``period`` and ``value``; NULL values reach ``fn``
    as NaN.  With ``same_length`` the result has one value per input period
    (an n-to-n function such as gap filling); otherwise ``fn`` returns one
    value, reported at the series' last period (an n-to-1 summary).  With
    another name for ``result``, the input value stays beside it.
    """
    series = cube.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col("period").cast("int").alias("p"),
                                             F.col("value").cast("double").alias("v")))).alias("s"))
    flat = series.select(*keys, F.col("s.p").alias("periods"), F.col("s.v").alias("values"))
    key_fields = [f for f in flat.schema.fields if f.name in keys]
    names = ["value"] if result == "value" else ["value", result]
    schema = StructType([*key_fields, StructField("period", IntegerType()),
                         *[StructField(n, DoubleType()) for n in names]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(len(key_fields))
            cut = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            periods = lists.flatten().to_numpy()
            values = batch.column(len(key_fields) + 1).flatten().to_numpy(zero_copy_only=False)
            out = [np.asarray(fn(periods[a:z], values[a:z]), float) for a, z in zip(cut[:-1], cut[1:])]
            if same_length:
                if any(o.shape != (n,) for o, n in zip(out, np.diff(cut))):
                    raise ValueError("an n-to-n series function must keep the series length")
                at = np.arange(len(periods))
            else:
                out, at = [o.reshape(1) for o in out], cut[1:] - 1
            owner = pa.array(np.searchsorted(cut, at, side="right") - 1)
            new = {"value": values[at], result: np.concatenate([np.zeros(0), *out])}
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(i).take(owner) for i in range(len(key_fields))], pa.array(periods[at], pa.int32()),
                 *[pa.array(new[n], pa.float64(), mask=np.isnan(new[n])) for n in names]], names=schema.names)

    return flat.mapInArrow(run, schema)


def seasonal_trend(periods: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Least-squares line with a yearly cycle through a quarterly series.

    NaN throughout where the values do not determine the line and the cycle.
    """
    quarter = periods % 4
    terms = np.stack([np.ones(len(periods)), periods - periods.mean(),
                      np.array([1.0, 0, -1, 0])[quarter], np.array([0.0, 1, 0, -1])[quarter]], axis=1)
    seen = ~np.isnan(values)
    if seen.sum() < 4:
        return np.full(len(periods), np.nan)
    factors, _, rank, _ = np.linalg.lstsq(terms[seen], values[seen], rcond=1e-10)
    return terms @ factors if rank == 4 else np.full(len(periods), np.nan)


def side_by_side(cube: DataFrame, skip: Sequence[int] = (), keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """One row per pixel with its values in time order, and the labels of their quarters.

    The quarters run from the first to the last of the whole cube, without
    those in ``skip``; a quarter that a pixel lacks leaves a NULL.
    """
    first, last = (cube.select(f("period")).scalar() for f in (F.min, F.max))
    quarters = F.array_except(F.sequence(first, last), F.array(*[F.lit(p) for p in skip]).cast("array<int>"))
    rows = cube.where(~F.col("period").isin(list(skip))) if skip else cube
    series = rows.groupBy(*keys).agg(F.collect_list(F.struct("period", nan_to_null("value").alias("value"))).alias("s"))
    series = series.withColumn("periods", quarters)
    value = F.transform("periods", lambda p: F.array_max(
        F.transform(F.filter("s", lambda r: r["period"] == p), lambda r: r["value"])))
    return series.select(*keys, F.transform("periods", period_label).alias("quarters"), value.alias("values"))


def label_periods(stack: DataFrame, first_period: int | Column, skip: Sequence[int] = ()) -> DataFrame:
    """Explode a per-pixel stack ``values`` into one row per layer with its quarter.

    Layer k (from 0) is quarter ``first_period + k``; quarters in ``skip``
    are dropped after labelling, so they still anchor the numbering.
    """
    out = stack.select(*[c for c in stack.columns if c != "values"],
                       F.posexplode("values").alias("k", "value"))
    out = out.withColumn("period", (F.lit(first_period) + F.col("k")).cast("int")).drop("k")
    return out.where(~F.col("period").isin(list(skip))) if skip else out


def stacked_values(cube: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """One row per pixel with its values in time order, without labels, and the period of the first."""
    series = cube.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("period", "value"))).alias("s"))
    return series.select(*keys, F.get("s.period", F.lit(0)).alias("first_period"), F.col("s.value").alias("values"))


def yearly_condition(cube: DataFrame, red: str = "B4", infrared: str = "B8") -> DataFrame:
    """Each pixel's vegetation index, placed between its extremes in the same quarter of all years.

    ``cube`` has zone, band, period, x, y and value; where tiles overlap the
    larger value counts.  Returns zone, period, x, y, ndvi, years, lowest,
    highest and condition: 0 in the worst year, 100 in the best, NULL if all
    years are alike.  All steps share one shuffle by pixel.
    """
    bands = [F.max(F.when(F.col("band") == b, nan_to_null("value"))).alias(b) for b in (red, infrared)]
    pixels = (cube.where(F.col("band").isin(red, infrared)).repartition("zone", "x", "y")
              .groupBy("zone", "period", "x", "y").agg(*bands))
    ndvi = F.try_divide(F.col(infrared) - F.col(red), F.col(infrared) + F.col(red))
    rows = pixels.select("zone", "period", "x", "y", ndvi.alias("ndvi")).where("ndvi is not null")
    same_quarter = Window.partitionBy("zone", "x", "y", F.pmod("period", F.lit(4)))
    out = rows.select("*", F.count("*").over(same_quarter).cast("int").alias("years"),
                      F.min("ndvi").over(same_quarter).alias("lowest"), F.max("ndvi").over(same_quarter).alias("highest"))
    return out.withColumn("condition", F.try_divide(100 * (F.col("ndvi") - F.col("lowest")), F.col("highest") - F.col("lowest")))


def stack_series(pixels: DataFrame, catalog: DataFrame, value: str = "value") -> DataFrame:
    """A time cube from ingested single-band layers and the catalog of their files.

    ``pixels`` has ``path, x, y`` and ``value``; ``catalog`` has one row per
    file with ``path, zone, tile_id, band, period``.
    """
    layers = catalog.where(F.col("period").isNotNull()).select(
        "path", "zone", "tile_id", "band", "period")
    cube = pixels.join(layers, "path")
    return cube.select("zone", "tile_id", "band", "period", "x", "y",
                       F.col(value).cast("double").alias("value"))
