"""Readers for the input tables, with declared schemas.

Declaring the schema avoids an inference pass over the files and makes a
renamed or retyped column fail at read time instead of deep inside a plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (ArrayType, DoubleType, FloatType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_S, _I, _D, _T = StringType(), IntegerType(), DoubleType(), TimestampType()

#: Reflectance bands of a scene, scaled by 10,000.
SCENE_BANDS = ("B2", "B3", "B4", "B8", "B11", "B12")

SCHEMAS: dict[str, StructType] = {
    "scenes": _schema(("scene_id", _S), ("product", _S), ("zone", _S), ("acquired", _T),
                      ("cloud_pct", _D), ("solar_azimuth", _D), ("minx", _D), ("miny", _D),
                      ("maxx", _D), ("maxy", _D), ("ingested", _T)),
    "scene_px": _schema(("scene_id", _S), ("x", _I), ("y", _I),
                        *[(b, _I) for b in SCENE_BANDS], ("SCL", _I)),
    "cloud_px": _schema(("scene_id", _S), ("x", _I), ("y", _I), ("probability", _I)),
    "aoi_files": _schema(("path", _S), ("content", _S)),
    "site_aois": _schema(("path", _S), ("content", _S)),
    "grids": _schema(("zone", _S), ("crs", _S), ("x0", _D), ("y0", _D), ("dx", _D), ("dy", _D), ("pixel_m", _D)),
    "tile_px": _schema(("zone", _S), ("tile_id", _S), ("band", _S), ("period", _I),
                       ("x", _I), ("y", _I), ("value", _D)),
    "mosaic_px": _schema(("zone", _S), ("period", _I), ("x", _I), ("y", _I),
                         ("B2", FloatType()), ("B3", FloatType()), ("B4", FloatType()),
                         ("B8", FloatType())),
    "feature_stacks": _schema(("path", _S), ("x", _I), ("y", _I),
                              ("values", ArrayType(DoubleType(), True))),
    "raster_files": _schema(("path", _S), ("length", LongType()), ("modification_time", _T)),
}

#: Rows that a task sorts or groups at a time, about.
TASK_ROWS = 500_000


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def task_count(*tables: DataFrame) -> int:
    """Number of tasks that share the rows of the largest table: TASK_ROWS for each, and one task per core at least.

    A shuffle into this many partitions keeps the memory of a task the same
    whatever the size of the table; Spark neither merges nor splits a stated
    number.  Counting the rows of a table in Parquet files reads only their footers.
    """
    rows = max(t.count() for t in tables)
    return max(tables[0].sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))


def deal_out(keys: Sequence[str], *tables: DataFrame) -> list[DataFrame]:
    """The tables, each shuffled by ``keys`` into the same number of partitions (:func:`task_count`).

    Grouping, removing repeats and joining by these keys then need no further shuffle.
    """
    tasks = task_count(*tables)
    return [t.repartition(tasks, *keys) for t in tables]


def scan_scenes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scenes")


def scan_scene_pixels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scene_px")


def scan_cloud_pixels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cloud_px")
