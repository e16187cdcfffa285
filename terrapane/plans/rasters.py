"""Raster file jobs: pixel tables out to GeoTIFF blocks, and GeoTIFF files back in.

Export groups the pixels of each layer into square blocks, and every block
becomes one compressed GeoTIFF written by the task that holds it; the job
returns (and writes) a manifest with one row per file.  Ingest lists files
with Spark's ``binaryFile`` source and decodes each in the task that reads
it, emitting one row per pixel with labelled band columns.  No file passes
through the driver, and no task holds more than one block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (FloatType, IntegerType, LongType, StringType, StructField,
                               StructType)

from terrapane.session import output_dir
from terrapane.sources import geotiff
from terrapane.sources.tables import read_table

MOSAIC_BANDS = ("B2", "B3", "B4", "B8")
BLOCK = 256

MANIFEST = StructType([
    StructField("zone", StringType()), StructField("period", IntegerType()),
    StructField("bx", IntegerType()), StructField("by", IntegerType()),
    StructField("path", StringType()), StructField("x0", IntegerType()),
    StructField("y0", IntegerType()), StructField("width", IntegerType()),
    StructField("height", IntegerType()), StructField("pixels", LongType()),
    StructField("bytes", LongType())])


def export_blocks(pixels: DataFrame, folder: str, bands: Sequence[str] = MOSAIC_BANDS,
                  block: int = BLOCK, sample: str = "float32",
                  compression: str = "deflate") -> DataFrame:
    """Write one GeoTIFF per (zone, period, block) of ``pixels``; return the manifest.

    A block file covers the bounding box of its pixels; cells without a row
    hold the no-data value.  File names carry the layer and block, so a rerun
    overwrites the same files.  The manifest is lazy: computing it writes the
    files.
    """
    keyed = pixels.select("zone", "period", "x", "y", *bands,
                          F.floor(F.col("x") / block).cast("int").alias("bx"),
                          F.floor(F.col("y") / block).cast("int").alias("by"))
    dtype = geotiff.SAMPLES[sample][0]

    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        zone, period = str(pdf["zone"].iloc[0]), int(pdf["period"].iloc[0])
        bx, by = int(pdf["bx"].iloc[0]), int(pdf["by"].iloc[0])
        x0, y0 = int(pdf["x"].min()), int(pdf["y"].min())
        w, h = int(pdf["x"].max()) - x0 + 1, int(pdf["y"].max()) - y0 + 1
        fill = np.nan if dtype.kind == "f" else -32768
        stack = np.full((len(bands), h, w), fill, dtype=dtype)
        iy, ix = pdf["y"].to_numpy() - y0, pdf["x"].to_numpy() - x0
        for k, b in enumerate(bands):
            vals = pdf[b].to_numpy(dtype=float, na_value=np.nan)
            if dtype.kind != "f":
                vals = np.where(np.isnan(vals), fill, vals)
            stack[k, iy, ix] = vals
        desc = {"zone": zone, "period": period, "bands": list(bands)}
        data = geotiff.encode(stack, x0, y0, desc, sample, compression)
        fs, base = pafs.FileSystem.from_uri(folder)
        fs.create_dir(base, recursive=True)
        name = f"{zone}_{period}_{bx}_{by}.tif"
        with fs.open_output_stream(f"{base}/{name}") as out:
            out.write(data)
        return pd.DataFrame([{"zone": zone, "period": period, "bx": bx, "by": by,
                              "path": f"{folder.rstrip('/')}/{name}", "x0": x0, "y0": y0,
                              "width": w, "height": h, "pixels": len(pdf), "bytes": len(data)}])

    return keyed.groupBy("zone", "period", "bx", "by").applyInPandas(write, MANIFEST)


def ingest_files(spark: SparkSession, location: str, bands: Sequence[str] = MOSAIC_BANDS,
                 glob: str = "*.tif") -> DataFrame:
    """Pixels of the GeoTIFF files under ``location``: one row per cell with data.

    Files are listed and read by Spark (``binaryFile``); each task decodes the
    files it reads.  Band columns are named from ``bands`` in file order; a
    file whose band count differs fails the task with a clear error.  Cells
    whose bands are all no-data are skipped (they cannot be told apart from
    cells the file does not cover), and no-data values become NULL.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(location).select("path", "content"))
    schema = StructType([StructField("path", StringType()), StructField("zone", StringType()),
                         StructField("period", IntegerType()), StructField("x", IntegerType()),
                         StructField("y", IntegerType()),
                         *[StructField(b, FloatType()) for b in bands]])

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                stack, x0, y0, desc = geotiff.decode(bytes(content))
                if stack.shape[0] != len(bands):
                    raise ValueError(f"{path}: {stack.shape[0]} bands, expected {len(bands)}")
                vals = stack.astype(np.float32)
                if stack.dtype.kind != "f":
                    vals = np.where(stack == -32768, np.nan, vals).astype(np.float32)
                keep = ~np.isnan(vals).all(0)
                iy, ix = np.nonzero(keep)
                out = {"path": path, "zone": desc.get("zone"), "period": desc.get("period"),
                       "x": (ix + x0).astype("int32"), "y": (iy + y0).astype("int32")}
                for k, b in enumerate(bands):
                    out[b] = vals[k][iy, ix]
                yield pd.DataFrame(out)

    return files.mapInPandas(decode, schema)


def export_rasters(spark: SparkSession, root: str) -> DataFrame:
    """The four-band mosaics written as Deflate GeoTIFF blocks, with their manifest."""
    folder = output_dir(spark, root, "mosaic_rasters")
    manifest_dir = output_dir(spark, root, "mosaic_rasters_manifest")
    export_blocks(read_table(spark, root, "mosaic_px"), folder).write.mode("overwrite").parquet(
        manifest_dir)
    return spark.read.schema(MANIFEST).parquet(manifest_dir)
