"""Streaming ingest of scene metadata, and composites kept current as scenes arrive.

Scene rows arrive as Parquet files in a landing folder, in any order and
with any delay.  Two Structured Streaming jobs consume them:

* :func:`run_scene_ingest` keeps one current row per (scene_id, product):
  the values of the row ingested last (ties: the largest cloud share and
  azimuth) and the number of rows seen;
* :func:`run_composite_upsert` keeps the clear-sky composite table current,
  recomputing only the (zone, quarter) partitions that the new rows touch.

Both write with ``foreachBatch`` and replace only the partitions a batch
touches (dynamic partition overwrite).  Both are idempotent per batch, so a
batch that is replayed after a failure (same id, same rows) leaves the same
table, and a restart from the checkpoint resumes where the last committed
batch ended.

The scene table is bucketed by a hash of (scene_id, product).  A batch reads
only the buckets it touches, merges its partial aggregates into them and
rewrites them.  Every row of a bucket records the stream and batch that wrote
it last, and a replayed batch skips the buckets that already hold it; since a
bucket is replaced as a whole, either all of its rows hold the batch or none
does.  A new checkpoint starts a new stream, whose batches count from 0 again
and are merged like any others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from terrapane.functions.periods import period_of
from terrapane.operators import composite as C
from terrapane.operators import scenes as S
from terrapane.sources.sinks import write_layers
from terrapane.sources.tables import SCHEMAS

SCENE_KEY = ["scene_id", "product"]
SCENE_COLUMNS = ["scene_id", "product", "zone", "acquired", "cloud_pct", "solar_azimuth",
                 "ingested", "rows"]
#: Hash buckets of the scene table; a batch rewrites only the buckets it touches.
SCENE_BUCKETS = 64


def scene_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Scene rows arriving as Parquet files in ``landing``, with the declared schema."""
    return (spark.readStream.schema(SCHEMAS["scenes"])
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing))


def merge_scene_rows(rows: DataFrame) -> DataFrame:
    """Merge rows or partial aggregates of the same (scene_id, product).

    Input columns: the scene columns, with ``rows`` 1 for a raw row.  Values come from the rows with the latest ``ingested``;
    among those, the largest non-null cloud share and azimuth (and the
    greatest zone and acquisition time, for determinism).  Each is the
    maximum of an (ingested, value) pair, so the merge is one aggregate that
    combines map-side: a scene repeated a million times costs one partial row
    per task.  It is associative and commutative, so partial aggregates merge
    like raw rows.
    """
    def latest(c: str):
        return F.max(F.struct(F.col("ingested").alias("t"), F.col(c).alias("v")))["v"].alias(c)

    return rows.groupBy(*SCENE_KEY).agg(
        latest("zone"), latest("acquired"), latest("cloud_pct"), latest("solar_azimuth"),
        F.max("ingested").alias("ingested"), F.sum("rows").alias("rows"))


def _bucket(buckets: int):
    return F.pmod(F.xxhash64(*SCENE_KEY), F.lit(buckets)).cast("int")


def stream_id(batch: DataFrame) -> str:
    """Identifier of the stream that a micro-batch belongs to; it stays the same while its checkpoint does."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"


def upsert_scenes(batch: DataFrame, batch_id: int, table: str,
                  buckets: int = SCENE_BUCKETS) -> None:
    """Merge one micro-batch of scene rows into the bucketed scene table at ``table``."""
    stream = stream_id(batch)
    spark = batch.sparkSession
    if batch.isEmpty():
        return
    raw = batch.select(*SCENE_COLUMNS[:-1], F.lit(1).cast("long").alias("rows"))
    part = merge_scene_rows(raw).withColumn("bucket", _bucket(buckets)).checkpoint()
    touched = part.select("bucket").distinct()
    old = _existing(spark, table)
    if old is not None:
        # At most ``buckets`` rows, so broadcasting it is always safe.
        old = old.join(F.broadcast(touched), "bucket", "left_semi")
        done = F.broadcast(old.where((F.col("stream") == stream) & (F.col("last_batch") >= batch_id))
                           .select("bucket").distinct())
        part = (old.select(part.columns).unionByName(part)).join(done, "bucket", "left_anti")
    merged = merge_scene_rows(part.drop("bucket")).withColumn("bucket", _bucket(buckets))
    merged = merged.withColumns({"stream": F.lit(stream), "last_batch": F.lit(batch_id).cast("long")}).checkpoint()
    (merged.repartition("bucket").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(table))


def _existing(spark: SparkSession, table: str) -> DataFrame | None:
    """The table at ``table``, or None before its first write."""
    try:
        return spark.read.parquet(table)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def run_scene_ingest(spark: SparkSession, landing: str, table: str, checkpoint: str,
                     files_per_batch: int = 1, buckets: int = SCENE_BUCKETS) -> None:
    """Ingest every file now in ``landing`` into the scene table, then stop.

    A later call continues from ``checkpoint`` with the files that arrived
    since; no batch is applied twice.
    """
    query = (scene_stream(spark, landing, files_per_batch).writeStream
             .foreachBatch(lambda df, bid: upsert_scenes(df, bid, table, buckets))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_scene_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*SCENE_COLUMNS)


def upsert_composites(batch: DataFrame, batch_id: int, arrived: str, table: str,
                      scene_px: DataFrame, cloud_px: DataFrame) -> None:
    """Record a batch of scene rows and recompute the composites of the quarters it touches.

    The scene rows are kept in ``arrived``, partitioned by (zone, period) and
    by stream and batch, so replaying a batch rewrites the same folder.  A batch without
    rows of the product touches nothing.  Then every
    (zone, period) that the batch touches is recomputed from all arrived
    rows of that partition, and only those partitions of ``table`` are
    replaced.
    """
    spark = batch.sparkSession
    rows = (batch.where(F.col("product") == S.PRODUCT)
            .select("scene_id", "zone", "acquired", "cloud_pct",
                    period_of("acquired").alias("period"),
                    F.lit(f"{stream_id(batch)}_{batch_id}").alias("batch")))
    if rows.isEmpty():
        return
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch", "zone", "period").parquet(arrived))
    touched = rows.select("zone", "period").distinct()
    scenes = spark.read.parquet(arrived).join(touched, ["zone", "period"], "left_semi")
    quality = S.quality_scenes(scenes.withColumn("product", F.lit(S.PRODUCT)))
    # The composite itself keeps only the pixels of these scenes; the cloud rows have to be narrowed here.
    comp = C.clear_sky_composite(scene_px, cloud_px.join(quality.select("scene_id"), "scene_id", "left_semi"), quality)
    write_layers(comp, table, ("zone", "period"), dynamic=True)


def run_composite_upsert(spark: SparkSession, landing: str, scene_px: DataFrame,
                         cloud_px: DataFrame, table: str, arrived: str, checkpoint: str,
                         files_per_batch: int = 1) -> None:
    """Bring the composite table up to date with every scene file now in ``landing``."""
    query = (scene_stream(spark, landing, files_per_batch).writeStream
             .foreachBatch(lambda df, bid: upsert_composites(df, bid, arrived, table,
                                                             scene_px, cloud_px))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
