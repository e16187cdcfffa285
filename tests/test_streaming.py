"""Streaming scene ingest: restarts, replays and late rows give the batch result."""

import os
import tempfile
import uuid

from pyspark.sql import functions as F

from terrapane.sources.tables import read_table
from terrapane.streaming import scenes as ST

COLUMNS = ST.SCENE_COLUMNS


def batch_result(scenes):
    rows = scenes.select(*COLUMNS[:-1], F.lit(1).cast("long").alias("rows"))
    return ST.merge_scene_rows(rows).select(*COLUMNS)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def fresh():
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), uuid.uuid4().hex[:8])


def test_restart_resumes_without_duplicates(spark, sf):
    scenes = read_table(spark, sf, "scenes")
    base = fresh()
    late_first = scenes.orderBy(F.desc("ingested"))
    n = scenes.count()
    head = late_first.limit(n // 2)
    tail = late_first.subtract(head).unionAll(scenes.limit(1))
    head.coalesce(1).write.parquet(f"{base}/landing/a")
    ST.run_scene_ingest(spark, f"{base}/landing/*", f"{base}/table", f"{base}/ckpt")
    tail.repartition(2).write.parquet(f"{base}/landing/b")
    ST.run_scene_ingest(spark, f"{base}/landing/*", f"{base}/table", f"{base}/ckpt")
    got = ST.read_scene_table(spark, f"{base}/table")
    want = batch_result(head.unionAll(tail))
    assert same(got, want)


def test_a_replayed_batch_changes_nothing(spark, sf):
    scenes = read_table(spark, sf, "scenes")
    table = fresh()
    ST.upsert_scenes(scenes, 0, table, buckets=4)
    ST.upsert_scenes(scenes, 1, table, buckets=4)
    ST.upsert_scenes(scenes, 1, table, buckets=4)
    got = ST.read_scene_table(spark, table)
    want = batch_result(scenes.unionAll(scenes))
    assert same(got, want)


def test_a_new_checkpoint_loses_no_rows(spark, sf):
    scenes = read_table(spark, sf, "scenes")
    base = fresh()
    for part in ("a", "b"):
        scenes.coalesce(1).write.parquet(f"{base}/{part}")
        ST.run_scene_ingest(spark, f"{base}/{part}", f"{base}/table", f"{base}/checkpoint-{part}")
    assert same(ST.read_scene_table(spark, f"{base}/table"), batch_result(scenes.unionAll(scenes)))
