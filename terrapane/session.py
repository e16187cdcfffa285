"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC times, adaptive execution and skew-join
#: splitting, and Arrow transfer for the few grouped Python kernels.  Tables
#: that are partitioned by some of a join's keys are joined as they stand,
#: which saves the pixel jobs a second shuffle of both sides.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, app: str = "terrapane", memory: str = "8g",
                  extra: dict | None = None) -> SparkSession:
    """A ``local[cores]`` session with the default settings.

    A checkpoint folder under the system temporary folder is set only when
    none is configured, which is what a single machine needs; clusters set
    ``spark.checkpoint.dir`` to shared storage themselves.
    """
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.sql.shuffle.partitions", str(cores))
               .config("spark.driver.memory", memory))
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    It is read from the session.  Only a local-mode session without one gets
    a fresh folder of its own; on a cluster a missing setting is an error,
    since a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="terrapane-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_dir(spark: SparkSession, tables_root: str, name: str) -> str:
    """Folder for a job's output table, below the shared folder.

    The folder depends on the input folder, so jobs over different inputs do
    not overwrite each other, and on the job name, so reruns replace their
    own output.
    """
    tag = hashlib.sha1(os.path.abspath(tables_root).encode()).hexdigest()[:10]
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/tables-{tag}/{name}"
