"""Intermediate tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from terrapane.session import shared_dir


def stored(rows: DataFrame) -> DataFrame:
    """Write ``rows`` as Parquet to a new folder in the shared folder, and read them from there.

    Like a checkpoint, it cuts the lineage and survives lost executors; the
    files are compressed and keep only what a column needs.
    """
    path = f"{shared_dir(rows.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
