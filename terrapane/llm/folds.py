"""Held-out folds and bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int = 5) -> Column:
    """Fold of a document, 0 to ``folds`` - 1, from the checksum of its id as text; null ids are in fold -1."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(-1)).cast("int")


def bounded_sample(rows: DataFrame, most: int, seed: str = "sample") -> DataFrame:
    """About ``most`` rows, chosen by a hash of ``doc_id``; all rows if there are no more.

    The share is computed from a count of the table, so memory for a
    classifier's training rows does not grow with the corpus.  The same rows
    come back in every run.
    """
    total = rows.count()
    if total <= most:
        return rows
    place = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 30))
    return rows.where(place < int((1 << 30) * most / total))
