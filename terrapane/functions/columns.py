"""Small column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes SQL NULL, so that aggregates skip it as a gap."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def null_if_zero(c: str | Column) -> Column:
    """Zero is the no-data value of reflectance bands."""
    c = col(c)
    return F.when(c != 0, c)


def truncate_to_short(c: str | Column) -> Column:
    """Truncate toward zero into a 16-bit integer; out of range gives NULL."""
    return col(c).try_cast("short")
