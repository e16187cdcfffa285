"""Quarters as integers.

A quarter is stored as ``period = year * 4 + quarter - 1`` so that
consecutive quarters are consecutive integers: 2020 Q1 is 8080 and 2024 Q4
is 8099.  Window frames over time are then plain integer ranges.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from terrapane.functions.columns import col


def utc_date(ts: str | Column) -> Column:
    """Date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / 86400).cast("int"))


def period_of(ts: str | Column) -> Column:
    """Quarter index of a timestamp, in UTC."""
    day = utc_date(ts)
    return (F.year(day) * 4 + F.quarter(day) - 1).cast("int")


def period_from_parts(year: str | Column, quarter: str | Column) -> Column:
    return (col(year).cast("int") * 4 + col(quarter).cast("int") - 1).cast("int")


def period_year(period: str | Column) -> Column:
    return F.floor(col(period) / 4).cast("int")


def period_quarter(period: str | Column) -> Column:
    return (F.pmod(col(period), F.lit(4)) + 1).cast("int")


def period_first_day(period: str | Column) -> Column:
    """First day of the quarter, as a date."""
    return F.make_date(period_year(period), period_quarter(period) * 3 - 2, F.lit(1))


def period_last_day(period: str | Column) -> Column:
    """Last day of the quarter, as a date."""
    return F.last_day(F.add_months(period_first_day(period), 2))


def period_label(period: str | Column) -> Column:
    """Label such as ``2021_Q03``."""
    return F.format_string("%04d_Q%02d", period_year(period), period_quarter(period))


def day_label(d: Column) -> Column:
    """A date as ``yyyy_mm_dd``, the form used in layer folder names."""
    return F.date_format(d, "yyyy_MM_dd")


def label_period(label: str | Column) -> Column:
    """Inverse of :func:`period_label`; NULL when the label does not parse."""
    label = col(label)
    year = F.regexp_extract(label, r"^(\d{4})_Q(0[1-4])$", 1)
    quarter = F.regexp_extract(label, r"^(\d{4})_Q(0[1-4])$", 2)
    return F.when(year != "", period_from_parts(year, quarter))
