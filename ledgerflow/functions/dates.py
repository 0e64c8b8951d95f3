"""Date parsing and integer date keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date text: a day, optionally followed by a time of day.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_date_text(col: Column | str) -> Column:
    """Text ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` to a timestamp without zone.

    Text of any other shape, or naming a day or time that does not exist
    (``2024-02-30``, ``0000-00-00``), gives null; the row itself stays.
    """
    c = _col(col)
    return F.when(c.rlike(DATE_TEXT_PATTERN), c.try_cast("timestamp_ntz"))


def date_key(col: Column | str) -> Column:
    """The integer ``yyyyMMdd`` of a date or timestamp; null stays null."""
    c = _col(col)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def quarter_label(col: Column | str) -> Column:
    """``Q1`` to ``Q4`` for a date."""
    return F.concat(F.lit("Q"), F.quarter(_col(col)).cast("string"))


def monday_week_of_year(col: Column | str) -> Column:
    """Week of the year with weeks starting on Monday; days before the
    year's first Monday are week 0 (not ISO weeks)."""
    c = _col(col)
    return F.floor((F.dayofyear(c) + 6 - F.weekday(c)) / 7).cast("int")


def month_start(year: Column | str, month: Column | str) -> Column:
    return F.make_date(_col(year), _col(month), F.lit(1))


def period_label(col: Column | str) -> Column:
    """``yyyy-MM`` text of a date."""
    return F.date_format(_col(col), "yyyy-MM")
