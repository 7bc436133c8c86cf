"""Lenient dates and calendar-month helpers.

A date cell parses only when it is, in full, ``yyyy-MM-dd`` or ``M/d/yyyy``,
either optionally followed by one space and a time ``H:mm`` or ``H:mm:ss``.
The time of day is dropped.  Impossible dates, other layouts, surrounding
white space and words such as 'tbd' are null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourloom.functions.text import _col

_TIME = r"( \d{1,2}:\d{2}(:\d{2})?)?"
ISO_DATE_PATTERN = r"^(\d{4}-\d{2}-\d{2})" + _TIME + r"\z"
US_DATE_PATTERN = r"^(\d{1,2}/\d{1,2}/\d{4})" + _TIME + r"\z"


def lenient_date(c: Column | str) -> Column:
    """Parse a sheet date cell, null when it does not follow an accepted layout."""
    cell = _col(c)
    iso = F.try_to_date(F.regexp_extract(cell, ISO_DATE_PATTERN, 1), "yyyy-MM-dd")
    us = F.try_to_date(F.regexp_extract(cell, US_DATE_PATTERN, 1), "M/d/yyyy")
    # A cell matches at most one layout; a miss extracts '', which parses to null.
    return F.coalesce(iso, us)


def month_label(c: Column | str) -> Column:
    """A date's calendar month as ``yyyy-MM``."""
    return F.date_format(_col(c), "yyyy-MM")


def inclusive_days(start: Column, end: Column) -> Column:
    """Number of calendar days from start to end, both inclusive."""
    return F.datediff(end, start) + F.lit(1)


def months_touched(start: Column, end: Column) -> Column:
    """Array with the first day of every calendar month the span touches."""
    return F.sequence(F.trunc(start, "MM"), F.trunc(end, "MM"), F.expr("INTERVAL 1 MONTH"))


def days_in_month_overlap(month_start: Column, start: Column, end: Column) -> Column:
    """Days of the span [start, end] that fall in the month starting at month_start."""
    return inclusive_days(F.greatest(month_start, start), F.least(F.last_day(month_start), end))
