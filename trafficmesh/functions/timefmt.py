"""Day parsing and wall-clock hour labels.

Hour labels are text ``YYYY-MM-DD HH:00`` built from a date and an hour of
day. They are never produced by formatting a timestamp, so the session time
zone (and its daylight-saving gaps) cannot shift them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day-first date: one or two digits for day and month, four for the year.
DAY_FIRST_PATTERN = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"


def parse_day(tag: Column) -> Column:
    """``d.m.yyyy`` text to a date; null for malformed text or impossible days."""
    return F.when(tag.rlike(DAY_FIRST_PATTERN), F.try_to_date(tag, "d.M.yyyy"))


def valid_hour(hour: Column) -> Column:
    """True for an hour of day 0-23; false for null or anything else."""
    return F.coalesce(hour.between(0, 23), F.lit(False))


def hour_label(day: Column, hour: Column) -> Column:
    """``YYYY-MM-DD HH:00`` from a date and an hour of day (null if either is)."""
    return F.concat(day.cast("string"), F.lit(" "), F.lpad(hour.cast("string"), 2, "0"), F.lit(":00"))


def label_day(label: Column) -> Column:
    """The date part of an hour label."""
    return F.to_date(F.substring(label, 1, 10), "yyyy-MM-dd")


def label_hour(label: Column) -> Column:
    """The hour of day of an hour label."""
    return F.substring(label, 12, 2).cast("int")


def range_bound(day: Column, hour: Column) -> Column:
    """Label of a chosen day and hour of day, used as a range bound; hour 24 is rejected (null)."""
    return F.when(valid_hour(hour), hour_label(day, hour))
