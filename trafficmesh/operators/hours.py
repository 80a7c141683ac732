"""Unbroken runs of hours, and the gaps between them.

Hours are numbered on the wall clock, 24 to a day, so they follow each other
across midnight and month ends and no clock change shifts them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficmesh.functions.timefmt import hour_label


def hour_number(day: Column, hour: Column) -> Column:
    """Hours since 1970-01-01 00:00 of an hour of day."""
    return F.unix_date(day).cast("long") * 24 + hour


def number_label(number: Column) -> Column:
    """The label ``YYYY-MM-DD HH:00`` of an hour number."""
    hour = F.pmod(number, F.lit(24))
    return hour_label(F.date_from_unix_date(((number - hour) / 24).cast("int")), hour)


def _run(first: Column, last: Column) -> list[Column]:
    return [
        number_label(first).alias("first_hour"),
        number_label(last).alias("last_hour"),
        (last - first + 1).alias("hours"),
    ]


def hour_runs(hours: DataFrame, keys: list[str], **values: Column) -> DataFrame:
    """One row per longest run of consecutive ``hour_no`` of each key, with aggregates ``values`` over its rows.

    ``hours`` holds each hour of a key once. Within a run, the hour and its rank
    among the key's hours rise together, so their difference names the run.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("hour_no"))
    runs = hours.withColumn("_run", F.col("hour_no") - rank).groupBy(*keys, "_run")
    found = runs.agg(F.min("hour_no").alias("_first"), F.max("hour_no").alias("_last"), *[v.alias(k) for k, v in values.items()])
    return found.select(*keys, *_run(F.col("_first"), F.col("_last")), *values)


def hour_gaps(hours: DataFrame, expected: DataFrame, keys: list[str]) -> DataFrame:
    """One row per longest run of hours that a key lacks, without a row for every expected hour.

    ``expected`` lists each key once with ``first_no`` and ``last_no``, the span it
    should cover; ``hours`` holds some or all of these keys' ``hour_no``, repeats
    allowed, within the span. A border hour on either side of the span makes a
    key that never reports one gap and closes gaps at both ends.
    """
    borders = expected.select(*keys, F.explode(F.array(F.col("first_no") - 1, F.col("last_no") + 1)).alias("hour_no"))
    present = hours.select(*keys, "hour_no").distinct().unionByName(borders)
    following = F.lead("hour_no").over(Window.partitionBy(*keys).orderBy("hour_no"))
    gaps = present.withColumn("_next", following).where(F.col("_next") > F.col("hour_no") + 1)
    return gaps.select(*keys, *_run(F.col("hour_no") + 1, F.col("_next") - 1))
