"""Typing, quarantine and quality rules for raw hourly readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficmesh.functions.timefmt import parse_day, valid_hour
from trafficmesh.operators.joins import sized_join
from trafficmesh.schemas import CLEAN_READINGS, COUNT_COLUMNS, KPI_READING_COLUMNS, RAW_READINGS

_REASON = "_reason"


def day_dictionary(raw: DataFrame) -> DataFrame:
    """``tag, _day``: every distinct day text parsed once.

    A table holds few distinct day texts (days times spellings), so parsing
    them once and looking the result up is far cheaper than parsing every
    row. The dictionary is checkpointed: one pass over the ``tag`` column.
    """
    texts = raw.select("tag").where(F.col("tag").isNotNull()).distinct()
    return texts.select("tag", parse_day(F.col("tag")).alias("_day")).checkpoint(eager=True)


def _with_reason(raw: DataFrame, days: DataFrame | None = None, one_scan: bool = False) -> DataFrame:
    if raw.isStreaming or one_scan:
        with_day = raw.withColumn("_day", parse_day(F.col("tag")))
    else:
        with_day = sized_join(raw, days if days is not None else day_dictionary(raw), ["tag"], "left")
    day = F.col("_day")
    reason = F.when(day.isNull(), F.lit("bad_tag")).when(~valid_hour(F.col("stunde")), F.lit("bad_hour"))
    return with_day.withColumn(_REASON, reason)


def _nan_to_null(name: str, dtype: str):
    col = F.col(name)
    return F.nanvl(col, F.lit(None).cast("double")).alias(name) if dtype == "double" else col.alias(name)


def clean_readings(raw: DataFrame, days: DataFrame | None = None, one_scan: bool = False) -> DataFrame:
    """Typed readings: ``tag`` parsed to a date, ``stunde`` renamed ``hour``, NaN KPIs made null.

    Rows whose day or hour cannot be used are left out (see
    :func:`rejected_readings`); sentinels, zero counts, low quality, repeats
    and re-sends all stay. ``days`` is a :func:`day_dictionary` of ``raw``
    to share between several outputs of one job. ``one_scan`` parses the day of
    every row instead, for inputs that take longer to read twice.
    """
    types = {f.name: f.dataType.simpleString() for f in RAW_READINGS.fields}
    out = _with_reason(raw, days, one_scan).where(F.col(_REASON).isNull())
    cols = []
    for field in CLEAN_READINGS.fields:
        if field.name == "tag":
            cols.append(F.col("_day").alias("tag"))
        elif field.name == "hour":
            cols.append(F.col("stunde").cast("int").alias("hour"))
        elif field.name in KPI_READING_COLUMNS:
            cols.append(_nan_to_null(field.name, types[field.name]))
        else:
            cols.append(F.col(field.name))
    return out.select(*cols)


def rejected_readings(raw: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Quarantine: raw rows with an unusable day (``bad_tag``) or hour (``bad_hour``), unchanged."""
    out = _with_reason(raw, days).where(F.col(_REASON).isNotNull())
    return out.select(*[F.col(f.name) for f in RAW_READINGS.fields], F.col(_REASON).alias("reason"))


def quality_filter(clean: DataFrame, min_quality: float = 0.75) -> DataFrame:
    """Keep hours with at least ``min_quality`` valid intervals; null quality is dropped."""
    return clean.where(F.col("qualitaet") >= F.lit(float(min_quality)))


def count_reconciliation(clean: DataFrame, tolerance: int = 1) -> DataFrame:
    """Readings whose all-vehicle count differs from cars plus trucks by more than ``tolerance``."""
    gap = F.col("q_kfz_det_hr") - (F.col("q_pkw_det_hr") + F.col("q_lkw_det_hr"))
    complete = F.col(COUNT_COLUMNS[0]).isNotNull()
    for c in COUNT_COLUMNS[1:]:
        complete = complete & F.col(c).isNotNull()
    return (
        clean.where(complete)
        .withColumn("gap", gap)
        .where(F.abs(F.col("gap")) > F.lit(int(tolerance)))
        .select("detid_15", "tag", "hour", "source_file", *COUNT_COLUMNS, "gap")
    )


def repeated_readings(clean: DataFrame) -> DataFrame:
    """Detector hours delivered more than once: copies, distinct versions and files.

    One aggregation keyed by (detector, day, hour); a re-sending detector is
    spread over its many hours, and partial aggregation runs before the shuffle.
    """
    version = F.struct("qualitaet", *KPI_READING_COLUMNS)
    # Sets hold the few versions of one detector hour; distinct counts would copy every reading first.
    return (
        clean.groupBy("detid_15", "tag", "hour")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.size(F.collect_set(version)).cast("long").alias("versions"),
            F.size(F.collect_set("source_file")).cast("long").alias("files"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("rows") >= 2)
    )


def current_readings(clean: DataFrame) -> DataFrame:
    """One reading per detector hour: the row that arrived last, whole, even if its quality is lower or values are null.

    Of rows that arrived together, the last by file, quality and KPI columns
    counts (nulls first, NaN above all numbers), so input order never matters.
    Readings are shuffled first: comparing whole rows takes a sort, and after
    the shuffle a task sorts a share of them, not all that its input files hold.
    """
    order = ["received_at", "source_file", "qualitaet", *KPI_READING_COLUMNS]
    dealt = clean.repartition("detid_15", "tag", "hour")
    latest = dealt.groupBy("detid_15", "tag", "hour").agg(F.max(F.struct(*order)).alias("latest"))
    return latest.select("detid_15", "tag", "hour", "latest.*").select(*[f.name for f in CLEAN_READINGS.fields])
