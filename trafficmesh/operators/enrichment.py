"""Joining clean readings to detector master data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficmesh.operators.joins import sized_join
from trafficmesh.schemas import CLEAN_READINGS, SITE_COLUMNS


def located_sites(sites: DataFrame) -> DataFrame:
    """Site rows with both coordinates, keyed as ``detid_15``; repeated ids stay repeated."""
    return sites.where(F.col("LAENGE_WGS84").isNotNull() & F.col("BREITE_WGS84").isNotNull()).select(
        F.col("DET_ID15").alias("detid_15"), *SITE_COLUMNS
    )


def enrich_readings(clean: DataFrame, sites: DataFrame) -> DataFrame:
    """Clean readings joined to every located site row of their detector.

    The join is an inner equi-join: unknown and unlocated detectors drop out
    (see :func:`unenriched_readings`), null ids never match, and an id listed
    k times with coordinates yields k rows per reading. ``lon``/``lat`` copy
    the site coordinates.
    """
    joined = sized_join(clean, located_sites(sites), ["detid_15"], "inner")
    return joined.select(
        *[F.col(f.name) for f in CLEAN_READINGS.fields],
        *SITE_COLUMNS,
        F.col("LAENGE_WGS84").alias("lon"),
        F.col("BREITE_WGS84").alias("lat"),
    )


def enrichment_outcomes(clean: DataFrame, sites: DataFrame) -> DataFrame:
    """Enriched and dropped readings from a single join, tagged by ``kind``.

    The dimension holds every located site row plus one marker row for each
    id that has rows but none located. A left join then yields, per
    reading, its k enriched rows, or one ``unlocated`` row, or (no match at
    all) one ``unknown_detector`` row. ``reason`` is null for enriched rows.
    """
    located = located_sites(sites).withColumn("_unlocated", F.lit(False))
    status = sites.groupBy(F.col("DET_ID15").alias("detid_15")).agg(
        F.max(F.col("LAENGE_WGS84").isNotNull() & F.col("BREITE_WGS84").isNotNull()).alias("_any_located")
    )
    markers = status.where(~F.col("_any_located")).select(
        "detid_15", *[F.lit(None).cast(f.dataType).alias(f.name) for f in _site_fields()], F.lit(True).alias("_unlocated")
    )
    joined = sized_join(clean, located.unionByName(markers), ["detid_15"], "left")
    reason = F.when(F.col("_unlocated").isNull(), F.lit("unknown_detector")).when(
        F.col("_unlocated"), F.lit("unlocated")
    )
    return joined.select(
        *[F.col(f.name) for f in CLEAN_READINGS.fields],
        *SITE_COLUMNS,
        F.col("LAENGE_WGS84").alias("lon"),
        F.col("BREITE_WGS84").alias("lat"),
        reason.alias("reason"),
    )


def _site_fields():
    from trafficmesh.schemas import DETECTOR_SITES

    return [f for f in DETECTOR_SITES.fields if f.name in SITE_COLUMNS]


def unenriched_readings(clean: DataFrame, sites: DataFrame) -> DataFrame:
    """Clean readings that enrichment drops: ``unknown_detector`` or ``unlocated``."""
    status = sites.groupBy(F.col("DET_ID15").alias("detid_15")).agg(
        F.max(F.col("LAENGE_WGS84").isNotNull() & F.col("BREITE_WGS84").isNotNull()).alias("_located")
    )
    joined = sized_join(clean, status, ["detid_15"], "left")
    return joined.where(~F.coalesce(F.col("_located"), F.lit(False))).select(
        *[F.col(f.name) for f in CLEAN_READINGS.fields],
        F.when(F.col("_located").isNull(), F.lit("unknown_detector")).otherwise(F.lit("unlocated")).alias("reason"),
    )


def duplicate_detector_sites(sites: DataFrame) -> DataFrame:
    """Detector ids listed more than once, how many copies are located, and whether all copies agree."""
    row = F.struct(*[F.col(c) for c in sites.columns])
    return (
        sites.groupBy("DET_ID15")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("LAENGE_WGS84").isNotNull() & F.col("BREITE_WGS84").isNotNull(), 1)).alias(
                "located"
            ),
            F.countDistinct(row).alias("_versions"),
        )
        .where(F.col("rows") >= 2)
        .select("DET_ID15", "rows", "located", (F.col("_versions") == 1).alias("identical"))
    )


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark type name, non-null count, total rows.

    A single aggregation pass computes every count.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)]
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_c{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(entries), F.col("_rows").alias("rows"))


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` rows ordered by every column ascending, nulls first (a distributed top-k)."""
    return df.orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in df.columns]).limit(n)
