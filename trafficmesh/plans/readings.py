"""Reading-level jobs: cleaning, quarantine, enrichment and their reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficmesh.functions.geometry import make_point
from trafficmesh.functions.names import split_kpi_key
from trafficmesh.functions.timefmt import hour_label, range_bound
from trafficmesh.operators import cleaning, enrichment
from trafficmesh.operators.matching import readings_of_hour
from trafficmesh.schemas import CLEAN_READINGS, ENRICHED_READINGS, KPI_COLUMNS, KPI_READING_COLUMNS, RAW_READINGS
from trafficmesh.sources.deliveries import bind_by_name, missing_kpi_columns, read_readings_csv
from trafficmesh.sources.files import dynamic_partition_overwrite, path_exists
from trafficmesh.sources.tables import read_table, work_folder


def raw_readings(spark: SparkSession, root: str) -> DataFrame:
    """The landed hourly readings, columns bound by name to the reading schema."""
    return bind_by_name(read_table(spark, root, "hourly_readings"))


def present_kpi_columns(spark: SparkSession, root: str) -> list[str]:
    """KPI columns that the readings table has; the others yield no snapshots."""
    missing = missing_kpi_columns(read_table(spark, root, "hourly_readings"))
    return [c for c in KPI_READING_COLUMNS if c not in missing]


def load_reading_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed readings of a folder of delivery files, whatever the column order of each file."""
    return cleaning.clean_readings(read_readings_csv(spark, path), one_scan=True)


def detector_sites(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "detector_sites")


def clean_readings(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings; rows with an unusable day or hour are set aside."""
    return cleaning.clean_readings(raw_readings(spark, root))


def rejected_readings(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined raw readings with the reason (``bad_tag`` or ``bad_hour``)."""
    return cleaning.rejected_readings(raw_readings(spark, root))


def quality_filter(spark: SparkSession, root: str, min_quality: float = 0.75) -> DataFrame:
    return cleaning.quality_filter(clean_readings(spark, root), min_quality)


def count_reconciliation(spark: SparkSession, root: str, tolerance: int = 1) -> DataFrame:
    return cleaning.count_reconciliation(clean_readings(spark, root), tolerance)


def current_readings(spark: SparkSession, root: str) -> DataFrame:
    """One valid reading per detector hour: later deliveries correct earlier ones."""
    return cleaning.current_readings(clean_readings(spark, root))


def repeated_readings(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.repeated_readings(clean_readings(spark, root))


def enriched_readings(spark: SparkSession, root: str) -> DataFrame:
    """Clean readings joined to located detector sites (not written)."""
    return enrichment.enrich_readings(clean_readings(spark, root), detector_sites(spark, root))


def unenriched_readings(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.unenriched_readings(clean_readings(spark, root), detector_sites(spark, root))


def duplicate_detector_sites(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.duplicate_detector_sites(detector_sites(spark, root))


def write_enrichment(spark: SparkSession, raw: DataFrame, sites: DataFrame, out: str) -> None:
    """The enrichment job: clean, quarantine, enrich, and write the tables under ``out``.

    One join produces both the enriched rows and the rows enrichment drops;
    they are written in one job to ``out/readings/kind=enriched|unenriched``,
    partitioned by day and overwritten dynamically, so a rerun replaces
    exactly the days present in its input and leaves other days alone. The
    quarantine goes to ``out/rejected``, partitioned by delivery file in the
    same way. Every partition the input covers gets a placeholder row, which
    readers skip: a partition that a rerun leaves without readings is thereby
    replaced too. A rebalance before each write lets adaptive execution split
    large days over several tasks and merge small ones, keeping files sized.
    No fact shuffle is needed for the join when the site table fits a broadcast.
    """
    with dynamic_partition_overwrite(spark):
        days = cleaning.day_dictionary(raw)
        outcomes = enrichment.enrichment_outcomes(cleaning.clean_readings(raw, days), sites)
        kind = F.when(F.col("reason").isNull(), F.lit("enriched")).otherwise(F.lit("unenriched"))
        covered = days.where(F.col("_day").isNotNull()).select(F.col("_day").alias("tag")).distinct()
        kinds = F.explode(F.array(F.lit("enriched"), F.lit("unenriched"))).alias("kind")
        (
            outcomes.withColumns({"kind": kind, "placeholder": F.lit(False)})
            .unionByName(covered.select("tag", kinds, F.lit(True).alias("placeholder")), allowMissingColumns=True)
            .hint("rebalance", "kind", "tag")
            .write.mode("overwrite")
            .partitionBy("kind", "tag")
            .parquet(f"{out}/readings")
        )
        (
            cleaning.rejected_readings(raw, days)
            .withColumn("placeholder", F.lit(False))
            .unionByName(
                raw.select("source_file").distinct().withColumn("placeholder", F.lit(True)), allowMissingColumns=True
            )
            .hint("rebalance", "source_file")
            .write.mode("overwrite")
            .partitionBy("source_file")
            .parquet(f"{out}/rejected")
        )


def _read_written(spark: SparkSession, path: str, fields: list[T.StructField]) -> DataFrame:
    """Rows of a table written by :func:`write_enrichment`, without placeholders."""
    schema = T.StructType([*fields, T.StructField("placeholder", T.BooleanType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where(~F.coalesce("placeholder", F.lit(False)))


_REASON = T.StructField("reason", T.StringType())


def read_enriched(spark: SparkSession, out: str) -> DataFrame:
    """Read the enriched table written by :func:`write_enrichment`, in its declared column order."""
    cols = [f.name for f in ENRICHED_READINGS.fields]
    return _read_written(spark, f"{out}/readings/kind=enriched", ENRICHED_READINGS.fields).select(*cols)


def read_unenriched(spark: SparkSession, out: str) -> DataFrame:
    """Read the readings the enrichment job dropped, with their reason."""
    cols = [f.name for f in CLEAN_READINGS.fields] + ["reason"]
    return _read_written(spark, f"{out}/readings/kind=unenriched", [*ENRICHED_READINGS.fields, _REASON]).select(*cols)


def read_rejected(spark: SparkSession, out: str) -> DataFrame:
    cols = [f.name for f in RAW_READINGS.fields] + ["reason"]
    return _read_written(spark, f"{out}/rejected", [*RAW_READINGS.fields, _REASON]).select(*cols)


def build_enriched_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the enrichment job into ``out`` (a new work folder by default) and read the table back."""
    out = out or work_folder(spark, "enrichment")
    write_enrichment(spark, raw_readings(spark, root), detector_sites(spark, root), out)
    return read_enriched(spark, out)


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.column_profile(enriched_readings(spark, root))


def preview_enriched_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return enrichment.preview_rows(enriched_readings(spark, root), n)


def _labelled(enriched: DataFrame) -> DataFrame:
    return enriched.withColumn("timestamp", hour_label(F.col("tag"), F.col("hour")))


def reading_hour_labels(spark: SparkSession, root: str) -> DataFrame:
    """Distinct hour labels of the enriched readings with day, hour and row count."""
    return (
        _labelled(enriched_readings(spark, root))
        .groupBy("timestamp", "tag", "hour")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def planned_snapshot_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct hour labels and six times that: the most snapshots a run can write."""
    labels = _labelled(enriched_readings(spark, root)).select("timestamp").distinct()
    return labels.agg(F.count(F.lit(1)).alias("hour_labels")).select(
        "hour_labels", (F.col("hour_labels") * 6).alias("planned_snapshots")
    )


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per hour label: first arrival and how many enriched rows came in later deliveries.

    Rows are counted per label and delivery in one scan; of these few counts
    the one of the first delivery is not late.
    """
    per_delivery = (
        _labelled(enriched_readings(spark, root)).groupBy("timestamp", "received_at").agg(F.count(F.lit(1)).alias("n"))
    )
    return per_delivery.groupBy("timestamp").agg(
        F.min("received_at").alias("first_received_at"),
        F.sum("n").alias("rows"),
        (F.sum("n") - F.min_by("n", "received_at")).alias("late_rows"),
    )


def hour_readings(
    spark: SparkSession, root: str, day: dt.date | None = None, hour: int | None = None, kpi: str = "all_number_of_vehicles"
) -> DataFrame:
    """One hour's readings of a chosen KPI as map points, repeats included.

    ``kpi`` is a vehicle class and a KPI joined by an underscore. Without a day or
    an hour, both are those of the latest hour that has readings.
    """
    columns = {f"{vehicle}_{name}": column for vehicle, name, column in KPI_COLUMNS}
    if kpi not in columns:
        raise ValueError(f"unknown KPI {kpi!r}; known are {', '.join(columns)}")
    enriched = enriched_readings(spark, root)
    if day is None or hour is None:
        bound = enriched.agg(F.max(hour_label(F.col("tag"), F.col("hour")))).first()[0]
    else:
        bound = spark.range(1).select(range_bound(F.lit(day), F.lit(hour))).first()[0]
    return readings_of_hour(enriched, bound).select(
        "detid_15",
        F.lit(bound).cast("string").alias("timestamp"),
        split_kpi_key(F.lit(kpi))["vehicle_type"].alias("vehicle_type"),
        split_kpi_key(F.lit(kpi))["kpi_type"].alias("kpi_type"),
        F.col(columns[kpi]).cast("double").alias("value"),
        make_point(F.col("lon"), F.col("lat")).alias("geometry"),
    )
