"""Streaming enrichment: deliveries are cleaned, enriched and appended as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficmesh.operators import cleaning, enrichment
from trafficmesh.plans.readings import read_enriched, read_rejected
from trafficmesh.schemas import RAW_READINGS
from trafficmesh.sources.tables import read_table, work_folder
from trafficmesh.streaming import table_stream


def start_enrichment_stream(spark: SparkSession, raw_stream: DataFrame, sites: DataFrame, out: str) -> list:
    """Start the two sinks: enriched rows and quarantined rows, each an exactly-once file sink.

    The site table is static; late, repeated and re-sent rows are appended
    like any other and nothing already written changes. Writing by day sorts
    the rows of a task, so they are dealt out by hour first: a task then sorts
    a few hours, not all that its input files hold.
    """
    dealt = cleaning.clean_readings(raw_stream).repartition("tag", "hour")
    enriched = enrichment.enrich_readings(dealt, sites)
    rejected = cleaning.rejected_readings(raw_stream)
    q1 = (
        enriched.writeStream.format("parquet")
        .partitionBy("tag")
        .option("checkpointLocation", f"{out}/_checkpoints/enriched")
        .trigger(availableNow=True)
        .start(f"{out}/readings/kind=enriched")
    )
    q2 = (
        rejected.writeStream.format("parquet")
        .partitionBy("source_file")
        .option("checkpointLocation", f"{out}/_checkpoints/rejected")
        .trigger(availableNow=True)
        .start(f"{out}/rejected")
    )
    return [q1, q2]


def stream_enrich_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run streaming enrichment over the readings table until caught up; return the enriched table."""
    out = out or work_folder(spark, "enrichment_stream")
    raw = table_stream(spark, root, "hourly_readings", RAW_READINGS)
    for q in start_enrichment_stream(spark, raw, read_table(spark, root, "detector_sites"), out):
        q.awaitTermination()
    return read_enriched(spark, out)


def stream_rejected_readings(spark: SparkSession, out: str) -> DataFrame:
    """The quarantine written by the enrichment stream."""
    return read_rejected(spark, out)
