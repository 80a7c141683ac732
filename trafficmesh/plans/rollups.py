"""Data-dictionary rollups and master-data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficmesh.operators import rollups
from trafficmesh.plans.readings import quality_filter
from trafficmesh.sources.tables import read_table


def hourly_rollup(spark: SparkSession, root: str, per_hour: int = 12, min_share: float = 0.75) -> DataFrame:
    return rollups.hourly_rollup(read_table(spark, root, "interval_readings"), per_hour, min_share)


def cross_section_rollup(spark: SparkSession, root: str, min_quality: float = 0.75) -> DataFrame:
    return rollups.cross_section_rollup(
        quality_filter(spark, root, min_quality),
        read_table(spark, root, "lane_assignments"),
        read_table(spark, root, "cross_sections"),
    )


def cross_section_assignment_check(spark: SparkSession, root: str) -> DataFrame:
    return rollups.cross_section_assignment_check(
        read_table(spark, root, "lane_assignments"), read_table(spark, root, "cross_sections")
    )
