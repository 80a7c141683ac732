"""The snapshot pipeline: match readings to roads, average KPIs, nest and store snapshots."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficmesh.functions.timefmt import hour_label
from trafficmesh.operators import matching
from trafficmesh.operators.cleaning import current_readings
from trafficmesh.operators.enrichment import enrich_readings
from trafficmesh.operators.joins import fits_broadcast
from trafficmesh.operators.simplify import DEFAULT_TOLERANCE, simplify_geometries
from trafficmesh.operators.snapshots import lines_with_bbox, nest_snapshots
from trafficmesh.plans.network import road_edge_table, site_matches
from trafficmesh.plans.readings import clean_readings, detector_sites, enriched_readings, present_kpi_columns
from trafficmesh.schemas import KPI_COLUMNS, KPI_READING_COLUMNS, SNAPSHOT, SNAPSHOT_KEY
from trafficmesh.sources.snapshot_store import SnapshotStore
from trafficmesh.sources.tables import read_table, work_folder


# Features of one KPI that a task nests, unless a single hour has more.
TASK_FEATURES = 100_000


def segment_pairs(spark: SparkSession, root: str, edge_path: str | None = None) -> DataFrame:
    """Nearest pairs of every site position with edge geometry id and display name.

    The table (one row per position and tied edge) feeds size checks and
    joins; it is checkpointed once so none of them recomputes it.
    """
    road = road_edge_table(spark, root, edge_path)
    return matching.named_pairs(site_matches(spark, root, edge_path), road).checkpoint(eager=True)


def match_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every enriched reading attached to its nearest road edges, with name and hour label."""
    return matching.match_readings(enriched_readings(spark, root), segment_pairs(spark, root))


def segment_kpi_mean(spark: SparkSession, root: str) -> DataFrame:
    """The central table: mean of the six KPIs per hour label, geometry and segment name."""
    return matching.segment_kpi_mean(enriched_readings(spark, root), segment_pairs(spark, root))


def _anti(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    if fits_broadcast(keys):
        return df.join(F.broadcast(keys), on, "left_anti")
    return df.join(keys, on, "left_anti")


def simplified_lines(road: DataFrame, geom_ids: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Simplified coordinates of the given geometry ids (each line simplified once)."""
    lines = road.where(F.col("edge_id") == F.col("geom_id")).select("geom_id", "geometry")
    wanted = geom_ids.select("geom_id").distinct()
    chosen = lines.join(F.broadcast(wanted), "geom_id", "left_semi") if fits_broadcast(wanted) else lines.join(
        wanted, "geom_id", "left_semi"
    )
    return simplify_geometries(chosen, tolerance)


def simplify_matched_geometries(spark: SparkSession, root: str, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Every geometry that appears in the segment KPI table, simplified in degrees."""
    geoms = matching.matched_geometries(enriched_readings(spark, root), segment_pairs(spark, root)).checkpoint(eager=True)
    return simplified_lines(road_edge_table(spark, root), geoms, tolerance)


def fully_stored_hours(stored_keys: DataFrame, kpi_columns: Sequence[str] = KPI_READING_COLUMNS) -> DataFrame:
    """Hour labels whose snapshots for every produced KPI are already stored."""
    produced = [F.concat_ws("/", F.lit(v), F.lit(k)) for v, k, c in KPI_COLUMNS if c in kpi_columns]
    kpi_code = F.concat_ws("/", F.col("vehicle_type"), F.col("kpi_type"))
    return (
        stored_keys.where(kpi_code.isin(*produced))
        .groupBy("timestamp")
        .agg(F.count_distinct(kpi_code).alias("_n"))
        .where(F.col("_n") >= len(produced))
        .select("timestamp")
    )


def _count_hours(readings: DataFrame) -> int:
    return readings.select("tag", "hour").distinct().count()


def _dealt_by_hour(enriched: DataFrame, segments: int, hours: int, kpi_columns: Sequence[str]) -> DataFrame:
    """What snapshots need of the readings, each hour whole in one task, and each day too unless that is too much.

    ``_day`` repeats the day as a grouping key. The number of tasks grows with
    the features, so that a task's memory does not grow with the readings.
    """
    whole_days = segments * 24 <= TASK_FEATURES
    groups = max(1, -(-hours // 24) if whole_days else hours)
    features = -(-hours * segments // TASK_FEATURES)
    tasks = min(groups, max(features, enriched.sparkSession.sparkContext.defaultParallelism))
    slim = enriched.select(
        hour_label(F.col("tag"), F.col("hour")).alias("timestamp"), F.col("tag").alias("_day"), "lon", "lat", "STRASSE", *kpi_columns
    )
    return slim.repartition(tasks, "_day" if whole_days else "timestamp")


def snapshots_from(
    enriched: DataFrame,
    pairs_named: DataFrame,
    road: DataFrame,
    kpi_columns: Sequence[str] = KPI_READING_COLUMNS,
    stored_keys: DataFrame | None = None,
    tolerance: float = DEFAULT_TOLERANCE,
    hours: int | None = None,
) -> DataFrame:
    """Snapshots for enriched readings, skipping keys in ``stored_keys``.

    Hours whose six keys are all stored are dropped before any aggregation,
    and single stored keys are dropped from the nested rows (one row per
    key, so the anti-join is cheap). The readings are shuffled once, by hour;
    segments, lines and features are then made where the hour is, and nothing
    of them is written in between. ``hours`` is the number of hours, if known.
    """
    if stored_keys is not None:
        labelled = enriched.withColumn("timestamp", hour_label(F.col("tag"), F.col("hour")))
        enriched = _anti(labelled, fully_stored_hours(stored_keys, kpi_columns), ["timestamp"]).drop("timestamp")
    lines = lines_with_bbox(simplified_lines(road, pairs_named, tolerance)).checkpoint(eager=True)
    dealt = _dealt_by_hour(enriched, pairs_named.count(), _count_hours(enriched) if hours is None else hours, kpi_columns)
    wide = matching.segment_kpi_wide(dealt, pairs_named, kpi_columns, extra_keys=("_day",))
    snaps = nest_snapshots(wide, lines, kpi_columns, extra_keys=("_day",)).drop("_day")
    if stored_keys is not None:
        snaps = _anti(snaps, stored_keys, list(SNAPSHOT_KEY))
    return snaps


def build_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """One map snapshot per hour, vehicle class and KPI."""
    road = road_edge_table(spark, root)
    kpis = present_kpi_columns(spark, root)
    return snapshots_from(enriched_readings(spark, root), segment_pairs(spark, root), road, kpis)


def stored_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshot_store")


def unstored_snapshot_keys(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot keys the readings produce that the store lacks."""
    keys = matching.segment_kpi_mean(enriched_readings(spark, root), segment_pairs(spark, root)).select(
        *SNAPSHOT_KEY
    ).distinct()
    present = present_kpi_columns(spark, root)
    produced = [F.lit(f"{v}/{k}") for v, k, c in KPI_COLUMNS if c in present]
    keys = keys.where(F.concat_ws("/", "vehicle_type", "kpi_type").isin(produced))
    return _anti(keys, stored_snapshots(spark, root).select(*SNAPSHOT_KEY).distinct(), list(SNAPSHOT_KEY))


def run_snapshot_job(
    spark: SparkSession,
    enriched: DataFrame,
    pairs_named: DataFrame,
    road: DataFrame,
    store: SnapshotStore,
    kpi_columns: Sequence[str] = KPI_READING_COLUMNS,
) -> DataFrame:
    """Append every snapshot whose key the store lacks, as one new batch; return the appended rows.

    The batch id is one more than any id the store holds or has reserved, so
    a restarted run reuses the id of an uncommitted attempt and replaces it.
    """
    stored_keys = store.keys()
    labels = enriched.select(hour_label(F.col("tag"), F.col("hour")).alias("timestamp")).distinct()
    hours = _anti(labels, fully_stored_hours(stored_keys, kpi_columns), ["timestamp"]).count()
    if hours == 0:
        # Every input hour is stored for every KPI: nothing to compute or append.
        return spark.createDataFrame([], SNAPSHOT)
    batch_id = store.last_batch_id() + 1
    new = snapshots_from(enriched, pairs_named, road, kpi_columns, stored_keys=stored_keys, hours=hours)
    run = f"batch-{batch_id}"
    store.append(new.withColumn("batch_id", F.lit(batch_id).cast("bigint")), run, batch_id, reads_store=False, spread=False)
    return store.run_rows(run)


def generate_snapshots(
    spark: SparkSession, root: str, store_path: str | None = None, edge_path: str | None = None
) -> DataFrame:
    """The snapshot job against a store seeded with ``snapshot_store``; returns what it appended.

    The edge table and the site matches are built on the first run and
    reused by later ones, so a run costs one KPI aggregation over its readings.
    """
    store = SnapshotStore(spark, store_path or work_folder(spark, "snapshot_store"), seeds=[stored_snapshots(spark, root)])
    road = road_edge_table(spark, root, edge_path)
    pairs = segment_pairs(spark, root, edge_path)
    kpis = present_kpi_columns(spark, root)
    return run_snapshot_job(spark, enriched_readings(spark, root), pairs, road, store, kpis)


def rebuild_snapshots(
    spark: SparkSession,
    root: str,
    store_path: str | None = None,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
    edge_path: str | None = None,
) -> DataFrame:
    """Recompute the snapshots of a range of days from corrected readings and replace the stored ones.

    Each detector hour counts once, with its latest delivery. Both days are
    inclusive; null leaves that side open. The run is one batch: its rows take
    the place of every stored row with their keys, and all other rows stay.
    Stopped before its commit it changes nothing, and a restart takes the same batch id.
    """
    store = SnapshotStore(spark, store_path or work_folder(spark, "snapshot_store"), seeds=[stored_snapshots(spark, root)])
    clean = clean_readings(spark, root)
    if first_day is not None:
        clean = clean.where(F.col("tag") >= F.lit(first_day))
    if last_day is not None:
        clean = clean.where(F.col("tag") <= F.lit(last_day))
    enriched = enrich_readings(current_readings(clean), detector_sites(spark, root))
    road, pairs = road_edge_table(spark, root, edge_path), segment_pairs(spark, root, edge_path)
    batch_id = store.last_batch_id() + 1
    rows = snapshots_from(enriched, pairs, road, present_kpi_columns(spark, root), hours=_count_hours(clean))
    run = f"rebuild-{batch_id}"
    rows = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    store.append(rows, run, batch_id, reads_store=False, replaces=True, spread=False)
    return store.run_rows(run)


def snapshots_from_files(
    spark: SparkSession,
    deliveries: str,
    workbooks: str,
    graphml: str,
    store: SnapshotStore,
    edge_path: str,
    sheet: str | None = None,
) -> DataFrame:
    """The snapshot job from raw files: CSV deliveries, site workbooks and GraphML road graphs.

    Deliveries are bound by header name; a KPI column missing from them
    yields no snapshots for that KPI. The edge table and site matches are
    written beside ``edge_path`` on the first run and reused afterwards.
    Returns the rows appended to ``store``.
    """
    from trafficmesh.plans.network import matches_for, materialized_edges, positions_of
    from trafficmesh.sources.deliveries import delivered_columns, read_readings_csv
    from trafficmesh.sources.graphml import read_graphml
    from trafficmesh.sources.workbooks import DEFAULT_SHEET, read_site_workbooks
    from trafficmesh.operators import cleaning, enrichment

    delivered = delivered_columns(spark, deliveries)
    kpis = [c for c in KPI_READING_COLUMNS if c in delivered]
    sites = read_site_workbooks(spark, workbooks, sheet or DEFAULT_SHEET).checkpoint(eager=True)
    nodes, edges = read_graphml(spark, graphml)
    road = materialized_edges(spark, edges, nodes, edge_path)
    pairs = matching.named_pairs(matches_for(spark, positions_of(sites), road, edge_path), road)
    enriched = enrichment.enrich_readings(cleaning.clean_readings(read_readings_csv(spark, deliveries)), sites)
    return run_snapshot_job(spark, enriched, pairs, road, store, kpis)
