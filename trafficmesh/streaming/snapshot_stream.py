"""Streaming snapshot job: each hour is snapshotted once, from its first delivery.

Readings arrive in deliveries (all rows with one ``received_at``). For every
micro-batch, deliveries are handled in ``received_at`` order: a snapshot key
is built only from the earliest delivery in the batch that produces it, and
only if the store does not hold the key yet. Rows for a stored hour that
arrive later are ignored (first write wins). Each delivery gets its own
batch id, one more than the last id the store holds or has reserved.

All deliveries of a micro-batch are written at once and committed together, each
as a run of its own. A replayed micro-batch finds its runs committed and writes
nothing; one stopped before that commit is written anew. No streaming state is
needed: the store itself records what has been written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficmesh.operators import cleaning, enrichment, matching
from trafficmesh.operators.joins import fits_broadcast
from trafficmesh.operators.snapshots import lines_with_bbox, nest_snapshots
from trafficmesh.plans.snapshots import segment_pairs, simplified_lines, stored_snapshots
from trafficmesh.plans.network import road_edge_table
from trafficmesh.plans.readings import present_kpi_columns
from trafficmesh.schemas import KPI_READING_COLUMNS, RAW_READINGS, SNAPSHOT_KEY
from trafficmesh.sources.snapshot_store import SnapshotStore
from trafficmesh.sources.tables import read_table, work_folder
from trafficmesh.streaming import table_stream


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if fits_broadcast(df) else df


def first_delivery_snapshots(
    enriched: DataFrame,
    pairs_named: DataFrame,
    road: DataFrame,
    stored_keys: DataFrame,
    kpi_columns: Sequence[str] = KPI_READING_COLUMNS,
) -> DataFrame:
    """Snapshots of unstored keys, each built from the earliest delivery that produces it.

    Output rows carry ``received_at`` of that delivery.
    """
    wide = matching.segment_kpi_wide(enriched, pairs_named, kpi_columns, extra_keys=("received_at",))
    first = wide.groupBy("timestamp").agg(F.min("received_at").alias("received_at"))
    wide = wide.join(_broadcast_if_small(first), ["timestamp", "received_at"], "left_semi")
    wide = wide.checkpoint(eager=True)
    lines = lines_with_bbox(simplified_lines(road, wide.select("geom_id"))).checkpoint(eager=True)
    snaps = nest_snapshots(wide, lines, kpi_columns, extra_keys=("received_at",))
    return snaps.join(_broadcast_if_small(stored_keys), list(SNAPSHOT_KEY), "left_anti")


def process_deliveries(
    batch: DataFrame,
    sites: DataFrame,
    pairs_named: DataFrame,
    road: DataFrame,
    store: SnapshotStore,
    run: str,
    kpi_columns: Sequence[str] = KPI_READING_COLUMNS,
) -> None:
    """Append the snapshots of one micro-batch of raw readings, one run per delivery.

    All snapshots are computed together; ``run`` names the micro-batch.
    """
    arrival = F.unix_micros("received_at")
    # One number per delivery file.
    deliveries = sorted(row[0] for row in batch.select(arrival).distinct().collect())
    done = store.committed_runs([f"{run}-{d}" for d in deliveries])
    waiting = [d for d in deliveries if f"{run}-{d}" not in done]
    if not waiting:
        return
    enriched = enrichment.enrich_readings(cleaning.clean_readings(batch), sites)
    snaps = first_delivery_snapshots(enriched, pairs_named, road, store.keys(), kpi_columns)
    numbered = list(enumerate(waiting, store.last_batch_id() + 1))
    ids = batch.sparkSession.createDataFrame(numbered, "batch_id bigint, _arrival bigint")
    rows = snaps.withColumn("_arrival", arrival).join(F.broadcast(ids), "_arrival").drop("_arrival", "received_at")
    store.append_runs(rows, {f"{run}-{delivery}": batch_id for batch_id, delivery in numbered})


def incremental_snapshots(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Stream ``hourly_readings`` into a store seeded with ``snapshot_store``; return every appended row."""
    path = store_path or work_folder(spark, "snapshot_stream")
    store = SnapshotStore(spark, path, seeds=[stored_snapshots(spark, root)])
    sites = read_table(spark, root, "detector_sites")
    road = road_edge_table(spark, root)
    pairs_named = segment_pairs(spark, root)
    kpis = present_kpi_columns(spark, root)

    def run(batch: DataFrame, epoch: int) -> None:
        process_deliveries(batch, sites, pairs_named, road, store, f"stream-{epoch}", kpis)

    stream = table_stream(spark, root, "hourly_readings", RAW_READINGS)
    query = (
        stream.writeStream.foreachBatch(run)
        .option("checkpointLocation", f"{path}/_stream_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    appended = SnapshotStore(spark, path).read()
    return appended.select(*SNAPSHOT_KEY, "features", "tag", "batch_id")
