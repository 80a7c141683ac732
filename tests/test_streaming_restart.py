"""Streams stopped after some deliveries and restarted on the same checkpoint neither lose nor repeat rows."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import same_rows, spark_rows
from trafficmesh.plans import readings, rollups
from trafficmesh.streaming import enrich_stream, rollup_stream, snapshot_stream


def _land(spark, source, landing, name, cond):
    """Copy the rows of table ``name`` matching ``cond`` into the landing folder as new files."""
    rows = spark.read.parquet(os.path.join(source, f"{name}.parquet")).where(cond)
    rows.coalesce(1).write.mode("append").parquet(os.path.join(landing, f"{name}.parquet"))


def _copy_static(spark, source, landing, names):
    for n in names:
        spark.read.parquet(os.path.join(source, f"{n}.parquet")).write.mode("overwrite").parquet(
            os.path.join(landing, f"{n}.parquet")
        )


def test_enrichment_and_rollup_streams_resume(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    landing = str(tmp_path / "landing")
    _copy_static(spark, source, landing, ["detector_sites"])
    cut = "received_at < timestamp'2026-10-20 00:00:00'"
    _land(spark, source, landing, "hourly_readings", cut)
    _land(spark, source, landing, "interval_readings", cut)
    out_e, out_r = str(tmp_path / "enrich"), str(tmp_path / "rollup")
    enrich_stream.stream_enrich_readings(spark, landing, out_e)
    rollup_stream.stream_hourly_rollup(spark, landing, out_r)
    _land(spark, source, landing, "hourly_readings", f"NOT ({cut})")
    _land(spark, source, landing, "interval_readings", f"NOT ({cut})")
    enriched = enrich_stream.stream_enrich_readings(spark, landing, out_e)
    hourly = rollup_stream.stream_hourly_rollup(spark, landing, out_r)
    ok, why = same_rows(spark_rows(enriched)[1], spark_rows(readings.enriched_readings(spark, source))[1])
    assert ok, why
    ok, why = same_rows(spark_rows(hourly)[1], spark_rows(rollups.hourly_rollup(spark, source))[1])
    assert ok, why
    assert hourly.groupBy("detid_15", "tag", "hour").count().where("count > 1").count() == 0


def test_incremental_snapshots_resume(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    landing = str(tmp_path / "landing")
    _copy_static(spark, source, landing, ["detector_sites", "graph_edges", "graph_nodes", "snapshot_store"])
    cut = "received_at < timestamp'2026-10-20 00:00:00'"
    _land(spark, source, landing, "hourly_readings", cut)
    store = str(tmp_path / "store")
    snapshot_stream.incremental_snapshots(spark, landing, store)
    _land(spark, source, landing, "hourly_readings", f"NOT ({cut})")
    resumed = snapshot_stream.incremental_snapshots(spark, landing, store)
    whole = snapshot_stream.incremental_snapshots(spark, source, str(tmp_path / "store_whole"))

    def rows(df):
        return sorted((tuple(r) for r in df.select("timestamp", "vehicle_type", "kpi_type", "features").collect()), key=repr)

    assert rows(resumed) == rows(whole)
    assert resumed.groupBy("timestamp", "vehicle_type", "kpi_type").count().where("count > 1").count() == 0
    # batch ids never go down across the restart
    assert resumed.agg(F.min("batch_id")).first()[0] > 0


def test_hourly_table_is_empty_only_if_its_folder_is_missing(spark, tmp_path):
    assert rollup_stream._read_hourly(spark, str(tmp_path / "missing")).count() == 0
    with pytest.raises(Exception, match="nosuchstore"):
        rollup_stream._read_hourly(spark, "nosuchstore://a/hourly")
