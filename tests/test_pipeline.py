"""End-to-end behaviour: snapshots, the store, streams and hand-made semantics cases."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import same_rows, spark_rows
from trafficmesh.plans import network, readings, rollups, snapshots
from trafficmesh.streaming import enrich_stream, rollup_stream, snapshot_stream


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def work(tmp_path):
    return str(tmp_path)


def test_snapshot_features_carry_the_segment_means(spark, root, work):
    edges = os.path.join(work, "edges")
    snaps = snapshots.snapshots_from(
        readings.enriched_readings(spark, root),
        snapshots.segment_pairs(spark, root, edges),
        network.road_edge_table(spark, root, edges),
    )
    flat = snaps.select("timestamp", "vehicle_type", "kpi_type", F.posexplode("features").alias("pos", "f"))
    got = flat.select(
        "timestamp", "vehicle_type", "kpi_type", F.col("f.properties.name_road_segment"), F.col("f.properties.value")
    )
    means = snapshots.matching.segment_kpi_mean(
        readings.enriched_readings(spark, root), snapshots.segment_pairs(spark, root, edges)
    ).select("timestamp", "vehicle_type", "kpi_type", "name_road_segment", "value")
    ok, why = same_rows(spark_rows(got)[1], spark_rows(means)[1])
    assert ok, why
    # ids are positions, features are never empty, bbox encloses the line
    for row in snaps.collect():
        assert row.features
        assert [f.id for f in row.features] == [str(i) for i in range(len(row.features))]
        for f in row.features:
            xs = [p[0] for p in f.geometry.coordinates]
            ys = [p[1] for p in f.geometry.coordinates]
            assert f.bbox == [min(xs), min(ys), max(xs), max(ys)]
        assert row.tag == dt.date.fromisoformat(row.timestamp[:10])


def test_generate_appends_unstored_keys_once(spark, root, work):
    edges = os.path.join(work, "edges")
    path = os.path.join(work, "store")
    first = snapshots.generate_snapshots(spark, root, path, edges)
    keys = {tuple(r) for r in first.select("timestamp", "vehicle_type", "kpi_type").collect()}
    unstored = {tuple(r) for r in snapshots.unstored_snapshot_keys(spark, root).collect()}
    assert keys == unstored
    stored_max = snapshots.stored_snapshots(spark, root).agg(F.max("batch_id")).first()[0]
    assert {r.batch_id for r in first.select("batch_id").distinct().collect()} == {stored_max + 1}
    again = snapshots.generate_snapshots(spark, root, path, edges)
    assert again.count() == 0


def test_incremental_stream_matches_batch_keys(spark, root, work):
    appended = snapshot_stream.incremental_snapshots(spark, root, os.path.join(work, "stream_store"))
    keys = {tuple(r) for r in appended.select("timestamp", "vehicle_type", "kpi_type").collect()}
    assert keys == {tuple(r) for r in snapshots.unstored_snapshot_keys(spark, root).collect()}
    assert appended.groupBy("timestamp", "vehicle_type", "kpi_type").count().where("count > 1").count() == 0
    stored_max = snapshots.stored_snapshots(spark, root).agg(F.max("batch_id")).first()[0]
    assert appended.agg(F.min("batch_id")).first()[0] > stored_max


def test_streaming_enrichment_equals_batch(spark, root, work):
    out = os.path.join(work, "enrich_stream")
    streamed = enrich_stream.stream_enrich_readings(spark, root, out)
    batch = readings.build_enriched_readings(spark, root, os.path.join(work, "enrich_batch"))
    ok, why = same_rows(spark_rows(streamed)[1], spark_rows(batch)[1])
    assert ok, why
    quarantined = enrich_stream.stream_rejected_readings(spark, out)
    ok, why = same_rows(spark_rows(quarantined)[1], spark_rows(readings.rejected_readings(spark, root))[1])
    assert ok, why


def test_enrichment_splits_every_clean_row(spark, root, work):
    out = os.path.join(work, "enrich")
    enriched = readings.build_enriched_readings(spark, root, out)
    dropped = readings.read_unenriched(spark, out)
    clean = readings.clean_readings(spark, root)
    assert enriched.count() > 0
    ok, why = same_rows(spark_rows(dropped)[1], spark_rows(readings.unenriched_readings(spark, root))[1])
    assert ok, why
    rejected = readings.read_rejected(spark, out)
    assert rejected.count() + clean.count() == readings.raw_readings(spark, root).count()


def test_streaming_rollup_equals_batch(spark, root, work):
    streamed = rollup_stream.stream_hourly_rollup(spark, root, os.path.join(work, "rollup_stream"))
    ok, why = same_rows(spark_rows(streamed)[1], spark_rows(rollups.hourly_rollup(spark, root))[1])
    assert ok, why


def test_incremental_features_come_from_each_hours_first_delivery(spark, root, work):
    from pyspark.sql import Window

    edges = os.path.join(work, "edges")
    pairs = snapshots.segment_pairs(spark, root, edges)
    road = network.road_edge_table(spark, root, edges)
    enriched = readings.enriched_readings(spark, root)
    # Brute force: keep, per hour, the rows of the earliest delivery whose rows reach a named segment.
    label = F.concat(F.col("tag").cast("string"), F.lit(" "), F.lpad(F.col("hour").cast("string"), 2, "0"), F.lit(":00"))
    labelled = enriched.withColumn("timestamp", label)
    named = labelled.join(pairs, ["lon", "lat"]).where(F.coalesce("edge_name", "STRASSE").isNotNull())
    first = named.groupBy("timestamp").agg(F.min("received_at").alias("received_at"))
    chosen = labelled.join(first, ["timestamp", "received_at"], "left_semi").drop("timestamp")
    expected = snapshots.snapshots_from(chosen, pairs, road)
    stored = snapshots.stored_snapshots(spark, root).select("timestamp", "vehicle_type", "kpi_type").distinct()
    expected = expected.join(stored, ["timestamp", "vehicle_type", "kpi_type"], "left_anti")
    appended = snapshot_stream.incremental_snapshots(spark, root, os.path.join(work, "stream_store"))

    def rows(df):
        return sorted((tuple(r) for r in df.select("timestamp", "vehicle_type", "kpi_type", "features").collect()), key=repr)

    assert rows(appended) == rows(expected)
    # one batch id per delivery, increasing with delivery time
    per_key = appended.select("timestamp", "batch_id").distinct()
    deliveries = first.select("timestamp", "received_at")
    ordered = per_key.join(deliveries, "timestamp").select("received_at", "batch_id").distinct()
    assert ordered.groupBy("received_at").count().where("count > 1").count() == 0
    w = Window.orderBy("received_at")
    assert ordered.withColumn("prev", F.lag("batch_id").over(w)).where("batch_id <= prev").count() == 0


def test_feature_lines_are_the_simplified_geometries(spark, root):
    simplified = {tuple(tuple(p) for p in r.coordinates) for r in snapshots.simplify_matched_geometries(spark, root).collect()}
    lines = {
        tuple(tuple(p) for p in f.geometry.coordinates)
        for r in snapshots.build_snapshots(spark, root).collect()
        for f in r.features
    }
    assert lines == simplified


def test_enrichment_rerun_replaces_only_its_days(spark, root, work):
    out = os.path.join(work, "enrich_rerun")
    raw = readings.raw_readings(spark, root)
    sites = readings.detector_sites(spark, root)
    readings.write_enrichment(spark, raw, sites, out)
    before = readings.read_enriched(spark, out)
    day = before.agg(F.min("tag")).first()[0]
    per_day = {r.tag: r["count"] for r in before.groupBy("tag").count().collect()}
    # Rerun with only the first day's deliveries, counts changed: that day is replaced, others stay.
    first_day = raw.where(F.try_to_date(F.col("tag"), "d.M.yyyy") == F.lit(day)).withColumn(
        "q_kfz_det_hr", F.col("q_kfz_det_hr") + 1000
    )
    readings.write_enrichment(spark, first_day, sites, out)
    after = readings.read_enriched(spark, out)
    counts = {r.tag: r["count"] for r in after.groupBy("tag").count().collect()}
    assert counts == per_day
    assert after.where(F.col("tag") == F.lit(day)).agg(F.min("q_kfz_det_hr")).first()[0] >= 999
    other = after.where(F.col("tag") != F.lit(day))
    ok, why = same_rows(spark_rows(other)[1], spark_rows(before.where(F.col("tag") != F.lit(day)))[1])
    assert ok, why
