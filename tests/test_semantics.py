"""Small hand-made tables for the rules that are easy to get wrong.

All ids, names and values below are made up for the tests.
"""

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from trafficmesh.operators.joins import sized_join
from trafficmesh.plans import readings, snapshots
from trafficmesh.schemas import DETECTOR_SITES, KPI_READING_COLUMNS, RAW_READINGS

RECEIVED = dt.datetime(2024, 12, 2, 6, 0)


def _write(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))


def _reading(det, tag, hour, q_kfz, v_kfz, q_pkw, v_pkw, q_lkw, v_lkw, source="d1.csv.gz"):
    return (det, tag, hour, 1.0, q_kfz, v_kfz, q_pkw, v_pkw, q_lkw, v_lkw, source, RECEIVED)


def _site(det, lon, lat, street="Teststraße"):
    return (det, "MQ1", street, "Höhe 1", "R1", lon, lat, dt.date(2020, 1, 1))


# A short west-east road and its reverse twin, plus a parallel copy with identical
# coordinates and name (merges), 0.01 degrees north an unnamed road.
NODES = [(1, 51.0, 12.50, 3, None), (2, 51.0, 12.51, 3, None), (3, 51.01, 12.50, 1, None), (4, 51.01, 12.51, 1, None)]
EDGES = [
    (1, 2, 0, "1", "Hauptweg", "primary", False, None, 700.0, None),
    (2, 1, 0, "1", "Hauptweg", "primary", False, None, 700.0, None),
    (1, 2, 1, "2", "Hauptweg", "primary", False, None, 700.0, None),
    (3, 4, 0, "3", None, "residential", True, None, 700.0, "LINESTRING (12.5 51.01, 12.51 51.01)"),
]
NODE_SCHEMA = "node_id bigint, y double, x double, street_count int, highway string"
EDGE_SCHEMA = (
    "u bigint, v bigint, key int, osmid string, name string, highway string, oneway boolean, "
    "maxspeed string, length double, geometry string"
)


@pytest.fixture()
def tables(spark, tmp_path):
    root = str(tmp_path / "tables")
    readings_rows = [
        # two lanes on the main road, same hour: counts average to 200, speeds to 39.5, trucks to 40
        _reading(11, "1.12.2024", 8, 100, 49.0, 90, 50.0, 10, 40.0),
        _reading(12, "01.12.2024", 8, 300, 30.0, 300, 30.0, 0, None),
        # NaN speed is ignored by the mean
        _reading(11, "01.12.2024", 9, 1, 1.0, 1, float("nan"), 0, None),
        _reading(12, "01.12.2024", 9, 1, float("nan"), 1, 3.0, 0, None),
        # unknown detector, unlocated detector, a detector listed twice
        _reading(99, "01.12.2024", 8, 5, 5.0, 5, 5.0, 0, None),
        _reading(13, "01.12.2024", 8, 5, 5.0, 5, 5.0, 0, None),
        _reading(14, "01.12.2024", 8, 7, 7.0, 7, 7.0, 0, None),
        # two detectors on the unnamed road with different street text
        _reading(15, "01.12.2024", 8, 10, 10.0, 10, 10.0, 0, None),
        _reading(16, "01.12.2024", 8, 20, 20.0, 20, 20.0, 0, None),
        # malformed day and hour
        _reading(11, "31.02.2024", 8, 1, 1.0, 1, 1.0, 1, 1.0),
        _reading(11, "01.12.2024", 24, 1, 1.0, 1, 1.0, 1, 1.0),
        _reading(11, None, None, 1, 1.0, 1, 1.0, 1, 1.0),
    ]
    sites = [
        _site(11, 12.505, 51.0001),
        _site(12, 12.505, 51.0001),
        (13, "MQ2", "Nirgendwo", None, "R1", 12.505, None, None),
        _site(14, 12.505, 51.0001),
        _site(14, 12.505, 51.0001),
        _site(15, 12.505, 51.0099, "Nordweg"),
        _site(16, 12.506, 51.0099, "Nordgasse"),
    ]
    _write(spark, root, "hourly_readings", readings_rows, RAW_READINGS)
    _write(spark, root, "detector_sites", sites, DETECTOR_SITES)
    _write(spark, root, "graph_nodes", NODES, NODE_SCHEMA)
    _write(spark, root, "graph_edges", EDGES, EDGE_SCHEMA)
    return root


def test_enrichment_fan_out_and_drops(spark, tables):
    enriched = readings.enriched_readings(spark, tables)
    by_det = {r.detid_15: r["count"] for r in enriched.groupBy("detid_15").count().collect()}
    assert 99 not in by_det and 13 not in by_det
    assert by_det[14] == 2
    reasons = {r.detid_15: r.reason for r in readings.unenriched_readings(spark, tables).collect()}
    assert reasons == {99: "unknown_detector", 13: "unlocated"}
    rejected = {r.reason for r in readings.rejected_readings(spark, tables).collect()}
    assert rejected == {"bad_tag", "bad_hour"}
    assert readings.rejected_readings(spark, tables).count() == 3


def test_unweighted_means_and_merged_geometries(spark, tables, tmp_path):
    edges = str(tmp_path / "edges")
    means = snapshots.matching.segment_kpi_mean(
        readings.enriched_readings(spark, tables), snapshots.segment_pairs(spark, tables, edges)
    )
    rows = {(r.timestamp, r.vehicle_type, r.kpi_type, r.geom_id, r.name_road_segment): r.value for r in means.collect()}
    main = [k for k in rows if k[0] == "2024-12-01 08:00" and k[4] == "Hauptweg"]
    # edge ids in (u, v, key) order: (1,2,0)=0, (1,2,1)=1, (2,1,0)=2, (3,4,0)=3; 0 and 1 share a line
    assert {k[3] for k in main} == {0, 2}
    for geom in (0, 2):
        key = ("2024-12-01 08:00", "all", "number_of_vehicles", geom, "Hauptweg")
        # lanes 11 and 12 plus both copies of detector 14
        assert rows[key] == pytest.approx((100 + 300 + 7 + 7) / 4)
    assert rows[("2024-12-01 09:00", "cars", "avg_speed", 0, "Hauptweg")] == 3.0
    assert rows[("2024-12-01 09:00", "all", "avg_speed", 0, "Hauptweg")] == 1.0
    assert rows[("2024-12-01 09:00", "trucks", "avg_speed", 0, "Hauptweg")] is None
    # the unnamed road takes each detector's street text: two segments
    north = {k[4] for k in rows if k[3] == 3}
    assert north == {"Nordweg", "Nordgasse"}


def test_two_lane_example(spark, tmp_path):
    root = str(tmp_path / "two")
    _write(spark, root, "hourly_readings", [
        _reading(11, "01.12.2024", 8, 100, 49.0, 90, 50.0, 10, 40.0),
        _reading(12, "01.12.2024", 8, 300, 30.0, 300, 30.0, 0, None),
    ], RAW_READINGS)
    _write(spark, root, "detector_sites", [_site(11, 12.505, 51.0001), _site(12, 12.505, 51.0001)], DETECTOR_SITES)
    _write(spark, root, "graph_nodes", NODES, NODE_SCHEMA)
    _write(spark, root, "graph_edges", [EDGES[0]], EDGE_SCHEMA)
    means = {(r.vehicle_type, r.kpi_type): r.value for r in snapshots.segment_kpi_mean(spark, root).collect()}
    assert means[("all", "number_of_vehicles")] == 200.0
    assert means[("all", "avg_speed")] == 39.5
    assert means[("trucks", "avg_speed")] == 40.0


def test_csv_delivery_bound_by_name_without_truck_speed(spark, tables, tmp_path):
    from trafficmesh.operators import cleaning, enrichment
    from trafficmesh.plans.network import road_edge_table
    from trafficmesh.sources.deliveries import missing_kpi_columns, read_readings_csv

    folder = tmp_path / "csv"
    folder.mkdir()
    header = "stunde;q_lkw_det_hr;tag;detid_15;qualitaet;q_kfz_det_hr;v_kfz_det_hr;q_pkw_det_hr;v_pkw_det_hr"
    lines = [header, "8;10;01.12.2024;11;1.0;100;49.0;90;50.0", "8;0;01.12.2024;12;0.75;300;NaN;300;30.0"]
    with gzip.open(folder / "det_val_hr_2024_12.csv.gz", "wt", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    raw_csv = spark.read.csv(str(folder), sep=";", header=True)
    kpis = [c for c in KPI_READING_COLUMNS if c not in missing_kpi_columns(raw_csv)]
    assert "v_lkw_det_hr" not in kpis
    raw = read_readings_csv(spark, str(folder))
    assert raw.where("detid_15 = 12").first().v_kfz_det_hr != raw.where("detid_15 = 12").first().v_kfz_det_hr  # NaN
    sites = spark.read.parquet(os.path.join(tables, "detector_sites.parquet"))
    enriched = enrichment.enrich_readings(cleaning.clean_readings(raw), sites)
    edges = str(tmp_path / "edges")
    road = road_edge_table(spark, tables, edges)
    snaps = snapshots.snapshots_from(enriched, snapshots.segment_pairs(spark, tables, edges), road, kpis)
    per_hour = {r.timestamp: r["count"] for r in snaps.groupBy("timestamp").count().collect()}
    assert per_hour == {"2024-12-01 08:00": 5}


def test_salted_join_equals_broadcast_join(spark):
    # One hot key carries most fact rows; force the shuffle path with a tiny broadcast bound.
    fact = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 7, F.lit(1)).otherwise(F.col("id") % 50).alias("k"), F.col("id").alias("x")
    )
    dim = spark.createDataFrame([(k, f"n{k}") for k in range(0, 50)] + [(1, "again")], "k long, name string")
    salted = sized_join(fact, dim, ["k"], "inner", max_broadcast_rows=0, hot_key_min_rows=100, salt_buckets=8)
    plain = fact.join(dim, ["k"], "inner")
    assert sorted(salted.collect()) == sorted(plain.select(*salted.columns).collect())
    left = sized_join(fact, dim.where("k < 10"), ["k"], "left", max_broadcast_rows=0, hot_key_min_rows=100)
    assert left.count() == fact.join(dim.where("k < 10"), ["k"], "left").count()


def test_kpi_table_is_the_same_with_and_without_broadcast(spark, data_dir, tmp_path):
    from tests.compare import same_rows, spark_rows

    root = os.path.join(data_dir, "sf0.001")
    edges = str(tmp_path / "edges")
    enriched = readings.enriched_readings(spark, root)
    pairs = snapshots.segment_pairs(spark, root, edges)
    broadcast = snapshots.matching.segment_kpi_wide(enriched, pairs)
    shuffled = snapshots.matching.segment_kpi_wide(enriched, pairs, max_broadcast_rows=0)
    ok, why = same_rows(spark_rows(broadcast)[1], spark_rows(shuffled.select(*broadcast.columns))[1])
    assert ok, why
