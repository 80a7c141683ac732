"""Shuffles of the large tables: how many there are, and that no task groups or sorts all that its input files hold."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from trafficmesh.plans import snapshots
from trafficmesh.schemas import CLEAN_READINGS, DETECTOR_SITES, ENRICHED_READINGS, RAW_READINGS, ROAD_EDGES
from trafficmesh.sources.deliveries import read_readings_csv
from trafficmesh.streaming.enrich_stream import start_enrichment_stream

ARRIVED = dt.datetime(2026, 10, 5, 4)
PAIRS = "lon double, lat double, edge_id bigint, dist_m double, geom_id bigint, edge_name string"


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def clean(spark):
    rows = [(d, dt.date(2026, 10, day), h, 1.0, 10 * d, 50.0, 8, 50.0, 2, 40.0, "a.csv", ARRIVED) for d in (1, 2) for day in (1, 2) for h in (0, 1)]
    return spark.createDataFrame(rows, CLEAN_READINGS)


def enriched(spark):
    place = {"MQ_KURZNAME": None, "STRASSE": "Hauptstr.", "POSITION": None, "SPUR": None, "LAENGE_WGS84": 13.0, "BREITE_WGS84": 52.0,
             "INBETRIEBNAHME": None, "lon": 13.0, "lat": 52.0}
    kinds = {f.name: f.dataType for f in ENRICHED_READINGS.fields}
    return clean(spark).withColumns({k: F.lit(v).cast(kinds[k]) for k, v in place.items()})


def pairs(spark):
    return spark.createDataFrame([(13.0, 52.0, 7, 1.0, 7, "Ring"), (13.0, 52.0, 8, 1.0, 8, None)], PAIRS)


def test_snapshots_shuffle_readings_once_and_no_features(spark, tmp_path):
    line = [[13.0, 52.0], [13.1, 52.0]]
    road = spark.createDataFrame([(i, 1, 2, 0, i, ["Ring"], line) for i in (7, 8)], ROAD_EDGES)
    found = snapshots.snapshots_from(enriched(spark), pairs(spark), road, hours=48)
    assert plan_of(found).count("Exchange hashpartitioning") == 1
    rows = found.collect()
    assert len(rows) == 4 * 6
    first = next(r for r in rows if r["timestamp"] == "2026-10-01 00:00" and r["kpi_type"] == "number_of_vehicles" and r["vehicle_type"] == "all")
    assert [(f["id"], f["properties"]["name_road_segment"], f["properties"]["value"]) for f in first["features"]] == [
        ("0", "Ring", 15.0), ("1", "Hauptstr.", 15.0)
    ]
    assert first["features"][0]["geometry"]["coordinates"] == line


def test_delivery_lines_are_split_into_the_columns_that_files_have(spark, tmp_path):
    (tmp_path / "a.csv").write_text("detid_15;tag;stunde\n1;01.10.2026;8.0\n")
    (tmp_path / "b.csv").write_text("stunde;q_kfz_det_hr;tag; DETID_15\n9;300.0;02.10.2026;2\n")
    found = read_readings_csv(spark, str(tmp_path))
    assert "_c3" in plan_of(found) and "_c4" not in plan_of(found)
    rows = {(r["detid_15"], r["tag"], r["stunde"], r["q_kfz_det_hr"]) for r in found.collect()}
    assert rows == {(1, "01.10.2026", 8, None), (2, "02.10.2026", 9, 300)}


def test_stream_writes_each_hour_from_one_task(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    rows = [(1, "01.10.2026", h % 3, 1.0, 1, 1.0, 1, 1.0, 1, 1.0, "a.csv", ARRIVED) for h in range(12)]
    spark.createDataFrame(rows, RAW_READINGS).repartition(4).write.option("maxRecordsPerFile", 2).parquet(landing)
    sites = spark.createDataFrame([(1, None, "Ring", None, None, 13.0, 52.0, None)], DETECTOR_SITES)
    for query in start_enrichment_stream(spark, spark.readStream.schema(RAW_READINGS).parquet(landing), sites, out):
        query.awaitTermination()
    written = spark.read.parquet(f"{out}/readings/kind=enriched").select("hour", F.input_file_name().alias("file"))
    assert written.count() == 12
    assert written.distinct().count() == 3
