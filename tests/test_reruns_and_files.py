"""Reruns over corrected input, missing columns, replaced graphs and delivery files; expected values written by hand."""

import gzip
from datetime import datetime

import pytest

from trafficmesh.operators import cleaning
from trafficmesh.plans import network, readings
from trafficmesh.schemas import RAW_READINGS, SNAPSHOT

SITE = "DET_ID15 long, MQ_KURZNAME string, STRASSE string, POSITION string, SPUR string, LAENGE_WGS84 double, BREITE_WGS84 double, INBETRIEBNAHME date"


def reading(detector: int, tag: str, hour: int = 8, file: str = "a.csv", arrival: int = 1) -> tuple:
    return (detector, tag, hour, 1.0, 10, 50.0, 8, 51.0, 2, 45.0, file, datetime(2026, 10, arrival))


def sites(spark, located: set[int]):
    rows = [(d, "m", "s", "p", "l", 13.4 if d in located else None, 52.5, None) for d in (1, 2)]
    return spark.createDataFrame(rows, SITE)


def test_an_enrichment_rerun_leaves_no_stale_row(spark, tmp_path):
    out = str(tmp_path / "out")
    raw = spark.createDataFrame([reading(1, "01.10.2026"), reading(2, "01.10.2026"), reading(1, "bad")], RAW_READINGS)

    def counts() -> tuple:
        tables = (readings.read_enriched, readings.read_unenriched, readings.read_rejected)
        return tuple(read(spark, out).count() for read in tables)

    readings.write_enrichment(spark, raw, sites(spark, {1, 2}), out)
    assert counts() == (2, 0, 1)
    readings.write_enrichment(spark, raw, sites(spark, set()), out)
    assert counts() == (0, 2, 1)
    readings.write_enrichment(spark, raw.where("tag != 'bad'"), sites(spark, {1, 2}), out)
    assert counts() == (2, 0, 0)


def test_files_with_different_headers_load_together(spark, tmp_path):
    texts = {
        "a": "detid_15;tag;stunde;qualitaet;q_kfz_det_hr\n1;01.10.2026;8.0;1.0;300.0\n",
        "b": "q_kfz_det_hr;v_kfz_det_hr;stunde;tag;detid_15\n300;NaN;9;01.10.2026;2\n1.5;40.5;24;01.10.2026;3\n",
    }
    for name, text in texts.items():
        with gzip.open(tmp_path / f"{name}.csv.gz", "wt") as file:
            file.write(text)
    rows = readings.load_reading_files(spark, str(tmp_path)).orderBy("detid_15").collect()
    found = [(r["detid_15"], r["hour"], r["qualitaet"], r["q_kfz_det_hr"], r["v_kfz_det_hr"], r["source_file"]) for r in rows]
    assert found == [(1, 8, 1.0, 300, None, "a.csv.gz"), (2, 9, None, 300, None, "b.csv.gz")]


def test_a_missing_kpi_column_is_noticed(spark, tmp_path):
    table = spark.createDataFrame([reading(1, "01.10.2026")], RAW_READINGS).drop("v_lkw_det_hr")
    table.write.parquet(str(tmp_path / "hourly_readings.parquet"))
    present = readings.present_kpi_columns(spark, str(tmp_path))
    assert len(present) == 5 and "v_lkw_det_hr" not in present


def test_the_edge_table_follows_the_graph_files(spark, tmp_path):
    for name in ("graph_edges", "graph_nodes"):
        spark.range(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    before = network.default_edge_table_path(spark, str(tmp_path))
    assert network.default_edge_table_path(spark, str(tmp_path)) == before
    spark.range(4).write.mode("append").parquet(str(tmp_path / "graph_edges.parquet"))
    assert network.default_edge_table_path(spark, str(tmp_path)) != before


def test_repeated_readings_counts(spark):
    rows = [reading(1, "01.10.2026"), reading(1, "01.10.2026"), reading(1, "01.10.2026", file="b.csv", arrival=2)]
    changed = (*rows[0][:4], 11, *rows[0][5:])
    clean = cleaning.clean_readings(spark.createDataFrame([*rows, changed, reading(2, "01.10.2026")], RAW_READINGS))
    found = cleaning.repeated_readings(clean).collect()
    assert [(r["detid_15"], r["rows"], r["versions"], r["files"]) for r in found] == [(1, 4, 2, 2)]


@pytest.fixture
def stored(spark, tmp_path):
    """Hour 08:00 twice, 10:00 and 09:00 once; one snapshot of another KPI."""

    def row(hour: str, batch: int, kpi: str = "number_of_vehicles") -> tuple:
        feature = (str(batch), "Feature", ("road", 1.0), ("LineString", [[13.0, 52.0]]), [13.0, 52.0, 13.0, 52.0])
        values = {
            "timestamp": f"2026-10-01 {hour}:00", "vehicle_type": "all", "kpi_type": kpi, "features": [feature],
            "tag": datetime(2026, 10, 1).date(), "batch_id": batch,
        }
        return tuple(values[f.name] for f in SNAPSHOT.fields)

    rows = [row("10", 1), row("08", 1), row("08", 3), row("09", 2), row("11", 1, "avg_speed")]
    spark.createDataFrame(rows, SNAPSHOT).write.parquet(str(tmp_path / "snapshot_store.parquet"))
    return str(tmp_path)
