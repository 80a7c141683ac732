"""Raw files with unusual layouts lose nothing; crowded places and corrected hours. All contents are made up."""

import datetime as dt
import gzip
import random

import pytest
from trafficmesh.plans import readings
from trafficmesh.schemas import INTERVAL_READINGS
from trafficmesh.sources.deliveries import read_readings_csv
from trafficmesh.sources.graphml import read_graphml
from trafficmesh.sources.workbooks import sheet_rows
from trafficmesh.streaming import rollup_stream


def deliver(path, text):
    with gzip.open(path, "wt") as file:
        file.write(text)


def test_a_file_without_header_stops_the_job(spark, tmp_path):
    deliver(tmp_path / "a.csv.gz", "detid_15;tag;stunde\n1;01.10.2026;8\n")
    deliver(tmp_path / "b.csv.gz", "2;01.10.2026;8\n")
    with pytest.raises(Exception, match="b.csv.gz has no header line"):
        readings.load_reading_files(spark, str(tmp_path)).collect()


def test_wide_files_are_read_or_stop_the_job(spark, tmp_path):
    names = ["detid_15", "tag", "stunde", *[f"other_{i}" for i in range(70)], "q_kfz_det_hr"]
    deliver(tmp_path / "a.csv.gz", ";".join(names) + "\n1;01.10.2026;8;" + "x;" * 70 + "300\n")
    with pytest.raises(Exception, match="more than 64 columns"):
        read_readings_csv(spark, str(tmp_path)).collect()
    assert [row.q_kfz_det_hr for row in read_readings_csv(spark, str(tmp_path), max_fields=100).collect()] == [300]


GRAPH = """<?xml version="1.0" encoding="utf-8"?>
<graphml><key id="d0" for="node" attr.name="x"/><key id="d1" for="edge" attr.name="name"/><key id="d0" for="edge" attr.name="length"/>
<graph edgedefault="directed">
<node id="1"><data key="d0">12.5</data></node><node id="2"/>
<edge source="1" target="2"><data key="d1">North</data><data key="d0">7.5</data></edge>
<edge source="1" target="2"><data key="d1">South</data></edge>
<edge source="1" target="2" id="4"><data key="d1">East</data></edge>
<edge source="2" target="1"><data key="d1">West</data></edge>
<edge source="2" target="1"/>
</graph></graphml>
"""


def test_parallel_edges_without_ids_all_stay(spark, tmp_path):
    (tmp_path / "a.graphml").write_text(GRAPH)
    nodes, edges = read_graphml(spark, str(tmp_path))
    assert sorted((n.node_id, n.x) for n in nodes.collect()) == [(1, 12.5), (2, None)]
    found = edges.collect()
    assert {(e.u, e.v, e.name, e.length) for e in found} == {
        (1, 2, "North", 7.5), (1, 2, "South", None), (1, 2, "East", None), (2, 1, "West", None), (2, 1, None, None)
    }
    assert sorted((e.u, e.v, e.key) for e in found) == [(1, 2, 4), (1, 2, 5), (1, 2, 6), (2, 1, 0), (2, 1, 1)]


def test_sheet_rows_follow_the_header():
    cells = [(1, 1, "B "), (1, 3, "A"), (1, 4, "other"), (2, 1, "b"), (2, 4, "o"), (4, 3, "a"), (4, 9, "beyond")]
    assert sheet_rows(cells, ["A", "B"]) == [[None, "b"], ["a", None]]


def test_a_late_interval_revises_its_hour_alone(spark, tmp_path):
    def intervals(hour, minutes, received):
        return [
            (1, dt.datetime(2026, 10, 1, hour, m), True, 10, 50.0, 10, 50.0, 0, None, dt.datetime(2026, 10, received))
            for m in minutes
        ]

    landing, out = str(tmp_path / "interval_readings.parquet"), str(tmp_path / "out")
    spark.createDataFrame(intervals(7, range(0, 50, 5), 2) + intervals(8, range(0, 60, 5), 2), INTERVAL_READINGS).write.parquet(landing)
    rollup_stream.stream_hourly_rollup(spark, str(tmp_path), out)
    spark.createDataFrame(intervals(7, [50], 3), INTERVAL_READINGS).write.mode("append").parquet(landing)
    hourly = rollup_stream.stream_hourly_rollup(spark, str(tmp_path), out)
    assert sorted((row.hour, row.q_kfz_det_hr) for row in hourly.collect()) == [(7, 110), (8, 120)]
    assert sorted(row.hour for row in spark.read.parquet(f"{out}/hourly").collect()) == [7, 7, 8]
