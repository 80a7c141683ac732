"""Map tiles and street names on hand-made rows. All names and places are made up."""

from trafficmesh.functions.names import plain_street_name
from trafficmesh.operators.tiles import split_into_tiles

FEATURES = "array<struct<id:string,geometry:struct<type:string,coordinates:array<array<double>>>>>"


def test_ways_to_write_one_street():
    same = ["Hagstraße ", "HAGSTRASSE", "Hagstr.", " hagSTR. ", "HAGSTRAẞE"]
    assert {plain_street_name(name) for name in same} == {"hagstrasse"}
    assert plain_street_name("Am  Mühlrain") == plain_street_name("am Mühlrain") != plain_street_name("Am Muhlrain")
    assert plain_street_name(" \t") is None and plain_street_name(None) is None


def test_features_lie_in_every_tile_they_touch(spark):
    def line(name, *points):
        return name, ("LineString", [list(p) for p in points])

    features = [line("west", (-90.0, 10.0), (-80.0, 20.0)), line("none"), line("across", (-1.0, -5.0), (1.0, 5.0)), line("pole", (10.0, 90.0)), ("no place", None)]
    rows = spark.createDataFrame([("2026-10-01 08:00", "all", "speed", features)], f"timestamp string, vehicle_type string, kpi_type string, features {FEATURES}")
    tiles = {(r["x"], r["y"]): [f["id"] for f in r["features"]] for r in split_into_tiles(rows, 1).collect()}
    assert tiles == {(0, 0): ["west", "across"], (0, 1): ["across"], (1, 0): ["across", "pole"], (1, 1): ["across"]}
