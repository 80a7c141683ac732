import datetime as dt

import pytest
from pyspark.sql import functions as F
from trafficmesh.functions.names import display_name, name_list
from trafficmesh.functions.projection import add_utm, add_wgs84
from trafficmesh.functions.timefmt import hour_label, parse_day

# Control points for EPSG:4326 -> EPSG:32633 (lon, lat, x, y).
CONTROL_POINTS = [
    (15.0, 0.0, 500000.000, 0.000),
    (15.0, 52.5, 500000.000, 5816652.006),
    (13.405, 52.52, 391779.259, 5820072.159),
    (13.1, 52.35, 370589.661, 5801666.520),
    (13.76, 52.67, 416151.767, 5836283.289),
]


def test_projection_control_points(spark):
    df = spark.createDataFrame([p[:2] for p in CONTROL_POINTS], "lon double, lat double")
    got = {(r.lon, r.lat): (r.x, r.y) for r in add_utm(df, "lon", "lat", "x", "y").collect()}
    for lon, lat, x, y in CONTROL_POINTS:
        gx, gy = got[(lon, lat)]
        assert abs(gx - x) < 1e-3 and abs(gy - y) < 1e-3


def test_inverse_projection_round_trip(spark):
    pts = [(12.5 + i * 0.37, 47.0 + i * 0.61) for i in range(12)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    back = add_wgs84(add_utm(df, "lon", "lat", "x", "y"), "x", "y", "lon2", "lat2").collect()
    for r in back:
        assert abs(r.lon2 - r.lon) < 3e-9 and abs(r.lat2 - r.lat) < 3e-9


@pytest.mark.parametrize(
    "text, expected",
    [
        ("1.2.2024", dt.date(2024, 2, 1)),
        ("01.10.2026", dt.date(2026, 10, 1)),
        ("31.02.2024", None),
        ("31.11.2026", None),
        ("00.10.2026", None),
        ("2026-10-15", None),
        ("", None),
        (None, None),
        ("1.10.2026 ", None),
        ("1.10.26", None),
    ],
)
def test_parse_day(spark, text, expected):
    df = spark.createDataFrame([(text,)], "tag string")
    assert df.select(parse_day(F.col("tag")).alias("d")).first().d == expected


def test_hour_label_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        df = spark.createDataFrame([(dt.date(2024, 3, 31), 2), (dt.date(2026, 10, 25), 2)], "tag date, hour int")
        labels = [r.l for r in df.select(hour_label(F.col("tag"), F.col("hour")).alias("l")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert labels == ["2024-03-31 02:00", "2026-10-25 02:00"]


def test_names(spark):
    rows = [("['b', 'Ä', 'B', 'b']",), ("[]",), (None,), ("Plain Name ",), ("['B', 'A']",)]
    df = spark.createDataFrame(rows, "name string")
    out = df.select(name_list(F.col("name")).alias("l")).select("l", display_name(F.col("l")).alias("d")).collect()
    assert [r.d for r in out] == ["B, b, Ä", "", None, "Plain Name ", "A, B"]
    assert out[4].l == ["B", "A"]


def test_small_helpers(spark):
    from trafficmesh.functions.geometry import make_point
    from trafficmesh.functions.names import split_kpi_key
    from trafficmesh.functions.timefmt import range_bound

    df = spark.createDataFrame([("cars_avg_speed", dt.date(2024, 12, 1), 7), ("all_number_of_vehicles", dt.date(2024, 12, 1), 24)],
                               "key string, day date, hour int")
    out = df.select(split_kpi_key(F.col("key")).alias("k"), range_bound(F.col("day"), F.col("hour")).alias("b"),
                    make_point(F.lit(13.4), F.lit(52.5)).alias("p")).collect()
    assert (out[0].k.vehicle_type, out[0].k.kpi_type) == ("cars", "avg_speed")
    assert (out[1].k.vehicle_type, out[1].k.kpi_type) == ("all", "number_of_vehicles")
    assert out[0].b == "2024-12-01 07:00" and out[1].b is None
    assert (out[0].p.type, out[0].p.coordinates) == ("Point", [13.4, 52.5])


def test_recommended_settings(spark):
    from trafficmesh.session import RECOMMENDED, apply_recommended

    before = {k: spark.conf.get(k, None) for k in list(RECOMMENDED) + ["spark.sql.shuffle.partitions"]}
    try:
        apply_recommended(spark, shuffle_partitions=8)
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
