"""Reports on hand-made tables, with results worked out by hand. All ids and values are made up."""

import datetime as dt
import heapq
import os
import random

import pytest
from pyspark.sql import functions as F
from trafficmesh.operators.cleaning import current_readings
from trafficmesh.operators.hours import hour_gaps, hour_number, hour_runs
from trafficmesh.operators.shortest_paths import least_costs
from trafficmesh.plans import readings
from trafficmesh.schemas import CLEAN_READINGS

EARLY, LATE = dt.datetime(2026, 10, 1), dt.datetime(2026, 10, 5)


def reading(det, day, hour, count=1, speed=50.0, quality=1.0, file="a", received=EARLY):
    return (det, day, hour, quality, count, speed, count, speed, 0, None, file, received)


def numbered(spark, rows, columns):
    hours = spark.createDataFrame(rows, f"{columns}, day date, hour int")
    return hours.withColumn("hour_no", hour_number(F.col("day"), F.col("hour")))


def test_runs_cross_midnight_and_month_ends(spark):
    last, first = dt.date(2026, 10, 31), dt.date(2026, 11, 1)
    rows = [("a", last, 22), ("a", last, 23), ("a", first, 0), ("a", first, 2), ("b", first, 0), ("b", dt.date(2026, 12, 1), 0)]
    runs = hour_runs(numbered(spark, rows, "road string"), ["road"], earliest=F.min("hour"))
    assert sorted(map(tuple, runs.collect())) == [
        ("a", "2026-10-31 22:00", "2026-11-01 00:00", 3, 0),
        ("a", "2026-11-01 02:00", "2026-11-01 02:00", 1, 2),
        ("b", "2026-11-01 00:00", "2026-11-01 00:00", 1, 0),
        ("b", "2026-12-01 00:00", "2026-12-01 00:00", 1, 0),
    ]


def test_gaps_of_detectors_that_never_always_or_sometimes_report(spark):
    day, next_day = dt.date(2024, 2, 29), dt.date(2024, 3, 1)
    all_hours = [(1, day, h) for h in range(20, 24)] + [(1, next_day, 0)]
    hours = numbered(spark, [*all_hours, (2, day, 21), (2, day, 21), (2, next_day, 0)], "det int")
    span = numbered(spark, [(0, day, 20), (0, next_day, 0)], "det int").agg(F.min("hour_no"), F.max("hour_no")).first()
    expected = spark.createDataFrame([(det, *span) for det in (1, 2, 3)], "det int, first_no long, last_no long")
    assert sorted(map(tuple, hour_gaps(hours, expected, ["det"]).collect())) == [
        (2, "2024-02-29 20:00", "2024-02-29 20:00", 1),
        (2, "2024-02-29 22:00", "2024-02-29 23:00", 2),
        (3, "2024-02-29 20:00", "2024-03-01 00:00", 5),
    ]


def test_later_deliveries_correct_earlier_ones(spark):
    day = dt.date(2026, 10, 1)
    rows = [
        reading(1, day, 8, count=10),
        reading(1, day, 8, count=None, speed=None, quality=0.1, received=LATE),
        reading(2, day, 8, count=5, file="a"),
        reading(2, day, 8, count=4, file="b"),
        reading(2, day, 8, count=None, file="b"),
        reading(2, day, 8, count=4, file="b"),
        reading(2, day, 9, count=7, quality=None),
    ]
    got = current_readings(spark.createDataFrame(rows, CLEAN_READINGS).repartition(3))
    assert got.columns == [f.name for f in CLEAN_READINGS.fields]
    assert sorted(map(tuple, got.collect())) == [rows[1], rows[3], rows[6]]


def plain_paths(edges, origin, setting):
    """Dijkstra's algorithm on one cost setting."""
    onward = {}
    for u, v, costs in edges:
        onward.setdefault(u, []).append((v, costs[setting]))
    best, queue = {origin: 0.0}, [(0.0, origin)]
    while queue:
        cost, node = heapq.heappop(queue)
        for target, step in onward.get(node, []) if cost == best[node] else []:
            if cost + step < best.get(target, float("inf")):
                best[target] = cost + step
                heapq.heappush(queue, (cost + step, target))
    return best


@pytest.mark.parametrize("shape", ["random", "chain"])
def test_paths_equal_dijkstra_across_blocks(spark, shape):
    draw = random.Random(8)
    size = 120
    if shape == "random":
        edges = [(draw.randrange(size), draw.randrange(size), [draw.choice([0.0, 1.0, draw.random()]), draw.random()]) for _ in range(300)]
        edges = [(u, v, [a, b if b < 0.7 else float("inf")]) for u, v, (a, b) in edges]
    else:
        edges = [(i, i + 1, [1.0, 0.5]) for i in range(size - 1)]
    # Some ends of edges have no position.
    nodes = spark.createDataFrame([(i, draw.random(), float(i)) for i in range(size - 15)], "node long, x double, y double")
    got = least_costs(spark.createDataFrame(edges, "u long, v long, costs array<double>"), nodes, 0, 2, block_nodes=25).collect()
    for setting in (0, 1):
        reached = {row.node: row.costs[setting] for row in got if row.costs[setting] < float("inf")}
        assert reached == pytest.approx(plain_paths(edges, 0, setting))


def test_hour_readings_of_a_chosen_hour_and_kpi(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    points = readings.hour_readings(spark, root, dt.date(2026, 10, 3), 8, "cars_avg_speed").collect()
    assert points and {(p.timestamp, p.vehicle_type, p.kpi_type) for p in points} == {("2026-10-03 08:00", "cars", "avg_speed")}
    assert {p.geometry.type for p in points} == {"Point"}
    # No such hour: no rows. No such KPI: an error.
    assert readings.hour_readings(spark, root, dt.date(1999, 1, 1), 8).count() == 0
    assert readings.hour_readings(spark, root, dt.date(2026, 10, 3), 24).count() == 0
    with pytest.raises(ValueError, match="bikes"):
        readings.hour_readings(spark, root, kpi="bikes_avg_speed")
