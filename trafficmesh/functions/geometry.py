"""Line geometry as ``array<array<double>>`` (GeoJSON coordinate shape)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LINESTRING = r"^\s*LINESTRING\s*\((.*)\)\s*$"


def parse_wkt_linestring(wkt: Column) -> Column:
    """``LINESTRING (x y, x y, ...)`` to ``[[x, y], ...]`` in stored order; null if not a line string."""
    body = F.regexp_extract(wkt, _LINESTRING, 1)
    pairs = F.split(F.trim(body), r"\s*,\s*")
    line = F.transform(pairs, lambda p: F.split(F.trim(p), r"\s+").cast("array<double>"))
    return F.when(wkt.rlike(_LINESTRING) & (F.length(F.trim(body)) > 0), line)


def line_bbox(line: Column) -> Column:
    """``[minx, miny, maxx, maxy]`` over all vertices of a line."""
    xs = F.transform(line, lambda p: p[0])
    ys = F.transform(line, lambda p: p[1])
    return F.array(F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys))


def point_segment_distance(px: Column, py: Column, ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    """Planar distance from point p to segment ab; a zero-length segment counts as its vertex."""
    dx = bx - ax
    dy = by - ay
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, ((px - ax) * dx + (py - ay) * dy) / F.when(len2 > 0, len2)).otherwise(F.lit(0.0))
    t = F.greatest(F.lit(0.0), F.least(F.lit(1.0), t))
    return F.hypot(px - ax - t * dx, py - ay - t * dy)


def make_point(lon: Column, lat: Column) -> Column:
    """A GeoJSON point, longitude first."""
    return F.struct(F.lit("Point").alias("type"), F.array(lon, lat).alias("coordinates"))
