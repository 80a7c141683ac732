"""The road network as tables: directed edges with lines, names and projected vertices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficmesh.functions.geometry import line_bbox, parse_wkt_linestring
from trafficmesh.functions.names import display_name, name_list
from trafficmesh.functions.projection import DEFAULT_ZONE, add_utm, add_wgs84
from trafficmesh.operators.joins import sized_join
from trafficmesh.operators.numbering import dense_ordered_index


def _node_xy(nodes: DataFrame, end: str) -> DataFrame:
    return nodes.select(F.col("node_id").alias(end), F.array(F.col("x"), F.col("y")).alias(f"_{end}_xy"))


def edge_lines(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(u, v, key, name, geometry)`` for every graph edge that has a line.

    A stored WKT line is parsed as is (repeated vertices and loops kept). An
    edge without one gets the straight line between its end nodes; only those
    edges are joined to the node table, and they drop out when an end node is
    missing.
    """
    base = edges.select("u", "v", "key", name_list(F.col("name")).alias("name"), F.col("geometry").alias("_wkt"))
    with_line = base.where(F.col("_wkt").isNotNull()).select(
        "u", "v", "key", "name", parse_wkt_linestring(F.col("_wkt")).alias("geometry")
    )
    straight = sized_join(base.where(F.col("_wkt").isNull()), _node_xy(nodes, "u"), ["u"], "inner")
    straight = sized_join(straight, _node_xy(nodes, "v"), ["v"], "inner").select(
        "u", "v", "key", "name", F.array(F.col("_u_xy"), F.col("_v_xy")).alias("geometry")
    )
    return with_line.unionByName(straight).where(F.col("geometry").isNotNull())


def road_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """The road edge table: ``edge_id, u, v, key, geom_id, name, geometry``.

    ``edge_id`` numbers edges densely in ascending ``(u, v, key)``;
    ``geom_id`` is the least ``edge_id`` among edges with exactly the same
    coordinate list, so identical parallel edges share it and reversed twins
    do not.
    """
    numbered = dense_ordered_index(edge_lines(edges, nodes), ["u", "v", "key"], "edge_id")
    same_line = Window.partitionBy("geometry")
    return numbered.select(
        "edge_id", "u", "v", "key", F.min("edge_id").over(same_line).alias("geom_id"), "name", "geometry"
    )


def edge_names(edges: DataFrame) -> DataFrame:
    """Display name of every graph edge (null when the edge has no name)."""
    return edges.select("u", "v", "key", display_name(name_list(F.col("name"))).alias("name_road_segment"))


def edge_bboxes(road: DataFrame) -> DataFrame:
    """Bounding box of every edge line, in degrees."""
    box = line_bbox(F.col("geometry"))
    return road.select("edge_id", box[0].alias("minx"), box[1].alias("miny"), box[2].alias("maxx"), box[3].alias("maxy"))


def edge_vertices(road: DataFrame, zone: int = DEFAULT_ZONE) -> DataFrame:
    """One row per vertex: ``edge_id, pos, lon, lat, x_m, y_m`` (UTM metres)."""
    exploded = road.select("edge_id", F.posexplode("geometry").alias("pos", "_p")).select(
        "edge_id", F.col("pos").cast("int").alias("pos"), F.col("_p")[0].alias("lon"), F.col("_p")[1].alias("lat")
    )
    return add_utm(exploded, "lon", "lat", "x_m", "y_m", zone)


def vertices_back_to_wgs84(vertices: DataFrame, zone: int = DEFAULT_ZONE) -> DataFrame:
    """Inverse projection of projected vertices: ``lon_back``, ``lat_back``."""
    back = add_wgs84(vertices.select("edge_id", "pos", "x_m", "y_m"), "x_m", "y_m", "lon_back", "lat_back", zone)
    return back.select("edge_id", "pos", "x_m", "y_m", "lon_back", "lat_back")


def dangling_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Graph edges whose ``u`` or ``v`` is not in the node table."""
    known_u = nodes.select(F.col("node_id").alias("u"), F.lit(True).alias("_has_u"))
    known_v = nodes.select(F.col("node_id").alias("v"), F.lit(True).alias("_has_v"))
    flagged = sized_join(sized_join(edges.select("u", "v", "key", "geometry"), known_u, ["u"], "left"), known_v, ["v"], "left")
    return flagged.where(F.col("_has_u").isNull() | F.col("_has_v").isNull()).select(
        "u",
        "v",
        "key",
        F.col("_has_u").isNull().alias("missing_u"),
        F.col("_has_v").isNull().alias("missing_v"),
        F.col("geometry").isNotNull().alias("has_geometry"),
    )


def projected_sites(sites: DataFrame, zone: int = DEFAULT_ZONE) -> DataFrame:
    """Located detector sites with their UTM position."""
    located = sites.where(F.col("LAENGE_WGS84").isNotNull() & F.col("BREITE_WGS84").isNotNull())
    base = located.select("DET_ID15", F.col("LAENGE_WGS84").alias("lon"), F.col("BREITE_WGS84").alias("lat"))
    return add_utm(base, "lon", "lat", "x_m", "y_m", zone)
