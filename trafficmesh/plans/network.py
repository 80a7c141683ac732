"""Road-network jobs: the materialised edge table, projections and the nearest join."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficmesh.operators import matching, network
from trafficmesh.operators.nearest import nearest_edges
from trafficmesh.schemas import ROAD_EDGES
from trafficmesh.sources.files import file_versions, path_exists, publish, written_completely
from trafficmesh.sources.tables import checkpoint_root, read_table, table_path


def graph_edges(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "graph_edges")


def graph_nodes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "graph_nodes")


def default_edge_table_path(spark: SparkSession, root: str) -> str:
    """Where the edge table of the graph in ``root`` is kept, under the shared checkpoint folder.

    The name follows from the graph's files, so a replaced graph gets a new
    table and new site matches, and an unchanged one finds those it has.
    """
    versions = [file_versions(spark, table_path(root, name)) for name in ("graph_edges", "graph_nodes")]
    digest = hashlib.sha256(repr((root.rstrip("/"), versions)).encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/trafficmesh/road_edges/{digest}"


def materialized_edges(spark: SparkSession, edges: DataFrame, nodes: DataFrame, path: str) -> DataFrame:
    """The edge table of graph ``edges``/``nodes`` at ``path``: built and written once, then reused.

    The table is rebuilt only when ``path`` holds no finished write. It is
    written to a staging folder and then renamed into place, so concurrent
    runs never overwrite each other's files; the first to finish wins.
    """
    if not written_completely(spark, path):
        staged = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex}"
        network.road_edges(edges, nodes).write.mode("errorifexists").parquet(staged)
        publish(spark, staged, path)
    return spark.read.schema(ROAD_EDGES).parquet(path).select(*[f.name for f in ROAD_EDGES.fields])


def road_edge_table(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The road edge table of the graph tables in ``root``, built once and reused by later runs."""
    path = path or default_edge_table_path(spark, root)
    return materialized_edges(spark, graph_edges(spark, root), graph_nodes(spark, root), path)


def materialize_road_edges(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The edge table at ``path`` (by default the one all jobs share), written if it is not there yet."""
    return road_edge_table(spark, root, path)


def dangling_edges(spark: SparkSession, root: str) -> DataFrame:
    return network.dangling_edges(graph_edges(spark, root), graph_nodes(spark, root))


def edge_names(spark: SparkSession, root: str) -> DataFrame:
    return network.edge_names(graph_edges(spark, root))


def edge_bboxes(spark: SparkSession, root: str) -> DataFrame:
    return network.edge_bboxes(road_edge_table(spark, root))


def project_detector_sites(spark: SparkSession, root: str) -> DataFrame:
    return network.projected_sites(read_table(spark, root, "detector_sites"))


def project_edge_vertices(spark: SparkSession, root: str) -> DataFrame:
    return network.edge_vertices(road_edge_table(spark, root))


def utm_to_wgs84(spark: SparkSession, root: str) -> DataFrame:
    return network.vertices_back_to_wgs84(network.edge_vertices(road_edge_table(spark, root)))


def site_positions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct located detector positions ``(lon, lat)``."""
    return positions_of(read_table(spark, root, "detector_sites"))


def positions_of(sites: DataFrame) -> DataFrame:
    """Distinct located positions ``(lon, lat)`` of a site table."""
    return (
        sites.where(F.col("LAENGE_WGS84").isNotNull() & F.col("BREITE_WGS84").isNotNull())
        .select(F.col("LAENGE_WGS84").alias("lon"), F.col("BREITE_WGS84").alias("lat"))
        .distinct()
    )


def nearest_segment(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest road edges (ties kept) for every distinct located detector position."""
    return nearest_edges(site_positions(spark, root), road_edge_table(spark, root))


_MATCH_SCHEMA = "lon double, lat double, edge_id bigint, dist_m double, run string"


def site_matches(spark: SparkSession, root: str, edge_path: str | None = None) -> DataFrame:
    """Nearest pairs of every located site position, kept beside the edge table.

    Matches depend only on the position and the edge table, so they are
    stored next to it (one folder per run) and a later run computes the grid
    join only for positions that have no stored match yet. New detectors
    thus cost a small join; an unchanged site table costs one anti-join.
    """
    edge_path = edge_path or default_edge_table_path(spark, root)
    return matches_for(spark, site_positions(spark, root), road_edge_table(spark, root, edge_path), edge_path)


def matches_for(spark: SparkSession, positions: DataFrame, road: DataFrame, edge_path: str) -> DataFrame:
    """Nearest pairs of ``positions`` against the edge table written at ``edge_path``.

    Pairs are stored beside that table and extended only for positions that
    have none yet.
    """
    store = f"{edge_path.rstrip('/')}_matches"
    known = None
    if path_exists(spark, store):
        known = spark.read.schema(_MATCH_SCHEMA).parquet(store)
        todo = positions.join(known.select("lon", "lat").distinct(), ["lon", "lat"], "left_anti")
    else:
        todo = positions
    todo = todo.checkpoint(eager=True)
    if todo.limit(1).count() > 0:
        fresh = nearest_edges(todo, road)
        run = uuid.uuid4().hex
        fresh.write.mode("errorifexists").parquet(f"{store}/run={run}")
        known = spark.read.schema(_MATCH_SCHEMA).parquet(store)
    if known is None:
        return spark.createDataFrame([], "lon double, lat double, edge_id bigint, dist_m double")
    # Concurrent runs may have stored the same position twice; pairs are kept once.
    pairs = known.dropDuplicates(["lon", "lat", "edge_id"])
    return pairs.join(positions, ["lon", "lat"], "left_semi").select("lon", "lat", "edge_id", "dist_m")


def street_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Detector sites that state another street than the road edges they are matched to."""
    return matching.street_mismatches(read_table(spark, root, "detector_sites"), site_matches(spark, root), road_edge_table(spark, root))
