"""Road graphs saved as GraphML files, read into node and edge tables.

A GraphML file declares ``<key id="d3" for="edge" attr.name="name"/>`` and
stores attributes as ``<data key="d3">...</data>`` children; the ids are
chosen per file. Spark's XML reader scans ``key``, ``node`` and ``edge``
elements of every file in parallel; each file's attribute ids travel as one map
of names, so attributes become columns inside the row. The edge element's
``id`` is the parallel-edge key; edges without one are numbered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_DATA = "array<struct<_VALUE:string,_key:string>>"

NODE_COLUMNS = {"y": "double", "x": "double", "street_count": "int", "highway": "string"}
EDGE_COLUMNS = {
    "osmid": "string",
    "name": "string",
    "highway": "string",
    "oneway": "boolean",
    "maxspeed": "string",
    "length": "double",
    "geometry": "string",
}


def _whole(col: str, dtype: str):
    """Integer text, also accepted with a decimal point ("2.0")."""
    return F.coalesce(F.expr(f"try_cast(`{col}` AS {dtype})"), F.expr(f"try_cast(try_cast(`{col}` AS double) AS {dtype})"))


def _elements(spark: SparkSession, path: str, tag: str, schema: str) -> DataFrame:
    reader = (
        spark.read.schema(schema)
        .option("rowTag", tag)
        .option("pathGlobFilter", "*.graphml")
        .option("ignoreSurroundingSpaces", "false")
    )
    return reader.xml(path).withColumn("_file", F.col("_metadata.file_path"))


def _keys(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Names of the attributes of ``target`` elements by their ids: one map per file."""
    keys = _elements(spark, path, "key", "_id string, _for string, `_attr.name` string")
    entries = F.collect_set(F.struct(F.col("_id"), F.col("`_attr.name`")))
    return keys.where((F.col("_for") == target) & F.col("_id").isNotNull()).groupBy("_file").agg(F.map_from_entries(entries).alias("_names"))


def _attributes(elements: DataFrame, keys: DataFrame, ids: list[str], columns: dict[str, str]) -> DataFrame:
    """Typed columns from the ``data`` children of each element; absent attributes are null."""
    # One small row per file: broadcast.
    named = elements.join(F.broadcast(keys), "_file", "left")

    def text_of(name: str) -> Column:
        return F.get(F.filter("data", lambda d: F.col("_names")[d["_key"]] == name), F.lit(0))["_VALUE"]

    wide = named.select(*ids, *[text_of(name).alias(name) for name in columns])
    out = [F.col(c) for c in ids]
    for name, dtype in columns.items():
        if dtype == "boolean":
            out.append(F.lower(name).isin("true", "1", "yes").alias(name))
        elif dtype == "string":
            out.append(F.col(name))
        elif dtype in ("int", "bigint"):
            out.append(_whole(name, dtype).alias(name))
        else:
            out.append(F.expr(f"try_cast(`{name}` AS {dtype})").alias(name))
    return wide.select(*out)


def _number_parallel(edges: DataFrame) -> DataFrame:
    """Give edges without an id the next free ``key`` among the edges between the same two nodes of their file."""
    same_ends = Window.partitionBy("_file", "u", "v")
    rank = F.row_number().over(same_ends.orderBy(F.col("key").asc_nulls_first(), "data"))
    free = F.coalesce(F.max("key").over(same_ends), F.lit(-1)) + rank
    return edges.withColumn("key", F.coalesce("key", free).cast("int"))


def read_graphml(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(nodes, edges)`` of every ``*.graphml`` file under ``path``.

    nodes: ``node_id, y, x, street_count, highway``; edges: ``u, v, key``
    and the edge attributes (``osmid, name, highway, oneway, maxspeed,
    length, geometry``), with list-valued attributes kept as their text.
    """
    nodes_raw = _elements(spark, path, "node", f"_id string, data {_DATA}").withColumn(
        "node_id", _whole("_id", "bigint")
    )
    nodes = _attributes(nodes_raw, _keys(spark, path, "node"), ["node_id"], NODE_COLUMNS)
    edges_raw = _elements(spark, path, "edge", f"_source string, _target string, _id string, data {_DATA}").select(
        "_file",
        _whole("_source", "bigint").alias("u"),
        _whole("_target", "bigint").alias("v"),
        _whole("_id", "int").alias("key"),
        "data",
    )
    edges = _attributes(_number_parallel(edges_raw), _keys(spark, path, "edge"), ["u", "v", "key"], EDGE_COLUMNS)
    return nodes, edges
