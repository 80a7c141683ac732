"""Stored snapshots cut into map tiles, so that a map loads only what is in view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Beyond this latitude the square web map ends.
MAX_LATITUDE = 85.0511287798066


def tile_x(lon: Column, zoom: int) -> Column:
    """Column of the web map's tiles at level ``zoom`` in which a longitude lies."""
    return F.floor((lon + 180) / 360 * (1 << zoom)).cast("int")


def tile_y(lat: Column, zoom: int) -> Column:
    """Row of tiles, counted from the north; latitudes off the map take its first or last row."""
    angle = F.radians(F.greatest(F.least(lat, F.lit(MAX_LATITUDE)), F.lit(-MAX_LATITUDE)))
    row = F.floor((1 - F.log(F.tan(angle) + 1 / F.cos(angle)) / F.pi()) / 2 * (1 << zoom))
    return F.greatest(F.least(row, F.lit((1 << zoom) - 1)), F.lit(0)).cast("int")


def split_into_tiles(snapshots: DataFrame, zoom: int) -> DataFrame:
    """One row per snapshot and tile with the features whose bounding box touches the tile, in stored order.

    ``snapshots`` holds one row per ``timestamp, vehicle_type, kpi_type``. A
    feature without coordinates belongs to no tile. No group is larger than
    the snapshot it comes from.
    """
    key = ["timestamp", "vehicle_type", "kpi_type"]
    each = snapshots.select(*key, F.posexplode("features").alias("_place", "_feature"))

    def side(pick, axis: int) -> Column:
        return pick(F.transform("_feature.geometry.coordinates", lambda point: F.get(point, F.lit(axis))))

    placed = each.select(
        *key,
        F.struct("_place", "_feature").alias("_item"),
        F.sequence(tile_x(side(F.array_min, 0), zoom), tile_x(side(F.array_max, 0), zoom)).alias("_xs"),
        F.sequence(tile_y(side(F.array_max, 1), zoom), tile_y(side(F.array_min, 1), zoom)).alias("_ys"),
    )
    tiled = placed.withColumn("x", F.explode("_xs")).withColumn("y", F.explode("_ys")).groupBy(*key, "x", "y")
    items = tiled.agg(F.sort_array(F.collect_list("_item")).alias("_items"))
    return items.select(*key, F.lit(zoom).alias("zoom"), "x", "y", F.col("_items._feature").alias("features"))
