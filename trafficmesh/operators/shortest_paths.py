"""Least travel costs from one node to all others of a graph too large for one machine.

Nodes are cut into blocks of bounded size by their position, so most edges stay
within a block. Each round takes the blocks that got better costs from outside,
improves all their nodes at once, and sends costs along edges that leave them.
Rounds thus follow the number of block borders a path crosses, not its edges, and
end when nothing gets better: paths may have any length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficmesh.operators.joins import fits_broadcast
from trafficmesh.operators.numbering import dense_ordered_index
from trafficmesh.sources.tables import work_folder

BLOCK_NODES = 1 << 16
COSTS = "block bigint, node bigint, costs array<double>, arriving boolean"


def node_blocks(nodes: DataFrame, block_nodes: int = BLOCK_NODES) -> DataFrame:
    """Deal ``node`` (each once, with ``x`` and ``y``) to blocks of at most ``block_nodes`` near each other.

    Nodes are cut into strips by ``x`` and each strip into blocks by ``y``. Nodes
    without a position come first.
    """
    strip_nodes = max(block_nodes, int((nodes.count() * block_nodes) ** 0.5))
    by_x = dense_ordered_index(nodes, ["x", "node"], "_place")
    strips = by_x.withColumn("_strip", F.expr(f"_place div {strip_nodes}")).drop("_place")
    by_y = dense_ordered_index(strips, ["_strip", "y", "node"], "_place")
    return by_y.select("node", F.expr(f"_place div {block_nodes}").alias("block"))


def _relax(edges: pa.Table, known: pa.Table) -> pa.Table:
    """Improve one block's nodes and return those that got better, and what their edges bring to other blocks."""
    width = len(known.column("costs")[0])

    def matrix(table: pa.Table) -> np.ndarray:
        return table.column("costs").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)

    ids, places = np.unique(
        np.concatenate([known.column("node").to_numpy(), edges.column("u").to_numpy(), edges.column("v").to_numpy()]),
        return_inverse=True,
    )
    at, u, v = np.split(places, [known.num_rows, known.num_rows + edges.num_rows])
    arriving = known.column("arriving").to_numpy(zero_copy_only=False).astype(bool)
    values, steps = matrix(known), matrix(edges) if edges.num_rows else np.zeros((0, width))
    before = np.full((len(ids), width), np.inf)
    np.minimum.at(before, at[~arriving], values[~arriving])
    best = before.copy()
    np.minimum.at(best, at[arriving], values[arriving])

    # Edges by target, so that one pass takes the least of each target's edges.
    order = np.argsort(v, kind="stable")
    u, v, steps = u[order], v[order], steps[order]
    block = edges.column("block").to_numpy()[order]
    target_block = edges.column("v_block").to_numpy()[order]
    inside = block == target_block
    inner_u, inner_v, inner_steps = u[inside], v[inside], steps[inside]
    starts = np.flatnonzero(np.r_[True, inner_v[1:] != inner_v[:-1]]) if len(inner_v) else np.zeros(0, np.int64)
    targets = inner_v[starts]
    while len(starts):
        offered = np.minimum.reduceat(best[inner_u] + inner_steps, starts, axis=0)
        if not (offered < best[targets]).any():
            break
        best[targets] = np.minimum(best[targets], offered)

    better = (best < before).any(axis=1)
    leaving = np.flatnonzero(~inside & better[u])
    own = np.flatnonzero(better)
    own_block = known.column("block")[0].as_py()
    rows = np.concatenate([best[own], best[u[leaving]] + steps[leaving]])
    return pa.table(
        {
            "block": np.concatenate([np.full(len(own), own_block), target_block[leaving]]),
            "node": ids[np.concatenate([own, v[leaving]])],
            "costs": pa.ListArray.from_arrays(np.arange(0, rows.size + 1, width, dtype=np.int32), rows.ravel()),
            "arriving": np.arange(len(rows)) >= len(own),
        }
    )


def least_costs(edges: DataFrame, nodes: DataFrame, origin: int, width: int, block_nodes: int = BLOCK_NODES) -> DataFrame:
    """``node`` and ``costs``: the least cost from ``origin`` to every node it reaches, for ``width`` cost settings at once.

    ``edges`` lead one way, from ``u`` to ``v``, with an array ``costs`` of ``width``
    values of 0 or more (infinite: closed). ``nodes`` (``node, x, y``, each once)
    may lack ends of edges. Costs of nodes that cannot be reached under a
    setting are infinite; the origin always has a row.
    """
    spark, folder = edges.sparkSession, work_folder(edges.sparkSession, "shortest_paths")
    ends = edges.select(F.explode(F.array("u", "v")).alias("node")).union(spark.createDataFrame([(origin,)], "node bigint")).distinct()
    blocks = node_blocks(ends.join(nodes.select("node", "x", "y"), "node", "left"), block_nodes).checkpoint()
    placed = edges.select("u", "v", "costs").join(blocks.withColumnsRenamed({"node": "u"}), "u")
    placed = placed.join(blocks.withColumnsRenamed({"node": "v", "block": "v_block"}), "v")
    placed.select("block", "v_block", "u", "v", "costs").write.parquet(f"{folder}/edges")
    placed = spark.read.parquet(f"{folder}/edges")

    start = blocks.where(F.col("node") == origin).select("block", "node", F.array_repeat(F.lit(0.0), width).alias("costs"), F.lit(True).alias("arriving"))
    start.write.parquet(f"{folder}/costs/round=0")
    done = 0
    while True:
        found = spark.read.schema(f"{COSTS}, round int").parquet(f"{folder}/costs")
        waiting = found.where(F.col("arriving") & (F.col("round") == done)).select("block").distinct()
        if waiting.isEmpty():
            return found.groupBy("node").agg(
                F.array(*[F.min(F.col("costs")[i]) for i in range(width)]).alias("costs")
            )
        waiting = F.broadcast(waiting) if fits_broadcast(waiting) else waiting
        # Costs that arrived earlier were judged then; of them only what became a node's own cost counts.
        known = found.where(~F.col("arriving") | (F.col("round") == done)).drop("round").join(waiting, "block", "left_semi")
        pairs = placed.join(waiting, "block", "left_semi").groupBy("block").cogroup(known.groupBy("block"))
        done += 1
        pairs.applyInArrow(_relax, COSTS).write.parquet(f"{folder}/costs/round={done}")
