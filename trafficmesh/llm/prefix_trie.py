"""The tree of conversation openings, and what encoding each shared opening once would save.

Conversations that start with the same turns share a path from the root, which
stands for no turns at all. Sums over subtrees come from a tour that enters and
leaves every node once: each of these two arcs names the arc after it, the
tour's list is ranked by pointer jumping, and running totals along the ranks
give any subtree as the difference between its two arcs.

No step gathers a conversation, the children of a node or the tour in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficmesh.operators.joins import sized_join
from trafficmesh.operators.numbering import dense_ordered_index
from trafficmesh.sources.tables import work_folder

BLOCK = 1 << 20
ROOT = ""
SUM = "decimal(38,0)"


def running_totals(rows: DataFrame, values: dict[str, Column], group: Sequence[str] = (), block: int = BLOCK) -> DataFrame:
    """Add columns ``values``, each summed over the rows of a row's group up to and including it.

    ``place`` numbers all rows from 0 without gaps, and rows of a group follow
    each other. Totals are built in blocks of places. A group that goes on in
    the next block carries its total over: at most one row per block, which
    is broadcast.
    """
    rows = rows.withColumn("_block", F.expr(f"place div {int(block)}"))
    within = Window.partitionBy(*group, "_block").orderBy("place")
    totals = rows.withColumns({name: F.sum(value).over(within) for name, value in values.items()})
    earlier = Window.partitionBy(*group).orderBy("_block")
    carried = totals.where(F.col("place") % block == block - 1).select(
        *[F.col(c).alias(f"_of_{c}") for c in group],
        (F.col("_block") + 1).alias("_into"),
        *[F.sum(name).over(earlier).alias(f"_carried_{name}") for name in values],
    )
    match = F.col("_block") == F.col("_into")
    for c in group:
        match &= F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    added = {name: F.col(name) + F.coalesce(f"_carried_{name}", F.lit(0)) for name in values}
    joined = totals.join(F.broadcast(carried), match, "left").withColumns(added)
    return joined.drop("_block", "_into", *[f"_of_{c}" for c in group], *[f"_carried_{name}" for name in values])


def number_turns(turns: DataFrame, block: int = BLOCK) -> DataFrame:
    """``conv_id, role, text`` with ``position``, the turn's number from 0 in its conversation, and ``place`` among all rows.

    Turns are ordered by ``turn``, null first, and those of one number by role
    and text. Null roles and texts become empty.
    """
    plain = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    placed = dense_ordered_index(plain, ["conv_id", "turn", "role", "text"], "place")
    counted = running_totals(placed.drop("turn"), {"position": F.lit(1).cast("long")}, ["conv_id"], block)
    return counted.withColumn("position", F.col("position") - 1)


def _openings(turns: DataFrame, block: int) -> DataFrame:
    """One row per turn: the opening that ends with it (``key``) and the one before (``parent``).

    An opening is known by its length and two sums over hashes of its turns,
    each hashed together with its position.
    """
    hashed = number_turns(turns, block).select(
        "conv_id",
        "place",
        (F.col("position") + 1).alias("depth"),
        F.octet_length("text").cast("long").alias("bytes"),
        *[F.xxhash64(F.lit(seed), "position", "role", "text").cast(SUM).alias(f"_turn_{seed}") for seed in (1, 2)],
    )
    summed = running_totals(hashed, {f"_sum_{s}": F.col(f"_turn_{s}") for s in (1, 2)}, ["conv_id"], block)
    before = [F.col(f"_sum_{s}") - F.col(f"_turn_{s}") for s in (1, 2)]
    return summed.select(
        "conv_id",
        "depth",
        "bytes",
        F.md5(F.concat_ws(",", "depth", "_sum_1", "_sum_2").cast("binary")).alias("key"),
        F.when(F.col("depth") == 1, F.lit(ROOT))
        .otherwise(F.md5(F.concat_ws(",", F.col("depth") - 1, *before).cast("binary")))
        .alias("parent"),
    )


def rank_list(links: DataFrame, size: int) -> DataFrame:
    """``arc`` and its ``place`` from 0 in a list of ``size`` arcs; in ``links`` each names the ``next``, the last itself.

    Pointer jumping: in each round every arc skips to where its next one
    points, so the number of rounds grows with the logarithm of the size. Arcs
    that have reached the end wait under keys of their own, as one key for all
    of them would end up in one task.
    """
    jumps = links.select("arc", F.when(F.col("arc") != F.col("next"), F.col("next")).alias("next"))
    jumps = jumps.withColumn("steps", F.col("next").isNotNull().cast("long"))
    spark, folder = links.sparkSession, work_folder(links.sparkSession, "list_ranking")
    for i in range(max(1, (size - 1).bit_length())):
        onward = jumps.select(F.col("arc").alias("_arc"), F.col("next").alias("_next"), F.col("steps").alias("_steps"))
        onto = F.coalesce("next", -1 - F.col("arc"))
        steps = F.col("steps") + F.coalesce("_steps", F.lit(0))
        jumps = jumps.join(onward, onto == F.col("_arc"), "left").select("arc", F.col("_next").alias("next"), steps.alias("steps"))
        # Written and read again: a checkpoint would keep the size estimated for the join, the square of the last one.
        jumps.write.parquet(f"{folder}/{i}")
        jumps = spark.read.parquet(f"{folder}/{i}")
    return jumps.select("arc", (size - 1 - F.col("steps")).alias("place"))


def tour_links(nodes: DataFrame) -> DataFrame:
    """The tour as ``arc`` and ``next``: arc ``2 * node`` enters a node, ``2 * node + 1`` leaves it.

    ``nodes`` holds ``node``, numbered so that the root is 0 and children of one
    parent follow each other, and their ``first`` and ``last`` child (null: none).
    """
    enter, leave = F.col("node") * 2, F.col("node") * 2 + 1
    inward = nodes.select(enter.alias("arc"), F.coalesce(F.col("first") * 2, leave).alias("next"), F.lit(1).alias("rank"))
    upward = nodes.where("last is not null").select((F.col("last") * 2 + 1).alias("arc"), leave.alias("next"), F.lit(1).alias("rank"))
    # Holds unless the node is its parent's last child; that link has the higher rank.
    onward = nodes.select(leave.alias("arc"), F.when(F.col("node") == 0, leave).otherwise(enter + 2).alias("next"), F.lit(0).alias("rank"))
    links = inward.union(upward).union(onward)
    return links.groupBy("arc").agg(F.max_by("next", "rank").alias("next"))


def subtree_sums(nodes: DataFrame, values: Sequence[str], block: int = BLOCK) -> DataFrame:
    """``node`` and the sums of ``values`` over each node's subtree, itself included; see ``tour_links`` for ``nodes``."""
    ranked = rank_list(tour_links(nodes).checkpoint(), 2 * nodes.count())
    arcs = ranked.withColumn("node", F.expr("arc div 2")).join(nodes.select("node", *values), "node")
    entered = {name: F.when(F.col("arc") % 2 == 0, F.col(name)).otherwise(0) for name in values}
    totals = running_totals(arcs.withColumns(entered), {f"_total_{name}": F.col(name) for name in values}, block=block)
    before = {name: F.col(f"_total_{name}") - F.col(name) for name in values}
    return totals.groupBy("node").agg(*[(F.max(before[name]) - F.min(before[name])).alias(name) for name in values])


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree of openings, and the node at which each conversation ends.

    Nodes: ``key``, ``depth`` (turns in the opening), ``conv_id`` (least
    conversation that starts with it), ``parent_conv_id`` (the same of the
    parent; null at the root), ``n_convs``, ``n_children``, and over its subtree
    ``n_leaves`` and ``saved_bytes``: bytes of text that need no second encoding.
    Ends: ``conv_id`` and ``key``.

    ``conversations`` (``conv_id``) may name conversations without turns. Order of
    turns, ties and nulls: see ``number_turns``. Repeated rows are turns of their own.
    Rows without ``conv_id`` make up one conversation, without an id. No
    conversations, no nodes. Other columns are not looked at.
    """
    openings = _openings(turns, block).checkpoint()
    last = openings.groupBy("conv_id").agg(F.max_by("key", "depth").alias("key"))
    if conversations is not None:
        silent = conversations.select("conv_id", F.lit(ROOT).alias("key"))
        last = last.union(silent).groupBy("conv_id").agg(F.max("key").alias("key"))
    ends = last.checkpoint()
    root = ends.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("bytes"), F.lit(ROOT).alias("key"), F.lit(None).cast("string").alias("parent"))
    nodes = openings.union(root).groupBy("key").agg(
        F.min("parent").alias("parent"),
        F.min("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        ((F.count(F.lit(1)) - 1) * F.min("bytes")).alias("saved_bytes"),
    )
    nodes = dense_ordered_index(nodes, ["parent", "key"], "node")
    children = nodes.groupBy(F.col("parent").alias("key")).agg(
        F.min("node").alias("first"), F.max("node").alias("last"), F.count(F.lit(1)).alias("n_children")
    )
    nodes = nodes.join(children, "key", "left").withColumn("n_leaves", F.when(F.col("first").isNull(), 1).otherwise(0).cast("long"))
    nodes = nodes.checkpoint()
    sums = subtree_sums(nodes, ["n_leaves", "saved_bytes"], block)
    parents = nodes.where("first is not null").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = sized_join(nodes.drop("n_leaves", "saved_bytes"), parents, ["parent"], "left").join(sums, "node")
    return whole.select(
        "key", "depth", "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_bytes"
    ), ends


def digest_members(ends: DataFrame) -> DataFrame:
    """``key`` and the SHA-256 of its conversations' ids, ascending and joined by commas.

    Ids pass through in sorted order and are never held together, however many end at one node.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for next_key, conv_id in zip(batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()):
                if next_key != key:
                    if key is not None:
                        done.append((key, state.hexdigest()))
                    key, state = next_key, hashlib.sha256(str(conv_id).encode())
                else:
                    state.update(f",{conv_id}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in (zip(*done) if done else ((), ()))], ["key", "ends_sha256"])
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([state.hexdigest()])], ["key", "ends_sha256"])

    ordered = ends.where("conv_id is not null").repartition("key").sortWithinPartitions("key", "conv_id")
    return ordered.mapInArrow(digest, "key string, ends_sha256 string")


def summarize_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """One row per node of the tree of openings, with a digest of the conversations that end there; see ``build_trie``."""
    nodes, ends = build_trie(turns, conversations, block)
    return nodes.join(digest_members(ends), "key", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
