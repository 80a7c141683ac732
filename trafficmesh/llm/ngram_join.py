"""Groups of documents whose sets of word n-grams are nearly equal.

Two sets link when their Jaccard similarity reaches a threshold. The search is
exact, and equal sets count as one:

1. N-grams have one global order, by hash, which is cut into fragments. Sets
   that link differ in few n-grams, so they agree on many whole fragments. A set
   with too few fragments that occur elsewhere links with nothing and is left.
2. The n-grams of the other sets are counted. Sets that link have one of their
   rarest n-grams in common; those that share one form a list. Passages that
   many documents share are frequent, so they make no lists.
3. Within lists, the overlap of each pair is counted fragment by fragment and
   summed, and only one link per newly connected set leaves the task.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficmesh.llm.byte_text import BASE, RangeHasher, mix, text_chunks
from trafficmesh.llm.components import connected_components
from trafficmesh.llm.shuffle_files import release_shuffles
from trafficmesh.operators.joins import sized_join
from trafficmesh.sources.tables import checkpoint_root, read_table

BLOCK = 4096  # sets of one list that a task compares at a time
COUNT_FRAGMENTS = 8

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLANK = np.isin(np.arange(256), [32, *range(9, 14)])


def word_hashes(hasher: RangeHasher, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-cased word, and the first word of each text (one entry more than texts)."""
    blank, edge = BLANK[data], np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    after, before = edge.copy(), edge
    after[1:] |= blank
    before[:-1] |= blank
    starts = np.flatnonzero(~blank & after[:-1])
    ends = np.flatnonzero(~blank & before[1:]) + 1
    return hasher.hashes(hasher.sums(LOWER[data]), starts, ends), np.searchsorted(starts, offsets)


def ngram_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; fewer than n words are one n-gram, no words none."""
    hasher = RangeHasher()
    factors = [np.uint64(pow(BASE, 7 * i + 3, 1 << 64)) for i in range(n)]
    for _, data, offsets in text_chunks(column):
        words, first = word_hashes(hasher, data, offsets)
        padded = np.concatenate([words, np.zeros(n, np.uint64)])
        grams = np.zeros(len(words), np.uint64)
        for i, factor in enumerate(factors):
            grams += padded[i : i + len(words)] * factor
        grams = mix(grams)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if 0 < b - a < n:
                yield mix(np.sum(words[a:b] * np.array(factors[: b - a]), keepdims=True))
            else:
                yield np.unique(grams[a : max(a, b - n + 1)])


def set_id(grams: np.ndarray) -> int:
    """A signed 64-bit number that stands for the whole set."""
    return int(mix(np.sum(mix(grams), keepdims=True) + np.uint64(len(grams))).view(np.int64)[0])


def fragments(grams: np.ndarray, threshold: float) -> Iterator[tuple[int, int, int, np.ndarray, np.ndarray]]:
    """The set cut into fragments, once for each class of sizes that it takes part in.

    Sets are classed by size in powers of two, and each also takes part in the
    class of the smallest set it can link with. Yields the class, the most
    n-grams in which a linked pair of the class differs, the number of
    fragments (greater than that), those that are filled, and their starts.
    """
    n = len(grams)
    for size_class in {n.bit_length(), max(1, math.ceil(threshold * n - 1e-9)).bit_length()}:
        differ = int((1 - threshold) / threshold * ((1 << size_class) - 1) + 1e-9)
        count = differ + 1 if differ == 0 else differ + 2 + differ // 8
        place = ((grams >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        filled, starts = np.unique(place, return_index=True)
        yield size_class, differ, count, filled, starts


def fragment_keys(grams: np.ndarray, threshold: float) -> np.ndarray:
    """One key per fragment of the set; sets that link have at least one key in common.

    Of more fragments than n-grams in which a pair differs, one is equal in
    both. Where so many fragments are empty that only these might be equal,
    the empty ones have keys too.
    """
    keys = []
    for size_class, differ, count, filled, starts in fragments(grams, threshold):
        salt = np.uint64(size_class << 32)
        keys.append(mix(np.add.reduceat(mix(grams + salt), starts) + filled))
        if len(filled) <= differ:
            keys.append(mix(np.setdiff1d(np.arange(count, dtype=np.uint64), filled) + salt))
    return np.concatenate(keys)


def least_common(grams: np.ndarray, threshold: float) -> int:
    """The least number of keys that the set has in common with any set it links with.

    Each n-gram in which two sets differ changes one fragment at most; a set
    of n links only with sets that differ from it in (1 - t) / t * n or fewer.
    """
    own = int((1 - threshold) / threshold * len(grams) + 1e-9)
    return min(max(len(filled), differ + 1) - min(own, differ) for _, differ, _, filled, _ in fragments(grams, threshold))


def _sets(docs: DataFrame, n: int, threshold: float) -> DataFrame:
    """``doc_id``, size, number and least common keys of every document's set; without words the last two are null."""
    schema = "doc_id long, n_shingles long, set_id long, least_common long"

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (len(g), set_id(g), least_common(g, threshold)) if len(g) else (0, None, None)
                for g in ngram_sets(batch.column(1), n)
            ]
            columns = [pa.array([f[i] for f in found], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_shingles", "set_id", "least_common"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sizes, schema)


def _keys(docs: DataFrame, n: int, threshold: float) -> DataFrame:
    """``key`` and ``set_id`` for each fragment; a task emits equal sets once."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found, ids = [], []
            for grams in ngram_sets(batch.column(0), n):
                if len(grams) and (number := set_id(grams)) not in seen:
                    seen.add(number)
                    found.append(fragment_keys(grams, threshold))
                    ids.append(np.full(len(found[-1]), number, np.int64))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(ids))], ["key", "set_id"]
                )

    return docs.select("text").mapInArrow(keys, "key long, set_id long")


def _common_keys(keys: DataFrame) -> DataFrame:
    """``set_id`` and the number of its keys (``common``) that another set has too."""

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros((2, 0), np.int64)  # the last row seen, which the next batch decides on
        tied = False  # whether a row before it has its key
        for batch in itertools.chain(batches, [None]):
            rows = last
            if batch is not None:
                new = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(2)])
                rows = np.concatenate([last, new], axis=1)
                rows = rows[:, np.r_[True, (rows[:, 1:] != rows[:, :-1]).any(axis=0)]] if rows.shape[1] else rows
            if not rows.shape[1]:
                continue
            same = rows[0, 1:] == rows[0, :-1]
            shared = np.r_[tied, same] | np.r_[same, False]
            if batch is not None:
                last, tied = rows[:, -1:], bool(shared[-1])
                rows, shared = rows[:, :-1], shared[:-1]
            ids, counts = np.unique(rows[1, shared], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts.astype(np.int64))], ["set_id", "common"])

    ordered = keys.repartition("key").sortWithinPartitions("key", "set_id")
    found = ordered.mapInArrow(common, "set_id long, common long")
    return found.groupBy("set_id").agg(F.sum("common").alias("common"))


def _rare_grams(sets: DataFrame, threshold: float) -> DataFrame:
    """``key`` and ``set_id``: the rarest n-grams of each set, as many as make linked sets share one.

    A set of n shares at least t * n n-grams with any set it links with, so
    its first n - ceil(t * n) + 1 in an order common to all sets hold one of
    them, and so do the other's. Those found in one set only come first in the
    order; they are counted, not kept.
    """
    each = sets.select("set_id", F.size("grams").alias("n"), F.explode("grams").alias("key"))
    shared = each.groupBy("key").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    # The grams of one set are bounded by its text.
    ranked = (
        each.join(shared, "key")
        .groupBy("set_id", "n")
        .agg(F.sort_array(F.collect_set(F.struct("held", "key"))).alias("grams"))
    )
    first = F.size("grams") - F.ceil(F.lit(threshold) * F.col("n") - 1e-9) + 1
    return (
        ranked.withColumn("first", first.cast("int"))
        .where("first > 0")
        .select(F.explode(F.slice("grams", F.lit(1), F.col("first"))).alias("gram"), "set_id")
        .select("gram.key", "set_id")
    )


def _lists(keys: DataFrame) -> DataFrame:
    """Members of every list with at least two sets: ``list``, ``block``, ``set_id``, and its ``least`` member.

    Lists longer than a block are cut, and the last row of such a list holds
    the number of its blocks (``set_id`` is null there). Lists with the same
    members have the same number.
    """

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        rest = np.zeros((2, 0), np.int64)
        open_key, blocks, least = None, 0, 0

        def rows(number: int, block: int, members: np.ndarray) -> tuple:
            first = least if blocks else members[0]  # members are in order
            return np.full(len(members), number), np.full(len(members), block), members, np.full(len(members), first)

        def close(members: np.ndarray, key: int) -> Iterator[tuple]:
            if blocks:
                if len(members):
                    yield *rows(key, blocks, members), None
                yield np.array([key]), np.array([blocks + bool(len(members))]), np.zeros(1, np.int64), np.array([least]), True
            elif len(members) > 1:
                number = set_id(members.view(np.uint64))
                if number not in seen:
                    if len(seen) > 1_000_000:
                        seen.clear()
                    seen.add(number)
                    yield *rows(number, 0, members), None

        def as_batch(parts: list[tuple]) -> pa.RecordBatch:
            ends = np.concatenate([np.full(len(p[0]), p[4] is not None) for p in parts])
            arrays = [np.concatenate([p[i] for p in parts]) for i in range(4)]
            return pa.RecordBatch.from_arrays(
                [pa.array(a, mask=ends if i == 2 else None) for i, a in enumerate(arrays)], ["list", "block", "set_id", "least"]
            )

        for batch in batches:
            data = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(2)])
            data = np.concatenate([rest, data], axis=1)
            data = data[:, np.r_[True, (data[:, 1:] != data[:, :-1]).any(axis=0)]] if data.shape[1] else data
            cuts = np.flatnonzero(data[0, 1:] != data[0, :-1]) + 1
            parts = []
            at = 0
            if len(cuts):
                # Lists of one set are the most and need no look; a list left open by earlier blocks does.
                sizes = np.diff(np.r_[0, cuts])
                for i in np.flatnonzero((sizes > 1) | (np.arange(len(sizes)) == 0)):
                    start = cuts[i] - sizes[i]
                    key = int(data[0, start])
                    if key != open_key:
                        blocks = 0
                    parts += close(data[1, start : cuts[i]], key)
                    blocks = 0
                at = cuts[-1]
                open_key = None
            rest = data[:, at:]
            while rest.shape[1] > BLOCK:
                open_key = int(rest[0, 0])
                least = least if blocks else int(rest[1, 0])
                parts.append((*rows(open_key, blocks, rest[1, :BLOCK]), None))
                blocks += 1
                rest = rest[:, BLOCK:]
            if parts:
                yield as_batch(parts)
        if rest.shape[1] and (parts := list(close(rest[1], int(rest[0, 0])))):
            yield as_batch(parts)

    ordered = keys.repartition("key").sortWithinPartitions("key", "set_id")
    return ordered.mapInArrow(lists, "list long, block long, set_id long, least long")


def link_sets(ids: np.ndarray, sets: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """Links that connect whatever the threshold connects among ``sets``, at most one per set.

    Every pair is compared unless earlier links already connect it.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    grams, token = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(token, kind="stable")
    holders, first = owner[order], np.r_[0, np.cumsum(np.bincount(token))]
    # The global order of n-grams in fragments: partial overlaps are counted in each and summed.
    cuts = np.searchsorted(grams, np.arange(1, COUNT_FRAGMENTS, dtype=np.uint64) << np.uint64(61))
    tokens = np.split(token, np.cumsum(sizes)[:-1])
    group, links = np.arange(len(sets)), []
    for i in range(len(sets) - 1):
        if (group[i + 1 :] == group[i]).all():
            continue
        overlap = np.zeros(len(sets), np.int64)
        for part in np.split(tokens[i], np.searchsorted(tokens[i], cuts)):
            if len(part):
                held = np.concatenate([holders[first[t] : first[t + 1]] for t in part])
                overlap += np.bincount(held, minlength=len(sets))
        near = overlap >= threshold * (sizes + sizes[i] - overlap) - 1e-9
        near[: i + 1] = False
        for j in np.flatnonzero(near):
            if group[j] != group[i]:
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def _links(members: DataFrame, threshold: float) -> DataFrame:
    """Links between the sets of each list; ``members`` has ``list``, ``x``, ``y``, ``set_id`` and ``grams``."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets = None, [], []

        def close() -> Iterator[pa.RecordBatch]:
            if len(ids) > 1 and (found := link_sets(np.array(ids), sets, threshold)):
                a, b = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            grams = batch.column(4)
            values, offsets = grams.values.to_numpy().view(np.uint64), grams.offsets.to_numpy()
            rows = zip(*[batch.column(i).to_pylist() for i in range(4)], strict=True)
            for i, (number, x, y, one) in enumerate(rows):
                if (number, x, y) != key:
                    yield from close()
                    key, ids, sets = (number, x, y), [], []
                ids.append(one)
                sets.append(values[offsets[i] : offsets[i + 1]].copy())
        yield from close()

    ordered = members.repartition("list", "x", "y").sortWithinPartitions("list", "x", "y", "set_id")
    return ordered.select("list", "x", "y", "set_id", "grams").mapInArrow(links, "a long, b long")


def _grams(docs: DataFrame, n: int) -> DataFrame:
    """The n-grams of the texts whose set has the number in ``set_id``."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = zip(batch.column(0).to_pylist(), ngram_sets(batch.column(1), n), strict=True)
            found = [(number, g.view(np.int64)) for number, g in wanted if set_id(g) == number]
            sets = pa.array([g for _, g in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()), sets], ["set_id", "grams"])

    return docs.select("set_id", "text").mapInArrow(grams, "set_id long, grams array<long>")


def group_near_duplicates(docs: DataFrame, n: int = 5, threshold: float = 0.8) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``: the least id that links lead to, its own included.

    Words are lower-cased (A-Z) and end at ASCII white space. A text with
    fewer than ``n`` words is one n-gram; without words, or null, it links
    with nothing. A row without an id takes the component of the group that its
    text belongs to, or null.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = _sets(docs, n, threshold).checkpoint()
    firsts = sets.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("least_common").alias("least_common")
    )
    common = _common_keys(_keys(docs, n, threshold))
    needed = firsts.join(common, "set_id").where("common >= least_common").select("set_id", "doc_id").checkpoint()
    # Each step shuffles about as much as the texts hold; the last one's files are of no more use.
    del common
    release_shuffles(docs.sparkSession)
    grams = _grams(sized_join(docs, needed, ["doc_id"]), n).checkpoint()
    lists = _lists(_rare_grams(grams, threshold)).distinct().checkpoint()
    release_shuffles(docs.sparkSession)
    members = lists.where("set_id is not null")
    # Lists overlap: sets that lists connect are compared together, each in one place, if a task can hold them.
    ties = members.select(F.col("set_id").alias("a"), F.col("least").alias("b"))
    areas = members.select("set_id").distinct().join(
        connected_components(ties).withColumnRenamed("node", "set_id"), "set_id", "left"
    ).select("set_id", F.coalesce("component", "set_id").alias("area"))
    wide = areas.groupBy("area").count().where(F.col("count") > BLOCK).select("area")
    together = areas.join(wide, "area", "left_anti").select(
        F.col("area").alias("list"), F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"), "set_id"
    )
    # Elsewhere every list is compared by itself, long ones by pairs of blocks; thousands of rows share one row of cut.
    cut = lists.where("set_id is null").select("list", F.col("block").alias("blocks"))
    others = F.sequence(F.lit(0).cast("long"), F.coalesce(F.col("blocks") - 1, F.lit(0)))
    apart = (
        members.join(areas.join(wide, "area", "left_semi").select("set_id"), "set_id", "left_semi")
        .join(F.broadcast(cut), "list", "left")
        .select("list", "block", "set_id", F.explode(others).alias("other"))
        .select("list", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "set_id")
    )
    groups = connected_components(_links(together.union(apart).join(grams, "set_id"), threshold))
    # The least document of each group of sets; sets without links keep their own.
    placed = firsts.join(groups, F.col("set_id") == F.col("node"), "left").select(
        "set_id", F.coalesce("component", "set_id").alias("group"), "doc_id"
    )
    least = placed.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    found = placed.join(least, "group").select("set_id", "component_id")
    return sets.join(found, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def join_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of all ``documents`` that share nine tenths of their three-word shingles."""
    return group_near_duplicates(read_table(spark, root, "documents"), n=3, threshold=0.9)
