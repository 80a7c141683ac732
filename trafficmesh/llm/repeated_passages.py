"""Removal of byte strings that occur more than once in a corpus.

Every byte covered by a string of ``length`` bytes that also starts anywhere
else is removed. The suffixes of all texts are compared by hashed tokens of
their leading bytes. Sampled splitters deal them to ranges, each range is
sorted on its own by multikey quicksort, and neighbours are compared, also
across the ends of ranges; equal suffixes may therefore fill many ranges.

Most suffixes need no row. Each window of ``length`` bytes has an anchor, the
place of the least hash near its start, so windows with one anchor form a run
with one row. A run whose string at the anchor is unique holds no repeated
window; one that is repeated as a whole is repeated everywhere. Only where
neighbours agree at the anchor and differ elsewhere are single windows compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trafficmesh.llm.byte_text import RangeHasher, text_chunks
from trafficmesh.llm.row_keys import with_row_key
from trafficmesh.operators.joins import fits_broadcast
from trafficmesh.sources.tables import read_table, work_folder

GRAM = 16
SUFFIXES = ["token", "next_token", "doc", "first", "last"]
SUFFIX_SCHEMA = "token long, next_token long, doc long, first long, last long"
REPEATED, DIFFERENT = 1, 2


def _reach(length: int) -> int:
    """How many places of a window can be its anchor: a power of two, about a third of the length."""
    return 1 << max(0, (length // 3).bit_length() - 1)


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int, hasher: RangeHasher) -> list[np.ndarray]:
    """Runs of windows with one anchor: hash at the anchor, hash of the whole run, text, first and last window."""
    reach = _reach(length)
    sums = hasher.sums(data)
    places = np.arange(max(0, len(data) - GRAM + 1))
    least = (hasher.hashes(sums, places, places + GRAM) >> np.uint64(32) << np.uint64(32)) | places.astype(np.uint64)
    step = 1
    while step < reach:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    sizes = np.maximum(np.diff(offsets) - length + 1, 0)
    text = np.repeat(np.arange(len(sizes)), sizes)
    windows = np.arange(len(text)) + np.repeat(offsets[:-1] - np.r_[0, np.cumsum(sizes)[:-1]], sizes)
    if not len(windows):
        return [np.zeros(0, np.int64)] * 5
    anchors = (least[windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    cuts = np.flatnonzero((np.diff(anchors) != 0) | (np.diff(text) != 0)) + 1
    starts, ends = np.r_[0, cuts], np.r_[cuts, len(windows)] - 1
    first, last, anchor = windows[starts], windows[ends], anchors[starts]
    core = hasher.hashes(sums, anchor, anchor + length - reach + 1)
    whole = hasher.hashes(sums, first, last + length)
    base = offsets[text[starts]]
    return [core.view(np.int64), whole.view(np.int64), text[starts], first - base, last - base]


def multikey_order(keys: list[np.ndarray]) -> np.ndarray:
    """Order of rows by several keys: quicksort on the first, then only the ties on the next."""
    order = np.argsort(keys[0])
    if len(keys) > 1 and len(order) > 1:
        ordered = keys[0][order]
        tied = np.r_[False, ordered[1:] == ordered[:-1]]
        tied[:-1] |= tied[1:]
        places = np.flatnonzero(tied)
        if len(places):
            # Ties keep their places; the number of the tie goes before the next key.
            tie = np.cumsum(np.r_[True, ordered[places][1:] != ordered[places][:-1]])
            rows = order[places]
            within = np.lexsort([key[rows] for key in keys[:0:-1]] + [tie])
            order[places] = rows[within]
    return order


def compare_neighbours(suffixes: DataFrame) -> DataFrame:
    """Suffixes that agree with a neighbour in sorted order, and how.

    ``repeated``: the neighbour has the same two tokens. ``different``: it has
    the same first token and another second one. A suffix may come twice.
    """
    flags = F.col("flags")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [batch for batch in batches if batch.num_rows]
        if not filled:
            return
        columns = [c.to_numpy() for c in pa.Table.from_batches(filled).columns]
        order = multikey_order(columns)
        columns = [c[order] for c in columns]
        same = columns[0][1:] == columns[0][:-1]
        both = same & (columns[1][1:] == columns[1][:-1])
        pair = both * REPEATED + (same & ~both) * DIFFERENT
        found = np.r_[0, pair] | np.r_[pair, 0]
        rows = np.flatnonzero(found)
        # The ends of the range go along, to be compared with the next range.
        rows = np.r_[rows, 0, len(order) - 1]
        side = np.r_[np.zeros(len(rows) - 2, np.int64), 1, 2]
        part = np.full(len(rows), TaskContext.get().partitionId())
        arrays = [*(c[rows] for c in columns), np.where(side > 0, 0, found[rows]), part, side]
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()) for a in arrays], [*SUFFIXES, "flags", "part", "side"])

    ranged = suffixes.repartitionByRange(*SUFFIXES[:4])
    folder = work_folder(suffixes.sparkSession, "suffixes")
    ranged.mapInArrow(compare, f"{SUFFIX_SCHEMA}, flags long, part long, side long").write.parquet(folder)
    found = suffixes.sparkSession.read.parquet(folder)
    # Two rows per range: the last of one and the first of the next are neighbours too.
    ends = found.where("side > 0")
    in_order = Window.orderBy("part", "side")

    def met(shift, side: int):
        other = F.when(shift("side").over(in_order) != side, F.struct(*[shift(c).over(in_order).alias(c) for c in SUFFIXES[:2]]))
        same = (other["token"] == F.col("token")) & (F.col("side") == side)
        return F.when(same, F.when(other["next_token"] == F.col("next_token"), REPEATED).otherwise(DIFFERENT)).otherwise(0)

    across = ends.select(*SUFFIXES, met(F.lag, 1).bitwiseOR(met(F.lead, 2)).alias("flags"))
    return (
        found.where("side = 0")
        .select(*SUFFIXES, "flags")
        .union(across)
        .where("flags > 0")
        .select(
            "doc", "first", "last",
            (flags.bitwiseAND(REPEATED) > 0).alias("repeated"), (flags.bitwiseAND(DIFFERENT) > 0).alias("different"),
        )
    )


def _suffix_runs(docs: DataFrame, length: int) -> DataFrame:
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for rows, data, offsets in text_chunks(batch.column(1)):
                core, whole, text, first, last = window_runs(data, offsets, length, hasher)
                arrays = [core, whole, ids[rows][text], first, last]
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()) for a in arrays], SUFFIXES)

    return docs.select("doc_id", "text").mapInArrow(runs, SUFFIX_SCHEMA)


def _single_windows(docs: DataFrame, length: int) -> DataFrame:
    """Each window of the runs in ``spans``, with one token for either half."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for batch in batches:
            ids, spans = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            for rows, data, offsets in text_chunks(batch.column(1)):
                sums, at, owners = hasher.sums(data), [], []
                for doc, start, runs in zip(ids[rows], offsets.tolist(), spans[rows], strict=False):
                    places = np.unique(np.concatenate([np.arange(s["first"], s["last"] + 1) for s in runs]))
                    at.append(places + start)
                    owners.append((doc, start, len(places)))
                at = np.concatenate(at)
                doc, start = (np.repeat([o[i] for o in owners], [o[2] for o in owners]) for i in range(2))
                halves = [
                    hasher.hashes(sums, at, at + length // 2), hasher.hashes(sums, at + length // 2, at + length)
                ]
                arrays = [*(h.view(np.int64) for h in halves), doc, at - start, at - start]
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()) for a in arrays], SUFFIXES)

    return docs.select("doc_id", "text", "spans").mapInArrow(windows, SUFFIX_SCHEMA)


def _spans_by_document(found: DataFrame) -> DataFrame:
    """Runs of each document in one array, no longer than its text."""
    return found.groupBy(F.col("doc").alias("doc_id")).agg(F.collect_set(F.struct("first", "last")).alias("spans"))


def find_repeated(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id`` and ``spans``: first and last start of windows of ``length`` bytes that occur elsewhere.

    Texts count as UTF-8 bytes; a null text is empty. Windows never reach
    across texts. ``doc_id`` must be a unique integer.
    """
    docs = docs.select("doc_id", "text")
    runs = compare_neighbours(_suffix_runs(docs, length))
    different = runs.where("different")
    unclear = _spans_by_document(different)
    # Two numbers a row: few enough rows can go to every task, and the texts stay where they are.
    unclear = F.broadcast(unclear) if fits_broadcast(different) else unclear
    windows = compare_neighbours(_single_windows(docs.join(unclear, "doc_id"), length))
    return _spans_by_document(runs.where("repeated").union(windows.where("repeated")))


def remove_repeated(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove from ``text`` every byte that a repeated string of ``length`` bytes covers.

    All columns of ``docs`` stay, but for any with the names added here:
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches) and
    ``kept_sha256``, the hash of what is left. Where a cut splits a character, ``text`` loses its other bytes too.
    A null text stays null and counts as empty. Every row is a text of its
    own, whether or not it has a ``doc_id`` or shares it.
    """
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept_sha256")
    keyed = with_row_key(docs)
    repeated = find_repeated(keyed.select(F.col("_row").alias("doc_id"), "text"), length)
    repeated = repeated.select(F.col("doc_id").alias("_row"), F.col("spans").alias("_repeated"))
    joined = keyed.join(repeated, "_row", "left").select(*[F.col(f"`{c}`") for c in docs.columns], "_repeated")
    place = docs.columns.index("text")
    counts = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    schema = StructType([*docs.schema.fields, *StructType.fromDDL(counts).fields])

    def cut(text: str | None, spans: list[dict] | None) -> tuple:
        data = (text or "").encode()
        if not spans:
            return text, len(data), 0, 0, hashlib.sha256(data).hexdigest()
        change = np.zeros(len(data) + 1, np.int64)
        np.add.at(change, [s["first"] for s in spans], 1)
        np.add.at(change, [s["last"] + length for s in spans], -1)
        gone = np.cumsum(change)[:-1] > 0
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        stretches = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
        return kept.decode(errors="ignore"), len(data), int(gone.sum()), stretches, hashlib.sha256(kept).hexdigest()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch.column(place).to_pylist(), batch.column(len(batch.columns) - 1).to_pylist()
            found = [list(c) for c in zip(*map(cut, texts, spans), strict=True)] or [[]] * 5
            columns = list(batch.columns[:-1])
            columns[place] = pa.array(found[0], pa.string())
            more = [pa.array(c, pa.int64()) for c in found[1:4]] + [pa.array(found[4], pa.string())]
            yield pa.RecordBatch.from_arrays([*columns, *more], schema.names)

    return joined.mapInArrow(remove, schema)


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of all ``documents`` without strings of 400 bytes that occur more than once.

    The remaining ``text`` comes last, after the counts and the hash.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return remove_repeated(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text")
