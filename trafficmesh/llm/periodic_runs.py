"""Stretches of a text in which the same words come round again and again.

A run is a stretch of words with a smallest period ``p`` that spans at least
two periods and that no neighbouring word continues. Its Lyndon roots are the
periods that are smaller than every rotation of themselves; each is the longest
Lyndon word at its place under one of two opposite orders of the words. The
first phase of Baier's suffix sorter, which groups suffixes by that Lyndon word,
therefore finds every root. How far a root's words repeat to both sides, its
longest common extensions, gives the run.

Texts are worked on one by one, where they are read: nothing is shuffled. The
two orders are only built over stretches in which every word lies in a passage
that occurs twice in the text, as all words of a run do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficmesh.llm.byte_text import BASE, mix

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
MIN_WORDS = 12


def lyndon_ends(letters: list[int], descending: bool = False) -> list[int]:
    """Where the longest Lyndon word at each place ends, by the grouping phase of Baier's suffix sorter.

    Suffixes start in one group per letter. Groups are settled from the
    greatest to the least: the suffix that stands before settled ones, with none
    between that is still open, takes on their words, so it moves to a new group right
    above its old one, the higher the more of them it takes. ``descending``
    turns the order of the letters round; the end of the text stays least.
    """
    size = len(letters)
    before, after = list(range(-1, size - 1)), list(range(1, size + 1))
    kinds = sorted(set(letters), reverse=descending)
    number = {letter: i for i, letter in enumerate(kinds)}
    group = [number[letter] for letter in letters]
    members: list[list[int]] = [[] for _ in kinds]
    for place, i in enumerate(group):
        members[i].append(place)
    below, above = list(range(-1, len(kinds) - 1)), list(range(1, len(kinds) + 1))
    above[-1] = top = -1
    current = len(kinds) - 1
    while current != top:
        taken: dict[int, int] = {}
        for place in sorted(p for p in members[current] if group[p] == current):
            left, right = before[place], after[place]
            if right < size:
                before[right] = left
            if left >= 0:
                after[left] = right
                taken[left] = taken.get(left, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for place, times in taken.items():
            moves.setdefault((-times, group[place]), []).append(place)
        for (_, old), places in sorted(moves.items()):
            new, over = len(members), above[old]
            members.append(places)
            below.append(old)
            above.append(over)
            above[old] = new
            if over >= 0:
                below[over] = new
            for place in places:
                group[place] = new
        current = below[current]
    return after


def _extend(sums: np.ndarray, powers: np.ndarray, left: np.ndarray, right: np.ndarray, forward: bool) -> np.ndarray:
    """How many words after (or before) the places ``left`` equal those after (before) ``right``."""
    size = len(sums) - 1
    reach = np.zeros(len(left), np.int64)
    most = size - right if forward else left
    step = 1 << max(0, int(most.max(initial=0)).bit_length() - 1)
    while step:
        longer = reach + step
        rows = np.flatnonzero(longer <= most)
        a, b, n = left[rows], right[rows], longer[rows]
        if forward:
            same = (sums[a + n] - sums[a]) * powers[b - a] == sums[b + n] - sums[b]
        else:
            same = (sums[a] - sums[a - n]) * powers[b - a] == sums[b] - sums[b - n]
        reach[rows[same]] += step
        step >>= 1
    return reach


def _runs_of_stretch(words: np.ndarray, min_words: int) -> np.ndarray:
    """Runs of a stretch of word numbers, as rows of start, length and period."""
    powers = np.cumprod(np.r_[np.uint64(1), np.full(len(words), BASE, np.uint64)])
    sums = np.r_[np.uint64(0), np.cumsum(mix(words.astype(np.uint64) + np.uint64(1)) * powers[:-1])]
    letters, places, found = words.tolist(), np.arange(len(words)), []
    for descending in (False, True):
        ends = np.array(lyndon_ends(letters, descending))
        left, right = places[ends < len(words)], ends[ends < len(words)]
        start = left - _extend(sums, powers, left, right, forward=False)
        end = right + _extend(sums, powers, left, right, forward=True)
        found.append(np.stack([start, end - start, right - left], axis=1))
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(min_words, 2 * runs[:, 2])]
    return np.unique(runs, axis=0)


def _repeating_stretches(words: np.ndarray, min_words: int) -> Iterator[tuple[int, int]]:
    """Stretches in which every word lies in a passage of half a run's least length that occurs twice in the text."""
    gram = (min_words + 1) // 2
    count = len(words) - gram + 1
    if count < 2:
        return
    hashes = np.zeros(count, np.uint64)
    for i in range(gram):
        hashes = hashes * np.uint64(BASE) + words[i : i + count].astype(np.uint64)
    order = np.argsort(hashes)
    equal = hashes[order][1:] == hashes[order][:-1]
    if not equal.any():
        return
    steps = np.zeros(len(words) + 1, np.int64)
    twice = order[np.r_[equal, False] | np.r_[False, equal]]
    steps[twice] += 1
    steps[twice + gram] -= 1
    inside = np.r_[False, np.cumsum(steps[:-1]) > 0, False]
    borders = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
    yield from ((a, b) for a, b in borders.tolist() if b - a >= min_words)


def word_runs(words: list[bytes], min_words: int = MIN_WORDS) -> np.ndarray:
    """All runs of at least ``min_words`` words: rows of start, length and period, in that order."""
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    found = [np.zeros((0, 3), np.int64)]
    for start, end in _repeating_stretches(ids, min_words):
        found.append(_runs_of_stretch(ids[start:end], min_words) + [start, 0, 0])
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that only repeat the first period of a run."""
    if not len(runs):
        return words
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0).tolist()]


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Add ``runs`` and ``collapsed_text`` to every document; its other columns stay, but for older ones of these names.

    ``runs`` lists start (word number from 0), length and period of every run of
    at least ``min_words`` words (2 or more), by start and then period.
    ``collapsed_text`` holds the text's words, joined by one space, without
    those that only repeat a run's first period. Words are what ASCII white
    space parts. A null text counts as empty: no runs, empty ``collapsed_text``.
    Rows are judged one by one, so repeated rows and ids make no difference.
    Word strings are compared by 64-bit hashes.
    """
    if min_words < 2:
        raise ValueError("a run spans at least two words")
    kept = [c for c in docs.columns if c not in ("runs", "collapsed_text")]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            runs, texts = [], []
            for text in batch.column("text").cast(pa.large_binary()):
                words = (text.as_py() or b"").split()
                rows = word_runs(words, min_words)
                runs.append([dict(zip(("start", "length", "period"), row)) for row in rows.tolist()])
                texts.append(b" ".join(collapse(words, rows)).decode())
            columns = [batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(runs, kind), pa.array(texts, pa.string())], [*kept, "runs", "collapsed_text"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(kept).schema)
    return docs.mapInArrow(search, f"{fields}, runs {RUNS}, collapsed_text string")


def summarize_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per document: number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller
    period; without any, ``start``, ``length``, ``period`` and
    ``exponent_milli`` (periods in the run, in thousandths) are null.
    """
    found = find_runs(docs.select("doc_id", "text"), min_words)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period, r.alias("run")))).run
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )
