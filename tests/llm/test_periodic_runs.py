"""Periodic runs against plain search, on made-up words."""

import hashlib
import random

import pytest

from trafficmesh.llm.periodic_runs import collapse, find_runs, lyndon_ends, summarize_runs, word_runs


def plain_runs(words, min_words):
    """Every run, by comparing each word with the one a period further on."""
    found = set()
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_words, 2 * period):
                # A stretch with a smaller period of its own was found before.
                if not any(s == start and n == length for s, n, _ in found):
                    found.add((start, length, period))
            start = end + 1 if end > start else start + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def plain_lyndon_ends(letters):
    """The next place whose suffix is smaller."""
    size = len(letters)
    return [next((j for j in range(i + 1, size) if letters[j:] < letters[i:]), size) for i in range(size)]


def random_texts(count):
    draw = random.Random(11)
    for _ in range(count):
        size, kinds = draw.randrange(1, 50), draw.randrange(1, 5)
        yield [draw.randrange(kinds) for _ in range(size)]


def test_lyndon_words_end_at_the_next_smaller_suffix():
    for letters in random_texts(500):
        assert lyndon_ends(letters) == plain_lyndon_ends(letters)
        assert lyndon_ends(letters, descending=True) == plain_lyndon_ends([-letter for letter in letters])


@pytest.mark.parametrize("min_words", [2, 5, 12])
def test_runs_equal_plain_search(min_words):
    for letters in random_texts(500):
        words = [b"%d" % letter for letter in letters]
        runs = word_runs(words, min_words)
        want = plain_runs(words, min_words)
        assert [tuple(run) for run in runs.tolist()] == want
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert collapse(words, runs) == [w for i, w in enumerate(words) if i not in dropped]


def test_runs_of_documents(spark, odd_docs, odd_texts):
    found = find_runs(odd_docs)
    assert found.columns == [*odd_docs.columns, "runs", "collapsed_text"]
    rows = {row.doc_id: row for row in found.collect()}
    assert rows.keys() == odd_texts.keys()
    for doc_id, text in odd_texts.items():
        words = (text or "").encode().split()
        assert [tuple(run) for run in rows[doc_id].runs] == (plain_runs(words, 12) if len(words) < 1000 else [])
    # "same line" 40 times and one repeated word keep their first period only.
    assert rows[15].collapsed_text == "same line"
    assert rows[12].collapsed_text == "é🙂"
    assert rows[1].collapsed_text == rows[2].collapsed_text == ""


def test_summary_takes_the_longest_run_and_ties_by_place(spark, no_docs):
    # Made-up words: two runs of twelve words, then a repeated row without an id.
    text = "a b " * 6 + "x " + "c d e " * 4
    docs = spark.createDataFrame([(1, text), (None, "z " * 13), (None, "z " * 13), (2, "no runs")], "doc_id long, text string")
    rows = summarize_runs(docs).collect()
    first = next(row for row in rows if row.doc_id == 1)
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 0, 12, 2, 6000)
    assert first.runs_sha256 == hashlib.sha256(b"0,12,2\n13,12,3\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"a b x c d e").hexdigest()
    none = next(row for row in rows if row.doc_id == 2)
    assert (none.n_runs, none.start, none.exponent_milli) == (0, None, None)
    assert none.runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert [(row.start, row.length, row.period) for row in rows if row.doc_id is None] == [(0, 13, 1)] * 2
    assert summarize_runs(no_docs).count() == 0
