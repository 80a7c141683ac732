"""Quality rules, fingerprints, the external shuffle and tool calls against plain Python."""

import hashlib
import hashlib
import json
import math
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.conftest import running_text
from trafficmesh.llm import external_shuffle, quality_rules, syncmers, tool_calls


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    return (
        len(words),
        sum(map(len, words)),
        sum(text.count(c) for c in "#*$%&|<>"),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_counts_equal_plain_ones(odd_docs, odd_texts):
    rows = quality_rules.measure(odd_docs).collect()
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r["doc_id"]: tuple(r[c] for c in columns) for r in rows} == {i: plain_counts(t) for i, t in odd_texts.items()}


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10, 0.05), (3, 100, 0.05), (40, 1000, 0.05), (7, 2000, 0.01)]
    for k, n, rate in cases:
        expected = sum(math.comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(k + 1))
        found = spark.range(1).select(quality_rules.binomial_tail(F.lit(k), F.lit(n), rate)).first()[0]
        assert math.isclose(found, expected, rel_tol=1e-9)


def test_cutoffs_need_enough_labels_and_spare_good_documents(spark):
    """3,000 good texts without symbols and 300 bad ones full of them; a second language has 20 labels."""
    fields = "doc_id long, text string, lang string"
    good, bad = running_text(1, 30), "## $$ ** %% && " * 6
    docs = spark.createDataFrame(
        [(i, good if i % 11 else bad, "en") for i in range(3300)] + [(10_000 + i, bad, "de") for i in range(20)], fields
    )
    labels = docs.select("doc_id", F.when(F.col("text") == good, 1).otherwise(0).alias("quality"))
    measures = quality_rules.measure(docs)
    cutoffs = {r["stratum"]: r for r in quality_rules.select_cutoffs(measures, labels).collect()}
    assert set(cutoffs) == {"en"} and cutoffs["en"]["symbol_rate_cutoff"] is not None
    judged = quality_rules.apply_rules(measures, quality_rules.select_cutoffs(measures, labels))
    kept = {(r["stratum"], r["symbols"]): r["n"] for r in judged.where("kept").groupBy("stratum", (F.col("n_symbols") > 0).alias("symbols")).agg(F.count("*").alias("n")).collect()}
    assert kept.get(("en", False)) == 3000 and ("en", True) not in kept


def test_fingerprints_and_edited_texts(odd_docs, odd_texts):
    rows = {r["doc_id"]: r for r in syncmers.compare_with_edits(odd_docs).collect()}
    assert rows.keys() == odd_texts.keys()
    ids = sorted(odd_texts, reverse=True)
    for i, after in zip(ids, ids[1:] + ids[:1], strict=True):
        text, other = odd_texts[i] or "", odd_texts[after] or ""
        take = len(text) // 3
        edited = text[: len(text) - take] + other[:take]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i]["near_next"] <= 1
    assert rows[7]["anchors"] == rows[8]["anchors"] and rows[8]["near_next"] == 1.0
    assert rows[9]["near_next"] > 0.9 and rows[14]["near_edited"] > 0.3 > rows[14]["near_next"]


def test_short_texts_with_other_words_are_not_alike(spark):
    """Pairs of made-up texts of five and six words; some have no run that is an anchor."""
    rows = [(i, running_text(2 * i, 5 + i % 2), running_text(2 * i + 1, 5 + i % 2)) for i in range(60)]
    texts = spark.createDataFrame(rows, "id long, a string, b string")
    marked = syncmers.with_anchors(syncmers.with_anchors(texts, "a", "x"), "b", "y")
    found = syncmers.with_likeness(marked, "x", "y", "near").collect()
    assert all(r["x"] and r["y"] and r["near"] == 0 for r in found)


def test_likeness_counts_all_anchors(spark):
    """Two long made-up texts share one passage, whose anchors need not be among those with the smallest hashes."""
    shared = running_text(50, 60)
    rows = [(i, f"{running_text(100 + i, 4000)} {shared}", f"{running_text(200 + i, 4000)} {shared}") for i in range(8)]
    texts = spark.createDataFrame(rows, "id long, a string, b string")
    marked = syncmers.with_anchors(syncmers.with_anchors(texts, "a", "x"), "b", "y")
    assert all(0.003 < r["near"] < 0.02 for r in syncmers.with_likeness(marked, "x", "y", "near").collect())


def test_fingerprints_of_no_documents_and_of_repeated_rows(odd_docs, no_docs):
    assert syncmers.compare_with_edits(no_docs).count() == 0
    assert syncmers.compare_with_edits(odd_docs.union(odd_docs)).count() == 2 * odd_docs.count()


def test_shards_hold_every_record_once(spark, odd_docs, odd_texts, tmp_path):
    twice = odd_docs.union(odd_docs.withColumn("doc_id", F.lit(None).cast("long")))
    written = external_shuffle.write_shuffled_shards(twice, str(tmp_path / "a"), 3, bucket_bytes=4096)
    rows = written.collect()
    assert Counter(r["text"] for r in rows) == Counter([*odd_texts.values()] * 2)
    assert all(r["score"] == "kept" for r in rows)
    for shard in range(3):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_one_more_shard_takes_rows_only_into_itself(spark):
    key = [F.col("id")]
    rows = spark.range(4000).select(
        external_shuffle.shard_of(key, 8, 7).alias("a"), external_shuffle.shard_of(key, 9, 7).alias("b")
    ).collect()
    assert all(r["a"] == r["b"] or r["b"] == 8 for r in rows)
    assert min(Counter(r["b"] for r in rows).values()) > 300


def test_text_checksums(spark, odd_docs, odd_texts):
    rows = odd_docs.select("doc_id", F.coalesce(F.crc32("text"), F.lit(0)).alias("crc")).collect()
    assert all(r["crc"] == zlib.crc32((odd_texts[r["doc_id"]] or "").encode()) for r in rows)


def call(number: str, arguments, after: str | None = None, name: str = "add") -> dict:
    return {"id": number, "name": name, "arguments": json.dumps(arguments), "after": after}


def test_tool_calls_are_linked_ordered_and_checked(spark):
    """Chat messages made up for this test."""
    messages = [
        (1, 0, "user", "please add"),
        (1, 1, "assistant", json.dumps({"tool_calls": [call("c", {"y": 2, "x": 1}, "b"), call("a", {"x": 1})]})),
        (1, 2, "assistant", json.dumps({"tool_calls": [call("b", {"x": "1", "z": 0}, "a"), call("d", [1], None, "sub")]})),
        (1, 3, "tool", json.dumps({"tool_call_id": "c", "content": '{"b": 1, "a": [2]}'})),
        (1, 4, "tool", json.dumps({"tool_call_id": "a", "content": "plain"})),
        (1, 5, "tool", json.dumps({"tool_call_id": "nobody", "content": None})),
        (2, 0, "assistant", json.dumps({"tool_calls": [call("p", {"x": 1}, "q"), call("q", {"x": 1}, "p")]})),
        (3, 0, "assistant", None),
        (None, None, None, None),
    ]
    docs = spark.createDataFrame(messages + messages[:2], "conv_id long, turn long, role string, text string")
    schemas = spark.createDataFrame(
        [("add", "x", "integer", True), ("add", "y", "number", False)],
        "name string, parameter string, type string, required boolean",
    )
    linked = tool_calls.link_tool_calls(docs, schemas).collect()
    assert sorted(r["call_id"] for r in linked if r["status"] == "repeated") == ["a", "c"]
    rows = {(r["conv_id"], r["call_id"]): r for r in linked if r["status"] != "repeated"}
    assert len(linked) == len(rows) + 2
    assert [k[1] for k in sorted(rows, key=lambda k: (k[0], rows[k]["position"])) if k[0] == 1] == ["a", "d", "b", "c", "nobody"]
    assert {k: r["status"] for k, r in rows.items()} == {
        (1, "a"): "ok", (1, "b"): "invalid", (1, "c"): "ok", (1, "d"): "invalid", (1, "nobody"): "uncalled",
        (2, "p"): "cyclic", (2, "q"): "cyclic",
    }
    assert rows[1, "b"]["errors"] == ["unknown z", "wrong type x"] and rows[1, "d"]["errors"] == ["unknown tool"]
    message = json.loads(rows[1, "c"]["message"])
    assert message == {"arguments": '{"x":1,"y":2}', "id": "c", "name": "add", "result": '{"a":[2],"b":1}'}
    assert tool_calls.link_tool_calls(docs.limit(0), schemas).count() == 0


def test_every_call_and_answer_is_kept_when_ids_are_reused(spark):
    """Chat messages made up for this test: one id in each turn, calls without an id and a second answer."""
    messages = [
        (1, 0, "assistant", json.dumps({"tool_calls": [call("call_0", {"x": 1})]})),
        (1, 1, "tool", json.dumps({"tool_call_id": "call_0", "content": "one"})),
        (1, 2, "assistant", json.dumps({"tool_calls": [call("call_0", {"x": 2}, "call_0")]})),
        (1, 3, "tool", json.dumps({"tool_call_id": "call_0", "content": "two"})),
        (1, 4, "tool", json.dumps({"tool_call_id": "call_0", "content": "more"})),
        (1, 5, "assistant", json.dumps({"tool_calls": [call(None, {"x": 3}), call(None, {"x": 4})]})),
    ]
    docs = spark.createDataFrame(messages, "conv_id long, turn long, role string, text string")
    schemas = spark.createDataFrame([("add", "x", "integer", True)], "name string, parameter string, type string, required boolean")
    rows = sorted(tool_calls.link_tool_calls(docs, schemas).collect(), key=lambda r: r["position"])
    found = [(r["status"], r["depth"], json.loads(r["message"])) for r in rows]
    assert [(s, d, m.get("arguments"), m.get("result")) for s, d, m in found] == [
        ("ok", 0, '{"x":1}', "one"), ("unanswered", 0, '{"x":3}', None), ("unanswered", 0, '{"x":4}', None),
        ("ok", 1, '{"x":2}', "two"), ("repeated", None, None, "more"),
    ]


def test_every_row_is_fingerprinted(spark):
    """Rows that share an id, and one without any, follow each other in a circle."""
    texts = ["one two three four five six", "seven eight", "nine", None, "ten eleven twelve"]
    docs = spark.createDataFrame(list(zip([3, 1, 1, None, 2], texts, strict=True)), "doc_id long, text string")
    rows = syncmers.compare_with_edits(docs).collect()
    assert sorted((r["doc_id"] or 0, r["n_chars"]) for r in rows) == [(0, 0), (1, 4), (1, 11), (2, 17), (3, 27)]
    edited = {r["doc_id"]: r["edited_sha256"] for r in rows}
    assert edited[3] == hashlib.sha256((texts[0][:18] + texts[4][:9]).encode()).hexdigest()
