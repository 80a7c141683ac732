"""Web archives: exact round trips, revisits and broken records, on made-up pages."""

import io
import random

import pytest
import zstandard
from pyspark.sql import functions as F

from trafficmesh.llm.web_archives import (
    decode_record,
    encode_record,
    payload_digest,
    read_archives,
    read_frames,
    read_records,
    restore_payloads,
    write_archives,
    write_frames,
)

SCHEMA = "page_id long, url string, html string, problem string"


@pytest.fixture(scope="module")
def pages():
    draw = random.Random(3)
    words = ["<p>", "</p>", "über", "🙂", "page", "\r\n\r\n", "WARC/1.1", " "]
    texts = ["".join(draw.choices(words, k=draw.randrange(200))) for _ in range(300)]
    texts += [None, "", "same text"] * 3 + ["x" * 3_000_000, texts[0]]
    rows = [(i, f"http://example.org/{i}", text, "none") for i, text in enumerate(texts)]
    return [*rows, (None, None, "no id", None), (7, "line\nbreak", "same text", None), (400, None, "twice", None), (400, None, "twice", None)]


def test_every_page_comes_back_whole(spark, pages, tmp_path):
    folder = f"file:{tmp_path}/archives"
    table = spark.createDataFrame(pages, SCHEMA).repartition(3)
    write_archives(table, folder, file_bytes=4000)
    records = read_archives(spark, folder)
    assert records.where("problem is not null").select("record_id", "record_type", "problem", "refers_to").collect() == []
    assert records.select("path").distinct().count() > 3
    got = restore_payloads(records).select("record_id", F.col("payload").cast("string"), "payload_bytes", "payload_digest").collect()
    want = []
    for page_id, _, text, _ in pages:
        payload = (text or "").encode()
        name = "" if page_id is None else page_id
        want.append((f"<urn:x-page:{name}>", payload.decode(), len(payload), payload_digest(payload)))
    assert sorted(map(tuple, got)) == sorted(want)

    greatest = {}
    for page_id, _, text, _ in pages:
        greatest[text or ""] = max(greatest.get(text or "", -1), -1 if page_id is None else page_id)
    for row in restore_payloads(records).select("record_id", "record_type", "refers_to", F.col("payload").cast("string")).collect():
        latest = f"<urn:x-page:{greatest[row.payload]}>"
        if row.record_id in (latest, "<urn:x-page:>"):
            assert (row.record_type, row.refers_to) == ("response", None)
        else:
            assert (row.record_type, row.refers_to) == ("revisit", latest)


def test_short_texts_are_never_revisits(spark, tmp_path):
    table = spark.createDataFrame([(1, None, "ab", ""), (2, None, "ab", ""), (3, None, "abc", ""), (4, None, "abc", "")], SCHEMA)
    write_archives(table, f"{tmp_path}/archives", min_bytes=3)
    rows = read_archives(spark, f"{tmp_path}/archives").collect()
    assert {row.record_id[12:-1]: row.record_type for row in rows} == {"1": "response", "2": "response", "3": "revisit", "4": "response"}


def test_no_pages_no_records(spark, tmp_path):
    write_archives(spark.createDataFrame([], SCHEMA), f"{tmp_path}/archives")
    assert read_archives(spark, f"{tmp_path}/archives").count() == 0


def test_broken_records_say_what_is_wrong():
    # Deliberately damaged records.
    sound = encode_record(1, "http://example.org/", b"text", None, "2026-10-01T00:00:00Z")
    assert "problem" not in decode_record(sound)
    assert decode_record(sound)["payload"] == b"text"
    assert decode_record(sound.replace(b"text\r\n", b"tixt\r\n"))["problem"] == "wrong payload digest"
    assert decode_record(sound.replace(b"WARC/1.1", b"WARC/9"))["problem"] == "not a WARC record"
    assert decode_record(sound.replace(b"WARC-Date", b"Date"))["problem"] == "no warc-date"
    assert decode_record(sound[:-5])["problem"] == "wrong content-length"
    assert decode_record(b"")["problem"] == "not a WARC record"


def test_archives_cut_off_or_without_dictionary(spark, tmp_path):
    sound = [encode_record(i, None, b"text %d" % i, None, "2026-10-01T00:00:00Z") for i in range(20)]
    archive = io.BytesIO()
    assert write_frames(archive, iter(sound)) == 20
    assert list(read_frames(io.BytesIO(archive.getvalue()))) == sound
    plain = b"".join(map(zstandard.ZstdCompressor().compress, sound))
    (tmp_path / "plain.warc.zst").write_bytes(plain)
    (tmp_path / "cut.warc.zst").write_bytes(archive.getvalue()[:-3])
    paths = spark.createDataFrame([(f"{tmp_path}/{name}.warc.zst",) for name in ("plain", "cut")], "path string")
    counts = read_records(paths).groupBy("path").agg(F.count(F.lit(1)), F.count("problem")).collect()
    assert {row[0].rsplit("/", 1)[1]: tuple(row[1:]) for row in counts} == {"plain.warc.zst": (20, 0), "cut.warc.zst": (20, 1)}
