"""Web pages in WARC archives compressed with Zstandard, one frame per record.

An archive opens with a skippable frame that holds the dictionary its other
frames were compressed with, so each record can be decoded alone and small pages
still compress well. A page whose text other pages share is stored once: the
others become ``revisit`` records that name the record with the text.

Every writing task makes files of its own, named anew in each attempt, and
returns their names; only names that Spark commits enter the archive folder's
index. Files of lost or repeated attempts are thus never read.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficmesh.operators.joins import sized_join
from trafficmesh.sources.tables import read_table, work_folder

FILE_BYTES = 1 << 28
SAMPLE_BYTES = 1 << 20
DICTIONARY_BYTES = 1 << 16
BATCH_BYTES = 1 << 23
READ_BYTES = 1 << 13
DICTIONARY_MAGIC = 0x184D2A5D.to_bytes(4, "little")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "path string, record_id string, record_type string, url string, refers_to string, "
    "payload_digest string, payload_bytes bigint, payload binary, problem string"
)


def _file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a ``response`` with the payload, or a ``revisit`` without it if it refers to another page."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:x-page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        # White space and control characters would break the header.
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:x-page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def decode_record(record: bytes) -> dict:
    """The fields of one record; ``problem`` says what is wrong with it, null if nothing is.

    Checked are the version, the headers every record must have, the lengths of
    the block and the payload, and the payload's digest.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    kind, block = fields.get("warc-type"), rest[:-4]
    row = {
        "record_id": fields.get("warc-record-id"),
        "record_type": kind,
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
    }
    missing = [n for n in ("warc-record-id", "warc-type", "warc-date", "content-length") if not fields.get(n)]
    if not re.fullmatch(r"WARC/1\.[01]", version):
        return row | {"problem": "not a WARC record"}
    if missing:
        return row | {"problem": f"no {missing[0]}"}
    if fields["content-length"] != str(len(block)) or rest[-4:] != b"\r\n\r\n":
        return row | {"problem": "wrong content-length"}
    if not fields.get("content-type", "").startswith("application/http"):
        return row | {"payload": block, "payload_bytes": len(block)}
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = re.search(rb"(?i)\r\ncontent-length: *([0-9]{1,18})(\r|$)", http)
    row["payload_bytes"] = int(stated[1]) if stated else None if kind == "revisit" else len(payload)
    if kind == "revisit":
        return row if row["refers_to"] else row | {"problem": "revisit of no record"}
    if row["payload_bytes"] != len(payload):
        return row | {"problem": "wrong length of payload"}
    if row["payload_digest"] not in (None, payload_digest(payload)):
        return row | {"problem": "wrong payload digest"}
    return row | {"payload": payload}


def make_dictionary(samples: list[bytes]) -> bytes:
    """A compression dictionary trained on some records, or the end of their text where they are too few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def write_frames(stream, records: Iterator[bytes], file_bytes: int = FILE_BYTES) -> int:
    """Write the dictionary and then each record as a frame, until about ``file_bytes`` are out; return the number of records."""
    samples, held = [], 0
    for record in records:
        samples.append(record)
        held += len(record)
        if held >= min(SAMPLE_BYTES, file_bytes):
            break
    dictionary = make_dictionary(samples)
    stream.write(DICTIONARY_MAGIC + len(dictionary).to_bytes(4, "little") + dictionary)
    compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True)
    count = written = 0
    for record in chain(samples, records):
        frame = compressor.compress(record)
        stream.write(frame)
        count, written = count + 1, written + len(frame)
        if written >= file_bytes and count >= len(samples):
            break
    return count


def read_frames(stream) -> Iterator[bytes]:
    """The content of each frame of an archive, decoded with the dictionary that leads it, if one does."""
    data = stream.read(8)
    decoder = zstandard.ZstdDecompressor()
    if data[:4] == DICTIONARY_MAGIC:
        dictionary = stream.read(int.from_bytes(data[4:], "little"))
        if dictionary.startswith(zstandard.FRAME_HEADER):
            dictionary = decoder.decompressobj().decompress(dictionary)
        decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        data = stream.read(READ_BYTES)
    while data:
        frame = decoder.decompressobj()
        parts = [frame.decompress(data)]
        while not frame.eof:
            data = stream.read(READ_BYTES)
            if not data:
                raise zstandard.ZstdError("the last frame is cut off")
            parts.append(frame.decompress(data))
        data = frame.unused_data or stream.read(READ_BYTES)
        yield b"".join(parts)


def link_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id, url, html`` with ``refers_to``: of pages with one text of ``min_bytes`` or more, the greatest id.

    It is null for the page with that id itself, for all rows that repeat that id,
    and for shorter texts. A null text counts as empty.
    """
    text = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", text.alias("html"), F.sha2(text, 256).alias("_hash"))
    long_enough = hashed.where(F.octet_length("html") >= min_bytes)
    shared = long_enough.groupBy("_hash").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    other = F.when(~F.col("page_id").eqNullSafe(F.col("refers_to")), F.col("refers_to"))
    return sized_join(hashed, shared, ["_hash"], "left").select("page_id", "url", "html", other.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, file_bytes: int = FILE_BYTES) -> None:
    """Write a record for every page (``page_id, url, html``) to new archives under ``folder``, on storage all tasks share.

    See ``link_revisits`` for pages stored as revisits. Repeated rows are written
    as often as they occur, and a page without an id gets a record id without one.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            encode_record(row["page_id"], row["url"], row["html"].encode(), row["refers_to"], date)
            for batch in batches
            for i in range(batch.num_rows)
            for row in batch.slice(i, 1).to_pylist()
        )
        system, place = _file_system(folder)
        system.create_dir(f"{place}/files", recursive=True)
        for first in records:
            name = f"files/{uuid.uuid4().hex}.warc.zst"
            with system.open_output_stream(f"{place}/{name}", compression=None) as stream:
                count = write_frames(stream, chain([first], records), file_bytes)
            yield pa.RecordBatch.from_pydict({"name": [name], "records": [count]})

    index = link_revisits(pages, min_bytes).mapInArrow(write, "name string, records bigint")
    index.write.mode("errorifexists").parquet(f"{folder}/index")


def read_records(paths: DataFrame) -> DataFrame:
    """All records of the archives named in column ``path``, one row each; files are read in pieces.

    ``problem`` is null for a sound record. A file that is cut off or not
    Zstandard gives its records up to there and then one row that says so.
    """

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        names = [field.split()[0] for field in RECORDS.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([row.get(n) for row in rows], kinds.get(n, pa.string())) for n in names], names)

    def rows_of(path: str) -> Iterable[dict]:
        system, place = _file_system(path)
        with system.open_input_stream(place, compression=None) as stream:
            try:
                for record in read_frames(stream):
                    yield {"path": path} | decode_record(record)
            except zstandard.ZstdError as error:
                yield {"path": path, "problem": str(error)}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                for row in rows_of(path):
                    rows.append(row)
                    held += len(row.get("payload") or b"") + 500
                    if held >= BATCH_BYTES:
                        yield batch_of(rows)
                        rows, held = [], 0
                yield batch_of(rows)

    return paths.select("path").mapInArrow(read, RECORDS)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records that ``write_archives`` wrote to ``folder``, one task per archive; see ``read_records``."""
    names = spark.read.parquet(f"{folder}/index").select(F.concat(F.lit(f"{folder}/"), "name").alias("path"))
    return read_records(names.repartition(max(1, names.count())))


def restore_payloads(records: DataFrame) -> DataFrame:
    """The records with the payload of every revisit taken from the record it refers to."""
    originals = records.where("record_type = 'response'").dropDuplicates(["record_id"])
    originals = originals.select(F.col("record_id").alias("refers_to"), F.col("payload").alias("_payload"))
    # Payloads are too large for a broadcast.
    joined = sized_join(records, originals, ["refers_to"], "left", max_broadcast_rows=0)
    return joined.withColumn("payload", F.coalesce("payload", "_payload")).select(records.columns)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all ``pages`` to archives and return what reading them back gives, one row per page."""
    folder = work_folder(spark, "web_archives")
    write_archives(read_table(spark, root, "pages"), folder)
    page = {name: F.regexp_extract(name, "^<urn:x-page:(-?[0-9]+)>$", 1).try_cast("long") for name in ("record_id", "refers_to")}
    return read_archives(spark, folder).select(
        page["record_id"].alias("page_id"), "payload_bytes", "payload_digest", "record_type", page["refers_to"].alias("refers_to"), "problem"
    )
