"""Personal data, and the terms that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
Removing them is not enough where a word beside them, such as the owner's rare
name, stands for the same person: whoever reads the word knows the address. So
the corpus is asked, for every word that keeps company with a protected value,
how much of the information in the value the word carries. With p(value | word)
measured over all documents, that share is

    1 - log p(value | word) / log p(value)

Words above a threshold are removed or generalised together with the value.
As log p(value) falls with the size of the corpus, a word must also come with
the value in a fixed share of the documents that hold the word.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trafficmesh.operators.joins import sized_join
from trafficmesh.sources.tables import checkpoint_root, read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]{2,}")
NEAR = 80  # characters on either side of a value in which words keep it company
MIN_SHARE = 0.8
MIN_TOGETHER = 0.5
HOLDERS = "_text_key long, held array<long>, near array<struct<value:long,context:long,term:string>>"
FOUND = "doc_id long, spans array<struct<kind:string,start:int,end:int>>, terms array<struct<start:int,end:int>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Every address holds one @, so each is met once and its name is read backwards from there."""
    last = 0
    for found in DOMAIN.finditer(text):
        start = found.start()
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < found.start():
            last = found.end()
            yield start, last


def passes_luhn(digits: str) -> bool:
    """Check digit of card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def find_personal_data(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points, end exclusive) of all personal data, by kind and start.

    Matches of a kind do not overlap. A match that fails its check is dropped
    whole. The time taken is proportional to the length of the text.
    """
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if 13 <= m.end() - m.start() <= 37:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def _number(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def _company(text: str, spans: list[tuple[str, int, int]]) -> set[tuple[int, int, str]]:
    """Words near each value: value, context and word. Copies of a passage have the same context."""
    rows = set()
    for kind, start, end in spans:
        value = text[start:end].lower() if kind == "email" else re.sub(r"[ ().-]", "", text[start:end])
        low = max(0, start - NEAR)
        while 0 < low < start and text[low - 1].isalpha():
            low += 1
        words = [m[0].lower() for m in WORD.finditer(text, low, start)]
        words += [m[0].lower() for m in WORD.finditer(text, end, end + NEAR + 20) if m.start() < end + NEAR]
        number, context = _number(f"{kind}:{value}"), _number(" ".join(words))
        rows |= {(number, context, word) for word in words}
    return rows


def _scan(texts: DataFrame) -> DataFrame:
    """The texts that hold personal data near words: key, distinct values, and the words near each."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near_type = pa.list_(pa.struct([("value", pa.int64()), ("context", pa.int64()), ("term", pa.string())]))
        for batch in batches:
            keys, held, near = [], [], []
            for key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                company = _company(text, found) if text and (found := find_personal_data(text)) else None
                if company:
                    keys.append(key)
                    held.append(list({c[0] for c in company}))
                    near.append([dict(zip(("value", "context", "term"), c, strict=True)) for c in company])
            columns = [pa.array(keys, pa.int64()), pa.array(held, pa.list_(pa.int64())), pa.array(near, near_type)]
            yield pa.RecordBatch.from_arrays(columns, ["_text_key", "held", "near"])

    return texts.mapInArrow(scan, HOLDERS)


def disclosing_terms(
    docs: DataFrame, min_share: float = MIN_SHARE, min_together: float = MIN_TOGETHER
) -> DataFrame:
    """``_text_key`` (hash of a text) and ``_found_terms``: the words in it that disclose a value of any document.

    Words near a value are candidates for it. One is chosen if it carries at
    least ``min_share`` of the value's information, and at least
    ``min_together`` of the documents with the word hold the value, however
    large the corpus is. p(value | word) is counted
    over whole documents and drawn towards p(value) as if by one more
    observation; each different surrounding in which the two were met counts as
    one, so copies of a text add nothing. Thus a word met once by chance is no
    link to a frequent value, while a value seen once is linked to the words
    that occur nowhere else: nothing tells a name from other such words. A
    value that all documents hold carries no information.
    """
    texts = docs.select(F.xxhash64("text").alias("_text_key"), "text")
    holders = _scan(texts).checkpoint()
    pairs = (
        holders.select(F.inline("near"))
        .distinct()
        .groupBy("value", "term")
        .agg(F.count(F.lit(1)).alias("contexts"))
        .checkpoint()
    )
    split = F.split("text", r"[^\p{L}\p{Nl}\p{No}]+")  # the letters of WORD
    words = texts.select("_text_key", F.explode(F.array_distinct(F.transform(split, lambda w: F.lower(w)))).alias("term"))
    # Document counts of the candidates only: few enough to broadcast, they leave little of all texts' words to shuffle.
    in_docs = sized_join(words.select("term"), pairs.select("term").distinct(), ["term"])
    in_docs = in_docs.groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    with_value = holders.select(F.explode("held").alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("with_value"))
    total = F.lit(float(docs.count()))

    def discloses(together: Column) -> Column:
        prior, seen = F.col("with_value") / total, F.col("contexts")
        given = (seen * together / F.col("with_term") + prior) / (seen + 1)
        share = 1 - F.log(given) / F.log(prior)
        often = together >= F.col("with_term") * min_together
        return (F.col("with_value") < total) & (share >= min_share) & often

    # Common words cannot reach the share even if every document with the value holds them; the rest are rare.
    pairs = pairs.join(with_value, "value").join(in_docs, "term").where(discloses(F.least("with_value", "with_term"))).checkpoint()
    rare = pairs.groupBy("term").agg(F.collect_set("value").alias("of"))
    met = sized_join(words, rare.select("term"), ["term"]).groupBy("_text_key", "term").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    both = sized_join(met, holders.select("_text_key", "held").dropDuplicates(["_text_key"]), ["_text_key"])
    both = sized_join(both, rare, ["term"]).select("term", "n", F.explode(F.array_intersect("held", "of")).alias("value"))
    both = both.groupBy("value", "term").agg(F.sum("n").alias("together"))
    chosen = pairs.join(both, ["value", "term"]).where(discloses(F.col("together"))).select("term").distinct()
    return sized_join(met, chosen, ["term"]).groupBy("_text_key").agg(F.collect_set("term").alias("_found_terms")).checkpoint()


def _term_places(text: str, spans: list[tuple[str, int, int]], terms: list[str]) -> list[tuple[int, int]]:
    """Start and end of every occurrence of ``terms`` that is not part of personal data."""
    wanted, places, at, end = set(terms), [], 0, 0
    spans = sorted((s[1], s[2]) for s in spans)
    for m in WORD.finditer(text):
        if m[0].lower() in wanted:
            while at < len(spans) and spans[at][0] <= m.start():
                end = max(end, spans[at][1])
                at += 1
            if m.end() > end:
                places.append(m.span())
    return places


def _with_terms(docs: DataFrame) -> DataFrame:
    """Text and ``_found_terms`` of every row, after the columns of ``docs``; rows are told apart by their text alone."""
    checkpoint_root(docs.sparkSession)
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    return sized_join(keyed, disclosing_terms(docs), ["_text_key"], "left").drop("_text_key")


def locate_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``spans`` (kind, start, end) and ``terms`` (start, end) of what to remove from each document.

    ``spans`` is personal data by form, ``terms`` every occurrence of a word
    that gives such data away, also far from it and in other documents. A null
    text counts as empty. ``doc_id`` is an integer.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans, places = [], []
            for text, terms in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                found = find_personal_data(text or "")
                spans.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in found])
                places.append([{"start": a, "end": b} for a, b in _term_places(text, found, terms)] if terms else [])
            columns = [batch.column(0).cast(pa.int64()), pa.array(spans, spans_type), pa.array(places, terms_type)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "spans", "terms"])

    return _with_terms(docs.select("doc_id", "text")).select("doc_id", "text", "_found_terms").mapInArrow(locate, FOUND)


def _mask(text: str | None, terms: list[str] | None) -> str | None:
    spans = find_personal_data(text or "")
    if not text or not (spans or terms):
        return text
    cuts = [(start, end, kind.upper()) for kind, start, end in spans]
    cuts += [(start, end, "TERM") for start, end in _term_places(text, spans, terms or [])]
    parts, at = [], 0
    for start, end, kind in sorted(cuts):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def remove_personal_data(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets, and terms that disclose it by ``[TERM]``.

    All columns and rows of ``docs`` stay. A null text stays null. Every row
    is masked by its own text, whatever its other columns hold.
    """
    columns = docs.columns
    place = columns.index("text")
    schema = StructType([StructField("text", StringType()) if f.name == "text" else f for f in docs.schema.fields])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *kept, terms = batch.columns
            kept[place] = pa.array(list(map(_mask, kept[place].to_pylist(), terms.to_pylist())), pa.string())
            yield pa.RecordBatch.from_arrays(kept, columns)

    return _with_terms(docs).select(*[F.col(f"`{c}`") for c in columns], "_found_terms").mapInArrow(remove, schema)


def find_all_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data and disclosing terms of all ``documents``: counts, and all spans as text."""
    found = locate_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))

    def listed(spans, kind):
        return F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"]))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = listed("spans", lambda s: s["kind"])
    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(base, listed("terms", lambda s: F.lit("term"))), ",").alias("spans"),
        F.size("terms").cast("long").alias("n_terms"),
    )
