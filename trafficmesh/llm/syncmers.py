"""Document fingerprints from closed syncmers.

A text is a sequence of words. A run of five words is an anchor when the
smallest hash among its two-word runs belongs to the first or the last of
them. Whether a run is an anchor depends on its own words alone, so an edit
moves no anchor outside the words it touches. A fingerprint keeps the anchors
with the smallest hashes, each with its word position, which makes its size
independent of the length of the text. Likeness is measured on all anchors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficmesh.llm.row_keys import with_row_key
from trafficmesh.operators.numbering import dense_ordered_index
from trafficmesh.sources.tables import checkpoint_root, read_table

WORDS = 5
ANCHORS = 64
POSITION_BITS = 24
MAX_SHIFT = 4096
WORD_BREAK = r"[\x20\x09-\x0D]+"


def _hash_part(anchor: Column) -> Column:
    return F.shiftright(anchor, POSITION_BITS)


def _position(anchor: Column) -> Column:
    return anchor.bitwiseAND(F.lit((1 << POSITION_BITS) - 1))


def _anchor(hashed: Column, position: Column) -> Column:
    last = (1 << POSITION_BITS) - 1
    return F.shiftleft(F.shiftright(hashed, POSITION_BITS), POSITION_BITS).bitwiseOR(
        F.least(position.cast("long"), F.lit(last))
    )


def with_anchors(df: DataFrame, text_col: str, out: str) -> DataFrame:
    """Add ``out``: all anchors as longs (40 bits of hash, 24 of position), in order of hash.

    A null text counts as empty and has no anchors. A text with words but
    without such a run, as any of one to four words, has one anchor that
    stands for all its words.
    """
    hashes, pairs, found = f"_{out}_h", f"_{out}_p", f"_{out}_a"
    words = F.array_remove(F.split(F.coalesce(F.col(text_col), F.lit("")), WORD_BREAK), "")
    df = df.withColumn(hashes, F.transform(words, lambda w: F.xxhash64(w)))
    df = df.withColumn(
        pairs, F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1)))
    )

    def anchor_at(pair: Column, i: Column) -> Column:
        edge = F.least(pair, F.get(pairs, i + 3))
        inner = F.least(F.get(pairs, i + 1), F.get(pairs, i + 2))
        whole = F.xxhash64(pair, F.get(pairs, i + 2), F.get(hashes, i + 4))
        return F.when((i <= F.size(hashes) - WORDS) & (edge <= inner), _anchor(whole, i))

    short = F.when(F.size(hashes) > 0, F.array(_anchor(F.xxhash64(F.col(hashes)), F.lit(0)))).otherwise(
        F.array().cast("array<bigint>")
    )
    df = df.withColumn(found, F.array_sort(F.array_compact(F.transform(pairs, anchor_at))))
    df = df.withColumn(found, F.when(F.size(found) > 0, F.col(found)).otherwise(short)).drop(hashes, pairs)
    # A repeated run keeps its first position only.
    first = F.filter(found, lambda a, i: (i == 0) | (_hash_part(a) != _hash_part(F.get(found, i - 1))))
    return df.withColumn(out, first).drop(found)


def with_likeness(df: DataFrame, a: str, b: str, out: str) -> DataFrame:
    """Add ``out``: the share of anchors two texts have in common at about the same place (0 to 1).

    ``a`` and ``b`` hold all anchors of the texts. Two texts without words are
    alike (1.0).
    """
    merged = f"_{out}_m"
    df = df.withColumn(merged, F.array_sort(F.concat(F.col(a), F.col(b))))

    def same_hash(x: Column, i: Column) -> Column:
        return (i > 0) & (_hash_part(x) == _hash_part(F.get(merged, i - 1)))

    common = F.size(
        F.filter(
            merged,
            lambda x, i: same_hash(x, i) & (F.abs(_position(x) - _position(F.get(merged, i - 1))) <= MAX_SHIFT),
        )
    )
    share = F.when(F.size(merged) == 0, F.lit(1.0)).otherwise(common / (F.size(merged) - common))
    return df.withColumn(out, share.cast("double")).drop(merged)


def as_text(anchors: str) -> Column:
    """Fingerprint as a string of 16 hexadecimal digits per anchor."""
    return F.array_join(F.transform(anchors, lambda a: F.lpad(F.hex(a), 16, "0")), "")


def _next_documents(docs: DataFrame) -> DataFrame:
    """For every row: which one it follows in descending order of id, and how much of it that one takes."""
    sizes = docs.select("doc_id", "_row", F.length("text").alias("n"))
    ranked = dense_ordered_index(sizes, ["doc_id", "_row"], "rank")
    last = F.lit(ranked.agg(F.max("rank")).first()[0])
    takers = ranked.select(
        F.when(F.col("rank") == 0, last).otherwise(F.col("rank") - 1).alias("rank"),
        F.col("_row").alias("taker"),
        F.col("doc_id").alias("taker_id"),
        F.floor(F.col("n") / 3).cast("int").alias("take"),
    )
    return ranked.join(takers, "rank").select("_row", "taker", "taker_id", "take")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, its edited text and their likeness.

    In the edited text the last third is replaced by the start of the next
    document in descending order of id (after the last comes the first). A
    null text counts as empty. Every row stays: those that share an id follow
    each other in any order, and those without one come last.
    """
    texts = with_row_key(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    if texts.isEmpty():
        links = texts.select("_row", F.col("_row").alias("taker"), F.col("doc_id").alias("taker_id"), F.lit(0).alias("take"))
    else:
        links = _next_documents(texts)
    # Ids travel with the links, so that both joins below read one shuffle of the texts.
    texts = texts.select("_row", "text")
    # Documents are shuffled once; each sends the start of its text to the document before it.
    sent = with_anchors(texts.join(links, "_row"), "text", "next_anchors").select(
        F.col("taker").alias("_row"), F.col("taker_id").alias("doc_id"), F.expr("left(text, take)").alias("_start"), "next_anchors"
    )
    edited = texts.join(sent, "_row").drop("_row").withColumn("n_chars", F.length("text").cast("long"))
    edited = edited.withColumn(
        "edited", F.concat(F.expr("left(text, cast(n_chars - floor(n_chars / 3) as int))"), F.col("_start"))
    ).drop("_start")
    edited = with_anchors(with_anchors(edited, "text", "anchors"), "edited", "edited_anchors")
    edited = edited.withColumn("edited_sha256", F.sha2("edited", 256)).drop("text", "edited")
    edited = with_likeness(edited, "anchors", "edited_anchors", "near_edited")
    edited = with_likeness(edited, "anchors", "next_anchors", "near_next")
    kept = {c: F.slice(c, 1, ANCHORS) for c in ("anchors", "edited_anchors", "next_anchors")}
    return edited.withColumns(kept)


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of their edited texts."""
    checkpoint_root(spark)
    return compare_with_edits(read_table(spark, root, "documents")).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text("anchors").alias("fingerprint"),
        as_text("edited_anchors").alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )
