"""Packing of tokenised documents into fixed-length sequences with least slack.

Documents are cut into full sequences; what is left of each one is shorter
than a sequence. Each task packs its own remainders by minimum bin slack: the
longest one left opens a sequence, and a subset-sum search over the multiset
of the other lengths, kept as the bits of one integer, finds the filling that
comes closest to the capacity. No token is dropped and no remainder is cut.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from trafficmesh.sources.tables import read_table

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids array<int>"
)
SEQUENCES_PER_TASK = 1 << 40
# Where byte-level vocabularies of English text cut a text before they merge bytes.
WORD_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def fullest_filling(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many items of each length to take so that they fill ``room`` as far as possible.

    ``counts`` says how many items there are of each length. Bit ``s`` of
    ``reach`` is set when some choice of items has total length ``s``.
    """
    reach, full, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted((n for n, c in counts.items() if c and n <= room), reverse=True):
        steps.append((length, reach))
        left, part = min(counts[length], room // length), 1
        while left > 0:
            part = min(part, left)
            reach |= (reach << (part * length)) & full
            left -= part
            part *= 2
        if reach >> room:
            break
    total, taken = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            taken[length] = taken.get(length, 0) + 1
    return taken


def pack_lengths(counts: dict[int, int], capacity: int) -> Iterator[tuple[dict[int, int], int]]:
    """Yield (items per length, how many sequences are filled that way) until no item is left."""
    counts = dict(counts)
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        filling = fullest_filling(counts, capacity - longest)
        counts[longest] += 1
        filling[longest] = filling.get(longest, 0) + 1
        times = min(counts[n] // c for n, c in filling.items())
        for n, c in filling.items():
            counts[n] -= c * times
            if not counts[n]:
                del counts[n]
        yield filling, times


@lru_cache(maxsize=1)
def byte_level_encoder(tokenizer_json: str) -> Callable[[str], bytes]:
    """Encoder of one text into ids of four bytes each, least significant byte first.

    ``tokenizer_json`` is a byte-level tokenizer of the tokenizers library whose
    ids follow the order of its merges. tiktoken gives the same ids several
    times faster, but gives up on about a million blanks in a row. Such texts, and
    those that hold a special token's name, are left to the library the file belongs to.
    """
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    # Printable bytes stand for themselves in the file, the others for the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
    ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in tokenizer.get_vocab().items() if t not in special}
    fast = tiktoken.Encoding("byte-level", pat_str=WORD_PARTS, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> bytes:
        if not any(name in text for name in special):
            try:
                return fast.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()
            except ValueError:
                pass
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    return encode


def pack_documents(
    docs: DataFrame, tokenizer_json: str, capacity: int = 1024, end_id: int = 0, with_ids: bool = True
) -> DataFrame:
    """Pack all ``docs`` (``doc_id``, ``text``) into sequences of at most ``capacity`` tokens.

    ``tokenizer_json`` is the content of a byte-level tokenizer file. Every
    document ends with ``end_id``; a null text is that id alone. One row per
    piece: the document's ids before it (``start``), its ``length``, a
    checksum, the document's length, and its sequence and ``offset`` there.
    ``ids`` holds the tokens, or null without ``with_ids``. Sequence ids are
    unique but not dense: the task's number times 2**40 plus a count. Repeated
    rows are packed as often as they occur; other columns are ignored.
    """
    end = end_id.to_bytes(4, "little")

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True))
        arrays = [pa.array(c, pa.int64()) for c in columns[:7]]
        ids = pa.array([None if b is None else memoryview(b).cast("I").tolist() for b in columns[7]], pa.list_(pa.int32()))
        return pa.RecordBatch.from_arrays([*arrays, ids], PIECE_NAMES)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(tokenizer_json)
        sequence = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
        left: dict[int, list[tuple]] = defaultdict(list)
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(text.as_py() or "") + end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start : 4 * (start + capacity)]
                    n = len(piece) // 4
                    row = (key, start, n, zlib.crc32(piece), total), piece if with_ids else None
                    if n == capacity:
                        rows.append((*row[0], sequence, 0, row[1]))
                        sequence += 1
                    else:
                        left[n].append(row)
                if len(rows) > 5000:
                    yield as_batch(rows)
                    rows = []
            if rows:
                yield as_batch(rows)
        rows = []
        for filling, times in pack_lengths({n: len(items) for n, items in left.items()}, capacity):
            for _ in range(times):
                offset = 0
                for n, count in filling.items():
                    for _ in range(count):
                        row, piece = left[n].pop()
                        rows.append((*row, sequence, offset, piece))
                        offset += n
                sequence += 1
            if len(rows) > 5000:
                yield as_batch(rows)
                rows = []
        if rows:
            yield as_batch(rows)

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)


PIECE_NAMES = [field.split()[0] for field in PIECES.split(", ")]


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Content of a tokenizer file; the folder defaults to the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pack_all_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, root, "documents"), read_tokenizer(), with_ids=False).drop("ids")
