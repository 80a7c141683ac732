"""SentencePiece models run by the tokenizers library.

The model file is read as plain protobuf fields and rebuilt as a tokenizer:
normaliser, the marker that stands for a space, pieces with their scores (or
the merges that follow from them) and bytes for characters without a piece.
Batches of words are encoded on several threads. The SentencePiece library
itself encodes them too, and the ids are compared: every distinct word once
where a text's ids are those of its words, and whole texts otherwise.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from trafficmesh.llm.token_cache import WordCache, text_batches
from trafficmesh.sources.tables import read_table

MARKER = "▁"
UNIGRAM, BPE = 1, 2
NORMAL_PIECE, BYTE_PIECE, CONTROL_PIECE, UNKNOWN_PIECE = 1, 6, 3, 2
ENCODED = "doc_id bigint, n_tokens bigint, ids array<int>, same_as_sentencepiece boolean, decodes_to_text boolean"


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The (number, value) pairs of one protobuf message; nested messages stay bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
            continue
        size = {1: 8, 5: 4}[kind] if kind != 2 else varint()
        yield number, data[at : at + size]
        at += size


def parse_model(data: bytes) -> dict:
    """Pieces as (text, score, type), and the settings that encoding depends on."""
    pieces, trainer, normalizer = [], {}, {}
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            pieces.append((piece.get(1, b"").decode(), score, piece.get(3, 1)))
        elif number == 2:
            trainer = dict(_fields(value))
        elif number == 3:
            normalizer = dict(_fields(value))
    return {
        "pieces": pieces,
        "kind": trainer.get(3, UNIGRAM),
        "byte_fallback": bool(trainer.get(35, 0)),
        "unknown": next((i for i, piece in enumerate(pieces) if piece[2] == UNKNOWN_PIECE), 0),
        "charsmap": normalizer.get(2, b""),
        "dummy_prefix": bool(normalizer.get(3, 1)),
        "single_spaces": bool(normalizer.get(4, 1)),
    }


def build_tokenizer(data: bytes):
    """A ``tokenizers.Tokenizer`` for the text after the leading space has been added.

    The caller adds that space where the model asks for one (``dummy_prefix``).
    """
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers

    model = parse_model(data)
    pieces = model["pieces"]
    if model["kind"] == BPE:
        ids = {text: i for i, (text, _, _) in enumerate(pieces)}
        merges = []
        for text, score, kind in pieces:
            if kind in (BYTE_PIECE, CONTROL_PIECE, UNKNOWN_PIECE):
                continue
            halves = [(text[:i], text[i:]) for i in range(1, len(text)) if text[:i] in ids and text[i:] in ids]
            merges += [(-score, ids[a], ids[b], a, b) for a, b in halves]
        merges.sort()
        backend = models.BPE(
            ids, [m[3:] for m in merges], unk_token=pieces[model["unknown"]][0], fuse_unk=True,
            byte_fallback=model["byte_fallback"],
        )
    elif model["kind"] == UNIGRAM:
        scored = [(text, score) for text, score, _ in pieces]
        backend = models.Unigram(scored, model["unknown"], model["byte_fallback"])
    else:
        raise ValueError(f"model type {model['kind']} is neither unigram nor BPE")
    tokenizer = Tokenizer(backend)
    steps = [normalizers.Precompiled(model["charsmap"])] if model["charsmap"] else []
    if model["single_spaces"]:
        steps.append(normalizers.Replace(Regex(" {2,}"), " "))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse()])
    return tokenizer


class SentencePieceCodec:
    """Encode and decode batches of texts with one SentencePiece model.

    ``other`` is the SentencePiece library's own processor of that model, for
    ``same_ids``.
    """

    def __init__(self, data: bytes, other=None) -> None:
        model = parse_model(data)
        self._tokenizer = build_tokenizer(data)
        self._prefix = " " if model["dummy_prefix"] else ""
        self._strip = model["single_spaces"]
        # Words are encoded apart when no piece has a marker behind another character.
        apart = not any(MARKER in text.lstrip(MARKER) for text, _, _ in model["pieces"])
        self._words = WordCache(self._encode, runs="  | $|▁", split=r"(?<![ ▁]) (?![ ▁]|$)") if apart else None
        self._other = other
        # Merges then stay within words and nothing else looks across a space, so the ids of a text are those
        # of its words in either library. Once a word differs, or without that, whole texts are compared.
        known = {NORMAL_PIECE, BYTE_PIECE, CONTROL_PIECE, UNKNOWN_PIECE}
        self._compare_texts = not (
            apart and model["kind"] == BPE and model["byte_fallback"] and model["dummy_prefix"]
            and not model["single_spaces"] and not model["charsmap"] and {kind for *_, kind in model["pieces"]} <= known
        )
        self._bytes = [
            bytes([int(text[3:5], 16)]) if kind == BYTE_PIECE else
            b"" if kind == CONTROL_PIECE else text.replace(MARKER, " ").encode()
            for text, _, kind in model["pieces"]
        ]
        self._bytes[model["unknown"]] = " ⁇ ".encode()

    def _encode(self, texts: list[str]) -> list[list[int]]:
        ids = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        if self._other is not None and not self._compare_texts:
            self._compare_texts = ids != self._other.encode([t.removeprefix(self._prefix) for t in texts], num_threads=1)
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, four bytes each (little-endian)."""
        if self._strip:
            texts = [text.strip(" ") for text in texts]
        texts = [self._prefix + text if text else "" for text in texts]
        if self._words:
            return self._words.encode(texts)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in self._encode(texts)]

    def same_ids(self, texts: list[str], ids: list[list[int]]) -> list[bool]:
        """Whether the SentencePiece library gives each text the ``ids`` that ``encode`` has just given it."""
        if not self._compare_texts:
            return [True] * len(texts)
        return [a == b for a, b in zip(ids, self._other.encode(texts, num_threads=1), strict=True)]

    def decode(self, ids: bytes) -> str:
        """The normalised text; bytes that form no character become U+FFFD."""
        text = b"".join(map(self._bytes.__getitem__, memoryview(ids).cast("I"))).decode(errors="replace")
        return text.removeprefix(self._prefix)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode ``text`` of every row of ``docs`` with a SentencePiece model (the content of its file).

    ``same_as_sentencepiece``: the SentencePiece library gives the same ids.
    ``decodes_to_text``: decoding them gives the text back. A null text
    counts as empty and has no tokens; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        # Spark keeps every core busy with a worker already; more threads would only wait for each other.
        os.environ.setdefault("RAYON_NUM_THREADS", "2")
        from sentencepiece import SentencePieceProcessor

        codec = SentencePieceCodec(model, SentencePieceProcessor(model_proto=model))
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1).fill_null("").to_pylist()
            for part in text_batches(texts, 1 << 20):
                encoded = codec.encode(texts[part])
                ids = [memoryview(b).cast("I").tolist() for b in encoded]
                yield pa.RecordBatch.from_arrays(
                    [
                        keys[part].cast(pa.int64()),
                        pa.array(map(len, ids), pa.int64()),
                        pa.array(ids, pa.list_(pa.int32())),
                        pa.array(codec.same_ids(texts[part], ids)),
                        pa.array([codec.decode(a) == b for a, b in zip(encoded, texts[part], strict=True)]),
                    ],
                    [field.split()[0] for field in ENCODED.split(", ")],
                )

    return docs.select("doc_id", "text").mapInArrow(encode, ENCODED)


def encode_all_documents(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of all ``documents``, with the model in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return encode_documents(read_table(spark, root, "documents"), model)
