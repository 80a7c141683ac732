"""Duplicates, personal data, toxicity and tokens against brute force and exact round trips."""

import hashlib
import os
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import running_text
from trafficmesh.llm import disclosure, ngram_join, packing, repeated_passages, sentencepiece_codec, toxicity


def shingles(text: str | None, n: int) -> set:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def plain_groups(texts: dict[int, str | None], n: int, threshold: float) -> dict[int, int]:
    sets = {i: shingles(t, n) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]) - 1e-9:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return group


@pytest.mark.parametrize(("n", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.5)])
def test_groups_equal_brute_force(odd_docs, odd_texts, n, threshold):
    rows = ngram_join.group_near_duplicates(odd_docs, n, threshold).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == plain_groups(odd_texts, n, threshold)
    assert all(r["n_shingles"] == len(shingles(odd_texts[r["doc_id"]], n)) for r in rows)


def test_chains_of_near_copies_and_long_lists(spark, monkeypatch):
    """Copies that drift word by word link as a chain; lists are cut into blocks of four."""
    monkeypatch.setattr(ngram_join, "BLOCK", 4)
    words, texts = running_text(11, 150).split(), {}
    for i in range(30):
        texts[i] = " ".join(words)
        words[(i * 37) % 150] = f"new{i}"
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    rows = ngram_join.group_near_duplicates(docs, 3, 0.9).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == plain_groups(texts, 3, 0.9)


def test_no_documents(no_docs):
    assert ngram_join.group_near_duplicates(no_docs).count() == 0
    assert repeated_passages.remove_repeated(no_docs).count() == 0
    assert disclosure.remove_personal_data(no_docs).count() == 0
    assert packing.pack_documents(no_docs, packing.read_tokenizer()).count() == 0


@pytest.mark.parametrize("length", [100, 400])
def test_repeated_bytes_equal_brute_force(odd_docs, odd_texts, length):
    data = {i: (t or "").encode() for i, t in odd_texts.items()}
    often = Counter(b[i : i + length] for b in data.values() for i in range(len(b) - length + 1))
    rows = {r["doc_id"]: r for r in repeated_passages.remove_repeated(odd_docs, length).collect()}
    assert rows.keys() == data.keys() and all(r["score"] == "kept" for r in rows.values())
    for i, b in data.items():
        gone = np.zeros(len(b), bool)
        for at in range(len(b) - length + 1):
            if often[b[at : at + length]] > 1:
                gone[at : at + length] = True
        kept = bytes(byte for byte, cut in zip(b, gone, strict=True) if not cut)
        assert (rows[i]["n_bytes"], rows[i]["n_removed"]) == (len(b), gone.sum())
        assert rows[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_multikey_order_sorts_by_all_keys():
    draw = np.random.default_rng(5)
    keys = [draw.integers(0, 4, 500) for _ in range(3)]
    order = repeated_passages.multikey_order(keys)
    assert [tuple(k[i] for k in keys) for i in order] == sorted(zip(*keys, strict=True))


def test_personal_data_follows_its_patterns():
    """Addresses and numbers are made up for the test."""
    text = "x a.b@c.example.org, 10.0.0.255 10.0.0.256 4111 1111 1111 1111 4111 1111 1111 1112 +49 (30) 1234-567 a@b"
    found = [(kind, text[a:b]) for kind, a, b in disclosure.find_personal_data(text)]
    assert found == [("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("phone", "+49 (30) 1234-567")] or found == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234-567")
    ]
    assert disclosure.find_personal_data("4111-1111 11111111 ") == [("card", 0, 18)]
    assert disclosure.find_personal_data("1" * 100_000 + "a" * 100_000 + "@") == []


def test_names_beside_an_address_are_removed(spark):
    """The made-up owner's name comes with the address in different surroundings; common words do too."""
    texts = {i: running_text(100 + i, 40) + " the" for i in range(60)}
    for i in range(5):
        texts[i] += f" the zebulon {running_text(200 + i, 3)} zeb@mail.example.org the {running_text(300 + i, 3)}"
    docs = spark.createDataFrame([(i, t, "kept") for i, t in texts.items()], "doc_id long, text string, terms string")
    cleaned = {r["doc_id"]: r for r in disclosure.remove_personal_data(docs).collect()}
    for i, text in texts.items():
        expected = text.replace("zebulon", "[TERM]").replace("zeb@mail.example.org", "[EMAIL]")
        assert cleaned[i]["text"] == expected and cleaned[i]["terms"] == "kept"


def test_disclosing_names_are_removed_from_whole_texts(spark):
    """The made-up owner's name also stands far from the address, and in a document without it."""
    texts = {i: running_text(100 + i, 40) for i in range(60)}
    for i in range(5):
        texts[i] += f" zebulon {running_text(200 + i, 3)} zeb@mail.example.org {running_text(400 + i, 60)} Zebulon"
    texts[5] += " zebulon"
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    cleaned = {r["doc_id"]: r["text"] for r in disclosure.remove_personal_data(docs).collect()}
    assert [i for i, text in cleaned.items() if "zebulon" in text.lower()] == []
    assert [cleaned[i].count("[TERM]") for i in range(7)] == [2, 2, 2, 2, 2, 1, 0]


def test_names_beside_rare_addresses_are_removed(spark):
    """Made-up owners of an address in one document and of one in two; the words around them are common."""
    texts = {i: "the letter came from our office and went to another house " + running_text(100 + i, 20) for i in range(60)}
    texts[0] += " the letter from quentin went to qu@mail.example.org another house"
    for i in (1, 2):
        texts[i] += f" {'the office ' * i} rosalind ros@mail.example.org our house"
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    cleaned = {r["doc_id"]: r["text"] for r in disclosure.remove_personal_data(docs).collect()}
    assert cleaned[0].endswith(" the letter from [TERM] went to [EMAIL] another house")
    assert all(cleaned[i].endswith(" the office  [TERM] [EMAIL] our house") for i in (1, 2))
    assert all(cleaned[i] == texts[i] for i in range(3, 60))


def test_rows_without_or_with_shared_ids_are_masked_by_their_own_text(spark):
    """Addresses are made up for the test."""
    rows = [(None, "write to a@mail.example.org"), (1, "b@mail.example.org wrote"), (1, "they called +49 30 1234567"), (1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cleaned = {tuple(r) for r in disclosure.remove_personal_data(docs).collect()}
    assert cleaned == {(None, "write to [EMAIL]"), (1, "[EMAIL] wrote"), (1, "they called [PHONE]"), (1, None)}


def test_personal_data_in_odd_rows(odd_docs, odd_texts):
    assert {r["doc_id"]: r["text"] for r in disclosure.remove_personal_data(odd_docs).collect()} == odd_texts


def test_held_out_toxicity(spark):
    """Every third text is labelled toxic and holds one of two invented insults."""
    insults = ("grumblefoot", "snarlwit")
    rows = [(i, running_text(i, 60) + (f" {insults[i % 2]}s" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs, labels = table.select("doc_id", "text"), table.select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs, labels.where(~toxicity.held_out()))
    scored = toxicity.score_toxicity(docs, model).join(labels.where(toxicity.held_out()), "doc_id").collect()
    assert len(scored) > 50 and all((r["score"] >= 0.7) == bool(r["toxic"]) for r in scored)


def test_toxicity_without_labels(odd_docs, odd_texts):
    labels = odd_docs.select("doc_id", F.lit(0).alias("toxic"))
    for known in (labels, labels.limit(0)):
        scored = toxicity.score_toxicity(odd_docs, toxicity.fit_toxicity(odd_docs, known)).collect()
        assert {r["doc_id"]: r["text"] for r in scored} == odd_texts and all(0 <= r["score"] < 0.7 for r in scored)


def test_packed_pieces_restore_every_document(odd_docs, odd_texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(packing.read_tokenizer())
    rows = packing.pack_documents(odd_docs, packing.read_tokenizer(), capacity=128).collect()
    for i, text in odd_texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted((r["start"], r) for r in rows if r["doc_id"] == i)
        assert [n for _, r in pieces for n in r["ids"]] == ids and pieces[0][1]["doc_tokens"] == len(ids)
        assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for _, r in pieces)
    for sequence in {r["sequence_id"] for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 128


def test_ids_equal_those_of_the_tokenizer_file():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(packing.read_tokenizer())
    encode = packing.byte_level_encoder(packing.read_tokenizer())
    # Invented texts: blanks, contractions, scripts, a special token's name and a run too long for one of the encoders.
    odd = ["", " ", "it's  we'll\n\n x\t", "é中文 ñ\x85 １２", "a<|endoftext|>b", "\x00\x7f\xad", " " * 1_500_000 + "x"]
    for text in odd:
        assert encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert np.frombuffer(encode("a<|endoftext|>b"), "<u4").tolist() == [64, 50256, 65]


def test_filling_is_the_fullest():
    counts = {7: 3, 11: 2, 30: 1}
    sums = {7 * a + 11 * b + 30 * c for a in range(4) for b in range(3) for c in range(2)}
    for room in range(75):
        taken = packing.fullest_filling(counts, room)
        assert all(taken[n] <= counts[n] for n in taken)
        assert sum(n * c for n, c in taken.items()) == max(s for s in sums if s <= room)


def test_sentencepiece_ids_and_round_trip(odd_docs, odd_texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    rows = sentencepiece_codec.encode_documents(odd_docs, model).collect()
    assert len(rows) == len(odd_texts)
    assert all(r["same_as_sentencepiece"] and r["decodes_to_text"] for r in rows)
    codec = sentencepiece_codec.SentencePieceCodec(model)
    for text in ("  two  spaces ", "▁ marker", "日本  語", "\x00 control"):
        assert codec.decode(codec.encode([text])[0]) == text.replace("▁", " ")


def model_field(number: int, value) -> bytes:
    """One field of a protobuf message."""

    def varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + varint(n >> 7)

    if isinstance(value, bytes):
        return varint(number * 8 + 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number * 8 + 5) + struct.pack("<f", value)
    return varint(number * 8) + varint(value)


def test_unigram_models_give_the_ids_of_the_library():
    """A small model written by hand for this test: a few pieces, their scores, and all bytes."""
    from sentencepiece import SentencePieceProcessor

    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), *((f"<0x{i:02X}>", 0.0, 6) for i in range(256))]
    words = ["▁", "▁the", "▁a", "the", "re", "er", "s", "t", "h", "e", "r", "a", "▁there", "▁▁"]
    pieces += [(word, -(i + 2) / 2, 1) for i, word in enumerate(words)]
    model = b"".join(
        model_field(1, model_field(1, text.encode()) + model_field(2, score) + model_field(3, kind))
        for text, score, kind in pieces
    )
    model += model_field(2, model_field(3, 1) + model_field(35, 1))
    model += model_field(3, model_field(1, b"identity") + model_field(3, 1) + model_field(4, 0) + model_field(5, 1))
    other = SentencePieceProcessor(model_proto=model)
    codec = sentencepiece_codec.SentencePieceCodec(model, other)
    texts = ["there the rest", "theretheres  a the", "xé the", "a ", "  a", "", " ", "hhhserer ther"]
    encoded = codec.encode(texts)
    ids = [np.frombuffer(e, "<u4").tolist() for e in encoded]
    assert ids == other.encode(texts) and [codec.decode(e) for e in encoded] == texts
    assert codec.same_ids(texts, ids) == [True] * len(texts)


def test_a_word_with_other_ids_shows_in_its_texts():
    """The library is replaced by one that, for this test, gives another id to one word."""

    class Other:
        def encode(self, texts, num_threads):
            return [[0] if "differs" in t else sentence_ids(t) for t in texts]

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    plain = sentencepiece_codec.SentencePieceCodec(model)

    def sentence_ids(text):
        return np.frombuffer(plain.encode([text])[0], "<u4").tolist()

    codec = sentencepiece_codec.SentencePieceCodec(model, Other())
    for texts, same in ((["all alike", ""], [True, True]), (["this differs", "all alike"], [False, True]), (["it differs"], [False])):
        ids = [np.frombuffer(e, "<u4").tolist() for e in codec.encode(texts)]
        assert codec.same_ids(texts, ids) == same


def test_passages_in_rows_that_share_an_id_or_lack_one(spark):
    passage, texts = running_text(21, 100), [running_text(30 + i, 50) for i in range(4)]
    rows = [(1, texts[0] + passage), (1, texts[1]), (None, texts[2] + passage), (None, None), (2, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cut = repeated_passages.remove_repeated(docs, 100).collect()
    found = Counter((r["doc_id"], r["text"]) for r in cut)
    assert found == Counter([(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, None), (2, texts[3])])


def test_remaining_texts_are_returned(spark, tmp_path):
    """Made-up texts; two share a passage of over 400 bytes, and one has nothing to remove."""
    passage, texts = running_text(41, 100), [running_text(50 + i, 50) for i in range(3)]
    rows = [(1, texts[0] + passage), (2, passage + texts[1]), (3, texts[2]), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    left = repeated_passages.remove_repeated_passages(spark, str(tmp_path))
    assert left.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"]
    found = {r["doc_id"]: r for r in left.collect()}
    assert {i: r["text"] for i, r in found.items()} == {1: texts[0], 2: texts[1], 3: texts[2], 4: None}
    assert all(r["kept_sha256"] == hashlib.sha256((r["text"] or "").encode()).hexdigest() for r in found.values())


@pytest.mark.parametrize("size", [200, 60_000])
def test_a_common_word_once_beside_an_address_stays(spark, size):
    """Made-up texts: one word in four documents, once beside an address; the owner's two letters only there."""
    text = F.when(F.col("id") == 0, "harbour xu x@mail.example.org").when(F.col("id") < 4, "near the harbour").otherwise("of the day")
    docs = spark.range(size).select(F.col("id").alias("doc_id"), text.alias("text"))
    terms = disclosure.disclosing_terms(docs).select(F.explode("_found_terms")).distinct().collect()
    assert [r[0] for r in terms] == ["xu"]
