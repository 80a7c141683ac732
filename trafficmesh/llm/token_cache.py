"""Token ids of texts, encoded word by word with a bounded memory of words seen.

A byte-pair or unigram vocabulary whose tokens never reach across the start of
a space encodes a text as its words one after another, each with the space
before it. Words repeat, so most of them are looked up instead of encoded; the
ids equal those of encoding the whole text at once.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Sequence

# Ids of a word, each four bytes, least significant byte first.
EncodeBatch = Callable[[Sequence[str]], Sequence[Sequence[int]]]
MAX_WORDS = 800_000  # some 200 bytes each
LONGEST_KEPT = 64


class WordCache:
    """``encode(texts)`` returns the ids of each text as little-endian unsigned 32-bit bytes.

    ``split`` finds the spaces before which a text may be cut when it holds
    runs of white space; texts without such runs are cut at every space.
    """

    def __init__(self, encode_batch: EncodeBatch, runs: str, split: str) -> None:
        self._encode_batch = encode_batch
        self._runs = re.compile(runs)
        self._split = re.compile(split)
        self._known: dict[str, bytes] = {}

    def _words(self, text: str) -> list[str]:
        return self._split.split(text) if self._runs.search(text) else text.split(" ")

    def _encode(self, words: list[str]) -> list[bytes]:
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in self._encode_batch(words)]

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [self._words(text) for text in texts]
        if len(self._known) > MAX_WORDS:
            self._known.clear()
        known = self._known
        # The first word has no space before it, so it is encoded apart.
        heads = self._encode([words[0] for words in cut])
        missing = {word for words in cut for word in words[1:] if word not in known}
        long = {word: b"" for word in missing if len(word) > LONGEST_KEPT}
        new = list(missing)
        found = dict(zip(new, self._encode([" " + word for word in new]), strict=True))
        for word in long:
            long[word] = found.pop(word)
        known.update(found)
        if long:
            return [
                head + b"".join([long[w] if w in long else known[w] for w in words[1:]])
                for head, words in zip(heads, cut, strict=True)
            ]
        return [head + b"".join(map(known.__getitem__, words[1:])) for head, words in zip(heads, cut, strict=True)]


def text_batches(texts: list[str], limit: int = 4 << 20) -> list[slice]:
    """Cut a list of texts into slices of about ``limit`` characters, at least one text each."""
    cuts, size = [0], 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            cuts.append(i)
            size = 0
        size += len(text)
    return [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(texts)], strict=True) if b > a]
