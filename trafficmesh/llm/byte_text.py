"""Batches of texts as one array of bytes, and hashes of many byte strings at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)
BATCH_BYTES = 1 << 20


def text_chunks(column: pa.Array, limit: int = BATCH_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows with about ``limit`` bytes, at least one row each.

    Yields the rows, their bytes (UTF-8) one after another, and the offsets of
    each row in them (one more than rows). Null counts as empty.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield slice(at, end), data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit numbers over all bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


class RangeHasher:
    """Hashes of any ranges of one byte array, each in constant time.

    A range's hash is the sum of its byte values times rising powers of
    ``BASE``, modulo 2**64: a difference of two running sums, scaled back to
    the start of the range.
    """

    def __init__(self) -> None:
        self._powers = self._inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self._powers) < size:
            for name, factor in (("_powers", BASE), ("_inverses", INVERSE)):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Running sums of ``data``, to be passed to ``hashes``."""
        self._grow(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * self._powers[: len(data)], out=sums[1:])
        return sums

    def hashes(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of every range [start, end)."""
        return mix((sums[ends] - sums[starts]) * self._inverses[starts])
