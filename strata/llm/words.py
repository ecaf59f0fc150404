"""Words of whole text columns as 64-bit hashes, computed per Arrow batch.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return; A-Z count as a-z. Hashing works on the column's own
UTF-8 buffer, so no Python string is made per document or word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_U = np.uint64
_BASE = 0x9E3779B97F4A7C1B
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * _U(2) + _U(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Documents are hashed in runs of about this many bytes, which bounds the working arrays.
RUN_BYTES = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    h = h ^ (h >> _U(33))
    h = h * _U(0xFF51AFD7ED558CCD)
    h = h ^ (h >> _U(33))
    h = h * _U(0xC4CEB9FE1A85EC53)
    return h ^ (h >> _U(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, _U(base), np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Tables:
    """Powers of the hash base, grown to the longest run seen by this process."""

    up = _powers(_BASE, RUN_BYTES)
    down = _powers(_INVERSE, RUN_BYTES)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n <= len(cls.up):
            return cls.up[:n], cls.down[:n]
        return _powers(_BASE, n), _powers(_INVERSE, n)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; a null text is an empty one."""
    texts = pa.array([], pa.large_string()) if len(texts) == 0 else texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    off = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return body[off[0] : off[-1]], off - off[0]


def runs(offsets: np.ndarray, most: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole documents holding about ``most`` bytes, at least one document each."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
        yield first, last
        first = last


def word_spans(body: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first byte, byte after the last, words before each document) of all words."""
    inside = ~_IS_SPACE[body]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cut = offsets[:-1][offsets[:-1] < len(body)]
    begins[cut] = inside[cut]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    before = cut[cut > 0] - 1
    ends[before] = inside[before]
    first = np.flatnonzero(begins)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)


def hash_spans(body: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, A-Z read as a-z."""
    up, down = _Tables.get(len(body))
    total = np.zeros(len(body) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[body] * up, out=total[1:])
    return mix((total[end] - total[first]) * down[first] + (end - first).astype(np.uint64))


def hashed_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of documents as (index of the first, word hashes, words before each document)."""
    body, offsets = text_buffer(texts)
    for a, b in runs(offsets):
        part, off = body[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        first, end, before = word_spans(part, off)
        yield a, hash_spans(part, first, end) if len(first) else np.zeros(0, np.uint64), before


def crc32_of_id(name: str) -> str:
    """SQL for the unsigned CRC-32 of an id written as text, which fixes folds."""
    return f"crc32(cast({name} as string))"
