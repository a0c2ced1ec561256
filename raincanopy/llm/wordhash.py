"""Words and word hashes of whole Arrow text columns, found with array operations.

A batch of texts is one buffer of UTF-8 bytes.  Word borders come from a
table of 256 byte classes, and the hash of every word from one running sum
over the buffer, so no Python loop touches single words.  Hashes fold ASCII
capitals into small letters and are the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes handled at once; small enough for the arrays to stay in the processor's caches.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_JOIN = np.uint64(0xD6E8FEB86659FD93)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of splitmix64)."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is true for the bytes in any of the closed ``ranges``."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Letters, digits and every byte of a character beyond ASCII.
LETTERS_AND_DIGITS = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Everything but ASCII white space.
NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))

_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_CODES[0x41:0x5B] = _CODES[0x61:0x7B]


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, length: int) -> tuple[np.ndarray, np.ndarray]:
        if length > len(cls.up):
            size = max(length, BLOCK_BYTES + (1 << 16))
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(cls, name, np.multiply.accumulate(factors))
        return cls.up, cls.down


@dataclass
class Words:
    """The words of a run of texts.

    ``start`` and ``end`` are byte positions in ``data``; the words of text
    ``i`` are those from ``first[i]`` up to ``first[i + 1]``, and its bytes
    those from ``offsets[i]`` up to ``offsets[i + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The number of the text that each word stands in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, letters: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``letters`` bytes."""
        end = self.end if letters is None else np.minimum(self.end, self.start + letters)
        _, down = _Powers.to(len(self.data) + 1)
        return mixed((self.sums[end] - self.sums[self.start]) * down[self.start])


def data_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the borders between its texts; a null is empty."""
    texts = texts.cast(pa.large_string()) if texts.type != pa.large_string() else texts
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Slices of ``texts`` of about ``size`` bytes each; a longer text makes a slice of its own."""
    _, offsets = data_and_offsets(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield texts.slice(at, to - at)
        at = to


def find_words(texts: pa.Array, letters: np.ndarray = LETTERS_AND_DIGITS) -> Words:
    """Every longest run of ``letters`` inside each text."""
    return words_of(*data_and_offsets(texts), letters)


def words_of(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> Words:
    """As :func:`find_words`, for texts given as their bytes and the borders between them."""
    size = len(data)
    inside = letters[data]
    border = np.zeros(size + 1, bool)
    border[offsets] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | border[1:size]
    ends[:-1] &= ~inside[1:] | border[1:size]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_CODES[data] * _Powers.to(size + 1)[0][:size], out=sums[1:])
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), sums)


def runs(hashes: np.ndarray, text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each ``length`` consecutive words of one text, and the first word of each run."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    joined = hashes[:count].copy()
    for step in range(1, length):
        joined *= _JOIN
        joined += hashes[step : step + count]
    at = np.flatnonzero(text[:count] == text[length - 1 :])
    return mixed(joined[at]), at


def spans(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the words from each ``start`` up to its ``end``; long spans cost no more than short ones."""
    up, down = _Powers.to(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    return mixed((sums[end] - sums[start]) * down[start])


class HashSet:
    """A set of 64-bit hashes that answers for whole arrays, most of it from one small table."""

    _BITS = 16

    def __init__(self, hashes: np.ndarray) -> None:
        self.sorted = np.unique(np.asarray(hashes, np.uint64))
        self._seen = np.zeros(1 << self._BITS, bool)
        self._seen[self.sorted & np.uint64((1 << self._BITS) - 1)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where ``hashes`` holds a member, and the member's place in ``sorted``."""
        at = np.flatnonzero(self._seen[hashes & np.uint64((1 << self._BITS) - 1)])
        if not len(self.sorted) or not len(at):
            return at[:0], at[:0]
        place = np.minimum(np.searchsorted(self.sorted, hashes[at]), len(self.sorted) - 1)
        same = self.sorted[place] == hashes[at]
        return at[same], place[same]


def word_hash(word: str) -> int:
    """The hash that :class:`Words` gives to a single word."""
    return int(words_of(np.frombuffer(word.encode(), np.uint8), np.array([0, len(word.encode())]), np.ones(256, bool)).hashes()[0])
