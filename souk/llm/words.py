"""Words of whole Arrow text columns: byte ranges and 64-bit hashes, without a loop per word.

All texts of a column slice are handled as one byte array. A hash of bytes or
words i..j is a difference of running polynomial sums, so a window of any
length costs the same. Words never cross from one text into the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Bytes of words that blanks part: all but space, tab and the line and page breaks.
BLANK_PARTED = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: Bytes of words made of digits, lower-case letters and anything outside ASCII.
ALPHANUMERIC = (((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122))
                | (_BYTES >= 128))

_BASE = 0x9E3779B97F4A7C15  # any odd number has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_SLICE_BYTES = 1 << 20
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, _SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def running_sums(values: np.ndarray) -> np.ndarray:
    """Polynomial sums before each value; ``range_hashes`` reads them."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), dtype=np.uint64, out=out[1:])
    return out


def range_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the values start..end-1; equal ranges of values get equal hashes."""
    return mix((sums[end] - sums[start]) * _power(_INVERSE, len(sums))[start]
               + (end - start).astype(np.uint64))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offset of each; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(texts: pa.Array | pa.ChunkedArray,
           limit: int = _SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes; a longer text is a range of its own."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64))
    first = 0
    while first < len(sizes):
        done = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, done + limit, "right")))
        yield first, last
        first = last


class Words:
    """The words of consecutive texts.

    ``starts`` and ``ends`` are byte ranges in ``data``; ``first[t]`` is the
    first word of text t, so text t has the words first[t]..first[t+1]-1.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, word_bytes: np.ndarray,
                 lower: bool = True):
        self.data, self.offsets = text_bytes(texts)
        if lower:
            self.data = _LOWER[self.data]
        inside = word_bytes[self.data]
        borders = self.offsets[(self.offsets > 0) & (self.offsets < len(inside))]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        opens[borders] = inside[borders]
        closes[:-1] &= ~inside[1:]
        closes[borders - 1] = inside[borders - 1]
        self.starts, self.ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)
        self.text = np.repeat(np.arange(len(self.counts)), self.counts)
        self.hashes = range_hashes(running_sums(self.data.astype(np.uint64) + np.uint64(1)),
                                   self.starts, self.ends)
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def sums(self) -> np.ndarray:
        if self._sums is None:
            self._sums = running_sums(self.hashes)
        return self._sums

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run of ``length`` words inside one text."""
        at = np.arange(max(0, len(self) - length + 1))
        at = at[self.first[self.text[at] + 1] - at >= length]
        return at, range_hashes(self.sums, at, at + length)

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Text and hash of each window; a text of fewer words, but not none, is one window."""
        at, hashes = self.windows(length)
        short = np.flatnonzero((self.counts > 0) & (self.counts < length))
        whole = range_hashes(self.sums, self.first[short], self.first[short + 1])
        return np.concatenate([self.text[at], short]), np.concatenate([hashes, whole])

    def covered(self, at: np.ndarray, length: int) -> np.ndarray:
        """Whether each word lies in one of the windows that start at ``at``."""
        steps = np.zeros(len(self) + 1, np.int64)
        np.add.at(steps, at, 1)
        np.add.at(steps, np.minimum(at + length, len(self)), -1)
        return np.cumsum(steps[:-1]) > 0

    def join(self, keep: np.ndarray) -> pa.Array:
        """Per text, the words where ``keep`` is true, joined by one space."""
        kept = np.flatnonzero(keep)
        follows = np.zeros(len(kept), bool)
        follows[:-1] = self.text[kept[1:]] == self.text[kept[:-1]]
        data = np.append(self.data, np.uint8(0))
        data[self.ends[kept[follows]]] = 32
        steps = np.zeros(len(data) + 1, np.int32)
        np.add.at(steps, self.starts[kept], 1)
        np.add.at(steps, self.ends[kept] + follows, -1)
        take = np.cumsum(steps[:-1]) > 0
        before = np.concatenate([[0], np.cumsum(take)])
        return pa.LargeStringArray.from_buffers(
            len(self.counts), pa.py_buffer(before[self.offsets].astype(np.int64)),
            pa.py_buffer(data[take])).cast(pa.string())
