"""Document fingerprints by one-permutation MinHash.

Every distinct run of five words is hashed once. The hash names one of ``BINS``
bins and a value, and each bin keeps its least value. An empty bin copies the
first filled bin in an order of its own that is the same for all documents
(optimal densification). Eight low bits of each bin are stored, so unlike
documents agree in one bin of 256 by chance, which ``likeness`` corrects for.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from souk.llm.words import BLANK_PARTED, Words, slices

BINS = 256
SHINGLE_WORDS = 5
_CHANCE = 1 / 256
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Row b: the order in which bin b looks for a filled bin.
_SEARCH = np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=1)


def _bins(words: Words) -> np.ndarray:
    """Least value per text and bin, after densification; all empty for texts without words."""
    text, hashes = words.shingles(SHINGLE_WORDS)
    least = np.full(len(words.counts) * BINS, _EMPTY, np.uint64)
    np.minimum.at(least, text * BINS + (hashes >> np.uint64(56)).astype(np.int64),
                  hashes & np.uint64((1 << 56) - 1))
    least = least.reshape(-1, BINS)
    row, own = np.nonzero((least == _EMPTY) & (words.counts > 0)[:, None])
    filled = least.copy()
    for k in range(BINS):
        if not len(row):
            break
        value = least[row, _SEARCH[own, k]]
        found = value != _EMPTY
        filled[row[found], own[found]] = value[found]
        row, own = row[~found], own[~found]
    return filled


@F.arrow_udf(BinaryType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """256 bytes per text, one per bin; no bytes for a text without words, or null.

    Words are parted by blanks, with A-Z in lower case. A text of fewer than five
    words counts as one run. Equal texts have equal fingerprints.
    """
    out = []
    for i, j in slices(texts):
        words = Words(texts.slice(i, j - i), BLANK_PARTED)
        packed = (_bins(words) & np.uint64(255)).astype(np.uint8)
        out += [row.tobytes() if n else b"" for row, n in zip(packed, words.counts, strict=True)]
    return pa.array(out, pa.binary())


@F.arrow_udf(DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """Estimated Jaccard similarity of two documents' runs of words, from 0 to 1.

    Two documents without words are alike (1), one without words is unlike any
    other (0). The standard error is at most 0.032. Null where either is null.
    """
    out = []
    for a, b in zip(left, right, strict=True):
        a, b = a.as_py(), b.as_py()
        if a is None or b is None:
            out.append(None)
        elif not a or not b:
            out.append(float(a == b))
        else:
            same = np.mean(np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8))
            out.append(float(max(0.0, (same - _CHANCE) / (1 - _CHANCE))))
    return pa.array(out, pa.float64())
