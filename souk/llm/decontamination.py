"""Find and remove benchmark passages in training text.

The normalised n-grams of the benchmark go to every executor as a hash set.
Each task hashes all word windows of its documents, looks them up, and compares
the words themselves wherever a hash is found. The set is bounded: a benchmark
of more than ``block_words`` words is searched in blocks, one after the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from souk.llm.words import ALPHANUMERIC, Words, slices
from souk.session import ensure_checkpoint_dir

_FOUND = "struct<n_words:bigint,hit:array<int>,items:array<string>>"
_SIEVE_BITS = 20


class _Grams:
    """Windows of some benchmark items: hashes by length, and the items by the words."""

    def __init__(self, ids: list, texts: list, n: int):
        words = Words(pa.array(texts, pa.string()), ALPHANUMERIC)
        self.items: dict[bytes, set[str]] = {}
        self.hashes: dict[int, np.ndarray] = {}
        for length in np.unique(np.minimum(words.counts, n)):
            at, hashes = words.windows(int(length)) if length else ([], [])
            own = [j for j, i in enumerate(at) if min(words.counts[words.text[i]], n) == length]
            for j in own:
                named = self.items.setdefault(gram(words, at[j], int(length)), set())
                if ids[words.text[at[j]]] is not None:
                    named.add(str(ids[words.text[at[j]]]))
            if len(own):
                self.hashes[int(length)] = np.unique(hashes[own])
        self.sieves = {}
        for length, hashes in self.hashes.items():
            self.sieves[length] = np.zeros(1 << _SIEVE_BITS, bool)
            self.sieves[length][hashes >> np.uint64(64 - _SIEVE_BITS)] = True

    def find(self, words: Words) -> Iterator[tuple[int, int, set[str]]]:
        """First word, length and items of each window that occurs in an item."""
        for length, known in self.hashes.items():
            at, hashes = words.windows(length)
            maybe = np.flatnonzero(self.sieves[length][hashes >> np.uint64(64 - _SIEVE_BITS)])
            maybe = maybe[np.isin(hashes[maybe], known)]
            for i in at[maybe]:
                if (items := self.items.get(gram(words, i, length))) is not None:
                    yield int(i), length, items


def gram(words: Words, at: int, length: int) -> bytes:
    data = words.data
    return b" ".join(data[a:b].tobytes() for a, b in zip(
        words.starts[at:at + length], words.ends[at:at + length], strict=True))


def _blocks(benchmark: DataFrame, item_col: str, text_col: str,
            block_words: int) -> Iterator[tuple[list, list]]:
    """Benchmark rows in blocks of at most ``block_words`` words, or of one row."""
    ids, texts, held = [], [], 0
    for item, text in benchmark.select(item_col, text_col).toLocalIterator():
        size = len((text or "")) // 2 + 1  # no text has more words
        if ids and held + size > block_words:
            yield ids, texts
            ids, texts, held = [], [], 0
        ids.append(item)
        texts.append(text)
        held += size
    yield ids, texts


def _search(grams: Broadcast) -> Callable[[Column], Column]:
    @F.arrow_udf(_FOUND)
    def search(texts: pa.Array) -> pa.Array:
        out = []
        for i, j in slices(texts):
            words = Words(texts.slice(i, j - i), ALPHANUMERIC)
            rows = [{"n_words": int(c), "hit": set(), "items": set()} for c in words.counts]
            for at, length, items in grams.value.find(words):
                row, own = rows[words.text[at]], int(at - words.first[words.text[at]])
                row["hit"].update(range(own, own + length))
                row["items"] |= items
            out += [{**r, "hit": sorted(r["hit"]), "items": sorted(r["items"])} for r in rows]
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("hit", pa.list_(pa.int32())),
                                        ("items", pa.list_(pa.string()))]))

    return search


def find_contamination(docs: DataFrame, benchmark: DataFrame, n: int = 10,
                       text_col: str = "text", item_col: str = "item_id",
                       block_words: int = 200_000, into: str = "contamination") -> DataFrame:
    """``docs`` with a column ``into``: n_words, hit (word numbers from 0), items.

    Words are digits, lower-case letters and characters outside ASCII. A word is
    hit if it lies in a window of ``n`` words that also stands in a benchmark
    item; an item of fewer words, but not none, is one window. ``items`` are the
    ids of those items as strings, sorted; a null id is not listed. Null text has
    no words. An input column of that name is replaced.
    """
    spark = docs.sparkSession
    none = F.expr(f"cast(null as {_FOUND})")
    docs = docs.withColumn(into, none)
    for k, (ids, texts) in enumerate(_blocks(benchmark, item_col, "text", block_words)):
        if k:  # one block's set at a time in the executors' memory
            ensure_checkpoint_dir(spark)
            docs = docs.checkpoint()
        grams = spark.sparkContext.broadcast(_Grams(ids, texts, n))

        found = _search(grams)(F.col(text_col))
        if k:
            old = F.col(into)
            found = F.struct(old["n_words"].alias("n_words"),
                             F.array_sort(F.array_union(old["hit"], found["hit"])).alias("hit"),
                             F.array_sort(F.array_union(old["items"], found["items"])).alias("items"))
        docs = docs.withColumn(into, found)
    return docs


@F.arrow_udf(StringType())
def _without_hits(texts: pa.Array, hits: pa.Array) -> pa.Array:
    out = []
    for k in range(len(texts)):
        hit, one = hits[k].as_py(), texts.slice(k, 1)
        if not hit:
            out.append(one[0].as_py())
            continue
        words = Words(one, ALPHANUMERIC)
        runs = np.split(hit, np.flatnonzero(np.diff(hit) > 1) + 1)
        data, left, parts = one[0].as_py().encode(), 0, []
        for run in runs:
            parts.append(data[left:words.starts[run[0]]])
            left = words.ends[run[-1]]
        out.append(b"".join([*parts, data[left:]]).decode())
    return pa.array(out, pa.string())


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents", n: int = 10,
                  text_col: str = "text") -> DataFrame:
    """``docs`` without the benchmark's passages, in the same columns.

    ``remove`` is "documents", to drop every document that holds one, or "spans",
    to cut out the words hit and what stands between them. Null texts hold no
    passage and stay.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be documents or spans, not {remove!r}")
    found = find_contamination(docs, benchmark, n, text_col, into="_contamination")
    hit = F.col("_contamination")["hit"]
    if remove == "documents":
        return found.where(F.size(hit) == 0).select(*docs.columns)
    return found.withColumn(text_col, _without_hits(F.col(text_col), hit)).select(*docs.columns)
