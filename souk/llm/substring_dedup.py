"""Remove word passages that an earlier document also holds.

The search doubles its window. It starts at half the passage length: each
passage names the half-length window with the least hash inside it, and only
passages whose named window also stands in another document stay candidates.
Those are then compared at full length, where the earliest document that holds
a passage keeps it. Most text drops out at the first length, which asks about
one window in four, and no repeat is missed: equal passages name equal windows.
Longer repeats are runs of repeated passages, so the search ends there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from souk.llm.pooling import (
    ASKED, answer, answers_of, ask, column, count_chunks, in_chunks, nullable)
from souk.llm.words import BLANK_PARTED, Words

_ID, _TEXT = "_id", "_text"


class _Keys:
    """Distinct hashes of some passages, and the first and last document of each."""

    def __init__(self, hashes: np.ndarray, owners: np.ndarray):
        self.hashes, self.of = np.unique(hashes, return_inverse=True)
        self.first = np.full(len(self.hashes), np.iinfo(np.int64).max)
        self.last = np.full(len(self.hashes), np.iinfo(np.int64).min)
        np.minimum.at(self.first, self.of, owners)
        np.maximum.at(self.last, self.of, owners)


class _Chunk:
    """Passages of the documents of one chunk."""

    def __init__(self, docs: pa.Table, length: int):
        self.length, half = length, (length + 1) // 2
        self.words = Words(column(docs, _TEXT), BLANK_PARTED, lower=False)
        ids = column(docs, _ID).fill_null(np.iinfo(np.int64).max).to_numpy()
        self.at, self.hashes = self.words.windows(length)
        self.owners = ids[self.words.text[self.at]]
        starts, hashes = self.words.windows(half)
        halves = np.zeros(len(self.words), np.uint64)
        halves[starts] = hashes
        least = halves[self.at]
        for k in range(1, length - half + 1):
            np.minimum(least, halves[self.at + k], out=least)
        self.named = _Keys(least, self.owners)

    def candidates(self, elsewhere: np.ndarray) -> tuple[np.ndarray, _Keys]:
        """Passages whose named window stands in two documents, and their full-length keys."""
        repeated = (self.named.first < self.named.last) | elsewhere
        chosen = np.flatnonzero(repeated[self.named.of])
        return chosen, _Keys(self.hashes[chosen], self.owners[chosen])


def _answers(rows: pa.Table, step: int) -> np.ndarray:
    return answers_of(rows.filter(pc.equal(rows["step"], step)), np.bool_)


def remove_repeats(docs: DataFrame, length: int = 13, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``docs`` without the words that earlier documents repeat.

    A word goes if it lies in a passage of ``length`` words that also starts in a
    document with a smaller id. Passages are judged on the texts as given. Words
    are parted by blanks and compared as they are. Texts that lose words keep the
    others joined by one space, and all other texts stay as they are. Adds
    ``n_words`` and ``n_removed``; input columns of these names are replaced. Null
    texts have no words. Ids are integers; a null id counts as the largest, and
    rows with equal ids do not take words from each other.
    """
    chunks, ranges = count_chunks(docs, text_col)
    rest = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed", text_col.lower())]
    dealt = in_chunks(docs.select(F.col(id_col).cast("long").alias(_ID), F.col(text_col).alias(_TEXT),
                                  F.struct(*rest).alias("_rest")), _ID, chunks)

    def ask_named(key: tuple, rows: pa.Table) -> pa.Table:
        named = _Chunk(rows, length).named
        return ask(key[0].as_py(), named.hashes, np.zeros(0, np.int64), ranges)

    def ask_whole(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        _, whole = _Chunk(rows, length).candidates(_answers(answers, 1))
        return ask(key[0].as_py(), whole.hashes, whole.first, ranges)

    def cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _Chunk(rows, length)
        chosen, whole = chunk.candidates(_answers(answers, 1))
        repeated = (chunk.owners[chosen] > whole.first[whole.of]) | _answers(answers, 2)[whole.of]
        gone = chunk.words.covered(chunk.at[chosen[repeated]], length)
        removed = np.bincount(chunk.words.text, gone, len(chunk.words.counts)).astype(np.int64)
        return pa.table({
            "_rest": nullable(column(rows, "_rest")),
            _TEXT: pc.if_else(pa.array(removed > 0), chunk.words.join(~gone), column(rows, _TEXT)),
            "n_words": pa.array(chunk.words.counts, pa.int64()), "n_removed": pa.array(removed)})

    by_chunk = dealt.groupBy("chunk")
    elsewhere = answer(by_chunk.applyInArrow(ask_named, ASKED), lambda numbers, firsts, lengths:
                       np.repeat(lengths > 1, lengths), np.int64, np.bool_)
    elsewhere = elsewhere.withColumn("step", F.lit(1))
    earlier = answer(
        by_chunk.cogroup(elsewhere.groupBy("chunk")).applyInArrow(ask_whole, ASKED),
        lambda numbers, firsts, lengths: numbers > np.repeat(
            np.minimum.reduceat(numbers, firsts), lengths), np.int64, np.bool_)
    answers = elsewhere.unionByName(earlier.withColumn("step", F.lit(2)))
    result = StructType([
        StructField("_rest", StructType([StructField(f.name, f.dataType) for f in docs.select(rest).schema])),
        StructField(_TEXT, StringType()), StructField("n_words", LongType()),
        StructField("n_removed", LongType())])
    left = by_chunk.cogroup(answers.groupBy("chunk")).applyInArrow(cut, result)
    columns = [F.col(_TEXT).alias(c) if c.lower() == text_col.lower() else F.col("_rest")[c].alias(c)
               for c in docs.columns if c.lower() not in ("n_words", "n_removed")]
    return left.select(*columns, "n_words", "n_removed")
