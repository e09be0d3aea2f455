"""Ask the whole corpus about hashed keys, without a row per key.

Documents are dealt into chunks of a few megabytes by the hash of their id.
Each chunk sends its distinct keys, sorted, in one packed row per key range, with
a number for each key. A range is answered in one group: it sees every chunk's
number for each of its keys, and packs its answers in the order in which they
were asked. So a key that a third of all documents hold still arrives once per
chunk, and a chunk gets back one number for each key that it sent.

Exchanges hold 8 to 16 bytes per distinct key of a chunk. The documents are
shuffled by chunk once; Spark reuses that exchange wherever the plan needs them
again.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 2 << 20
RANGE_BYTES = 8 << 20
#: Columns of questions and of answers.
ASKED = "range int, chunk long, keys binary, numbers binary"
_ANSWERED = "range int, chunk long, answers binary"

#: Answers to the sorted keys of one range: (numbers, first of each run of equal keys, run lengths).
Answer = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def count_chunks(docs: DataFrame, text_col: str) -> tuple[int, int]:
    """Numbers of chunks and of key ranges that suit the size of all texts."""
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return total // CHUNK_BYTES + 1, total // RANGE_BYTES + 1


def in_chunks(docs: DataFrame, id_col: str, chunks: int) -> DataFrame:
    """``docs`` as (chunk, row), where row has all columns; equal ids share a chunk."""
    return docs.select(F.pmod(F.xxhash64(id_col), F.lit(chunks)).alias("chunk"),
                       F.struct(*[docs[c] for c in docs.columns]).alias("row"))


def column(chunk: pa.Table, name: str) -> pa.Array:
    """One column of the documents of a chunk."""
    row = chunk["row"].combine_chunks()
    return row.flatten()[row.type.get_field_index(name)]


def nullable(row: pa.StructArray) -> pa.StructArray:
    """The same fields, marked as Spark's result types are: any may be null."""
    return pa.StructArray.from_arrays(row.flatten(), fields=[f.with_nullable(True) for f in row.type])


def ask(chunk: int, keys: np.ndarray, numbers: np.ndarray, ranges: int) -> pa.Table:
    """Packed questions of a chunk; ``keys`` are distinct and sorted."""
    owner = ((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    found, cuts = np.unique(owner, return_index=True)
    parts = list(zip(found.tolist(), cuts, [*cuts[1:], len(keys)], strict=True)) if len(keys) else []
    return pa.table({
        "range": pa.array([k for k, _, _ in parts], pa.int32()),
        "chunk": pa.array([chunk] * len(parts), pa.int64()),
        "keys": pa.array([keys[a:b].tobytes() for _, a, b in parts], pa.binary()),
        "numbers": pa.array([numbers[a:b].tobytes() for _, a, b in parts], pa.binary())})


def answer(asked: DataFrame, how: Answer, number_type: type, answer_type: type) -> DataFrame:
    """Answers to all questions, as (range, chunk, answers)."""
    def of_range(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("chunk")  # a task that runs again must answer the same
        packed = rows["keys"].to_pylist()
        keys = np.frombuffer(b"".join(packed), np.uint64)
        numbers = np.frombuffer(b"".join(rows["numbers"].to_pylist()), number_type)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        lengths = np.diff([*firsts, len(keys)])
        answers = np.empty(len(keys), answer_type)
        answers[order] = how(numbers[order] if len(numbers) else numbers, firsts, lengths)
        ends = np.cumsum([len(p) // 8 for p in packed])
        return pa.table({"range": rows["range"], "chunk": rows["chunk"], "answers": pa.array(
            [answers[e - len(p) // 8:e].tobytes() for p, e in zip(packed, ends, strict=True)],
            pa.binary())})

    return asked.groupBy("range").applyInArrow(of_range, _ANSWERED)


def answers_of(rows: pa.Table, answer_type: type) -> np.ndarray:
    """What a chunk gets back, in the order of its keys."""
    rows = rows.sort_by("range")
    return np.frombuffer(b"".join(rows["answers"].to_pylist()), answer_type)
