"""Score texts with a probabilistic suffix tree over words.

The tree predicts each word, or the end of the text, from up to three words before
it; any word can be context and prediction. A context is kept only if it predicts
what follows clearly better than the next shorter one, by the bits it saves over the
whole training text; chances are smoothed by that shorter context, and each word is
scored in the longest context kept. Word frequency alone is the baseline.

The tree is never in one place. It is dealt by the word before: all that follows a
word, with its longer contexts, is one branch, and a task grows whole branches. Chunks
of documents first ask, through ``pooling``, how often each word occurs. Then they send
every different run of words once, to the branch that it belongs to, and get back its
chance. Words with very many followers have their branch split by the word before
them, and only what follows such a word directly is added up between the tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from souk.llm import pooling
from souk.llm.pooling import ASKED, ask, column, count_chunks, in_chunks, nullable
from souk.llm.words import BLANK_PARTED, Words, mix
from souk.operators.totals import attach_totals

DEPTH = 3
#: Times the bits of its own description that a context must save over the training text.
GAIN = 3.0
#: A context must occur so often in training, whatever its size.
LEAST = 2
#: Weight of the shorter context's chances, for each kind of word seen and one more.
SHORTER = 3
#: Chunks are larger than for other questions, as each lists its words for each range.
CHUNKS_IN_ONE = 4
_END = np.uint64(1)  # in place of a word's hash: the end of a text, which also comes before its first word
_NONE = 0  # in place of a word's number: no word
_STEPS = 1 << 16  # log10 chances are answered in steps of 1/65536
_TRAIN, _TEXT = "_train", "_text"
_COUNTS = "range int, chunk long, places binary, counts binary"
_RUNS = "range int, chunk long, whole double, split long, names binary, counts binary, runs binary, used binary"
_FOLLOWERS = "range int, before long, word long, used long, total long, usual double"


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed numbers; small ones take few bytes, as the first bytes of all stand together."""
    numbers = numbers.astype(np.int64)
    planes = (numbers << 1 ^ numbers >> 63).view(np.uint8).reshape(-1, 8).T  # the sign comes last
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = pa.decompress(data[8:], 8 * size, "zstd", asbytes=True)
    numbers = np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
    return (numbers >> np.uint64(1)).view(np.int64) ^ -(numbers & np.uint64(1)).view(np.int64)


def _count_words(rows: pa.Table) -> pa.Table:
    """How often training has each word of a range, and its place among them, for all chunks that ask."""
    names = [np.frombuffer(p, np.uint64) for p in rows["keys"].to_pylist()]
    used = np.frombuffer(b"".join(rows["numbers"].to_pylist()), np.int32)
    place = np.unique(np.concatenate(names), return_inverse=True)[1]
    counts = np.bincount(place, used).astype(np.int64)
    own = np.split(place, np.cumsum([len(n) for n in names])[:-1])
    return pa.table({"range": rows["range"], "chunk": rows["chunk"],
                     "places": pa.array([_pack(np.diff(p, prepend=0)) for p in own], pa.binary()),
                     "counts": pa.array([_pack(counts[p]) for p in own], pa.binary())})


class _Chunk:
    """Tokens of some texts, as places of their words in ``names``.

    With answers, ``counts`` has how often training has each word, and ``numbers`` a
    number for it that is the same in all chunks.
    """

    def __init__(self, rows: pa.Table, answers: pa.Table | None = None):
        words = Words(column(rows, _TEXT), BLANK_PARTED)
        self.sizes = words.counts + 1
        self.text = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.trained = column(rows, _TRAIN).to_numpy(zero_copy_only=False)[self.text]
        tokens = np.full(len(self.text), _END, np.uint64)
        tokens[np.arange(len(words)) + words.text] = words.hashes
        self.names, self.word = np.unique(tokens, return_inverse=True)
        if answers is not None:
            parts = answers.select(["range", "places", "counts"]).sort_by("range").to_pylist()
            self.counts = np.concatenate([_unpack(p["counts"]) for p in parts])
            self.numbers = np.concatenate([
                (p["range"] << 32) + 1 + np.cumsum(_unpack(p["places"])) for p in parts])

    def used(self) -> np.ndarray:
        """How often training has each word here."""
        return np.bincount(self.word, self.trained, len(self.names)).astype(np.int32)


class _Runs:
    """The different runs of words of a chunk, each with the words before it that may be its context.

    ``of`` says which run each of the tokens ``asked`` ends; other tokens have no context.
    ``order`` sorts the runs by the range of their branch.
    """

    def __init__(self, chunk: _Chunk, ranges: int, split: int):
        none, end = len(chunk.names), np.searchsorted(chunk.names, _END)
        seen, inside, before = np.append(chunk.counts >= LEAST, False), True, []
        for k in range(1, DEPTH + 1):
            near = np.roll(chunk.word, k)
            before.append(np.where(inside & seen[near], near, none))
            inside = (before[-1] != none) & (before[-1] != end)
        self.asked = np.flatnonzero(before[0] != none)
        self.of = before[0][self.asked]
        first = self.asked
        for part in (*before[1:], chunk.word):
            _, first, self.of = np.unique(self.of * (none + 1) + part[self.asked], return_index=True,
                                          return_inverse=True)
        first = self.asked[first]
        self.runs = np.stack([chunk.word[first], *(b[first] for b in before)])
        self.used = np.bincount(self.of, chunk.trained[self.asked], len(first)).astype(np.int32)
        self.numbers, self.counts = np.append(chunk.numbers, _NONE), np.append(chunk.counts, 0)
        hashes = np.append(chunk.names, np.uint64(0))
        word, near, next_near = self.runs[:3]
        parts = (self.counts[near] // split + 1).astype(np.uint64)
        part = mix(hashes[np.where(near == end, word, next_near)]) % parts
        self.range = ((mix(hashes[near] + part) >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        self.order = np.argsort(self.range, kind="stable")

    def packed(self, chunk: int, whole: float, split: int) -> pa.Table:
        """One row per range, with a word list of its own so that runs take few bytes."""
        ranges, cuts = np.unique(self.range[self.order], return_index=True)
        names, counts, runs, used = [], [], [], []
        for a, b in zip(cuts, np.append(cuts, len(self.order))[1:], strict=True):
            own = self.order[a:b]
            listed, place = np.unique(self.runs[:, own], return_inverse=True)
            names.append(_pack(np.diff(self.numbers[listed], prepend=0)))
            counts.append(_pack(self.counts[listed]))
            runs.append(_pack(place.ravel()))
            used.append(_pack(self.used[own]))
        return pa.table({
            "range": pa.array(ranges.astype(np.int32)), "chunk": pa.array([chunk] * len(ranges), pa.int64()),
            "whole": pa.array([whole] * len(ranges), pa.float64()),
            "split": pa.array([split] * len(ranges), pa.int64()),
            **{n: pa.array(c, pa.binary()) for n, c in zip(
                ["names", "counts", "runs", "used"], [names, counts, runs, used], strict=True)}})


class _Branches:
    """All runs that were sent to one range, under common word numbers."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by("chunk")  # a task that runs again must answer the same
        names = [np.cumsum(_unpack(p)) for p in self.rows["names"].to_pylist()]
        used = [_unpack(p) for p in self.rows["used"].to_pylist()]
        self.names, place = np.unique(np.concatenate(names), return_inverse=True)
        self.counts = np.zeros(len(self.names), np.int64)
        self.counts[place] = np.concatenate([_unpack(p) for p in self.rows["counts"].to_pylist()])
        self.ends = np.cumsum([len(u) for u in used])
        places = np.split(place, np.cumsum([len(n) for n in names])[:-1])
        runs = [p[_unpack(r).reshape(DEPTH + 1, -1)]
                for p, r in zip(places, self.rows["runs"].to_pylist(), strict=True)]
        self.word, *self.before = np.concatenate(runs, axis=1)
        self.used = np.concatenate(used)
        self.usual = (self.counts + 0.5) / (self.rows["whole"][0].as_py() + 0.5)
        #: Words whose branch is split, so that their direct followers are in several ranges.
        self.wide = self.counts >= self.rows["split"][0].as_py()

    def followers(self) -> pa.Table:
        """What follows words with split branches here, and how often."""
        own = np.flatnonzero(self.wide[self.before[0]])
        pairs, of = np.unique(self.before[0][own] * len(self.names) + self.word[own], return_inverse=True)
        before, word = np.divmod(pairs, len(self.names))
        return pa.table({
            "range": pa.array([self.rows["range"][0].as_py()] * len(pairs), pa.int32()),
            "before": self.names[before], "word": self.names[word],
            "used": np.bincount(of, self.used[own], len(pairs)).astype(np.int64),
            "total": self.counts[before], "usual": self.usual[word]})

    def chances(self, followers: pa.Table) -> np.ndarray:
        """Chance of each run's last word in the longest context kept."""
        size, above = len(self.names), self.usual[self.word]
        best, live = above.copy(), np.arange(len(self.word))
        context = np.zeros(len(live), np.int64)
        for k, before in enumerate(self.before):
            there = self.names[before[live]] != _NONE
            live = live[there]
            context = np.unique(context[there] * size + before[live], return_inverse=True)[1]
            if k:
                often = np.bincount(context, self.used[live])[context] >= LEAST if len(live) else there[:0]
                live, context = live[often], context[often]
            if not len(live):
                break
            runs, run = np.unique(context * size + self.word[live], return_inverse=True)
            times, of = np.bincount(run, self.used[live]), runs // size
            total, kinds = np.bincount(of, times), np.bincount(of, times > 0)
            rest = SHORTER * (kinds + 1)
            here = (times[run] + rest[context] * above[live]) / (total + rest)[context]
            saved = np.bincount(context, self.used[live] * np.log2(here / above[live]), len(total))
            kept = (saved >= GAIN * kinds * np.log2(total + 1) / 2)[context]
            if not k and len(followers):
                wide = np.flatnonzero(self.wide[before[live]])
                here[wide], kept[wide] = self._look_up(followers, before[live[wide]], self.word[live[wide]])
            best[live[kept]] = here[kept]
            above[live] = here
        return best

    def _look_up(self, followers: pa.Table, before: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known = [np.searchsorted(self.names, followers[c].to_numpy()) for c in ("before", "word")]
        keys = known[0] * len(self.names) + known[1]
        order = np.argsort(keys)
        at = order[np.searchsorted(keys[order], before * len(self.names) + word)]
        return followers["chance"].to_numpy()[at], followers["kept"].to_numpy()[at]


def _weigh(parts: DataFrame) -> DataFrame:
    """Chances after words with split branches, for each range that asks, and whether they are kept."""
    pairs = parts.groupBy("before", "word").agg(
        F.sum("used").alias("used"), F.max("total").alias("total"), F.max("usual").alias("usual"))
    of_word = Window.partitionBy("before")  # at most one row for each different word
    rest = SHORTER * (F.col("kinds") + 1)
    pairs = pairs.withColumn("kinds", F.count_if(F.col("used") > 0).over(of_word)).withColumn(
        "chance", (F.col("used") + rest * F.col("usual")) / (F.col("total") + rest))
    saved = F.sum(F.col("used") * F.log2(F.col("chance") / F.col("usual"))).over(of_word)
    bits = GAIN * F.col("kinds") * F.log2(F.col("total") + 1) / 2
    return parts.select("range", "before", "word").join(
        pairs.select("before", "word", "chance", (saved >= bits).alias("kept")), ["before", "word"])


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``docs`` without the text, but with the score of each text.

    Tokens are the words of a text, parted by blanks and with A-Z in lower case,
    then one end. ``train`` says which documents the tree and the word frequencies
    come from. Adds n_tokens; n_known, the tokens that training has; train_tokens,
    their number in training; base_score, the log10 chance by word frequency with
    half a count added to each; and score, the log10 chance by the tree. Input columns
    of these names are replaced. Null texts are empty, and a null ``train`` is false.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [c for c in docs.columns if c.lower() not in (*added, text_col.lower())]
    chunks, ranges = count_chunks(docs, text_col)
    chunks = -(-chunks // CHUNKS_IN_ONE)
    split = pooling.RANGE_BYTES // 32 + 1  # about a quarter of the words of a range
    # Documents and answers are dealt alike, so that each is shuffled only once for all questions.
    parts = min(chunks, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    by_chunk = in_chunks(docs.select(
        F.col(id_col).alias("_id"), F.col(text_col).alias(_TEXT),
        F.coalesce(train, F.lit(False)).alias(_TRAIN), F.struct(*kept).alias("_rest")),
        "_id", chunks).repartition(parts, "chunk").groupBy("chunk")

    def ask_words(key: tuple, rows: pa.Table) -> pa.Table:
        chunk = _Chunk(rows)
        return ask(key[0].as_py(), chunk.names, chunk.used(), ranges)

    def count_kinds(rows: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(rows["keys"].to_pylist()), np.uint64)
        numbers = np.frombuffer(b"".join(rows["numbers"].to_pylist()), np.int32)
        return pa.table({"words": [int(numbers.sum(dtype=np.int64))],
                         "kinds": [len(np.unique(keys[numbers > 0]))]})

    def ask_runs(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        runs = _Runs(_Chunk(rows, answers), ranges, split)
        return runs.packed(key[0].as_py(), answers["whole"][0].as_py(), split)

    def grow(rows: pa.Table, followers: pa.Table) -> pa.Table:
        branches = _Branches(rows)
        chances = np.round(np.log10(branches.chances(followers)) * _STEPS)
        return pa.table({"range": branches.rows["range"], "chunk": branches.rows["chunk"], "answers": pa.array(
            [_pack(part) for part in np.split(chances, branches.ends[:-1])], pa.binary())})

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        of_words = answers.filter(pc.is_null(answers["answers"]))
        of_runs = answers.filter(pc.is_valid(answers["answers"])).sort_by("range")
        chunk, texts, whole = _Chunk(rows, of_words), len(rows), of_words["whole"][0].as_py()
        counts, runs = chunk.counts, _Runs(chunk, ranges, split)
        # Half a count is left for words that neither training nor these texts have.
        best = np.log10((counts + 0.5) / (whole + 0.5))[chunk.word]
        found = np.empty(len(runs.order))
        found[runs.order] = np.concatenate([
            np.zeros(0, np.int64), *map(_unpack, of_runs["answers"].to_pylist())]) / _STEPS
        best[runs.asked] = found[runs.of]
        base = np.log10((counts + 0.5) / whole)[chunk.word]
        return pa.table({
            "_rest": nullable(column(rows, "_rest")), "n_tokens": pa.array(chunk.sizes, pa.int64()),
            "n_known": pa.array(np.bincount(chunk.text, counts[chunk.word] > 0, texts).astype(np.int64)),
            "train_tokens": pa.array([of_words["train_tokens"][0].as_py()] * texts, pa.int64()),
            "base_score": pa.array(np.bincount(chunk.text, base, texts)),
            "score": pa.array(np.bincount(chunk.text, best, texts))})

    asked = by_chunk.applyInArrow(ask_words, ASKED)
    totals = asked.groupBy("range").applyInArrow(count_kinds, "words long, kinds long").agg(
        F.coalesce(F.sum("words"), F.lit(0)).alias("train_tokens"),
        (F.coalesce(F.sum("words"), F.lit(0)) + 0.5 * (F.coalesce(F.sum("kinds"), F.lit(0)) + 1))
        .cast("double").alias("whole"))
    counts = attach_totals(asked.groupBy("range").applyInArrow(_count_words, _COUNTS), totals).repartition(
        parts, "chunk")
    runs = by_chunk.cogroup(counts.groupBy("chunk")).applyInArrow(ask_runs, _RUNS)
    followers = _weigh(runs.groupBy("range").applyInArrow(lambda rows: _Branches(rows).followers(), _FOLLOWERS))
    chances = runs.groupBy("range").cogroup(followers.groupBy("range")).applyInArrow(
        grow, "range int, chunk long, answers binary")
    answers = counts.unionByName(chances.repartition(parts, "chunk"), allowMissingColumns=True)
    rest = StructType([StructField(f.name, f.dataType) for f in docs.select(kept).schema])
    return by_chunk.cogroup(answers.groupBy("chunk")).applyInArrow(score, StructType([
        StructField("_rest", rest), *[StructField(c, LongType()) for c in added[:3]],
        *[StructField(c, DoubleType()) for c in added[3:]]])).select("_rest.*", *added)
