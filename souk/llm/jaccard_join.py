"""Link documents whose sets of word runs are nearly equal, without comparing all pairs.

A pair that is similar enough must share a token among the first few of both
documents, in any order of tokens that is the same for all documents. Two such
orders are used. Both put three eighths of all tokens first, the rarest leading,
by document counts over the whole corpus (``pooling``), and each breaks ties in
its own way. So most
documents show only tokens that no other one has, and drop out at once; the
others are candidates only with partners that both orders find.

Documents with equal sets are one candidate. Tokens of many candidates, as large
groups of near copies have, do not make pairs: they join their candidates to one
cluster. Clusters are then compared in full, in tiles of bounded size, and each
tile returns a few links that connect what belongs together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.components import connected_components
from souk.llm.pooling import ASKED, answer, answers_of, ask, column, count_chunks, in_chunks
from souk.llm.words import BLANK_PARTED, Words, mix
from souk.session import ensure_checkpoint_dir

ORDERS = 2
_EIGHTHS, _COUNTED = np.uint64(7), 3  # tokens are counted if their low bits are under 3
_COMMON = 32  # candidates above which a token makes a cluster instead of pairs
_TILE = 1000
#: Ids that may go to every task, about 30 MB; more are joined by shuffling.
FEW_IDS = 1_000_000
_SETS = "id long, n long, tokens binary, first0 array<long>, first1 array<long>"


class _Sets:
    """Distinct tokens of each document of a chunk, in the order of documents, then tokens."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        words = Words(texts, BLANK_PARTED)
        text, tokens = words.shingles(shingle_words)
        order = np.lexsort((tokens, text))
        text, tokens = text[order], tokens[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (tokens[1:] != tokens[:-1])
        self.text, self.tokens = text[new], tokens[new]
        self.sizes = np.bincount(self.text, minlength=len(words.counts))
        self.counted = np.flatnonzero((self.tokens & _EIGHTHS) < _COUNTED)
        self.keys, self.of = np.unique(self.tokens[self.counted], return_inverse=True)


def _first_tokens(sets: _Sets, docs: np.ndarray, percent: int, order: int) -> list[list[int] | None]:
    """Per text, the tokens it must share under one order, or None if all are its own."""
    needed = sets.sizes - (percent * sets.sizes + 99) // 100 + 1
    alone = np.bincount(sets.text[docs == 1], minlength=len(sets.sizes))
    out: list[list[int] | None] = [None] * len(sets.sizes)
    ends = np.cumsum(sets.sizes)
    for t in np.flatnonzero((sets.sizes > 0) & (alone < needed)):
        part = slice(ends[t] - sets.sizes[t], ends[t])
        tokens, near = sets.tokens[part], docs[part]
        ties = mix(tokens + np.uint64(order))
        first = np.lexsort((ties, np.where(near > 0, near, np.iinfo(np.int64).max)))[:needed[t]]
        out[t] = tokens[first][near[first] != 1].view(np.int64).tolist()
    return out


def candidate_sets(docs: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Set size of every document of (id, text); tokens and first tokens of candidates only."""
    chunks, ranges = count_chunks(docs, "text")

    def ask_counts(key: tuple, rows: pa.Table) -> pa.Table:
        sets = _Sets(column(rows, "text"), shingle_words)
        return ask(key[0].as_py(), sets.keys, np.bincount(
            sets.of, minlength=len(sets.keys)).astype(np.int32), ranges)

    def choose(rows: pa.Table, answers: pa.Table) -> pa.Table:
        sets = _Sets(column(rows, "text"), shingle_words)
        docs = np.zeros(len(sets.tokens), np.int64)  # 0: not counted
        docs[sets.counted] = answers_of(answers, np.int32)[sets.of]
        first = [_first_tokens(sets, docs, percent, k) for k in range(ORDERS)]
        chosen = [all(f[t] for f in first) for t in range(len(sets.sizes))]
        ends = np.cumsum(sets.sizes)
        return pa.table({
            "id": column(rows, "id"), "n": pa.array(sets.sizes, pa.int64()),
            "tokens": pa.array([sets.tokens[e - n:e].tobytes() if c else None for c, e, n in zip(
                chosen, ends, sets.sizes, strict=True)], pa.binary()),
            **{f"first{k}": pa.array([f if c else None for c, f in zip(chosen, first[k], strict=True)],
                                     pa.list_(pa.int64())) for k in range(ORDERS)}})

    by_chunk = in_chunks(docs, "id", chunks).groupBy("chunk")
    counts = answer(by_chunk.applyInArrow(ask_counts, ASKED), lambda numbers, firsts, lengths: np.repeat(
        np.add.reduceat(numbers, firsts), lengths), np.int32, np.int32)
    return by_chunk.cogroup(counts.groupBy("chunk")).applyInArrow(choose, _SETS)


def _shared_tokens(sets: DataFrame) -> DataFrame:
    """(order, token, id, docs, hub): first tokens that several candidates have, how many have
    each, and the least of them. Written once, as every step of the grouping reads it."""
    tokens = sets.select("id", F.posexplode(F.array(*[f"first{k}" for k in range(ORDERS)])).alias("order", "first"))
    tokens = tokens.select("order", F.explode("first").alias("token"), "id")
    sizes = tokens.groupBy("order", "token").agg(F.count("*").alias("docs"), F.min("id").alias("hub"))
    return tokens.join(sizes.where("docs > 1"), ["order", "token"]).checkpoint()


def _partners(shared: DataFrame, order: int) -> tuple[DataFrame, DataFrame]:
    """Pairs of candidates that share a first token of few candidates, and (id, hub) for the
    tokens of many: all that share one hang on the least of them."""
    shared = shared.where(F.col("order") == order)
    few = shared.where(F.col("docs") <= _COMMON).select("token", "id")
    pairs = few.select("token", F.col("id").alias("a")).join(few.select("token", F.col("id").alias("b")), "token")
    return (pairs.where("a > b").select("a", "b").distinct(),
            shared.where(F.col("docs") > _COMMON).select("id", "hub").distinct())


def _clusters(sets: DataFrame) -> DataFrame:
    """(node, component): groups of candidates that hold every similar pair."""
    shared = _shared_tokens(sets)
    (pairs, hubs), (other_pairs, other_hubs) = (_partners(shared, k) for k in range(ORDERS))
    crowded = other_hubs.select("id").distinct()
    # The second order must find a pair too: by a token of few, or by tokens of many at both ends.
    both = pairs.join(other_pairs, ["a", "b"]).unionAll(
        pairs.join(crowded.select(F.col("id").alias("a")), "a", "left_semi")
        .join(crowded.select(F.col("id").alias("b")), "b", "left_semi").select("a", "b"))
    return connected_components(both.unionAll(hubs.select(F.col("id").alias("a"), F.col("hub").alias("b"))))


def _link_tile(rows: pa.Table, percent: int) -> pa.Table:
    """Links from each document of a tile to the least one that it is connected with there."""
    rows = rows.sort_by("id")
    ids, packed = rows["id"].to_numpy(), rows["tokens"].to_pylist()
    sizes = np.array([len(p) // 8 for p in packed])
    tokens, of = np.unique(np.frombuffer(b"".join(packed), np.uint64), return_inverse=True)
    doc = np.repeat(np.arange(len(ids)), sizes)
    shared = np.bincount(of, minlength=len(tokens)) > 1
    place = np.cumsum(shared) - 1
    doc, place = doc[shared[of]], place[of[shared[of]]]
    common = np.zeros((len(ids), len(ids)), np.float32)
    order = np.argsort(place, kind="stable")
    doc, place = doc[order], place[order]
    for start in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(place, [start, start + 4096])
        has = np.zeros((len(ids), 4096), np.float32)
        has[doc[a:b], place[a:b] - start] = 1
        common += has @ has.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    least = np.arange(len(ids))
    while True:
        lower = np.minimum(least, np.where(linked, least, len(ids)).min(axis=1))
        lower = lower[lower]
        if (lower == least).all():
            break
        least = lower
    return pa.table({"a": ids, "b": ids[least]})


def link_similar(docs: DataFrame, percent: int = 80, shingle_words: int = 5,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) of every document.

    A document's set are its distinct runs of ``shingle_words`` words, parted by
    blanks, with A-Z in lower case; fewer words are one run. Two documents link when
    their sets share at least ``percent`` percent of what they hold together.
    component_id is the least id that links lead to, itself included. Null texts and
    texts without words have empty sets and no links. Ids are integers and not null;
    rows that repeat an id count as one document with several texts.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sets = candidate_sets(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")),
                          percent, shingle_words).checkpoint()
    named = sets.where("tokens is not null").withColumn("digest", F.md5("tokens"))
    classes = named.groupBy("digest").agg(F.min("id").alias("same"))
    copies = named.join(classes, "digest").select("id", "same").distinct()
    firsts = copies.where("id = same").select("id")
    chosen = named.join(firsts, "id", "left_semi").dropDuplicates(["id", "digest"])

    clusters = _clusters(chosen).checkpoint()
    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / _TILE).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tiles = clusters.join(blocks, "component").select(
        "component", F.col("node").alias("id"), own.alias("own"), other.alias("other")).select(
        "component", "id", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    links = tiles.join(chosen.select("id", "tokens"), "id").groupBy("component", "i", "j").applyInArrow(
        lambda rows: _link_tile(rows, percent), "a long, b long")
    found = connected_components(links.unionAll(copies.select(F.col("id").alias("a"), F.col("same").alias("b"))))
    return sets.select("id", "n").join(found, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"))


def keep_one_per_group(docs: DataFrame, percent: int = 80, shingle_words: int = 5,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the least id of each group of linked documents; the same columns."""
    groups = link_similar(docs, percent, shingle_words, id_col, text_col)
    others = groups.where(F.col("component_id") != F.col(id_col)).select(id_col).distinct().checkpoint()
    if others.count() <= FEW_IDS:
        others = F.broadcast(others)  # texts then stay where they are
    return docs.join(others, id_col, "left_anti").select(*docs.columns)
