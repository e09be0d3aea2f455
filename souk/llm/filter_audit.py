"""What each quality filter removes, in every order in which the filters could run.

One pass over the corpus finds which filters each document fails, as a bit mask. The
order of filters then only changes how masks are counted, so all orders cost no more
than one.

Whether a text repeats an earlier one is found with radix tries. Texts are dealt into
ranges of prefixes, and each range is one compressed trie that holds the least
document id where a text ends. Prefixes adapt: one that too much different text
shares is made longer until no range is too large. Copies within one batch of rows
are settled before the exchange, so a text that a third of all documents hold
arrives once per batch.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.session import job_dir

#: Different text in one trie, at most, but for a single longer text.
TRIE_BYTES = 128 << 20
#: Bytes of the shortest prefixes, and by how much crowded ones grow.
FIRST_PREFIX, LONGER = 8, 4

_CAPITALS = bytes(range(65, 91))
_INNER_BYTES = bytes(range(128, 192))  # all but the first byte of a UTF-8 character
_SYMBOLS = b"#$%&*|"

#: A filter says of a whole text, as UTF-8 bytes, whether it fails.
Filter = Callable[[bytes], bool]


def _without(text: bytes, some: bytes) -> int:
    return len(text.translate(None, some))


def few_words(text: bytes) -> bool:
    """Under 200 words."""
    return len(text.split()) < 200


def repetitive(text: bytes) -> bool:
    """Under half of the words are different ones."""
    words = text.split()
    return 100 * len(set(words)) < 50 * len(words)


def shouting(text: bytes) -> bool:
    """Over 2% of the characters are capitals from A to Z."""
    return 100 * (len(text) - _without(text, _CAPITALS)) > 2 * _without(text, _INNER_BYTES)


def has_symbols(text: bytes) -> bool:
    """Holds a symbol that prose seldom has."""
    return _without(text, _SYMBOLS) < len(text)


#: Filters by letter; E is the one for repeated texts.
TEXT_FILTERS: dict[str, Filter] = {"A": few_words, "B": repetitive, "C": shouting, "D": has_symbols}
REPEATED = "E"

_ROWS = "prefix binary, text binary, id long, part string, mask int"
_MASKS = "id long, part string, mask int"


class _Node:
    """A stretch of text; ``ends`` are the rows whose text ends here, all with the id ``least``."""

    __slots__ = ("edge", "below", "least", "ends")

    def __init__(self, edge: bytes):
        self.edge, self.below, self.least, self.ends = edge, {}, None, []


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common start of two texts."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        half = (low + high + 1) // 2
        if a[low:half] == b[low:half]:
            low = half
        else:
            high = half - 1
    return low


class TextTrie:
    """A compressed trie over whole texts."""

    def __init__(self) -> None:
        self.root = _Node(b"")

    def place(self, text: bytes) -> _Node:
        """The node where ``text`` ends, made if it is new."""
        node, at = self.root, 0
        while at < len(text):
            below = node.below.get(text[at])
            if below is None:
                node.below[text[at]] = below = _Node(text[at:])
            elif not text.startswith(below.edge, at):
                same = _shared(below.edge, text[at:at + len(below.edge)])
                fork = _Node(below.edge[:same])
                below.edge = below.edge[same:]
                fork.below[below.edge[0]] = below
                node.below[text[at]] = below = fork
            node, at = below, at + len(below.edge)
        return node

    def add(self, text: bytes, row: tuple) -> list[tuple]:
        """Insert a row (id, ...) and return the rows now known to repeat an earlier id's text."""
        node = self.place(text)
        if node.least is None or row[0] < node.least:
            later, node.least, node.ends = node.ends, row[0], [row]
            return later
        if row[0] > node.least:
            return [row]
        node.ends.append(row)
        return []

    def firsts(self) -> Iterator[tuple]:
        """The rows that hold the least id of their text."""
        left = [self.root]
        while left:
            node = left.pop()
            yield from node.ends
            left.extend(node.below.values())


def crowded_prefixes(docs: DataFrame, text_col: str, share_bytes: int) -> set[bytes]:
    """Prefixes that over ``share_bytes`` of different text have in common, too short to deal by.

    Copies count once. At each length there are at most as many as the corpus has times
    ``share_bytes``.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(text.alias("t"), F.octet_length(text).alias("size"))
    length, crowded = FIRST_PREFIX, set()
    held = texts
    while True:
        prefix = F.substring("t", 1, length)
        sizes = held.where(F.col("size") > length).groupBy(prefix.alias("prefix"), F.xxhash64("t").alias("h")).agg(
            F.max("size").alias("size"))
        full = sizes.groupBy("prefix").agg(F.sum("size").alias("size"), F.count("*").alias("texts")).where(
            (F.col("size") > share_bytes) & (F.col("texts") > 1)).select("prefix")
        found = {bytes(r["prefix"]) for r in full.collect()}
        if not found:
            return crowded
        crowded |= found
        few = docs.sparkSession.createDataFrame([(p,) for p in sorted(found)], "p binary")
        held = held.join(F.broadcast(few), prefix == F.col("p"), "left_semi")
        length *= LONGER


def failed_filters(docs: DataFrame, filters: dict[str, Filter] | None = None, text_col: str = "text",
                   id_col: str = "doc_id", part_col: str = "source", trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """(id, part, mask) of every document: bit k of the mask says that it fails filter k.

    The bit after the last filter says that a document with a smaller id has the same
    text. A null text or part is an empty one. A row without an id neither repeats a text nor makes
    another row repeat it. Other columns are not read, whatever their names.
    """
    checks = list((TEXT_FILTERS if filters is None else filters).values())
    repeats = 1 << len(checks)
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    tries = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2 * size // trie_bytes + 1)
    crowded = crowded_prefixes(docs, text_col, size // tries)

    def prefix_of(text: bytes) -> bytes:
        length = FIRST_PREFIX
        while text[:length] in crowded and length < len(text):
            length *= LONGER
        return text[:length]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts: dict[bytes, tuple] = {}
            settled, ties = [], []
            for text, i, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held = firsts.get(text)
                mask = held[2] if held else sum(1 << k for k, fails in enumerate(checks) if fails(text))
                row = (i, part, mask)
                if i is None:
                    settled.append(row)
                elif held is None or i < held[0]:
                    firsts[text] = row
                    settled += [(*held[:2], held[2] | repeats)] if held else []
                elif i > held[0]:
                    settled.append((i, part, mask | repeats))
                else:
                    ties.append((text, row))
            # Settled rows need no trie; their prefix only spreads them.
            rows = [(str(i).encode()[::-1], None, i, part, mask) for i, part, mask in settled]
            rows += [(prefix_of(text), text, *row) for text, row in [*firsts.items(), *ties]]
            yield _batch(rows, [pa.binary(), pa.binary(), pa.int64(), pa.string(), pa.int32()],
                         ["prefix", "text", "id", "part", "mask"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = TextTrie()
        types, names = [pa.int64(), pa.string(), pa.int32()], ["id", "part", "mask"]
        for batch in batches:
            out = []
            for _, text, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if text is None:
                    out.append(tuple(row))
                else:
                    out += [(i, part, mask | repeats) for i, part, mask in trie.add(text, tuple(row))]
            yield _batch(out, types, names)
        left = list(trie.firsts())
        for k in range(0, len(left), 10_000):
            yield _batch(left[k:k + 10_000], types, names)

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(text.alias("text"), F.col(id_col).cast("long").alias("id"),
                       F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"))
    # Written, so that finding the ranges reads prefixes only and checks no text again.
    folder = job_dir(docs.sparkSession, "checked-texts", fresh=True)
    rows.mapInArrow(check, _ROWS).write.parquet(folder)
    checked = docs.sparkSession.read.schema(_ROWS).parquet(folder)
    return checked.repartitionByRange(tries, "prefix").mapInArrow(compare, _MASKS)


def _batch(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in types]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def count_orders(masks: DataFrame, names: str) -> DataFrame:
    """Counts per part, order of filters and step, from rows (part, mask, good, toxic).

    ``names`` has one letter per bit of the mask. Masks are counted first, so at most
    2**len(names) rows a part meet the steps of all orders.
    """
    steps = [{"filter_order": "".join(order), "step": k + 1, "own": 1 << names.index(order[k]),
              "before": sum(1 << names.index(f) for f in order[:k])}
             for order in permutations(names) for k in range(len(names))]
    steps = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,own:int,before:int>>")
    held = masks.groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("good").cast("long")).alias("good"),
        F.sum(F.col("toxic").cast("long")).alias("toxic"))
    rows = held.withColumn("at", F.explode(steps)).select("*", "at.*")
    fails = F.col("mask").bitwiseAND(F.col("own")) > 0
    came = F.col("mask").bitwiseAND(F.col("before")) == 0

    def total(where, what: str = "n"):
        return F.sum(F.when(where, F.col(what)).otherwise(0))

    counts = rows.groupBy("part", "filter_order", "step", "own").agg(
        total(came & ~fails).alias("kept"), total(came & fails).alias("removed"),
        total(fails & ~came).alias("redundant"), total(F.col("mask") == F.col("own")).alias("unique_fails"),
        total(came & fails, "good").alias("good_lost"), total(came & fails, "toxic").alias("toxic_lost"))
    return counts.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")


def audit_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, Filter] | None = None,
                  trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """How much each filter removes from each source, for every order of the filters.

    One row per source, order and step: documents kept after the step, removed by it,
    redundant (fail it, but were removed before) and unique_fails (fail no other filter);
    good and toxic ones lost to it, by ``labels`` (doc_id, quality, toxic); and the filter's
    removals over all orders (shapley). A document counts as good or toxic if any of its
    labels says so; one without labels is neither. An empty table gives no rows.
    """
    filters = TEXT_FILTERS if filters is None else filters
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    masks = failed_filters(docs, filters, trie_bytes=trie_bytes).join(marks, "id", "left").select(
        "part", "mask", F.coalesce("good", F.lit(False)).cast("int").alias("good"),
        F.coalesce("toxic", F.lit(False)).cast("int").alias("toxic"))
    return count_orders(masks, "".join(filters) + REPEATED)
