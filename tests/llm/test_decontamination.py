"""Benchmark search against a plain comparison of word windows."""

import random
import re

import pytest
from pyspark.sql import functions as F

from souk.llm.decontamination import decontaminate, find_contamination

rng = random.Random(3)
ITEMS = [(1, "one Two three four five, six seven eight nine ten eleven twelve"), (10, "short item"), (2, None),
         (3, "..."), (None, "nameless words here"), (2, "a a a a a a a a a a a"), (2, "short ITEM")]
TEXTS = ["x one two THREE four five six seven eight nine ten y", "one two three four five six seven eight nine",
         None, "", "a short-item twice: short item!", "a " * 12, "nameless words here", "short"] + [
    " ".join(rng.choice(["short", "item", "a", "b"]) for _ in range(30)) for _ in range(30)]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


def plain(text, n=10):
    own, hit, items = words(text), set(), set()
    for item, passage in ITEMS:
        w = words(passage)
        size = min(n, len(w))
        grams = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if w else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in grams:
                hit |= set(range(i, i + size))
                items |= {str(item)} - {"None"}
    return len(own), sorted(hit), sorted(items)


@pytest.mark.parametrize("block_words", [200_000, 20])
def test_hits_equal_a_plain_search(spark, block_words):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string").withColumn(
        "contamination", F.lit(0))
    benchmark = spark.createDataFrame(ITEMS, "item_id int, text string")
    found = find_contamination(docs, benchmark, block_words=block_words).collect()
    assert {r["doc_id"]: tuple(r["contamination"]) for r in found} == {
        k: plain(t) for k, t in enumerate(TEXTS)}


def test_removal(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS[:8])), "doc_id int, text string")
    benchmark = spark.createDataFrame(ITEMS, "item_id int, text string")
    assert {r[0] for r in decontaminate(docs, benchmark).collect()} == {1, 2, 3, 7}
    cut = dict(decontaminate(docs, benchmark, "spans").collect())
    assert cut[0] == "x  y" and cut[1] == TEXTS[1] and cut[2] is None and cut[4] == "a  twice: !"
    assert decontaminate(docs.limit(0), benchmark.limit(0)).count() == 0
