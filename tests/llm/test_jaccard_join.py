"""Similar documents against a comparison of all pairs, and components against a plain search."""

import random
import re

import pytest
from pyspark.sql import functions as F

from souk.llm import jaccard_join, pooling
from souk.llm.components import connected_components
from souk.llm.jaccard_join import keep_one_per_group, link_similar
from tests.conftest import tables


def least(nodes, edges):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def plain(rows, percent, n):
    sets = {}
    for i, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets[i] = {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    ids, by_token = sorted(sets), {}
    for i in ids:
        for t in sets[i]:
            by_token.setdefault(t, []).append(i)
    pairs = {(a, b) for g in by_token.values() for a in g for b in g if a < b}
    low = least(ids, [(a, b) for a, b in pairs
                      if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])])
    return {i: (len(sets[i]), low[i]) for i in ids}


def found(docs, *args):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in link_similar(docs, *args).collect()}


@pytest.mark.parametrize("common, tile, percent, n", [(32, 1000, 85, 4), (3, 5, 85, 4), (3, 5, 80, 5)])
def test_links_equal_all_pairs(spark, monkeypatch, common, tile, percent, n):
    monkeypatch.setattr(pooling, "CHUNK_BYTES", 3000)
    monkeypatch.setattr(pooling, "RANGE_BYTES", 9000)
    monkeypatch.setattr(jaccard_join, "_COMMON", common)
    monkeypatch.setattr(jaccard_join, "_TILE", tile)
    rng = random.Random(tile)
    rows = [(0, None), (1, ""), (2, "a"), (3, "A"), (4, "a b"), (5, "a b c d e"), (6, "word " * 900), (7, "word " * 30)]
    for _ in range(25):
        base = [rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.randrange(1, 4) for _ in range(rng.choice([5, 20, 90]))]
        for _ in range(rng.choice([1, 2, 12])):
            edits = rng.choice([0, 0.01, 0.03])
            rows.append((len(rows), " ".join(w if rng.random() > edits else "new" for w in base)))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumn("id", F.lit("clash"))
    assert found(docs, percent, n) == plain(rows, percent, n)


def test_generated_documents(spark):
    docs = spark.read.parquet(f"{tables('sf0.01')}/documents.parquet").select("doc_id", "text")
    expected = plain([tuple(r) for r in docs.collect()], 85, 4)
    assert found(docs, 85, 4) == expected
    assert any(low != i for i, (_, low) in expected.items())


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d e f"), (1, "A b c d e f"), (2, "x"), (5, None), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    assert {r["doc_id"] for r in keep_one_per_group(docs).collect()} == {1, 2, 5, 6}
    assert keep_one_per_group(docs.limit(0)).count() == 0


def test_components(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(60)] + [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(90)]
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    frame = spark.createDataFrame([*edges, (7, 7), (None, 3)], "a int, b int")
    assert {r["node"]: r["component"] for r in connected_components(frame).collect()} == least(
        nodes, [e for e in edges if e[0] != e[1]])
