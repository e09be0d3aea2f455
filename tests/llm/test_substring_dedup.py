"""Removal of repeated passages against a plain search over all windows."""

import random

import pytest
from pyspark.sql import functions as F

from souk.llm import pooling
from souk.llm.substring_dedup import remove_repeats


def plain(rows, n):
    first, texts, words = {}, dict(rows), [(i, (t or "").split()) for i, t in rows]
    for i, w in words:
        for k in range(len(w) - n + 1):
            first[tuple(w[k:k + n])] = min(i, first.get(tuple(w[k:k + n]), i))
    out = []
    for i, w in words:
        gone = {j for k in range(len(w) - n + 1) if first[tuple(w[k:k + n])] < i for j in range(k, k + n)}
        left = " ".join(x for j, x in enumerate(w) if j not in gone) if gone else texts[i]
        out.append((i, len(w), len(gone), left))
    return sorted(out, key=str)


@pytest.mark.parametrize("length, chunk", [(13, 2 << 20), (13, 300), (4, 300)])
def test_removal_equals_a_plain_search(spark, monkeypatch, length, chunk):
    monkeypatch.setattr(pooling, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(pooling, "RANGE_BYTES", 4 * chunk)
    rng = random.Random(length)
    passages = [" ".join(str(rng.randrange(99)) for _ in range(rng.choice([12, 13, 14, 60]))) for _ in range(12)]
    rows = [(i, " ".join(rng.choice([*passages, str(rng.random()), "a", "A"]) for _ in range(rng.randrange(9))))
            for i in range(120)]
    rows += [(200, None), (201, ""), (202, " \t"), (203, "a " * 500), (204, "a " * 20), (205, rows[7][1]), (205, rows[7][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_words", F.lit(1)).withColumn(
        "_id", F.lit("other"))
    out = remove_repeats(docs.repartition(3), length)
    found = sorted(((r["doc_id"], r["n_words"], r["n_removed"], r["text"]) for r in out.collect()), key=str)
    assert found == plain(rows, length)
    assert out.columns == ["doc_id", "text", "_id", "n_words", "n_removed"]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
