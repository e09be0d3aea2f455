"""Targets against step-by-step sharing, and the words that a mix takes."""

import random

import pytest
from pyspark.sql import functions as F

from souk.llm.source_mixing import mix_sources, repeat_documents


def shared(sizes, weights, share, cap):
    """Share by weight, clamp what is above its cap, and share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, target = share * sum(sizes.values()), set(names), {}
    while open_:
        part = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s for s in open_ if part[s] > cap * sizes[s]}
        if not over:
            return target | part
        for s in over:
            target[s] = cap * sizes[s]
            left -= target[s]
        open_ -= over
    return target


@pytest.mark.parametrize("share", [0.2, 1.5, 1.9, 5.0])
def test_mix(spark, share):
    rng = random.Random(5)
    rows = [(i, " ".join(["w"] * rng.choice([0, 1, 3, 50])), rng.choice(["a", "a", "a", "B", "é", None, "", "z"]))
            for i in range(900)] + [(900, None, "a"), (901, None, "only null"), (902, "x " * 400, "z"), (902, "x", "z")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string").withColumn("target", F.lit("x"))
    mixed = mix_sources(docs, [5, 2, 1], share, 2.0, seed=1).cache()
    sizes, taken, target = {}, {}, {}
    for r in mixed.collect():
        assert r["size"] == len((r["text"] or "").split()) and 0 <= r["taken"] <= 2 * r["size"]
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        target[r["source"]] = r["target"]
    assert target == pytest.approx(shared(sizes, [5, 2, 1], share, 2.0))
    assert all(abs(taken[s] - target[s]) <= 3 for s in sizes)
    again = mix_sources(docs.repartition(7), [5, 2, 1], share, 2.0, seed=1)
    assert sorted(map(str, again.collect())) == sorted(map(str, mixed.collect()))
    whole = mix_sources(docs, [5, 2, 1], share, 2.0, seed=1, whole_texts=True).cache()
    largest, taken = {}, {}
    for r in whole.collect():
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        largest[r["source"]] = max(largest.get(r["source"], 0), r["size"])
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
    # Rows with one id, of 400 words and of one, are taken together.
    assert all(-1 <= taken[s] - target[s] <= largest[s] + 1 for s in sizes)
    written = repeat_documents(whole)
    assert written.agg(F.sum(F.size(F.expr("filter(split(text, ' '), w -> w != '')")))).first()[0] == sum(
        taken.values())


def test_texts_stay_whole(spark):
    texts = {i: f"first line {i}\n  second\tline\n" * (1 + i % 7) for i in range(40)}
    docs = spark.createDataFrame([(i, t, "a" if i else "one document") for i, t in texts.items()],
                                 "doc_id int, text string, source string")
    for share in (0.3, 1.5):
        written = repeat_documents(mix_sources(docs, [1], share, 2.0, whole_texts=True)).collect()
        assert {r["source"] for r in written} == {"a", "one document"}
        assert all(r["text"] == texts[r["doc_id"]] for r in written)


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id int, text string, source string"), [1.0]).count() == 0
