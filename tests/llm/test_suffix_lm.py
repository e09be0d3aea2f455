"""Word-frequency scores against plain counting; the tree on held-out documents."""

import random
import re
from collections import Counter, defaultdict
from math import log2, log10

import pytest
from pyspark.sql import functions as F

from souk.llm import pooling
from souk.llm.queries import text_likelihood
from souk.llm.suffix_lm import DEPTH, GAIN, LEAST, SHORTER, score_texts
from tests.conftest import tables


def tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def check(rows, found):
    counts = Counter(t for _, text, train in rows if train for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    expected = sorted((i, len(tokens(text)), sum(counts[t] > 0 for t in tokens(text)), n,
                       sum(log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in tokens(text)))
                      for i, text, _ in rows)
    found = sorted((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) for r in found)
    assert [f[:4] for f in found] == [e[:4] for e in expected]
    assert [f[4] for f in found] == pytest.approx([e[4] for e in expected], abs=1e-6)


def contexts(words, i):
    """The runs of up to DEPTH tokens before token i; the end mark comes before the first one."""
    for k in range(1, min(DEPTH, i + 1) + 1):
        yield (None, *words)[i + 1 - k:i + 1]


def plain_scores(rows):
    """The tree of all contexts in one dictionary, and each text's score by it."""
    after, counts, pairs = defaultdict(Counter), Counter(), []
    for i, text, train in rows:
        words = tuple(tokens(text))
        for at, word in enumerate(words):
            counts[word] += train
            pairs += [(context, word, train) for context in contexts(words, at)]
    for context, word, train in pairs:
        after[context][word] += train
    whole = sum(counts.values()) + 0.5 * (sum(n > 0 for n in counts.values()) + 1) + 0.5
    totals = {c: sum(words.values()) for c, words in after.items()}

    def chance(context, word):
        if not context:
            return (counts[word] + 0.5) / whole
        rest = SHORTER * (sum(n > 0 for n in after[context].values()) + 1)
        return (after[context][word] + rest * chance(context[1:], word)) / (totals[context] + rest)

    def keeps(context):
        kinds = sum(n > 0 for n in after[context].values())
        saved = sum(n * log2(chance(context, w) / chance(context[1:], w)) for w, n in after[context].items())
        return totals[context] >= LEAST and saved >= GAIN * kinds * log2(totals[context] + 1) / 2

    kept = {c for c in after if keeps(c)}
    return {i: sum(log10(chance(next((c for c in reversed([*contexts(words, at)]) if c in kept), ()), word))
                   for at, word in enumerate(words)) for i, text, _ in rows for words in [tokens(text)]}, kept


@pytest.mark.parametrize("chunk_bytes, range_bytes", [(1 << 20, 1 << 20), (3000, 9000), (700, 300)])
def test_scores_equal_a_tree_in_one_place(spark, monkeypatch, chunk_bytes, range_bytes):
    monkeypatch.setattr(pooling, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(pooling, "RANGE_BYTES", range_bytes)  # small ranges split the branches of most words
    rng = random.Random(3)
    phrases = [[f"w{int(rng.paretovariate(0.8)) % 60}" for _ in range(rng.randrange(2, 9))] for _ in range(40)]
    rows = [(i, " ".join(w for _ in range(rng.randrange(12)) for w in rng.choice(phrases)), rng.random() < 0.8)
            for i in range(300)]
    expected, kept = plain_scores(rows)
    assert {len(c) for c in kept} == {1, 2, 3}
    docs = spark.createDataFrame(rows, "doc_id int, text string, used boolean")
    found = {r["doc_id"]: r["score"] for r in score_texts(docs, F.col("used")).collect()}
    assert found == pytest.approx(expected, rel=1e-5, abs=1e-5)


@pytest.mark.parametrize("trained", [True, False])
def test_odd_rows(spark, monkeypatch, trained):
    monkeypatch.setattr(pooling, "CHUNK_BYTES", 40)
    monkeypatch.setattr(pooling, "RANGE_BYTES", 90)
    rows = [(1, "The cat the CAT", trained), (2, None, trained), (3, "", False), (4, "É é a\x0bcat", False),
            (5, "dog " * 3000, trained), (5, "dog", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, used boolean").withColumn("score", F.lit("clash"))
    found = score_texts(docs, F.col("used")).collect()
    check(rows, found)
    assert all(r["score"] < 0 for r in found)
    assert score_texts(docs.limit(0), F.col("used")).count() == 0


def test_rare_contexts_in_a_large_corpus(spark):
    filler = " ".join(f"w{i % 300}" for i in range(3000))
    rows = [(i, filler, True) for i in range(60)] + [(100 + i, f"rare{i % 400} pair{i % 400}", True) for i in range(1600)]
    rows += [(5000, "rare7 pair7", False), (5001, "rare7 pair8", False)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, used boolean")
    found = {r["doc_id"]: r for r in score_texts(docs, F.col("used")).where("doc_id >= 5000").collect()}
    assert found[5000]["base_score"] == pytest.approx(found[5001]["base_score"])
    assert found[5000]["score"] > found[5001]["score"] + 2


def test_every_word_is_context_and_prediction(spark):
    rows = [(i, f"left{i % 600} right{i % 600}", True) for i in range(2400)]
    rows += [(5000 + i, f"left{i} right{i}", False) for i in range(600)]
    rows += [(6000 + i, f"left{i} right{(i + 1) % 600}", False) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, used boolean")
    score = {r["doc_id"]: r["score"] for r in score_texts(docs, F.col("used")).collect()}
    assert all(score[5000 + i] > score[6000 + i] + 1 for i in range(600))


def test_held_out_documents(spark):
    folder = tables("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = text_likelihood(spark, folder).cache()
    held = {r["doc_id"]: r["held_out"] for r in found.collect()}
    check([(r["doc_id"], r["text"], not held[r["doc_id"]]) for r in docs.collect()], found.collect())
    better = found.where("held_out and n_tokens > 20").agg(F.avg((F.col("score") > F.col("base_score")).cast("int")))
    assert better.first()[0] > 0.9
