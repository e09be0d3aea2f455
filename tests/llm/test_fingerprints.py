"""Estimated likeness against the exact Jaccard similarity of word runs."""

import random

import numpy as np
from pyspark.sql import functions as F

from souk.llm.fingerprints import fingerprint, likeness


def runs(text):
    w = (text or "").lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_likeness_is_near_the_exact_similarity(spark):
    rng = random.Random(2)
    pairs = [(None, ""), ("", "a"), ("a b", "A  b"), ("a", "b"), ("a b c d e", "a b c d e f")]
    for n in (8, 40, 400, 30000):
        for part in (0, 0.02, 0.1, 0.5, 1):
            w = [str(rng.randrange(10**6)) for _ in range(n)]
            other = [x if rng.random() > part else "new" + x for x in w]
            pairs.append((" ".join(w), " ".join(other)))
    docs = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "id int, a string, b string")
    rows = docs.select("id", fingerprint("a").alias("x"), fingerprint("b").alias("y")).select(
        "*", likeness("x", "y").alias("near")).collect()
    errors = []
    for r in rows:
        a, b = map(runs, pairs[r["id"]])
        exact = len(a & b) / len(a | b) if a or b else 1.0
        errors.append(r["near"] - exact)
        assert (r["x"] == r["y"]) == (a == b)
    assert np.abs(errors).max() < 0.13 and np.abs(np.mean(errors)) < 0.03


def test_null_fingerprints_and_empty_tables(spark):
    none = F.lit(None).cast("binary")
    assert spark.range(1).select(likeness(none, fingerprint(F.lit("a")))).first()[0] is None
    assert spark.createDataFrame([], "text string").select(fingerprint("text")).count() == 0
