"""Toxicity severity by cumulative-link ordinal regression on sparse word counts.

A document's severity grade follows P(grade >= k) = logistic(w.x - cut[k]): one
weight per word, shared by all thresholds, and rising cuts. The words are those
that labelled toxic documents use far more often than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.words import ALPHANUMERIC, Words, slices

_CLASS_DOCS = 10_000
_MAX_WORDS = 500


class SeverityModel:
    """Word weights and cuts; grades run from 0 to the number of cuts."""

    def __init__(self, words: np.ndarray, weights: np.ndarray, cuts: np.ndarray):
        self.words, self.weights, self.cuts = words, weights, cuts

    def chances(self, features: np.ndarray) -> np.ndarray:
        """P(grade >= k) for each row and k >= 1."""
        return _logistic((features @ self.weights)[:, None] - self.cuts)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def word_counts(texts: pa.Array, known: np.ndarray) -> np.ndarray:
    """Times each of the ``known`` word hashes (sorted) occurs in each text."""
    out = np.zeros((len(texts), len(known)), np.float32)
    for i, j in slices(texts):
        words = Words(texts.slice(i, j - i), ALPHANUMERIC)
        where = np.minimum(np.searchsorted(known, words.hashes), max(0, len(known) - 1))
        hit = known[where] == words.hashes if len(known) else np.zeros(len(words), bool)
        np.add.at(out, (i + words.text[hit], where[hit]), 1)
    return out


def labelled_sample(docs: DataFrame, labels: DataFrame, class_docs: int = _CLASS_DOCS) -> DataFrame:
    """Text and label of about ``class_docs`` labelled documents per class, chosen by id.

    The chosen labels are so few that they are broadcast; texts are not moved.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").distinct()
    have = dict(known.groupBy("toxic").count().collect())
    chance = F.when(F.col("toxic") == 1, min(1.0, class_docs / have.get(1, 1))).otherwise(
        min(1.0, class_docs / have.get(0, 1)))
    draw = F.pmod(F.xxhash64(F.lit("toxicity"), "doc_id"), F.lit(1_000_000)) / 1e6
    return docs.select("doc_id", "text").join(
        F.broadcast(known.where(draw < chance)), "doc_id").select("text", "toxic")


def telling_words(sample: DataFrame, max_words: int = _MAX_WORDS) -> np.ndarray:
    """Hashes of the words that mark toxic documents, by how far chance is exceeded."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            for i, j in slices(batch["text"]):
                words = Words(batch["text"].slice(i, j - i), ALPHANUMERIC)
                pairs = np.unique(np.stack([words.hashes, words.text.astype(np.uint64)]), axis=1)
                keys, where = np.unique(pairs[0], return_inverse=True)
                bad = np.bincount(where, toxic[i:j][pairs[1].astype(int)], len(keys))
                yield pa.RecordBatch.from_pydict({
                    "word": keys.view(np.int64), "bad": bad.astype(np.int64),
                    "docs": np.bincount(where, minlength=len(keys))})

    totals = sample.agg(F.avg("toxic"), F.count("*")).first()
    if not totals[1]:
        return np.zeros(0, np.uint64)
    expected = F.col("docs") * F.lit(totals[0])
    excess = (F.col("bad") - expected) / F.sqrt(expected * F.lit(1.0001 - totals[0]))
    found = (sample.mapInArrow(count, "word long, bad long, docs long").groupBy("word")
             .agg(F.sum("bad").alias("bad"), F.sum("docs").alias("docs"))
             .where((excess >= 5) | (F.col("bad") == F.col("docs")) & (F.col("docs") >= 5))
             .orderBy(excess.desc(), "word").limit(max_words).toArrow())
    return np.sort(found["word"].to_numpy().view(np.uint64))


def fit_severity(features: np.ndarray, grades: np.ndarray, steps: int = 400,
                 penalty: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and rising cuts that make the grades most likely (Adam on all rows)."""
    top = int(grades.max(initial=1))
    known = np.concatenate([np.zeros(features.shape[1]), [0.0], np.zeros(top - 1)])
    moment, spread = np.zeros_like(known), np.zeros_like(known)
    rows = np.arange(len(grades))
    for step in range(1, steps + 1):
        weights, first, gaps = known[:-top], known[-top], np.exp(known[len(known) - top + 1:])
        cuts = first + np.concatenate([[0], np.cumsum(gaps)])
        above = np.hstack([np.ones((len(rows), 1)), _logistic((features @ weights)[:, None] - cuts),
                           np.zeros((len(rows), 1))])
        chance = np.maximum(above[rows, grades] - above[rows, grades + 1], 1e-12)
        slope = above * (1 - above)
        pull = np.zeros((len(rows), top + 2))
        pull[rows, grades] += slope[rows, grades] / chance
        pull[rows, grades + 1] -= slope[rows, grades + 1] / chance
        pull = pull[:, 1:-1] / max(1, len(rows))  # of the log likelihood, by each threshold's score
        by_cut = -pull.sum(axis=0)
        grad = np.concatenate([features.T @ pull.sum(axis=1) - penalty * weights, [by_cut.sum()],
                               gaps * np.cumsum(by_cut[::-1])[::-1][1:]])
        moment = 0.9 * moment + 0.1 * grad
        spread = 0.99 * spread + 0.01 * grad**2
        known += 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return known[:-top], known[-top] + np.concatenate(
        [[0], np.cumsum(np.exp(known[len(known) - top + 1:]))])


def train_severity(docs: DataFrame, labels: DataFrame,
                   class_docs: int = _CLASS_DOCS) -> SeverityModel:
    """Learn from about ``class_docs`` toxic and as many other labelled documents.

    Labels say toxic or not. Toxic documents with more telling words than the
    median one get grade 2, the others grade 1, and documents that are not toxic
    grade 0. Without labelled documents every text gets a severity of almost 0.
    """
    sample = labelled_sample(docs, labels, class_docs)
    known = telling_words(sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = word_counts(batch["text"], known)
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"].cast(pa.int32()), pa.array([c.tobytes() for c in counts], pa.binary())],
                ["toxic", "counts"])

    rows = sample.mapInArrow(count, "toxic int, counts binary").toArrow()
    if not len(rows) or not len(known):
        return SeverityModel(known, np.zeros(len(known)), np.array([10.0, 20.0]))
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.float32).reshape(-1, len(known))
    toxic, used = rows["toxic"].to_numpy() == 1, counts.sum(axis=1)
    middle = np.median(used[toxic]) if toxic.any() else 0
    weights, cuts = fit_severity(np.log1p(counts), toxic * (1 + (used > middle)).astype(int))
    return SeverityModel(known, weights, cuts)


def grade_toxicity(docs: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``toxicity``: severity, chance, grade and toxic.

    severity is the expected grade, chance that of grade 1 or more, grade the
    likeliest one, and toxic says that chance is at least a half. Null and empty
    texts are graded like any text without telling words. An input column named
    ``toxicity`` is replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<severity:double,chance:double,grade:int,toxic:boolean>")
    def grade(texts: pa.Array) -> pa.Array:
        above = known.value.chances(np.log1p(word_counts(texts, known.value.words)))
        each = -np.diff(np.hstack([np.ones((len(above), 1)), above, np.zeros((len(above), 1))]))
        return pa.StructArray.from_arrays(
            [pa.array(above.sum(axis=1)), pa.array(above[:, 0]),
             pa.array(each.argmax(axis=1).astype(np.int32)), pa.array(above[:, 0] >= 0.5)],
            ["severity", "chance", "grade", "toxic"])

    return docs.withColumn("toxicity", grade(F.col(text_col)))
