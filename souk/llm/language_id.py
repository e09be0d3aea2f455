"""Language identification by prediction by partial matching (PPM).

For each language, byte contexts of up to three letters are counted on a
bounded sample of labelled documents, then frozen. A text goes to the language
whose model codes it in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.context_tree import ContextTree, grams, letters
from souk.llm.words import Words, slices

DEPTH = 3
_BYTES = np.arange(256)
#: Lower-case letters and all bytes of characters outside ASCII.
LETTERS = ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
UNKNOWN = "und"


class LanguageModel:
    """Frozen PPM statistics of some languages."""

    def __init__(self, langs: list[str], tree: ContextTree | None):
        self.langs, self.tree = langs, tree

    def predict(self, texts: pa.Array) -> tuple[list[str], list[float], list[float]]:
        """Language, share of belief in it, and its bits per byte for each text."""
        words = Words(texts, LETTERS)
        found = np.array([bool(n) for n in words.counts])
        for t in np.flatnonzero(found):  # characters outside ASCII need not be letters
            own = slice(words.first[t], words.first[t + 1])
            if (words.data[words.starts[own]] >= 128).all():
                found[t] = any(c.isalpha() for c in texts[t].as_py())
        if self.tree is None:
            return [UNKNOWN] * len(found), [0.0] * len(found), [0.0] * len(found)
        bits = self.tree.costs(*letters(words))
        best = bits.argmin(axis=1)
        least = bits.min(axis=1)
        belief = 1 / np.exp2(np.clip(least[:, None] - bits, -1000, 0)).sum(axis=1)
        size = np.bincount(words.text, words.ends - words.starts + 1, len(found)) + 1
        return ([self.langs[b] if f else UNKNOWN for b, f in zip(best, found, strict=True)],
                np.where(found, belief, 0.0).tolist(), (least / size).tolist())


def train_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    id_col: str = "doc_id", sample_docs: int = 2000,
                    max_grams: int = 1_000_000) -> LanguageModel:
    """Learn from about ``sample_docs`` whole documents per language, chosen by id.

    Rows with a null text or language are not used. Of all byte runs found, the
    ``max_grams`` most frequent are kept, which bounds the model. Without any
    labelled row the model answers ``und`` to every text.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"),
        F.col(lang_col).cast("string").alias("lang"))
    have = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not have:
        return LanguageModel([], None)
    langs = sorted(have)
    chance = F.element_at(F.create_map(*[F.lit(x) for lang in langs for x in (
        lang, min(1.0, sample_docs / have[lang]))]), F.col("lang"))
    draw = F.pmod(F.xxhash64(F.lit("languages"), "id"), F.lit(1_000_000)) / 1e6
    sample = rows.where(draw < chance).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = np.array([langs.index(x) for x in batch["lang"].to_pylist()], np.int64)
            for i, j in slices(batch["text"]):
                text, begins = letters(Words(batch["text"].slice(i, j - i), LETTERS))
                own = np.repeat(lang[i:j], np.diff([*begins, len(text)]))
                for k in np.unique(own):
                    keys, n = np.unique(grams(text, DEPTH)[own == k], return_counts=True)
                    yield pa.RecordBatch.from_pydict(
                        {"gram": keys.view(np.int64), "lang": np.full(len(keys), k, np.int32),
                         "n": n})

    counted = (sample.mapInArrow(count, "gram long, lang int, n long")
               .groupBy("gram", "lang").agg(F.sum("n").alias("n"))
               .orderBy(F.desc("n"), "gram", "lang").limit(max_grams).toArrow())
    keys, where = np.unique(counted["gram"].to_numpy().view(np.uint64), return_inverse=True)
    counts = np.zeros((len(keys), len(langs)), np.float32)
    counts[where, counted["lang"].to_numpy()] = counted["n"].to_numpy()
    return LanguageModel(langs, ContextTree(keys, counts, DEPTH))


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                      into: str = "language") -> DataFrame:
    """``docs`` with a column ``into``: lang_pred, score (0 to 1) and bits per byte.

    A text that is null, empty or without any letter is ``und`` with score 0. Of
    languages that code a text equally well, the first by name is taken. An input
    column of that name is replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double,bits:double>")
    def predict(texts: pa.Array) -> pa.Array:
        parts = [known.value.predict(texts.slice(i, j - i)) for i, j in slices(texts)]
        columns = [[x for part in parts for x in part[c]] for c in range(3)]
        return pa.StructArray.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.float64()),
             pa.array(columns[2], pa.float64())], ["lang_pred", "score", "bits"])

    # Spark repeats the call of a deterministic function for each place that uses its result.
    return docs.withColumn(into, predict.asNondeterministic()(F.col(text_col)))


def keep_known_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                         lang_col: str | None = None) -> DataFrame:
    """``docs`` whose text is in one of the model's languages, in the same columns.

    Rejected are null texts, texts without letters, and texts whose best language needs
    over eight bits a byte: the plain bytes are shorter, so no language predicts them.
    Where ``lang_col`` is null, it is filled with the language found.
    """
    found = identify_language(docs, model, text_col, into="_language")
    own = F.col("_language")
    found = found.where((own["lang_pred"] != UNKNOWN) & (own["bits"] <= 8))
    if lang_col:
        found = found.withColumn(lang_col, F.coalesce(lang_col, own["lang_pred"]))
    return found.select(*docs.columns)
