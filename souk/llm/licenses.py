"""Find licence notices in texts with a positional index of rare words.

Each licence template is a notice with one mandatory key phrase. The index maps
the rarest word of each key phrase, by document frequency over the corpus, to
its templates. A document looks up only those words; a template matches where
all words of its key phrase stand at the right distance. The share of the
notice's other words that are in place too says how complete the notice is.
DataFrame operations do all of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of digits, letters and characters outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Licence label, whole notice, and the phrase in it that must be present.
TEMPLATES = (
    ("mit", "released under the mit license", "under the mit license"),
    ("mit", "released under the mit license", "mit license"),  # headings too
    ("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("gpl-2", "licensed under the gnu general public license version 2",
     "gnu general public license version 2"),
    ("gpl-3", "licensed under the gnu general public license version 3",
     "gnu general public license version 3"),
    ("lgpl", "licensed under the gnu lesser general public license",
     "gnu lesser general public license"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0",
     "mozilla public license v 2"),
    ("bsd-3", "licensed under the bsd 3 clause license", "bsd 3 clause license"),
    ("bsd-2", "licensed under the bsd 2 clause license", "bsd 2 clause license"),
    # Short forms.
    ("apache-2", "licensed under the apache license 2 0", "apache license 2 0"),
    ("apache-2", "licensed under the apache 2 0 license", "apache 2 0 license"),
    ("gpl-2", "licensed under gplv2", "gplv2"),
    ("gpl-3", "licensed under gplv3", "gplv3"),
    ("mpl-2", "mozilla public license version 2 0", "mozilla public license version 2"),
    # The licences' own texts. Both BSD texts share one phrase; only the longer has the other.
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
     "software and associated documentation files", "software and associated documentation files"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are "
     "permitted", "redistribution and use in source and binary forms"),
    ("bsd-3", "contributors may be used to endorse or promote products derived from this software",
     "contributors may be used to endorse or promote products"),
)
#: Key phrases whose every place is counted; the others only add their label.
COUNTED = ("under the mit license", "apache license version 2", "cc by nc")
_COMMON = {"the", "to", "of", "under"}  # say nothing about a licence


def _words(text: Column) -> Column:
    # Outside A-Z, lower() makes an ASCII letter only of the Kelvin sign, and no template has a k.
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)),
                      F.array().cast("array<string>"))


def _index(texts: DataFrame) -> dict[str, list[Column]]:
    """Postings by rarest key word: label and the distances of key and notice words from it."""
    known = sorted({w for _, _, phrase in TEMPLATES for w in phrase.split()})
    present = F.array_distinct(F.filter(_words(F.col("text")), lambda w: w.isin(known)))
    counts = dict(texts.select(F.explode(present).alias("word")).groupBy("word").count()
                  .collect())  # one row for each word of the key phrases
    postings: dict[str, list[Column]] = {}
    for label, notice, phrase in TEMPLATES:
        words, key = notice.split(), phrase.split()
        start = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        rarest = min(range(len(key)), key=lambda i: (counts.get(key[i], 0), key[i]))

        def distances(chosen, words=words, anchor=start + rarest):
            return F.array(*[F.struct(F.lit(words[i]).alias("word"), F.lit(i - anchor).alias("at"))
                             for i in chosen])

        postings.setdefault(key[rarest], []).append(F.struct(
            F.lit(label).alias("label"), F.lit(phrase).alias("phrase"), F.lit(-rarest).alias("start"),
            distances(range(start, start + len(key))).alias("key"),
            distances([i for i, w in enumerate(words) if w not in _COMMON]).alias("notice")))
    return postings


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``license``.

    Its fields: n_words; found, with one entry per place of a key phrase (label,
    phrase, at: word number of the phrase's start, share: part of the notice's words
    in place); labels, distinct and sorted. A-Z count as lower case. Null and empty texts have
    no words and no labels. An input column named ``license`` is replaced.
    """
    postings = _index(docs.select(F.col(text_col).alias("text")))
    index = F.create_map(*[x for word, rows in postings.items()
                           for x in (F.lit(word), F.array(*rows))])

    def matches(words: Column) -> Column:
        def in_place(word: Column, hit: Column) -> Column:
            return F.get(words, word["at"] + hit["at"]).eqNullSafe(word["word"])

        def of(hit: Column) -> Column:
            fits = F.filter(F.element_at(index, hit["word"]),
                            lambda t: F.forall(t["key"], lambda w: in_place(w, hit)))
            return F.transform(fits, lambda t: F.struct(
                t["label"].alias("label"), t["phrase"].alias("phrase"), (hit["at"] + t["start"]).alias("at"),
                (F.size(F.filter(t["notice"], lambda w: in_place(w, hit)))
                 / F.size(t["notice"])).alias("share")))

        rare = F.array_compact(F.transform(words, lambda word, at: F.when(
            word.isin(list(postings)), F.struct(word.alias("word"), at.alias("at")))))
        return F.flatten(F.transform(rare, of))

    read = docs.withColumn("license", _words(F.col(text_col)))
    found = read.withColumn("license", F.struct(
        F.size("license").alias("n_words"), matches(F.col("license")).alias("found")))
    return found.withColumn("license", F.col("license").withField(
        "labels", F.array_sort(F.array_distinct(F.col("license")["found"]["label"]))))
