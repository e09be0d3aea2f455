"""Copies of a text are found exactly, whatever buckets and keys they fall into."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from souk.llm.exact_dedup import drop_copies, find_copies, index_texts

SCHEMA = "doc_id long, text string, key string, id int"


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    out = []
    for text, ids in groups.items():
        least = min((i for i in ids if i is not None), default=None)
        out += [(i, least, len(ids), i == least, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=str)


def texts():
    """Copies, white-space variants, null and empty texts, a long one and one group of a third of all rows."""
    rows = [(i, f"text {i % 40}") for i in range(200)] + [(i, "the same") for i in range(200, 300)]
    rows += [(300, " a\t\nb "), (301, " a b "), (302, "a b"), (303, None), (304, ""), (305, "\n"), (306, " "),
             (307, "long " * 50_000), (308, "long  " * 50_000), (None, "text 1"), (None, "nobody's"),
             (309, "twice"), (309, "twice")]
    return [(i, t, "other", 1) for i, t in rows]


@pytest.mark.parametrize("bits, bucket_texts", [(64, 1 << 18), (64, 4), (3, 2)])
def test_every_copy_names_the_least_id(spark, scratch_dir, bits, bucket_texts):
    docs = spark.createDataFrame(texts(), SCHEMA).repartition(5)
    index = index_texts(docs, scratch_dir, bucket_texts=bucket_texts, key_bits=bits)
    found = find_copies(docs, index, key_bits=bits)
    assert sorted(map(tuple, found.collect()), key=str) == expected(texts())
    loads = index.groupBy("bucket").agg(F.count_distinct("key").alias("keys")).collect()
    assert max(r["keys"] for r in loads) <= bucket_texts
    if bucket_texts == 4:
        assert len(loads) > 10
    if bits == 3:
        assert index.groupBy("key").count().where("count > 1").count() > 0


def test_documents_of_another_corpus(spark, scratch_dir):
    index = index_texts(spark.createDataFrame([(1, "a b"), (2, "a  b"), (3, "c")], "doc_id long, text string"),
                        scratch_dir)
    new = spark.createDataFrame([(7, "a b"), (8, "d")], "doc_id long, text string")
    assert sorted(tuple(r)[:4] for r in find_copies(new, index).collect()) == [(7, 1, 2, False), (8, 8, 1, True)]


def test_dropping_keeps_columns_and_firsts(spark):
    docs = spark.createDataFrame(texts(), SCHEMA)
    left = drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.where("doc_id is not null").collect()) == sorted(
        i for i, _, _, kept, _ in expected(texts()) if kept and i is not None)
    assert find_copies(docs.limit(0)).count() == 0
