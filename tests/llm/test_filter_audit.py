"""Filters in every order, against plain Python over the same rows."""

from __future__ import annotations

import random
from itertools import permutations

import pytest

from souk.llm.filter_audit import (TEXT_FILTERS, TextTrie, audit_filters, crowded_prefixes, failed_filters,
                                   few_words, has_symbols, repetitive, shouting)


def rows():
    """Made-up documents with shared starts, copies, odd ids and a source that holds most rows."""
    pick = random.Random(5)
    starts = ["shared start of many pages " * 3, "", "Über ", "X" * 40]
    out = [(i, pick.choice(starts) + " ".join(pick.choices("ab cd ef # GH".split(), k=pick.choice([1, 3, 250]))),
            pick.choice(["web", "web", "web", "books", None, ""])) for i in range(150)]
    out += [(i, "the same", "web") for i in range(150, 250)]
    out += [(250, None, "web"), (251, "", "books"), (None, "the same", "books"), (252, "q" * 100_000, "web"),
            (253, "twice", "a"), (253, "twice", "b"), (3, "the same", "web")]
    return out


def masks(documents):
    least = {}
    for i, text, _ in documents:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    out = []
    for i, text, part in documents:
        body = (text or "").encode()
        mask = sum(1 << k for k, fails in enumerate(TEXT_FILTERS.values()) if fails(body))
        out.append((i, part or "", mask + 16 * (i is not None and i > least[text or ""])))
    return out


@pytest.mark.parametrize("trie_bytes", [128 << 20, 200])
def test_masks(spark, trie_bytes):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows()],
                                 "doc_id long, text string, source string, prefix string, mask int").repartition(4)
    found = failed_filters(docs, trie_bytes=trie_bytes).collect()
    assert sorted(map(tuple, found), key=str) == sorted(masks(rows()), key=str)


def test_prefixes_grow_until_few_texts_share_them(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, source string")
    crowded = crowded_prefixes(docs, "text", 200)
    start = b"shared start of many pages " * 3
    assert {start[:8], start[:32]} <= crowded and b"the same" not in crowded
    assert not crowded_prefixes(docs, "text", 1 << 20)


def test_counts_of_all_orders(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, source string")
    labels = spark.createDataFrame([(0, 1, 0), (1, 1, 1), (1, None, 0), (160, 1, None), (161, 0, 1)],
                                   "doc_id long, quality int, toxic int")
    good, toxic = {0, 1, 160}, {1, 161}
    found = {(r["part"], r["filter_order"], r["step"]): r for r in audit_filters(docs, labels).collect()}
    all_masks = masks(rows())
    assert len(found) == 120 * 5 * len({part for _, part, _ in all_masks})
    removals = {}
    for part in {p for _, p, _ in all_masks}:
        for order in permutations("ABCDE"):
            left = [(i, m) for i, p, m in all_masks if p == part]
            gone = []
            for step, name in enumerate(order, 1):
                bit = 1 << "ABCDE".index(name)
                removed = [x for x in left if x[1] & bit]
                left = [x for x in left if not x[1] & bit]
                r = found[part, "".join(order), step]
                assert (r["kept"], r["removed"], r["redundant"]) == (
                    len(left), len(removed), sum(1 for _, m in gone if m & bit))
                assert r["good_lost"] == sum(i in good for i, _ in removed)
                assert r["toxic_lost"] == sum(i in toxic for i, _ in removed)
                assert r["unique_fails"] == sum(p == part and m == bit for _, p, m in all_masks)
                gone += removed
                removals[part, name] = removals.get((part, name), 0) + len(removed)
    assert all(r["shapley"] == removals[part, order[step - 1]] for (part, order, step), r in found.items())
    assert audit_filters(docs.limit(0), labels).count() == 0


def test_text_filters():
    assert few_words(b"a " * 199) and not few_words(b"a\n" * 200)
    assert repetitive(b"a a a") and not repetitive(b"a b a b") and not repetitive(b"")
    assert shouting("ABC é".encode()) and not shouting("é".encode() * 49 + b"A") and shouting("é".encode() * 48 + b"A")
    assert has_symbols(b"50%") and not has_symbols("fünfzig".encode())


def test_trie_holds_each_text_once():
    trie = TextTrie()
    for i, text in enumerate([b"", b"ab", b"abc", b"abd", b"a", b"ab", b"xy"]):
        later = trie.add(text, (10 - i,))
        assert later == ([(9,)] if i == 5 else [])
    assert sorted(trie.firsts()) == [(4,), (5,), (6,), (7,), (8,), (10,)]
