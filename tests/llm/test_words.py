"""Word scanning against Python's own regular expressions."""

import re

import numpy as np
import pyarrow as pa

from souk.llm.words import ALPHANUMERIC, BLANK_PARTED, Words, slices

TEXTS = ["The  cat\tsat", None, "", "a", "\x0b one \x0c two\r\n", "Été, 2 x-y!", "ab", "b the cat sat the cat",
         "\x00 \x1f z"]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(pattern):
    return [re.findall(pattern, lowered(t)) for t in TEXTS]


def found(words):
    at = list(zip(words.starts, words.ends, strict=True))
    return [[bytes(words.data[a:b]).decode() for a, b in at[i:j]]
            for i, j in zip(words.first, words.first[1:])]


def test_words_match_regular_expressions():
    texts = pa.array(TEXTS)
    assert found(Words(texts, BLANK_PARTED)) == expected(r"[^\x20\x09-\x0D]+")
    assert found(Words(texts, ALPHANUMERIC)) == expected(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    assert found(Words(texts.slice(3, 3), BLANK_PARTED)) == expected(r"[^\x20\x09-\x0D]+")[3:6]


def test_equal_windows_have_equal_hashes_and_stay_inside_a_text():
    words = Words(pa.array(TEXTS), BLANK_PARTED)
    flat = [w for text in expected(r"[^\x20\x09-\x0D]+") for w in text]
    for n in (1, 2, 3):
        at, hashes = words.windows(n)
        runs = [tuple(flat[i:i + n]) for i in at]
        assert len(runs) == sum(max(0, c - n + 1) for c in words.counts)
        assert len(set(runs)) == len(set(hashes)) == len(set(zip(runs, hashes)))


def test_join_keeps_chosen_words():
    words = Words(pa.array(TEXTS), BLANK_PARTED, lower=False)
    parts = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in TEXTS]
    assert words.join(np.ones(len(words), bool)).to_pylist() == [" ".join(p) for p in parts]
    keep = np.arange(len(words)) % 2 == 0
    flags = iter(keep)
    assert words.join(keep).to_pylist() == [" ".join(w for w in p if next(flags)) for p in parts]


def test_slices_cover_all_rows_once():
    texts = pa.array(["x" * 10, None, "y" * 100, "", "z"])
    assert list(slices(texts, 12)) == [(0, 2), (2, 3), (3, 5)]
    assert list(slices(pa.array([], pa.string()))) == []
