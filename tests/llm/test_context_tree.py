"""Context trees against plain per-symbol walks, and chances that add up to one."""

import numpy as np
import pyarrow as pa
import pytest

from souk.llm.context_tree import END, ContextTree, grams, letters
from souk.llm.words import BLANK_PARTED, Words

TEXTS = ["the cat sat on the mat", "", None, "a that hat", "ca\x00t \x01"]


def test_symbols_close_words_and_texts():
    text, begins = letters(Words(pa.array(["ab c", None, "d"]), BLANK_PARTED))
    assert text.tolist() == [97, 98, 0, 99, 0, 1, 1, 100, 0, 1]
    assert begins.tolist() == [0, 6, 7]
    assert letters(Words(pa.array([None, ""], pa.string()), BLANK_PARTED))[0].tolist() == [1, 1]


def test_contexts_stop_at_the_start_of_the_word():
    text, _ = letters(Words(pa.array(["ab c"]), BLANK_PARTED))
    parts = [[int(g) >> (8 * k) & 255 for k in range(4)] for g in grams(text, 3)]
    assert parts == [[97, END, 0, 0], [98, 97, END, 0], [0, 98, 97, END], [99, 0, 0, 0],
                     [0, 99, 0, 0], [END, 0, 0, 0]]


@pytest.mark.parametrize("gain", [None, 0.5])
def test_costs_equal_a_walk_per_symbol(gain):
    words = Words(pa.array(TEXTS), BLANK_PARTED)
    text, begins = letters(words)
    keys, n = np.unique(grams(text, 3), return_counts=True)
    tree = ContextTree(keys, np.stack([n, n[::-1]], axis=1).astype(np.float32), 3, gain)
    bits, child = tree.bits.reshape(-1, tree.width, 2), tree.child.reshape(-1, tree.width)
    chances = np.exp2(-bits)
    chances[:, -1] *= 256  # unseen bytes share the last symbol
    assert np.allclose(np.delete(chances, 1, axis=0).sum(axis=1), 1, atol=1e-4)
    expected = np.zeros((len(TEXTS), 2))
    for t, begin in enumerate(begins):
        for i in range(begin, [*begins, len(text)][t + 1]):
            node = state = 0
            for k in range(1, 4):
                before = text[i - k] if i >= k else END
                node = child[node, tree.of[before]]
                if node == 1:
                    break
                state = node
            expected[t] += bits[state, tree.of[text[i]]]
    assert np.allclose(tree.costs(text, begins), expected, rtol=1e-5)
