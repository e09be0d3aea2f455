"""Variable-order context trees over symbols of one byte, kept as flat arrays.

A context is the run of up to ``depth`` symbols before a symbol. It stops at a
blank or end mark, so it never reaches into another text. The tree maps each
context to a node with the cost in bits of every symbol after it, one column per
model. Scoring walks all symbols of many texts at once.
"""

from __future__ import annotations

import numpy as np

from souk.llm.words import Words

BLANK, END = 0, 1
_DEAD = 1  # node 0 is the root; the walk stays in node 1 once a context is unknown


def letters(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row, and where each text begins.

    A text is its words, each closed by a blank, then one end mark.
    """
    sizes = words.ends - words.starts
    after = np.cumsum(sizes + 1)
    begins = after - sizes - 1 + words.text  # one end mark for each text before
    out = np.zeros(int(after[-1] if len(after) else 0) + len(words.counts), np.uint8)
    source = np.repeat(words.starts - np.concatenate([[0], np.cumsum(sizes)[:-1]])
                       if len(sizes) else words.starts, sizes) + np.arange(sizes.sum())
    goal = np.repeat(begins - words.starts, sizes) + source
    out[goal] = np.maximum(words.data[source], 2)  # 0 and 1 are taken
    before = np.concatenate([[0], after])[words.first]
    firsts = before[:-1] + np.arange(len(words.counts))
    out[before[1:] + np.arange(len(words.counts))] = END
    return out, firsts


def grams(symbol: np.ndarray, depth: int) -> np.ndarray:
    """Each symbol with its context in one number: the symbol lowest, the nearest context next."""
    out = symbol.astype(np.uint64)
    inside = np.ones(len(symbol), bool)
    padded = np.concatenate([np.full(depth, END, np.uint8), symbol])
    for k in range(1, depth + 1):
        before = padded[depth - k:len(padded) - k]
        out |= np.where(inside, before, 0).astype(np.uint64) << np.uint64(8 * k)
        inside &= before > END
    return out


class ContextTree:
    """Symbol costs by context, built from gram counts.

    ``counts`` has a row per gram and a column per model. With ``gain`` unset,
    every context is kept and unseen symbols escape to the next shorter context
    (prediction by partial matching, escape method C, seen symbols excluded).
    With ``gain`` set, each distribution is smoothed by the shorter context's, the
    more the more kinds of symbols it has. A context is kept only if it saves
    ``gain`` times the bits that it takes to state its distribution (half the log
    of its count for each kind of symbol), or if a longer context is kept.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, depth: int,
                 gain: float | None = None, least: int = 1):
        self.depth, models = depth, counts.shape[1]
        seen = np.unique(keys & np.uint64(255)).astype(np.int64)
        self.of = np.full(256, len(seen), np.int32)  # the last number: any byte never seen
        self.of[seen] = np.arange(len(seen))
        width = self.width = len(seen) + 1
        symbol = self.of[(keys & np.uint64(255)).astype(np.int64)]
        uniform = np.full((width, models), 1.0 / width, np.float32)
        dense = np.zeros((1, width, models), np.float32)
        np.add.at(dense[0], symbol, counts)
        chances = [_blend(dense, uniform[None], gain), np.ones((1, width, models), np.float32)]
        children = [np.full((2, width), _DEAD, np.int32)]
        parents, letters, kept = [], [], [np.ones(2, bool)]
        context, ids, total = keys >> np.uint64(8), np.zeros(len(keys), np.int64), 2
        above = chances[0]
        base = 0
        for k in range(1, depth + 1):
            own = context & np.uint64((1 << (8 * k)) - 1)
            live = ids >= 0
            if k > 1:  # nothing lies before the start of a word
                live &= (own >> np.uint64(8 * (k - 2))) & np.uint64(255) > END
            names, where = np.unique(own[live], return_inverse=True)
            sums = np.bincount(where, counts[live].sum(axis=1), len(names))
            good = sums >= least
            new = np.where(good, np.cumsum(good) - 1, -1)[where]
            ids[~live] = -1
            old = ids[live]
            ids[live] = new
            if not good.any():
                break
            parent = np.zeros(good.sum(), np.int64)
            parent[new[new >= 0]] = old[new >= 0]
            letter = self.of[((names[good] >> np.uint64(8 * (k - 1))) & np.uint64(255)).astype(int)]
            dense = np.zeros((len(parent), width, models), np.float32)
            chosen = ids >= 0
            np.add.at(dense, (ids[chosen], symbol[chosen]), counts[chosen])
            here = _blend(dense, above[parent], gain)
            saved = (dense * np.log2(here / above[parent])).sum(axis=(1, 2))
            kinds, seen_here = (dense > 0).sum(axis=(1, 2)), dense.sum(axis=(1, 2))
            kept.append(saved >= gain * kinds * np.log2(seen_here + 1) / 2 if gain is not None
                        else np.ones(len(parent), bool))
            parents.append(parent + base)
            letters.append(letter)
            chances.append(here)
            children.append(np.full((len(parent), width), _DEAD, np.int32))
            above, base = here, total
            total += len(parent)
        self._number(chances, children, parents, letters, kept, models)

    def _number(self, chances, children, parents, letters, kept, models):
        """Drop contexts that are not kept, and give the others their final places."""
        keep = np.concatenate(kept)
        first = np.cumsum([0, *map(len, kept)])
        for k in range(len(parents), 0, -1):
            keep[parents[k - 1][keep[first[k]:first[k + 1]]]] = True
        place = np.cumsum(keep) - 1
        child = np.concatenate(children)
        for k, (parent, letter) in enumerate(zip(parents, letters, strict=True), 1):
            own = np.arange(first[k], first[k + 1])
            good = keep[own]
            child[parent[good], letter[good]] = place[own[good]]
        self.nodes = int(keep.sum())
        self.child = child[keep].ravel()
        bits = [-np.log2(c[keep[a:b]]) for c, a, b in zip(chances, [0, 1, *first[1:-1]],
                                                           [1, 2, *first[2:]], strict=False)]
        self.bits = np.concatenate(bits).reshape(-1, models).astype(np.float32)
        # A byte that training never saw must also say which of 256 it is.
        self.bits[self.width - 1::self.width] += 8

    def costs(self, text: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Bits under each model of each text; ``begins`` says where texts begin."""
        own = self.of[text]
        node = np.zeros(len(own), np.int32)
        state = node.copy()
        for k in range(1, self.depth + 1):
            before = np.full(len(own), self.of[END], np.int32)
            before[k:] = own[:-k]
            node = self.child[node * self.width + before]
            state = np.where(node == _DEAD, state, node)
        return np.add.reduceat(self.bits[state * self.width + own], begins, axis=0,
                               dtype=np.float64)


def _blend(counts: np.ndarray, above: np.ndarray, gain: float | None) -> np.ndarray:
    """Symbol chances of contexts (nodes, symbols, models) from counts and the shorter context's."""
    total = counts.sum(axis=1, keepdims=True)
    kinds = (counts > 0).sum(axis=1, keepdims=True)
    if gain is not None:
        return (counts + (kinds + 1) * above) / (total + kinds + 1)
    unseen = np.where(counts > 0, 0, above)
    rest = unseen.sum(axis=1, keepdims=True)
    escape = np.where(rest > 0, kinds / np.maximum(total + kinds, 1), 0)
    # With every symbol seen there is nothing to escape to.
    seen = counts / np.maximum(np.where(rest > 0, total + kinds, total), 1)
    return np.where(total > 0, seen + escape * unseen / np.maximum(rest, 1e-30),
                    above).astype(np.float32)
