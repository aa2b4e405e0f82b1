"""Counting phrases in bounded memory: a shallow trie over word ids with hash tables as leaves.

The first word of a phrase leads to a container, a hash table from the remaining words to a
count. A container that grows too large bursts: it becomes a node with one container for each
next word. When all containers together take too much memory, the largest leave it whole, as a
run of phrases in order; runs that hold the same phrases are added up later.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from .key_filter import KeyFilter

#: Bits of a word id. Three ids beside the first word fill a 63-bit key; 0 stands for "no further word".
ID_BITS = 21
REST_BITS = 3 * ID_BITS
REST = (1 << REST_BITS) - 1
BREAK = 1


class WordIds(dict):
    """Ids of the words of a language in order of appearance. Id 0 is no word, id 1 a break between pieces of text.

    A word that ``wanted`` certainly does not hold counts as a break.
    """

    def __init__(self, lang: str, wanted: KeyFilter | None = None):
        super().__init__({b"\n": BREAK})
        self.seed, self.wanted = xxhash.xxh64_intdigest(lang), wanted
        self.names, self.hashes, self.characters = [b"", b"\n"], [0, 0], 0

    def __missing__(self, word: bytes) -> int:
        key = xxhash.xxh64_intdigest(word, self.seed)
        self.characters += len(word)
        if self.wanted is not None and key not in self.wanted:
            self[word] = BREAK
            return BREAK
        self[word] = new = len(self.names)
        self.names.append(word)
        self.hashes.append(key)
        return new


class PhraseTrie:
    """Counts phrases of up to ``longest`` words."""

    def __init__(self, longest: int, burst: int = 20_000):
        self.longest, self.burst = longest, burst
        self.top: dict[int, Counter | dict] = {}
        self.entries = 0
        self.singles = np.zeros(0, np.int64)

    def add_words(self, words: np.ndarray) -> None:
        """Count single words, which stand in the first level of the trie itself."""
        n = np.bincount(words, minlength=len(self.singles))
        n[: len(self.singles)] += self.singles
        self.singles = n

    def add(self, first: np.ndarray, rest: np.ndarray) -> None:
        """Count longer phrases given by the ids of their first word and of the others, the latter packed from the left."""
        self._add(self.top, first, rest, self.longest - 1)

    def _add(self, node: dict, first: np.ndarray, rest: np.ndarray, further: int) -> None:
        order = np.argsort(first, kind="stable")
        first, rest = first[order], rest[order]
        cuts = np.flatnonzero(np.diff(first, prepend=-1, append=-1))
        words, keys, cuts = first[cuts[:-1]].tolist(), rest.tolist(), cuts.tolist()
        for word, a, b in zip(words, cuts[:-1], cuts[1:], strict=True):
            child = node.get(word)
            if child is None:
                child = node[word] = Counter()
            if isinstance(child, Counter):
                before = len(child)
                child.update(keys[a:b])
                self.entries += len(child) - before
                if len(child) > self.burst and further > 1:
                    node[word] = _split(child)
            else:
                self._add(child, rest[a:b] >> REST_BITS - ID_BITS, rest[a:b] << ID_BITS & REST, further - 1)

    def spill(self, names: list[bytes], keep: int = 0) -> tuple[pd.arrays.ArrowExtensionArray, np.ndarray]:
        """Remove single words and the largest containers until ``keep`` phrases are left. Gives the removed ones with their counts, in order of the words."""
        leaves = sorted(_containers(self.top, []), key=lambda leaf: -len(leaf[0][leaf[1][-1]]))
        gone, paths = [], []
        for node, path in leaves:
            if self.entries <= keep:
                break
            gone.append(node.pop(path[-1]))
            paths.append((path + [0] * 4)[:4])
            self.entries -= len(gone[-1])
        sizes = np.array([len(c) for c in gone], np.int64)
        total = int(sizes.sum())
        keys = np.fromiter(chain.from_iterable(gone), np.int64, total)
        counts = np.fromiter(chain.from_iterable(c.values() for c in gone), np.int64, total)
        words = np.repeat(np.array(paths, np.int64).reshape(-1, 4), sizes, axis=0)
        depth = np.repeat(np.array([sum(w > 0 for w in p) for p in paths], np.int64), sizes)
        for at in range(1, self.longest):
            further = depth <= at
            words[further, at] = keys[further] >> REST_BITS - ID_BITS
            keys[further] = keys[further] << ID_BITS & REST
        single = np.flatnonzero(self.singles)
        if len(single):
            words = np.concatenate([np.stack([single, *[np.zeros_like(single)] * 3], 1), words])
            counts, self.singles = np.concatenate([self.singles[single], counts]), self.singles[:0]
        return _in_order(words[:, : self.longest], counts, names)


def _split(container: Counter) -> dict[int, Counter]:
    node: dict[int, Counter] = {}
    for key, n in container.items():
        node.setdefault(key >> REST_BITS - ID_BITS, Counter())[key << ID_BITS & REST] = n
    return node


def _containers(node: dict, path: list[int]) -> Iterator[tuple[dict, list[int]]]:
    """All containers below ``node``, each with the node that holds it and the words that lead to it."""
    for word, child in node.items():
        if isinstance(child, Counter):
            yield node, [*path, word]
        else:
            yield from _containers(child, [*path, word])


def _in_order(words: np.ndarray, counts: np.ndarray, names: list[bytes]) -> tuple[pd.arrays.ArrowExtensionArray, np.ndarray]:
    used = np.flatnonzero(np.bincount(words.ravel(), minlength=1))
    known = pa.array([names[i] for i in used.tolist()], pa.binary())
    by_name = pc.sort_indices(known).to_numpy()
    known, rank = known.take(pa.array(by_name)), np.zeros(used.max(initial=0) + 1, np.int64)
    rank[used[by_name]] = np.arange(len(used))
    at = rank[words]
    order = np.lexsort(at.T[::-1])
    at = at[order]
    phrases = known.take(pa.array(at[:, 0]))
    further = pa.array([b" " + n if n else b"" for n in known.to_pylist()], pa.binary())
    for column in at.T[1:]:
        phrases = pc.binary_join_element_wise(phrases, further.take(pa.array(column)), b"")
    return pd.arrays.ArrowExtensionArray(phrases), counts[order]
