"""Finding the pieces of many words at once, for a vocabulary built by merges.

All words take their steps together, as arrays. In such a vocabulary each position of a word has one
path at most, so a word goes on with the longest piece that may follow. Where none may, it gives up the
piece before and tries the next shorter one there.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd

#: Bits of a character or a piece id in a key, and how many pairs of pieces are remembered. A pair takes the place of an older one.
KEY_BITS, PAIRS = 21, 1 << 20


class WordPieces:
    """``may_follow`` tells whether the second of two pieces may follow the first. A character without a piece has the id ``foreign``."""

    def __init__(self, pieces: dict[str, int], may_follow: Callable[[int, int], bool]):
        self.may_follow, self.foreign = may_follow, max(pieces.values(), default=-1) + 1
        self.length = np.ones(self.foreign + 1, np.int64)
        #: The next shorter piece that a piece begins with; -1 if there is none.
        self.shorter = np.full(self.foreign + 1, -1, np.int64)
        # Beginnings of pieces are numbered; a number and the next character lead to the number of the longer beginning.
        begun, steps, ends = {"": 0}, [], [self.foreign]
        for p, i in pieces.items():
            self.length[i] = len(p)
            if len(p) > 1:
                self.shorter[i] = next((pieces[p[:n]] for n in range(len(p) - 1, 0, -1) if p[:n] in pieces), self.foreign)
            for n in range(1, len(p) + 1):
                if p[:n] not in begun:
                    steps.append(begun[p[: n - 1]] << KEY_BITS | ord(p[n - 1]))
                    begun[p[:n]] = len(begun)
                    ends.append(pieces.get(p[:n], self.foreign))
        self.steps, self.ends = pd.Index(np.array(steps, np.int64)), np.array(ends, np.int64)
        self.pairs = np.full(PAIRS, -1, np.int64)

    def longest(self, chars: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The longest piece that begins at each ``start`` and ends at its ``stop`` at the latest."""
        found = np.full(len(start), self.foreign, np.int64)
        which, at, begun = np.arange(len(start)), start, np.zeros(len(start), np.int64)
        while len(which):
            step = self.steps.get_indexer(begun << KEY_BITS | chars[at])
            on = step >= 0
            which, at, stop, begun = which[on], at[on] + 1, stop[on], step[on] + 1
            piece = self.ends[begun]
            whole = piece != self.foreign
            found[which[whole]] = piece[whole]
            on = at < stop
            which, at, stop, begun = which[on], at[on], stop[on], begun[on]
        return found

    def fits(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether each of the ``second`` pieces may follow the one in ``first``."""
        keys = first << KEY_BITS | second
        place = keys * 0x1E3779B97F4A7C15 >> 40 & PAIRS - 1
        known = self.pairs[place]
        new = np.flatnonzero(known >> 1 != keys)
        if len(new):
            pairs, which = np.unique(keys[new], return_inverse=True)
            both = zip((pairs >> KEY_BITS).tolist(), (pairs & (1 << KEY_BITS) - 1).tolist(), strict=True)
            fit = np.array([self.foreign in (a, b) or self.may_follow(a, b) for a, b in both], np.int64)
            known[new] = self.pairs[place[new]] = (pairs << 1 | fit)[which]
        return (known & 1).astype(bool)

    def search(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The pieces of all ``words`` one after another, the last character of each piece, and the number of pieces of each word."""
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        stops = np.cumsum(sizes)
        last = np.full(len(chars) + 1, -1, np.int64)  # the piece that ends before each character
        start, stop = stops - sizes, stops
        at, piece = start, self.longest(chars, start, stop)
        while len(at):
            end = at + self.length[piece]
            on = (piece >= 0) & (last[end] < 0)
            after = np.flatnonzero(on & (at > start))
            on[after] = self.fits(last[at[after]], piece[after])
            last[end[on]] = piece[on]
            given_up = np.where(piece < 0, last[at], piece)
            at = np.where(on, end, np.where(piece < 0, at - self.length[given_up], at))
            going = at < stop
            at, start, stop, on, piece = at[going], start[going], stop[going], on[going], self.shorter[given_up[going]]
            piece[on] = self.longest(chars, at[on], stop[on])
        path, at, start = np.zeros(len(chars) + 1, bool), stops, stops - sizes
        while len(at):
            path[at] = True
            at = at - self.length[last[at]]
            at, start = at[at > start], start[at > start]
        ends = np.flatnonzero(path)
        return last[ends], chars[ends - 1], np.diff(np.searchsorted(ends, stops, side="right"), prepend=0)
