"""SentencePiece encoding and decoding with a given vocabulary, in one pass over the text.

For every position of the text the search keeps one back pointer: the piece that ends there on
the best path to it. A piece can only start within the longest piece's length of the current
position, so only paths that end within that window can survive. Where all of them go back to
one boundary, everything before it is final and its ids are committed.

Which path is best depends on the vocabulary. One with log-probabilities takes the largest sum.
One built by merges takes the path that merging would give: two pieces may follow each other only
if merging their joined text gives back just these two, and then each position has one path.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain, compress

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.session import ship_package
from driftline.sources.tables import read_table

from .blocks import by_size
from .word_pieces import WordPieces

SPACE = "▁"
#: Longer words are searched alone, part by part.
LONGEST_WORD = 64
#: How many pairs of pieces a Python worker remembers at least for such words; twice as many at most.
CACHED_PAIRS = 100_000
#: Characters of text that are encoded at once.
CHARS = 4_000_000
NEVER = float("-inf")


class Recent(dict):
    """Remembers the last ``size`` results and those used since; what has not been used for longer is forgotten."""

    def __init__(self, size: int):
        super().__init__()
        self.size, self.older = size, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is not None:
            self.add(key, value)
        return value

    def add(self, key, value) -> None:
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value


#: By vocabulary: the search for many words, and which pieces may follow each other in longer ones.
_seen: dict[int, tuple[WordPieces, Recent]] = {}


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Vocabulary:
    """Pieces with their ids and scores. ``merges``: scores order merges, otherwise they are log-probabilities."""

    def __init__(self, pieces: dict[str, int], scores: list[float], byte_ids: list[int], unknown: int = 0, merges: bool = True):
        self.pieces, self.scores, self.byte_ids, self.unknown, self.merges = pieces, scores, byte_ids, unknown, merges
        self.names = {i: p for p, i in pieces.items()}
        self._merges: dict[int, tuple | None] = {}
        self.longest = max(map(len, pieces), default=1)
        self.lowest = min(scores, default=0.0) - 10.0
        #: Pieces letter by letter: below each letter those that may follow, and the id of the piece that ends there.
        self.tree: dict = {}
        for p, i in pieces.items():
            below = self.tree
            for c in p[:-1]:
                below = below.setdefault(c, [{}, None])[0]
            below.setdefault(p[-1], [{}, None])[1] = i
        # No piece goes on past a space or a line break that follows other text, so all paths meet there.
        inside = any(SPACE in p.lstrip(SPACE) or "\n" in p for p in pieces)
        self.words = re.compile(r"(?s).+" if inside else rf"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")
        self.key = hash((tuple(pieces.items()), tuple(scores), merges))

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read a model file; by default the piece model in the folder that TOKENIZER_DIR names."""
        model = sentencepiece.SentencePieceProcessor(model_file=path or default_model())
        plain = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        found = [i for i in range(model.vocab_size()) if model.is_byte(i)]
        scores = [model.get_score(i) for i in range(model.vocab_size())]
        merges = all(s == int(s) for s in scores)
        return cls({model.id_to_piece(i): i for i in plain}, scores, found, model.unk_id(), merges)

    def merges_of(self, piece: int) -> tuple[list[float], list[str], list[str]] | None:
        """The scores of the merges that build a piece from its letters, and its first and last part before each of them and at the end.

        None if merging does not lead to the piece.
        """
        if piece not in self._merges:
            parts, steps = list(self.names[piece]), []
            firsts, lasts = [parts[0]], [parts[-1]]
            while len(parts) > 1:
                score, at = max((self.scores[self.pieces[a + b]], -i) if a + b in self.pieces else (NEVER, 0)
                                for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
                if score == NEVER:
                    break
                parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
                steps.append(score)
                firsts.append(parts[0])
                lasts.append(parts[-1])
            self._merges[piece] = ([*steps, NEVER], firsts, lasts) if len(parts) == 1 else None
        return self._merges[piece]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging the joined text of two pieces gives back just these two.

        Both are built side by side, best score first and then from the left, until a merge across their boundary would come first.
        """
        a, b = self.merges_of(left), self.merges_of(right)
        if a is None or b is None:
            return False
        (ours, _, lasts), (theirs, firsts, _) = a, b
        i = j = 0
        while True:
            joined = self.pieces.get(lasts[i] + firsts[j])
            across = NEVER if joined is None else self.scores[joined]
            last, first = lasts[i], firsts[j]
            while lasts[i] is last and firsts[j] is first:
                if across > ours[i] and across >= theirs[j]:
                    return False
                if ours[i] == theirs[j] == NEVER:
                    return True
                if ours[i] >= theirs[j]:
                    i += 1
                else:
                    j += 1

    def _paths(self, text: str, before: int) -> tuple[list[int], list[int]]:
        """For each end position: length and id of the last piece on the best path. A character without a piece has a negative id."""
        n, tree = len(text), self.tree
        size, ids, total = [0] * (n + 1), [before] * (n + 1), [0.0] * (n + 1)
        for at in range(n):
            below, end = tree, at
            while below and end < n:
                below, piece = below.get(text[end], (None, None))
                end += 1
                if piece is None:
                    if end > at + 1:
                        continue
                    piece = -1 - ord(text[at])
                score = total[at] + (self.scores[piece] if piece >= 0 else self.lowest)
                if not size[end] or score > total[end]:
                    size[end], ids[end], total[end] = end - at, piece, score
        return size, ids

    def _merged_paths(self, text: str, before: int, fits: Recent, last: bool) -> tuple[list[int], list[int]]:
        """As ``_paths``, for pieces built by merges.

        Each position has one path at most, so the order of the search is free. It goes on from the longest piece
        first and, in the ``last`` part of a text, ends as soon as it has come to the end.
        """
        n, tree = len(text), self.tree
        size, ids = [0] * (n + 1), [before] * (n + 1)
        at, steps = 0, []
        while True:
            below, end = tree, at
            while below and end < n:
                below, piece = below.get(text[end], (None, None))
                end += 1
                if piece is not None:
                    steps.append((at, end, piece))
                elif end == at + 1:
                    steps.append((at, end, -1 - ord(text[at])))
            while steps:
                at, end, piece = steps.pop()
                if size[end]:
                    continue
                left = ids[at]
                if left >= 0 and piece >= 0:
                    fit = fits[left << 32 | piece]
                    if fit is None:
                        fit = self.may_follow(left, piece)
                        fits.add(left << 32 | piece, fit)
                    if not fit:
                        continue
                size[end], ids[end] = end - at, piece
                break
            else:
                return size, ids
            if end == n and last:
                return size, ids
            at = end

    def search(self, text: str, fits: Recent) -> list[int]:
        """Ids of ``text`` on the best path, looking at a few times the longest piece's length at once."""
        done, start, before, window = [], 0, -1, 8 * self.longest
        while start < len(text):
            part, last = text[start : start + window], start + window >= len(text)
            size, ids = self._merged_paths(part, before, fits, last) if self.merges else self._paths(part, before)
            ends = {len(part)} if last else {i for i in range(len(part) - self.longest + 1, len(part) + 1) if size[i]}
            while len(ends) > 1:  # go back on the surviving paths until they meet
                furthest = max(ends)
                ends.remove(furthest)
                ends.add(furthest - size[furthest])
            at = settled = ends.pop()
            if not settled:
                window *= 2
                continue
            path = []
            while at:
                path.append(ids[at])
                at -= size[at]
            done.extend(reversed(path))
            start, before, window = start + settled, done[-1], 8 * self.longest
        return done

    def encode(self, text: str | None) -> list[int]:
        """Piece ids of a text; none for a null or empty one."""
        return self.encode_all([text])[0].tolist()

    def encode_all(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Piece ids of each text. Each different word is searched for once."""
        split = [self.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        words = pa.array(list(chain.from_iterable(split)), pa.string()).dictionary_encode()
        ids, starts, sizes = self._pieces_of(words.dictionary.to_pylist())
        which = words.indices.to_numpy()
        n = sizes[which]
        ends = np.append(0, np.cumsum(n))
        ids = ids[np.repeat(starts[which] - ends[:-1], n) + np.arange(ends[-1])]
        return np.split(ids, ends[np.cumsum([len(w) for w in split], dtype=np.int64)])[:-1]

    def _pieces_of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids of all ``words`` in one array, where those of each word start, and their number."""
        if self.key not in _seen:
            _seen[self.key] = WordPieces(self.pieces, self.may_follow), Recent(CACHED_PAIRS)
        together, fits = _seen[self.key]
        short = np.fromiter(map(len, words), np.int64, len(words)) <= (LONGEST_WORD if self.merges else 0)
        ids, chars, sizes = together.search(list(compress(words, short.tolist())))
        ids = np.where(ids == together.foreign, -1 - chars, ids)
        alone = [self.search(w, fits) for w in compress(words, (~short).tolist())]
        ids = np.concatenate([ids, *[np.array(a, np.int64) for a in alone]])
        ends = np.cumsum(np.concatenate([sizes, np.array([len(a) for a in alone], np.int64)]))
        foreign = np.flatnonzero(ids < 0)
        if len(foreign):  # characters without a piece are spelled, which may take several ids
            spelled, n = [self._spelled(chr(-1 - i)) for i in ids[foreign].tolist()], np.ones(len(ids), np.int64)
            n[foreign] = [len(s) for s in spelled]
            ids, ends = np.repeat(ids, n), np.cumsum(n)[ends - 1]
            ids[ids < 0] = list(chain.from_iterable(spelled))
        bounds, place = np.append(0, ends), np.argsort(np.argsort(~short, kind="stable"))
        return ids.astype(np.int32), bounds[place], np.diff(bounds)[place]

    def _spelled(self, char: str) -> list[int]:
        return [self.byte_ids[b] for b in char.encode()] if self.byte_ids else [self.unknown]

    def texts(self) -> list[bytes]:
        """What each id stands for."""
        out = [b""] * len(self.scores)
        for p, i in self.pieces.items():
            out[i] = p.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            out[i] = bytes([b])
        return out


def piece_ids(text: Column, model: str | None = None) -> Column:
    """Array of piece ids of a text column; empty for null and empty texts."""
    vocabulary = Vocabulary.load(model)

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        parts = by_size([pd.DataFrame({"text": texts.fillna("")})], CHARS)
        return pd.Series([i for part in parts for i in vocabulary.encode_all(part.text)], dtype=object)

    return encode.asNondeterministic()(text)  # else Spark encodes again for every use of the ids


def text_of(ids: Column, model: str | None = None) -> Column:
    """Text of an array of piece ids. It equals the encoded text, but for U+2581, which comes back as a space."""
    known = Vocabulary.load(model).texts()

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        return pd.Series([None if r is None else b"".join([known[i] for i in r.tolist()])[1:].decode(errors="replace") for r in rows], dtype=object)

    return decode(ids)


def encoded_documents(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Every document's piece ids, their number, and whether decoding them gives back the text."""
    ship_package(spark)
    vocabulary = Vocabulary.load(model)
    known = vocabulary.texts()

    @F.pandas_udf("ids array<int>, restored boolean")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        """Encode and decode in one step, so that the ids do not travel to Python again."""
        for texts in batches:
            for part in by_size([pd.DataFrame({"text": texts.fillna("")})], CHARS):
                ids = vocabulary.encode_all(part.text)
                same = [b"".join(map(known.__getitem__, i.tolist()))[1:] == t.replace(SPACE, " ").encode() for i, t in zip(ids, part.text, strict=True)]
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "restored": same})

    docs = read_table(spark, root, "documents").select("doc_id", both.asNondeterministic()("text").alias("p"))
    return docs.select("doc_id", "p.ids", F.size("p.ids").alias("n_pieces"), "p.restored")
