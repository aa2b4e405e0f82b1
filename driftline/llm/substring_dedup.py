"""Removal of long word sequences that occur more than once.

Runs of windows that may repeat come from ``repeats``. Where their copies differ, the repeat is
found from fixed blocks: the excerpts' non-overlapping blocks are indexed, every rolling block
probes the index, and each hit is extended to a full window on both sides.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.session import ship_package
from driftline.sources.tables import read_table

from .anchors import SPAN_BASE, mixed, rolling
from .repeats import DOCUMENT, covered, repeated_windows
from .rows import packed, unpacked, version


def word_hashes(texts) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of the texts, and the words in each. Words are split at ASCII white space."""
    hashes = [b"".join(map(xxhash.xxh64_digest, (t if isinstance(t, bytes) else t.encode()).split())) for t in texts]
    return np.frombuffer(b"".join(hashes), np.uint64), np.array([len(h) // 8 for h in hashes], np.int64)


def _cut(text: str):
    words = text.encode().split()
    return lambda first, n: b" ".join(words[first : first + n])


def repeated_in(excerpts: list[bytes], window: int) -> list[np.ndarray]:
    """For each excerpt, which of its windows of ``window`` words start anywhere else in the excerpts."""
    hashes, lengths = word_hashes(excerpts)
    ends = np.cumsum(lengths)
    starts = ends - lengths
    block = (window + 1) // 2  # every window holds a whole fixed block
    probes = mixed(rolling(hashes, block))
    at = np.arange(len(probes)) - np.repeat(starts, lengths)[: len(probes)]
    index, copies = np.unique(probes[at % block == 0], return_counts=True)
    place = np.minimum(np.searchsorted(index, probes), len(index) - 1)
    probing = np.bincount(place[index[place] == probes], minlength=len(index))
    hit = (index[place] == probes) & (probing[place] > 1)
    # A window can repeat only if its own fixed block is hit from elsewhere; then all its words are compared.
    first = np.arange(len(hashes) - window + 1)
    own = first + -(first - np.repeat(starts, lengths)[first]) % block
    open_windows = first[hit[own] & (first + window <= np.repeat(ends, lengths)[first])]
    both = np.stack([rolling(hashes, window)[open_windows], rolling(hashes, window, SPAN_BASE)[open_windows]], 1)
    _, kind, n = np.unique(both, axis=0, return_inverse=True, return_counts=True)
    flags = np.zeros(len(hashes), bool)
    flags[open_windows] = n[kind.ravel()] > 1
    return [flags[a : b - window + 1] for a, b in zip(starts, ends, strict=True)]


def repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """``doc_id``, ``version`` and ``spans`` of the windows of ``window`` words that start anywhere else, in the same text or another."""
    ship_package(docs.sparkSession)
    return repeated_windows(docs, word_hashes, _cut, lambda e: repeated_in(e, window), window, block=max(1, window // 4))


def remove_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """``docs`` (doc_id, text) with ``kept``: ``n_words``, ``n_removed`` and the remaining ``words``, joined by one space.

    Every word that a repeated window covers goes, in all copies. A null text has no words; a
    text without a doc_id is neither searched nor changed. Rows with one doc_id are searched
    each with its own text. A column ``kept`` in ``docs`` is replaced; all others stay.
    """

    @F.pandas_udf("n_words long, n_removed long, words string")
    def strip(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for t, s in zip(texts, spans, strict=True):
            words = (t or "").encode().split()
            if s is None or not len(s):
                out.append((len(words), 0, b" ".join(words).decode()))
                continue
            gone = covered(len(words), s, window)
            out.append((len(words), int(gone.sum()), b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g]).decode()))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "words"])

    rows = packed(docs).withColumn("version", version(F.col("text"))).join(repeated_passages(docs, window), DOCUMENT, "left")
    return unpacked(rows, docs.columns, {"kept": strip("text", "spans")})


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, those removed as part of a passage that repeats, and a digest of the rest."""
    kept = remove_passages(read_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "kept.n_words", "kept.n_removed", F.sha2("kept.words", 256).alias("kept_sha256"))
