"""Removal of long byte sequences that occur more than once, found by sorting suffixes.

Sorting every suffix of the corpus would move each byte many times over. Here only suffixes
that may repeat are sorted: ``repeats`` starts one at each anchor, a position that equal
passages share by their content. Suffixes with an equal anchor meet in one task, or in pairs of
blocks where there are very many, so equal ones are never apart. A task sorts by eight bytes at
a time and only goes on with suffixes that are still tied.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.session import ship_package
from driftline.sources.tables import read_table

from .anchors import mixed
from .repeats import DOCUMENT, as_runs, covered, repeated_windows
from .rows import packed, unpacked, version

KEY = 8
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))


def byte_hashes(texts) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each UTF-8 byte of the texts, and the bytes in each."""
    data = [t.encode() for t in texts]
    return _BYTES[np.frombuffer(b"".join(data), np.uint8)], np.array([len(d) for d in data], np.int64)


def _cut(text: str):
    data = text.encode()
    return lambda first, n: data[first : first + n]


def repeated_in(excerpts: list[bytes], window: int) -> list[np.ndarray]:
    """For each excerpt, which of its suffixes share their first ``window`` bytes with any other suffix."""
    lengths = np.array([len(e) for e in excerpts])
    ends = np.cumsum(lengths)
    starts = ends - lengths
    size = min(KEY, window)
    data = np.frombuffer(b"".join(excerpts), np.uint8).astype(np.uint64)
    keys = np.zeros(len(data) - size + 1, np.uint64)
    for i in range(size):
        keys = keys << np.uint64(8) | data[i : i + len(keys)]
    suffix = np.arange(len(data))
    suffix = suffix[suffix + window <= np.repeat(ends, lengths)]
    group = np.zeros(len(suffix), np.int64)
    for depth in range(0, window, size):
        key = keys[suffix + min(depth, window - size)]
        order = np.lexsort((key, group))
        suffix, key, group = suffix[order], key[order], group[order]
        new = np.concatenate(([True], (key[1:] != key[:-1]) | (group[1:] != group[:-1]), [True]))
        tied = ~(new[:-1] & new[1:])
        suffix, group = suffix[tied], new[:-1].cumsum()[tied]
        if not len(suffix):
            break
    flags = np.zeros(len(data), bool)
    flags[suffix] = True
    return [flags[a : b - window + 1] for a, b in zip(starts, ends, strict=True)]


def remove_repeated_bytes(docs: DataFrame, window: int = 200) -> DataFrame:
    """``docs`` (doc_id, text) with ``kept``: ``n_bytes``, ``n_removed``, ``n_spans`` and the remaining ``bytes``.

    Every byte that a repeated sequence of ``window`` bytes covers goes, in all copies, and
    ``n_spans`` counts the stretches removed. What stays may not be valid UTF-8. A null text is
    empty; a text without a doc_id is neither searched nor changed. Rows with one doc_id are
    searched each with its own text. A column ``kept`` in ``docs`` is replaced; all others stay.
    """
    ship_package(docs.sparkSession)
    found = repeated_windows(docs, byte_hashes, _cut, lambda e: repeated_in(e, window), window, block=max(1, window // 6))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, bytes binary")
    def strip(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for t, s in zip(texts, spans, strict=True):
            data = (t or "").encode()
            if s is None or not len(s):
                out.append((len(data), 0, 0, data))
                continue
            gone = covered(len(data), s, window)
            out.append((len(data), int(gone.sum()), len(as_runs(gone)[0]), np.frombuffer(data, np.uint8)[~gone].tobytes()))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "bytes"])

    rows = packed(docs).withColumn("version", version(F.col("text"))).join(found, DOCUMENT, "left")
    return unpacked(rows, docs.columns, {"kept": strip("text", "spans")})


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its bytes, those removed as part of a repeated sequence, the stretches removed and a digest of the rest."""
    kept = remove_repeated_bytes(read_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "kept.n_bytes", "kept.n_removed", "kept.n_spans", F.sha2("kept.bytes", 256).alias("kept_sha256"))
