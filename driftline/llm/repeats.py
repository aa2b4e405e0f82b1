"""Which windows of the corpus occur more than once, without comparing all pairs of copies.

1. Every text is cut into runs of windows that share an anchor (see ``anchors``), one row each.
2. An anchor seen once ends there: none of its windows repeats.
3. A whole run that is seen again repeats in full. That settles the inside of every repeat.
4. What is left are runs that share an anchor but differ: the edges of repeats. One example of
   each is cut out of its text, and a task compares those with the same anchor exactly.

Only step 4 handles text, and only distinct runs reach it, so a passage that a third of all
documents share costs no more there than one that two of them share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.operators.materialize import materialize

from .anchors import window_runs
from .blocks import by_size, meeting_places, whole_groups
from .rows import version

#: Distinct runs with one anchor that a task compares at once.
RUNS_TOGETHER = 2_000
#: Where a run of windows lies. Rows with one doc_id and different texts are different documents.
DOCUMENT = ["doc_id", "version"]
SPANS = "doc_id long, version int, first int, windows int"


def as_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each stretch of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return edges[::2], edges[1::2] - edges[::2]


def covered(length: int, spans: list | None, window: int) -> np.ndarray:
    """For each of ``length`` units: whether a window of the spans (first, windows) covers it."""
    marks = np.zeros(length + 1, np.int64)
    for s in spans if spans is not None else ():
        marks[s["first"]] += 1
        marks[s["first"] + s["windows"] + window - 1] -= 1
    return marks[:length].cumsum() > 0


def repeated_windows(docs: DataFrame, units: Callable, cut: Callable, compare: Callable, window: int, block: int) -> DataFrame:
    """``doc_id``, ``version`` of the text and ``spans`` (first window, number of windows) of all windows that start elsewhere too.

    ``units(texts)`` gives one hash per unit of several texts and the number of units in each;
    ``cut(text, first, n)`` the bytes of ``n`` units; ``compare(list of such bytes)`` yields,
    for each of them, which of its windows another one, or a second place in it, holds too.
    """
    docs = docs.select("doc_id", version(F.col("text")).alias("version"), F.coalesce("text", F.lit("")).alias("text"))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in by_size(batches):
            hashes, lengths = units(b.text)
            ids, versions = b.doc_id.to_numpy(), b.version.to_numpy()
            for anchor, span, text, first, windows in window_runs(hashes, lengths, window, block):
                yield pd.DataFrame({"anchor": anchor.view(np.int64), "span": span.view(np.int64), "doc_id": ids[text], "version": versions[text], "first": first, "windows": windows})

    runs = docs.where("doc_id is not null").mapInPandas(scan, "anchor long, span long, " + SPANS)
    seen = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("span").alias("low"), F.max("span").alias("high")).where("n > 1")
    shared = materialize(runs.join(seen.select("anchor", (F.col("low") != F.col("high")).alias("differ")), "anchor"), "shared-runs")
    kinds = materialize(shared.where("differ").groupBy("anchor", "span").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(*DOCUMENT, "first", "windows")).alias("one")), "run-kinds")
    whole = shared.where("not differ").select(*DOCUMENT, "first", "windows").unionByName(
        shared.where("differ").join(kinds.where("n > 1").select("anchor", "span"), ["anchor", "span"], "left_semi").select(*DOCUMENT, "first", "windows"))

    wanted = kinds.select("one.doc_id", "one.version", F.struct("anchor", "span", "n", "one.first", "one.windows").alias("run")).groupBy(*DOCUMENT).agg(F.collect_list("run").alias("runs"))

    def excerpts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [(r["anchor"], r["span"], r["n"], i, v, r["first"], cut_at(r["first"], r["windows"] + window - 1))
                    for i, v, t, runs in zip(b.doc_id, b.version, b.text, b.runs, strict=True) for cut_at in [cut(t)] for r in runs]
            yield pd.DataFrame(rows, columns=["anchor", "span", "n", *DOCUMENT, "first", "excerpt"])

    texts = docs.join(wanted, DOCUMENT).mapInPandas(excerpts, "anchor long, span long, n long, doc_id long, version int, first int, excerpt binary")
    placed = meeting_places(texts, kinds, ["anchor"], "span", RUNS_TOGETHER)

    def edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in whole_groups(batches, "place"):
            b = b.drop_duplicates([*DOCUMENT, "first"])  # a run of a large group comes to several places
            for i, v, n, first, flags in zip(b.doc_id, b.version, b.n, b["first"], compare(b.excerpt.tolist()), strict=True):
                if n == 1 and flags.any():
                    start, length = as_runs(flags)
                    yield pd.DataFrame({"doc_id": i, "version": v, "first": first + start, "windows": length})

    found = placed.repartitionByRange("place").sortWithinPartitions("place").mapInPandas(edges, SPANS)
    return whole.unionByName(found).groupBy(*DOCUMENT).agg(F.collect_list(F.struct("first", "windows")).alias("spans"))
