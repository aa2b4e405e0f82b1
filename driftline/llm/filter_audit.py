"""What each filter of a corpus adds to the others.

Documents that fail the same filters behave alike, so a part of the corpus is first counted into
cells, one for each set of failed filters. Then all subsets of filters are walked in Gray-code
order: one filter is switched on or off at a time, every cell keeps a counter of its failures that
are active, and the running sum of survivors changes by the cells whose counter leaves or reaches
zero. The survivors of every subset answer any question on order: what a filter removes after
others is the difference of two of them.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.operators.materialize import materialize
from driftline.session import ship_package
from driftline.sources.tables import read_table

SPACE = r"[ \t-\r]+"
AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column, least_words: int = 50, distinct_percent: int = 65, capital_percent: int = 5) -> dict[str, Column]:
    """Four quality filters by letter: a document fails if its column is true. A null text is an empty one.

    A: few words. B: few distinct ones among them. C: many capital letters A-Z. D: characters of markup and code.
    """
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE, -1))
    # One pass over the words for both counts.
    counts = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))[0]
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": counts["all"] < least_words,
        "B": F.lit(100).cast("long") * counts["distinct"] < F.lit(distinct_percent) * counts["all"],
        "C": F.lit(100).cast("long") * capitals > F.lit(capital_percent) * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_cells(docs: DataFrame, labels: DataFrame, failures: dict[str, Column], part: str) -> DataFrame:
    """``docs`` counted by part and set of failed filters (bit i of ``mask``: the i-th filter).

    The last filter, beside ``failures``, is "copy": the same text as a document with a smaller
    doc_id, anywhere in the table. A document without an id comes after all others; one that comes
    again under its own id is no copy of itself, but under another part it is.
    ``labels`` (doc_id, quality, toxic) tells which documents are a loss (quality 1) or none (toxic 1).
    """
    mask = sum((F.when(c, F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(failures.values())), F.lit(0))
    copy = 1 << len(failures)
    rows = docs.select(
        "doc_id", F.coalesce(part, F.lit("")).alias("part"), mask.cast("int").alias("mask"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
    rows = rows.withColumn("spread", F.when(F.col("doc_id").isNull(), F.xxhash64("digest")).otherwise(F.lit(0)))  # no id, no common task
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = materialize(rows.join(known.withColumn("spread", F.lit(0).cast("long")), ["doc_id", "spread"], "left").select(
        "doc_id", "part", "mask", "digest", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")), "failures")

    cell = ["part", "mask"]
    counts = lambda n, good, toxic: [F.sum(n).alias("n"), F.sum(good).alias("good"), F.sum(toxic).alias("toxic")]
    everything = rows.groupBy(*cell).agg(*counts(F.lit(1), "good", "toxic"))
    # Of each text only the first document is no copy, so copies are all others, and no row has to meet its group again.
    same = rows.groupBy("digest", "doc_id", *cell, "good", "toxic").agg(F.count(F.lit(1)).alias("n"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "part")
    first = same.groupBy("digest").agg(F.min_by(F.struct(*cell, "good", "toxic", F.when(F.col("doc_id").isNull(), F.lit(1)).otherwise(F.col("n")).alias("n")), order).alias("f"))
    first = first.select("f.*").groupBy(*cell).agg(*counts("n", F.col("good") * F.col("n"), F.col("toxic") * F.col("n")))
    copies = everything.unionByName(first.select(*cell, *[(-F.col(c)).alias(c) for c in ("n", "good", "toxic")])).groupBy(*cell).agg(
        *counts("n", "good", "toxic")).withColumn("mask", F.col("mask") + copy)
    return first.unionByName(copies)


def survivors(masks: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """What is left under each subset of filters: the sum of the rows of ``counts`` whose cell fails none of them."""
    active, running = np.zeros(len(masks), np.int64), counts.sum(0)
    states, subset = np.zeros((1 << filters, counts.shape[1]), counts.dtype), 0
    states[0] = running
    for i in range(1, 1 << filters):
        switched = (i & -i).bit_length() - 1
        fails = (masks >> switched & 1).astype(bool)
        off = subset >> switched & 1
        if off:
            active[fails] -= 1
        moved = counts[fails & (active == 0)].sum(0)
        if not off:
            active[fails] += 1
        running = running + moved if off else running - moved
        subset ^= 1 << switched
        states[subset] = running
    return states


def order_steps(states: np.ndarray, names: str) -> pd.DataFrame:
    """One row per order of the filters and step, from the survivors (documents, good, toxic) of each subset."""
    n, every = len(names), len(states) - 1
    shapley = [sum(factorial(s.bit_count()) * factorial(n - 1 - s.bit_count()) * int(states[s, 0] - states[s | 1 << f, 0])
                   for s in range(every + 1) if not s >> f & 1) for f in range(n)]
    rows = []
    for order in permutations(range(n)):
        before = 0
        for step, f in enumerate(order, 1):
            lost = states[before] - states[before | 1 << f]
            fails = states[0, 0] - states[1 << f, 0]
            unique = states[every ^ 1 << f, 0] - states[every, 0]
            before |= 1 << f
            rows.append(("".join(names[i] for i in order), step, states[before, 0], lost[0], fails - lost[0], unique, lost[1], lost[2], shapley[f]))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in AUDIT.split(", ")[1:]])


def audit_filters(docs: DataFrame, labels: DataFrame, failures: dict[str, Column], part: str = "source", copy: str = "E") -> DataFrame:
    """For each value of ``part``, every order of the filters and each step: what the step removes and what it costs.

    ``kept``, ``removed``: documents after and by the step. ``redundant``: those failing its filter that
    went before. ``unique_fails``: those that fail no other filter. ``good_lost``, ``toxic_lost``: labelled
    documents among the removed. ``shapley``: what its filter removes, summed over all orders.
    An empty table has no parts and gives no rows. Other columns of ``docs`` are ignored.
    """
    ship_package(docs.sparkSession)
    names = "".join(failures) + copy

    def audit(cells: pd.DataFrame) -> pd.DataFrame:
        states = survivors(cells["mask"].to_numpy(), cells[["n", "good", "toxic"]].to_numpy(np.int64), len(names))
        steps = order_steps(states, names)
        steps.insert(0, "part", cells.part.iloc[0])
        return steps

    return failure_cells(docs, labels, failures, part).groupBy("part").applyInPandas(audit, AUDIT)


def filter_orders(spark: SparkSession, root: str) -> DataFrame:
    """Audit of five quality filters over all documents, per source."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    return audit_filters(docs, read_table(spark, root, "labels"), text_failures(F.col("text")))
