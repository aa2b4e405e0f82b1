"""Training batches of documents of similar length, with as little padding as possible.

The lengths of all documents form one histogram. A dynamic program cuts it into buckets so that
padding every document to its bucket's largest length wastes the fewest tokens. Inside each
bucket, documents fill batches up to a budget of padded tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftline.operators.materialize import materialize
from driftline.session import ship_package
from driftline.sources.tables import read_table


DOCS_PER_SHARD = 50_000


def rounded_up(length: Column, budget: int) -> Column:
    """The length rounded up to at most 64 steps per doubling, so that a histogram of any corpus stays small; never past ``budget``."""
    step = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(length)) - 6, F.lit(0)))
    rounded = (F.ceil(length / step) * step).cast("long")
    return F.when(length <= budget, F.least(rounded, F.lit(budget))).otherwise(rounded)


def bucket_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int, budget: float = np.inf) -> list[int]:
    """The largest length of each of at most ``buckets`` buckets, with the least padding in total. ``lengths`` ascend.

    No bucket holds lengths both within and above ``budget``, so there are two at least if both occur.
    """
    n = len(lengths)
    within = int(np.searchsorted(lengths, budget, "right"))
    if 0 < within < n:
        buckets = max(buckets, 2)
    below = np.concatenate(([0], np.cumsum(counts)))
    best, cuts = np.full(n + 1, np.inf), []
    best[0] = 0
    for _ in range(min(buckets, n)):
        # Padded tokens if the last bucket holds the lengths from i up to j - 1.
        cost = best[:, None] + np.concatenate(([0], lengths))[None, :] * (below[None, :] - below[:, None])
        cost[np.tril_indices(n + 1)] = np.inf
        cost[:within, within + 1 :] = np.inf
        cuts.append(cost.argmin(0))
        best = cost.min(0)
    bounds, j = [], n
    for cut in reversed(cuts):
        if j:
            bounds.append(int(lengths[j - 1]))
            j = int(cut[j])
    return bounds[::-1]


def pack(docs: DataFrame, buckets: int = 16, budget: int = 65_536) -> DataFrame:
    """Assign ``docs`` (doc_id, n_tokens) to batches: adds ``padded_length``, ``batch`` and ``slot``.

    A batch holds documents of one bucket, and its padded tokens stay within ``budget``; a
    longer document is a batch of its own. An empty document counts as one token. Equal or null
    ids are packed like any other row.
    """
    sized = materialize(docs.select("doc_id", F.greatest(F.coalesce("n_tokens", F.lit(0)), F.lit(1)).cast("long").alias("n_tokens")), "lengths")
    histogram = sized.groupBy(rounded_up(F.col("n_tokens"), budget).alias("length")).count().orderBy("length").collect()
    if not histogram:
        return sized.select("*", *[F.lit(0).cast(kind).alias(c) for c, kind in (("padded_length", "long"), ("batch", "string"), ("slot", "long"))])
    bounds = bucket_bounds(np.array([r.length for r in histogram]), np.array([r["count"] for r in histogram]), buckets, budget)
    shards = 1 + sum(r["count"] for r in histogram) // DOCS_PER_SHARD
    bound = F.element_at(F.filter(F.array(*map(F.lit, bounds)), lambda b: b >= F.col("n_tokens")), 1).cast("long")
    placed = sized.withColumns({"padded_length": bound, "shard": F.pmod(F.xxhash64("doc_id"), F.lit(shards))})
    # Number the documents of a bucket: first within bounded shards, then on from the shards before.
    before = Window.partitionBy("padded_length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("padded_length", "shard").count().withColumn("offset", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    number = F.row_number().over(Window.partitionBy("padded_length", "shard").orderBy("doc_id", "n_tokens")) - 1
    numbered = placed.withColumn("number", number).join(offsets, ["padded_length", "shard"]).withColumn("number", F.col("number") + F.col("offset"))
    capacity = F.greatest(F.floor(F.lit(budget) / F.col("padded_length")), F.lit(1)).cast("long")
    batch = F.concat_ws("-", "padded_length", F.floor(F.col("number") / capacity))
    return numbered.select("doc_id", "n_tokens", "padded_length", batch.alias("batch"), (F.col("number") % capacity).alias("slot"))


def piece_counts(text: Column, model: str | None = None) -> Column:
    """Number of pieces that the tokenizer ``model`` gives a text; by default the one in the folder that TOKENIZER_DIR names."""
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        proto = f.read()

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=proto)
        for texts in batches:
            yield pd.Series([len(tokenizer.encode(t or "", num_threads=1)) for t in texts], dtype="int64")

    return count(text)


def pack_documents(docs: DataFrame, model: str | None = None, buckets: int = 16, budget: int = 65_536) -> DataFrame:
    """Batches for ``docs`` (doc_id, text), with lengths in pieces of the tokenizer ``model``."""
    ship_package(docs.sparkSession)
    return pack(docs.select("doc_id", piece_counts(F.col("text"), model).alias("n_tokens")), buckets, budget)


def packed_batches(spark: SparkSession, root: str) -> DataFrame:
    """The batch and slot of every document."""
    return pack_documents(read_table(spark, root, "documents"))
