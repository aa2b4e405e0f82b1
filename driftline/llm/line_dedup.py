"""Reversible removal of repeated lines.

An index keeps, for every line key, exactly which documents hold it and where: the
reference-count table. In front of it stand cuckoo filters, one for each shard of the key
space. When documents are added, the filters tell which of their lines are certainly new, so
only the rest are looked up in the table. Deleting documents takes back their references and
their filter entries, so that a line whose first holder goes stays in the next one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.operators.materialize import materialize
from driftline.session import ship_package
from driftline.sources.tables import read_table

from .cuckoo import CuckooFilter, filter_of
from .rows import packed, unpacked, version

MIN_KEY_LENGTH = 10
KEYS_PER_SHARD = 200_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """What two lines share if they count as the same: no outer ASCII white space, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(" \t\n\x0b\f\r")), UPPER, LOWER)


@dataclass
class LineIndex:
    """``references``: key, doc_id, version of its text, lines (positions). ``filters``: shard, slots. ``shards`` stays fixed for an index."""

    references: DataFrame
    filters: DataFrame
    shards: int


def _references(docs: DataFrame) -> DataFrame:
    """One row per document and line key, with the positions of its lines. A digest of 128 bits stands for the key."""
    lines = docs.select("doc_id", version(F.col("text")).alias("version"), F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n", -1)).alias("at", "line"))
    keyed = lines.select("doc_id", "version", "at", line_key(F.col("line")).alias("k")).where(F.char_length("k") >= MIN_KEY_LENGTH)
    return keyed.select("doc_id", "version", "at", F.unhex(F.md5("k")).alias("key")).groupBy("key", "doc_id", "version").agg(F.collect_list("at").alias("lines"))


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")


def _numbers(keys: pd.Series) -> list[int]:
    return np.frombuffer(b"".join(keys), np.uint64)[::2].tolist()


def _filters(keys: DataFrame, shards: int) -> DataFrame:
    """One cuckoo filter per shard. Keys are distinct, so shards are even however often a line repeats."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"shard": [rows.shard[0]], "slots": [filter_of(_numbers(rows.key)).to_bytes()]})

    return keys.select(_shard(shards).alias("shard"), "key").groupBy("shard").applyInPandas(build, "shard int, slots binary")


def _maybe_known(keys: DataFrame, index: LineIndex) -> DataFrame:
    """The keys that the index may hold already; those left out are certainly new."""

    def probe(rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        held = [CuckooFilter(slots=s) for s in filters.slots]
        return rows.loc[[any(f.contains(k) for f in held) for k in _numbers(rows.key)], ["key"]]

    sharded = keys.select("key", _shard(index.shards).alias("shard"))
    return sharded.groupBy("shard").cogroup(index.filters.groupBy("shard")).applyInPandas(probe, "key binary")


def new_index(docs: DataFrame) -> LineIndex:
    """Index the lines of ``docs`` (doc_id, text). Null and empty texts hold one empty line, which is never a key."""
    references = materialize(_references(docs), "line-references")
    keys = references.select("key").distinct()
    shards = 1 + references.select(F.approx_count_distinct("key")).first()[0] // KEYS_PER_SHARD
    return LineIndex(references, materialize(_filters(keys, shards), "line-filters"), shards)


def add_documents(index: LineIndex, docs: DataFrame) -> tuple[LineIndex, DataFrame]:
    """Add documents with new ids. Also returns the keys (key, first_doc) that they share with earlier documents."""
    added = materialize(_references(docs), "line-references")
    keys = added.select("key").distinct()
    known = index.references.join(_maybe_known(keys, index), "key", "left_semi").groupBy("key").agg(F.min("doc_id").alias("first_doc"))
    filters = index.filters.unionByName(materialize(_filters(keys, index.shards), "line-filters"))
    return LineIndex(index.references.unionByName(added), filters, index.shards), known


def remove_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """Take back all references of the documents in ``doc_ids`` (doc_id)."""
    gone = index.references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi")
    left = materialize(index.references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_anti"), "line-references")
    lost = gone.select("key").distinct().join(left, "key", "left_anti").select("key", _shard(index.shards).alias("shard"))

    def forget(filters: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
        held = [CuckooFilter(slots=s) for s in filters.slots]
        for k in _numbers(keys.key):
            for f in held:  # each batch of added documents has its own filters, and a key may be in several
                if f.contains(k):
                    f.remove(k)
        return pd.DataFrame({"shard": filters.shard, "slots": [f.to_bytes() for f in held]})

    filters = index.filters.groupBy("shard").cogroup(lost.groupBy("shard")).applyInPandas(forget, "shard int, slots binary")
    return LineIndex(left, materialize(filters, "line-filters"), index.shards)


def repeated_lines(index: LineIndex) -> DataFrame:
    """doc_id, version and positions (``dropped``) of the lines that an earlier document, by id, holds too."""
    shared = index.references.groupBy("key").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("holders")).where("holders > 1")
    later = index.references.join(shared.select("key", "first"), "key").where("doc_id > first")
    return later.groupBy("doc_id", "version").agg(F.flatten(F.collect_list("lines")).alias("dropped"))


def drop_lines(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` with the lines at the given positions taken out of ``text``.

    All other columns stay. ``n_lines`` and ``n_dropped`` are added, or replaced if there are such columns. A
    null or empty text is one empty line and stays as it is. Of rows with one doc_id, each loses only lines of its own text.
    """

    @F.pandas_udf("string")
    def keep(texts: pd.Series, gone: pd.Series) -> pd.Series:
        def one(text, at):
            if text is None or at is None or not len(at):
                return text
            at = set(at)
            return "\n".join(x for i, x in enumerate(text.split("\n")) if i not in at)

        return pd.Series([one(t, g) for t, g in zip(texts, gone, strict=True)], dtype=object)

    text = F.coalesce("text", F.lit(""))
    n_lines = F.length(text) - F.length(F.translate(text, "\n", "")) + 1
    rows = packed(docs).withColumn("version", version(F.col("text"))).join(dropped, ["doc_id", "version"], "left")
    n_dropped = F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long")
    return unpacked(rows, docs.columns, {"text": keep("text", "dropped"), "n_lines": n_lines.cast("long"), "n_dropped": n_dropped})


def dedup_lines(docs: DataFrame) -> DataFrame:
    """Each line key stays only in the document with the smallest id that holds it; see ``drop_lines`` for the columns."""
    ship_package(docs.sparkSession)
    return drop_lines(docs, repeated_lines(new_index(docs.select("doc_id", "text"))))


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: lines before, lines dropped as repeats of another document, and a digest of the text that stays."""
    kept = dedup_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
