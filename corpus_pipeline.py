"""From raw documents to training batches: toxicity, repeated lines, near duplicates, repeated passages, packing.

Each stage takes what the one before it kept, and all but the last return the columns of
``documents``. A stage never changes or drops a document for want of an id, text or other value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.llm import line_dedup, packing, simhash_dedup, substring_dedup
from driftline.llm.rows import packed, unpacked
from driftline.llm.toxicity import fit_lexicon, toxicity
from driftline.operators.materialize import materialize
from driftline.session import ship_package
from driftline.sources.tables import read_table

TOXIC = 0.7


def _with_text(rows: DataFrame, columns: list[str], changed: Column, text: Column) -> DataFrame:
    """The documents' columns of packed ``rows``, with the new text and its length where it ``changed``."""
    new = {"text": F.when(changed, text).otherwise(F.col("text"))}
    if "n_chars" in columns:
        new["n_chars"] = F.when(changed, F.char_length(text).cast("long")).otherwise(F.col("rest.n_chars"))
    return unpacked(rows, columns, new)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score below the threshold for toxic text, learned from the corpus's own labels."""
    ship_package(spark)
    lexicon = fit_lexicon(docs.select("doc_id", "text"), read_table(spark, root, "labels").select("doc_id", "toxic"))
    return docs.where(toxicity(F.col("text"), lexicon)["score"] < TOXIC)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the lines that a document with a smaller id holds too."""
    return _with_text(line_dedup.dedup_lines(packed(docs)), docs.columns, F.col("n_dropped") > 0, F.col("text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of near duplicates: one with the smallest id."""
    return unpacked(simhash_dedup.without_near_duplicates(packed(docs), shingle=4, max_distance=4), docs.columns, {})


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without passages of 35 words or more that occur again; other texts keep their white space."""
    return _with_text(substring_dedup.remove_passages(packed(docs)), docs.columns, F.col("kept.n_removed") > 0, F.col("kept.words"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The batch and slot of every remaining document."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``. Each result is written to the shared work folder and read again."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), "corpus-" + name.replace(" ", "-"))
    return docs
