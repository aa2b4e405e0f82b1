"""Language of a text, from filters that hold the letter sequences of all languages at once.

One table of bit masks serves as a Bloom filter for every language: bit l of a slot says that
some sequence of language l falls there. A slot has as many 64-bit words as the languages need. A sequence's slots, combined by "and", give at once
all languages that contain it. Over a whole text, the languages' counts are corrected for the
share that their filters report wrongly, and the largest count decides.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftline.session import ship_package
from driftline.sources.tables import read_table

from .anchors import mixed, rolling
from .blocks import by_size
from .folds import held_out

LENGTH = 4
UNKNOWN = "und"


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def sequences(text: str | None) -> np.ndarray:
    """A hash for each run of ``LENGTH`` characters, in lower case and with all but letters as spaces; none without a letter."""
    chars = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[chars]
    if not letter.any():
        return np.empty(0, np.uint64)
    chars = np.where(letter, chars, 32)
    chars = chars[np.concatenate(([True], letter[1:] | letter[:-1]))].astype(np.uint64)
    return mixed(rolling(np.pad(chars, (0, max(0, LENGTH - len(chars))), constant_values=32), LENGTH))


@dataclass
class LanguageFilters:
    """``masks``: a row of 64-bit words per slot, with one bit per language. ``hashes``: slots per sequence."""

    languages: list[str]
    masks: np.ndarray
    hashes: int = 2

    def slots(self, found: np.ndarray) -> list[np.ndarray]:
        return [(found >> np.uint64(24 * i)).astype(np.int64) & (len(self.masks) - 1) for i in range(self.hashes)]

    def holds(self, masks: np.ndarray, i: int) -> np.ndarray:
        """Which rows of ``masks`` have the bit of language ``i``."""
        return masks[:, i // 64] & np.uint64(1 << i % 64) != 0

    def wrong(self) -> np.ndarray:
        """For each language: the share of foreign sequences that its filter reports."""
        return np.array([self.holds(self.masks, i).mean() ** self.hashes for i in range(len(self.languages))])

    def predict(self, text: str | None, wrong: np.ndarray) -> tuple[str, float]:
        found = sequences(text)
        if not len(found) or not self.languages:
            return UNKNOWN, 0.0
        masks = np.bitwise_and.reduce([self.masks[s] for s in self.slots(found)])
        counts = np.array([np.count_nonzero(self.holds(masks, i)) for i in range(len(self.languages))])
        share = np.clip((counts / len(found) - wrong) / np.maximum(1 - wrong, 1e-9), 0, 1)
        best = int(share.argmax())
        return self.languages[best], float(share[best] / max(share.sum(), 1e-9))


def fit_filters(docs: DataFrame, docs_per_language: int = 2_000, max_sequences: int = 100_000, least_share: float = 0.2) -> LanguageFilters:
    """Learn from ``docs`` (doc_id, text, lang); rows without a language or text are left out.

    At most ``docs_per_language`` documents of each language are read, chosen by a hash of their
    id, and at most ``max_sequences`` of its most frequent sequences kept. Every language is learned;
    above 64 of them each keeps fewer sequences, though 300 at least, so that the table does not
    grow with their number. A sequence belongs to a language if it is at least ``least_share`` as
    frequent there as where it is most frequent, which keeps out what quotes and wrong labels bring in.
    """
    known = docs.where("lang is not null and text is not null")
    languages = [r.lang for r in known.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()]
    words = max(1, -(-len(languages) // 64))
    most = max_sequences if words == 1 else min(max_sequences, max(300, max_sequences // words**2))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= docs_per_language)

    def count(batches):
        for b in by_size(batches):
            for lang, texts in b.groupby("lang").text:
                found, n = np.unique(np.concatenate([sequences(t) for t in texts]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "sequence": found.view(np.int64), "n": n})

    sample = known.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "lang")), "doc_id").select("lang", "text")
    counts = sample.mapInPandas(count, "lang string, sequence long, n long").groupBy("lang", "sequence").agg(F.sum("n").alias("n"))
    rank = Window.partitionBy("lang").orderBy(F.desc("n"), "sequence")
    top = counts.where("n > 2").withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= most).select("lang", "sequence", "n").toPandas()
    top["rate"] = top.n / top.groupby("lang").n.transform("sum")
    top = top[top.rate >= least_share * top.groupby("sequence").rate.transform("max")]
    filters = LanguageFilters(languages, np.zeros((1 << max(10, int(np.ceil(np.log2(max(8 * len(top), 1))))), words), np.uint64))
    numbers = {lang: i for i, lang in enumerate(languages)}
    for lang, own in top.groupby("lang").sequence:
        i = numbers[lang]
        for s in filters.slots(own.to_numpy().view(np.uint64)):
            filters.masks[s, i // 64] |= np.uint64(1 << i % 64)
    return filters


def language(text: Column, filters: LanguageFilters) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) of a text column; ``und`` and 0 for a text that is null or has no letter."""
    wrong = filters.wrong()

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([filters.predict(t, wrong) for t in texts], columns=["lang", "score"])

    return predict(text)


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from those outside the held-out fold."""
    ship_package(spark)
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang", held_out("doc_id", 4, 2).alias("held_out"))
    filters = fit_filters(docs.where("not held_out").select("doc_id", "text", "lang"))
    found = docs.select("doc_id", "held_out", language(F.col("text"), filters).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score")
