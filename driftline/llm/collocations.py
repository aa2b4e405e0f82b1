"""Phrases whose words occur together more often than apart.

Phrases of up to four words are counted per language in three scans of the texts: single words,
then pairs of frequent words, then triples and quadruples of which every pair is frequent; no
other phrase can be. Each task counts in a trie of bounded size (see ``phrase_trie``) and writes
what leaves it as sorted runs; the runs are merged by ranges of phrases, so that a word with which
a third of all phrases begin is divided among several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftline.operators.materialize import materialize
from driftline.session import ship_package
from driftline.sources.tables import read_table

from .anchors import BASE, mixed
from .blocks import by_size
from .key_filter import KeyFilter, key_filter
from .phrase_trie import BREAK, ID_BITS, PhraseTrie, WordIds

#: Breaks between pieces (punctuation and line ends) become line ends, tabs spaces, and A-Z lower case.
PLAIN = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\tABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\n" * 10 + b" abcdefghijklmnopqrstuvwxyz")
#: Different words that a task numbers, and their bytes, before it starts anew. A step adds STEP words at most.
MOST_WORDS, WORD_BYTES, STEP = 1 << ID_BITS - 1, 32_000_000, 1_000_000
LONGEST = 4


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return mixed(left * BASE + right)


def phrase_runs(docs: DataFrame, lengths: Sequence[int], words: KeyFilter | None = None, pairs: KeyFilter | None = None,
                entries: int = 1_000_000) -> DataFrame:
    """Counts of the phrases of the given ``lengths`` in ``docs`` (text, lang), as sorted runs: a phrase may come several times.

    With ``words`` or ``pairs``, only phrases of which these filters may hold every word and every pair
    of neighbours. A task keeps about ``entries`` phrases in memory.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        langs: dict[str, tuple[WordIds, PhraseTrie]] = {}

        def run(lang: str, keep: int = 0) -> Iterator[pd.DataFrame]:
            ids, trie = langs[lang]
            phrases, counts = trie.spill(ids.names, keep)
            if len(phrases):
                yield pd.DataFrame({"lang": lang, "phrase": phrases.astype(pd.ArrowDtype(pa.string())), "n": counts})

        for b in by_size(batches, 5_000_000):
            for lang, texts in b.groupby("lang").text:
                data = "\n".join(texts).encode().translate(PLAIN).replace(b"\n", b" \n ")
                found = pc.split_pattern(pa.array([data]), b" ").flatten()
                found = found.filter(pc.greater(pc.binary_length(found), 0))
                for at in range(0, len(found), STEP):
                    part = found[at : at + STEP + LONGEST - 1]
                    if lang not in langs:
                        langs[lang] = WordIds(lang, words), PhraseTrie(max(lengths))
                    ids, trie = langs[lang]
                    tokens = _numbered(part, ids)
                    _count(trie, tokens, STEP, lengths, None if pairs is None else _held(pairs, ids, tokens))
                    if len(ids.names) > MOST_WORDS or sum(i.characters for i, _ in langs.values()) > WORD_BYTES:
                        yield from run(lang)
                        del langs[lang]
                    elif sum(t.entries for _, t in langs.values()) > entries:
                        for other in langs:
                            yield from run(other, entries // (2 * len(langs)))
        for lang in langs:
            yield from run(lang)

    known = docs.where("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return known.mapInPandas(count, "lang string, phrase string, n long")


def _numbered(words: pa.Array, ids: WordIds) -> np.ndarray:
    """The ids of ``words``. Each different word is looked up once."""
    words = words.dictionary_encode()
    return np.fromiter(map(ids.__getitem__, words.dictionary.to_pylist()), np.int64)[words.indices.to_numpy()]


def _held(pairs: KeyFilter, ids: WordIds, tokens: np.ndarray) -> np.ndarray:
    hashes = np.array(ids.hashes, np.uint64)[tokens]
    return pairs.may_hold(_pair_keys(hashes[:-1], hashes[1:]))


def _count(trie: PhraseTrie, tokens: np.ndarray, starts: int, lengths: Sequence[int], held: np.ndarray | None) -> None:
    """Count the phrases that begin at the first ``starts`` tokens and hold no break and, if given, only pairs that are ``held``."""
    whole, rest = tokens != BREAK, np.zeros(len(tokens), np.int64)
    for n in range(1, max(lengths) + 1):
        if n > 1:  # from the phrases of n - 1 words to those of n
            whole = whole[:-1] & (tokens[n - 1 :] != BREAK)
            if held is not None:
                whole &= held[n - 2 :]
            rest = rest[:-1] | tokens[n - 1 :] << ID_BITS * (LONGEST - n)
        if n in lengths:
            at = np.flatnonzero(whole[:starts])
            trie.add(tokens[at], rest[at]) if n > 1 else trie.add_words(tokens[at])


def merged(runs: DataFrame) -> DataFrame:
    """Add up runs. Each task merges a range of phrases, so those with a common beginning mostly meet in one place."""
    return runs.repartitionByRange("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _keys(phrases: DataFrame) -> DataFrame:
    """The key by which tasks know a word or a pair of words."""

    @F.pandas_udf("long")
    def key(langs: pd.Series, phrases: pd.Series) -> pd.Series:
        seeds = {lang: xxhash.xxh64_intdigest(lang) for lang in langs.unique()}
        hashes = [[xxhash.xxh64_intdigest(w, seeds[lang]) for w in p.split(" ")] for lang, p in zip(langs, phrases, strict=True)]
        hashes = np.array(hashes, np.uint64).reshape(len(langs), -1)
        return pd.Series((_pair_keys(hashes[:, 0], hashes[:, 1]) if hashes.shape[1] == 2 else hashes[:, 0]).view(np.int64))

    return materialize(phrases.select(key("lang", "phrase").alias("key")), "phrase-keys")


def frequent_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """``lang``, ``phrase``, ``n`` of every phrase of up to four words that occurs ``least`` times, and the words of each language."""
    frequent = lambda runs: materialize(merged(runs).where(F.col("n") >= least), "phrases")
    singles = materialize(phrase_runs(docs, (1,)), "phrase-runs")
    totals = singles.groupBy("lang").agg(F.sum("n").alias("words"))
    singles = frequent(singles)
    words = key_filter(_keys(singles), "key")
    pairs = frequent(materialize(phrase_runs(docs, (2,), words), "phrase-runs"))
    longer = frequent(materialize(phrase_runs(docs, (3, 4), words, key_filter(_keys(pairs), "key")), "phrase-runs"))
    return singles.unionByName(pairs).unionByName(longer), totals


def collocations(docs: DataFrame, least: int = 30, share: int = 80, most: int | None = 2_000) -> DataFrame:
    """The best phrases of two to four words of each language, of ``docs`` (text, lang).

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line ends; phrases lie within a
    piece. ``score`` is two million times the phrase's count ``a`` over the sum of the counts of its two
    parts (``l``, ``r``), at the cut that scores lowest; of equal cuts the first counts. A phrase of which
    a longer frequent one holds at least ``share`` percent of the occurrences is dropped. Equal scores are
    ordered by count, then by phrase. A null text is empty, a null language ``und``; a language without
    frequent phrases, or an empty table, gives no rows. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    found, totals = frequent_phrases(docs, least)
    found = found.withColumn("w", F.split("phrase", " "))
    size = F.size("w")
    part = lambda start, length: F.array_join(F.slice("w", start, length), " ")

    cuts = found.where(size > 1).select("lang", "phrase", F.col("n").alias("a"), "w", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, size - F.col("k")).alias("right"))
    counts = found.select("lang", "phrase", "n")
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("cast(a as decimal(20,0)) * 2000000BD div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    longer = found.where(size > 2).select("lang", "n", "w", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
    longer = longer.select("lang", "n", "w", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("start"))
    held = longer.select("lang", part(F.col("start"), F.col("length")).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    wide = lambda c: F.col(c).cast("decimal(20,0)")
    kept = scored.join(held, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * wide("longer") < share * wide("a")))
    rows = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    return _ranked(rows, most).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), "score")


def _ranked(rows: DataFrame, most: int | None) -> DataFrame:
    """Rank within each language. Many tasks first leave out what cannot be among the ``most``, so that few rows meet."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    if most is not None:
        shares = F.pmod(F.xxhash64("phrase"), F.lit(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
        rows = rows.withColumn("share", shares).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order)))
        rows = rows.where(F.col("rank") <= most).drop("share", "rank")
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked if most is None else ranked.where(F.col("rank") <= most)


def corpus_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The two thousand strongest phrases of each language in all documents."""
    return collocations(read_table(spark, root, "documents").select("text", "lang"))
