"""Toxic passages: maximum-scoring segments over the log-odds of a learned lexicon.

Labelled documents give every word, and every beginning of a word, the log-odds of occurring in
toxic rather than clean text, shrunk by a Dirichlet prior that follows its overall rate. Whole
words keep a marker apart from clean words that begin alike; beginnings of several lengths join
its inflected forms where no clean word shares them. A document is scanned once: words that the
lexicon knows raise a running score, all others lower it slightly, and the
maximal-scoring segments are its toxic passages. Segment scores of clean text follow an
extreme-value law, so the best passage and the length of the text give the number of
passages as strong that clean text would hold by chance, and from that a score of 0 to 1.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.session import ship_package
from driftline.sources.tables import read_table

from .blocks import by_size
from .folds import held_out

WORD = re.compile(r"[^\W\d_]+")
SHORTEST, LONGEST = 4, 8
END = "."
SCORED = "score double, passages array<struct<first_word:int,last_word:int,score:double>>"


def words_of(text: str | None) -> list[str]:
    """The words of a text in lower case."""
    return WORD.findall((text or "").lower())


def forms(word: str) -> list[str]:
    """What a lexicon may know a word by: the whole word, closed by ``END``, and its first 4 to 8 letters."""
    return [word + END, *[word[:n] for n in range(SHORTEST, min(LONGEST, len(word)) + 1)]]


@dataclass
class Lexicon:
    """Log-odds of the ``forms`` that mark toxic text, and what chance segments score in clean text."""

    log_odds: dict[str, float] = field(default_factory=dict)
    other_words: float = -0.05
    decay: float = 1.0
    clean_to_toxic: float = 9.0

    def __post_init__(self):
        self.heads = {f.removesuffix(END)[:SHORTEST] for f in self.log_odds}

    def gain(self, word: str) -> float | None:
        """The log-odds of the word's strongest form; None if the lexicon knows none."""
        if word[:SHORTEST] not in self.heads:
            return None
        return max((self.log_odds[f] for f in forms(word) if f in self.log_odds), default=None)

    def passages(self, words: list[str]) -> list[tuple[int, int, float]]:
        """All maximal-scoring segments as (first word, last word, score), in one pass."""
        found: list[list[float]] = []  # first, last, score before it, score with it, nearest earlier one with a lower score before it
        total, at = 0.0, 0
        for i, w in enumerate(words):
            gain = self.gain(w)
            if gain is None:
                continue
            before = total + (i - at) * self.other_words
            total, at = before + gain, i + 1
            new, k = [i, i, before, total], len(found) - 1
            while True:
                while k >= 0 and found[k][2] >= new[2]:
                    k = found[k][4]
                if k < 0 or found[k][3] >= new[3]:
                    break
                new, earlier = [found[k][0], i, found[k][2], total], found[k][4]
                del found[k:]
                k = earlier
            found.append([*new, k])
        return [(int(a), int(b), high - low) for a, b, low, high, _ in found]

    def score(self, words: list[str]) -> tuple[float, list[tuple[int, int, float]]]:
        """The text's score, and its passages that clean text of this length would rarely hold."""
        found = self.passages(words)
        by_chance = lambda s: max(len(words), 1) * math.exp(-self.decay * s)
        best = max((s for _, _, s in found), default=0.0)
        return 1 / (1 + self.clean_to_toxic * by_chance(best)), [p for p in found if by_chance(p[2]) < 0.05]


def _form_counts(batches):
    """For each form, the clean documents that hold it (``n``), and a row for each context it has in toxic ones."""
    for b in by_size(batches):
        clean, found = Counter(), set()
        for doc, text, toxic in zip(b.id, b.text, b.toxic, strict=True):
            words = words_of(text)
            if toxic <= 0:
                clean.update({f for w in set(words) for f in forms(w)})
                clean[""] += 1
                continue
            first = {"": doc}
            for before, w, after in zip(["", *words], words, [*words[1:], ""], strict=False):
                context = zlib.crc32(f"{before} {after}".encode())
                for f in forms(w):
                    first.setdefault(f, context)
            found.update(first.items())
        yield pd.DataFrame({"form": [*clean, *[f for f, _ in found]], "context": pd.array([None] * len(clean) + [c for _, c in found], "Int64"),
                            "n": [*clean.values(), *[0] * len(found)]})


def fit_lexicon(docs: DataFrame, labels: DataFrame, sample_docs: int = 20_000, max_forms: int = 20_000,
                prior: float = 5.0, least_evidence: float = 8.5, least_log_odds: float = 2.0) -> Lexicon:
    """Learn a lexicon from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    At most ``sample_docs`` labelled documents are read, chosen by a hash of their id, and at
    most ``max_forms`` forms are kept, those with the most evidence first: both bound what the
    Spark driver and the tasks hold. The evidence for a form is the log-likelihood ratio of its
    counts against the overall share of toxic documents; where a tenth of them is toxic, four
    toxic and no clean ones suffice. In toxic documents, only first occurrences between different
    neighbouring words count, so that near copies of one document do not make markers of its rare
    words. Rows without an id or label are left out; without any toxic document the lexicon is
    empty and every text scores low.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs))
    rows = docs.join(F.broadcast(chosen), "doc_id").select(F.xxhash64("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    counts = (rows.mapInPandas(_form_counts, "form string, context long, n long").groupBy("form", "context").agg(F.sum("n").alias("n"))
              .groupBy("form").agg(F.count("context").alias("bad"), F.sum("n").alias("good")))
    counts = counts.persist()
    try:
        size = counts.where("form = ''").first()
        if not size or not size.bad:
            return Lexicon()
        bad, good = size.bad, max(size.good, 1)
        total = F.col("bad") + F.col("good")
        share = total * prior / (bad + good)
        odds = lambda n, of: F.log((F.col(n) + share) / (F.greatest(of - F.col(n), F.lit(0)) + prior))
        part = lambda n, of: F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / total * (bad + good) / of)).otherwise(0.0)
        strong = (counts.where("form != '' and bad > 0").select("form", "good", share.alias("a"), (odds("bad", bad) - odds("good", good)).alias("w"), (part("bad", bad) + part("good", good)).alias("evidence"))
                  .where((F.col("evidence") >= least_evidence) & (F.col("w") >= least_log_odds)).orderBy(F.desc("evidence"), "form").limit(max_forms).collect())
        words = counts.where(F.col("form").endswith(END)).agg(F.sum("good")).first()[0] or 1
    finally:
        counts.unpersist()
    lexicon = Lexicon({r.form: r.w for r in strong}, clean_to_toxic=good / bad)
    # The decay of chance scores solves: the mean of exp(decay * weight) over clean words is 1.
    rates = [((r.good + r.a) / (words + prior), r.w) for r in strong]
    low, high = 0.0, 5.0
    for _ in range(50):
        x = (low + high) / 2
        mean = (1 - sum(p for p, _ in rates)) * math.exp(x * lexicon.other_words) + sum(p * math.exp(x * w) for p, w in rates)
        low, high = (x, high) if mean < 1 else (low, x)
    lexicon.decay = low
    return lexicon


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Struct of ``score`` (0 to 1) and ``passages`` (word positions) of a text column; null and empty texts score low."""

    @F.pandas_udf(SCORED)
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([lexicon.score(words_of(t)) for t in texts], columns=["score", "passages"])

    return scan(text)


def score_documents(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold.

    One row per document: its id, whether it was held out, score, prediction at ``threshold``
    and number of significant passages.
    """
    ship_package(spark)
    docs = read_table(spark, root, "documents").select("doc_id", "text", held_out("doc_id", 3, 1).alias("held_out"))
    lexicon = fit_lexicon(docs.where("not held_out").select("doc_id", "text"), read_table(spark, root, "labels").select("doc_id", "toxic"))
    scored = docs.select("doc_id", "held_out", toxicity(F.col("text"), lexicon).alias("t"))
    return scored.select("doc_id", "held_out", "t.score", (F.col("t.score") >= threshold).cast("int").alias("predicted"),
                         F.size("t.passages").alias("n_passages"))
