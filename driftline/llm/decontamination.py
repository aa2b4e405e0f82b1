"""Finding benchmark passages in training documents by winnowing.

Of all short word sequences in a sliding window, the one with the smallest hash is the window's
fingerprint. A passage as long as the window has the same fingerprint in a document and in a
benchmark item, so comparing fingerprints finds every such passage. Each hit is then extended
word by word to both sides, on the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.operators.materialize import materialize
from driftline.session import ship_package
from driftline.sources.tables import read_table

from .anchors import LOW, PIECE, mixed, rolling
from .blocks import by_size
from .key_filter import key_filter

#: Words are runs of digits, a-z and everything outside ASCII; A-Z count as a-z.
PLAIN = bytes(b if b > 127 or chr(b).isdigit() else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
MARK = "size int, key long, at int, before array<string>, after array<string>"
MARKED = [c.split()[0] for c in MARK.split(", ")]


def plain_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(PLAIN).split()


def fingerprints(words: np.ndarray, lengths: np.ndarray, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the ``gram``-word sequences that are the smallest in a window of ``window`` words.

    ``words`` holds one hash per word of several texts of the given ``lengths``; no window crosses from one
    to the next. Equal hashes are told by their place in the window, so equal windows choose alike.
    """
    ends = np.cumsum(lengths)
    places, keys = [], []
    for at in range(0, len(words) - window + 1, PIECE):
        part = words[at : at + PIECE + window - 1]
        grams = mixed(rolling(part, gram))
        least, span, width = (grams & ~LOW) | np.arange(len(grams), dtype=np.uint64), 1, window - gram + 1
        while span < width:
            step = min(span, width - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        first = np.arange(at, at + len(least))
        inside = first + window <= ends[np.searchsorted(ends, first, "right")]
        chosen = np.unique(least[inside] & LOW).astype(np.int64)
        places.append(chosen + at)
        keys.append(grams[chosen])
    return (np.concatenate(places), np.concatenate(keys)) if places else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


def _marks(texts: pd.Series, sizes: list[int], window: int, gram: int, wanted=None) -> tuple[list[int], list[list[tuple]]]:
    """For each text its number of words, and its fingerprints with the words around them, if ``wanted`` may hold them."""
    words = [plain_words(t) for t in texts]
    lengths = np.array([len(w) for w in words], np.int64)
    hashes = np.frombuffer(b"".join(xxhash.xxh64_digest(x) for w in words for x in w), np.uint64)
    ends = np.cumsum(lengths)
    out: list[list[tuple]] = [[] for _ in words]
    for size in sizes:
        short = gram if size == window else size  # an item shorter than a window is one sequence
        at, keys = fingerprints(hashes, lengths, short, size)
        keys = mixed(keys + np.uint64(size))
        if wanted is not None:
            held = wanted.may_hold(keys)
            at, keys = at[held], keys[held]
        text = np.searchsorted(ends, at, "right")
        for t, p, k in zip(text.tolist(), (at - ends[text] + lengths[text]).tolist(), keys.view(np.int64).tolist(), strict=True):
            before = words[t][max(0, p - size + short) : p][::-1]
            out[t].append((size, k, p, [w.decode() for w in before], [w.decode() for w in words[t][p : p + size]]))
    return lengths.tolist(), out


def _common(a: str, b: str) -> Column:
    """How many words two lists have in common from their beginning on."""
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    first_other = F.array_position(same, F.lit(False))
    return F.when(first_other == 0, F.size(same)).otherwise(first_other - 1).cast("int")


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 10, gram: int = 5) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): ``n_words``, the ``spans`` of words that ``items`` (item_id, text) hold too, and these items.

    A span (first word, end) is covered by passages of ``window`` words of an item, or by the whole of a
    shorter item; ``spans`` are in order and may overlap. ``items`` are item ids as text, in order. Case
    and everything but letters and digits do not count. A null or empty text has no words, an item without
    words is nowhere. Repeated documents each get their row; items with equal texts are all listed. Other
    columns are ignored.
    """
    ship_package(docs.sparkSession)

    def item_marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in by_size(batches):
            rows = []
            for item, text in zip(b.item_id, b.text, strict=True):
                if n := min(len(plain_words(text)), window):
                    rows += [(item, *m) for m in _marks(pd.Series([text]), [n], window, gram)[1][0]]
            yield pd.DataFrame(rows, columns=["item_id", *MARKED])

    known = items.where("text is not null and item_id is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    marks = known.mapInPandas(item_marks, "item_id string, " + MARK)
    # Items that share a passage share its marks; their ids travel together.
    marks = materialize(marks.groupBy("size", "key", "before", "after").agg(F.collect_set("item_id").alias("ids")), "item-marks")
    sizes = sorted(r[0] for r in marks.select("size").distinct().collect())
    wanted = key_filter(marks, "key")

    def doc_marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in by_size(batches):
            n_words, found = _marks(b.text, sizes, window, gram, wanted)
            found = [[dict(zip(MARKED, m, strict=True)) for m in f] for f in found]
            yield pd.DataFrame({"doc_id": b.doc_id, "n_words": n_words, "marks": found})

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    scanned = texts.mapInPandas(doc_marks, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, marks array<struct<{MARK.replace(' ', ':').replace(',:', ',')}>>")
    scanned = materialize(scanned.withColumn("row", F.monotonically_increasing_id()), "document-marks")

    theirs = marks.select("size", "key", F.col("before").alias("item_before"), F.col("after").alias("item_after"), "ids")
    met = scanned.select("row", F.explode("marks").alias("m")).select("row", "m.*").join(theirs, ["size", "key"])
    short = F.when(F.col("size") == window, F.lit(gram)).otherwise(F.col("size"))
    met = met.withColumns({"left": _common("before", "item_before"), "right": _common("after", "item_after")})
    hits = met.where((F.col("right") >= short) & (F.col("left") + F.col("right") >= F.col("size")))
    hits = hits.select("row", F.struct((F.col("at") - F.col("left")).alias("first"), (F.col("at") + F.col("right")).alias("end")).alias("span"), "ids")
    spans = hits.groupBy("row").agg(F.sort_array(F.collect_set("span")).alias("spans"))
    items_hit = hits.select("row", F.explode("ids").alias("id")).distinct().groupBy("row").agg(F.sort_array(F.collect_list("id")).alias("items"))
    empty = lambda c, of: F.coalesce(c, F.array().cast(of.schema[c].dataType)).alias(c)
    return scanned.drop("marks").join(spans.join(items_hit, "row"), "row", "left").select(
        "doc_id", "n_words", empty("spans", spans), empty("items", items_hit))


def words_covered(spans: str) -> Column:
    """Number of words in the union of ordered spans."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    longer = lambda acc, s: F.struct(F.greatest(acc["end"], s["end"]).alias("end"),
                                     (acc["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["first"], acc["end"]))).alias("n"))
    return F.aggregate(spans, start, longer)["n"]


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, those that belong to passages of benchmark items, and a digest of the items."""
    found = benchmark_hits(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    n_hit = words_covered("spans")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
