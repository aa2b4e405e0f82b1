"""Benchmark passages against a search of every window of every item."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from driftline.llm.decontamination import benchmark_hits, fingerprints, words_covered

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def brute_force(text, items, window):
    w, hit, found = words(text), set(), set()
    for item, t in items:
        v = words(t)
        n = min(window, len(v))
        parts = {tuple(v[i : i + n]) for i in range(len(v) - n + 1)} if n else set()
        for i in range(len(w) - n + 1 if n else 0):
            if tuple(w[i : i + n]) in parts:
                hit.update(range(i, i + n))
                found.add(str(item))
    return len(w), len(hit), sorted(found)


def test_every_shared_window_is_found(spark):
    rng = random.Random(1)
    text = lambda n, letters="abc": " ".join(rng.choices(letters, k=n))
    items = [(i, text(rng.randint(8, 40))) for i in range(20)]
    items += [(30, None), (31, ""), (32, "one"), (33, "Zwölf, drei"), (34, "x " * 60), (35, items[0][1]), (None, "q r s")]
    docs = [(i, text(rng.randint(0, 60), "abcd")) for i in range(40)]
    docs += [(100, None), (101, ""), (102, "ONE! two; one"), (103, "a zwölf-DREI b"), (104, "x " * 500), (105, "z " + items[3][1].upper()), (105, items[4][1]), (None, "one")]
    docs += [(106, text(3000)), (107, "v-w_x9/y" * 3)]
    frame = spark.createDataFrame([(i, t, 1, "k") for i, t in docs], "doc_id long, text string, row int, n_words string")
    found = benchmark_hits(frame, spark.createDataFrame(items, "item_id long, text string"))
    got = sorted((str(r.doc_id), r.n_words, r.n, r["items"]) for r in found.withColumn("n", words_covered("spans")).collect())
    assert got == sorted((str(i), *brute_force(t, [x for x in items if x[0] is not None], 10)) for i, t in docs)


def test_equal_windows_choose_the_same_sequence():
    rng = np.random.default_rng(0)
    shared = rng.integers(0, 3, 12).astype(np.uint64)
    for before in range(5):
        text = np.concatenate([rng.integers(0, 3, before).astype(np.uint64), shared, rng.integers(0, 3, 9).astype(np.uint64)])
        at, _ = fingerprints(text, np.array([len(text)]), 5, 12)
        own, _ = fingerprints(shared, np.array([12]), 5, 12)
        assert own[0] + before in at


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id string, text string")
    assert benchmark_hits(docs.where("false"), items).count() == 0
    row = benchmark_hits(docs, items.where("false")).select("*", F.size("items").alias("n")).first()
    assert (row.n_words, row.spans, row.n) == (2, [], 0)
