"""Phrases against counting every sequence of words in one place."""

import random
import re
from collections import Counter

import pytest

from driftline.llm import collocations as module
from driftline.llm.collocations import collocations, merged, phrase_runs


def phrase_counts(rows):
    counts = {}
    for text, lang in rows:
        c = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate({x: x + 32 for x in range(65, 91)})):
            w = re.findall(r"[^ \t]+", piece)
            c.update(tuple(w[i : i + n]) for n in range(1, 5) for i in range(len(w) - n + 1))
    return counts


def brute_force(rows, least, share, most):
    out = []
    for lang, c in phrase_counts(rows).items():
        good = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in good.items():
            score, k = min((2_000_000 * a // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
            inside = any(100 * b >= share * a for q, b in good.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if not inside:
                scored.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        words = sum(n for p, n in c.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, left, right, words, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


@pytest.fixture
def rows():
    rng = random.Random(3)
    word = lambda: rng.choice(["the", "of", "New", "york", "é", "a\x00b", "zz", " x", "q"])
    texts = ["".join(word() + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", "\x0b"]) for _ in range(rng.randint(0, 60))) for _ in range(120)]
    odd = [(None, "en"), ("", "en"), ("Word " * 3000, "en"), ("only once", "xx"), (" . , ", None)]
    return [(t, rng.choice(["en", "de", None])) for t in texts] + odd


def test_results_equal_brute_force(spark, rows):
    docs = spark.createDataFrame([(t, lang, 1, "r") for t, lang in rows], "text string, lang string, n int, phrase string")
    for least, most in ((5, 2000), (3, 7)):
        got = sorted(map(tuple, collocations(docs, least=least, most=most).collect()))
        assert got == brute_force(rows, least, 80, most)


def test_counts_stay_whole_when_memory_is_short(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, "text string, lang string")
    expected = {(lang, " ".join(p)): n for lang, c in phrase_counts(rows).items() for p, n in c.items()}
    for step, words in ((50, 1 << 20), (700, 12)):
        # The functions are sent to the workers with the module's values at this moment.
        monkeypatch.setattr(module, "STEP", step)
        monkeypatch.setattr(module, "MOST_WORDS", words)
        runs = phrase_runs(docs, (1, 2, 3, 4), entries=40)
        assert {(r.lang, r.phrase): r.n for r in merged(runs).collect()} == expected


def test_trie_bursts_and_spills_without_losing_counts():
    import numpy as np

    from driftline.llm.phrase_trie import ID_BITS, PhraseTrie

    rng = np.random.default_rng(0)
    names, trie, expected = [b"", b"\n", *(b"w%d" % i for i in range(2, 40))], PhraseTrie(4, burst=50), Counter()
    got = Counter()
    def take(keep):
        phrases, counts = trie.spill(names, keep)
        assert [p.split() for p in phrases] == sorted(p.split() for p in phrases)
        for phrase, n in zip(phrases, counts.tolist(), strict=True):
            got[phrase] += n

    for _ in range(5):
        ids = rng.integers(2, 40, (3000, 4)) * (np.arange(4) < rng.integers(1, 5, 3000)[:, None])
        single = ids[:, 1] == 0
        trie.add_words(ids[single, 0])
        expected.update(names[i] for i in ids[single, 0].tolist())
        ids = ids[~single]
        trie.add(ids[:, 0], ids[:, 1] << 2 * ID_BITS | ids[:, 2] << ID_BITS | ids[:, 3])
        expected.update(b" ".join(names[i] for i in row if i) for row in ids.tolist())
        take(2000)
        assert trie.entries <= 2000
    assert any(isinstance(t, dict) and not isinstance(t, Counter) for t in trie.top.values())
    take(0)
    assert got == expected and trie.entries == 0


def test_repeated_words_are_looked_up_once():
    import pyarrow as pa

    from driftline.llm.phrase_trie import WordIds

    looked_up = []

    class Ids(WordIds):
        def __getitem__(self, word):
            looked_up.append(word)
            return super().__getitem__(word)

    words = [b"to", b"be", b"\n", b"not", b"to", b"be", b"\n"]
    assert module._numbered(pa.array(words), Ids("en")).tolist() == [2, 3, 1, 4, 2, 3, 1]
    assert looked_up == [b"to", b"be", b"\n", b"not"]


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
