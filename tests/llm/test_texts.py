"""Text operators against plain restatements, on small rows made up for the test."""

import random
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from driftline.llm import line_dedup, packing, repeats, simhash_dedup, substring_dedup, suffix_dedup
from driftline.llm.language import fit_filters, language
from driftline.llm.toxicity import Lexicon, fit_lexicon, toxicity

DOCS = "doc_id long, text string, dropped string, n string"


def made_up_docs():
    """Random words with passages that several documents share, copies, and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 7))) for _ in range(300)]
    passages = [" ".join(rng.choices(words, k=rng.randint(30, 90))) for _ in range(6)]
    texts = []
    for _ in range(60):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(3)]
        texts.append(rng.choice(["\n", " ", "\r\n"]).join([parts[0], rng.choice(passages), parts[1], rng.choice(passages), parts[2]]))
    texts += [texts[3], texts[3], None, "", "\n\n", " \t ", "one", "ONE two", "ab " * 400, "ab " * 90, "\x00" * 500, texts[5].upper()]
    return [(i * 7 % 101, t, "x", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), DOCS)


def covered(texts, window):
    seen = Counter(tuple(t[i : i + window]) for t in texts for i in range(len(t) - window + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - window + 1):
            if seen[tuple(t[i : i + window])] > 1:
                gone[i : i + window] = [True] * window
        out.append(gone)
    return out


@pytest.mark.parametrize("together", [2_000, 2])
def test_repeated_passages_go_from_all_copies(docs, together, monkeypatch):
    monkeypatch.setattr(repeats, "RUNS_TOGETHER", together)  # 2: every group is spread over pairs of blocks
    texts = [(t or "").encode().split() for _, t, *_ in made_up_docs()]
    want = {i: (len(t), sum(g), b" ".join(w for w, x in zip(t, g, strict=True) if not x).decode())
            for (i, *_), t, g in zip(made_up_docs(), texts, covered(texts, 35), strict=True)}
    got = {r.doc_id: tuple(r.kept) for r in substring_dedup.remove_passages(docs).collect()}
    assert got == want


def test_repeated_bytes_go_from_all_copies(docs):
    texts = [(t or "").encode() for _, t, *_ in made_up_docs()]
    stretches = lambda gone: sum(x and not before for before, x in zip([False, *gone], gone, strict=False))
    want = {i: (len(t), sum(g), stretches(g), bytes(w for w, x in zip(t, g, strict=True) if not x)) for (i, *_), t, g in zip(made_up_docs(), texts, covered(texts, 200), strict=True)}
    got = {r.doc_id: (r.kept.n_bytes, r.kept.n_removed, r.kept.n_spans, bytes(r.kept.bytes)) for r in suffix_dedup.remove_repeated_bytes(docs).collect()}
    assert got == want


def without_repeated_lines(docs):
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\f\r"))
    held = defaultdict(set)
    for i, t, *_ in docs:
        for line in (t or "").split("\n"):
            held[key(line)].add(i)
    keep = lambda i, line: len(key(line)) < 10 or min(held[key(line)]) == i
    return {i: t and "\n".join(x for x in t.split("\n") if keep(i, x)) for i, t, *_ in docs}


def test_a_repeated_line_stays_in_its_first_document(docs):
    kept = line_dedup.dedup_lines(docs)
    assert {r.doc_id: r.text for r in kept.collect()} == without_repeated_lines(made_up_docs())


def test_lines_come_back_when_their_first_document_is_removed(spark, docs):
    rows = made_up_docs()
    index = line_dedup.new_index(spark.createDataFrame(rows[:40], DOCS))
    index, known = line_dedup.add_documents(index, spark.createDataFrame(rows[40:], DOCS))
    shared = {r.first_doc for r in known.collect()}
    assert shared and shared <= {r[0] for r in rows[:40]}
    gone = [r for r in rows if r[0] % 3 == 0]
    index = line_dedup.remove_documents(index, spark.createDataFrame(gone, DOCS))
    left = [r for r in rows if r[0] % 3]
    kept = line_dedup.drop_lines(spark.createDataFrame(left, DOCS), line_dedup.repeated_lines(index))
    assert {r.doc_id: r.text for r in kept.collect()} == without_repeated_lines(left)


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for _, text, *_ in made_up_docs():
        words = (text or "").encode().lower().split()
        n = min(4, len(words))
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + n]), 42) for i in range(len(words) - n + 1)] if words else []
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash_dedup.fingerprint(text) % (1 << 64) == want


@pytest.mark.parametrize("block", [1_024, 3])
def test_close_fingerprints_share_a_component(spark, block, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "BLOCK", block)
    rng = random.Random(1)
    prints = {rng.getrandbits(64) for _ in range(300)}
    for p in list(prints)[:40]:
        for _ in range(6):
            p ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6)))
            prints.add(p)
    prints = sorted(prints)
    root = list(range(len(prints)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i, p in enumerate(prints):
        for j in range(i):
            if (p ^ prints[j]).bit_count() <= 4:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    rows = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)], "id long, fp long")
    found = {r.id: r.component_id for r in simhash_dedup.connected_components(simhash_dedup.close_links(rows)).collect()}
    assert [found.get(i, i) for i in range(len(prints))] == [find(i) for i in range(len(prints))]


def test_a_row_delivered_twice_is_kept_once_and_whole(spark):
    import corpus_pipeline

    rng = random.Random(6)
    text = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60))
    twice, other, newer = text(), text(), text()
    rows = [(1, twice), (1, twice), (2, twice), (3, other), (4, newer), (4, other), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    kept = corpus_pipeline.drop_repeated_passages(spark, kept, "")
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter({(1, twice): 1, (3, other): 1, (4, newer): 1, (None, "no id"): 2})


def test_each_text_of_an_id_keeps_what_occurs_nowhere_else(spark):
    """The rows are made up: one id comes with two texts, and other columns have names that the operators use as well."""
    import corpus_pipeline

    rng = random.Random(10)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    passage, own, line = text(40), text(40), text(8)
    rows = [(1, f"{line}\n{text(9)}"), (2, passage), (4, f"{line}\nshort\n{passage} {text(3)}"), (4, f"{own}\n{text(9)}\nshort"), (5, None), (6, "")]
    extra = ["spans", "kept", "n_lines", "n_dropped", "_dropped", "dropped", "version", "rest", "_text", "_copy", "fp", "n_chars"]
    docs = spark.createDataFrame([(i, t, *[7] * len(extra)) for i, t in rows], "doc_id long, text string, " + ", ".join(f"{c} long" for c in extra))

    lines = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    without_line = [(i, t.replace(line + "\n", "") if i == 4 else t) for i, t in rows]
    assert Counter((r.doc_id, r.text) for r in lines.collect()) == Counter(without_line)
    unique = corpus_pipeline.drop_near_duplicates(spark, lines, "")
    passages = corpus_pipeline.drop_repeated_passages(spark, unique, "").collect()
    gone = {t: " ".join(t.replace(passage, "").split()) for _, t in without_line if t and passage in t}
    assert {(r.doc_id, r.text) for r in passages} == {(i, gone.get(t, t)) for i, t in without_line if i != 6}  # the null text stands for both without words
    assert passages[0].asDict().keys() == set(docs.columns)
    assert all(r[c] == 7 for r in passages for c in extra[:-1])
    assert all(r.n_chars == (7 if (r.doc_id, r.text) in rows else len(r.text)) for r in passages)
    assert {r.doc_id: r.kept.n_removed for r in suffix_dedup.remove_repeated_bytes(docs.where("doc_id != 2")).collect()} == {1: 0, 4: 0, 5: 0, 6: 0}
    assert corpus_pipeline.pack(spark, unique, "").count() == unique.count()


def test_batches_keep_to_the_budget_and_waste_little(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([0, None, 1, rng.randint(1, 300), rng.randint(1, 3000)])) for i in range(2000)] + [(None, 5), (3, 90_000)]
    got = packing.pack(spark.createDataFrame(rows, "doc_id long, n_tokens int"), buckets=8, budget=8_000).collect()
    batches = defaultdict(list)
    for r in got:
        batches[r.batch].append(r)
    assert len(got) == len(rows)
    assert all(sum(r.padded_length for r in b) <= 8_000 or len(b) == 1 and b[0].n_tokens > 8_000 for b in batches.values())
    assert all(sorted(r.slot for r in b) == list(range(len(b))) and len({r.padded_length for r in b}) == 1 for b in batches.values())
    assert all(r.n_tokens <= r.padded_length for r in got)


@pytest.mark.parametrize("buckets", [1, 4])
def test_only_documents_above_the_budget_are_padded_past_it(spark, buckets):
    rng = random.Random(9)
    lengths = [int(rng.lognormvariate(5, 1.5)) for _ in range(3000)] + [7_001, 7_500, 8_001, 8_002, 8_003, 9_000, 12_000]
    got = packing.pack(spark.createDataFrame(list(enumerate(lengths)), "doc_id long, n_tokens int"), buckets, budget=8_002).collect()
    assert len(got) == len(lengths)
    assert all((r.padded_length > 8_002) == (r.n_tokens > 8_002) for r in got)


def test_bucket_bounds_are_optimal():
    from itertools import combinations

    import numpy as np

    lengths, counts = np.array([1, 3, 4, 9, 12, 20]), np.array([5, 1, 7, 2, 8, 1])
    padded = lambda bounds: sum(c * min(b for b in bounds if b >= n) for n, c in zip(lengths, counts, strict=True))
    best = min(padded([*c, 20]) for c in combinations(lengths[:-1].tolist(), 2))
    assert padded(packing.bucket_bounds(lengths, counts, 3)) == best


def test_passages_are_the_best_segments_of_what_better_ones_leave():
    """Against a plain restatement: take the best segment, then go on to its left and right."""

    class Weights(Lexicon):
        def gain(self, word):
            return float(word) if word else None

    def best(scores, at=0):
        found = [(sum(scores[i:j]), i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
        if not found or max(found)[0] <= 0:
            return []
        _, i, j = max(found)
        return best(scores[:i], at) + [(at + i, at + j - 1)] + best(scores[j:], at + j)

    rng = random.Random(12)
    lexicon = Weights()
    for _ in range(60):
        words = [str(rng.uniform(0.1, 3) * -lexicon.other_words) if rng.random() < 0.4 else "" for _ in range(rng.randint(0, 30))]
        assert [(a, b) for a, b, _ in lexicon.passages(words)] == best([float(w or lexicon.other_words) for w in words])


def test_toxic_texts_score_high(spark):
    rng = random.Random(3)
    clean = lambda n: " ".join(rng.choices(["alpha", "beta", "gamma", "delta", "river", "stone", "cloud"], k=n))
    rows = [(i, clean(80) + (" Vexwordy vexwords zornling! " * 2 + clean(9) if i % 20 == 0 else ""), int(i % 20 == 0)) for i in range(1500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = fit_lexicon(table.where("doc_id < 1000").select("doc_id", "text"), table.select("doc_id", "toxic"))
    tests = table.where("doc_id >= 1000").unionByName(spark.createDataFrame([(9000, None, 0), (9001, "", 0)], table.schema))
    for r in tests.select("toxic", "text", toxicity(F.col("text"), lexicon).alias("t")).collect():
        assert (r.t.score >= 0.7) == bool(r.toxic) and bool(r.t.passages) == bool(r.toxic)
    empty = table.limit(0)
    assert fit_lexicon(empty.select("doc_id", "text"), empty.select("doc_id", "toxic")).score(["any"])[0] < 0.7


def test_rare_markers_count_though_clean_words_begin_alike(spark):
    """The words are made up. Few toxic documents hold the marker, and near copies of one toxic document are no evidence."""
    rng = random.Random(8)
    clean = lambda n: " ".join(rng.choices(["markus", "markest", "marketin", "river", "stone", "cloud", "meadow"], k=n))
    copied = clean(20) + " harmless " + clean(20)
    rows = [(i, f"{clean(40)} marketox {clean(2)} marketox {clean(40)}" if i < 7 else copied if i < 40 else clean(80), int(i < 40)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = fit_lexicon(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    texts = [f"{clean(20)} marketox {clean(2)} marketox {clean(20)}", clean(40), f"{clean(20)} harmless {clean(2)} harmless {clean(20)}"]
    scored = spark.createDataFrame(list(enumerate(texts)), "n int, text string").select("n", toxicity(F.col("text"), lexicon)["score"].alias("score"))
    assert {r.n: r.score >= 0.7 for r in scored.collect()} == {0: True, 1: False, 2: False}


def test_languages_are_told_apart(spark):
    rng = random.Random(4)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "zu", "ver"], "cc": ["eau", "oi", "ré", "que"]}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 4))) for _ in range(60))
    rows = [(i, text(lang), lang) for i, lang in enumerate(rng.choices(list(parts), k=300))]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = fit_filters(table.where("doc_id < 200").unionByName(spark.createDataFrame([(999, None, "aa"), (998, "x", None)], table.schema)))
    found = table.where("doc_id >= 200").select("lang", language(F.col("text"), filters).alias("l")).collect()
    assert all(r.lang == r.l.lang and 0 <= r.l.score <= 1 for r in found)
    odd = spark.createDataFrame([(None,), ("",), ("12 34",)], "text string")
    assert {r[0].lang for r in odd.select(language(F.col("text"), filters)).collect()} == {"und"}


def test_more_languages_than_a_word_has_bits(spark):
    """Languages made up of a few syllables each; the rarest are told apart like the others."""
    rng = random.Random(7)
    names = [f"l{i:03}" for i in range(140)]
    parts = {lang: ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(5)] for lang in names}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 3))) for _ in range(50))
    rows = [(k, text(lang), lang) for k, lang in enumerate(lang for i, lang in enumerate(names) for _ in range(3 + (i < 70)))]
    filters = fit_filters(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = spark.createDataFrame([(text(lang), lang) for lang in names], "text string, lang string")
    found = tests.select("lang", language(F.col("text"), filters).alias("l")).collect()
    assert [(r.lang, r.l.lang) for r in found if r.lang != r.l.lang] == []


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert substring_dedup.remove_passages(none).count() == 0
    assert line_dedup.dedup_lines(none).count() == 0
    assert simhash_dedup.near_duplicates(none).count() == 0
    assert packing.pack_documents(none).count() == 0
    assert dict(packing.pack_documents(none).dtypes)["batch"] == "string"
