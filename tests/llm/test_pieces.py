"""Piece encoding against the reference library, and decoding as a round trip."""

import random

import sentencepiece
from pyspark.sql import functions as F

from driftline.llm import pieces as module
from driftline.llm.pieces import Recent, Vocabulary, default_model, piece_ids, text_of

ODD = ["", " ", "  a  b ", "日本語 テキスト 😀😀", "a\x00b\r\n\tc", "x" * 3000, "ab" * 2000 + " " * 50, "Hello   world" * 300, "<s> </s>"]


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    rows = spark.createDataFrame([(t,) for t in [*ODD, None]], "text string").select("text", piece_ids(F.col("text")).alias("ids"))
    for r in rows.withColumn("back", text_of(F.col("ids"))).collect():
        assert r.ids == library.encode(r.text or "")
        assert r.back == (r.text or "")


def test_log_probabilities_take_the_largest_sum():
    rng = random.Random(0)
    pieces = ["a", "b", "ab", "ba", "aab", "abb", "bab", "▁", "▁a", "▁ab"]
    scores = [-rng.uniform(1, 6) for _ in pieces]
    vocabulary = Vocabulary({p: i for i, p in enumerate(pieces)}, scores, [], merges=False)
    for _ in range(50):
        text = "".join(rng.choices("ab", k=rng.randint(1, 200)))
        best = {0: 0.0}
        full = "▁" + text
        for end in range(1, len(full) + 1):
            best[end] = max(best[end - len(p)] + s for p, s in zip(pieces, scores, strict=True) if full[:end].endswith(p) and end - len(p) in best)
        ids = vocabulary.encode(text)
        assert "".join(pieces[i] for i in ids) == full
        assert abs(sum(scores[i] for i in ids) - best[len(full)]) < 1e-9


def test_search_by_merges_compares_few_pairs_of_pieces():
    vocabulary, pairs = Vocabulary.load(), Recent(10_000)
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    text = "incomprehensibilities"
    ids = vocabulary.search("▁" + text, pairs)
    assert ids == library.encode(text)
    assert len(pairs) <= 3 * len(ids)


def test_words_of_many_texts_are_searched_for_once_and_together(monkeypatch):
    searched = []

    class Noted(module.WordPieces):
        def search(self, words):
            searched.append(words)
            return super().search(words)

    monkeypatch.setattr(module, "WordPieces", Noted)
    monkeypatch.setattr(module, "_seen", {})
    library, rng = sentencepiece.SentencePieceProcessor(model_file=default_model()), random.Random(1)
    signs = [*"etaoin,.%é \n", "日", "😀", "\u0f3c", "\u2fd5"]
    texts = [None, *ODD, *("".join(rng.choices(signs, k=rng.randint(0, 300))) for _ in range(200)), "to be or not to be", "to be"]
    ids = Vocabulary.load().encode_all(texts)
    assert [i.tolist() for i in ids] == [library.encode(t or "") for t in texts]
    assert len(searched) == 1
    assert len(searched[0]) == len(set(searched[0]))
