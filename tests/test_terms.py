"""Finding terms with one automaton against one search per term."""

import random

from pyspark.sql import functions as F

from driftline.functions.text import whole_word_pattern
from driftline.operators.terms import term_finder
from driftline.plans.social import page_mentions


def test_equals_one_search_per_term(spark):
    rng = random.Random(6)
    make = lambda n: "".join(rng.choices("ab é😀_1.-\n", k=n))
    terms = sorted({make(rng.randint(1, 4)) for _ in range(150)})
    texts = [make(rng.randint(0, 40)) for _ in range(200)] + [None, "", "a" * 5000]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    known = spark.createDataFrame([(t, t) for t in terms] + [("", "none")], "term string, label string")
    single = F.filter(F.array(*[F.when(F.col("text").rlike(whole_word_pattern(t)), F.lit(t)) for t in terms]), lambda x: x.isNotNull())
    for characters in (1 << 20, 100):  # one automaton, then several
        rows = frame.select("text", F.sort_array(term_finder(known, characters)(F.col("text"))).alias("got"), F.sort_array(single).alias("want")).collect()
        for r in rows:
            assert r.got == (r.want or [])


def test_no_terms(spark):
    none = term_finder(spark.createDataFrame([], "term string, label string"))
    assert spark.range(1).select(none(F.lit("a")).alias("a")).first().a == []


def test_page_mentions_count_each_post_once(spark):
    posts = spark.createDataFrame([("I like NEW YORK, new york", "2025-10-25 10:00:00"), ("york_ only", "2025-10-24 10:00:00"), ("New York Times", None),
                                   ("café!", None), (None, None)], "text string, created_at string").withColumn("created_at", F.to_timestamp("created_at"))
    pages = spark.createDataFrame([("New York",), ("new york",), ("York",), ("New York Times",), ("Café",), (" ",), (None,), ("Rome",)], "title string")
    got = {r.page: (r.posts, r.changes, r.first_mention and r.first_mention.hour) for r in page_mentions(posts, pages).collect()}
    assert got == {"new york": (2, 2, 10), "york": (2, 1, 10), "new york times": (1, 1, None), "café": (1, 1, None)}
