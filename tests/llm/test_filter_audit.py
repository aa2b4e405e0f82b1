"""The filter audit against removing documents filter by filter."""

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from driftline.llm.filter_audit import audit_filters, text_failures

WORD = re.compile(r"[^ \t-\r]+")


def failed(text, earlier):
    text = text or ""
    w = WORD.findall(text)
    return {
        "A": len(w) < 50, "B": 100 * len(set(w)) < 65 * len(w), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search("[#$%&*|]", text)), "E": earlier,
    }


def brute_force(docs, labels):
    first = {}
    for i, t, _ in docs:
        first[t or ""] = min(first.get(t or "", i), i)
    rows = []
    for part in {s or "" for _, _, s in docs}:
        own = [(i, failed(t, first[t or ""] < i)) for i, t, s in docs if (s or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        steps = []
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [i for i, x in left if x[f]]
                left = [(i, x) for i, x in left if not x[f]]
                removed_by[f] += len(gone)
                fails = sum(x[f] for _, x in own)
                unique = sum(x[f] and sum(x.values()) == 1 for _, x in own)
                good, toxic = (sum(labels.get(i, (0, 0))[k] == 1 for i in gone) for k in (0, 1))
                steps.append((part, "".join(order), step, len(left), len(gone), fails - len(gone), unique, good, toxic))
        rows += [(*s, removed_by[s[1][s[2] - 1]]) for s in steps]
    return sorted(rows)


def test_every_order_equals_filtering_step_by_step(spark):
    rng = random.Random(5)
    word = lambda n: "".join(rng.choices("abcdeé", k=n))
    texts = [" ".join(word(rng.choice([1, 2, 6])) for _ in range(rng.choice([0, 3, 49, 50, 51, 80]))) + rng.choice(["", "", " #", "ABCDEFGHIJ" * 3]) for _ in range(60)]
    docs = [(i, rng.choice(texts), rng.choice(["a", "b", None, ""])) for i in range(150)]
    docs += [(200, None, "a"), (201, "", "c"), (202, "   \n", "c"), (203, "Long " * 20000, "c")]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 204, 2)}
    frame = spark.createDataFrame([(*d, 0, "x") for d in docs], "doc_id long, text string, source string, mask int, part string")
    marks = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()] * 2, "doc_id long, quality int, toxic int")
    got = audit_filters(frame, marks, text_failures(F.col("text")))
    assert sorted(map(tuple, got.collect())) == brute_force(docs, labels)


def test_rows_without_an_id_and_repeated_rows(spark):
    long = " ".join(map(str, range(60)))
    rows = [(None, long, "a"), (None, long, "a"), (7, long, "a"), (7, long, "a"), (None, "other " + long, "a"), (None, "other " + long, "a")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = spark.createDataFrame([(None, 1, 1), (7, 1, 0)], "doc_id long, quality int, toxic int")
    last = audit_filters(frame, labels, text_failures(F.col("text"))).where("filter_order = 'ABCDE' and step = 5").first()
    assert (last.kept, last.removed, last.good_lost, last.toxic_lost) == (3, 3, 0, 0)  # both rows of 7, and one of the other text


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(docs, labels, text_failures(F.col("text"))).count() == 0
