"""Conversations and field types against plain restatements, on small rows made up for the test."""

import random
from collections import defaultdict

from driftline.plans.social_structure import field_types, threads


def plain_threads(posts):
    uris = {u for u, *_ in posts}
    parent = {u: p if p is None or p in uris else max((x for x in uris if x < p), default=None) for u, _, p in posts}
    found = defaultdict(list)
    for uri, did, _ in posts:
        path = [uri]
        while (up := parent[path[-1]]) is not None and up not in path:
            path.append(up)
        circle = up is not None
        found[min(path[path.index(up):]) if circle else path[-1]].append((did, None if circle else len(path) - 1))
    return {(r, len(x), len({d for d, _ in x}), None if x[0][1] is None else max(n for _, n in x)) for r, x in found.items()}


def check(spark, posts):
    assert {tuple(r) for r in threads(spark.createDataFrame(posts, "uri string, did string, parent string")).collect()} == plain_threads(posts)


def test_conversations_follow_answers_to_their_root(spark):
    rng = random.Random(3)
    names = [f"u{i:03}" for i in range(0, 400, 2)]
    parents = [None if rng.random() < 0.2 else f"u{rng.randint(0, 420):03}" if rng.random() < 0.3 else rng.choice(names[: i + 1]) for i in range(len(names))]
    check(spark, [(u, f"d{rng.randint(0, 9)}", p) for u, p in zip(names, parents, strict=True)])


def test_long_chains_circles_and_answers_to_nothing(spark):
    chain = [(f"c{i:02}", "a", f"c{i - 1:02}" if i else None) for i in range(37)]
    circle = [("x1", "a", "x3"), ("x2", "b", "x1"), ("x3", "b", "x2"), ("y", "c", "x2"), ("z", "c", "z"), ("z1", "c", "z")]
    check(spark, [*chain, *circle, ("a", "a", "A"), ("b", "a", "")])
    check(spark, [("z", "c", "z")])
    check(spark, [("a", "c", None), ("b", "c", "a")])
    check(spark, [])


def test_every_field_is_listed_with_its_types(spark):
    events = [('{"a": {"b": [1, {"c": null}, [true]]}, "A": "x"}', "p"), ('{"a": 5, "A": "\\ud800"}', "o"), ('{"a": 6, "": {"": 1}}', None), ("{}", "p")]
    got = {(r.path, r.type): (r.events, r.collections, r.mixed) for r in field_types(spark.createDataFrame(events, "value string, collection string")).collect()}
    assert got == {
        ("a", "object"): (1, ["p"], True), ("a", "number"): (2, ["o"], True), ("A", "text"): (2, ["o", "p"], False),
        ("a.b", "list"): (1, ["p"], False), ("a.b[]", "number"): (1, ["p"], True), ("a.b[]", "object"): (1, ["p"], True), ("a.b[]", "list"): (1, ["p"], True),
        ("a.b[].c", "null"): (1, ["p"], False), ("a.b[][]", "boolean"): (1, ["p"], False), ("", "object"): (1, [], False), (".", "number"): (1, [], False),
    }
