"""Influence in a follow graph against the exact solution of its linear equations."""

import random

import numpy as np

from driftline.operators.influence import influence


def exact(links):
    names = sorted({a for pair in links for a in pair})
    at = {a: i for i, a in enumerate(names)}
    m = np.eye(len(names))
    follows = {a: sum(s == a for s, _ in links) for a in names}
    for s, d in links:
        m[at[d], at[s]] -= 0.85 / follows[s]
    return dict(zip(names, np.linalg.solve(m, np.full(len(names), 0.15)), strict=True)), follows


def check(spark, links, **options):
    want, follows = exact(links)
    got = {r.account: r for r in influence(spark.createDataFrame(sorted(links), "src string, dst string"), **options).collect()}
    assert got.keys() == want.keys()
    for a, r in got.items():
        assert abs(r.influence / want[a] - 1) < 0.001
        assert (r.followers, r.follows) == (sum(d == a for _, d in links), follows[a])


def test_values_match_the_exact_solution(spark):
    rng = random.Random(2)
    links = {(f"a{rng.randrange(30)}", f"a{rng.randrange(60)}") for _ in range(120)}
    links |= {("hub", f"a{i}") for i in range(40)} | {(f"a{i}", "Hub") for i in range(40)}
    check(spark, {(s, d) for s, d in links if s != d}, links_together=7)  # the hub's links are divided


def test_accounts_that_follow_each_other_settle_slowly(spark):
    check(spark, {("x", "y"), ("y", "x"), ("z", "x")})


def test_no_links(spark):
    assert influence(spark.createDataFrame([], "src string, dst string")).count() == 0
