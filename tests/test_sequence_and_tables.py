"""Skew-safe sequence operators and table reductions against brute force on small rows."""

import random

from pyspark.sql import functions as F

from driftline.operators.asof import asof_join
from driftline.operators.sequence import fill_forward_in_key, lag_in_key, running_sum_in_key
from driftline.operators.tables import apply_changes, latest_row_by_key, latest_values_by_key, upsert


def _rows(seed=3, n=1500):
    rnd = random.Random(seed)
    # A hot key holds about 40% of the rows; values are sometimes null.
    return [(1 if rnd.random() < 0.4 else rnd.randint(2, 25), i, None if rnd.random() < 0.3 else rnd.randint(-5, 50))
            for i in range(n)]


def _by_key(rows):
    out = {}
    for k, t, v in sorted(rows):
        out.setdefault(k, []).append((t, v))
    return out


def test_lag_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k long, t long, v long")
    for n in (1, 3):
        got = {(r.k, r.t): r.lag_v for r in lag_in_key(df, ["k"], ["t"], ["v"], n, bucket=F.floor(F.col("t") / 50)).collect()}
        want = {(k, t): (lst[i - n][1] if i >= n else None) for k, lst in _by_key(rows).items() for i, (t, _) in enumerate(lst)}
        assert got == want


def test_running_sum_and_fill_forward(spark):
    rows = _rows(5)
    df = spark.createDataFrame(rows, "k long, t long, v long")
    bucket = F.floor(F.col("t") / 37)
    sums = {(r.k, r.t): r.s for r in running_sum_in_key(df, ["k"], ["t"], "v", "s", bucket=bucket).collect()}
    fills = {(r.k, r.t): r.f for r in fill_forward_in_key(df, ["k"], ["t"], "v", "f", bucket=bucket).collect()}
    for k, lst in _by_key(rows).items():
        s, last = None, None
        for t, v in lst:
            if v is not None:
                s, last = (s or 0) + v, v
            assert sums[(k, t)] == s and fills[(k, t)] == last


def test_asof_join_brute_force(spark):
    rnd = random.Random(9)
    versions = [(d, t, f"v{d}-{t}") for d in range(1, 6) for t in sorted(rnd.sample(range(0, 100), 4))]
    events = [(i, rnd.choice([1, 2, 3, 4, 5, 6, None]), rnd.randint(0, 110)) for i in range(400)]
    ev = spark.createDataFrame(events, "eid long, driver long, et long").withColumn("et", F.timestamp_seconds("et"))
    ver = spark.createDataFrame(versions, "id long, lt long, name string").withColumn("lt", F.timestamp_seconds("lt"))
    got = {r.eid: r.name for r in asof_join(ev, ver, "driver", "id", "et", "lt", ["name"], ["eid"], 20).collect()}
    for eid, d, t in events:
        cands = [(lt, name) for vid, lt, name in versions if vid == d and lt <= t]
        assert got[eid] == (max(cands)[1] if cands else None)


def test_latest_row_keeps_nulls_and_is_idempotent(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, None), (2, 5, "x")], "k long, o long, v string")
    once = latest_row_by_key(df, ["k"], ["o"])
    assert sorted(tuple(r) for r in once.collect()) == [(1, 2, None), (2, 5, "x")]
    twice = latest_row_by_key(once, ["k"], ["o"])
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def test_latest_values_skip_nulls(spark):
    df = spark.createDataFrame([(1, 1, "a", 1.0), (1, 2, None, 2.0), (1, 3, None, None)], "k long, o long, s string, d double")
    assert [tuple(r) for r in latest_values_by_key(df, ["k"], ["o"], ["s", "d"]).collect()] == [(1, "a", 2.0)]


def test_apply_changes_delete_and_recreate(spark):
    ch = spark.createDataFrame([(1, 1, "a", False), (1, 2, None, True), (2, 3, "b", False), (2, 4, None, True),
                                (2, 5, "c", False)], "k long, lsn long, v string, d boolean")
    got = apply_changes(ch, ["k"], ["lsn"], F.col("d"), ["v"]).collect()
    assert [tuple(r) for r in got] == [(2, "c")]


def test_upsert_updates_inserts_keeps(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep")], "id long, v string")
    source = spark.createDataFrame([(1, "new"), (3, "ins")], "id long, v string")
    merged = upsert(target, source, ["id"])
    assert sorted(tuple(r) for r in merged.collect()) == [(1, "new"), (2, "keep"), (3, "ins")]
    again = upsert(merged, source, ["id"])
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in merged.collect())
