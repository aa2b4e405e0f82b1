"""The polled copy against a replay of every poll, on changes made up for the test."""

import datetime as dt
import random

from driftline.plans.polling_audit import FIRST_POLL, differences, polled_copy

COLUMNS = ["id", "name", "modifieddate"]


def replayed(changes, seconds=10):
    def table(at):
        latest = {}
        for lsn, deleted, ms, i, name, modified in sorted(changes):
            if ms <= at.timestamp() * 1000:
                latest[i] = None if deleted else (i, name, modified)
        return {i: r for i, r in latest.items() if r}

    copy, at, before = table(FIRST_POLL), FIRST_POLL, None
    while at.timestamp() * 1000 < max(c[2] for c in changes):
        before, at = at, at + dt.timedelta(seconds=seconds)
        copy |= {i: r for i, r in table(at).items() if r[2] and before < r[2] <= at}
    return set(copy.values()), set(table(at).values())


def test_copy_equals_a_replay_of_all_polls(spark):
    rng = random.Random(4)
    changes = []
    for lsn in range(300):
        at = FIRST_POLL + dt.timedelta(seconds=rng.randint(-60, 200), milliseconds=rng.choice([0, 0, 1, 999]))
        modified = rng.choice([None, at, at - dt.timedelta(seconds=rng.randint(0, 30)), at + dt.timedelta(seconds=rng.randint(0, 30))])
        deleted = rng.random() < 0.15
        changes.append((lsn, deleted, round(at.timestamp() * 1000), rng.randint(1, 60), None if deleted else rng.choice("abc"), None if deleted else modified))
    rows = spark.createDataFrame(changes, "lsn long, deleted boolean, source_ts_ms long, id long, name string, modifieddate timestamp")
    utc = lambda t: t and t.astimezone(dt.timezone.utc)
    want, source = replayed(changes)
    copy = polled_copy(rows, COLUMNS)
    assert {(r.id, r.name, utc(r.modifieddate)) for r in copy.collect()} == want
    copies, sources = ({r[0]: r for r in t} for t in (want, source))
    expected = {}
    for i in copies.keys() | sources.keys():
        if i not in sources or i not in copies:
            expected[i] = ("deleted" if i in copies else "missing", [])
        elif copies[i] != sources[i]:
            expected[i] = ("stale", sorted(c for c, a, b in zip(COLUMNS, copies[i], sources[i], strict=True) if a != b))
    table = spark.createDataFrame(list(source), "id long, name string, modifieddate timestamp")
    assert {r.id: (r.difference, r.stale_columns) for r in differences(copy, table, COLUMNS).collect()} == expected
    assert {d for d, _ in expected.values()} == {"deleted", "missing", "stale"}
