"""Column functions: geometry, topic filters, text matching, time formatting."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from driftline.functions.geo import inside_ring, outer_ring
from driftline.functions.text import strip_all_whitespace, whole_word_pattern
from driftline.functions.time import local_text, utc_date, utc_floor


def test_outer_ring_parsing(spark):
    wkts = [
        ("POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0))", True),
        ("polygon  ((0 0 ,4 0 ,4 4 ,0 4) )", True),
        ("POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 1))", True),
        ("POLYGON EMPTY", False),
        ("POLYGON ((1 1))", False),
        ("POLYGON ((0 0, 1 1, 0 0))", False),
        ("LINESTRING (0 0, 1 1, 2 2)", False),
        ("POLYGON ((0 0, x 0, 4 4, 0 4))", False),
        (None, False),
    ]
    df = spark.createDataFrame(wkts, "wkt string, ok boolean")
    for r in df.select("ok", outer_ring(F.col("wkt")).alias("ring")).collect():
        assert (r.ring is not None) == r.ok
        if r.ring is not None:
            assert r.ring[0] == r.ring[-1]


def test_inside_ring_even_odd(spark):
    square = "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0))"
    concave = "POLYGON ((0 0, 6 0, 6 6, 4 6, 4 2, 2 2, 2 6, 0 6))"
    pts = [(square, 2.0, 2.0, True), (square, 5.0, 2.0, False), (square, -0.5, 3.0, False),
           (concave, 3.0, 4.0, False), (concave, 1.0, 4.0, True), (concave, 5.0, 5.0, True), (concave, 3.0, 1.0, True)]
    df = spark.createDataFrame(pts, "wkt string, lon double, lat double, inside boolean")
    got = df.select("inside", inside_ring(F.col("lon"), F.col("lat"), outer_ring(F.col("wkt"))).alias("g")).collect()
    assert all(r.inside == r.g for r in got)


def test_whole_word_pattern(spark):
    texts = [("#rain today", True), ("rainy day", False), ("brain", False), ("rain_x", False), ("rain, 2", True),
             ("x9rain", False), ("🌧️rain", True)]
    df = spark.createDataFrame(texts, "t string, hit boolean")
    got = df.select("hit", F.col("t").rlike(whole_word_pattern("rain")).alias("g")).collect()
    assert all(r.hit == r.g for r in got)


def test_whitespace_removal_keeps_no_break_spaces(spark):
    removed = "\t\n\u000b\u000c\r\u001c\u001d\u001e\u001f \u1680\u2000\u200a\u2028\u2029\u205f\u3000"
    kept = "\u00a0\u2007\u202f"
    text = "a" + removed + "b" + kept + "c\u00e9"
    rows = spark.createDataFrame([(text,), (None,)], "t string").select(strip_all_whitespace(F.col("t")).alias("s")).collect()
    assert rows[0].s == "ab" + kept + "c\u00e9" and rows[1].s is None


def test_time_helpers_are_zone_independent(spark):
    ts = dt.datetime(2025, 10, 26, 0, 30, tzinfo=dt.timezone.utc)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = spark.createDataFrame([(ts,)], "t timestamp").select(
                local_text(F.col("t"), "Europe/Zurich").alias("z"), local_text(F.col("t"), "CET").alias("c"),
                utc_date(F.col("t")).alias("d"), F.unix_seconds(utc_floor(F.col("t"), 3600)).alias("h")).first()
            assert r.z == "2025-10-26 02:30:00" and r.c == "2025-10-26 02:30:00"
            assert r.d == dt.date(2025, 10, 26) and r.h == int(ts.timestamp()) // 3600 * 3600
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
