"""The stored key-value snapshot: plain decimals, merged fields, and untouched buckets."""

from pathlib import Path

from pyspark.sql import functions as F

from driftline.sinks.kv import decimal_text, read_snapshot, update_snapshot


def test_doubles_have_no_exponent(spark):
    values = [0.0005, 5e-7, 12.0, 1e7, 123456789.125, -1.5e-5, 0.1, None, 1e300, 0.0]
    got = [r.t for r in spark.createDataFrame([(v,) for v in values], "v double").select(decimal_text(F.col("v")).alias("t")).collect()]
    assert got == ["0.0005", "0.0000005", "12.0", "10000000.0", "123456789.125", "-0.000015", "0.1", None, "1.0E300", "0.0"]


def test_an_update_rewrites_only_the_buckets_it_changes(spark, tmp_path):
    path = str(tmp_path / "hashes")
    frame = lambda rows: spark.createDataFrame(rows, "store_key string, fields map<string,string>")
    files = lambda: {str(f): f.stat().st_mtime_ns for f in Path(path).rglob("*.parquet")}
    update_snapshot(frame([(f"k{i}", {"a": "1", "b": str(i)}) for i in range(50)]), path, buckets=8)
    before = files()
    update_snapshot(frame([("k3", {"a": "2"}), ("k4", {"a": "1"}), ("k5", {"b": "5"})]), path, buckets=8)
    after = files()
    assert len(before) == len(after) == 8 and len(before.items() & after.items()) == 7
    got = {r.store_key: r.fields for r in read_snapshot(spark, path).collect()}
    assert len(got) == 50 and got["k3"] == {"a": "2", "b": "3"} and got["k4"] == {"a": "1", "b": "4"}


def test_nothing_to_store(spark, tmp_path):
    path = str(tmp_path / "hashes")
    update_snapshot(spark.createDataFrame([], "store_key string, fields map<string,string>"), path)
    assert read_snapshot(spark, path) is None
