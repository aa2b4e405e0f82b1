"""File and key-value sinks on small rows the tests build."""

import datetime as dt
import os

from pyspark.sql import functions as F
from driftline.session import new_work_dir
from driftline.sinks.kv import merge_snapshot
from driftline.sources.landed import write_json_documents

UTC = dt.timezone.utc


def test_json_documents_leave_out_nulls(spark):
    path = new_work_dir(spark, "test_docs")
    write_json_documents(spark.createDataFrame([("d1", "hi", None)], "doc_id string, text string, text_keyword string"), path)
    text = spark.read.text(path).first()[0]
    assert text == '{"doc_id":"d1","text":"hi"}'


def test_snapshot_merge_overwrites_fields_and_keeps_others(spark):
    stored = spark.createDataFrame([("k1", {"A": "1", "B": "2"}), ("k2", {"A": "9"})], "store_key string, fields map<string,string>")
    updates = spark.createDataFrame([("k1", {"B": "3", "C": "4"}), ("k3", {"A": "5"})], "store_key string, fields map<string,string>")
    got = {r.store_key: r.fields for r in merge_snapshot(stored, updates).collect()}
    assert got == {"k1": {"A": "1", "B": "3", "C": "4"}, "k2": {"A": "9"}, "k3": {"A": "5"}}


def test_lookup_table_serves_one_key(spark, sf001):
    from driftline.plans import fleet
    from driftline.sinks.files import lookup, write_lookup_table

    path = new_work_dir(spark, "test_lookup")
    shadow = fleet.fleet_vehicle_shadow(spark, sf001)
    write_lookup_table(shadow, path, "vehicle_id", files=4)
    one = lookup(spark, path, "vehicle_id", 11)
    assert "PushedFilters: [IsNotNull(vehicle_id), EqualTo(vehicle_id,11)]" in one._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in one.collect()] == [tuple(r) for r in shadow.where("vehicle_id = 11").collect()]
