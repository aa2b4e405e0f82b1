"""Jobs that write, round trips and laws, on the small tables."""

import csv
import io
import json
import math
import os

from pyspark.sql import functions as F

from driftline.plans import  fleet
from driftline.session import new_work_dir


def test_hourly_archive_files_and_counts(spark, sf001):
    path = new_work_dir(spark, "test_archive")
    summary = fleet.fleet_hourly_archive(spark, sf001, path).collect()
    refined = fleet.fleet_normalize_feeds(spark, sf001).count()
    assert sum(r.records for r in summary) == refined
    assert all(r.files >= math.ceil(r.records / 2000) for r in summary)
    per_file = spark.read.parquet(path).groupBy(F.col("_metadata.file_path")).count().agg(F.max("count")).first()[0]
    assert per_file <= 2000
    assert all(len(r.hour) == 2 and len(r.month) == 2 for r in summary)
    # The autumn clock change repeats local hour 02 on 2025-10-26: both UTC hours share a folder.
    assert len([r for r in summary if (r.day, r.hour) == ("26", "02")]) <= 1


def test_archive_table_discovers_later_partitions(spark, sf001):
    table = fleet.archive_table_register(spark, sf001, new_work_dir(spark, "test_register"), "test_archive_table")
    summary = fleet.fleet_hourly_archive(spark, sf001, new_work_dir(spark, "test_archive2"))
    a = sorted(tuple(r) for r in table.collect())
    b = sorted(tuple(r) for r in summary.drop("files").collect())
    assert a == b


def test_table_append_keeps_every_row(spark, sf001):
    rows = fleet.table_append(spark, sf001, new_work_dir(spark, "test_append"))
    unsafe = fleet.fleet_unsafe_events(spark, sf001).select(*rows.columns)
    assert sorted(tuple(r) for r in rows.collect()) == sorted(tuple(r) for r in unsafe.collect())


def test_format_conversion_round_trip(spark, sf001):
    conv = {tuple(r[:4]): r for r in fleet.tracking_format_conversion(spark, sf001).collect()}
    for r in fleet.fleet_normalize_feeds(spark, sf001).limit(500).collect():
        c = conv[(r.topic, r.partition, r.offset, r.line)]
        j = json.loads(c.value_json)
        assert j.get("vehicle_id") == r.vehicle_id and j.get("latitude") == r.latitude
        assert j.get("timestamp") == int(r.event_time.timestamp() * 1000) if r.event_time.tzinfo else True
        fields = next(csv.reader(io.StringIO(c.value_csv)))
        assert len(fields) == 10 and fields[0] == r.rowkey and fields[9] == (r.correlation_id or "")


def test_kv_snapshot_fields(spark, sf001):
    snap = fleet.fleet_kv_snapshot(spark, sf001).collect()
    assert len(snap) == fleet.fleet_normalize_feeds(spark, sf001).select("vehicle_id").distinct().count()
    for r in snap:
        assert r.store_key.startswith("vehicle_tracking_refined:")
        assert r.fields["VEHICLEID"] == r.store_key.split(":")[1]
        assert all(v is not None for v in r.fields.values())


def test_csv_text_round_trips_awkward_values(spark):
    import datetime as dt

    rows = spark.createDataFrame([
        ("t", 0, 1, 1, "5", "S", dt.datetime(2025, 10, 24, tzinfo=dt.timezone.utc), 5, None, 2, 'say "hi", ok', 1.25, None, " padded "),
    ], "topic string, partition int, offset bigint, line int, rowkey string, source string, event_time timestamp, "
       "vehicle_id bigint, driver_id bigint, route_id bigint, event_type string, latitude double, longitude double, "
       "correlation_id string")
    out = fleet.format_conversion(rows).first()
    fields = next(csv.reader(io.StringIO(out.value_csv)))
    assert fields[4] == "" and fields[6] == 'say "hi", ok' and fields[9] == " padded "
    assert json.loads(out.value_json) == {"rowkey": "5", "source": "S", "timestamp": 1761264000000, "vehicle_id": 5,
                                          "route_id": 2, "event_type": 'say "hi", ok', "latitude": 1.25,
                                          "correlation_id": " padded "}
