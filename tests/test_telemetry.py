"""Telemetry decoding on small hand-built records, including malformed ones."""

import datetime as dt

from pyspark.sql import functions as F

from driftline.operators import telemetry as tm

SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"
T0 = dt.datetime(2025, 10, 24, 0, 0, tzinfo=dt.timezone.utc)


def records(spark, rows):
    return spark.createDataFrame([(t, p, o, T0 + dt.timedelta(seconds=o), k, v) for t, p, o, k, v in rows], SCHEMA)


def test_feed_a_case_insensitive_and_rejects(spark):
    # Made-up telemetry records; some are deliberately truncated or malformed for the test.
    rows = [
        ("vehicle_tracking_sysA", 0, 1, '"14"', '{"timestamp":1761264000000,"truckId":14,"driverId":7,"routeId":9,'
                                               '"eventType":"Overspeed","correlationId":"c1","latitude":1.5,"longitude":-2.5}'),
        ("vehicle_tracking_sysA", 0, 2, '"14"', '{"TIMESTAMP":1761264001000,"TRUCKID":14,"EVENTTYPE":"Normal","extra":123456789012}'),
        ("vehicle_tracking_sysA", 0, 3, '"14"', '{"timestamp":1761264002000,"truckId":1'),
        ("vehicle_tracking_sysA", 0, 4, '"14"', '{"timestamp":"soon","truckId":14}'),
        ("vehicle_tracking_sysA", 0, 5, '"14"', '{"timestamp":1761264003000}'),
        ("vehicle_tracking_sysA", 0, 5, '"14"', '{"timestamp":1761264003000}'),
        ("vehicle_tracking_sysA", 0, 6, None, None),
    ]
    decoded = tm.decode_feeds(tm.distinct_records(records(spark, rows)))
    got = {r.offset: r for r in decoded.collect()}
    assert got[1].reason is None and got[1].vehicle_id == 14 and got[1].rowkey == "14" and got[1].latitude == 1.5
    assert got[2].reason is None and got[2].event_type == "Normal" and got[2].driver_id is None
    assert got[3].reason == "malformed"
    assert got[4].reason == "timestamp"
    assert got[5].reason == "vehicle"
    assert 6 not in got
    assert len(decoded.collect()) == 5


def test_feed_b_lines_fields_and_coordinates(spark):
    chunk = ("SystemB,1761264000000,15,8,3,Lane Departure,41.5:-92.5,c9\r\n"
             "SystemB,1761264001000,V15,8,3,Normal,41.5:-92.5,c9\n"
             "\n"
             "SystemB,1761264002000,15,8,3,,n/a,c9\n"
             "SystemB,1761264003000,15\n")
    rows = [("vehicle_tracking_sysB", 1, 10, None, chunk),
            ("vehicle_tracking_sysB", 1, 11, "15", "SystemB,1761264004000,15,x,3,Normal,41.5;-92.5,c9")]
    decoded = tm.decode_feeds(tm.distinct_records(records(spark, rows)))
    got = {(r.offset, r.line): r for r in decoded.collect()}
    assert sorted(got) == [(10, 1), (10, 2), (10, 3), (10, 4), (11, 1)]
    assert got[(10, 1)].reason is None and got[(10, 1)].latitude == 41.5 and got[(10, 1)].longitude == -92.5
    assert got[(10, 1)].raw_text.endswith("c9")
    assert got[(10, 2)].reason == "vehicle"
    assert got[(10, 3)].reason is None and got[(10, 3)].event_type is None and got[(10, 3)].latitude is None
    assert got[(10, 4)].reason == "fields"
    assert got[(11, 1)].driver_id is None and got[(11, 1)].latitude is None and got[(11, 1)].longitude is None


def test_refined_plus_rejected_equal_all_lines(spark, sf001):
    from driftline.plans import fleet

    n = fleet.decoded(spark, sf001).select(*tm.POSITION).distinct().count()
    assert fleet.fleet_normalize_feeds(spark, sf001).count() + fleet.tracking_error_report(spark, sf001).count() == n


def test_unsafe_only_is_case_sensitive(spark):
    df = spark.createDataFrame([("Normal",), ("normal",), (None,), ("Overspeed",)], "event_type string")
    assert sorted(r.event_type for r in tm.unsafe_only(df).collect()) == ["Overspeed", "normal"]


def test_an_object_is_parsed_once(spark):
    decoded = tm.decode_feed_a(records(spark, [("vehicle_tracking_sysA", 0, 1, "7", "{}")]))
    assert decoded._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
