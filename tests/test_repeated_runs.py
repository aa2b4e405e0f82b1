"""Jobs that write and may run again, and jobs checked on a few made-up rows."""

import datetime as dt

from driftline.plans import  geofence
from driftline.sources.landed import ingest_whole_files


def rows(df):
    return sorted(map(str, df.collect()))


def test_first_arrival_is_in_the_shipments_own_polygon_and_after_its_update(spark):
    def at(minute):
        return dt.datetime(2025, 10, 24, 10, minute)

    near, far = "POLYGON((0 0, 0 2, 2 2, 2 0, 0 0))", "POLYGON((10 10, 10 12, 12 12, 12 10, 10 10))"
    shipments = spark.createDataFrame(
        [(1, 5, near, at(0), at(10)), (2, 5, far, at(0), at(0)), (3, 5, "LINESTRING(0 0, 1 1)", at(0), at(0)), (4, None, near, at(0), at(0)), (5, 6, near, None, at(0))],
        "shipment_id bigint, vehicle_id bigint, target_wkt string, create_ts timestamp, update_ts timestamp")
    positions = spark.createDataFrame(
        [(5, at(5), 1.0, 1.0), (5, at(20), 1.0, 1.0), (5, at(15), 1.5, 1.0), (5, at(30), 5.0, 5.0), (6, at(7), 1.0, 1.0), (5, None, 1.0, 1.0), (5, at(12), None, 1.0)],
        "vehicle_id bigint, event_time timestamp, latitude double, longitude double")
    got = {r.shipment_id: (r.arrived_at, r.minutes_to_arrival) for r in geofence.first_arrivals(shipments, positions).collect()}
    assert got == {1: (at(15), 15), 2: (None, None), 3: (None, None), 4: (None, None), 5: (at(7), None)}


def test_whole_files_keep_their_bytes_and_names(spark, tmp_path):
    files = {"a 1.csv": b"\xff\x00\n", "b.csv": b"\xff\x00\n", "c.csv.bak": b"x", "D.CSV": b"x", "empty.csv": b""}
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    got = ingest_whole_files(spark, str(tmp_path / "in"), "*.csv", str(tmp_path / "out")).collect()
    assert {r.file_name: (bytes(r.content), r.size_bytes) for r in got} == {
        n: (c, len(c)) for n, c in files.items() if n.endswith(".csv") and c}
    assert spark.read.parquet(str(tmp_path / "out" / "errors")).count() == 0
