"""Traffic in overlapping areas against counting every pair of position and polygon."""

import datetime as dt
import random

import pytest

from driftline.operators import grid
from driftline.plans import geofence

START = dt.datetime(2025, 10, 24, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("crowd", [500_000, 40])
def test_traffic_equals_counting_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(grid, "CROWD", crowd)
    rng = random.Random(5)
    points = [(rng.choice([1, 2, 3, 4]), START + dt.timedelta(minutes=rng.randrange(240)), rng.uniform(-5, 5), rng.uniform(-5, 5)) for _ in range(800)]
    boxes = [(i, rng.choice([1, 2, None]), rng.uniform(-5, 5), rng.uniform(-5, 5), rng.choice([0.1, 0.5, 3, 20])) for i in range(40)]
    wkt = lambda x, y, w: f"POLYGON (({x} {y}, {x + w} {y}, {x + w} {y + w}, {x} {y + w}, {x} {y}))"
    shipments = spark.createDataFrame([(i, v, wkt(x, y, w)) for i, v, x, y, w in boxes] + [(99, 1, "POINT (1 2)")], "shipment_id long, vehicle_id long, target_wkt string")
    positions = spark.createDataFrame(points, "vehicle_id long, event_time timestamp, latitude double, longitude double")
    traffic = geofence.area_traffic(shipments, positions)
    # Pairs of positions and polygons are never rows of a join.
    assert "CoGroup" in traffic._jdf.queryExecution().optimizedPlan().toString()
    want = {}
    for i, own, x, y, w in boxes:
        for v, t, lat, lon in points:
            if x <= lon < x + w and y <= lat < y + w:
                n, vehicles = want.get((i, t.hour), (0, frozenset()))
                want[i, t.hour] = n + 1, vehicles | {v}
    owner = {i: own for i, own, *_ in boxes}
    got = {(r.shipment_id, r.h): (r.positions, r.vehicles, r.own_vehicle) for r in traffic.selectExpr("*", "hour(hour_start) h").collect()}
    assert got == {k: (n, len(v), owner[k[0]] in v) for k, (n, v) in want.items()}


def test_no_areas_no_traffic(spark):
    shipments = spark.createDataFrame([(99, 1, "POINT (1 2)")], "shipment_id long, vehicle_id long, target_wkt string")
    positions = spark.createDataFrame([(1, START, 1.0, 2.0)], "vehicle_id long, event_time timestamp, latitude double, longitude double")
    assert geofence.area_traffic(shipments, positions).count() == 0
