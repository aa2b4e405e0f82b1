"""Geofencing jobs: current shipments, destination polygons, inside/outside status,
ENTERING/LEAVING transitions and their dashboard tiles."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.geo import inside_ring, outer_ring, points_in_ring, ring_bounds
from driftline.operators import telemetry as tm
from driftline.operators.grid import meet_nearby
from driftline.operators.materialize import materialize
from driftline.operators.sequence import lag_in_key
from driftline.operators.tables import apply_changes, latest_row_by_key
from driftline.plans import fleet
from driftline.plans.drivers import text_tile
from driftline.session import new_work_dir, ship_package
from driftline.sources.tables import read_table

SHIPMENT_COLUMNS = ["shipment_id", "vehicle_id", "target_wkt", "create_ts", "update_ts"]
POS = ["topic", "partition", "offset", "line"]
STATUS_COLUMNS = [*POS, "vehicle_id", "event_time", "latitude", "longitude", "shipment_id", "status"]
TRANSITION_COLUMNS = [*POS, "vehicle_id", "event_time", "shipment_id", "status"]


def current_shipments(changes: DataFrame) -> DataFrame:
    """Latest change per shipment by log offset; an all-null change deletes the shipment."""
    is_delete = (
        F.col("vehicle_id").isNull() & F.col("target_wkt").isNull() & F.col("create_ts").isNull()
        & F.col("update_ts").isNull()
    )
    return apply_changes(changes, ["shipment_id"], ["offset"], is_delete, SHIPMENT_COLUMNS[1:]).select(*SHIPMENT_COLUMNS)


def shipment_current(spark: SparkSession, root: str) -> DataFrame:
    """The shipment changelog compacted to the current row per shipment."""
    return current_shipments(read_table(spark, root, "shipment_changes"))


def target_polygons(shipments: DataFrame) -> DataFrame:
    targets = F.sort_array(F.collect_list(F.struct("shipment_id", "target_wkt")))
    return shipments.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id").agg(targets.alias("targets"))


def vehicle_target_polygons(spark: SparkSession, root: str) -> DataFrame:
    """Destination polygons of each vehicle's current shipments, by shipment id."""
    return target_polygons(shipment_current(spark, root))


def with_rings(shipments: DataFrame) -> DataFrame:
    """``shipments`` with the parsed outer ``ring`` of their polygon, null if it is not valid."""
    return shipments.withColumn("ring", outer_ring(F.col("target_wkt")))


def first_valid_fence(shipments: DataFrame) -> DataFrame:
    """Per vehicle, the parsed outer ring of the valid polygon with the lowest shipment id."""
    valid = with_rings(shipments).where(F.col("vehicle_id").isNotNull() & F.col("ring").isNotNull())
    first = valid.groupBy("vehicle_id").agg(F.min("shipment_id").alias("shipment_id"), F.min_by("ring", "shipment_id").alias("ring"))
    return first.withColumn("bounds", ring_bounds(F.col("ring")))


def fence_status(positions: DataFrame, fences: DataFrame) -> DataFrame:
    """INSIDE or OUTSIDE for each position with both coordinates, against its vehicle's fence.

    Fences are one small row per vehicle and are parsed before the join; Catalyst broadcasts
    them when their measured size allows.
    """
    located = positions.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    joined = located.join(fences, "vehicle_id")
    inside = inside_ring(F.col("longitude"), F.col("latitude"), F.col("ring"), F.col("bounds"))
    return joined.withColumn("status", F.when(inside, F.lit("INSIDE")).otherwise(F.lit("OUTSIDE"))).drop("ring", "bounds")


def status_rows(spark: SparkSession, root: str) -> DataFrame:
    fences = first_valid_fence(shipment_current(spark, root))
    return fence_status(fleet.refined(spark, root, with_log_time=True), fences)


def geofence_status(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle position classified against its first current destination polygon."""
    return status_rows(spark, root).select(*STATUS_COLUMNS)


def transitions(statuses: DataFrame) -> DataFrame:
    """ENTERING for OUTSIDE to INSIDE, LEAVING for INSIDE to OUTSIDE, per vehicle in log order.
    Keeps the record ``timestamp`` for log-order views."""
    lagged = lag_in_key(statuses, ["vehicle_id"], tm.LOG_ORDER, ["status"], 1, prefix="prev_", bucket=fleet.log_bucket())
    changed = lagged.where(F.col("prev_status").isNotNull() & (F.col("prev_status") != F.col("status")))
    return changed.withColumn(
        "status", F.when(F.col("status") == F.lit("INSIDE"), F.lit("ENTERING")).otherwise(F.lit("LEAVING"))
    )


def geofence_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive geofence statuses of each vehicle turned into ENTERING and LEAVING events."""
    return transitions(materialize(status_rows(spark, root), "fence_status")).select(*TRANSITION_COLUMNS)


def geofence_arrival_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Text tiles announcing that a vehicle is near its destination (each ENTERING)."""
    entering = geofence_transitions(spark, root).where(F.col("status") == F.lit("ENTERING"))
    text = F.concat(F.lit("Vehicle "), F.col("vehicle_id").cast("string"), F.lit(" is near its destination"))
    return entering.select(*POS, *text_tile(F.col("vehicle_id"), text))


def vehicle_last_fence_status(spark: SparkSession, root: str) -> DataFrame:
    """The last geofence transition of each vehicle in log order."""
    rows = transitions(materialize(status_rows(spark, root), "fence_status"))
    return latest_row_by_key(rows, ["vehicle_id"], tm.LOG_ORDER, ["status", "event_time", "shipment_id"])


def first_arrivals(shipments: DataFrame, positions: DataFrame) -> DataFrame:
    """When the vehicle of each shipment first was inside the shipment's own polygon, once that destination held.

    Positions outside a polygon's bounds are left out by the join itself; Catalyst broadcasts the
    polygons when their measured size allows.
    """
    ring = F.col("ring")
    fences = shipments.select("shipment_id", "vehicle_id", "update_ts", outer_ring(F.col("target_wkt")).alias("ring")).where(
        F.col("vehicle_id").isNotNull() & F.col("update_ts").isNotNull() & ring.isNotNull()
    ).withColumn("bounds", ring_bounds(ring))
    located = positions.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.col("vehicle_id").alias("_vehicle"), "event_time", "latitude", "longitude")
    reached = (
        (F.col("vehicle_id") == F.col("_vehicle")) & (F.col("event_time") >= F.col("update_ts"))
        & inside_ring(F.col("longitude"), F.col("latitude"), ring, F.col("bounds"))
    )
    arrivals = located.join(fences, reached).groupBy("shipment_id").agg(F.min("event_time").alias("arrived_at"))
    minutes = F.floor((F.unix_micros("arrived_at") - F.unix_micros("create_ts")) / F.lit(60_000_000))
    return shipments.join(arrivals, "shipment_id", "left").select(
        "shipment_id", "vehicle_id", "arrived_at", minutes.alias("minutes_to_arrival"))


def shipment_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """When each current shipment first reached its destination, and how long after it was created."""
    return first_arrivals(shipment_current(spark, root), tm.refined_rows(fleet.decoded(spark, root)))


def _traffic(points: pd.DataFrame, areas: pd.DataFrame) -> pd.DataFrame:
    """Positions, vehicles and own vehicles of each area and hour, for the points of one group."""
    points = points.sort_values("longitude")
    lon, lat, vehicle, known = (points[c].to_numpy() for c in ("longitude", "latitude", "vehicle", "known"))
    hours, hour = np.unique(points.hour.to_numpy(), return_inverse=True)
    visit = points.groupby(["hour", "vehicle", "known"]).ngroup().to_numpy()
    last = np.zeros(len(points), np.int64)
    count = lambda at: np.bincount(hour[at], minlength=len(hours))
    found = []
    for a in areas.itertuples():
        low, high = np.searchsorted(lon, a.ring_lon.min()), np.searchsorted(lon, a.ring_lon.max(), "right")
        at = low + np.flatnonzero((lat[low:high] >= a.ring_lat.min()) & (lat[low:high] <= a.ring_lat.max()))
        at = at[points_in_ring(lon[at], lat[at], a.ring_lon, a.ring_lat)]
        # Of the positions of a vehicle in one hour, the one written last stands for the vehicle.
        last[visit[at]] = at
        once = at[(last[visit[at]] == at) & known[at]]
        own = count(once[vehicle[once] == a.own]) if a.owned else np.zeros(len(hours), np.int64)
        n = count(at)
        busy = np.flatnonzero(n)
        found.append((np.full(len(busy), a.shipment_id), hours[busy], n[busy], count(once)[busy], own[busy]))
    columns = ["shipment_id", "hour", "positions", "vehicles", "own"]
    return pd.DataFrame({c: np.concatenate(v) for c, v in zip(columns, zip(*found, strict=True), strict=True)} if found else {c: [] for c in columns})


def area_traffic(shipments: DataFrame, positions: DataFrame) -> DataFrame:
    """Positions inside the polygon of each of the ``shipments``, by hour: their number, and the vehicles they come from.

    A position may lie in many polygons, so such pairs are counted where points and polygons meet and are never written as rows.
    """
    ship_package(positions.sparkSession)
    ring = F.col("ring")
    areas = with_rings(shipments).where(ring.isNotNull()).select(
        "shipment_id", F.coalesce("vehicle_id", F.lit(0)).alias("own"), F.col("vehicle_id").isNotNull().alias("owned"),
        F.transform(ring, lambda v: v["lon"]).alias("ring_lon"), F.transform(ring, lambda v: v["lat"]).alias("ring_lat"), ring_bounds(ring).alias("bounds"))
    located = positions.where(F.col("event_time").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.coalesce("vehicle_id", F.lit(0)).alias("vehicle"), F.col("vehicle_id").isNotNull().alias("known"),
        F.floor(F.unix_seconds("event_time") / 3600).alias("hour"), "latitude", "longitude")
    traffic = meet_nearby(located, areas, "longitude", "latitude", "bounds", "hour", "vehicle", _traffic,
                          "shipment_id long, hour long, positions long, vehicles long, own long")
    return traffic.groupBy("shipment_id", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start")).agg(
        F.sum("positions").alias("positions"), F.sum("vehicles").alias("vehicles"), (F.sum("own") > 0).alias("own_vehicle"))


def destination_traffic(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """How busy each current shipment's destination is, hour by hour. Shipments without a valid polygon are written to ``path``."""
    shipments = materialize(shipment_current(spark, root), "current_shipments")
    with_rings(shipments).where(F.col("ring").isNull()).drop("ring").write.mode("append").parquet(path or new_work_dir(spark, "invalid_destinations"))
    return area_traffic(shipments, materialize(fleet.refined(spark, root).select("vehicle_id", "event_time", "latitude", "longitude"), "positions"))
