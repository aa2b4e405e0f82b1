"""Vehicle trips: positions cut at long silences, with duration, distance and unsafe events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.operators import telemetry as tm
from driftline.operators.materialize import materialize
from driftline.operators.sequence import fill_forward_in_key, lag_in_key
from driftline.plans import fleet
from driftline.plans.drivers import driver_current

EARTH_RADIUS_KM = 6371.0
ORDER = ["event_time", *tm.LOG_ORDER]


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance between two points in degrees on a sphere (haversine formula)."""
    half_lat, half_lon = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    a = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(half_lon), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def trip_legs(positions: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Every position with the start of its trip and the length ``km`` of the leg that leads to it within the trip.

    A trip starts at a vehicle's first position and after each silence longer than ``gap``. Positions are
    followed in event-time order, each vehicle split by hour, so a busy vehicle is spread over many tasks.
    """
    hour = F.floor(F.unix_seconds("event_time") / F.lit(3600))
    located = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    rows = materialize(positions.where(F.col("event_time").isNotNull()).select(
        "vehicle_id", *ORDER, "driver_id", "event_type", tm.is_unsafe(F.col("event_type")).alias("unsafe"),
        F.when(located, F.struct("latitude", "longitude")).alias("place"),
    ), "trip_positions")
    lagged = lag_in_key(rows, ["vehicle_id"], ORDER, ["event_time"], 1, prefix="_before_", bucket=hour)
    silence = F.unix_micros("event_time") - F.unix_micros("_before_event_time")
    first = F.coalesce(silence > F.lit(gap // dt.timedelta(microseconds=1)), F.lit(True))
    started = materialize(lagged.withColumn("_start", F.when(first, F.col("event_time"))), "trip_starts")
    members = materialize(fill_forward_in_key(started, ["vehicle_id"], ORDER, "_start", "trip_start", bucket=hour), "trip_members")
    placed = lag_in_key(members.where(F.col("place").isNotNull()), ["vehicle_id"], ORDER, ["place", "trip_start"], 1,
                        prefix="_before_", bucket=hour)
    here, before = F.col("place"), F.col("_before_place")
    leg = F.when(F.col("_before_trip_start") == F.col("trip_start"),
                 great_circle_km(before["latitude"], before["longitude"], here["latitude"], here["longitude"]))
    columns = ["vehicle_id", "trip_start", "event_time", "driver_id", "event_type", "unsafe"]
    return placed.select(*columns, leg.alias("km")).unionByName(
        members.where(F.col("place").isNull()).select(*columns, F.lit(None).cast("double").alias("km")))


def trips(positions: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """One row per trip with its duration, distance and unsafe events; see ``trip_legs``."""
    return trip_legs(positions, gap).groupBy("vehicle_id", "trip_start").agg(
        F.max("event_time").alias("trip_end"), F.count(F.lit(1)).alias("positions"),
        F.count_if("unsafe").alias("unsafe_events"), F.coalesce(F.sum("km"), F.lit(0.0)).alias("distance_km"))


def driver_safety(legs: DataFrame, drivers: DataFrame) -> DataFrame:
    """Unsafe events of each driver in relation to the distance driven. A leg belongs to the driver at its end."""
    by_type = legs.where(F.col("driver_id").isNotNull()).groupBy("driver_id", F.when(F.col("unsafe"), F.col("event_type")).alias("kind")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("km").alias("km"))
    unsafe = F.when(F.col("kind").isNotNull(), F.col("n"))
    per_driver = by_type.groupBy("driver_id").agg(
        F.sum("n").alias("positions"), F.coalesce(F.sum("km"), F.lit(0.0)).alias("distance_km"), F.coalesce(F.sum(unsafe), F.lit(0)).alias("unsafe_events"),
        F.min(F.when(F.col("kind").isNotNull(), F.struct((-F.col("n")).alias("n"), "kind"))).alias("main"))
    names = drivers.select(F.col("id").alias("driver_id"), "first_name", "last_name")
    rate = F.when(F.col("distance_km") > 0, 100 * F.col("unsafe_events") / F.col("distance_km"))
    return per_driver.join(names, "driver_id", "left").select(
        "driver_id", "first_name", "last_name", "positions", "distance_km", "unsafe_events", rate.alias("unsafe_per_100km"), F.col("main.kind").alias("main_unsafe_type"))


def driver_safety_report(spark: SparkSession, root: str) -> DataFrame:
    """Drivers compared by unsafe events per distance driven."""
    return driver_safety(trip_legs(fleet.refined(spark, root, with_log_time=True)), driver_current(spark, root))


def fleet_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips of all vehicles with their duration, distance and unsafe events."""
    return trips(fleet.refined(spark, root, with_log_time=True))
