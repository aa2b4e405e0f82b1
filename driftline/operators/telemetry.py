"""Decoding and normalizing the two vehicle telemetry feeds.

Feed A lands JSON objects whose member names may arrive in any letter case; feed B lands
headerless CSV, several lines per record when the log tailer batched them. Both decode to
one refined schema, one row per accepted line, and every rejected line keeps its raw text
and the first check it failed, so refined plus rejected lines account for all input.

The decode is a pure projection (plus one explode for feed B), so it runs unchanged on a
batch DataFrame or a streaming one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.json import integral, members_ci, numeric, object_members
from driftline.functions.time import millis_to_timestamp

TOPIC_A = "vehicle_tracking_sysA"
TOPIC_B = "vehicle_tracking_sysB"
SOURCE_A = "Tracking_SysA"
SOURCE_B = "Tracking_SysB"

# Field order of a feed-B CSV line.
FEED_B_FIELDS = ["system", "timestamp", "vehicleId", "driverId", "routeId", "eventType", "latLong", "correlationId"]

POSITION = ["topic", "partition", "offset", "line"]

# Members of a feed-A object, matched case-insensitively.
FEED_A_MEMBERS = ["timestamp", "truckId", "driverId", "routeId", "eventType", "latitude", "longitude", "correlationId"]

REFINED_COLUMNS = [
    "topic", "partition", "offset", "line", "rowkey", "source", "event_time", "vehicle_id",
    "driver_id", "route_id", "event_type", "latitude", "longitude", "correlation_id",
]

REJECT_COLUMNS = ["topic", "partition", "offset", "line", "raw_text", "reason"]

# Log order of refined rows: record time, then the position in the log.
LOG_ORDER = ["timestamp", "topic", "partition", "offset", "line"]


RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def distinct_records(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop redelivered copies: records equal in topic, partition and offset are one.

    Redeliveries are exact copies, so the position is grouped and every other column taken
    with ``max`` (any copy's value). Copies are rare, so a map-side partial aggregation would
    hold nearly every payload in a hash map without shrinking the shuffle; the records are
    hash-partitioned on the position instead and aggregated once after the exchange. The
    payload is an aggregate output, so decoding filters stay after the shuffle as well.
    """
    position = ["topic", "partition", "offset"]
    columns = columns or [c for c in RECORD_COLUMNS if c in records.columns]
    rest = [c for c in columns if c not in position]
    spread = records.select(*position, *rest).repartition(*[F.col(c) for c in position])
    return spread.groupBy(*position).agg(*[F.max(c).alias(c) for c in rest])


def split_chunk_lines(value: Column) -> Column:
    """Lines of a multi-line chunk: split on LF, drop one trailing CR, drop empty lines.

    The CR right before each LF (or the end) is removed by one regex over the chunk, so no
    per-line lambda runs.
    """
    return F.array_remove(F.split(F.regexp_replace(value, r"\r(?=\n|\z)", ""), "\n", -1), "")


def explode_lines(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per non-empty line of each record's value, numbered from 1 as ``line``."""
    keep = keep or ["topic", "partition", "offset", "timestamp"]
    return records.select(*keep, F.posexplode(split_chunk_lines(F.col("value"))).alias("pos", "raw_text")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("line"), "raw_text"
    )


def _empty_to_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def _coordinates_b(lat_long: Column) -> tuple[Column, Column]:
    parts = F.split(lat_long, ":")
    lat = numeric(F.try_element_at(parts, F.lit(1)))
    lon = numeric(F.try_element_at(parts, F.lit(2)))
    ok = (F.size(parts) == 2) & lat.isNotNull() & lon.isNotNull()
    return F.when(ok, lat), F.when(ok, lon)


def _decoded_frame(rows: DataFrame, source: str, ts: Column, vehicle: Column, driver: Column, route: Column,
                   event_type: Column, lat: Column, lon: Column, correlation: Column, reason: Column) -> DataFrame:
    ts_ms = integral(ts)
    vehicle_id = integral(vehicle)
    return rows.select(
        "topic", "partition", "offset", "line", "timestamp",
        vehicle_id.cast("string").alias("rowkey"),
        F.lit(source).alias("source"),
        millis_to_timestamp(ts_ms).alias("event_time"),
        vehicle_id.alias("vehicle_id"),
        integral(driver).alias("driver_id"),
        integral(route).alias("route_id"),
        _empty_to_null(event_type).alias("event_type"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        correlation.alias("correlation_id"),
        "raw_text",
        reason.alias("reason"),
    )


def decode_feed_a(records: DataFrame) -> DataFrame:
    """Feed A: one JSON object per record, members matched case-insensitively."""
    rows = records.where(F.col("topic") == TOPIC_A).select(
        "topic", "partition", "offset", "timestamp", F.lit(1).alias("line"), F.col("value").alias("raw_text")
    ).withColumn("_object", object_members(F.col("raw_text")))
    # The parsed object is a column of its own: within one expression, every look at a member would parse the text again.
    rows = rows.withColumn("_m", members_ci(F.col("_object"), FEED_A_MEMBERS))
    m = F.col("_m")
    ts, vehicle = m["timestamp"], m["truckid"]
    reason = (
        F.when(m.isNull(), F.lit("malformed"))
        .when(integral(ts).isNull(), F.lit("timestamp"))
        .when(integral(vehicle).isNull(), F.lit("vehicle"))
    )
    return _decoded_frame(
        rows, SOURCE_A, ts, vehicle, m["driverid"], m["routeid"], m["eventtype"],
        numeric(m["latitude"]), numeric(m["longitude"]), m["correlationid"], reason,
    )


def decode_feed_b(records: DataFrame) -> DataFrame:
    """Feed B: headerless CSV lines with exactly eight fields; 'lat:lon' gives both coordinates."""
    rows = explode_lines(records.where(F.col("topic") == TOPIC_B)).withColumn("_f", F.split(F.col("raw_text"), ",", -1))
    f = F.col("_f")

    def field(i: int) -> Column:
        return F.try_element_at(f, F.lit(i))

    ts, vehicle = field(2), field(3)
    lat, lon = _coordinates_b(field(7))
    reason = (
        F.when(F.size(f) != 8, F.lit("fields"))
        .when(integral(ts).isNull(), F.lit("timestamp"))
        .when(integral(vehicle).isNull(), F.lit("vehicle"))
    )
    return _decoded_frame(rows, SOURCE_B, ts, vehicle, field(4), field(5), field(6), lat, lon, field(8), reason)


def decode_feeds(records: DataFrame) -> DataFrame:
    """Decode both feeds of non-null records: refined columns plus ``raw_text``, ``reason``
    (null when accepted) and the record ``timestamp`` for log order.

    Redelivered records give equal lines. A batch job drops these with ``distinct`` on the
    rows and columns it keeps, so raw payloads are never shuffled.
    """
    live = records.where(F.col("value").isNotNull())
    return decode_feed_a(live).unionByName(decode_feed_b(live))


def _keep_where(decoded: DataFrame, cond: Column, cols: list[str]) -> DataFrame:
    """Rows satisfying ``cond``, as an inline of a zero-or-one element array.

    A plain ``where`` on a decoded column would be pushed below the decoding projection and
    evaluate the decode twice; a generator is a boundary the optimizer keeps, so each row
    is decoded once.
    """
    kept = F.when(cond, F.array(F.struct(*[F.col(c) for c in cols]))).otherwise(F.array())
    return decoded.select(F.inline(kept))


def refined_rows(decoded: DataFrame, with_log_time: bool = False) -> DataFrame:
    cols = REFINED_COLUMNS + (["timestamp"] if with_log_time else [])
    return _keep_where(decoded, F.col("reason").isNull(), cols)


def unsafe_rows(decoded: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the accepted lines that report unsafe driving."""
    return _keep_where(decoded, F.col("reason").isNull() & is_unsafe(F.col("event_type")), columns)


def rejected_rows(decoded: DataFrame) -> DataFrame:
    return _keep_where(decoded, F.col("reason").isNotNull(), REJECT_COLUMNS)


UNSAFE_COLUMNS = [
    "topic", "partition", "offset", "line", "vehicle_id", "driver_id", "source", "event_type",
    "event_time", "latitude", "longitude",
]


def is_unsafe(event_type: Column) -> Column:
    """A known event type other than exactly 'Normal'."""
    return event_type.isNotNull() & (event_type != F.lit("Normal"))


def unsafe_only(refined: DataFrame) -> DataFrame:
    """Unsafe-driving events of refined rows."""
    return refined.where(is_unsafe(F.col("event_type")))
