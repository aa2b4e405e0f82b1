"""Fleet telemetry jobs: normalize both feeds, flag unsafe driving, shadow, window and archive.

Every job reads the raw ``tracking_records`` log below ``root`` and builds on
:func:`refined`, so one logical plan covers decode, dedup and the job's own work.
Log order means record time, then topic, partition, offset and line; operators that
follow a vehicle in log order split each vehicle by the hour of record time, so a vehicle
sending a large share of the records does not land in a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftline.functions.time import utc_date
from driftline.operators import telemetry as tm
from driftline.operators.materialize import materialize
from driftline.operators.sequence import lag_in_key
from driftline.operators.tables import latest_row_by_key, latest_values_by_key
from driftline.operators.windows import in_recent_range, window_counts, with_bound_columns
from driftline.session import new_work_dir
from driftline.sinks import files as fsink
from driftline.sinks.kv import decimal_text, text_fields, update_snapshot
from driftline.sources.tables import read_table

UTC = dt.timezone.utc
POS = ["topic", "partition", "offset", "line"]
UNSAFE_OUT = ["topic", "partition", "offset", "line", "vehicle_id", "driver_id", "source", "event_type",
              "event_time", "latitude", "longitude"]


def log_bucket():
    """Hour of record time: never decreases along log order, so it can split a vehicle's sequence."""
    return F.floor(F.unix_seconds(F.col("timestamp")) / F.lit(3600))


def _instant(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return value if value.tzinfo else value.replace(tzinfo=UTC)


def decoded(spark: SparkSession, root: str) -> DataFrame:
    """All telemetry lines, decoded, with their reject reason; a redelivered record's lines come again."""
    return tm.decode_feeds(read_table(spark, root, "tracking_records"))


def refined(spark: SparkSession, root: str, with_log_time: bool = False) -> DataFrame:
    """The accepted lines, each once."""
    return tm.refined_rows(decoded(spark, root), with_log_time).distinct()


def fleet_normalize_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Both telemetry feeds decoded into one refined stream of vehicle positions."""
    return refined(spark, root)


def tracking_error_report(spark: SparkSession, root: str) -> DataFrame:
    """Every telemetry line or object that failed to decode, with its position, raw text and cause."""
    return tm.rejected_rows(decoded(spark, root)).distinct()


def unsafe_events(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Each unsafe event once: its position in the log and ``columns`` (all by default). The filter
    runs before copies are dropped, so only unsafe events are shuffled."""
    columns = [*POS, *columns] if columns is not None else UNSAFE_OUT
    return tm.unsafe_rows(decoded(spark, root), columns).distinct()


def fleet_unsafe_events(spark: SparkSession, root: str) -> DataFrame:
    """Unsafe-driving events of the refined stream (event type known and not 'Normal')."""
    return unsafe_events(spark, root)


def unsafe_counts_columns(counts: DataFrame) -> DataFrame:
    """Window counts with their bounds as epoch millis and as CET text."""
    return with_bound_columns(counts, "CET").select(
        "window_start", "window_end", "winstart", "winend", "wsf", "wef", "event_type", "nof"
    )


def unsafe_counts_hourly(unsafe: DataFrame) -> DataFrame:
    return unsafe_counts_columns(window_counts(unsafe, "event_time", "60 minutes", ["event_type"], count_name="nof"))


def fleet_unsafe_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Unsafe events per type per tumbling UTC hour, bounds as epoch millis and CET text."""
    return unsafe_counts_hourly(unsafe_events(spark, root, ["event_type", "event_time"]))


def fleet_unsafe_counts_hopping(spark: SparkSession, root: str) -> DataFrame:
    """Unsafe events per type in 60-minute windows advancing by 30 minutes."""
    return window_counts(unsafe_events(spark, root, ["event_type", "event_time"]), "event_time", "60 minutes", ["event_type"],
                         slide="30 minutes", count_name="nof")


def event_type_shares(hourly: DataFrame) -> DataFrame:
    """Per window: event types sorted by code point, their counts aligned, and a type-to-count map."""
    pairs = F.sort_array(F.collect_list(F.struct("event_type", "nof")))
    return hourly.groupBy("window_start").agg(pairs.alias("_p")).select(
        F.unix_millis("window_start").alias("winstart"),
        F.transform("_p", lambda p: p["event_type"]).alias("event_types"),
        F.transform("_p", lambda p: p["nof"]).alias("counts"),
        F.map_from_entries("_p").alias("counts_map"),
    )


def event_type_share_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Pie-chart tile data per hourly window, from the final hourly counts."""
    return event_type_shares(fleet_unsafe_counts_hourly(spark, root))


def fleet_vehicle_shadow(spark: SparkSession, root: str) -> DataFrame:
    """Latest non-null value of each telemetry column per vehicle, in log order. Copies of a
    record cannot change a latest value, so they stay in."""
    rows = tm.refined_rows(decoded(spark, root), with_log_time=True)
    return latest_values_by_key(rows, ["vehicle_id"], tm.LOG_ORDER,
                                ["driver_id", "source", "event_type", "latitude", "longitude"])


def fleet_vehicle_history(spark: SparkSession, root: str, vehicle_id: int = 11) -> DataFrame:
    """Pull query: every refined row of one vehicle."""
    return refined(spark, root).where(F.col("vehicle_id") == F.lit(vehicle_id))


KV_FIELDS = [
    ("SOURCE", "source"), ("TIMESTAMP", None), ("VEHICLEID", "vehicle_id"), ("DRIVERID", "driver_id"),
    ("ROUTEID", "route_id"), ("EVENTTYPE", "event_type"), ("LATITUDE", "latitude"),
    ("LONGITUDE", "longitude"), ("CORRELATIONID", "correlation_id"),
]


def kv_snapshot(rows: DataFrame, prefix: str = "vehicle_tracking_refined:") -> DataFrame:
    latest = latest_row_by_key(rows, ["vehicle_id"], tm.LOG_ORDER, [c for c in tm.REFINED_COLUMNS if c != "vehicle_id"])
    special = {"TIMESTAMP": F.unix_millis("event_time"), "LATITUDE": decimal_text(F.col("latitude")), "LONGITUDE": decimal_text(F.col("longitude"))}
    pairs = [(name, special[name] if name in special else F.col(col)) for name, col in KV_FIELDS]
    return latest.select(
        F.concat(F.lit(prefix), F.col("vehicle_id").cast("string")).alias("store_key"),
        text_fields(pairs).alias("fields"),
    )


def fleet_kv_snapshot(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """One hash per vehicle holding its latest refined record as text fields, stored at ``path``."""
    snapshot = materialize(kv_snapshot(tm.refined_rows(decoded(spark, root), with_log_time=True)), "vehicle_hashes")
    update_snapshot(snapshot, path or new_work_dir(spark, "vehicle_snapshot"))
    return snapshot


def fleet_vehicle_lag(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    """Each position with the same vehicle's coordinates ``n`` records earlier in log order."""
    columns = list(dict.fromkeys([*tm.LOG_ORDER, "vehicle_id", "latitude", "longitude"]))
    rows = materialize(refined(spark, root, with_log_time=True).select(*columns), "refined_positions")
    lagged = lag_in_key(rows, ["vehicle_id"], tm.LOG_ORDER, ["latitude", "longitude"], n, bucket=log_bucket())
    return lagged.select(*POS, "vehicle_id", "lag_latitude", "lag_longitude")


def fleet_recent_unsafe(spark: SparkSession, root: str, as_of: str | dt.datetime = "2025-10-27 12:00:00") -> DataFrame:
    """Unsafe events whose event time lies in the five minutes (300,001 ms) before ``as_of``."""
    at = F.lit(_instant(as_of))
    rows = unsafe_events(spark, root, ["vehicle_id", "event_type", "event_time"])
    return rows.where(in_recent_range(F.col("event_time"), at, 300_001))


# Standard CSV text: quotes doubled inside quoted values, spaces kept, null as an empty field.
CSV_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

FORMAT_FIELDS = ["rowkey", "source", "timestamp", "vehicle_id", "driver_id", "route_id", "event_type",
                 "latitude", "longitude", "correlation_id"]


def format_conversion(rows: DataFrame) -> DataFrame:
    values = rows.select(*POS, *[F.col(c) for c in FORMAT_FIELDS if c != "timestamp"],
                         F.unix_millis("event_time").alias("timestamp"))
    record = F.struct(*[F.col(c) for c in FORMAT_FIELDS])
    return values.select(*POS, F.to_json(record).alias("value_json"), F.to_csv(record, CSV_OPTIONS).alias("value_csv"))


def tracking_format_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Refined telemetry rewritten as JSON records and as delimited text."""
    return format_conversion(refined(spark, root))


def route_by_type(rows: DataFrame) -> DataFrame:
    et = F.col("event_type")
    route = F.when(et.isNull(), F.lit("unknown")).when(et == F.lit("Normal"), F.lit("normal")).otherwise(F.lit("unsafe"))
    return rows.select(*POS, route.alias("route")).withColumn("destination", F.concat(F.lit("vehicle_tracking_"), "route"))


def tracking_route_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Route each refined row to normal, unsafe or unknown by its event type."""
    return route_by_type(refined(spark, root))


def tracking_rekey_by_driver(spark: SparkSession, root: str) -> DataFrame:
    """Unsafe events re-keyed by driver id, keeping the id in the value."""
    return unsafe_events(spark, root, ["driver_id", "vehicle_id", "event_type"]).select(
        *POS, F.col("driver_id").cast("string").alias("new_key"), "driver_id", "vehicle_id", "event_type"
    )


def logfile_lines(spark: SparkSession, root: str) -> DataFrame:
    records = read_table(spark, root, "tracking_records").where((F.col("topic") == tm.TOPIC_B) & F.col("value").isNotNull())
    lines = tm.explode_lines(records, ["topic", "partition", "offset"])
    third = F.try_element_at(F.split(F.col("raw_text"), ",", -1), F.lit(3))
    return lines.select(*POS, third.alias("key"), F.col("raw_text").alias("line_text")).where(
        F.col("key").rlike(r"^[0-9]+\z")
    ).distinct()


def tracking_logfile_lines(spark: SparkSession, root: str) -> DataFrame:
    """Multi-line feed-B chunks turned into one record per line, keyed by the third CSV field."""
    return logfile_lines(spark, root)


def drop_empty_fields(spark: SparkSession, root: str) -> DataFrame:
    """Feed-B lines of eight fields emitted as named JSON records without their empty cells."""
    lines = logfile_lines(spark, root).withColumn("_f", F.split("line_text", ",", -1)).where(F.size("_f") == 8)
    named = F.struct(*[
        F.nullif(F.try_element_at(F.col("_f"), F.lit(i + 1)), F.lit("")).alias(name)
        for i, name in enumerate(tm.FEED_B_FIELDS)
    ])
    return lines.select(*POS, F.to_json(named).alias("record_json"))


RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def tracking_log_slice(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The last ``n`` records of each topic partition of the telemetry log. Their positions are
    found first, from three narrow columns; only these records' payloads are then moved."""
    position = ["topic", "partition", "offset"]
    records = read_table(spark, root, "tracking_records").select(*RECORD_COLUMNS)
    w = Window.partitionBy("topic", "partition").orderBy(F.col("offset").desc())
    last = records.select(*position).distinct().withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    return records.join(last.select(*position), position, "left_semi").select(*RECORD_COLUMNS).distinct()


def tracking_time_slice(spark: SparkSession, root: str, start: str | dt.datetime = "2025-10-25 00:00:00",
                        end: str | dt.datetime = "2025-10-25 01:00:00") -> DataFrame:
    """Log records whose record time lies in ``[start, end)``; the filter reaches the scan."""
    records = read_table(spark, root, "tracking_records").where(
        (F.col("timestamp") >= F.lit(_instant(start))) & (F.col("timestamp") < F.lit(_instant(end)))
    )
    return tm.distinct_records(records).select(*RECORD_COLUMNS)


def tracking_offsets_for_time(spark: SparkSession, root: str, t: str | dt.datetime = "2025-10-26 00:00:00") -> DataFrame:
    """For each topic partition, the smallest offset with record time at or after ``t``."""
    records = read_table(spark, root, "tracking_records").where(F.col("timestamp") >= F.lit(_instant(t)))
    return records.groupBy("topic", "partition").agg(F.min("offset").alias("offset"))


def write_archive(spark: SparkSession, root: str, path: str) -> None:
    # Range partitioning reads its input twice, so the log is decoded and written once before.
    fsink.write_hourly_archive(materialize(refined(spark, root), "refined_positions"), path, "event_time", "Europe/Zurich", 2000)


def archive_schema(rows: DataFrame) -> StructType:
    """Columns of an archive of ``rows``. With them, an archive without any rows can be read too."""
    return fsink.with_local_hour_folders(rows, "event_time", "Europe/Zurich").schema


def archive_folder_summary(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows and files per ``year/month/day/hour`` folder of an archive."""
    files = spark.read.schema(schema).parquet(path).select(F.col("_metadata.file_path").alias("_file"))
    return files.select(*fsink.folder_values(F.col("_file"), fsink.HOUR_FOLDERS), "_file").groupBy(
        *fsink.HOUR_FOLDERS
    ).agg(F.count(F.lit(1)).alias("records"), F.count_distinct("_file").alias("files"))


def fleet_hourly_archive(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Archive refined rows by local hour of event time in Europe/Zurich, 2,000 rows per file,
    and report rows and files per folder."""
    path = path or new_work_dir(spark, "fleet_hourly_archive")
    write_archive(spark, root, path)
    return archive_folder_summary(spark, path, archive_schema(refined(spark, root)))


def archive_table_register(spark: SparkSession, root: str, path: str | None = None,
                           table: str = "fleet_archive") -> DataFrame:
    """Register the hourly archive as an external partitioned table, write a later batch of
    folders, discover them, and report the rows of each partition."""
    from driftline.sources.catalog import register_partitioned_table, discover_partitions

    path = path or new_work_dir(spark, "fleet_archive_table")
    rows = materialize(refined(spark, root), "refined_positions")
    cut = F.lit(dt.datetime(2025, 10, 26, tzinfo=UTC))
    fsink.write_hourly_archive(rows.where(F.col("event_time") < cut), path, "event_time")
    register_partitioned_table(spark, table, path, archive_schema(rows), fsink.HOUR_FOLDERS)
    fsink.write_hourly_archive(rows.where(~(F.col("event_time") < cut) | F.col("event_time").isNull()), path, "event_time")
    discover_partitions(spark, table)
    return spark.table(table).groupBy(*fsink.HOUR_FOLDERS).agg(F.count(F.lit(1)).alias("records"))


def table_append(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Seed a table with the unsafe events before 2025-10-26 UTC, append the rest as a later
    batch (duplicates kept) and return the table's rows."""
    path = path or new_work_dir(spark, "unsafe_events_table")
    rows = unsafe_events(spark, root, ["vehicle_id", "event_type", "event_time"])
    cut = F.lit(dt.datetime(2025, 10, 26, tzinfo=UTC))
    rows.where(F.col("event_time") < cut).write.mode("errorifexists").parquet(path)
    fsink.append_rows(rows.where(~(F.col("event_time") < cut) | F.col("event_time").isNull()), path)
    return spark.read.parquet(path)


def position_points(rows: DataFrame) -> DataFrame:
    """Positions as time-series points: measurement, time, ids as tags, coordinates as values."""
    ids = ["vehicle_id", "driver_id", "route_id"]
    tags = F.create_map(*[c for name in ids for c in (F.lit(name), F.col(name).cast("string"))])
    return rows.where(F.col("event_time").isNotNull()).select(
        *POS, F.lit("vehicle_position").alias("measurement"), F.col("event_time").alias("time"),
        F.map_filter(tags, lambda _, v: v.isNotNull()).alias("tags"), "latitude", "longitude",
    )


def fleet_position_points(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Vehicle positions as time-series points, written to a table partitioned by the UTC day of their time."""
    path = path or new_work_dir(spark, "vehicle_position_points")
    points = position_points(refined(spark, root))
    by_day = points.withColumn("day", utc_date(F.col("time")))
    fsink.write_partitioned(by_day, path, ["day"])
    return spark.read.schema(by_day.schema).parquet(path).select(*points.columns)
