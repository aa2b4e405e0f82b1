"""How many vehicles are at their destination, hour by hour, from the updates of a table kept by a stream.

The first stream keeps the last fence status of every vehicle and writes each update of that table.
The second reads the updates as a stream and keeps the hourly counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from driftline.operators import telemetry as tm
from driftline.session import ship_package
from driftline.streaming.state_helpers import place_and_status, rows_after

UPDATES = "vehicle_id long, hour_start timestamp, before string, status string"
SEEN = "micros long, topic string, partition int, offset long, line int, status string"
HOUR = 3_600_000_000
COUNTS = ["inside", "outside", "entered", "departed"]


class FenceStatusTable(StatefulProcessor):
    """The status of one vehicle: rows in log order update it, rows at or before the last one are copies and change nothing."""

    def init(self, handle) -> None:
        self.last = handle.getValueState("last", SEEN)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        last = tuple(self.last.get()) if self.last.exists() else None
        arrived = rows_after([b for b in rows if len(b)], last and last[:-1])
        if not len(arrived):
            return
        self.last.update(place_and_status(arrived))
        status, hour = arrived["status"].to_numpy(), arrived["micros"].to_numpy() // HOUR
        before = np.concatenate(([last and last[-1]], status[:-1]))
        # An unchanged status is told once an hour, so that the counts reach up to the last row.
        told = (before != status) | (np.diff(hour, prepend=last[0] // HOUR if last else hour[0]) != 0)
        if told.any():
            yield pd.DataFrame({"vehicle_id": key[0], "hour_start": pd.to_datetime(hour[told] * 3600, unit="s"), "before": before[told], "status": status[told]})

    def close(self) -> None:
        pass


def start_status_updates(statuses: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Keep the status table of a stream of ``geofence_status`` rows with their record ``timestamp``; append its updates to ``out``.

    Rows should arrive about in log order: one that is older than the vehicle's last row of an earlier batch is ignored.
    """
    spark = statuses.sparkSession
    ship_package(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    rows = statuses.select("vehicle_id", F.unix_micros("timestamp").alias("micros"), *tm.LOG_ORDER[1:], "status")
    updates = rows.groupBy("vehicle_id").transformWithStateInPandas(FenceStatusTable(), UPDATES, "Append", "None")
    return updates.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def hourly_changes(updates: DataFrame) -> DataFrame:
    """By how much the updates of an hour change the counts of vehicles inside and outside, and the arrivals and departures."""
    def became(status: str):
        return (F.col("status") == status).cast("long") - F.coalesce((F.col("before") == status).cast("long"), F.lit(0))

    changed = F.coalesce(F.col("before") != F.col("status"), F.lit(False))
    return updates.groupBy("hour_start").agg(
        F.sum(became("INSIDE")).alias("inside"), F.sum(became("OUTSIDE")).alias("outside"),
        F.count_if(changed & (F.col("status") == "INSIDE")).alias("entered"), F.count_if(changed & (F.col("status") == "OUTSIDE")).alias("departed"))


def start_hourly_occupancy(spark: SparkSession, updates: str, out: str, checkpoint: str, files_per_batch: int = 100) -> StreamingQuery:
    """Follow the updates written to ``updates``. Each batch leaves a version of the hourly changes in ``out`` in which
    the hours it touched replace their earlier rows; a repeated batch starts from the same earlier version."""
    stream = spark.readStream.schema(UPDATES).option("maxFilesPerTrigger", files_per_batch).parquet(updates)

    def write(batch: DataFrame, batch_id: int) -> None:
        hours = hourly_changes(batch)
        if batch_id:
            hours = hours.unionByName(spark.read.parquet(f"{out}/version={batch_id - 1}")).groupBy("hour_start").agg(*[F.sum(c).alias(c) for c in COUNTS])
        hours.coalesce(1).write.mode("overwrite").parquet(f"{out}/version={batch_id}")

    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_occupancy(spark: SparkSession, out: str) -> DataFrame:
    """One row per hour from the first to the last: vehicles inside and outside when it ends, arrivals and departures in it."""
    versions = spark.read.parquet(out)
    hours = versions.where(F.col("version") == versions.agg(F.max("version")).scalar()).drop("version")
    span = hours.agg(F.min("hour_start").alias("a"), F.max("hour_start").alias("b")).where("a is not null")
    every = span.select(F.explode(F.sequence("a", "b", F.expr("interval 1 hour"))).alias("hour_start"))
    # A row per hour is small enough for one task.
    so_far = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    return every.join(hours, "hour_start", "left").select(
        "hour_start", F.sum("inside").over(so_far).alias("inside"), F.sum("outside").over(so_far).alias("outside"),
        F.coalesce("entered", F.lit(0)).alias("entered"), F.coalesce("departed", F.lit(0)).alias("departed"))
