"""File sinks: hourly archives, partitioned tables, routed outputs and appends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.time import local_wall_clock

HOUR_FOLDERS = ["year", "month", "day", "hour"]


def with_local_hour_folders(df: DataFrame, time_col: str, zone: str) -> DataFrame:
    """Add zero-padded ``year``, ``month``, ``day``, ``hour`` text of ``time_col`` in ``zone``.

    During the autumn clock change one local hour occurs twice; both UTC hours map to the
    same folder, as an hourly object-store partitioner does.
    """
    local = local_wall_clock(F.col(time_col), zone)
    return df.select(
        "*",
        F.date_format(local, "yyyy").alias("year"),
        F.date_format(local, "MM").alias("month"),
        F.date_format(local, "dd").alias("day"),
        F.date_format(local, "HH").alias("hour"),
    )


def write_hourly_archive(df: DataFrame, path: str, time_col: str, zone: str = "Europe/Zurich",
                         records_per_file: int = 2000, mode: str = "append", fmt: str = "parquet") -> None:
    """Archive rows under ``year=/month=/day=/hour=`` folders of local time, at most
    ``records_per_file`` rows per file.

    Rows are range-partitioned on (folder, time) first, so each task writes a contiguous slice
    of few folders and a busy hour is spread over several tasks rather than one.
    """
    foldered = with_local_hour_folders(df, time_col, zone)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    (
        foldered.repartitionByRange(parts, *HOUR_FOLDERS, F.col(time_col))
        .write.mode(mode)
        .option("maxRecordsPerFile", records_per_file)
        .partitionBy(*HOUR_FOLDERS)
        .format(fmt)
        .save(path)
    )


def folder_values(path_col: Column, names: Sequence[str]) -> list[Column]:
    """Partition values parsed from ``name=value`` segments of a file path, kept as text."""
    return [F.regexp_extract(path_col, f"/{n}=([^/]*)/", 1).alias(n) for n in names]


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], mode: str = "append",
                      fmt: str = "parquet", sort_within: Sequence[Column | str] | None = None) -> None:
    """Write a table partitioned by ``partition_by`` (``mode='append'`` adds to existing data).

    Rows are gathered by partition into files of even size, a large partition over several tasks.
    ``sort_within`` orders the rows inside each file; the partition columns lead the sort so
    the writer's own partition ordering keeps it.
    """
    out = df.hint("rebalance", *partition_by) if partition_by else df
    if sort_within:
        out = out.sortWithinPartitions(*[F.col(c) for c in partition_by], *sort_within)
    writer = out.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_routed(df: DataFrame, path: str, route_col: str, fmt: str = "parquet", mode: str = "append") -> None:
    """One output folder per route value (``<path>/<route_col>=<value>``), in a single pass."""
    df.write.mode(mode).format(fmt).partitionBy(route_col).save(path)


def append_rows(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows to an existing table folder; nothing is deduplicated."""
    df.write.mode("append").format(fmt).save(path)


def append_new_rows(df: DataFrame, path: str, keys: Sequence[str], fmt: str = "parquet") -> DataFrame:
    """Append the rows whose ``keys`` the table does not hold yet, and return the table."""
    spark = df.sparkSession
    try:
        df = df.join(spark.read.format(fmt).load(path).select(*keys), list(keys), "left_anti").select(*df.columns)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise  # only a missing table is an empty one
    append_rows(df, path, fmt)
    return spark.read.format(fmt).load(path)


def write_lookup_table(df: DataFrame, path: str, key: str, files: int | None = None) -> None:
    """Write a table for point lookups on ``key``: rows are range-partitioned and sorted on the
    key, so each file and row group covers a narrow key range and a lookup's pushed-down
    filter skips the others by their min/max statistics."""
    parts = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    df.repartitionByRange(parts, F.col(key)).sortWithinPartitions(key).write.mode("overwrite").parquet(path)


def lookup(spark, path: str, key: str, value) -> DataFrame:
    """Pull query on a lookup table: the rows whose ``key`` equals ``value``."""
    return spark.read.parquet(path).where(F.col(key) == F.lit(value))
