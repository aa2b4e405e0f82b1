"""Readers for logs, databases and landed files.

The log and database adapters only set options on Spark's own connectors; they need the
Kafka module or a JDBC driver deployed with the application.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def read_log(spark: SparkSession, servers: str, topics: Sequence[str], starting: str = "earliest",
             stream: bool = True, options: dict | None = None) -> DataFrame:
    """Records of log topics with their metadata (key and value as text), from the earliest
    or latest offset, as a stream or as a bounded batch."""
    reader = spark.readStream if stream else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", ",".join(topics))
    reader = reader.option("startingOffsets", starting)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    return df.select("topic", "partition", "offset", "timestamp", F.col("key").cast("string").alias("key"),
                     F.col("value").cast("string").alias("value"))


def write_log(df: DataFrame, servers: str, checkpoint: str | None = None, topic_col: str = "topic"):
    """Write ``key``, ``value`` and a per-row destination topic to the log."""
    out = df.select(F.col(topic_col).alias("topic"), F.col("key").cast("string"), F.col("value").cast("string"))
    if df.isStreaming:
        return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("checkpointLocation", checkpoint).start())
    out.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
    return None


def read_database_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                        lower: int | None = None, upper: int | None = None, partitions: int = 8,
                        properties: dict | None = None) -> DataFrame:
    """A relational table as a DataFrame; with ``partition_column`` the read is split into
    ``partitions`` range queries, and later filters are pushed into the SQL sent."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def stored_state(spark: SparkSession, state_path: str):
    """The row that the last successful run left at ``state_path``; None before the first run."""
    try:
        rows = spark.read.json(state_path).orderBy(F.col("run").desc()).limit(1).collect()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # the first run
    return rows[0] if rows else None


def store_state(spark: SparkSession, state_path: str, high: dt.datetime, **more: str) -> None:
    """Record ``high`` as the bound that the next run starts from, with further text values."""
    row = {"run": dt.datetime.now(dt.timezone.utc).isoformat(), "high": high.astimezone(dt.timezone.utc).isoformat(), **more}
    spark.createDataFrame([tuple(row.values())], ", ".join(f"{c} string" for c in row)).write.mode("append").json(state_path)


def _stored_bound(spark: SparkSession, state_path: str):
    state = stored_state(spark, state_path)
    return state["high"] if state else None


def poll_increment(spark: SparkSession, read_snapshot: Callable[[], DataFrame], ts_col: str, state_path: str,
                   write: Callable[[DataFrame], None], high=None) -> DataFrame:
    """Timestamp-mode polling capture: the first run loads everything up to ``high``; later
    runs take only rows whose ``ts_col`` advanced past the stored bound. The new bound is
    stored only after ``write`` returned, so a failed write is polled again."""
    snapshot = read_snapshot()
    low = _stored_bound(spark, state_path)
    if high is None:
        high = snapshot.agg(F.max(ts_col)).first()[0]
    cond = F.col(ts_col) <= F.lit(high)
    if low is not None:
        cond = cond & (F.col(ts_col) > F.to_timestamp(F.lit(low)))
    increment = snapshot.where(cond).dropDuplicates()
    write(increment)
    if high is not None:
        store_state(spark, state_path, high)
    return increment


def read_spool_csv(spark: SparkSession, path: str, schema, archive_dir: str, pattern: str = "*.csv",
                   header: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """A spool-directory stream: each new CSV file is read once (with its header) and moved to
    ``archive_dir`` after its batch commits; the file name is kept as ``file_name``."""
    reader = (spark.readStream.schema(schema).option("header", header).option("pathGlobFilter", pattern)
              .option("cleanSource", "archive").option("sourceArchiveDir", archive_dir))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.csv(path)
    return df.withColumn("file_name", F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1))


def read_whole_files(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """One binary record per file, keyed by its file name."""
    reader = spark.read.format("binaryFile")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    df = reader.load(path)
    return df.select(F.element_at(F.split("path", "/"), -1).alias("key"), F.col("content").alias("value"),
                     "path", "length", "modificationTime")


def ingest_whole_files(spark: SparkSession, path: str, pattern: str, out: str) -> DataFrame:
    """Write one binary record per file whose whole name matches ``pattern`` (``*`` stands for any
    characters), keyed by that name. Files that cannot be read are listed in the error output;
    Spark passes over files without any bytes."""
    name = F.element_at(F.split("path", "/"), -1)
    wanted = name.rlike("(?s)^" + ".*".join(re.escape(part) for part in pattern.split("*")) + r"\z")
    files = spark.read.format("binaryFile").option("ignoreCorruptFiles", "true").load(path).where(wanted)
    files.select(name.alias("file_name"), "content", F.col("length").alias("size_bytes"), "path").write.parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    # Listing names and sizes alone does not open the files.
    files.select("path", "length", "modificationTime").join(records.select("path"), "path", "left_anti").write.parquet(f"{out}/errors")
    return records.drop("path")


AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def write_avro(df: DataFrame, path: str, mode: str = "append") -> None:
    """Avro files (Spark's built-in Avro file format)."""
    df.write.mode(mode).format(AVRO).save(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO).load(path)


def write_json_documents(df: DataFrame, path: str, mode: str = "append") -> None:
    """Newline-delimited JSON documents (null fields left out), ready for a search index."""
    df.write.mode(mode).option("ignoreNullFields", "true").json(path)


def schema_json(df: DataFrame) -> str:
    return json.dumps(json.loads(df.schema.json()))
