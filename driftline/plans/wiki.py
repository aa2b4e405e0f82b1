"""Wiki change-feed jobs: ingest, edit sizes, repeated edits, windowed counts, search documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.json import parsed_object
from driftline.functions.time import seconds_to_timestamp
from driftline.operators.windows import window_counts
from driftline.sources.tables import read_table

INGEST_COLUMNS = ["key", "change_id", "type", "namespace", "title", "comment", "user", "bot", "wiki", "server_url",
                  "timestamp", "length_old", "length_new", "uri", "domain"]


def _get(v, path: str, kind: str = "string"):
    return F.try_variant_get(v, path, kind)


def parsed_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change messages (event 'message') whose data is a JSON object, parsed once."""
    feed = read_table(spark, root, "wiki_feed").where(F.col("event") == F.lit("message"))
    return feed.select("received_at", "data", parsed_object(F.col("data")).alias("_v")).where(F.col("_v").isNotNull())


def ingest(changes: DataFrame) -> DataFrame:
    v = F.col("_v")
    return changes.select(
        _get(v, "$.server_name").alias("key"),
        _get(v, "$.id", "bigint").alias("change_id"),
        _get(v, "$.type").alias("type"),
        _get(v, "$.namespace", "int").alias("namespace"),
        _get(v, "$.title").alias("title"),
        _get(v, "$.comment").alias("comment"),
        _get(v, "$.user").alias("user"),
        _get(v, "$.bot", "boolean").alias("bot"),
        _get(v, "$.wiki").alias("wiki"),
        _get(v, "$.server_url").alias("server_url"),
        seconds_to_timestamp(_get(v, "$.timestamp", "bigint")).alias("timestamp"),
        _get(v, "$.length.old", "bigint").alias("length_old"),
        _get(v, "$.length.new", "bigint").alias("length_new"),
        _get(v, "$.meta.uri").alias("uri"),
        _get(v, "$.meta.domain").alias("domain"),
    )


def wiki_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Change messages keyed by server name, invalid JSON and heartbeats dropped."""
    return ingest(parsed_changes(spark, root))


def wiki_edit_size_split(spark: SparkSession, root: str) -> DataFrame:
    """Byte change of each sized edit, routed to 'bot' or 'human'."""
    rows = wiki_feed_ingest(spark, root).where(
        F.col("length_old").isNotNull() & F.col("length_new").isNotNull() & F.col("bot").isNotNull()
    )
    return rows.select(
        "change_id", "user", "title", "bot", (F.col("length_new") - F.col("length_old")).alias("byte_change"),
        F.when(F.col("bot"), F.lit("bot")).otherwise(F.lit("human")).alias("route"),
    )


def wiki_repeated_edits(spark: SparkSession, root: str, domain: str = "en.encyclo.example") -> DataFrame:
    """Users changing the same page more than once within a 300-second window on one domain."""
    rows = wiki_feed_ingest(spark, root).where(
        (F.col("domain") == F.lit(domain)) & F.col("user").isNotNull() & F.col("uri").isNotNull()
    )
    counts = window_counts(rows, "timestamp", "300 seconds", ["user", "uri"], count_name="n")
    return counts.where(F.col("n") > 1)


def wiki_edits_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Changes per change type in tumbling 20-second windows."""
    rows = wiki_feed_ingest(spark, root).where(F.col("type").isNotNull())
    return window_counts(rows, "timestamp", "20 seconds", ["type"], count_name="n")


def keyword_copy(text, limit: int = 256):
    """The text again when it has at most ``limit`` code points, else null."""
    return F.when(F.char_length(text) <= F.lit(limit), text)


def wiki_search_documents(spark: SparkSession, root: str) -> DataFrame:
    """Search documents with id topic+partition+offset, typed time and short keyword copies."""
    v = F.col("_v")
    docs = parsed_changes(spark, root).select(
        F.concat_ws("+", _get(v, "$.meta.topic"), _get(v, "$.meta.partition"), _get(v, "$.meta.offset")).alias("doc_id"),
        _get(v, "$.meta.topic").isNotNull().alias("_t"), _get(v, "$.meta.partition").isNotNull().alias("_p"),
        _get(v, "$.meta.offset").isNotNull().alias("_o"),
        seconds_to_timestamp(_get(v, "$.timestamp", "bigint")).alias("timestamp"),
        _get(v, "$.title").alias("title"), _get(v, "$.comment").alias("comment"), _get(v, "$.user").alias("user"),
        _get(v, "$.server_name").alias("server_name"), _get(v, "$.type").alias("type"),
        _get(v, "$.bot", "boolean").alias("bot"),
    ).where(F.col("_t") & F.col("_p") & F.col("_o"))
    return docs.dropDuplicates(["doc_id"]).select(
        "doc_id", "timestamp", "title", keyword_copy(F.col("title")).alias("title_keyword"), "comment",
        keyword_copy(F.col("comment")).alias("comment_keyword"), "user", "server_name", "type", "bot",
    )


def wiki_bytes_per_domain_window(spark: SparkSession, root: str) -> DataFrame:
    """Byte change and number of edits per wiki domain in tumbling 60-second windows, bots and humans apart."""
    rows = wiki_feed_ingest(spark, root).where(
        F.col("length_old").isNotNull() & F.col("length_new").isNotNull() & F.col("bot").isNotNull()
        & F.col("domain").isNotNull() & F.col("timestamp").isNotNull()
    )
    route = F.when(F.col("bot"), F.lit("bot")).otherwise(F.lit("human")).alias("route")
    return rows.groupBy(F.window("timestamp", "60 seconds").alias("_w"), "domain", route).agg(
        F.sum(F.col("length_new") - F.col("length_old")).alias("byte_change"), F.count(F.lit(1)).alias("edits")
    ).select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "domain", "route", "byte_change", "edits")
