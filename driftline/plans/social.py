"""Social firehose jobs: route by collection, dead-letter, post extraction, search documents,
tag counts, keyword tracking and recent posts."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.json import parsed_object
from driftline.functions.json_types import is_string
from driftline.functions.text import fold, strip_all_whitespace
from driftline.functions.time import ISO_TIME, utc_floor
from driftline.operators.influence import influence
from driftline.operators.materialize import materialize
from driftline.operators.tables import latest_row_by_key
from driftline.operators.terms import term_finder
from driftline.operators.windows import window_counts
from driftline.plans import wiki
from driftline.plans.wiki import keyword_copy
from driftline.sources.tables import read_table

UTC = dt.timezone.utc
COLLECTIONS = ["app.bsky.feed.post", "app.bsky.feed.repost", "app.bsky.feed.like", "app.bsky.graph.follow",
               "app.bsky.actor.profile"]
POST = "app.bsky.feed.post"
FOLLOW = "app.bsky.graph.follow"
TAG_FEATURE = "app.bsky.richtext.facet#tag"
POST_COLUMNS = ["did", "rkey", "operation", "created_at", "text", "langs", "tags", "embed_type", "reply_parent_uri"]


def _get(v, path: str, kind: str = "string"):
    return F.try_variant_get(v, path, kind)


def captures(spark: SparkSession, root: str) -> DataFrame:
    """Distinct captures with the value parsed once (null when it is not a JSON object)."""
    feed = read_table(spark, root, "social_feed").dropDuplicates(["capture_time", "value"])
    return feed.select("capture_time", "value", parsed_object(F.col("value")).alias("_v"))


def routed(spark: SparkSession, root: str) -> DataFrame:
    v = F.col("_v")
    rows = captures(spark, root).where(F.col("_v").isNotNull()).select(
        "capture_time", "value", "_v",
        _get(v, "$.did").alias("did"), _get(v, "$.time_us", "bigint").alias("time_us"),
        _get(v, "$.commit.collection").alias("collection"), _get(v, "$.commit.operation").alias("operation"),
        _get(v, "$.commit.rkey").alias("rkey"), _get(v, "$.kind").alias("_kind"),
    )
    return rows.where((F.col("_kind") == F.lit("commit")) & F.col("collection").isin(COLLECTIONS))


def social_route_by_collection(spark: SparkSession, root: str) -> DataFrame:
    """Commit events of five collections, each row carrying its destination collection."""
    return routed(spark, root).select("capture_time", "did", "time_us", "collection", "operation", "rkey", "value")


def social_error_report(spark: SparkSession, root: str) -> DataFrame:
    """Dead letters: captures whose value is not a JSON object, raw text unchanged."""
    return captures(spark, root).where(F.col("_v").isNull()).select("capture_time", F.col("value").alias("raw_value"))


def _tags(v):
    facets = _get(v, "$.commit.record.facets", "array<variant>")
    per_facet = F.transform(
        F.coalesce(facets, F.array().cast("array<variant>")),
        lambda f: F.transform(
            F.filter(F.coalesce(F.try_variant_get(f, "$.features", "array<variant>"), F.array().cast("array<variant>")),
                     lambda x: F.try_variant_get(x, '$["$type"]', "string") == F.lit(TAG_FEATURE)),
            lambda x: F.try_variant_get(x, "$.tag", "string"),
        ),
    )
    return F.flatten(per_facet)


def posts(spark: SparkSession, root: str) -> DataFrame:
    """Created or updated posts with text, languages, hashtags, embed type and reply target."""
    v = F.col("_v")
    created = _get(v, "$.commit.record.createdAt")
    rows = routed(spark, root).where((F.col("collection") == F.lit(POST)) & F.col("operation").isin("create", "update"))
    return rows.select(
        "did", "rkey", "operation", "time_us",
        F.when(created.rlike(ISO_TIME), F.try_to_timestamp(created)).alias("created_at"),
        _get(v, "$.commit.record.text").alias("text"),
        _get(v, "$.commit.record.langs", "array<string>").alias("langs"),
        _tags(v).alias("tags"),
        _get(v, '$.commit.record.embed["$type"]').alias("embed_type"),
        _get(v, "$.commit.record.reply.parent.uri").alias("reply_parent_uri"),
    )


def social_post_extract(spark: SparkSession, root: str) -> DataFrame:
    """Text, languages, hashtags, embed type and reply target of each post event."""
    return posts(spark, root).select(*POST_COLUMNS)


def search_documents(spark: SparkSession, root: str) -> DataFrame:
    rows = posts(spark, root).where(F.col("did").isNotNull() & F.col("rkey").isNotNull()).withColumn(
        "doc_id", F.concat(F.lit("at://"), F.col("did"), F.lit("/app.bsky.feed.post/"), F.col("rkey"))
    )
    latest = latest_row_by_key(rows, ["doc_id"], ["time_us", "created_at", "text"], ["created_at", "text", "langs", "tags"])
    return latest.select("doc_id", "created_at", "text", keyword_copy(F.col("text")).alias("text_keyword"), "langs", "tags")


def social_search_documents(spark: SparkSession, root: str) -> DataFrame:
    """One search document per post (latest update wins), with a keyword copy of short text."""
    return search_documents(spark, root)


def social_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Posts per hashtag (case-folded, NFC) per UTC hour of creation."""
    docs = search_documents(spark, root).where(F.col("created_at").isNotNull())
    tagged = docs.select(
        "doc_id", utc_floor(F.col("created_at"), 3600).alias("hour_start"), F.explode("tags").alias("tag")
    ).where(F.col("tag").isNotNull())
    folded = tagged.select("doc_id", "hour_start", fold(F.col("tag")).alias("tag")).distinct()
    return folded.groupBy("hour_start", "tag").agg(F.count(F.lit(1)).alias("n"))


def social_keyword_tracking(spark: SparkSession, root: str,
                            keywords: Sequence[str] = ("rain", "music", "café")) -> DataFrame:
    """Posts mentioning tracked terms as whole words (case-insensitive, NFC), one row per match."""
    terms = spark.createDataFrame([(unicodedata.normalize("NFC", k).lower(), k) for k in keywords], "term string, label string")
    rows = social_post_extract(spark, root).where(F.col("text").isNotNull())
    return rows.select("did", "rkey", F.explode(term_finder(terms)(fold(F.col("text")))).alias("keyword"), "text")


def page_mentions(posts: DataFrame, pages: DataFrame) -> DataFrame:
    """Which pages (title) the ``posts`` (text, created_at) mention as whole words, whatever the case; titles alike in it are one page."""
    titles = pages.where(strip_all_whitespace(F.col("title")) != "").groupBy(fold(F.col("title")).alias("page")).agg(F.count(F.lit(1)).alias("changes"))
    titles = materialize(titles, "page-titles")
    find = term_finder(titles.select(F.col("page").alias("term"), F.col("page").alias("label")))
    found = posts.where(F.col("text").isNotNull()).select("created_at", F.explode(find(fold(F.col("text")))).alias("page"))
    mentioned = found.groupBy("page").agg(F.count(F.lit(1)).alias("posts"), F.min("created_at").alias("first_mention"))
    return mentioned.join(titles, "page").select("page", "posts", "changes", "first_mention")


def social_page_mentions(spark: SparkSession, root: str) -> DataFrame:
    """The recently changed wiki pages that social posts talk about, with the number of posts and changes."""
    return page_mentions(search_documents(spark, root), wiki.wiki_search_documents(spark, root))


def social_recent_posts(spark: SparkSession, root: str, as_of: str | dt.datetime = "2025-10-27 12:00:00",
                        minutes: int = 15) -> DataFrame:
    """Posts created in the ``minutes`` before ``as_of`` (start inclusive, end exclusive)."""
    at = dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    at = at if at.tzinfo else at.replace(tzinfo=UTC)
    return social_post_extract(spark, root).where(
        (F.col("created_at") >= F.lit(at - dt.timedelta(minutes=minutes))) & (F.col("created_at") < F.lit(at))
    )


def social_collection_counts_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Firehose events per collection and operation in tumbling one-minute windows of capture time.
    Repeated captures are told by a digest of their value, so the values themselves are not shuffled."""
    v = F.col("_v")
    events = read_table(spark, root, "social_feed").select("capture_time", "value", parsed_object(F.col("value")).alias("_v"))
    is_event = (_get(v, "$.kind") == F.lit("commit")) & is_string(v, "$.commit.collection") & is_string(v, "$.commit.operation")
    once = events.where(is_event).select(
        "capture_time", _get(v, "$.commit.collection").alias("collection"), _get(v, "$.commit.operation").alias("operation"),
        F.sha2("value", 256).alias("_digest"),
    ).distinct()
    return window_counts(once, "capture_time", "1 minute", ["collection", "operation"])


def current_follows(spark: SparkSession, root: str) -> DataFrame:
    """Who follows whom now, each pair once (src, dst). The latest event of a follow decides; a delete ends it."""
    v = F.col("_v")
    subject = F.when(is_string(v, "$.commit.record.subject"), _get(v, "$.commit.record.subject"))
    deleted = F.coalesce(F.col("operation") == F.lit("delete"), F.lit(False))
    events = routed(spark, root).where((F.col("collection") == F.lit(FOLLOW)) & F.col("did").isNotNull() & F.col("rkey").isNotNull() & F.col("time_us").isNotNull())
    events = events.select("did", "rkey", "time_us", deleted.alias("deleted"), subject.alias("subject"))
    latest = latest_row_by_key(events, ["did", "rkey"], ["time_us", "deleted", "subject"], ["deleted", "subject"])
    follows = latest.where(~F.col("deleted") & F.col("subject").isNotNull() & (F.col("did") != F.col("subject")))
    return follows.select(F.col("did").alias("src"), F.col("subject").alias("dst")).distinct()


def social_follow_influence(spark: SparkSession, root: str) -> DataFrame:
    """Accounts of the social network with their followers and their influence in the graph of current follows."""
    return influence(materialize(current_follows(spark, root), "follows"))
