"""Structure of the social feed: conversations rebuilt from replies, and the fields of its nested events."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftline.functions.json_types import is_string
from driftline.operators.forest import greatest_below, tree_roots
from driftline.operators.materialize import materialize
from driftline.operators.tables import latest_row_by_key
from driftline.plans.social import POST, captures, routed
from driftline.session import ship_package

REPLY_TO = "$.commit.record.reply.parent.uri"


def current_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts that still exist (uri, did, parent: the uri that they answer). The latest event of a post decides; a delete ends it."""
    events = routed(spark, root).where((F.col("collection") == F.lit(POST)) & F.col("did").isNotNull() & F.col("rkey").isNotNull() & F.col("time_us").isNotNull())
    deleted = F.coalesce(F.col("operation") == F.lit("delete"), F.lit(False))
    parent = F.when(is_string(F.col("_v"), REPLY_TO), F.try_variant_get("_v", REPLY_TO, "string"))
    events = events.select("did", "rkey", "time_us", deleted.alias("deleted"), "value", parent.alias("parent"))
    latest = latest_row_by_key(events, ["did", "rkey"], ["time_us", "deleted", "value"], ["deleted", "parent"])
    return latest.where("not deleted").select(F.concat(F.lit("at://"), "did", F.lit(f"/{POST}/"), "rkey").alias("uri"), "did", "parent")


def threads(posts: DataFrame) -> DataFrame:
    """One row per conversation among ``posts`` (uri, did, parent): its root, posts, accounts and depth.

    The feed holds a sample of all posts. An answer to a post outside it is attached to the greatest
    uri below the missing one, if any. The depth of a conversation whose answers run in a circle is null.
    """
    posts = materialize(posts, "posts")
    missing = posts.where("parent is not null").select(F.col("parent").alias("uri")).distinct().join(posts.select("uri"), "uri", "left_anti")
    stand_ins = greatest_below(missing, posts, "uri").select(F.col("uri").alias("parent"), "below", F.lit(True).alias("missing"))
    linked = posts.join(stand_ins, "parent", "left").select(F.col("uri").alias("id"), F.when(F.col("missing"), F.col("below")).otherwise(F.col("parent")).alias("parent"))
    placed = posts.join(tree_roots(linked).withColumnRenamed("id", "uri"), "uri")
    accounts = placed.groupBy("root", "did").agg(F.count(F.lit(1)).alias("posts"), F.max("depth").alias("depth"))
    return accounts.groupBy(F.col("root").alias("root_uri")).agg(F.sum("posts").alias("posts"), F.count(F.lit(1)).alias("accounts"), F.max("depth").alias("depth"))


def social_threads(spark: SparkSession, root: str) -> DataFrame:
    """The conversations of the social feed with their size, depth and participants."""
    return threads(current_posts(spark, root))


def _type(value) -> str:
    if value is None:
        return "null"
    kinds = {dict: "object", list: "list", str: "text", bool: "boolean"}
    return kinds.get(type(value), "number")


def fields_of(text: str) -> set[tuple[str, str]]:
    """Path and type of every value below the top of a JSON object; ``[]`` stands for the elements of a list."""
    found, open_values = set(), [(None, json.loads(text, strict=False, parse_int=float))]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, dict):
            inner = [(name if path is None else f"{path}.{name}", v) for name, v in value.items()]
        else:
            inner = [(path + "[]", v) for v in value]
        found.update((p, _type(v)) for p, v in inner)
        open_values += [(p, v) for p, v in inner if isinstance(v, dict | list)]
    return {(p.encode("utf-8", "replace").decode(), t) for p, t in found}


def field_types(events: DataFrame) -> DataFrame:
    """Every path and type in ``events`` (value: a JSON object as text, collection), with the events that hold it.

    ``mixed`` marks paths that hold nested values in one place and plain ones in another, which a
    search index cannot map to one field.
    """

    @F.pandas_udf("array<struct<path:string,type:string>>")
    def fields(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"path": p, "type": t} for p, t in fields_of(x)] for x in texts], dtype=object)

    each = events.select("collection", F.explode(fields("value")).alias("field")).select("field.*", "collection")
    counted = each.groupBy("path", "type", "collection").agg(F.count(F.lit(1)).alias("events"))
    found = counted.groupBy("path", "type").agg(F.sum("events").alias("events"), F.array_sort(F.collect_list("collection")).alias("collections"))
    any_of = lambda *types: F.max(F.col("type").isin(*types)).over(Window.partitionBy("path"))
    return found.withColumn("mixed", any_of("object", "list") & any_of("text", "number", "boolean"))


def social_field_types(spark: SparkSession, root: str) -> DataFrame:
    """Fields of the social feed's events with the types they take."""
    ship_package(spark)
    name = "$.commit.collection"
    collection = F.when(is_string(F.col("_v"), name), F.try_variant_get("_v", name, "string"))
    return field_types(captures(spark, root).where(F.col("_v").isNotNull()).select("value", collection.alias("collection")))
