"""Schemaless aggregation over raw JSON messages, by path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_by_path(messages: DataFrame, text_col: str, group_path: str, value_path: str, group_alias: str = "group_key",
                group_type: str = "bigint") -> DataFrame:
    """Group raw JSON messages by the value at ``group_path`` and sum the value at
    ``value_path`` read as double (null or non-numeric values are skipped); ``n`` counts the
    messages of each group."""
    key = F.get_json_object(F.col(text_col), group_path).try_cast(group_type).alias(group_alias)
    value = F.get_json_object(F.col(text_col), value_path).try_cast("double").alias("_value")
    return messages.select(key, value).groupBy(group_alias).agg(F.sum("_value").alias("total"), F.count(F.lit(1)).alias("n"))
