"""Event-time window aggregation: tumbling and hopping windows with flattened bounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.time import local_text


def window_counts(df: DataFrame, time_col: str, size: str, keys: list[str], slide: str | None = None,
                  count_name: str = "n") -> DataFrame:
    """Count rows per epoch-aligned window of ``size`` (hopping when ``slide`` is given) and keys.

    Windows hold ``start <= t < end``; rows without a time are left out. Spark plans a
    partial aggregation before the shuffle, so a hot key costs one row per task, not one
    row per event.
    """
    win = F.window(F.col(time_col), size, slide) if slide else F.window(F.col(time_col), size)
    return (
        df.where(F.col(time_col).isNotNull())
        .groupBy(win.alias("window"), *keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *keys,
            count_name,
        )
    )


def with_bound_columns(df: DataFrame, zone: str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Add the window bounds as epoch millis (``winstart``, ``winend``) and as local text of
    ``zone`` (``wsf``, ``wef``)."""
    start, end = F.col("window_start"), F.col("window_end")
    return df.select(
        "*",
        F.unix_millis(start).alias("winstart"),
        F.unix_millis(end).alias("winend"),
        local_text(start, zone, pattern).alias("wsf"),
        local_text(end, zone, pattern).alias("wef"),
    )


def in_recent_range(time: Column, as_of: Column, lookback_ms: int) -> Column:
    """``as_of - lookback_ms < time <= as_of``, with ``as_of`` an explicit instant."""
    low = F.timestamp_millis(F.unix_millis(as_of) - F.lit(lookback_ms))
    return (time > low) & (time <= as_of)
