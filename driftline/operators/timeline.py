"""Event-time reconstruction: absolute times from gaps between consecutive events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.time import millis_to_timestamp
from driftline.operators.sequence import running_sum_in_key


def rebuild_times(df: DataFrame, keys: Sequence[str], order: Sequence[str], gap_ms_col: str, anchor_col: str,
                  alias: str = "rebuilt_time", bucket: Column | None = None) -> DataFrame:
    """Add ``alias``: the series anchor plus the running sum of gaps (milliseconds) up to and
    including the row, per key in ``order``. The running sum is the skew-safe one, so a
    series holding a large share of the rows is split by ``bucket``."""
    summed = running_sum_in_key(df, keys, order, gap_ms_col, "_elapsed", bucket=bucket)
    rebuilt = millis_to_timestamp(F.unix_millis(F.col(anchor_col)) + F.col("_elapsed"))
    return summed.withColumn(alias, rebuilt).drop("_elapsed")
