"""Per-key sequence operations (lag, running sum, forward fill) that survive a hot key.

A plain ``Window.partitionBy(key)`` sends every row of one key to one task, so a vehicle
holding a third of all records would run in a single task. These operators take a
``bucket`` column as well: any value that never decreases along the key's order, such as
the hour of the log time. Rows are windowed per ``(key, bucket)``, which splits a hot key
into bounded pieces, and the few values that must cross a bucket boundary are carried by
small per ``(key, bucket)`` summary tables joined back on the same columns, so the large
side is shuffled exactly once. The bucket is a pure function of the row, so every branch
of the plan, and every retried task, sees the same split.

Keys must be non-null (callers route null-key rows around these operators) and ``order``
must be unique within a key for deterministic results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def _bucketed(df: DataFrame, bucket: Column | None) -> DataFrame:
    return df.withColumn(BUCKET, bucket if bucket is not None else F.lit(0))


def _local(keys: Sequence[str], order: Sequence[str]) -> Window:
    return Window.partitionBy(*keys, BUCKET).orderBy(*order)


def _before(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)


def with_key_position(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column | None = None) -> DataFrame:
    """Add ``_local_rn`` (position inside the bucket), ``_bcount`` (rows of the key in the
    bucket) and ``_rn`` (1-based position inside the key over all buckets)."""
    b = _bucketed(df, bucket)
    w = _local(keys, order)
    local = b.withColumn("_local_rn", F.row_number().over(w)).withColumn(
        "_bcount", F.count(F.lit(1)).over(Window.partitionBy(*keys, BUCKET))
    )
    # Summaries are taken from the windowed rows, so they reuse its single shuffle.
    counts = local.groupBy(*keys, BUCKET).agg(F.max("_bcount").alias("_n"))
    offsets = counts.select(*keys, BUCKET, F.coalesce(F.sum("_n").over(_before(keys)), F.lit(0)).alias("_offset"))
    return local.join(offsets, on=[*keys, BUCKET]).withColumn("_rn", F.col("_offset") + F.col("_local_rn")).drop("_offset")


def lag_in_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str], n: int = 1,
               prefix: str = "lag_", bucket: Column | None = None) -> DataFrame:
    """Add ``prefix + column``: the value of ``column`` ``n`` rows earlier in the key's order
    (``n = 0`` is the row itself), null when there is no such row."""
    if n < 0:
        raise ValueError("n must be >= 0")
    if n == 0:
        return df.select("*", *[F.col(c).alias(prefix + c) for c in columns])
    pos = with_key_position(df, keys, order, bucket)
    local = pos.select("*", *[F.lag(F.col(c), n).over(_local(keys, order)).alias("_l_" + c) for c in columns])
    # The first n rows of a bucket (heads) need values from earlier buckets; those values are
    # among the last n rows of each earlier bucket, so heads and tails suffice to carry them.
    edge = local.where((F.col("_local_rn") <= n) | (F.col("_local_rn") > F.col("_bcount") - n))
    across = Window.partitionBy(*keys).orderBy("_rn")
    heads = (
        edge.select(*keys, BUCKET, "_local_rn", *[F.lag(F.col(c), n).over(across).alias("_h_" + c) for c in columns])
        .where(F.col("_local_rn") <= n)
        .groupBy(*keys, BUCKET)
        .agg(F.sort_array(F.collect_list(F.struct("_local_rn", *["_h_" + c for c in columns]))).alias("_heads"))
    )
    joined = local.join(heads, on=[*keys, BUCKET], how="left")
    out = [
        F.when(F.col("_local_rn") <= n, F.try_element_at(F.col("_heads"), F.col("_local_rn").cast("int"))["_h_" + c])
        .otherwise(F.col("_l_" + c)).alias(prefix + c)
        for c in columns
    ]
    return joined.select(*df.columns, *out)


def running_sum_in_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], column: str, alias: str,
                       bucket: Column | None = None) -> DataFrame:
    """Add ``alias``: the sum of ``column`` over the key's rows up to and including this one
    (null while every value so far is null)."""
    b = _bucketed(df, bucket)
    upto = _local(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    local = b.withColumn("_local_sum", F.sum(F.col(column)).over(upto)).withColumn(
        "_btotal", F.sum(F.col(column)).over(Window.partitionBy(*keys, BUCKET))
    )
    totals = local.groupBy(*keys, BUCKET).agg(F.max("_btotal").alias("_bsum"))
    carry = totals.select(*keys, BUCKET, F.sum("_bsum").over(_before(keys)).alias("_carry"))
    joined = local.join(carry, on=[*keys, BUCKET], how="left")
    total = F.when(
        F.col("_carry").isNull() & F.col("_local_sum").isNull(), F.lit(None)
    ).otherwise(F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(F.col("_local_sum"), F.lit(0)))
    return joined.select(*df.columns, total.alias(alias))


def fill_forward_in_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], column: str, alias: str,
                        bucket: Column | None = None) -> DataFrame:
    """Add ``alias``: the last non-null value of ``column`` in the key up to and including this row."""
    b = _bucketed(df, bucket)
    upto = _local(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    whole = _local(keys, order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = b.withColumn("_local_last", F.last(F.col(column), ignorenulls=True).over(upto)).withColumn(
        "_bucket_last", F.last(F.col(column), ignorenulls=True).over(whole)
    )
    lasts = local.groupBy(*keys, BUCKET).agg(F.first("_bucket_last", ignorenulls=True).alias("_blast"))
    carry = lasts.select(*keys, BUCKET, F.last("_blast", ignorenulls=True).over(_before(keys)).alias("_carry"))
    joined = local.join(carry, on=[*keys, BUCKET], how="left")
    return joined.select(*df.columns, F.coalesce(F.col("_local_last"), F.col("_carry")).alias(alias))
