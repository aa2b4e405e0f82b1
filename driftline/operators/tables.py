"""Table maintenance: latest row per key, per-column shadows, upserts and change application.

All reductions are hash aggregations (``max_by`` over an ordering struct), which Spark
splits into a partial aggregation before the shuffle and a final one after it; a key that
holds a third of all rows therefore costs one partial row per task, never one huge group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_struct(order: Sequence[str | Column]) -> Column:
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])


def latest_row_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                      columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the whole row with the greatest ``order`` (a changelog compacted to a table).

    Nulls in the winning row stay null; ``order`` should be unique within a key for a
    deterministic result.
    """
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in columns]), _order_struct(order)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns])


def latest_values_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                         columns: Sequence[str]) -> DataFrame:
    """One row per key; each column is its last non-null value in ``order`` (a device shadow).

    Columns may come from different rows; a column that is always null stays null.
    """
    order_s = _order_struct(order)
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order_s)).alias(c) for c in columns]
    return df.groupBy(*keys).agg(*aggs)


def apply_changes(changes: DataFrame, keys: Sequence[str], order: Sequence[str | Column], is_delete: Column,
                  columns: Sequence[str]) -> DataFrame:
    """Current table from a changelog: the latest change per key wins; a delete removes the key."""
    flagged = changes.withColumn("_deleted", is_delete)
    latest = latest_row_by_key(flagged, keys, order, list(columns) + ["_deleted"])
    return latest.where(~F.col("_deleted")).drop("_deleted")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``source`` into ``target``: matched keys take the source row, new keys are
    inserted, the other target rows are kept. Equivalent to MERGE ... WHEN MATCHED UPDATE
    WHEN NOT MATCHED INSERT, written as an anti join plus a union."""
    kept = target.join(source.select(*keys), on=list(keys), how="left_anti")
    return kept.unionByName(source.select(*target.columns))
