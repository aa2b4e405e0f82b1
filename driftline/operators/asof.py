"""As-of join: enrich each event with the version of a keyed row current at the event's time.

Events and versions are unioned into one keyed, time-ordered sequence and the last version
seen is carried forward to every later event of the key (a version at exactly the event's
time applies). Later versions never revise an earlier event. Both inputs are scanned once
and shuffled once; a hot key is split by the time bucket (see ``operators.sequence``), and
no event-to-version pairs are ever materialized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.operators.sequence import fill_forward_in_key


def asof_join(events: DataFrame, versions: DataFrame, event_key: str, version_key: str, event_time: str,
              version_time: str, version_columns: Sequence[str], event_tiebreak: Sequence[str],
              bucket_seconds: int = 3600, materialize_input: bool = False) -> DataFrame:
    """Left as-of join of ``events`` with ``versions`` on ``event_key = version_key`` and the
    greatest ``version_time <= event_time``. Returns every event column plus ``version_columns``
    (null when no version applies or the event key is null)."""
    ev_cols = events.columns
    k, t = "_k", "_t"
    ver = versions.select(
        F.col(version_key).alias(k), F.col(version_time).alias(t), F.lit(0).alias("_kind"),
        *[F.lit(None).cast(events.schema[c].dataType).alias(c) for c in ev_cols],
        F.struct(*[F.col(c) for c in version_columns]).alias("_v"),
    ).where(F.col(k).isNotNull() & F.col(t).isNotNull())
    keyed = events.where(F.col(event_key).isNotNull() & F.col(event_time).isNotNull())
    ev = keyed.select(
        F.col(event_key).alias(k), F.col(event_time).alias(t), F.lit(1).alias("_kind"),
        *[F.col(c) for c in ev_cols],
        F.lit(None).cast(ver.schema["_v"].dataType).alias("_v"),
    )
    seq = ver.unionByName(ev)
    if materialize_input:
        from driftline.operators.materialize import materialize

        seq = materialize(seq, "asof_sequence")
    bucket = F.floor(F.unix_seconds(F.col(t)) / F.lit(bucket_seconds))
    filled = fill_forward_in_key(seq, [k], [t, "_kind", *event_tiebreak], "_v", "_cur", bucket=bucket)
    matched = filled.where(F.col("_kind") == 1).select(*ev_cols, *[F.col("_cur")[c].alias(c) for c in version_columns])
    unkeyed = events.where(F.col(event_key).isNull() | F.col(event_time).isNull()).select(
        *ev_cols, *[F.lit(None).cast(versions.schema[c].dataType).alias(c) for c in version_columns]
    )
    return matched.unionByName(unkeyed)


def snapshot_join(events: DataFrame, dimension: DataFrame, event_key: str, dim_key: str,
                  dim_columns: Sequence[str]) -> DataFrame:
    """Left join of events with a static dimension (one row per key). Catalyst broadcasts the
    dimension only when its measured size is under the broadcast threshold."""
    dim = dimension.select(F.col(dim_key).alias("_dk"), *dim_columns)
    return events.join(dim, events[event_key] == dim["_dk"], "left").drop("_dk")
