"""What a copy kept by timestamp polling misses, compared with the table built from the change log.

Polling sees a row only if its own time of change lies between two polls and the row still looks
that way at the second one. Deletes, and changes that do not advance that time, go unseen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftline.operators import changes as ch
from driftline.operators.materialize import materialize
from driftline.plans.cdc import PERSON_COLS, current_table, table_changes, unwrap

FIRST_POLL = dt.datetime(2025, 10, 24, 12, tzinfo=dt.timezone.utc)


def _poll(micros: Column, first: dt.datetime, seconds: int) -> Column:
    """Number of the first poll at or after a time; the first poll of all is 0."""
    late, step = micros - F.lit(int(first.timestamp()) * 1_000_000), seconds * 1_000_000
    return F.when(late > 0, F.call_function("div", late + F.lit(step - 1), F.lit(step).cast("long"))).when(late <= 0, 0).cast("long")


def polled_copy(changes: DataFrame, columns: list[str], first: dt.datetime = FIRST_POLL, seconds: int = 10) -> DataFrame:
    """The copy (``columns``, the first being the key ``id``) after polls every ``seconds`` up to the last change.

    ``changes`` has lsn, deleted, source_ts_ms (time of commit) and the columns, ``modifieddate`` among
    them. No poll is replayed: a version of a row can be seen from the first poll after its commit until
    the first poll after a later one's, and is copied at most at the first poll of all and at the one that
    follows its modifieddate. Per id, one version for each poll is compared at most.
    """
    committed = _poll(F.col("source_ts_ms") * 1000, first, seconds)
    last = changes.agg(F.max(committed)).scalar()
    version = F.struct("lsn", "deleted", *columns[1:])
    seen = changes.where("source_ts_ms is not null").groupBy("id", committed.alias("since")).agg(F.max_by(version, "lsn").alias("v"))
    until = F.min("since").over(Window.partitionBy("id").orderBy(F.desc("v.lsn")).rowsBetween(Window.unboundedPreceding, -1))
    at = _poll(F.unix_micros("v.modifieddate"), first, seconds)
    visible = lambda poll: (F.col("since") <= poll) & (F.col("until").isNull() | (F.col("until") > poll))
    copied = F.greatest(F.when(visible(F.lit(0)), 0), F.when((F.col("at") > 0) & visible(F.col("at")) & (F.col("at") <= last), F.col("at")))
    polls = seen.withColumns({"until": until, "at": at}).where("not v.deleted").withColumn("copied", copied).where("copied is not null")
    return polls.groupBy("id").agg(F.max_by("v", "copied").alias("v")).select("id", *[F.col(f"v.{c}").alias(c) for c in columns[1:]])


def differences(copy: DataFrame, source: DataFrame, columns: list[str]) -> DataFrame:
    """Ids on which the two tables disagree: ``deleted`` if only the copy has them, ``missing`` if only the source, else ``stale``."""
    row = F.struct(*columns[1:])
    none = F.lit(None)
    both = copy.select("id", row.alias("copy"), none.alias("source")).unionByName(source.select("id", none.alias("copy"), row.alias("source")))
    paired = both.groupBy("id").agg(F.max("copy").alias("copy"), F.max("source").alias("source"))
    differs = [F.when(~F.col(f"copy.{c}").eqNullSafe(F.col(f"source.{c}")), F.lit(c)) for c in sorted(columns[1:])]
    kind = F.when(F.col("source").isNull(), "deleted").when(F.col("copy").isNull(), "missing").otherwise("stale")
    names = F.when(kind == "stale", F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    return paired.select("id", kind.alias("difference"), names.alias("stale_columns")).where((F.col("difference") != "stale") | (F.size("stale_columns") > 0))


def cdc_polling_audit(spark: SparkSession, root: str) -> DataFrame:
    """Customers for whom a copy kept by polling every ten seconds differs from the source table, and how."""
    changes = materialize(unwrap(table_changes(spark, root, "person"), ch.PERSON_IMAGE, also=["source_ts_ms"]), "person-changes")
    return differences(polled_copy(changes, PERSON_COLS), current_table(changes, PERSON_COLS), PERSON_COLS)
