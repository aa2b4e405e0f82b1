"""Comparing the members of a group with each other when a group may be very large."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meeting_places(rows: DataFrame, counted: DataFrame, keys: list[str], member: str, size: int) -> DataFrame:
    """``rows`` with a column ``place`` such that any two rows with equal ``keys`` share a place.

    A group of which ``counted`` has more than ``size`` rows is cut into blocks of about that
    size by a hash of ``member``, and each pair of blocks is a place of its own; its rows are
    repeated once per block. All other rows come once.
    """
    large = counted.groupBy(*keys).count().where(F.col("count") > size).select(*keys, F.ceil(F.col("count") / size).cast("int").alias("_blocks"))
    split = rows.join(large, keys, "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
    split = split.withColumn("_own", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
    split = split.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    place = F.xxhash64(*keys, F.least("_own", "_other"), F.greatest("_own", "_other"))
    return split.withColumn("place", place).drop("_blocks", "_own", "_other")


def whole_groups(batches: Iterator[pd.DataFrame], key: str, rows: int = 5_000) -> Iterator[pd.DataFrame]:
    """Cut sorted batches anew into frames of about ``rows`` rows in which every group of ``key`` is whole."""
    rest = None
    for b in batches:
        for at in range(0, len(b), rows):
            part = b.iloc[at : at + rows]
            rest = part if rest is None else pd.concat([rest, part], ignore_index=True)
            last = rest[key].searchsorted(rest[key].iloc[-1])
            if last:
                yield rest.iloc[:last].reset_index(drop=True)
                rest = rest.iloc[last:]
    if rest is not None and len(rest):
        yield rest.reset_index(drop=True)


def by_size(batches: Iterator[pd.DataFrame], chars: int = 2_000_000) -> Iterator[pd.DataFrame]:
    """Cut batches into frames of about ``chars`` characters of ``text``, which bounds what a task derives from them at once."""
    for b in batches:
        part = b.text.str.len().cumsum() // chars
        for _, rows in b.groupby(part.to_numpy()):
            yield rows
