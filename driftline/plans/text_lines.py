"""Text recipes: count the lines that contain each of several strings, in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.sources.tables import read_table


def count_matching_lines(texts: DataFrame, text_col: str, needles: Sequence[str]) -> DataFrame:
    """``(needle, lines)``: lines (split on LF, a trailing CR kept) containing each needle.

    Each text is split once and every needle is counted over the same array in a single
    aggregation; no per-line rows are materialized.
    """
    lines = F.split(F.col(text_col), "\n", -1)

    def containing(needle: str):
        return lambda ln: ln.contains(F.lit(needle))

    sums = [F.sum(F.size(F.filter(lines, containing(n)))).alias(f"_n{i}") for i, n in enumerate(needles)]
    totals = texts.where(F.col(text_col).isNotNull()).agg(*sums)
    pairs = F.array(*[F.struct(F.lit(n).alias("needle"), F.coalesce(F.col(f"_n{i}"), F.lit(0)).cast("bigint").alias("lines"))
                      for i, n in enumerate(needles)])
    return totals.select(F.inline(pairs))


def matching_line_count(spark: SparkSession, root: str, strings: Sequence[str] = ("a", "b")) -> DataFrame:
    """Lines of all documents containing each string."""
    return count_matching_lines(read_table(spark, root, "documents"), "text", list(strings))
