"""Trees in which every node names its parent: the root and depth of each node, in few passes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftline.operators.materialize import discard, materialize


def tree_roots(nodes: DataFrame) -> DataFrame:
    """``id``, ``root`` and ``depth`` (steps to the root) for every row of ``nodes`` (id, parent; one row per id).

    A node without a parent is a root; every other parent must be an id. Where parents run in a
    circle, the least id on it is the root of all nodes that lead there, and their depth is null.
    Each pass doubles the steps that a node looks ahead, so the passes grow with the logarithm of
    the depth. A parent with very many children is left to Spark's handling of skewed joins.
    """
    is_root = F.col("parent").isNull()
    state = materialize(nodes.select("id", F.coalesce("parent", "id").alias("to"), F.when(is_root, 0).otherwise(1).cast("long").alias("steps"),
                                     F.col("id").alias("least"), is_root.alias("done")), "trees")
    ahead = 1
    while ahead < (left := state.where("not done").count()):
        target = state.select(F.col("id").alias("to"), F.col("to").alias("next"), F.col("steps").alias("more"), F.col("least").alias("other"), F.col("done").alias("ends"))
        moved = state.where("not done").join(target, "to").select(
            "id", F.col("next").alias("to"), (F.col("steps") + F.col("more")).alias("steps"), F.least("least", "other").alias("least"), F.col("ends").alias("done"))
        after = materialize(state.where("done").unionByName(moved), "trees")
        discard(state)
        state, ahead = after, 2 * ahead
    done = state.where("done").select("id", F.col("to").alias("root"), F.col("steps").alias("depth"))
    if not left:
        return done
    # No path of the nodes left is longer than what they have looked over. Those that reach a root do so in one more
    # step; the others now point into their circle, and the least id seen from there is that of the whole circle.
    target = state.select(F.col("id").alias("to"), F.col("to").alias("next"), F.col("steps").alias("more"), "least", "done")
    ended = state.where("not done").select("id", "to", "steps").join(target, "to").select(
        "id", F.when(F.col("done"), F.col("next")).otherwise(F.col("least")).alias("root"), F.when(F.col("done"), F.col("steps") + F.col("more")).alias("depth"))
    return done.unionByName(ended)


def greatest_below(wanted: DataFrame, known: DataFrame, column: str) -> DataFrame:
    """Each value of ``wanted`` with ``below``, the greatest value of ``known`` that is smaller; null if there is none.

    Both tables hold distinct values of ``column`` and share none. They are sorted once, by ranges;
    from one range to the next only its greatest known value is passed on.
    """
    both = known.select(column, F.lit(True).alias("known")).unionByName(wanted.select(column, F.lit(False).alias("known")))
    ranges = materialize(both.repartitionByRange(column).select("*", F.spark_partition_id().alias("range")), "ranges")
    value = F.when(F.col("known"), F.col(column))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    tops = ranges.groupBy("range").agg(F.max(value).alias("top")).select("range", F.max("top").over(earlier).alias("carried"))
    inside = Window.partitionBy("range").orderBy(column)
    found = ranges.withColumn("below", F.last(value, ignorenulls=True).over(inside)).where("not known")
    return found.join(tops, "range").select(column, F.coalesce("below", "carried").alias("below"))
