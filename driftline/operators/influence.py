"""Influence in a graph of who follows whom, found by repeated passes until no value changes any more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.operators.materialize import discard, materialize

#: Links that a task reads for one account in a pass; an account with more is divided among several tasks.
LINKS_TOGETHER = 100_000


def influence(links: DataFrame, damping: float = 0.85, tolerance: float = 0.0005, links_together: int = LINKS_TOGETHER) -> DataFrame:
    """``account``, ``followers``, ``follows`` and ``influence`` of every account in ``links`` (src follows dst, each pair once).

    Influence is 1 - damping plus damping times the sum, over the followers, of their influence divided
    by the number of accounts they follow. If no value changes by more than tolerance * (1 - damping) in a
    pass, all values lie within about ``tolerance`` (relative) of the solution: scaled up or down by that
    much, they would move back towards it in the next pass.
    """
    base = 1 - damping
    ends = links.select(F.col("src").alias("account"), F.lit(1).alias("follows"), F.lit(0).alias("followers")).unionByName(
        links.select(F.col("dst").alias("account"), F.lit(0).alias("follows"), F.lit(1).alias("followers")))
    accounts = ends.groupBy("account").agg(F.sum("followers").alias("followers"), F.sum("follows").alias("follows"))
    parts = F.greatest(F.lit(1), F.ceil(F.col("follows") / links_together)).cast("int")
    scores = materialize(accounts.select("*", parts.alias("parts"), F.lit(1.0).alias("influence"), F.lit(None).cast("double").alias("before")), "influence")
    # Links lie with their source, those of a busy source in several parts; every pass reuses this placement.
    placed = links.join(scores.select(F.col("account").alias("src"), "parts"), "src").select(
        "src", F.pmod(F.xxhash64("dst"), F.col("parts")).cast("int").alias("part"), "dst").repartition("src", "part").persist()
    try:
        while True:
            given = scores.where("follows > 0").select(
                F.col("account").alias("src"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                (F.lit(damping) * F.col("influence") / F.col("follows")).alias("gain"))
            known = [F.lit(None).cast("long").alias("followers"), F.lit(None).cast("long").alias("follows"), F.lit(None).cast("int").alias("parts")]
            gains = placed.join(given, ["src", "part"]).select(F.col("dst").alias("account"), *known, "gain", F.lit(None).cast("double").alias("before"))
            own = scores.select("account", "followers", "follows", "parts", F.lit(base).alias("gain"), F.col("influence").alias("before"))
            after = materialize(own.unionByName(gains).groupBy("account").agg(
                *[F.max(c).alias(c) for c in ("followers", "follows", "parts")], F.sum("gain").alias("influence"), F.max("before").alias("before")), "influence")
            change = after.agg(F.max(F.abs(F.col("influence") - F.col("before")))).first()[0]
            discard(scores)
            scores = after
            if change is None or change <= tolerance * base:
                return scores.select("account", "followers", "follows", "influence")
    finally:
        placed.unpersist()
