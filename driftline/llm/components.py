"""Connected components of links, on the cluster and within one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.operators.materialize import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id reachable, for every id in ``links`` (a, b: long).

    Alternates two steps until nothing changes: every node ties its larger neighbours, then
    its smaller ones, to the smallest neighbour it knows. The number of links never grows,
    and the rounds are few: they grow with the logarithm of the longest chain.
    """
    both = lambda e: e.select("a", "b").unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def tie(pairs: DataFrame, larger: bool) -> DataFrame:
        """``pairs`` (a, b): tie each b, and a itself when it looks down, to the smallest of a and its b."""
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        tied = pairs.join(least, "a")
        tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if larger else (
            tied.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b"))))
        return tied.where("a != b").distinct()

    state = lambda e: tuple(e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = state(links)
    while before[0]:
        links = materialize(tie(tie(both(links), larger=True), larger=False), "links")
        now = state(links)
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For ``n`` items linked by the index pairs ``a``, ``b``: the smallest index in each item's component."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = new[new]
        if (new == root).all():
            return root
        root = new
