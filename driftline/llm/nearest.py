"""Nearest vectors by cosine, through binary codes indexed by their parts.

Learned rotations turn each vector into a code of sign bits, so that close vectors have codes
within a small Hamming distance. A code is split into bytes, each with its own index. By the
pigeonhole principle, two codes within the search radius agree in at least one byte up to that
byte's share of the radius; probing all byte values that near retrieves every such code. The
vectors themselves then rank what was retrieved.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftline.session import ship_package
from driftline.sources.tables import read_table

from .vectors import sample_of, unit_rows, usable

SAMPLE = 4_000
VECTORS_PER_BLOCK = 10_000
_APART = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256)).astype(np.uint8)


@dataclass(frozen=True)
class Codes:
    """``planes``: a bit per column. ``radius``: the Hamming distance within which neighbours are looked for."""

    planes: np.ndarray
    radius: int

    def of(self, x: np.ndarray) -> np.ndarray:
        return np.packbits(x @ self.planes > 0, axis=1)


def learn_codes(sample: np.ndarray, rotations: int = 2, rounds: int = 30, neighbours: int = 5, kept: float = 0.98) -> Codes:
    """Rotations that move the sample towards the corners of a cube, and the radius that keeps its true neighbours.

    A larger corpus has closer neighbours than its sample, so the radius keeps at least that share there.
    """
    n, d = sample.shape
    rng, planes = np.random.default_rng(7), []
    for _ in range(rotations):
        turn = np.linalg.qr(rng.normal(size=(d, d)))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(sample.T @ np.sign(sample @ turn))
            turn = u @ v
        planes.append(turn)
    codes = Codes(np.concatenate(planes, 1), 0)
    bits = codes.of(sample)
    cosine = sample[:1000] @ sample.T
    cosine[np.arange(len(cosine)), np.arange(len(cosine))] = -2
    near = np.argpartition(-cosine, min(neighbours, n - 1), axis=1)[:, : min(neighbours, n - 1)] if n > 1 else np.zeros((n, 1), int)
    apart = np.bitwise_count(bits[: len(near), None] ^ bits[near]).sum(-1)
    return Codes(codes.planes, int(np.quantile(apart, kept)) + 1)


class CodeIndex:
    """One block of vectors, indexed by every byte of their codes."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, codes: Codes):
        self.ids, self.x, self.codes, self.bits = ids, x, codes, codes.of(x)
        self.order = np.argsort(self.bits, axis=0, kind="stable")
        self.edges = [np.searchsorted(np.sort(c), np.arange(257)) for c in self.bits.T]

    def within_radius(self, code: np.ndarray) -> np.ndarray:
        """Positions of all codes within the radius."""
        parts, spare = len(code), self.codes.radius + 1 - len(code)
        hit = np.zeros(len(self.ids), bool)
        for i, value in enumerate(code):
            share = spare // parts + (i < spare % parts)  # these add up to the radius less the parts, plus one
            for v in np.flatnonzero(_APART[value] <= share) if share >= 0 else ():
                hit[self.order[self.edges[i][v] : self.edges[i][v + 1], i]] = True
            if hit.all():
                break
        found = np.flatnonzero(hit)
        return found[np.bitwise_count(self.bits[found] ^ code).sum(1, dtype=int) <= self.codes.radius]

    def nearest(self, own: int, q: np.ndarray, code: np.ndarray, k: int) -> list[tuple[int, float]]:
        found = self.within_radius(code)
        found = found[self.ids[found] != own]
        if len(found) < k:  # too few codes are near: rank the whole block
            found = np.flatnonzero(self.ids != own)
        cosine = self.x[found] @ q
        best = np.lexsort((self.ids[found], -cosine))[:k]
        return [(int(self.ids[found[i]]), float(cosine[i])) for i in best]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest ``vectors`` (vec_id, embedding) of each of the ``queries``: query_id, rank, vec_id, score.

    Score is the cosine in double precision; ties go to the smaller id, and a query never finds
    its own id. Vectors without a direction take no part. Each block of vectors is indexed in one
    task and sees every query once, a batch at a time.
    """
    ship_package(vectors.sparkSession)
    good = lambda df: df.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select("vec_id", "embedding")
    vectors, queries = good(vectors), good(queries)
    sample = sample_of(vectors, SAMPLE)
    schema = "query_id long, vec_id long, score double"
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    codes, blocks = learn_codes(sample, neighbours=k), 1 + vectors.count() // VECTORS_PER_BLOCK
    stored = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"), "*")
    asking = queries.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"), "*")

    def search(batches):
        block, held, index = None, [], None
        for b in batches:
            for (at, asks), rows in b.groupby(["block", "asks"]):
                if at != block:
                    block, held, index = at, [], None
                if not asks:
                    held.append(rows)
                    continue
                if index is None and held:
                    stored = pd.concat(held)
                    index = CodeIndex(stored.vec_id.to_numpy(), unit_rows(stored.embedding), codes)
                if index:
                    x = unit_rows(rows.embedding)
                    found = [(i, *f) for i, q, c in zip(rows.vec_id, x, codes.of(x), strict=True) for f in index.nearest(i, q, c, k)]
                    yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    found = stored.unionByName(asking).repartition(blocks, "block").sortWithinPartitions("block", "asks").mapInPandas(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_to_every_fiftieth(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of each vector whose id is divisible by 50, among all others."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
