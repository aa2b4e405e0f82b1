"""Links between embeddings of high cosine, by an epsilon grid order join.

Unit vectors with a high cosine lie within a small distance epsilon. The vectors are sorted by
the epsilon-wide grid cells of their leading principal components and cut into blocks. Each task
reads two long intervals of this order from the stored blocks and compares those pairs of blocks
whose bounds come within epsilon. No vector is shuffled for that, however many pairs there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.operators.materialize import materialize
from driftline.session import ship_package
from driftline.sources.tables import read_table

from .components import connected_components, roots
from .vectors import sample_of, unit_rows, usable

SAMPLE = 4_000
BLOCK = 2_048
LEADING = 6


def _blocks(vectors: DataFrame, axes: np.ndarray, epsilon: float) -> DataFrame:
    """Blocks of up to ``BLOCK`` vectors in grid order: node (its place in the order), ids, copies, data, low, high."""

    @F.pandas_udf("array<double>")
    def leading(rows: pd.Series) -> pd.Series:
        return pd.Series(list(unit_rows(rows) @ axes), dtype=object)

    kind = "f4" if "float" in dict(vectors.dtypes)["embedding"] else "f8"

    def cut(batches):
        part, n, held = TaskContext.get().partitionId(), 0, None
        for b in [*batches, None]:
            held = b if held is None else held if b is None else pd.concat([held, b])
            while held is not None and len(held) and (len(held) >= BLOCK or b is None):
                rows, held = held.iloc[:BLOCK], held.iloc[BLOCK:]
                at = np.stack(rows["at"])
                yield pd.DataFrame({"node": [part << 20 | n], "ids": [rows.vec_id.to_numpy()], "copies": [rows.copies.to_numpy()],
                                    "data": [np.stack(rows.embedding).astype(kind).tobytes()], "low": [at.min(0)], "high": [at.max(0)]})
                n += 1

    cell = F.transform("at", lambda x: F.floor(x / epsilon))
    placed = vectors.withColumn("at", leading("embedding")).withColumn("cell", cell)
    parts = 1 + vectors.count() // (4 * BLOCK)
    ordered = placed.repartitionByRange(parts, "cell", "vec_id").sortWithinPartitions("cell", "vec_id")
    return materialize(ordered.mapInPandas(cut, "node long, ids array<long>, copies array<long>, data binary, low array<double>, high array<double>"), "grid-blocks")


def _near_pairs(blocks: DataFrame, epsilon: float) -> DataFrame:
    """Pairs of blocks (a_node <= b_node) whose bounds come within ``epsilon``, each with the columns of both."""
    side = lambda s: blocks.select(*[F.col(c).alias(f"{s}_{c}") for c in blocks.columns]).hint("shuffle_replicate_nl")
    apart = [F.greatest(F.col("a_low")[i] - F.col("b_high")[i], F.col("b_low")[i] - F.col("a_high")[i], F.lit(0.0)) for i in range(LEADING)]
    near = (F.col("a_node") <= F.col("b_node")) & (sum(x * x for x in apart) <= epsilon**2)
    return side("a").join(side("b"), near).drop("a_low", "a_high", "b_low", "b_high")


def _linked(x: np.ndarray, y: np.ndarray, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``x`` and ``y`` (unit rows) of the pairs with at least this cosine in double precision."""
    # Single precision is off by far less than a thousandth; what it leaves is looked at again.
    i, j = np.nonzero(x.astype(np.float32) @ y.astype(np.float32).T >= least_cosine - 1e-3)
    if len(i) > len(x) * len(y) // 64:
        return np.nonzero(x @ y.T >= least_cosine)
    near = np.einsum("ij,ij->i", x[i], y[j]) >= least_cosine
    return i[near], j[near]


def linked_vectors(vectors: DataFrame, least_cosine: float = 0.9) -> DataFrame:
    """For each of ``vectors`` (vec_id, embedding): n_links, component_id and whether it is the one kept.

    Two vectors link if their cosine in double precision is at least ``least_cosine``. Equal
    vectors are compared once and counted as often as they occur. A vector without a direction
    links with nothing. Rows without an id are left out.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.where("vec_id is not null").select("vec_id", "embedding")
    distinct = materialize(vectors.where(usable(F.col("embedding"))).groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    sample = sample_of(distinct, SAMPLE)
    if not len(sample):
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    axes = np.linalg.eigh(np.cov(sample.T) if len(sample) > 1 else np.eye(sample.shape[1]))[1][:, ::-1][:, :LEADING]
    axes = np.pad(axes, ((0, 0), (0, LEADING - axes.shape[1])))
    epsilon = float(np.sqrt(2 - 2 * least_cosine)) + 1e-9

    kind = "f4" if "float" in dict(vectors.dtypes)["embedding"] else "f8"

    def compare(batches):
        for r in (r for b in batches for r in b.itertuples()):
            x, y = (unit_rows(np.frombuffer(d, kind).reshape(len(i), -1)) for d, i in ((r.a_data, r.a_ids), (r.b_data, r.b_ids)))
            i, j = _linked(x, y, least_cosine)
            ids, copies = r.a_ids, r.a_copies
            if r.a_node == r.b_node:
                i, j = i[i < j], j[i < j]
            else:
                ids, copies, j = np.concatenate([ids, r.b_ids]), np.concatenate([copies, r.b_copies]), j + len(x)
            links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
            linked = np.flatnonzero(links)
            yield pd.DataFrame({"vec_id": ids[linked], "links": links[linked].astype(np.int64), "root": ids[roots(len(ids), i, j)[linked]]})

    pairs = _near_pairs(_blocks(distinct, axes, epsilon), epsilon)
    found = materialize(pairs.mapInPandas(compare, "vec_id long, links long, root long"), "vector-links")
    parts = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    of_distinct = (distinct.join(found.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left").join(parts.withColumnRenamed("id", "vec_id"), "vec_id", "left")
                   .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component_id", "vec_id").alias("part")))
    out = vectors.join(of_distinct, "embedding", "left").select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("part", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's number of near duplicates and its group."""
    return linked_vectors(read_table(spark, root, "embeddings"))
