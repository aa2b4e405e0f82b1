"""Reading embeddings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(embedding: Column) -> Column:
    """Whether a vector has a direction: not null, all components finite, not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(embedding, finite) & F.exists(embedding, lambda x: x != 0), F.lit(False))


def unit_rows(rows) -> np.ndarray:
    """Vectors as a matrix of doubles, each divided by its length."""
    x = np.stack([np.asarray(r, np.float64) for r in rows])
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def sample_of(vectors: DataFrame, rows: int) -> np.ndarray:
    """At most ``rows`` of the vectors, chosen by a hash of the id, as unit vectors."""
    found = vectors.select("embedding", F.xxhash64("vec_id").alias("h"), "vec_id").orderBy("h", "vec_id").limit(rows).collect()
    return unit_rows([r.embedding for r in found]) if found else np.empty((0, 0))
