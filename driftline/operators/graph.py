"""A property graph as two DataFrames: labelled nodes and typed edges, with one-hop matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nodes(df: DataFrame, id_col: str, label: str, props: Sequence[str]) -> DataFrame:
    """Node rows ``(id, labels, props)`` with one label."""
    return df.select(
        F.col(id_col).alias("id"), F.array(F.lit(label)).alias("labels"),
        F.struct(*[F.col(p) for p in props]).alias("props") if props else F.struct(F.lit(None).alias("_")).alias("props"),
    )


def edges_from_pairs(rows: DataFrame, src_col: str, dst_col: str, edge_type: str, src_nodes: DataFrame,
                     dst_nodes: DataFrame) -> DataFrame:
    """One typed edge per distinct (src, dst) pair whose end nodes exist, with the number of
    rows behind it as ``records`` (the pairs are counted with a partial aggregation)."""
    pairs = rows.where(F.col(src_col).isNotNull() & F.col(dst_col).isNotNull()).groupBy(
        F.col(src_col).alias("src"), F.col(dst_col).alias("dst")
    ).agg(F.count(F.lit(1)).alias("records"))
    pairs = pairs.join(src_nodes.select(F.col("id").alias("src")), "src", "left_semi")
    pairs = pairs.join(dst_nodes.select(F.col("id").alias("dst")), "dst", "left_semi")
    return pairs.select("src", "dst", F.lit(edge_type).alias("type"), "records")


def match_one_hop(src_nodes: DataFrame, edges: DataFrame, dst_nodes: DataFrame, src_label: str, edge_type: str,
                  dst_label: str) -> DataFrame:
    """``MATCH (s:src_label)-[e:edge_type]->(d:dst_label)``: one row per matching edge."""
    s = src_nodes.where(F.array_contains("labels", src_label)).select(F.col("id").alias("src"), F.col("props").alias("src_props"))
    d = dst_nodes.where(F.array_contains("labels", dst_label)).select(F.col("id").alias("dst"), F.col("props").alias("dst_props"))
    e = edges.where(F.col("type") == F.lit(edge_type))
    return e.join(s, "src").join(d, "dst")
