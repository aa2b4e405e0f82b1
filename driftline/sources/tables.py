"""Landed tables: one Parquet dataset per table below a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` (``<root>/<name>.parquet``).

    Columns are pruned and filters pushed to the scan by Catalyst from the later plan.
    JSON texts in these tables may repeat a member name, which is valid.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
