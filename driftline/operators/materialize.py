"""Materialize an intermediate result once, as a table in the shared work folder.

Two-pass operators (the per-key sequences, which read their input once for summaries and
once for the rows) would otherwise recompute an expensive input, such as decoded log
records, in every branch of the plan. Writing it once also cuts the lineage, so a lost
executor does not replay the whole decode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from driftline.session import new_work_dir


_MADE: set[str] = set()


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared work folder and read it back."""
    if df.isStreaming:
        return df
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    _MADE.add(df.sparkSession._jvm.org.apache.hadoop.fs.Path(path).toUri().getPath())
    return df.sparkSession.read.parquet(path)


def discard(df: DataFrame) -> None:
    """Delete the files of a table that ``materialize`` wrote in this run, once nothing reads it any more. Other tables stay."""
    spark = df.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(df.inputFiles()[0]).getParent()
    if folder.toUri().getPath() in _MADE:
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        _MADE.remove(folder.toUri().getPath())
