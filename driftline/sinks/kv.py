"""Key-value snapshots: one hash of text fields per store key, stored in buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.operators.materialize import materialize

NO_FIELDS = "map<string,string>"


def decimal_text(number: Column) -> Column:
    """A double as its shortest decimal text without an exponent, such as 0.0005; beyond 18 digits before the point as Spark writes it."""
    text = number.cast("string")
    plain = F.regexp_replace(F.format_number(text.try_cast("decimal(38,20)"), 20), ",", "")
    return F.when(text.contains("E"), F.coalesce(F.regexp_replace(plain, r"(\.\d*?\d)0*$", "$1"), text)).otherwise(text)


def text_fields(pairs: Sequence[tuple[str, Column]]) -> Column:
    """A ``map<string,string>`` of field name to the value as text, leaving out null values."""
    flat: list[Column] = []
    for name, value in pairs:
        flat += [F.lit(name), value.cast("string")]
    return F.map_filter(F.create_map(*flat), lambda k, v: v.isNotNull())


def merge_snapshot(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply updates to stored hashes: fields in an update overwrite the stored ones, other
    stored fields stay, and new store keys are added (as a hash-set command does). ``changed`` tells which rows differ now."""
    s = stored.select("store_key", F.col("fields").alias("_old"))
    u = updates.select("store_key", F.col("fields").alias("_new"))
    old, new = (F.coalesce(c, F.create_map().cast(NO_FIELDS)) for c in ("_old", "_new"))
    joined = s.join(u, "store_key", "full_outer")
    kept = F.map_filter(old, lambda k, v: ~F.map_contains_key(new, k))
    differs = F.col("_old").isNull() | F.exists(F.map_entries(new), lambda e: ~F.try_element_at(old, e["key"]).eqNullSafe(e["value"]))
    return joined.select("store_key", F.map_concat(kept, new).alias("fields"), differs.alias("changed"))


def read_snapshot(spark, path: str) -> DataFrame | None:
    """The stored hashes with their ``bucket``; None before the first update."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def update_snapshot(updates: DataFrame, path: str, buckets: int = 64) -> None:
    """Apply updates to the hashes stored at ``path``. Store keys are dealt out to ``buckets`` folders, and only
    those in which a hash changes are written again. The number of buckets stays as it was at the first update."""
    spark = updates.sparkSession
    stored = read_snapshot(spark, path)
    stored = updates.where("false") if stored is None else stored
    bucket = F.pmod(F.xxhash64("store_key"), F.lit(buckets)).cast("int")
    merged = materialize(merge_snapshot(stored, updates).withColumn("bucket", bucket), "snapshot")
    touched = [r[0] for r in merged.where("changed").select("bucket").distinct().collect()]
    if touched:
        merged.where(F.col("bucket").isin(touched)).drop("changed").repartition("bucket").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)
