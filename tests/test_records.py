"""The custom per-record step keeps failures as data."""

from pyspark.sql.types import LongType, StructField, StructType

from driftline.operators.records import map_records


def test_map_records_routes_failures(spark):
    df = spark.createDataFrame([("4",), ("x",), (None,)], "raw string")

    def doubled(rec):
        return {"value": int(rec["raw"]) * 2}

    out = {r.raw: (r.value, r.error) for r in map_records(df, doubled, StructType([StructField("value", LongType())])).collect()}
    assert out["4"] == (8, None)
    assert out["x"][0] is None and out["x"][1].startswith("ValueError")
    assert out[None][0] is None and out[None][1].startswith("TypeError")
