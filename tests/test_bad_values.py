"""Values that are almost right are read as missing, and none of them ends a job."""

import pytest
from pyspark.sql import functions as F

from driftline.functions.geo import outer_ring
from driftline.functions.json import integral, numeric, object_members, parsed_object
from driftline.sources.landed import _stored_bound


def test_only_plain_numbers_are_numbers(spark):
    rows = [("41.5", 41.5), (" -7 ", -7.0), ("1e3", 1000.0), (".5", 0.5), ("41.5f", None), ("12d", None), ("NaN", None), ("Infinity", None), ("", None), (None, None)]
    got = spark.createDataFrame(rows, "text string, want double").select("want", numeric(F.col("text")).alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_an_integer_with_a_line_end_is_none(spark):
    got = spark.createDataFrame([("12",), ("12\r",), ("12\n",)], "t string").select(integral(F.col("t")).alias("v")).collect()
    assert [r.v for r in got] == [12, None, None]


def test_polygon_with_line_breaks_at_its_ends(spark):
    table = spark.createDataFrame([("POLYGON((\n\t1 1, 1 2,\n2 2, 1 1\n))",)], "wkt string")
    assert len(table.select(outer_ring(F.col("wkt")).alias("r")).first().r) == 4


def test_a_damaged_bound_is_an_error_and_a_missing_one_a_first_run(spark, tmp_path):
    assert _stored_bound(spark, str(tmp_path / "none")) is None
    (tmp_path / "bound").mkdir()
    (tmp_path / "bound" / "part.json").write_text("not json")
    with pytest.raises(Exception):
        _stored_bound(spark, str(tmp_path / "bound"))


def test_only_a_whole_json_object_is_an_object(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    good = ['{"a":1}', '\n\t {"a":1}\r\n', '{"a":1,"a":1}']
    bad = ['{"a":1} xyz', '{"a":1},{"a":1}', '{"a":1}] x', '{"a":1}}', '{"a":', '[{"a":1}]', '"{"', "5", "null", "", None]
    table = spark.createDataFrame([(t, t in good) for t in good + bad], "text string, good boolean")
    variant = F.try_variant_get(parsed_object(F.col("text")), "$.a", "string")
    for r in table.select("*", variant.alias("v"), object_members(F.col("text"))["a"].alias("m")).collect():
        assert (r.v, r.m) == (("1", "1") if r.good else (None, None)), r.text
