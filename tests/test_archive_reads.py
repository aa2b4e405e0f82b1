"""An archive job evaluates its input once, however often it writes from it."""

import pytest
from pyspark.sql import functions as F

from driftline.plans import fleet
from driftline.session import new_work_dir


@pytest.mark.parametrize("job", ["fleet_hourly_archive", "archive_table_register"])
def test_rows_are_decoded_once(spark, monkeypatch, job):
    seen = spark.sparkContext.accumulator(0)

    def count(event_type):
        seen.add(1)
        return event_type

    rows = spark.range(50).select(F.timestamp_seconds(1761350400 + 3600 * F.col("id")).alias("event_time"), F.col("id").cast("string").alias("event_type"))
    counted = rows.withColumn("event_type", F.udf(count, "string").asNondeterministic()("event_type"))
    monkeypatch.setattr(fleet, "refined", lambda *_: counted)
    summary = getattr(fleet, job)(spark, "", new_work_dir(spark, "test_" + job))
    assert summary.agg(F.sum("records")).first()[0] == 50
    assert seen.value == 50
