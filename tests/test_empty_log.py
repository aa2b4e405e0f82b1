"""Jobs that write and read back their output, on a log without records; and post times that are no dates."""

import pytest

from driftline.plans import fleet, social

POST = ('{{"did":{did},"time_us":5,"kind":"commit","commit":{{"operation":"create","collection":"app.bsky.feed.post","rkey":"r",'
        '"record":{{"text":"made up","createdAt":"{at}"}}}}}}')


@pytest.fixture
def empty(spark, tmp_path):
    schema = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "tracking_records.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("job", [fleet.fleet_hourly_archive, fleet.archive_table_register, fleet.fleet_position_points, fleet.fleet_kv_snapshot])
def test_empty_log_gives_no_rows(spark, empty, job):
    assert job(spark, empty).count() == 0


def test_posts_need_a_whole_time_and_documents_an_id(spark, tmp_path):
    values = [POST.format(did='"a"', at="10:15"), POST.format(did='"b"', at="2025-10-24T02:01:37.998Z"), POST.format(did="null", at="")]
    spark.createDataFrame([(v,) for v in values], "value string").selectExpr("timestamp'2025-10-24' as capture_time", "value").write.parquet(
        str(tmp_path / "social_feed.parquet"))
    assert sorted((r.did or "", r.created_at is not None) for r in social.social_post_extract(spark, str(tmp_path)).collect()) == [("", False), ("a", False), ("b", True)]
    assert sorted(r.doc_id for r in social.social_search_documents(spark, str(tmp_path)).collect()) == [f"at://{d}/app.bsky.feed.post/r" for d in "ab"]
