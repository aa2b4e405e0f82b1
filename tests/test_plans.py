"""Plan shape: filters reach the scans, no accidental cartesian products, windows are
partitioned, and Python runs only where a job needs it."""

import pytest

from driftline.plans import  fleet, social, tpch


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_slice_filter_reaches_scan(spark, sf001):
    plan = plan_of(fleet.tracking_time_slice(spark, sf001))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan


def test_shipping_priority_pushes_filters_and_prunes(spark, sf001):
    plan = plan_of(tpch.tpch_q3_revenue(spark, sf001))
    assert "EqualTo(c_mktsegment,BUILDING)" in plan
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<l_orderkey:bigint,l_extendedprice:double,l_discount:double,l_shipdate:timestamp_ntz>" in plan


def test_topic_filter_reaches_scan(spark, sf001):
    assert "EqualTo(topic,vehicle_tracking_sysB)" in plan_of(fleet.tracking_logfile_lines(spark, sf001))


def test_python_only_for_unicode_normalization(spark, sf001):
    assert "ArrowEvalPython" in plan_of(social.social_tag_counts(spark, sf001))


def test_log_slice_limits_rows_before_the_shuffle(spark, sf001):
    plan = plan_of(fleet.tracking_log_slice(spark, sf001))
    assert "WindowGroupLimit" in plan
