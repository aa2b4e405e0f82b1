"""TPC-H style lake queries: the shipping-priority revenue query and its pairing with a small table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.sources.tables import read_table

Q3_DATE = dt.datetime(1995, 3, 15)


def _ts(c: str):
    return F.col(c).cast("timestamp")


def tpch_q3_revenue(spark: SparkSession, root: str, segment: str = "BUILDING", limit: int = 10) -> DataFrame:
    """Revenue of the ten most valuable unshipped orders of one market segment.

    Filters reach the three scans; Catalyst orders the joins and plans the top-k as a
    TakeOrderedAndProject, so only ``limit`` rows per task are kept before the final merge.
    """
    # Order and ship dates are wall-clock values; compare them as such, in any session zone.
    at = F.lit(Q3_DATE.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    customer = read_table(spark, root, "customer").where(F.col("c_mktsegment") == F.lit(segment)).select("c_custkey")
    orders = read_table(spark, root, "orders").where(F.col("o_orderdate").cast("timestamp_ntz") < at).select(
        "o_orderkey", "o_custkey", _ts("o_orderdate").alias("o_orderdate"), "o_orderpriority")
    lineitem = read_table(spark, root, "lineitem").where(F.col("l_shipdate").cast("timestamp_ntz") > at).select(
        "l_orderkey", "l_extendedprice", "l_discount")
    joined = customer.join(orders, customer.c_custkey == orders.o_custkey).join(lineitem, F.col("l_orderkey") == F.col("o_orderkey"))
    revenue = joined.groupBy("l_orderkey", "o_orderdate", "o_orderpriority").agg(
        F.sum(F.col("l_extendedprice") * (F.lit(1) - F.col("l_discount"))).alias("revenue")
    )
    return revenue.orderBy(F.col("revenue").desc(), "o_orderdate", "l_orderkey").limit(limit).select(
        "l_orderkey", "revenue", "o_orderdate", "o_orderpriority"
    )


def q3_cross_regions(spark: SparkSession, root: str) -> DataFrame:
    """Every shipping-priority row paired with every region row. The top-k side holds at most
    ten rows by construction, so it is the side that is broadcast."""
    top = tpch_q3_revenue(spark, root)
    region = read_table(spark, root, "region").select("r_regionkey", "r_name")
    return region.crossJoin(F.broadcast(top)).select(
        "l_orderkey", "revenue", "o_orderdate", "o_orderpriority", "r_regionkey", "r_name"
    )
