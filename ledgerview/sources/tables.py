"""Readers for the shipping-priority tables and their change logs.

Two kinds of input share one vocabulary:

* plain tables (``customer``, ``orders``, ``lineitem``) where every row is an insert;
* typed change logs (``cust_log``, ``order_log``, ``line_log``) with ``event_id``,
  ``seq`` (commit number) and ``op`` (``INSERT``/``DELETE``; null means insert).

A row *identity* is the set of columns that names a row; other columns are
attributes. Deletes repeat the identity of the row they remove.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CUSTOMER_IDENTITY = ("c_custkey", "c_mktsegment")
ORDER_IDENTITY = ("o_orderkey", "o_custkey", "o_orderdate", "o_shippriority")
LINE_IDENTITY = ("l_orderkey", "l_linenumber", "l_extendedprice", "l_discount", "l_shipdate")
GROUP_KEY = ("l_orderkey", "o_orderdate", "o_shippriority")

LOG_NAMES = ("cust_log", "order_log", "line_log")
IDENTITY_OF_LOG = {"cust_log": CUSTOMER_IDENTITY, "order_log": ORDER_IDENTITY, "line_log": LINE_IDENTITY}
SNAPSHOT_OF_LOG = {"cust_log": "customer", "order_log": "orders", "line_log": "lineitem"}

CUSTOMER_ATTRIBUTES = ("c_name", "c_address", "c_nationkey", "c_phone", "c_acctbal", "c_comment")
ORDER_ATTRIBUTES = ("o_orderstatus", "o_totalprice", "o_orderpriority", "o_clerk", "o_comment")
LINE_ATTRIBUTES = (
    "l_partkey", "l_suppkey", "l_quantity", "l_tax", "l_returnflag", "l_linestatus",
    "l_commitdate", "l_receiptdate", "l_shipinstruct", "l_shipmode", "l_comment",
)
ATTRIBUTES_OF_LOG = {"cust_log": CUSTOMER_ATTRIBUTES, "order_log": ORDER_ATTRIBUTES, "line_log": LINE_ATTRIBUTES}

DEFAULT_SEGMENT = "BUILDING"
DEFAULT_CUTOFF = "1995-03-15"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class ChangeLogs:
    """The three change logs of the view, as DataFrames."""

    customers: DataFrame
    orders: DataFrame
    lines: DataFrame

    def by_name(self, log: str) -> DataFrame:
        return {"cust_log": self.customers, "order_log": self.orders, "line_log": self.lines}[log]


def read_change_logs(spark: SparkSession, data_dir: str) -> ChangeLogs:
    return ChangeLogs(
        read_table(spark, data_dir, "cust_log"),
        read_table(spark, data_dir, "order_log"),
        read_table(spark, data_dir, "line_log"),
    )


def cutoff_date(cutoff: str) -> Column:
    return F.lit(cutoff).cast("date")


def customers_from_table(customer: DataFrame) -> DataFrame:
    """Adapt the shared ``customer`` table to the log's identity columns."""
    return customer.select(F.col("c_custkey").cast("bigint"), F.col("c_mktsegment").cast("string"))


def orders_from_table(orders: DataFrame) -> DataFrame:
    """Adapt the shared ``orders`` table: date part of the timestamp, ship priority 0."""
    return orders.select(
        F.col("o_orderkey").cast("bigint"),
        F.col("o_custkey").cast("bigint"),
        F.to_date("o_orderdate").alias("o_orderdate"),
        F.lit(0).cast("int").alias("o_shippriority"),
    )


def lines_from_table(lineitem: DataFrame) -> DataFrame:
    """Adapt the shared ``lineitem`` table: exact cents for money, date part of the ship time."""
    return lineitem.select(
        F.col("l_orderkey").cast("bigint"),
        F.col("l_linenumber").cast("int"),
        F.col("l_extendedprice").cast("decimal(15,2)").alias("l_extendedprice"),
        F.col("l_discount").cast("decimal(15,2)").alias("l_discount"),
        F.to_date("l_shipdate").alias("l_shipdate"),
    )
