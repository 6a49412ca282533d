"""Helpers for tests: build small change logs and compare DataFrames with DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
from pyspark.sql import DataFrame, SparkSession

from ledgerview.sources.tables import ChangeLogs

D = decimal.Decimal

CUST_SCHEMA = "event_id bigint, seq bigint, op string, c_custkey bigint, c_mktsegment string"
ORDER_SCHEMA = "event_id bigint, seq bigint, op string, o_orderkey bigint, o_custkey bigint, o_orderdate date, o_shippriority int"
LINE_SCHEMA = (
    "event_id bigint, seq bigint, op string, l_orderkey bigint, l_linenumber int, "
    "l_extendedprice decimal(15,2), l_discount decimal(15,2), l_shipdate date"
)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def build_logs(spark: SparkSession, events: list[tuple]) -> ChangeLogs:
    """``events``: (seq, op, table, row) with table 'c', 'o' or 'l'; event ids follow list order."""
    rows = {"c": [], "o": [], "l": []}
    for event_id, (seq, op, table, row) in enumerate(events, start=1):
        rows[table].append((event_id, seq, op, *row))
    return ChangeLogs(
        spark.createDataFrame(rows["c"], CUST_SCHEMA),
        spark.createDataFrame(rows["o"], ORDER_SCHEMA),
        spark.createDataFrame(rows["l"], LINE_SCHEMA),
    )


def normalize(value):
    if isinstance(value, decimal.Decimal):
        return format(value.quantize(D("0.01")), "f")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def rows(df: DataFrame, columns: list[str] | None = None) -> list[tuple]:
    columns = columns or df.columns
    return sorted((tuple(normalize(r[c]) for c in columns) for r in df.collect()), key=repr)


def duckdb_rows(data_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}')")
    rel = con.sql(sql)
    records = [dict(zip(rel.columns, r)) for r in rel.fetchall()]
    return sorted((tuple(normalize(r[c]) for c in columns) for r in records), key=repr)
