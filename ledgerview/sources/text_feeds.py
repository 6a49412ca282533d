"""Pipe-delimited text change feeds: decode, quarantine, order and export.

A feed is a set of text files (``customer/…``, ``orders/…``, ``lineitem/…``) in the
standard TPC-H layout with an optional trailing ``|`` and an optional op field.
As tables, feeds are ``file_name, line_no, line``. Decoding is pure column
expressions (``split``, regex checks, ``try_cast``), so it stays inside
whole-stage code generation; a line that fails any check goes to quarantine
with its file and line number instead of failing the job.

Decoding rules, per feed (fields are split on ``|`` after dropping empty fields
at the end of the line; an integer is optional sign plus digits and nothing else):

* customer: at least 7 fields, integer key in field 0, segment in field 6 as
  written; with exactly 9 fields the ninth is the op and must be ``INSERT`` or
  ``DELETE``, otherwise the op is ``INSERT``;
* orders: at least 8 fields, integer keys in fields 0 and 1, a calendar date
  ``yyyy-mm-dd`` in field 4 and a 32-bit ship priority in field 7;
* lineitem: at least 11 fields, integer order key (field 0) and line number
  (field 3), exact decimals with at most two decimals in fields 5 and 6 and a
  calendar date in field 10.

For orders and lines the op is ``DELETE`` exactly when the last remaining field
is ``DELETE`` (so a comment that is exactly ``DELETE`` deletes, and ``delete``
inserts).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerview.operators.running import running_totals

FEEDS = ("customer", "orders", "lineitem")
FEED_TABLES = {"customer": "cust_text", "orders": "order_text", "lineitem": "line_text"}

_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]{0,2})?\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

CUSTOMER_COLUMNS = ("c_custkey", "c_mktsegment")
ORDER_COLUMNS = ("o_orderkey", "o_custkey", "o_orderdate", "o_shippriority")
LINE_COLUMNS = ("l_orderkey", "l_linenumber", "l_extendedprice", "l_discount", "l_shipdate")
COLUMNS_OF_FEED = {"customer": CUSTOMER_COLUMNS, "orders": ORDER_COLUMNS, "lineitem": LINE_COLUMNS}


def _fields(line: Column) -> Column:
    """Split on ``|`` after dropping empty fields at the end of the line."""
    trimmed = F.regexp_replace(line, r"\|+\z", "")
    return F.when(trimmed == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(trimmed, r"\|", -1))


def _field(fields: Column, i: int) -> Column:
    return F.try_element_at(fields, F.lit(i + 1))


def _typed(text: Column, pattern: str, type_name: str) -> tuple[Column, Column]:
    value = F.when(text.rlike(pattern), text).try_cast(type_name)
    return value, value.isNotNull()


def _date(text: Column) -> tuple[Column, Column]:
    value = F.when(text.rlike(_DATE), F.try_to_date(text, "yyyy-MM-dd"))
    return value, value.isNotNull()


def _last_is_delete(fields: Column) -> Column:
    return F.coalesce(F.try_element_at(fields, F.lit(-1)) == F.lit("DELETE"), F.lit(False))


def _split(text: DataFrame) -> DataFrame:
    """Add the field array as a column of its own.

    The column is generated, not projected, so that no later filter is rewritten to split the line again.
    """
    return text.select("*", F.explode(F.array(_fields(F.col("line")))).alias("_f"))


def decode_customer(text: DataFrame) -> DataFrame:
    """Adds ``ok`` plus the typed customer columns and ``op`` to each feed line."""
    f = F.col("_f")
    n = F.size(f)
    key, key_ok = _typed(_field(f, 0), _INTEGER, "bigint")
    op_field = _field(f, 8)
    op_ok = (n != 9) | op_field.isin("INSERT", "DELETE")
    ok = (n >= 7) & key_ok & op_ok
    return _split(text).select(
        *text.columns,
        F.coalesce(ok, F.lit(False)).alias("ok"),
        key.alias("c_custkey"),
        _field(f, 6).alias("c_mktsegment"),
        F.when(n == 9, op_field).otherwise(F.lit("INSERT")).alias("op"),
    )


def decode_orders(text: DataFrame) -> DataFrame:
    """Adds ``ok`` plus the typed order identity and ``op`` to each feed line."""
    f = F.col("_f")
    typed = _split(text).select(
        *text.columns,
        F.size(f).alias("_n"),
        _typed(_field(f, 0), _INTEGER, "bigint")[0].alias("o_orderkey"),
        _typed(_field(f, 1), _INTEGER, "bigint")[0].alias("o_custkey"),
        _date(_field(f, 4))[0].alias("o_orderdate"),
        _typed(_field(f, 7), _INTEGER, "int")[0].alias("o_shippriority"),
        F.when(_last_is_delete(f), F.lit("DELETE")).otherwise(F.lit("INSERT")).alias("op"),
    )
    ok = (F.col("_n") >= 8) & F.col("o_orderkey").isNotNull() & F.col("o_custkey").isNotNull() & (
        F.col("o_orderdate").isNotNull() & F.col("o_shippriority").isNotNull()
    )
    return typed.select(
        *text.columns, F.coalesce(ok, F.lit(False)).alias("ok"),
        "o_orderkey", "o_custkey", "o_orderdate", "o_shippriority", "op",
    )


def decode_lineitem(text: DataFrame) -> DataFrame:
    """Adds ``ok`` plus the typed line identity (exact decimals) and ``op`` to each feed line."""
    f = F.col("_f")
    typed = _split(text).select(
        *text.columns,
        F.size(f).alias("_n"),
        _typed(_field(f, 0), _INTEGER, "bigint")[0].alias("l_orderkey"),
        _typed(_field(f, 3), _INTEGER, "int")[0].alias("l_linenumber"),
        _typed(_field(f, 5), _DECIMAL, "decimal(15,2)")[0].alias("l_extendedprice"),
        _typed(_field(f, 6), _DECIMAL, "decimal(15,2)")[0].alias("l_discount"),
        _date(_field(f, 10))[0].alias("l_shipdate"),
        F.when(_last_is_delete(f), F.lit("DELETE")).otherwise(F.lit("INSERT")).alias("op"),
    )
    ok = (F.col("_n") >= 11) & F.col("l_orderkey").isNotNull() & F.col("l_linenumber").isNotNull() & (
        F.col("l_extendedprice").isNotNull() & F.col("l_discount").isNotNull() & F.col("l_shipdate").isNotNull()
    )
    return typed.select(
        *text.columns, F.coalesce(ok, F.lit(False)).alias("ok"),
        "l_orderkey", "l_linenumber", "l_extendedprice", "l_discount", "l_shipdate", "op",
    )


DECODERS = {"customer": decode_customer, "orders": decode_orders, "lineitem": decode_lineitem}


def scan_feed(text: DataFrame, feed: str) -> DataFrame:
    """Typed change events of a feed's well-formed lines: ``file_name, line_no``, identity, ``op``."""
    decoded = DECODERS[feed](text)
    return decoded.where("ok").select("file_name", "line_no", *COLUMNS_OF_FEED[feed], "op")


def quarantine_feed(text: DataFrame, feed: str) -> DataFrame:
    """The lines a feed's decoder rejects, unchanged, with feed, file and line number."""
    decoded = DECODERS[feed](text)
    return decoded.where(~F.col("ok")).select(F.lit(feed).alias("feed"), "file_name", "line_no", "line")


def with_arrival(events: DataFrame) -> DataFrame:
    """Number decoded lines 1, 2, ... in feed order: ``file_name`` (byte-wise), then ``line_no``.

    A global, gap-free numbering computed block-wise (``running_totals`` with no
    key), so it neither funnels the feed through one task nor depends on how the
    files were split for reading.
    """
    ran = running_totals(events, [], ["file_name", "line_no"], {"arrival": F.lit(1).cast("bigint")})
    return ran.withColumn("arrival", F.col("arrival").cast("bigint"))


# ---------------------------------------------------------------- export


def _text(col: str) -> Column:
    """A text field: null becomes empty, ``|`` and line breaks become spaces."""
    return F.coalesce(F.regexp_replace(F.col(col).cast("string"), r"[|\r\n]", " "), F.lit(""))


def _plain(col: str) -> Column:
    return F.coalesce(F.col(col).cast("string"), F.lit(""))


def _money(col: str) -> Column:
    return F.coalesce(F.col(col).cast("decimal(15,2)").cast("string"), F.lit(""))


def _day(col: str) -> Column:
    return F.coalesce(F.date_format(F.to_date(F.col(col)), "yyyy-MM-dd"), F.lit(""))


def _join(*parts: Column) -> Column:
    return F.concat_ws("|", *parts, F.lit(""))


def export_customer(customer: DataFrame) -> DataFrame:
    line = _join(_plain("c_custkey"), _text("c_name"), F.lit(""), _plain("c_nationkey"), F.lit(""),
                 _money("c_acctbal"), _text("c_mktsegment"), F.lit(""))
    return customer.select(F.lit("customer").alias("feed"), line.alias("line"))


def export_orders(orders: DataFrame) -> DataFrame:
    line = _join(_plain("o_orderkey"), _plain("o_custkey"), _text("o_orderstatus"), _money("o_totalprice"),
                 _day("o_orderdate"), _text("o_orderpriority"), F.lit(""), F.lit("0"), F.lit(""))
    return orders.select(F.lit("orders").alias("feed"), line.alias("line"))


def export_lineitem(lineitem: DataFrame) -> DataFrame:
    line = _join(
        _plain("l_orderkey"), _plain("l_partkey"), _plain("l_suppkey"), _plain("l_linenumber"),
        _money("l_quantity"), _money("l_extendedprice"), _money("l_discount"), _money("l_tax"),
        _text("l_returnflag"), _text("l_linestatus"), _day("l_shipdate"),
        F.lit(""), F.lit(""), F.lit(""), F.lit(""), F.lit(""),
    )
    return lineitem.select(F.lit("lineitem").alias("feed"), line.alias("line"))
