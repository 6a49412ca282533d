"""Decoding of pipe-delimited feed lines, including quirks that must decode and lines that must not.

All lines here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import decimal

from ledgerview.sources import text_feeds


def decode(spark, feed, lines):
    text = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    return {r.line_no: r for r in text_feeds.DECODERS[feed](text).collect()}


def test_customer_lines(spark):
    got = decode(spark, "customer", [
        "1|Customer#1|addr|3|13-000|10.00|BUILDING|note|",
        "1|Customer#1|addr|3|13-000|10.00|BUILDING|note|DELETE",
        "1|Customer#1|addr|3|13-000|10.00|BUILDING|note|delete",
        "1|Customer#1|addr|3|13-000|10.00|BUILDING|note|x|DELETE",
        "1|Customer#1|addr|3|13-000|10.00| BUILDING |",
        " 1|Customer#1|addr|3|13-000|10.00|BUILDING|note|",
        "1|Customer#1|addr|3|13-000|10.00",
        "99999999999999999999|c|a|3|p|1.00|BUILDING|n|",
    ])
    assert (got[1].ok, got[1].op, got[1].c_mktsegment) == (True, "INSERT", "BUILDING")
    assert (got[2].ok, got[2].op) == (True, "DELETE")
    assert got[3].ok is False  # unknown op token in the ninth field
    assert (got[4].ok, got[4].op) == (True, "INSERT")  # extra field before DELETE
    assert (got[5].ok, got[5].c_mktsegment) == (True, " BUILDING ")
    assert got[6].ok is False and got[7].ok is False and got[8].ok is False


def test_order_lines(spark):
    got = decode(spark, "orders", [
        "10|1|O|99.05|1995-03-01|1-URGENT|Clerk#1|0|note|",
        "10|1|O|99.05|1995-03-01|1-URGENT|Clerk#1|0|note|DELETE|",
        "10|1|O|99.05|1995-03-01|1-URGENT|Clerk#1|0|DELETE",
        "10|1|O|99.05|1995-03-01|1-URGENT|Clerk#1|0|note|delete",
        "10|1|O|99.05|1995-02-30|1-URGENT|Clerk#1|0|note|",
        "1a|1|O|99.05|1995-03-01|1-URGENT|Clerk#1|0|note|",
        "10|1|O|99.05|1995-03-01|1-URGENT|Clerk#1|9999999999|note|",
        "10|1|O|99.05|1995-03-01",
    ])
    assert (got[1].ok, got[1].op, got[1].o_orderdate) == (True, "INSERT", dt.date(1995, 3, 1))
    assert (got[2].ok, got[2].op) == (True, "DELETE")
    assert (got[3].ok, got[3].op) == (True, "DELETE")  # a comment equal to DELETE deletes
    assert (got[4].ok, got[4].op) == (True, "INSERT")
    assert [got[i].ok for i in (5, 6, 7, 8)] == [False] * 4


def test_lineitem_lines(spark):
    got = decode(spark, "lineitem", [
        "10|7|3|1|2|100.00|0.10|0.02|N|O|1995-03-20|1995-03-21|1995-03-22|NONE|AIR|note|",
        "10|7|3|1|2|100.5|0.1|0.02|N|O|1995-03-20|1995-03-21|1995-03-22|NONE|AIR|note|DELETE",
        "10|7|3|1|2|100|0|0.02|N|O|1995-03-20||||||",
        "10|7|3|1|2|1e2|0.10|0.02|N|O|1995-03-20|",
        "10|7|3|1|2|100.001|0.10|0.02|N|O|1995-03-20|",
        "10|7|3|1|2|100.00|0.10|0.02|N|O|1995-13-20|",
        "10|7|3|1|2|100,00|0.10|0.02|N|O|1995-03-20|",
    ])
    assert (got[1].ok, got[1].l_extendedprice, got[1].op) == (True, decimal.Decimal("100.00"), "INSERT")
    assert (got[2].ok, got[2].l_extendedprice, got[2].l_discount, got[2].op) == (
        True, decimal.Decimal("100.50"), decimal.Decimal("0.10"), "DELETE")
    assert (got[3].ok, got[3].l_extendedprice) == (True, decimal.Decimal("100.00"))
    assert [got[i].ok for i in (4, 5, 6, 7)] == [False] * 4


def test_export_round_trip(spark, sf0001):
    """Shared tables rendered as feed text decode back to the same keys, dates and money."""
    from ledgerview.sources.tables import lines_from_table, orders_from_table, read_table

    lineitem = read_table(spark, sf0001, "lineitem")
    text = text_feeds.export_lineitem(lineitem).selectExpr("'lineitem/x' AS file_name", "CAST(0 AS BIGINT) AS line_no", "line")
    decoded = text_feeds.scan_feed(text, "lineitem").drop("file_name", "line_no", "op")
    assert decoded.exceptAll(lines_from_table(lineitem)).count() == 0
    assert lines_from_table(lineitem).exceptAll(decoded).count() == 0
    orders = read_table(spark, sf0001, "orders")
    otext = text_feeds.export_orders(orders).selectExpr("'orders/x' AS file_name", "CAST(0 AS BIGINT) AS line_no", "line")
    odecoded = text_feeds.scan_feed(otext, "orders").drop("file_name", "line_no", "op")
    assert odecoded.exceptAll(orders_from_table(orders)).count() == 0
    assert odecoded.count() == orders.count()


def test_customer_export_round_trip(spark, sf0001):
    from ledgerview.sources.tables import customers_from_table, read_table

    customer = read_table(spark, sf0001, "customer")
    text = text_feeds.export_customer(customer).selectExpr(
        "'customer/x' AS file_name", "CAST(0 AS BIGINT) AS line_no", "line"
    )
    decoded = text_feeds.scan_feed(text, "customer")
    assert decoded.where("op <> 'INSERT'").count() == 0
    assert decoded.select("c_custkey", "c_mktsegment").exceptAll(customers_from_table(customer)).count() == 0
    assert decoded.count() == customer.count()


def test_carriage_returns_are_not_digits_or_separators(spark):
    """Made-up lines with a carriage return in a key and after the last separator."""
    lines = ["5\r|n|a|1|p|1.00|BUILDING|c", "6|n|a|1|p|1.00|BUILDING|c|\r", "7|n|a|1|p|1.00|BUILDING|c|"]
    text = spark.createDataFrame([("customer/1", n, line) for n, line in enumerate(lines)], "file_name string, line_no bigint, line string")
    assert [r.c_custkey for r in text_feeds.scan_feed(text, "customer").collect()] == [7]
    assert {r.line_no for r in text_feeds.quarantine_feed(text, "customer").collect()} == {0, 1}


def test_a_line_is_split_once(spark, sf001):
    for feed, table in text_feeds.FEED_TABLES.items():
        plan = text_feeds.scan_feed(spark.read.parquet(f"{sf001}/{table}.parquet"), feed)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("split(") == 1
