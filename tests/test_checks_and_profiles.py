"""Schema checks, per-commit profiles and de-duplication on small made-up logs."""

from __future__ import annotations

from ledgerview.operators import profile
from ledgerview.sources.tables import ChangeLogs

from helpers import D, day

CUST = "event_id bigint, seq bigint, op string, c_custkey bigint, c_mktsegment string"
ORDERS = "event_id bigint, seq bigint, op string, o_orderkey bigint, o_custkey bigint, o_orderdate date, o_shippriority int"
LINES = (
    "event_id bigint, seq bigint, op string, l_orderkey bigint, l_linenumber int, "
    "l_extendedprice decimal(15,2), l_discount decimal(15,2), l_shipdate date"
)


def logs_with_problems(spark) -> ChangeLogs:
    # Every row below is made up for the test; some break the log rules on purpose.
    customers = spark.createDataFrame(
        [
            (1, 1, "INSERT", 1, "BUILDING"),
            (1, 1, "INSERT", 1, "BUILDING"),  # identical copy: not a problem
            (2, 2, "Delete", 1, "BUILDING"),  # op_invalid
            (3, None, None, None, "BUILDING"),  # seq_null, identity_null
        ],
        CUST,
    )
    orders = spark.createDataFrame(
        [
            (10, 1, "INSERT", 10, 1, day("1995-03-01"), 0),
            (10, 1, "INSERT", 10, 2, day("1995-03-01"), 0),  # copy that differs
        ],
        ORDERS,
    )
    lines = spark.createDataFrame(
        [
            (20, 1, "INSERT", 10, 1, D("100.00"), D("1.50"), day("1995-03-20")),  # discount_range
            (21, 1, "DELETE", 10, 2, D("-5.00"), D("0.10"), day("1995-03-20")),  # price_negative
            (22, 2, None, 10, 3, D("5.00"), D("0.10"), day("1995-03-20")),
        ],
        LINES,
    )
    return ChangeLogs(customers, orders, lines)


def test_validate_reports_each_problem_once(spark):
    found = {(r.log, r.event_id, r.problem) for r in profile.validate_change_logs(logs_with_problems(spark)).collect()}
    assert found == {
        ("cust_log", 2, "op_invalid"),
        ("cust_log", 3, "seq_null"),
        ("cust_log", 3, "identity_null"),
        ("order_log", 10, "copy_differs"),
        ("line_log", 20, "discount_range"),
        ("line_log", 21, "price_negative"),
    }


def test_profile_counts_copies_once(spark):
    logs = logs_with_problems(spark)
    rows = {(r.log, r.seq): (r.events, r.inserts, r.deletes) for r in profile.changelog_profile(logs).collect()}
    assert rows[("cust_log", 1)] == (1, 1, 0)
    assert rows[("line_log", 1)] == (2, 1, 1)
    assert rows[("line_log", 2)] == (1, 1, 0)
    for events, inserts, deletes in rows.values():
        assert inserts + deletes <= events


def test_dedup_keeps_one_row_per_event(spark):
    logs = logs_with_problems(spark)
    assert profile.dedup_events(logs.customers).count() == 3
