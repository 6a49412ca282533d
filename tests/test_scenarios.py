"""Hand-sized change sequences: arrival order, cascades, look-alike lines and malformed logs.

Each case lists events in commit order (one commit each) and the expected final
view. The same events must give the same view through the current-state plan
and through the summed history deltas.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerview.operators import aggregates, joins
from ledgerview.plans.shipping_priority import shipping_priority_as_of

from helpers import D, build_logs, day, rows

ROWS = {
    "c1": ("c", (1, "BUILDING")),
    "c2": ("c", (2, "MACHINERY")),
    "o10": ("o", (10, 1, day("1995-03-01"), 0)),
    "o10b": ("o", (10, 1, day("1995-03-02"), 1)),
    "o11": ("o", (11, 1, day("1995-03-15"), 0)),
    "o20": ("o", (20, 2, day("1995-03-01"), 0)),
    "la": ("l", (10, 1, D("100.00"), D("0.10"), day("1995-03-20"))),
    "lb": ("l", (10, 2, D("10.05"), D("0.10"), day("1995-03-16"))),
    "lc": ("l", (10, 3, D("10.05"), D("0.10"), day("1995-03-17"))),
    "ld": ("l", (10, 4, D("50.00"), D("0.00"), day("1995-03-15"))),
    "le": ("l", (10, 5, D("100.00"), D("1.00"), day("1995-03-20"))),
    "lf": ("l", (10, 6, D("100.00"), D("0.10"), day("1995-03-20"))),
    "lg": ("l", (11, 1, D("70.00"), D("0.00"), day("1995-03-20"))),
    "lh": ("l", (20, 1, D("80.00"), D("0.00"), day("1995-03-20"))),
}

# (name, events, expected view rows as (orderkey, date, priority, revenue))
CASES = [
    ("parents_first", "+c1 +o10 +la +lb", [(10, "1995-03-01", 0, "99.05")]),
    ("children_first", "+la +lb +o10 +c1", [(10, "1995-03-01", 0, "99.05")]),
    ("per_line_rounding", "+c1 +o10 +lb +lc", [(10, "1995-03-01", 0, "18.10")]),
    ("filter_boundaries", "+c1 +c2 +o10 +o11 +o20 +ld +lg +lh", []),
    ("line_deleted", "+c1 +o10 +la +lb -la", [(10, "1995-03-01", 0, "9.05")]),
    ("order_deleted", "+c1 +o10 +la -o10", []),
    ("customer_leaves_and_returns", "+c1 +o10 +la -c1 +c1", [(10, "1995-03-01", 0, "90.00")]),
    ("line_deleted_while_waiting", "+c1 +o10 +la +lb -c1 -la +c1", [(10, "1995-03-01", 0, "9.05")]),
    ("live_group_with_zero_revenue", "+c1 +o10 +le", [(10, "1995-03-01", 0, "0.00")]),
    ("order_updated", "+c1 +o10 +la -o10 +o10b", [(10, "1995-03-02", 1, "90.00")]),
    ("line_of_filtered_order_deleted", "+c2 +o20 +lh -lh", []),
    ("lookalike_lines", "+la +lf +c1 +o10", [(10, "1995-03-01", 0, "180.00")]),
    ("line_inserted_twice", "+c1 +o10 +la +la", [(10, "1995-03-01", 0, "90.00")]),
    ("customer_inserted_twice", "+c1 +c1 +o10 +la", [(10, "1995-03-01", 0, "90.00")]),
    ("unseen_customer_deleted", "+o10 +la -c1", []),
    ("customer_deleted_twice", "+c1 -c1 -c1 +c1 +o10 +la", [(10, "1995-03-01", 0, "90.00")]),
    ("order_inserted_twice_deleted_once", "+c1 +o10 +o10 -o10 +la", []),
]


def events_of(spec: str) -> list[tuple]:
    out = []
    for seq, token in enumerate(spec.split(), start=1):
        table, row = ROWS[token[1:]]
        out.append((seq, "INSERT" if token[0] == "+" else "DELETE", table, row))
    return out


@pytest.mark.parametrize("name,spec,expected", CASES, ids=[c[0] for c in CASES])
def test_final_view(spark, name, spec, expected):
    logs = build_logs(spark, events_of(spec))
    assert rows(shipping_priority_as_of(logs)) == sorted(expected, key=repr)
    sums = aggregates.retractable_sum(joins.revenue_deltas(logs, joins.ViewParams()))
    live = sums.where(F.col("lines") > 0).select("l_orderkey", "o_orderdate", "o_shippriority", "revenue")
    assert rows(live) == sorted(expected, key=repr)
    assert sums.where(F.col("lines") < 0).count() == 0


def test_emptied_group_keeps_zero_row_and_tombstone(spark):
    logs = build_logs(spark, events_of("+c1 +o10 +la -o10"))
    deltas = joins.revenue_deltas(logs, joins.ViewParams())
    assert rows(aggregates.retractable_sum(deltas)) == [(10, "1995-03-01", 0, "0.00", 0)]
    assert rows(aggregates.tombstones(deltas)) == [(4, 10, "1995-03-01", 0, False, "0.00")]


def test_live_group_with_zero_revenue_is_no_tombstone(spark):
    logs = build_logs(spark, events_of("+c1 +o10 +le"))
    assert aggregates.tombstones(joins.revenue_deltas(logs, joins.ViewParams())).count() == 0


def test_release_and_cascade(spark):
    """Customer leaves and returns: a cascade retraction, then a late-parent release."""
    logs = build_logs(spark, events_of("+c1 +o10 +la -c1 +c1"))
    params = joins.ViewParams()
    cascades = joins.cascade_retractions(logs, params).select("seq", "l_linenumber")
    releases = joins.late_parent_releases(logs, params).select("seq", "l_linenumber")
    assert rows(cascades) == [(4, 1)]
    assert rows(releases) == [(5, 1)]


def test_running_updates_within_a_commit(spark):
    """Two lines in one commit: the running total steps through both in line order."""
    events = [(1, "INSERT", *ROWS["c1"]), (2, "INSERT", *ROWS["o10"]), (3, "INSERT", *ROWS["la"]), (3, "INSERT", *ROWS["lb"])]
    logs = build_logs(spark, events)
    updates = aggregates.running_updates(joins.revenue_deltas(logs, joins.ViewParams()))
    assert rows(updates, ["seq", "l_linenumber", "revenue", "lines", "is_valid"]) == [
        (3, 1, "90.00", 1, True),
        (3, 2, "99.05", 2, True),
    ]
