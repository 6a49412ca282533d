"""The hot order key (about a tenth of all line events) is split by adaptive skew-join handling.

Thresholds are lowered so the small test tables count as skewed; at scale the
defaults apply to partitions of hundreds of megabytes.
"""

from __future__ import annotations

from ledgerview.operators import aggregates, joins
from ledgerview.sources.tables import read_change_logs

from helpers import rows

SKEW_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
}


def _with_skew_conf(spark, build) -> tuple[list, str]:
    """Rows and final plan of a job run with the lowered thresholds."""
    previous = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        frame = build()
        return rows(frame), frame._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in previous.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_hot_order_is_split_where_a_sum_follows(spark, sf001):
    build = lambda: aggregates.retractable_sum(joins.revenue_deltas(read_change_logs(spark, sf001), joins.ViewParams()))
    expected = rows(build())
    got, plan = _with_skew_conf(spark, build)
    assert got == expected
    assert "skew=true" in plan or "isSkewJoin=true" in plan


def test_hot_order_reaches_the_current_view_as_one_row(spark, sf001):
    """Lines are summed per order before they meet the orders."""
    logs = read_change_logs(spark, sf001)
    revenues = joins.current_order_revenues(logs, joins.ViewParams())
    per_order = revenues.groupBy("l_orderkey", "o_orderdate", "o_custkey", "o_shippriority").count()
    assert per_order.agg({"count": "max"}).first()[0] == 1


def test_hot_order_join_is_split_and_exact(spark, sf001):
    previous = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    logs = read_change_logs(spark, sf001)
    expected = rows(joins.revenue_deltas(logs, joins.ViewParams()))
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        deltas = joins.revenue_deltas(logs, joins.ViewParams())
        got = rows(deltas)
        plan = deltas._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    joins_in_plan = [line for line in plan.splitlines() if "Join" in line]
    assert any("skew=true" in line or "isSkewJoin=true" in line for line in joins_in_plan), joins_in_plan
    assert got == expected
