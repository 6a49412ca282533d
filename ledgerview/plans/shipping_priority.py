"""The shipping-priority view (TPC-H Q3 without ordering or limit) and its variants.

The view: per ``(l_orderkey, o_orderdate, o_shippriority)``, the sum of per-line
revenue (rounded half-up to cents before summing) over lines shipped after the
cutoff whose order is dated before it and whose customer is in the segment.

All variants reduce to one plan shape: filter at the scan, fold change logs to
current rows with a keyed aggregation, semi-join customers, inner-join lines,
and aggregate with partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerview.functions.money import TOTAL_REVENUE_TYPE, line_revenue, total
from ledgerview.operators.changelog import current_rows
from ledgerview.operators.joins import (
    current_order_revenues,
    live_orders,
    order_revenues,
    ViewParams,
)
from ledgerview.sources.tables import (
    CUSTOMER_IDENTITY,
    GROUP_KEY,
    LINE_IDENTITY,
    ORDER_IDENTITY,
    ChangeLogs,
    customers_from_table,
    lines_from_table,
    orders_from_table,
)


def aggregate_view(pairs: DataFrame) -> DataFrame:
    """Sum revenue per group, from joined pairs or from sums per order."""
    return pairs.groupBy(*GROUP_KEY).agg(total(F.sum("revenue")).alias("revenue"))


def shipping_priority_snapshot(
    customer: DataFrame, orders: DataFrame, lineitem: DataFrame, params: ViewParams = ViewParams()
) -> DataFrame:
    """The view over plain tables in which every row is an insert.

    Repeated order or line rows count every time; a customer key counts once.
    """
    live = live_orders(customers_from_table(customer), orders_from_table(orders), params)
    return aggregate_view(order_revenues(lines_from_table(lineitem), live, params))


def shipping_priority_as_of(logs: ChangeLogs, params: ViewParams = ViewParams(), as_of: int | None = None) -> DataFrame:
    """The view after applying every change with ``seq <= as_of`` (all changes if ``as_of`` is None)."""
    return aggregate_view(current_order_revenues(logs, params, as_of))


def shipping_priority_all_segments(logs: ChangeLogs, params: ViewParams = ViewParams()) -> DataFrame:
    """The view for every segment value held by a current customer, in one pass.

    Segment values compare exactly, so a dirty variant forms its own segment.
    """
    customers = current_rows(logs.customers, CUSTOMER_IDENTITY)
    orders = current_rows(logs.orders, ORDER_IDENTITY, where=params.order_filter())
    lines = current_rows(logs.lines, LINE_IDENTITY, where=params.line_filter())
    seg_orders = orders.join(customers, orders["o_custkey"] == customers["c_custkey"], "inner").select(
        "c_mktsegment", *ORDER_IDENTITY
    )
    pairs = lines.join(seg_orders, lines["l_orderkey"] == seg_orders["o_orderkey"], "inner")
    return pairs.groupBy("c_mktsegment", *GROUP_KEY).agg(total(F.sum(line_revenue())).alias("revenue"))


def top_orders(view: DataFrame, k: int = 10) -> DataFrame:
    """The view ranked as standard Q3 presents it: revenue desc, date asc, then keys; first ``k``."""
    ordering = [F.col("revenue").desc(), F.col("o_orderdate").asc(), F.col("l_orderkey").asc(), F.col("o_shippriority").asc()]
    top = view.orderBy(*ordering).limit(k)  # a top-k: per-partition take-ordered, then a k-row merge
    return top.select(*view.columns, F.row_number().over(Window.orderBy(*ordering)).cast("int").alias("rank"))


def view_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Groups added, removed or changed in revenue between two views."""
    b = before.select(*GROUP_KEY, F.col("revenue").alias("revenue_before"))
    a = after.select(*GROUP_KEY, F.col("revenue").alias("revenue_after"))
    joined = b.join(a, list(GROUP_KEY), "full_outer")
    change = (
        F.when(F.col("revenue_before").isNull(), F.lit("added"))
        .when(F.col("revenue_after").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    differs = F.col("revenue_before").isNull() | F.col("revenue_after").isNull() | (
        F.col("revenue_before") != F.col("revenue_after")
    )
    return joined.where(differs).select(
        *GROUP_KEY,
        F.col("revenue_before").cast(TOTAL_REVENUE_TYPE),
        F.col("revenue_after").cast(TOTAL_REVENUE_TYPE),
        change.alias("change"),
    )
