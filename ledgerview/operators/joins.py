"""The two foreign-key joins of the shipping-priority view, now and over time.

``lineitem -> orders -> customer``: a line is *joined* while it is current, its
order is current and *live* (dated before the cutoff, its customer key currently
has a customer in the segment). Two shapes of the same joins:

* **current state**: semi-join and inner join over the folded current rows;
* **history**: each input becomes validity periods ``[valid_from, valid_to)``;
  joining periods on the key and intersecting them gives the periods in which a
  line-and-order pair is joined. The start of such a period is a ``+1`` delta and
  its end a ``-1`` delta: the incremental maintenance of the view as ordinary
  equi-joins, with no loop over events.

Hot keys (one order holding a large share of the lines) are handled by Spark's
adaptive skew-join splitting of the large side; all filters run before the joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerview.functions.money import line_revenue
from ledgerview.operators.changelog import current_rows, validity_periods
from ledgerview.sources.tables import (
    CUSTOMER_IDENTITY,
    DEFAULT_CUTOFF,
    DEFAULT_SEGMENT,
    LINE_IDENTITY,
    ORDER_IDENTITY,
    ChangeLogs,
    cutoff_date,
)

PAIR_COLUMNS = (*LINE_IDENTITY, "o_custkey", "o_orderdate", "o_shippriority")


@dataclass(frozen=True)
class ViewParams:
    """Parameters of the shipping-priority view."""

    segment: str = DEFAULT_SEGMENT
    cutoff: str = DEFAULT_CUTOFF

    def customer_filter(self) -> Column:
        return F.col("c_mktsegment") == F.lit(self.segment)

    def order_filter(self) -> Column:
        return F.col("o_orderdate") < cutoff_date(self.cutoff)

    def line_filter(self) -> Column:
        return F.col("l_shipdate") > cutoff_date(self.cutoff)


# ---------------------------------------------------------------- current state


def live_orders(customers: DataFrame, orders: DataFrame, params: ViewParams) -> DataFrame:
    """Orders dated before the cutoff whose customer key has a customer in the segment.

    A left semi-join: an order appears once however many matching customers exist,
    and no customer column is added.
    """
    in_segment = customers.where(params.customer_filter()).select("c_custkey")
    dated = orders.where(params.order_filter())
    return dated.join(in_segment, dated["o_custkey"] == in_segment["c_custkey"], "left_semi")


def joined_lines(lines: DataFrame, live: DataFrame, params: ViewParams) -> DataFrame:
    """Lines shipped after the cutoff, paired with every live order of their key."""
    shipped = lines.where(params.line_filter())
    pairs = shipped.join(live.select(*ORDER_IDENTITY), shipped["l_orderkey"] == live["o_orderkey"], "inner")
    return pairs.select(*PAIR_COLUMNS, line_revenue().alias("revenue"))


def order_revenues(lines: DataFrame, live: DataFrame, params: ViewParams) -> DataFrame:
    """Revenue of each live order's lines, summed per order key before the join.

    The sums are combined before they are shuffled, so an order with very many
    lines reaches the join as one row.
    """
    sums = lines.where(params.line_filter()).groupBy("l_orderkey").agg(F.sum(line_revenue()).alias("revenue"))
    return sums.join(live.select(*ORDER_IDENTITY), sums["l_orderkey"] == live["o_orderkey"], "inner")


def current_inputs(logs: ChangeLogs, params: ViewParams, as_of: int | None = None):
    """Current customers in the segment, orders before and lines after the cutoff.

    Filtering happens before the fold: it is a property of the identity, so it
    applies to inserts and deletes alike and prunes the scan.
    """
    customers = current_rows(logs.customers, CUSTOMER_IDENTITY, where=params.customer_filter(), as_of=as_of)
    orders = current_rows(logs.orders, ORDER_IDENTITY, where=params.order_filter(), as_of=as_of)
    lines = current_rows(logs.lines, LINE_IDENTITY, where=params.line_filter(), as_of=as_of)
    return customers, orders, lines


def current_order_revenues(logs: ChangeLogs, params: ViewParams, as_of: int | None = None) -> DataFrame:
    """``order_revenues`` of the current rows; only lines of live orders are folded."""
    customers = current_rows(logs.customers, CUSTOMER_IDENTITY, where=params.customer_filter(), as_of=as_of)
    orders = current_rows(logs.orders, ORDER_IDENTITY, where=params.order_filter(), as_of=as_of)
    live = live_orders(customers, orders, params)
    events = logs.lines.join(live.select(F.col("o_orderkey").alias("l_orderkey")), "l_orderkey", "left_semi")
    lines = current_rows(events, LINE_IDENTITY, where=params.line_filter(), as_of=as_of)
    return order_revenues(lines, live, params)


def current_joined_lines(logs: ChangeLogs, params: ViewParams, as_of: int | None = None) -> DataFrame:
    customers, orders, lines = current_inputs(logs, params, as_of)
    return joined_lines(lines, live_orders(customers, orders, params), params)


# ---------------------------------------------------------------- history


def _intersect(left_from: Column, left_to: Column, right_from: Column, right_to: Column):
    """Intersection of two half-open periods; a null end means still open."""
    start = F.greatest(left_from, right_from)
    end = F.least(left_to, right_to)  # least() skips nulls, so open ends stay open
    return start, end


def live_order_periods(logs: ChangeLogs, params: ViewParams, as_of: int | None = None) -> DataFrame:
    """Periods in which an order identity is current, dated before the cutoff, with its customer in the segment."""
    customers = validity_periods(logs.customers, CUSTOMER_IDENTITY, where=params.customer_filter(), as_of=as_of)
    orders = validity_periods(logs.orders, ORDER_IDENTITY, where=params.order_filter(), as_of=as_of)
    return join_order_periods(customers, orders)


def join_order_periods(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Periods in which an order of ``orders`` and a customer with its key are both current."""
    c = customers.select("c_custkey", F.col("valid_from").alias("c_from"), F.col("valid_to").alias("c_to"))
    o = orders.select(*ORDER_IDENTITY, F.col("valid_from").alias("o_from"), F.col("valid_to").alias("o_to"))
    start, end = _intersect(F.col("o_from"), F.col("o_to"), F.col("c_from"), F.col("c_to"))
    joined = o.join(c, o["o_custkey"] == c["c_custkey"], "inner").select(
        *ORDER_IDENTITY, start.alias("valid_from"), end.alias("valid_to")
    )
    return joined.where(F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to")))


def pair_periods(logs: ChangeLogs, params: ViewParams, as_of: int | None = None) -> DataFrame:
    """Maximal periods in which a line-and-order pair is joined.

    Columns: the pair, ``revenue``, ``valid_from``, ``valid_to`` (null while joined)
    and the line's own ``line_from``/``line_to``, which tell whether an entry or
    exit was caused by the line itself or by its parents.
    """
    lines = validity_periods(logs.lines, LINE_IDENTITY, where=params.line_filter(), as_of=as_of)
    return join_line_periods(lines, live_order_periods(logs, params, as_of))


def join_line_periods(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """``pair_periods`` of given periods of lines and of live orders."""
    l = lines.select(*LINE_IDENTITY, F.col("valid_from").alias("line_from"), F.col("valid_to").alias("line_to"))
    o = orders.select(
        F.col("o_orderkey"), "o_custkey", "o_orderdate", "o_shippriority",
        F.col("valid_from").alias("ord_from"), F.col("valid_to").alias("ord_to"),
    )
    start, end = _intersect(F.col("line_from"), F.col("line_to"), F.col("ord_from"), F.col("ord_to"))
    joined = l.join(o, l["l_orderkey"] == o["o_orderkey"], "inner").select(
        *PAIR_COLUMNS,
        line_revenue().alias("revenue"),
        start.alias("valid_from"),
        end.alias("valid_to"),
        "line_from",
        "line_to",
    )
    return joined.where(F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to")))


def revenue_deltas(logs: ChangeLogs, params: ViewParams, as_of: int | None = None, *, with_line_period: bool = False) -> DataFrame:
    """Signed changes of the joined line set: ``w = 1`` when a pair enters, ``-1`` when it leaves."""
    return period_deltas(pair_periods(logs, params, as_of), ["line_from", "line_to"] if with_line_period else [])


def period_deltas(periods: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The start of each pair period as ``w = 1`` and its end, if it has one, as ``w = -1``."""
    # One pass over the periods: each expands into its entry and, if closed, its exit.
    edges = F.array(
        F.struct(F.col("valid_from").alias("seq"), F.lit(1).alias("w")),
        F.struct(F.col("valid_to").alias("seq"), F.lit(-1).alias("w")),
    )
    expanded = periods.select(*PAIR_COLUMNS, "revenue", *extra, F.inline(edges))
    return expanded.where(F.col("seq").isNotNull()).select("seq", *PAIR_COLUMNS, "revenue", "w", *extra)


# ---------------------------------------------------------------- waiting children


def waiting_lines(logs: ChangeLogs, params: ViewParams) -> DataFrame:
    """Current lines shipped after the cutoff with no live order: they wait for a parent."""
    customers, orders, lines = current_inputs(logs, params)
    live = live_orders(customers, orders, params)
    return lines.join(live, lines["l_orderkey"] == live["o_orderkey"], "left_anti").select(*LINE_IDENTITY)


def waiting_orders(logs: ChangeLogs, params: ViewParams) -> DataFrame:
    """Current orders dated before the cutoff with no current customer in the segment."""
    customers, orders, _ = current_inputs(logs, params)
    in_segment = customers.select("c_custkey")
    return orders.join(in_segment, orders["o_custkey"] == in_segment["c_custkey"], "left_anti").select(*ORDER_IDENTITY)


# ---------------------------------------------------------------- causes of deltas


def late_parent_releases(logs: ChangeLogs, params: ViewParams) -> DataFrame:
    """Entries of stored lines into the joined set caused by their order or customer arriving.

    An entry at ``s`` is a release when the line itself was current before ``s``.
    """
    deltas = revenue_deltas(logs, params, with_line_period=True)
    return deltas.where((F.col("w") == 1) & (F.col("line_from") < F.col("seq"))).select(
        "seq", *PAIR_COLUMNS, "revenue"
    )


def cascade_retractions(logs: ChangeLogs, params: ViewParams) -> DataFrame:
    """Exits from the joined set caused by the order or customer leaving while the line stays."""
    deltas = revenue_deltas(logs, params, with_line_period=True)
    still_current = F.col("line_to").isNull() | (F.col("line_to") > F.col("seq"))
    return deltas.where((F.col("w") == -1) & still_current).select("seq", *PAIR_COLUMNS, "revenue")
