"""The shipping-priority view kept current batch by batch, at the cost of what a batch changes.

``MaintainedView.apply`` takes the events of one batch and returns every state that a
group of the view went through. It looks up only stored rows that the batch can affect:
the changed rows themselves, and below a changed order or customer the rows that hang on
it. Those rows, as they stood before, and the new events form a short history, to which
the ordinary joins of validity periods apply.

Two orders meet here. ``rank`` decides which event of a row counts: the greatest one seen
so far. ``at`` is the point in time after which the view is read: a commit, a delivery, an
arrival. An event that comes late, behind a later one of the same row, changes nothing.

Batches are numbered by growing versions. Everything a batch stores lies in folders named
by its version and is computed from earlier versions only, so a batch may stop anywhere
and be applied again. Stored are, per row identity, the last event (also when it was a
delete), per group its lines and revenue, and the history of group states.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerview.functions.money import TOTAL_REVENUE_TYPE
from ledgerview.operators.aggregates import BEFORE_ALL, group_states_after_one, group_states_per_seq
from ledgerview.operators.changelog import is_insert
from ledgerview.operators.joins import ViewParams, join_line_periods, join_order_periods, period_deltas
from ledgerview.plans.stored_rows import StoredRows
from ledgerview.session import reliable_checkpoint
from ledgerview.sources.tables import CUSTOMER_IDENTITY, GROUP_KEY, LINE_IDENTITY, ORDER_IDENTITY, ChangeLogs

COMPACT_EVERY = 16

#: Whether a change of a group's state shows in the view: it came, left, or has another revenue.
SHOWS = "(lines > 0) <> (lines_before > 0) OR (lines > 0 AND revenue <> revenue_before)"


def last_events(events: DataFrame, identity: tuple[str, ...], attributes: tuple[str, ...] = ()) -> DataFrame:
    """``identity..., at, last``: the event of each row that counts among those with the same ``at``."""
    last = F.max(F.struct("rank", "is_insert", *attributes)).alias("last")
    return events.groupBy(*identity, "at").agg(last)


def periods_since(before: DataFrame | None, events: DataFrame, identity: tuple[str, ...]) -> DataFrame:
    """Validity periods, in ``at``, of the rows of ``before`` and ``events``; rows of ``before`` begin before all."""
    rows = events.select(*identity, "at", "last")
    if before is not None:
        rows = rows.unionByName(before.select(*identity, F.lit(BEFORE_ALL).alias("at"), "last"))
    in_time = Window.partitionBy(*identity).orderBy("at")
    so_far = F.max("last").over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    state = rows.select(*identity, "at", so_far["is_insert"].alias("current"))
    was = F.coalesce(F.lag("current").over(in_time), F.lit(False))
    flips = state.withColumn("was", was).where("current <> was")
    ends = flips.select(*identity, "current", F.col("at").alias("valid_from"), F.lead("at").over(in_time).alias("valid_to"))
    return ends.where("current").drop("current")


def union_of(*frames: DataFrame | None) -> DataFrame | None:
    given = [f for f in frames if f is not None]
    return reduce(DataFrame.unionByName, given) if given else None


def lines_before(stored: StoredRows, version: int, parents: DataFrame, lines: DataFrame) -> tuple[DataFrame | None, DataFrame | None]:
    """The stored lines that a batch can affect, and those among them that have new events in ``lines``.

    Below a changed order (``o_orderkey`` of ``parents``) all lines matter, elsewhere only
    those that changed themselves.
    """
    keys = parents.select(F.col("o_orderkey").alias("l_orderkey"))
    below = stored.before(version, keys)
    same = stored.before(version, lines.select(*LINE_IDENTITY))
    return (None, None) if below is None else (below.unionByName(same.join(keys, "l_orderkey", "left_anti")), same)


def together(*jobs: Callable) -> list:
    """Run independent Spark jobs side by side."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [started.result() for started in [pool.submit(job) for job in jobs]]


class MaintainedView:
    """The view's stored state under ``root``; ``params`` must stay the same for its life."""

    def __init__(self, spark: SparkSession, root: str, params: ViewParams = ViewParams()):
        self.spark, self.root, self.params = spark, root.rstrip("/"), params
        stored = lambda name, identity, key: StoredRows(spark, f"{self.root}/{name}", identity, key)
        self.customers = stored("customers", CUSTOMER_IDENTITY, "c_custkey")
        self.orders = stored("orders", ORDER_IDENTITY, "o_orderkey")
        self.orders_by_customer = stored("orders_by_customer", ORDER_IDENTITY, "o_custkey")
        self.lines = stored("lines", LINE_IDENTITY, "l_orderkey")
        self.groups = stored("groups", GROUP_KEY, "l_orderkey")

    def apply(self, version: int, events: Mapping[str, DataFrame], one_time: bool = False) -> DataFrame:
        """Apply a batch of events (``customer``, ``orders``, ``lineitem``: identity, ``rank``, ``at``, ``is_insert``).

        Returns ``GROUP_KEY, at, lines, lines_before, revenue, revenue_before`` for each
        group and point in time at which its lines changed. ``one_time`` says that all
        events have the same ``at``.
        """
        where = self.params
        last = [
            last_events(events["customer"].where(where.customer_filter()), CUSTOMER_IDENTITY),
            last_events(events["orders"].where(where.order_filter()), ORDER_IDENTITY),
            last_events(events["lineitem"].where(where.line_filter()), LINE_IDENTITY),
        ]
        customers, orders, lines = together(*[partial(reliable_checkpoint, frame) for frame in last])

        moved = self.orders_by_customer.before(version, customers.select(F.col("c_custkey").alias("o_custkey")))
        changed_orders = union_of(orders.select(*ORDER_IDENTITY), None if moved is None else moved.select(*ORDER_IDENTITY))
        parents = reliable_checkpoint(changed_orders.select("o_orderkey").distinct())
        order_keys = parents.unionByName(lines.select(F.col("l_orderkey").alias("o_orderkey")))
        old_orders = self.orders.before(version, order_keys)
        old_orders = None if old_orders is None else reliable_checkpoint(old_orders)
        owners = union_of(orders.select("o_custkey"), None if old_orders is None else old_orders.select("o_custkey"))
        wanted_customers = owners.select(F.col("o_custkey").alias("c_custkey")).unionByName(customers.select("c_custkey"))
        old_customers = self.customers.before(version, wanted_customers)

        old_lines, same = lines_before(self.lines, version, parents, lines)

        live = join_order_periods(
            periods_since(old_customers, customers, CUSTOMER_IDENTITY), periods_since(old_orders, orders, ORDER_IDENTITY)
        )
        pairs = join_line_periods(periods_since(old_lines, lines, LINE_IDENTITY), live)
        deltas = reliable_checkpoint(period_deltas(pairs).where(F.col("seq") > F.lit(BEFORE_ALL)))
        groups = self.groups.before(version, deltas.select(*GROUP_KEY))
        states = (group_states_after_one if one_time else group_states_per_seq)(deltas, groups).withColumnRenamed("seq", "at")
        history = f"{self.root}/history/version={version}"
        states.write.mode("overwrite").parquet(history)
        states = self.spark.read.parquet(history)

        newest_orders = newest_events(old_orders, orders, ORDER_IDENTITY)
        last = F.max_by(F.struct("lines", "revenue"), "at").alias("last")
        together(
            lambda: self.customers.write(version, newest_events(old_customers, customers, CUSTOMER_IDENTITY)),
            lambda: self.orders.write(version, newest_orders),
            lambda: self.orders_by_customer.write(version, newest_orders),
            lambda: self.lines.write(version, newest_events(same, lines, LINE_IDENTITY)),
            lambda: self.groups.write(version, states.groupBy(*GROUP_KEY).agg(last).select(*GROUP_KEY, "last.*")),
        )
        return states

    def refresh(self, logs: ChangeLogs, after: int, upto: int) -> DataFrame:
        """Bring the view from one commit to a later one by the events between them; returns the view."""
        between = (F.col("seq") > after) & (F.col("seq") <= upto)
        rank, now = F.struct("seq", "event_id").alias("rank"), F.lit(upto).cast("bigint").alias("at")
        named = {"customer": logs.customers, "orders": logs.orders, "lineitem": logs.lines}
        self.apply(upto, {feed: log.where(between).select("*", rank, now, is_insert().alias("is_insert")) for feed, log in named.items()}, one_time=True)
        return self.view(upto)

    def compact(self, version: int) -> None:
        """Fold what was stored up to ``version``, so that later lookups read fewer files."""
        for table in (self.customers, self.orders, self.orders_by_customer, self.lines, self.groups):
            table.compact(version)

    def view(self, version: int | None = None) -> DataFrame:
        """The view as it stood after ``version``, or as it stands."""
        groups = self.groups.now() if version is None else self.groups.before(version + 1)
        if groups is None:
            return self.spark.createDataFrame([], f"l_orderkey bigint, o_orderdate date, o_shippriority int, revenue {TOTAL_REVENUE_TYPE}")
        return groups.where("lines > 0").select(*GROUP_KEY, "revenue")


def newest_events(before: DataFrame | None, events: DataFrame, identity: tuple[str, ...]) -> DataFrame:
    """``identity..., last`` for the rows that have events."""
    touched = events.select(*identity, "last")
    if before is not None:
        touched = touched.unionByName(before.select(*identity, "last").join(events.select(*identity), list(identity), "left_semi"))
    return touched.groupBy(*identity).agg(F.max("last").alias("last"))
