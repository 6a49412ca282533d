"""The returned-item report, kept current under inserts and deletes that come in any order.

Per customer: the revenue lost on returned lines of the orders of one quarter. A line
counts for a customer once, however many of the customer's orders have its key, and as
long as one of them is left. So the number of matching orders is stored for each line and
customer, and only a change between none and some changes the customer's revenue.

Each batch writes the customers whose report changed into an update sink keyed by
customer; one whose last counting line or customer row left is marked as gone. Stored
state and stops: as in ``plans.maintained``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerview.functions.money import TOTAL_REVENUE_TYPE
from ledgerview.operators.aggregates import BEFORE_ALL
from ledgerview.operators.changelog import is_insert
from ledgerview.operators.joins import join_line_periods, period_deltas
from ledgerview.plans.maintained import COMPACT_EVERY, last_events, lines_before, newest_events, periods_since, together
from ledgerview.plans.stored_rows import StoredRows
from ledgerview.session import reliable_checkpoint
from ledgerview.sources.tables import CUSTOMER_IDENTITY, LINE_IDENTITY, ORDER_IDENTITY

SHOWN = ("c_name", "c_acctbal", "c_nationkey", "c_address", "c_phone", "c_comment")
REPORT = ("c_custkey", "c_name", "revenue", "c_acctbal", "n_name", "c_address", "c_phone", "c_comment")


class ReturnedItems:
    """The report's stored state under ``root``, for the quarter that starts at ``quarter`` (``yyyy-mm-dd``)."""

    def __init__(self, spark: SparkSession, root: str, nation: DataFrame, quarter: str = "1993-10-01"):
        self.spark, self.root, self.quarter = spark, root.rstrip("/"), quarter
        self.nation = nation.groupBy(F.col("n_nationkey").alias("c_nationkey")).agg(F.min("n_name").alias("n_name"))
        stored = lambda name, identity, key: StoredRows(spark, f"{self.root}/{name}", identity, key)
        self.customers = stored("customers", CUSTOMER_IDENTITY, "c_custkey")
        self.orders = stored("orders", ORDER_IDENTITY, "o_orderkey")
        self.lines = stored("lines", LINE_IDENTITY, "l_orderkey")
        self.matches = stored("matches", ("o_custkey", *LINE_IDENTITY), "l_orderkey")
        self.totals = stored("totals", ("o_custkey",), "o_custkey")
        self.sink = stored("report", ("c_custkey",), "c_custkey")

    def apply(self, version: int, customers: DataFrame, orders: DataFrame, lines: DataFrame) -> None:
        """Apply a batch of rows of the three change logs."""
        ranked = lambda log, counts=F.lit(True): log.select(
            "*", F.struct("seq", "event_id").alias("rank"), F.lit(0).cast("bigint").alias("at"), (is_insert() & counts).alias("is_insert")
        )
        start = F.lit(self.quarter).cast("date")
        in_quarter = (F.col("o_orderdate") >= start) & (F.col("o_orderdate") < F.add_months(start, 3))
        # A line that isn't returned counts as absent: the flag is an attribute and may change.
        returned = F.coalesce(F.col("l_returnflag") == "R", F.lit(False))
        events = [
            last_events(ranked(customers), CUSTOMER_IDENTITY, SHOWN),
            last_events(ranked(orders.where(in_quarter)), ORDER_IDENTITY),
            last_events(ranked(lines, returned), LINE_IDENTITY),
        ]
        customers, orders, lines = together(*[lambda f=f: reliable_checkpoint(f) for f in events])

        order_keys = orders.select("o_orderkey").unionByName(lines.select(F.col("l_orderkey").alias("o_orderkey")))
        old_orders = self.orders.before(version, order_keys)
        old_lines, same = lines_before(self.lines, version, orders.select("o_orderkey"), lines)
        pairs = join_line_periods(periods_since(old_lines, lines, LINE_IDENTITY), periods_since(old_orders, orders, ORDER_IDENTITY))
        deltas = period_deltas(pairs).where(F.col("seq") > F.lit(BEFORE_ALL))
        change = reliable_checkpoint(deltas.groupBy(*self.matches.identity).agg(F.sum("w").alias("d_orders"), F.first("revenue").alias("line_revenue")))
        matches = reliable_checkpoint(self.matches.added(version, change, "orders"))

        turned = F.expr("int(orders > 0) - int(orders_before > 0)")
        moved = matches.groupBy("o_custkey").agg(F.sum(turned * F.col("line_revenue")).alias("d_revenue"), F.sum(turned).alias("d_lines"))
        totals = reliable_checkpoint(self.totals.added(version, moved, "revenue", "lines"))
        together(
            lambda: self.orders.write(version, newest_events(old_orders, orders, ORDER_IDENTITY)),
            lambda: self.lines.write(version, newest_events(same, lines, LINE_IDENTITY)),
            lambda: self.customers.write(version, newest_events(self.customers.before(version, customers.select(*CUSTOMER_IDENTITY)), customers, CUSTOMER_IDENTITY)),
            lambda: self.matches.write(version, matches.select(*self.matches.identity, "orders")),
            lambda: self.totals.write(version, totals.select("o_custkey", F.col("revenue").cast(TOTAL_REVENUE_TYPE).alias("revenue"), "lines")),
        )
        touched = customers.select("c_custkey").unionByName(totals.select(F.col("o_custkey").alias("c_custkey"))).distinct()
        self.sink.write(version, self._rows(version + 1, reliable_checkpoint(touched)))
        if version % COMPACT_EVERY == COMPACT_EVERY - 1:
            for table in (self.customers, self.orders, self.lines, self.matches, self.totals, self.sink):
                table.compact(version)

    def _rows(self, version: int, keys: DataFrame) -> DataFrame:
        """The report's rows of some customers before ``version``; ``reported`` is false for those not in it."""
        current = self.customers.before(version, keys).where("last.is_insert")
        newest = F.min_by("last", F.struct(-F.col("last.rank.seq"), F.col("c_mktsegment"))).alias("last")
        shown = current.groupBy("c_custkey").agg(newest).select("c_custkey", *[f"last.{c}" for c in SHOWN])
        totals = self.totals.before(version, keys.select(F.col("c_custkey").alias("o_custkey"))).withColumnRenamed("o_custkey", "c_custkey")
        rows = keys.join(totals.where("lines > 0"), "c_custkey", "left").join(shown.withColumn("present", F.lit(True)), "c_custkey", "left")
        reported = F.col("lines").isNotNull() & F.col("present").isNotNull()
        return rows.join(self.nation, "c_nationkey", "left").select(*REPORT, reported.alias("reported"))

    def report(self) -> DataFrame:
        """The report as it stands."""
        return self.sink.now().where("reported").select(*REPORT)

