"""Joined lines over time, kept from change events that come in batches of any split and order.

A late event can reshape a past period of its row, so every batch appends what it changed:
``w = 1`` for a new period in which a line, its order and its customer are all current,
``-1`` for one that no longer holds. The weights of each period sum to 1 exactly when it is
a period of the full history.

Stored are the distinct events of every row. A batch works out the changed periods of its
own rows and joins them with stored rows below and above them; whatever joins without a
changed period was appended before. Batches are numbered from 0 and write into folders of
their own, so one that stopped half way is simply applied again.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerview.functions.money import line_revenue
from ledgerview.operators.changelog import validity_periods
from ledgerview.operators.joins import PAIR_COLUMNS
from ledgerview.plans.maintained import together, union_of
from ledgerview.plans.stored_rows import StoredRows
from ledgerview.session import reliable_checkpoint
from ledgerview.sources.tables import CUSTOMER_IDENTITY, LINE_IDENTITY, ORDER_IDENTITY

_OPEN = 2**62  # stands for "still current" when intersecting periods


def weighed_periods(events: DataFrame, identity: tuple[str, ...], w: int = 1) -> DataFrame:
    """``identity..., valid_from, valid_to, w``: the periods in which the rows of ``events`` are current."""
    end = F.coalesce(F.col("valid_to"), F.lit(_OPEN).cast("bigint")).alias("valid_to")
    periods = validity_periods(events, identity).select(*identity, "valid_from", end, F.lit(w).cast("bigint").alias("w"))
    return periods.where("valid_from < valid_to")


def changed_periods(before: DataFrame | None, events: DataFrame, identity: tuple[str, ...]) -> DataFrame:
    """The periods that ``events`` add to (``w = 1``) or take from (``-1``) those of the events ``before`` them."""
    if before is None:
        return weighed_periods(events, identity)
    before = before.select(*events.columns)
    both = weighed_periods(before.unionByName(events), identity).unionByName(weighed_periods(before, identity, -1))
    return both.groupBy(*identity, "valid_from", "valid_to").agg(F.sum("w").alias("w")).where("w <> 0")


def changed_and_stored(changed: DataFrame, stored: DataFrame | None, identity: tuple[str, ...]) -> DataFrame:
    """Changed periods, marked as ``fresh``, and the periods of the events ``stored``."""
    old = None if stored is None else weighed_periods(stored, identity).withColumn("fresh", F.lit(False))
    return union_of(changed.withColumn("fresh", F.lit(True)), old)


def _spread(key: str, hot: tuple[int, ...], salts: int, cols: tuple[str, ...]) -> Column:
    """Sub-key of a row on the large side: hot keys spread by a hash of the row, others 0."""
    if not hot:
        return F.lit(0)
    return F.when(F.col(key).isin(list(hot)), F.pmod(F.xxhash64(*cols), F.lit(salts)).cast("int")).otherwise(F.lit(0))


def _copies(key: str, hot: tuple[int, ...], salts: int) -> Column:
    """Sub-keys of a row on the small side: every sub-key for hot keys, else 0."""
    if not hot:
        return F.lit(0)
    every = F.sequence(F.lit(0), F.lit(salts - 1))
    return F.explode(F.when(F.col(key).isin(list(hot)), every).otherwise(F.array(F.lit(0))))


def join_periods(children: DataFrame, parents: DataFrame, keys: tuple[str, str], keep: list[str], hot: tuple[int, ...], salts: int) -> DataFrame:
    """Times in which a child and a parent are both current: ``keep``, ``valid_from, valid_to, w, fresh``.

    ``keys`` names the column of the children and that of the parents. Children of ``hot``
    keys are spread over ``salts`` sub-keys, and their parents copied to each.
    """
    child, parent = keys
    names = ("valid_from", "valid_to", "w", "fresh")
    left = children.withColumn("salt", _spread(child, hot, salts, tuple(c for c in children.columns if c not in names)))
    right = parents.select(
        *[c for c in parents.columns if c not in names], *[F.col(n).alias(f"p_{n}") for n in names], _copies(parent, hot, salts).alias("p_salt")
    )
    start, end = F.greatest("valid_from", "p_valid_from"), F.least("valid_to", "p_valid_to")
    met = (F.col(child) == F.col(parent)) & (F.col("salt") == F.col("p_salt")) & (start < end)
    return left.join(right, met, "inner").select(
        *keep, start.alias("valid_from"), end.alias("valid_to"), (F.col("w") * F.col("p_w")).alias("w"), (F.col("fresh") | F.col("p_fresh")).alias("fresh")
    )


class JoinedPeriods:
    """The stored events under ``root`` and the table ``deltas`` that batches append to.

    ``hot_orders`` and ``hot_customers`` are keys that hold a large share of the rows.
    ``timed`` says that events carry the commit they belong to; without it, a row counts
    only as it stands after all events seen so far.
    """

    def __init__(
        self, spark: SparkSession, root: str, deltas: str, hot_orders: tuple[int, ...] = (), hot_customers: tuple[int, ...] = (),
        salts: int = 16, timed: bool = True,
    ):
        self.spark, self.deltas, self.timed = spark, deltas, timed
        self.hot_orders, self.hot_customers, self.salts = hot_orders, hot_customers, salts
        stored = lambda name, identity, key: StoredRows(spark, f"{root}/{name}", (*identity, "event_id"), key)
        self.customers = stored("customers", CUSTOMER_IDENTITY, "c_custkey")
        self.orders = stored("orders", ORDER_IDENTITY, "o_orderkey")
        self.orders_by_customer = stored("orders_by_customer", ORDER_IDENTITY, "o_custkey")
        self.lines = stored("lines", LINE_IDENTITY, "l_orderkey")

    def apply(self, version: int, events: Mapping[str, DataFrame]) -> None:
        """Append what a batch of events (``customer``, ``orders``, ``lineitem``: identity, ``seq, event_id, op``) changes."""
        together(
            partial(self.customers.write, version, events["customer"]),
            partial(self.orders.write, version, events["orders"]),
            partial(self.orders_by_customer.write, version, events["orders"]),
            partial(self.lines.write, version, events["lineitem"]),
        )
        customers, orders, lines = (table.written(version) for table in (self.customers, self.orders, self.lines))
        before = lambda table, wanted: table.before(version, wanted) if version > 0 else None

        new_customers = changed_periods(before(self.customers, customers.select(*CUSTOMER_IDENTITY)), customers, CUSTOMER_IDENTITY)
        new_orders = changed_periods(before(self.orders, orders.select(*ORDER_IDENTITY)), orders, ORDER_IDENTITY)
        moved = before(self.orders_by_customer, customers.select(F.col("c_custkey").alias("o_custkey")))
        order_keys = union_of(lines.select(F.col("l_orderkey").alias("o_orderkey")), None if moved is None else moved.select("o_orderkey"))
        old_orders = before(self.orders, order_keys)
        owners = union_of(orders.select("o_custkey"), None if old_orders is None else old_orders.select("o_custkey"))
        old_customers = before(self.customers, owners.select(F.col("o_custkey").alias("c_custkey")))
        live = reliable_checkpoint(join_periods(
            changed_and_stored(new_orders, old_orders, ORDER_IDENTITY), changed_and_stored(new_customers, old_customers, CUSTOMER_IDENTITY),
            ("o_custkey", "c_custkey"), list(ORDER_IDENTITY), self.hot_customers, self.salts,
        ))

        # Lines whose order was never live join nothing, whatever their periods.
        wanted = live.select(F.col("o_orderkey").alias("l_orderkey"))
        lines = lines.join(wanted, "l_orderkey", "left_semi")
        new_lines = changed_periods(before(self.lines, lines.select(*LINE_IDENTITY)), lines, LINE_IDENTITY)
        old_lines = before(self.lines, live.where("fresh").select(F.col("o_orderkey").alias("l_orderkey")))
        pairs = join_periods(
            changed_and_stored(new_lines, old_lines, LINE_IDENTITY), live, ("l_orderkey", "o_orderkey"), list(PAIR_COLUMNS), self.hot_orders, self.salts
        )
        self._edges(pairs.where("fresh")).write.mode("overwrite").parquet(f"{self.deltas}/version={version}")

    def _edges(self, pairs: DataFrame) -> DataFrame:
        """An entry row at the start of each pair period and, if it has an end, an exit row with the opposite weight."""
        w = F.col("w").cast("int")
        if not self.timed:
            return pairs.select(*PAIR_COLUMNS, line_revenue().alias("revenue"), F.lit(None).cast("bigint").alias("seq"), w.alias("w"), (w > 0).alias("entry"))
        end = F.when(F.col("valid_to") < F.lit(_OPEN), F.col("valid_to"))
        edges = F.array(
            F.struct(F.col("valid_from").alias("seq"), w.alias("w"), F.lit(True).alias("entry")),
            F.struct(end.alias("seq"), (-w).alias("w"), F.lit(False).alias("entry")),
        )
        return pairs.select(*PAIR_COLUMNS, line_revenue().alias("revenue"), F.inline(edges)).where("entry OR seq IS NOT NULL")

    def compact(self, version: int) -> None:
        """Fold what was stored up to ``version``, so that later lookups read fewer files."""
        for table in (self.customers, self.orders, self.orders_by_customer, self.lines):
            table.compact(version)
