"""The shipping-priority view with a bound on how late a parent may arrive.

A row waits while its parent is missing: an order while its customer key has no current
customer in the segment, a line while its order key has no live order. Commits are applied
in ``seq`` order. A row whose wait began at commit ``b`` and that still waits after all
events up to ``b + lateness`` is dropped: it counts as absent until another insert, and it
leaves the stored state. Without a bound the view is that of ``plans.shipping_priority``.

A wait begins at the later of two commits: the one that inserted the row and the one at
which its key lost its parent. So rows store the first, keys the second, and a parent that
leaves and returns in time costs nothing per row. An index of deadlines names the keys
with a wait that may end in a batch; apart from those, only rows with events are read.

Each batch replays the short history of a row and its key in one fold over an array, with
built-in functions. Batches may hold any range of commits. State and stops: as in
``plans.maintained``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerview.functions.money import TOTAL_REVENUE_TYPE, line_revenue
from ledgerview.operators.aggregates import BEFORE_ALL
from ledgerview.operators.changelog import is_insert
from ledgerview.operators.joins import ViewParams
from ledgerview.plans.maintained import COMPACT_EVERY, together
from ledgerview.plans.ranges import AppendedRanges
from ledgerview.plans.stored_rows import StoredRows, read_if_any
from ledgerview.session import reliable_checkpoint
from ledgerview.sources.tables import GROUP_KEY, LINE_IDENTITY, ORDER_IDENTITY, ChangeLogs

DEFAULT_LATENESS = 200_000

_STEP = "struct<seq:bigint,own:boolean,parent:boolean>"
_STATE = "struct<since:bigint,lost:bigint,turns:array<struct<seq:bigint,w:int>>>"


def _steps(events: DataFrame, keys: tuple[str, ...], of_row: bool) -> DataFrame:
    """``keys..., steps``: what happened to each row (``own``) or key (``parent``), one step per commit."""
    happened = F.max_by(is_insert(), "event_id").alias("happened")
    none = F.lit(None).cast("boolean")
    step = F.struct("seq", *[F.col("happened") if own == of_row else none for own in (True, False)]).cast(_STEP)
    return events.groupBy(*keys, "seq").agg(happened).groupBy(*keys).agg(F.collect_list(step).alias("steps"))


def replay(steps: Column, since: Column, lost: Column, lateness: int) -> Column:
    """What a row went through: ``since`` when it is present, ``lost`` when its key lost its parent, and its ``turns``.

    ``since`` is null for an absent row, ``lost`` for a key with a parent. A turn is a
    commit at which the row and its parent came together (``w = 1``) or apart (-1).
    """

    def apply(state: Column, step: Column) -> Column:
        late = F.greatest(state["since"], state["lost"]) + lateness < step["seq"]
        kept = F.when(state["since"].isNotNull() & state["lost"].isNotNull() & late, F.lit(None)).otherwise(state["since"])
        since = F.when(step["own"].isNull(), kept).when(step["own"], F.coalesce(kept, step["seq"]))
        lost = F.when(step["parent"].isNull(), state["lost"]).when(~step["parent"], F.coalesce(state["lost"], step["seq"]))
        was, together_now = (a.isNotNull() & b.isNull() for a, b in ((state["since"], state["lost"]), (since, lost)))
        turn = F.array(F.struct(step["seq"].alias("seq"), (together_now.cast("int") - was.cast("int")).alias("w")))
        turns = F.when(was == together_now, state["turns"]).otherwise(F.concat(state["turns"], turn))
        return F.struct(since.alias("since"), lost.alias("lost"), turns.alias("turns")).cast(_STATE)

    start = F.struct(since.alias("since"), lost.alias("lost"), F.array().alias("turns")).cast(_STATE)
    return F.aggregate(F.array_sort(steps), start, apply)


class BoundedView:
    """The view's stored state under ``root``; ``params`` and ``lateness`` stay the same for its life."""

    def __init__(self, spark: SparkSession, root: str, params: ViewParams = ViewParams(), lateness: int = DEFAULT_LATENESS):
        self.spark, self.root, self.params, self.lateness = spark, root.rstrip("/"), params, lateness
        stored = lambda name, identity, key, gone=None: StoredRows(spark, f"{self.root}/{name}", identity, key, gone=gone)
        self.customers = stored("customers", ("o_custkey",), "o_custkey")
        self.orders = stored("orders", ORDER_IDENTITY, "o_custkey", "since IS NULL")
        self.live_orders = stored("live_orders", ORDER_IDENTITY, "o_orderkey", "NOT live")
        self.order_keys = stored("order_keys", ("l_orderkey",), "l_orderkey")
        self.lines = stored("lines", LINE_IDENTITY, "l_orderkey", "since IS NULL")
        self.totals = stored("totals", ("l_orderkey",), "l_orderkey", "lines = 0")
        self.groups = stored("groups", GROUP_KEY, "l_orderkey")

    def apply(self, after: int, upto: int, logs: ChangeLogs) -> None:
        """Apply the commits after ``after`` up to ``upto``; ``after`` is the end of the batch before."""
        batch = (F.col("seq") > after) & (F.col("seq") <= upto)
        customers = logs.customers.where(batch & self.params.customer_filter()).withColumnRenamed("c_custkey", "o_custkey")
        orders, lines = logs.orders.where(batch & self.params.order_filter()), logs.lines.where(batch & self.params.line_filter())

        steps = reliable_checkpoint(_steps(customers, ("o_custkey",), of_row=False))
        customers = self._replay_keys(self.customers, upto, steps)
        # All orders of a customer that comes or leaves turn with it.
        due = steps.select("o_custkey").unionByName(self._due(self.orders, after, upto))
        orders = self._replay_rows(self.orders, upto, _steps(orders, ORDER_IDENTITY, of_row=True), self.customers, steps, due)

        counted = reliable_checkpoint(self._order_key_steps(upto, orders))
        steps = counted.select("l_orderkey", "steps")
        order_keys = self._replay_keys(self.order_keys, upto, steps)
        left_long_ago = F.exists("steps", lambda s: ~s["parent"] & (s["seq"] + self.lateness <= upto))
        due = steps.where(left_long_ago).select("l_orderkey").unionByName(self._due(self.lines, after, upto))
        lines = self._replay_rows(self.lines, upto, _steps(lines, LINE_IDENTITY, of_row=True), self.order_keys, steps, due)

        turned = F.expr("int(since IS NOT NULL) - int(was_since IS NOT NULL)")
        change = lines.groupBy("l_orderkey").agg(F.sum(turned * line_revenue()).alias("d_revenue"), F.sum(turned).alias("d_lines"))
        totals = reliable_checkpoint(self.totals.added(upto, change, "revenue", "lines"))
        live = orders.select(*ORDER_IDENTITY, F.expr("since IS NOT NULL AND lost IS NULL").alias("live"))
        together(
            lambda: self.customers.write(upto, customers),
            lambda: self.orders.write(upto, orders.select(*ORDER_IDENTITY, "since")),
            lambda: self.live_orders.write(upto, live),
            lambda: self.order_keys.write(upto, order_keys.join(counted.select("l_orderkey", "live"), "l_orderkey")),
            lambda: self.lines.write(upto, lines.select(*LINE_IDENTITY, "since")),
            lambda: self.totals.write(upto, totals.select("l_orderkey", F.col("revenue").cast(TOTAL_REVENUE_TYPE).alias("revenue"), "lines")),
            lambda: self._note_deadlines(self.orders, upto, orders, customers),
            lambda: self._note_deadlines(self.lines, upto, lines, order_keys),
        )
        touched = totals.select("l_orderkey").unionByName(live.select(F.col("o_orderkey").alias("l_orderkey"))).distinct()
        self.groups.write(upto, self._changed_groups(upto, reliable_checkpoint(touched)))

    def _replay_keys(self, stored: StoredRows, version: int, steps: DataFrame) -> DataFrame:
        """When each key with ``steps`` lost its parent, null if it has one after the batch."""
        keys = _with_lost(stored, version, steps)
        after = replay(F.col("steps"), F.lit(None).cast("bigint"), F.col("lost"), self.lateness)["lost"]
        return reliable_checkpoint(keys.select(stored.key, after.alias("lost")))

    def _replay_rows(self, stored: StoredRows, version: int, events: DataFrame, keys: StoredRows, key_steps: DataFrame, due: DataFrame) -> DataFrame:
        """``identity..., was_since, since, lost, turns`` of the rows with events and the stored rows of the keys ``due``."""
        identity, (key,) = list(stored.identity), keys.identity
        rows = events.select(*identity, F.lit(None).cast("bigint").alias("since"), "steps")
        for wanted in (events.select(*identity), due):
            found = stored.before(version, wanted)
            if found is not None:
                rows = rows.unionByName(found.select(*identity, "since", F.array().cast(f"array<{_STEP}>").alias("steps")))
        rows = rows.groupBy(*identity).agg(F.max("since").alias("was_since"), F.flatten(F.collect_list("steps")).alias("own_steps"))
        rows = _with_lost(keys, version, rows).join(key_steps, key, "left")
        # The last step is no event; it ends waits that are over by the end of the batch.
        end = F.array(F.struct(F.lit(version + 1), F.lit(None), F.lit(None)).cast(_STEP))
        steps = F.concat("own_steps", F.coalesce("steps", F.array().cast(f"array<{_STEP}>")), end)
        state = replay(steps, F.col("was_since"), F.col("lost"), self.lateness).alias("state")
        return reliable_checkpoint(rows.select(*identity, "was_since", state).select(*identity, "was_since", "state.*"))

    def _order_key_steps(self, version: int, orders: DataFrame) -> DataFrame:
        """``l_orderkey, live, steps``: how many live orders a key has after the batch, and whether it had any after each turn."""
        turns = orders.select(F.col("o_orderkey").alias("l_orderkey"), F.inline("turns")).groupBy("l_orderkey", "seq").agg(F.sum("w").alias("d"))
        counts = self.order_keys.added(version, turns.groupBy("l_orderkey").agg(F.sum("d").alias("d_live")), "live")
        in_order = Window.partitionBy("l_orderkey").orderBy("seq")
        some = (F.sum("d").over(in_order) + F.col("live_before") > 0).alias("some")
        step = F.struct("seq", F.lit(None), "some").cast(_STEP)
        return turns.join(counts, "l_orderkey").select("l_orderkey", "seq", "live", some).groupBy("l_orderkey").agg(
            F.first("live").alias("live"), F.collect_list(step).alias("steps")
        )

    def _due(self, stored: StoredRows, after: int, upto: int) -> DataFrame:
        """Keys with a wait that may end between two commits."""
        noted = read_if_any(self.spark, f"{stored.path}/deadlines")
        if noted is None:
            return self.spark.createDataFrame([], f"{stored.key} bigint")
        return noted.where((F.col("version") < upto) & (F.col("deadline") > after) & (F.col("deadline") <= upto)).select(stored.key)

    def _note_deadlines(self, stored: StoredRows, version: int, rows: DataFrame, keys: DataFrame) -> None:
        """Extend the index by the waits that were left open: of rows, and of all rows of a key that lost its parent."""
        of_rows = rows.where("since IS NOT NULL AND lost IS NOT NULL").select(stored.key, F.greatest("since", "lost").alias("began"))
        began = of_rows.unionByName(keys.where("lost IS NOT NULL").select(stored.key, F.col("lost").alias("began"))).distinct()
        deadlines = began.select(stored.key, (F.col("began") + self.lateness).alias("deadline"))
        # In order, so that a lookup skips the parts of the files with other deadlines.
        deadlines.repartitionByRange("deadline").sortWithinPartitions("deadline").write.mode("overwrite").parquet(
            f"{stored.path}/deadlines/version={version}"
        )

    def _changed_groups(self, version: int, keys: DataFrame) -> DataFrame:
        """Groups of some order keys that are in the view, or were before the batch; ``is_valid`` is false for those that left."""
        orders = self.live_orders.before(version + 1, keys.select(F.col("l_orderkey").alias("o_orderkey")))
        group = orders.groupBy(F.col("o_orderkey").alias("l_orderkey"), "o_orderdate", "o_shippriority").agg(F.count_if("live").alias("orders"))
        # Each line counts once for every live order of its key.
        joined = group.join(self.totals.before(version + 1, keys), "l_orderkey").select(
            *GROUP_KEY, (F.col("orders") * F.col("revenue")).cast(TOTAL_REVENUE_TYPE).alias("revenue"), F.expr("orders > 0 AND lines > 0").alias("is_valid")
        )
        was = self.groups.before(version, keys)
        if was is None:
            return joined.where("is_valid")
        was = was.select(*GROUP_KEY, F.col("is_valid").alias("was_valid"), F.col("revenue").alias("was_revenue"))
        changed = F.expr("is_valid <> coalesce(was_valid, false) OR (is_valid AND revenue <> was_revenue)")
        return joined.join(was, list(GROUP_KEY), "left").where(changed).select(*joined.columns)

    def compact(self, version: int) -> None:
        """Fold what was stored up to ``version``; dropped and deleted rows leave the stored state."""
        for table in (self.customers, self.orders, self.live_orders, self.order_keys, self.lines, self.totals, self.groups):
            table.compact(version)

    def view(self) -> DataFrame:
        """The view after the last batch."""
        return self.groups.now().where("is_valid").select(*GROUP_KEY, "revenue")


def _with_lost(keys: StoredRows, version: int, rows: DataFrame) -> DataFrame:
    """``rows`` with when their key ``lost`` its parent: null if it has one, before all if it never had."""
    never = F.lit(BEFORE_ALL)
    stored = keys.before(version, rows.select(keys.key))
    if stored is None:
        return rows.withColumn("lost", never)
    known = stored.select(keys.key, F.struct("lost").alias("known"))
    return rows.join(known, keys.key, "left").withColumn("lost", F.when(F.col("known").isNull(), never).otherwise(F.col("known.lost"))).drop("known")


def bounded_view(
    spark: SparkSession, logs: ChangeLogs, root: str, params: ViewParams = ViewParams(), lateness: int = DEFAULT_LATENESS, batches: int = 1
) -> DataFrame:
    """Apply the commits since the last call in ``batches`` ranges, and return the view after them."""
    view = BoundedView(spark, f"{root.rstrip('/')}/view", params, lateness)
    ranges = AppendedRanges(spark, f"{root.rstrip('/')}/_progress")
    seqs = logs.customers.select("seq").unionByName(logs.orders.select("seq")).unionByName(logs.lines.select("seq"))
    first, last = seqs.agg(F.min("seq") - 1, F.max("seq")).first()
    done = ranges.done()
    start = first if done is None else done
    ends = [] if last is None or last <= start else [start + (last - start) * n // batches for n in range(1, batches + 1)]
    for n, (after, upto) in enumerate(ranges.open(ends), 1):
        view.apply(BEFORE_ALL if after is None else after, upto, logs)
        if n % COMPACT_EVERY == 0 or upto == last:
            view.compact(upto)
    return view.view()
