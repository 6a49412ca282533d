"""Further streaming jobs over the change logs: normalization, snapshot upserts, alerts, result text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerview.functions.render import result_line
from ledgerview.operators import aggregates, joins
from ledgerview.operators.changelog import is_insert
from ledgerview.operators.history import order_report_json
from ledgerview.operators.joins import ViewParams
from ledgerview.operators.running import running_totals
from ledgerview.plans.maintained import COMPACT_EVERY, SHOWS, MaintainedView
from ledgerview.plans.ranges import AppendedRanges
from ledgerview.plans.returned_items import SHOWN, ReturnedItems
from ledgerview.plans.snapshots import DEFAULT_BUCKETS, merge_events, snapshot_summary, stored_buckets
from ledgerview.sources.tables import ATTRIBUTES_OF_LOG, GROUP_KEY, IDENTITY_OF_LOG, LOG_NAMES, SNAPSHOT_OF_LOG, ChangeLogs
from ledgerview.streaming import state as st
from ledgerview.streaming.pipeline import DEFAULT_STATE_BUCKETS, follow_logs, run_to_end, latest_per_key, stateful_by_identity


def _append(frame: DataFrame, path: str, checkpoint: str) -> None:
    query = (
        frame.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


NORMALIZED_SCHEMA = "log string, event_id bigint, seq bigint, op string, kept boolean, version bigint"
NORMALIZED_COLUMNS = ["log", "event_id", "seq", "op", "kept", "version"]


def normalize_streams(
    spark: SparkSession, logs: dict[str, DataFrame], root: str, buckets: int = DEFAULT_STATE_BUCKETS
) -> DataFrame:
    """Pass on only the events that change the current rows, from the three logs read as streams.

    Per row identity the state keeps its distinct events; when a late event
    changes the verdict on events already passed on, the correction is appended
    with a higher version. The passed-on set is the latest verdict per event.
    """
    root = root.rstrip("/")
    buckets = stored_buckets(spark, root, buckets)
    for name in LOG_NAMES:
        identity = IDENTITY_OF_LOG[name]
        verdicts = stateful_by_identity(
            logs[name], identity, st.normalization_step(name), NORMALIZED_SCHEMA, NORMALIZED_COLUMNS, buckets
        )
        _append(verdicts, f"{root}/verdicts/{name}", f"{root}/checkpoints/{name}")
    parts = [spark.read.schema(NORMALIZED_SCHEMA).parquet(f"{root}/verdicts/{name}") for name in LOG_NAMES]
    verdicts = parts[0].unionByName(parts[1]).unionByName(parts[2])
    latest = latest_per_key(verdicts, ("log", "event_id"), "version")
    return latest.where("kept").select("log", "event_id", "seq", "op")


def snapshot_upserts(
    spark: SparkSession, logs: dict[str, DataFrame], root: str, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Stream each log into its snapshot table, merging every micro-batch on row identity.

    A merge rewrites only the snapshot buckets its micro-batch touches, and
    folding already-applied events changes nothing, so a replayed micro-batch
    leaves the snapshots unchanged.
    """
    root = root.rstrip("/")
    for name in LOG_NAMES:
        path = f"{root}/{SNAPSHOT_OF_LOG[name]}"

        def merge(batch: DataFrame, batch_id: int, name=name, path=path) -> None:
            merge_events(spark, path, batch, IDENTITY_OF_LOG[name], ATTRIBUTES_OF_LOG[name], buckets)

        query = (
            logs[name].writeStream.foreachBatch(merge)
            .option("checkpointLocation", f"{root}/checkpoints/{name}")
            .trigger(availableNow=True)
            .start()
        )
        run_to_end(query)
    return snapshot_summary(spark, root)


ALERT_SCHEMA = "event_id bigint, seq bigint, o_orderkey bigint, report string, alert boolean, version bigint"
ALERT_COLUMNS = ["event_id", "seq", "o_orderkey", "report", "alert", "version"]


def duplicate_key_alerts(
    spark: SparkSession, order_log: DataFrame, root: str, buckets: int = DEFAULT_STATE_BUCKETS
) -> DataFrame:
    """Alerts for orders inserted while their key already has a current row, as the log streams in.

    State is kept per order key; a late event that changes an earlier verdict
    appends a correction with a higher version. The alert table is the latest
    verdict per event, with the inserted order's JSON report.
    """
    root = root.rstrip("/")
    buckets = stored_buckets(spark, root, buckets)
    verdicts = stateful_by_identity(
        order_log, ("o_orderkey",), st.duplicate_key_step, ALERT_SCHEMA, ALERT_COLUMNS, buckets,
        ident=order_report_json(),
    )
    _append(verdicts, f"{root}/verdicts", f"{root}/checkpoints/alerts")
    latest = latest_per_key(spark.read.schema(ALERT_SCHEMA).parquet(f"{root}/verdicts"), ("event_id",), "version")
    return latest.where("alert").select("event_id", "seq", "o_orderkey", "report")


def _append_lines(spark: SparkSession, rendered: DataFrame, root: str, upto: int, order: str) -> None:
    """Write the lines of a range as a table, ``lines/upto=N``, and as text in ``order``, ``text/upto=N``."""
    lines, text = (f"{root}/{kind}/upto={upto}" for kind in ("lines", "text"))
    rendered.write.mode("overwrite").parquet(lines)
    ordered = spark.read.parquet(lines).repartitionByRange(order, "line").sortWithinPartitions(order, "line")
    ordered.select("line").write.mode("overwrite").text(text)


RESULT_SCHEMA = "ordinal bigint, seq bigint, line string, upto bigint"


def result_text(spark: SparkSession, logs: ChangeLogs, root: str, params: ViewParams = ViewParams()) -> DataFrame:
    """Append one text line per joined-line change since the last call, in update order.

    Each call writes the lines of the commits that came since the one before into a
    folder of their own, named by its last commit (``lines/upto=N`` with ordinals,
    ``text/upto=N`` as text), and leaves earlier folders alone. If a call stopped half
    way, the next one first repeats its commits into the same folder. Commits are applied in ``seq`` order, so a
    line's ordinal never changes once its commit is written. Ordinals come from a
    block-wise running count, so no single task numbers all lines.
    """
    root = root.rstrip("/")
    last = max((logs.by_name(n).agg(F.max("seq")).first()[0] or 0) for n in LOG_NAMES)
    for done, upto in AppendedRanges(spark, f"{root}/_progress").open([last]):
        updates = aggregates.running_updates(joins.revenue_deltas(logs, params, as_of=upto))
        order = ["seq", *aggregates.DELTA_ORDER[1:], *GROUP_KEY]
        numbered = running_totals(updates, [], order, {"ordinal": F.lit(1).cast("bigint")})
        fresh = numbered if done is None else numbered.where(F.col("seq") > done)
        rendered = fresh.select(F.col("ordinal").cast("bigint").alias("ordinal"), "seq", result_line().alias("line"))
        _append_lines(spark, rendered, root, upto, "ordinal")
    return spark.read.schema(RESULT_SCHEMA).parquet(f"{root}/lines").drop("upto")


ARRIVAL_SCHEMA = "logged_at timestamp, line string, upto bigint"


def result_text_by_arrival(
    spark: SparkSession, logs: ChangeLogs, root: str, params: ViewParams = ViewParams(), batches: int = 1
) -> DataFrame:
    """Append one text line for each group that an arrival changes, when log rows come out of commit order.

    Rows arrive in the order of ``logged_at``; among those that have arrived, events take
    effect in ``seq`` order. Each call takes the arrivals since the last one, in ``batches``
    spans of time, and carries the view on from its stored state. A removed group gets a
    line with ``isValid=false``. Written lines never change, and no row may arrive later
    with a ``logged_at`` that was already taken.
    """
    root = root.rstrip("/")
    view = MaintainedView(spark, f"{root}/view", params)
    arrived = {
        feed: log.select("*", F.unix_micros("logged_at").alias("at"), F.struct("seq", "event_id").alias("rank"), is_insert().alias("is_insert"))
        for feed, log in (("customer", logs.customers), ("orders", logs.orders), ("lineitem", logs.lines))
    }
    ranges = AppendedRanges(spark, f"{root}/_progress")
    spans = [log.agg(F.min("at"), F.max("at")).first() for log in arrived.values()]
    first, last = min((s[0] for s in spans if s[0] is not None), default=None), max((s[1] for s in spans if s[1] is not None), default=None)
    start = first if ranges.done() is None else max(first, ranges.done())
    ends = [] if last is None or last < start else [start + (last - start) * n // batches for n in range(1, batches + 1)]
    for done, upto in ranges.open(ends):
        new = (F.col("at") <= upto) if done is None else (F.col("at") > done) & (F.col("at") <= upto)
        states = view.apply(upto, {feed: log.where(new) for feed, log in arrived.items()})
        valid = F.col("lines") > 0
        line = result_line(valid, revenue=F.when(valid, F.col("revenue")).otherwise(F.lit(0)))
        shown = states.where(F.expr(SHOWS)).select(F.timestamp_micros("at").alias("logged_at"), line.alias("line"))
        _append_lines(spark, shown, root, upto, "logged_at")
    return spark.read.schema(ARRIVAL_SCHEMA).parquet(f"{root}/lines").drop("upto")


def maintained_view(
    spark: SparkSession, logs: dict[str, DataFrame], root: str, params: ViewParams = ViewParams(), every: str | None = None
) -> MaintainedView:
    """Keep the shipping-priority view current from the three logs, whose events may come in any order and split.

    Each micro-batch looks up and writes only rows that its events can affect; changed
    groups go to an update sink keyed by group, emptied ones with no lines and revenue 0.
    """
    root = root.rstrip("/")
    view = MaintainedView(spark, f"{root}/view", params)
    filters = {"cust_log": params.customer_filter(), "order_log": params.order_filter(), "line_log": params.line_filter()}
    rank, now = F.struct("seq", "event_id").alias("rank"), F.lit(0).cast("bigint").alias("at")
    events = {name: logs[name].where(filters[name]).select(*IDENTITY_OF_LOG[name], rank, now, is_insert().alias("is_insert")) for name in LOG_NAMES}

    def apply(batch_id: int, batch: dict[str, DataFrame]) -> None:
        view.apply(batch_id, {SNAPSHOT_OF_LOG[name]: frame for name, frame in batch.items()}, one_time=True)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            view.compact(batch_id)

    follow_logs(root, events, apply, every)
    return view


def returned_items_view(
    spark: SparkSession, logs: dict[str, DataFrame], nation: DataFrame, root: str, quarter: str = "1993-10-01", every: str | None = None
) -> ReturnedItems:
    """Keep the returned-item report current from the three logs (``every``: see ``follow_logs``)."""
    root = root.rstrip("/")
    report = ReturnedItems(spark, f"{root}/report", nation, quarter)
    needed = {"cust_log": SHOWN, "order_log": (), "line_log": ("l_returnflag",)}
    events = {name: logs[name].select(*IDENTITY_OF_LOG[name], "seq", "event_id", "op", *needed[name]) for name in LOG_NAMES}
    follow_logs(root, events, lambda batch_id, batch: report.apply(batch_id, *batch.values()), every)
    return report
