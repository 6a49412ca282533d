"""Ready-to-run jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder of parquet tables (``cust_log.parquet``,
``order_log.parquet``, ``line_log.parquet``, ``cust_text.parquet``, ...,
``customer.parquet``, ``orders.parquet``, ``lineitem.parquet``). Jobs use the
default view parameters (segment ``BUILDING``, cutoff ``1995-03-15``); the
functions they call take every parameter explicitly.

Jobs that must persist something (snapshot tables, quarantine, result text,
streaming checkpoints and sinks) write under a fresh folder inside the shared
checkpoint folder of the session (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerview.functions.render import result_line
from ledgerview.operators import aggregates, history, joins, profile
from ledgerview.operators.changelog import current_rows
from ledgerview.operators.joins import PAIR_COLUMNS, ViewParams
from ledgerview.plans import shipping_priority as sp
from ledgerview.plans import bounded_lateness, snapshots, text_job
from ledgerview.plans.maintained import MaintainedView
from ledgerview.session import work_dir
from ledgerview.sources import text_feeds
from ledgerview.sources.tables import (
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_IDENTITY,
    LINE_ATTRIBUTES,
    LINE_IDENTITY,
    LOG_NAMES,
    ORDER_ATTRIBUTES,
    ORDER_IDENTITY,
    ChangeLogs,
    read_change_logs,
    read_table,
)
from ledgerview.streaming import pipeline as stream
from ledgerview.streaming import jobs as stream_jobs

DEFAULT = ViewParams()


def _logs(spark: SparkSession, data_dir: str) -> ChangeLogs:
    return read_change_logs(spark, data_dir)


def _texts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {feed: read_table(spark, data_dir, table) for feed, table in text_feeds.FEED_TABLES.items()}


def commit_bounds(logs: ChangeLogs) -> tuple[int, int, int]:
    """Smallest, middle and largest commit over the three logs (one aggregated row)."""
    seqs = logs.customers.select("seq").unionByName(logs.orders.select("seq")).unionByName(logs.lines.select("seq"))
    row = seqs.groupBy().agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    return int(row.lo), (int(row.lo) + int(row.hi)) // 2, int(row.hi)


# ---------------------------------------------------------------- the view


def q3_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The view over the shared customer/orders/lineitem tables, every row an insert."""
    return sp.shipping_priority_snapshot(
        read_table(spark, data_dir, "customer"), read_table(spark, data_dir, "orders"),
        read_table(spark, data_dir, "lineitem"), DEFAULT,
    )


def q3_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The view after every insert and delete of the three change logs."""
    return sp.shipping_priority_as_of(_logs(spark, data_dir), DEFAULT)


def q3_as_of_seq(spark: SparkSession, data_dir: str) -> DataFrame:
    """The view as of the middle commit of the logs."""
    logs = _logs(spark, data_dir)
    _, mid, _ = commit_bounds(logs)
    return sp.shipping_priority_as_of(logs, DEFAULT, as_of=mid)


def q3_all_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The view for every segment value held by a current customer (dirty variants are their own segments)."""
    return sp.shipping_priority_all_segments(_logs(spark, data_dir), DEFAULT)


def q3_top_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten groups of the final view with the highest revenue, ranked as standard Q3 presents them."""
    return sp.top_orders(sp.shipping_priority_as_of(_logs(spark, data_dir), DEFAULT), 10)


def q3_view_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups added, removed or changed between the middle and the last commit."""
    logs = _logs(spark, data_dir)
    _, mid, hi = commit_bounds(logs)
    return sp.view_diff(sp.shipping_priority_as_of(logs, DEFAULT, mid), sp.shipping_priority_as_of(logs, DEFAULT, hi))


def q3_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the view at the middle commit, then refresh it to the last commit from the changes between them."""
    logs = _logs(spark, data_dir)
    lo, mid, hi = commit_bounds(logs)
    view = MaintainedView(spark, work_dir(spark, "stored-view"), DEFAULT)
    view.refresh(logs, lo - 1, mid)
    return view.refresh(logs, mid, hi)


def view_summary_per_seq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined lines, group count and total revenue of the view after every commit of the logs."""
    logs = _logs(spark, data_dir)
    seqs = logs.customers.select("seq").unionByName(logs.orders.select("seq")).unionByName(logs.lines.select("seq"))
    return aggregates.summary_per_seq(joins.revenue_deltas(logs, DEFAULT), seqs)


# ---------------------------------------------------------------- deltas and aggregates


def revenue_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entry (w = 1) and exit (w = -1) of a line-and-order pair in the joined set, by commit."""
    return joins.revenue_deltas(_logs(spark, data_dir), DEFAULT)


def retractable_revenue_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and joined-line count per group over all deltas, keeping groups that emptied."""
    return aggregates.retractable_sum(joins.revenue_deltas(_logs(spark, data_dir), DEFAULT))


def running_revenue_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every delta, its group's new running revenue, line count and validity."""
    return aggregates.running_updates(joins.revenue_deltas(_logs(spark, data_dir), DEFAULT))


def group_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tombstone each time a group loses its last joined line."""
    return aggregates.tombstones(joins.revenue_deltas(_logs(spark, data_dir), DEFAULT))


def joined_line_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each joined line-and-order pair's maximal periods of being joined, as commit ranges."""
    periods = joins.pair_periods(_logs(spark, data_dir), DEFAULT)
    return periods.select(*PAIR_COLUMNS, "revenue", "valid_from", "valid_to")


def late_parent_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of stored lines into the joined set caused by their order or customer arriving."""
    return joins.late_parent_releases(_logs(spark, data_dir), DEFAULT)


def cascade_retraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exits from the joined set caused by the order or customer leaving while the line stays."""
    return joins.cascade_retractions(_logs(spark, data_dir), DEFAULT)


def semi_join_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders dated before the cutoff whose customer is currently in the segment."""
    customers, orders, _ = joins.current_inputs(_logs(spark, data_dir), DEFAULT)
    return joins.live_orders(customers, orders, DEFAULT).select(*ORDER_IDENTITY)


def join_lineitems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines shipped after the cutoff, each paired with every live order of its key."""
    return joins.current_joined_lines(_logs(spark, data_dir), DEFAULT)


def waiting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines shipped after the cutoff that have no live order yet."""
    return joins.waiting_lines(_logs(spark, data_dir), DEFAULT)


def waiting_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders dated before the cutoff that have no current customer in the segment."""
    return joins.waiting_orders(_logs(spark, data_dir), DEFAULT)


def write_result_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final state of every group the view ever held, as result text written to a folder."""
    sums = aggregates.retractable_sum(joins.revenue_deltas(_logs(spark, data_dir), DEFAULT))
    valid = F.col("lines") > 0
    lines = sums.select(
        result_line(valid, revenue=F.when(valid, F.col("revenue")).otherwise(F.lit(0))).alias("line")
    )
    out = work_dir(spark, "result-text")
    lines.write.mode("overwrite").text(out)
    return spark.read.text(out).withColumnRenamed("value", "line")


# ---------------------------------------------------------------- filters and scalar work


def filter_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer change events of the segment, inserts and deletes alike, rows unchanged."""
    return read_table(spark, data_dir, "cust_log").where(DEFAULT.customer_filter())


def filter_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order change events dated strictly before the cutoff, rows unchanged."""
    return read_table(spark, data_dir, "order_log").where(DEFAULT.order_filter())


def filter_ship_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line change events shipped strictly after the cutoff, rows unchanged."""
    return read_table(spark, data_dir, "line_log").where(DEFAULT.line_filter())


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct line event's revenue, rounded half-up to cents."""
    return profile.line_event_revenue(read_table(spark, data_dir, "line_log"))


# ---------------------------------------------------------------- changelog folding


def current_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer log folded into its current rows."""
    return current_rows(read_table(spark, data_dir, "cust_log"), CUSTOMER_IDENTITY, CUSTOMER_ATTRIBUTES)


def current_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order log folded into its current rows."""
    return current_rows(read_table(spark, data_dir, "order_log"), ORDER_IDENTITY, ORDER_ATTRIBUTES)


def current_line_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line log folded into its current rows."""
    return current_rows(read_table(spark, data_dir, "line_log"), LINE_IDENTITY, LINE_ATTRIBUTES)


def normalize_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events of the three logs that change the current rows."""
    return history.normalized_changelog(_logs(spark, data_dir))


def changelog_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events that change nothing: inserts of present rows, deletes of absent ones."""
    return history.changelog_anomalies(_logs(spark, data_dir))


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order identity's maximal periods of being current."""
    return history.order_version_history(read_table(spark, data_dir, "order_log"))


def key_presence_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order key, the commits at which its number of current rows changes."""
    return history.key_presence_changes(read_table(spark, data_dir, "order_log"))


def customer_presence_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer key, the commits at which it enters or leaves the segment."""
    return history.customer_presence_changes(read_table(spark, data_dir, "cust_log"), DEFAULT.segment)


def current_order_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per live order key, the current row with the latest last event."""
    return history.current_order_attributes(read_table(spark, data_dir, "order_log"))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders inserted while their key is current, as JSON reports, also written to an error table."""
    report = history.duplicate_key_report(read_table(spark, data_dir, "order_log"))
    out = work_dir(spark, "duplicate-order-errors")
    report.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def compact_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line log compacted at its middle commit, written as a table in seq order."""
    logs = _logs(spark, data_dir)
    _, mid, _ = commit_bounds(logs)
    compacted = history.compact_log(logs, "line_log", mid)
    out = work_dir(spark, "compacted-line-log")
    # All snapshot rows carry the same commit, so the line's identity deals them out further.
    compacted.repartitionByRange("seq", "l_orderkey", "l_linenumber").sortWithinPartitions("seq").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def merge_changes_into_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the logs commit by commit to three bucketed snapshot tables; one summary row each."""
    logs = _logs(spark, data_dir)
    buckets = snapshots.buckets_for(logs.lines.count())
    return snapshots.merge_changes_into_snapshots(spark, logs, work_dir(spark, "snapshots"), buckets=buckets)


# ---------------------------------------------------------------- profiles and checks


def dedup_redelivered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line log with one row per event id."""
    return profile.dedup_events(read_table(spark, data_dir, "line_log"))


def changelog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserts and deletes of each commit in each log, copies counted once."""
    return profile.changelog_profile(_logs(spark, data_dir))


def validate_change_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the logs that breaks a schema rule, with the problem found."""
    return profile.validate_change_logs(_logs(spark, data_dir))


def lookalike_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines equal in all but line number, with the size of their shared set."""
    return profile.lookalike_lines(read_table(spark, data_dir, "line_log"))


def heavy_churn_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten order keys with the most distinct line events."""
    return profile.heavy_churn_keys(read_table(spark, data_dir, "line_log"), 10)


def approx_heavy_churn_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order keys holding at least 1% of line events, found with mergeable summaries (error 0.1%)."""
    return profile.approx_heavy_churn_keys(read_table(spark, data_dir, "line_log"), 0.01, 0.001)


# ---------------------------------------------------------------- text feeds


def scan_customer_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed customer feed lines as typed change events."""
    return text_feeds.scan_feed(read_table(spark, data_dir, "cust_text"), "customer")


def scan_orders_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed orders feed lines as typed change events."""
    return text_feeds.scan_feed(read_table(spark, data_dir, "order_text"), "orders")


def scan_lineitem_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed lineitem feed lines as typed change events with exact decimals."""
    return text_feeds.scan_feed(read_table(spark, data_dir, "line_text"), "lineitem")


def text_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected feed lines, written to a quarantine table."""
    out = work_dir(spark, "quarantine")
    text_job.quarantine(_texts(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def text_event_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival position of each decoded feed line within its feed."""
    return text_job.event_order(_texts(spark, data_dir))


def ingest_text_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed change tables and a quarantine table from the feeds; per-feed line counts."""
    return text_job.ingest_feeds(spark, _texts(spark, data_dir), work_dir(spark, "ingest"))


def q3_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole text job: decode, quarantine, fold in arrival order, view table and result text."""
    return text_job.run_text_job(spark, _texts(spark, data_dir), work_dir(spark, "text-job"), DEFAULT)


def export_tbl_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared tables as feed text, written one folder per feed."""
    exported = {
        "customer": text_feeds.export_customer(read_table(spark, data_dir, "customer")),
        "orders": text_feeds.export_orders(read_table(spark, data_dir, "orders")),
        "lineitem": text_feeds.export_lineitem(read_table(spark, data_dir, "lineitem")),
    }
    out = work_dir(spark, "tbl-export")
    for feed, frame in exported.items():
        frame.select("line").write.mode("overwrite").text(f"{out}/{feed}")
    parts = [spark.read.text(f"{out}/{feed}").select(F.lit(feed).alias("feed"), F.col("value").alias("line")) for feed in exported]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------- streaming


def _stream_view(spark: SparkSession, data_dir: str) -> stream.StreamLayout:
    """Run the streaming view over the logs in ``data_dir`` with settings sized from them."""
    return stream.run_view_from_streams(
        spark, stream.log_streams(spark, data_dir), work_dir(spark, "q3-stream"), DEFAULT,
        settings=stream.log_settings(spark, data_dir),
    )


def q3_stream_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The view kept current by a streaming query over the logs; the final live state of the sink."""
    logs = {name: stream.stream_table(spark, data_dir, name) for name in LOG_NAMES}
    return stream_jobs.maintained_view(spark, logs, work_dir(spark, "q3-stream"), DEFAULT).view()


def stream_line_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The append-only table of signed joined-line rows written by the streaming view."""
    layout = _stream_view(spark, data_dir)
    return stream.read_line_deltas(spark, layout)


def stream_revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming update sink: every group ever held with revenue, lines and validity."""
    layout = _stream_view(spark, data_dir)
    return stream.sink_state(spark, layout)


def stream_normalize_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that change the current rows, passed on by streaming queries over the logs."""
    return stream_jobs.normalize_streams(spark, {n: stream.stream_table(spark, data_dir, n) for n in LOG_NAMES},
                                         work_dir(spark, "stream-normalize"), stream.log_buckets(spark, data_dir))


def stream_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logs streamed into three bucketed snapshot tables; one summary row each."""
    buckets = snapshots.buckets_for(read_table(spark, data_dir, "line_log").count())
    return stream_jobs.snapshot_upserts(spark, {n: stream.stream_table(spark, data_dir, n) for n in LOG_NAMES},
                                        work_dir(spark, "stream-snapshots"), buckets)


def stream_duplicate_key_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for orders inserted while their key is current, raised as the order log streams in."""
    order_log = read_table(spark, data_dir, "order_log")
    return stream_jobs.duplicate_key_alerts(spark, stream.stream_table(spark, data_dir, "order_log"),
                                            work_dir(spark, "stream-alerts"), stream.state_buckets_for(order_log.count()))


def stream_result_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """One result text line per joined-line change, numbered in update order and written to a folder."""
    return stream_jobs.result_text(spark, _logs(spark, data_dir), work_dir(spark, "stream-result-text"), DEFAULT)



def stream_result_text_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """One result text line for each group that an arrival changes, with log rows taken in the order they were logged."""
    root = work_dir(spark, "arrival-result-text")
    return stream_jobs.result_text_by_arrival(spark, _logs(spark, data_dir), root, DEFAULT, batches=3)


def returned_items_stream_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, the revenue lost on lines returned from the orders of the last quarter of 1993, kept current from the logs."""
    logs = {name: stream.stream_table(spark, data_dir, name) for name in LOG_NAMES}
    nation = read_table(spark, data_dir, "nation")
    return stream_jobs.returned_items_view(spark, logs, nation, work_dir(spark, "returned-items")).report()


def q3_stream_view_bounded_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """The view from logs taken in commit order, where rows that wait for a parent for over 200,000 commits are dropped."""
    root = work_dir(spark, "bounded-view")
    return bounded_lateness.bounded_view(spark, _logs(spark, data_dir), root, DEFAULT, batches=3)
