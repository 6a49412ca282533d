"""Snapshot merges and in-place refresh of a stored view."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerview import jobs
from ledgerview.operators.changelog import current_rows
from ledgerview.plans import snapshots
from ledgerview.plans.maintained import MaintainedView
from ledgerview.plans.shipping_priority import shipping_priority_as_of
from ledgerview.session import work_dir
from ledgerview.sources.tables import (
    ATTRIBUTES_OF_LOG, IDENTITY_OF_LOG, LOG_NAMES, SNAPSHOT_OF_LOG, ChangeLogs, read_change_logs,
)
from ledgerview.streaming.jobs import result_text

from helpers import rows


def test_merges_resume_and_match_folds(spark, sf001):
    logs = read_change_logs(spark, sf001)
    root = work_dir(spark, "snapshots-test")
    snapshots.merge_changes_into_snapshots(spark, logs, root, merges=3)
    # A second run finds every commit applied and changes nothing.
    summary = snapshots.merge_changes_into_snapshots(spark, logs, root, merges=3)
    for name in LOG_NAMES:
        identity, attributes = IDENTITY_OF_LOG[name], ATTRIBUTES_OF_LOG[name]
        stored = snapshots.snapshot_rows(spark, f"{root}/{SNAPSHOT_OF_LOG[name]}", identity, attributes)
        assert rows(stored) == rows(current_rows(logs.by_name(name), identity, attributes))
    assert summary.count() == 3


def test_incremental_refresh_is_repeatable(spark, sf001):
    logs = read_change_logs(spark, sf001)
    lo, mid, hi = jobs.commit_bounds(logs)
    view = MaintainedView(spark, work_dir(spark, "refresh-test"))
    assert rows(view.refresh(logs, lo - 1, mid)) == rows(shipping_priority_as_of(logs, as_of=mid))
    refreshed = rows(view.refresh(logs, mid, hi))
    assert refreshed == rows(shipping_priority_as_of(logs, as_of=hi))
    again = rows(view.refresh(logs, mid, hi))
    assert again == refreshed


def test_refresh_drops_the_last_group(spark):
    """The only group disappears between the two commits."""
    from helpers import D, build_logs, day

    events = [
        (1, "INSERT", "c", (1, "BUILDING")),
        (2, "INSERT", "o", (10, 1, day("1995-03-01"), 0)),
        (3, "INSERT", "l", (10, 1, D("100.00"), D("0.10"), day("1995-03-20"))),
        (4, "DELETE", "o", (10, 1, day("1995-03-01"), 0)),
    ]
    logs = build_logs(spark, events)
    view = MaintainedView(spark, work_dir(spark, "refresh-empty"))
    assert view.refresh(logs, 0, 3).count() == 1
    assert view.refresh(logs, 3, 4).count() == 0


def test_snapshots_resumed_after_growth_keep_their_buckets(spark, sf001):
    """The log grows between two calls, and with it the bucket count that would be chosen."""
    logs = read_change_logs(spark, sf001)
    _, mid, _ = jobs.commit_bounds(logs)
    early = ChangeLogs(*(logs.by_name(n).where(F.col("seq") <= mid) for n in LOG_NAMES))
    root = work_dir(spark, "snapshots-growth")
    snapshots.merge_changes_into_snapshots(spark, early, root, merges=1, buckets=16)
    snapshots.merge_changes_into_snapshots(spark, logs, root, merges=1, buckets=17)
    for name in LOG_NAMES:
        identity, attributes = IDENTITY_OF_LOG[name], ATTRIBUTES_OF_LOG[name]
        path = f"{root}/{SNAPSHOT_OF_LOG[name]}"
        assert rows(snapshots.snapshot_rows(spark, path, identity, attributes)) == rows(
            current_rows(logs.by_name(name), identity, attributes)
        )
        files = spark.read.parquet(path).select(F.input_file_name().alias("f")).distinct().count()
        assert files <= 16


def test_buckets_split_as_a_table_grows(spark, monkeypatch):
    """A table grows a hundredfold; one split is stopped before its new bucket count is stored."""
    path, identity, attributes = work_dir(spark, "snapshot-split"), ["id"], ["name"]

    def events(first, last, seq, op="INSERT"):
        return spark.range(first, last).select("id", F.concat(F.lit(f"{seq}-"), "id").alias("name"), F.lit(seq).alias("seq"), F.col("id").alias("event_id"), F.lit(op).alias("op"))

    def merge(log):
        snapshots.merge_events(spark, path, log, identity, attributes, buckets=2, rows_per_bucket=20)

    merge(events(0, 40, 1))
    assert snapshots.stored_buckets(spark, path, 9) == 2

    def stop(*_):
        raise InterruptedError

    applied = events(0, 40, 1).unionByName(events(20, 400, 2))
    with monkeypatch.context() as patched:
        patched.setattr(snapshots, "_store_more_buckets", stop)
        with pytest.raises(InterruptedError):
            merge(events(20, 400, 2))
    assert snapshots.stored_buckets(spark, path, 9) == 2
    assert rows(snapshots.snapshot_rows(spark, path, identity, attributes)) == rows(current_rows(applied, identity, attributes))
    for change in (events(20, 400, 2), events(300, 4000, 3), events(0, 50, 4, "DELETE")):
        merge(change)
        applied = applied.unionByName(change)
        assert rows(snapshots.snapshot_rows(spark, path, identity, attributes)) == rows(current_rows(applied.distinct(), identity, attributes))
    assert snapshots.stored_buckets(spark, path, 9) >= 100


def test_compacted_log_is_spread_over_tasks(spark, sf001):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # the test table is small
    try:
        compacted = jobs.compact_changelog(spark, sf001)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    per_file = [r["count"] for r in compacted.groupBy(F.input_file_name()).count().collect()]
    assert max(per_file) < 0.6 * sum(per_file)


def test_result_text_appends(spark, sf001):
    logs = read_change_logs(spark, sf001)
    _, mid, _ = jobs.commit_bounds(logs)
    early = ChangeLogs(*(logs.by_name(n).where(F.col("seq") <= mid) for n in LOG_NAMES))
    root = work_dir(spark, "result-lines")
    first = rows(result_text(spark, early, root))
    both = rows(result_text(spark, logs, root))
    assert set(first) < set(both)
    assert rows(result_text(spark, logs, root)) == both
    assert both == rows(result_text(spark, logs, work_dir(spark, "result-lines-at-once")))
