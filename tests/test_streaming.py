"""Streaming jobs: any micro-batch split, out-of-order arrival and restarts give the batch results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerview.operators import aggregates, history, joins
from ledgerview.plans.shipping_priority import shipping_priority_as_of
from ledgerview.session import work_dir
from ledgerview.sources.tables import read_change_logs
from ledgerview.streaming import jobs as stream_jobs
from ledgerview.streaming import pipeline as stream

from helpers import rows

PARTS = 4


def split_logs(spark, data_dir, target):
    """Write each log as PARTS files of randomly assigned rows (so commits arrive out of order)."""
    logs = read_change_logs(spark, data_dir)
    frames = {"customer": logs.customers, "orders": logs.orders, "lineitem": logs.lines}
    for name, frame in frames.items():
        bucket = F.pmod(F.xxhash64("event_id", F.lit(name)), F.lit(PARTS))
        for part in range(PARTS):
            frame.where(bucket == part).coalesce(1).write.mode("overwrite").parquet(f"{target}/{name}/part={part}")
    return logs, frames


def readers(spark, frames, target, parts):
    out = {}
    for name, frame in frames.items():
        reader = spark.readStream.schema(frame.schema).option("maxFilesPerTrigger", 1)
        out[name] = reader.parquet(f"{target}/{name}/part={{{','.join(str(p) for p in parts)}}}")
    return out


def test_stream_view_over_out_of_order_batches_and_restart(spark, sf001, tmp_path):
    target = str(tmp_path / "inputs")
    logs, frames = split_logs(spark, sf001, target)
    root = work_dir(spark, "stream-test")
    # Hot order and customer keys are salted in the joins; order 1 and customer 1 are hot here.
    settings = stream.log_settings(spark, sf001)
    assert 1 in settings.hot_orders and 1 in settings.hot_customers
    # First run sees two of the four parts; the second run resumes and sees all of them.
    stream.run_view_from_streams(spark, readers(spark, frames, target, [0, 1]), root, settings=settings)
    first = stream.live_view(spark, stream.StreamLayout(root))
    assert first.count() > 0
    layout = stream.run_view_from_streams(spark, readers(spark, frames, target, [0, 1, 2, 3]), root)
    assert stream.persisted_settings(spark, root, stream.StreamSettings()) == settings
    batch_view = shipping_priority_as_of(logs)
    assert rows(stream.live_view(spark, layout)) == rows(batch_view)

    # Delta table sums: per pair 1 exactly for current joined lines; per group the retractable sums.
    deltas = stream.read_line_deltas(spark, layout)
    params = joins.ViewParams()
    pair_cols = list(joins.PAIR_COLUMNS)
    per_pair = deltas.groupBy(*pair_cols).agg(F.sum("w").alias("w")).where("w <> 0")
    current = joins.current_joined_lines(logs, params).select(*pair_cols, F.lit(1).cast("bigint").alias("w"))
    assert rows(per_pair) == rows(current)
    sums = aggregates.retractable_sum(joins.revenue_deltas(logs, params))
    sink = stream.sink_state(spark, layout)
    assert rows(sink.drop("is_valid")) == rows(sums)


def test_stream_normalization_and_alerts(spark, sf001, tmp_path):
    target = str(tmp_path / "inputs")
    logs, frames = split_logs(spark, sf001, target)
    names = {"cust_log": "customer", "order_log": "orders", "line_log": "lineitem"}
    streams = readers(spark, frames, target, range(PARTS))
    normalized = stream_jobs.normalize_streams(spark, {log: streams[name] for log, name in names.items()},
                                               work_dir(spark, "norm-test"))
    assert rows(normalized) == rows(history.normalized_changelog(logs))
    alerts = stream_jobs.duplicate_key_alerts(spark, readers(spark, frames, target, range(PARTS))["orders"],
                                              work_dir(spark, "alert-test"))
    assert rows(alerts.drop("report")) == rows(history.duplicate_key_report(logs.orders).drop("report"))


def test_snapshot_upserts_replay_safely(spark, sf001, tmp_path):
    target = str(tmp_path / "inputs")
    logs, frames = split_logs(spark, sf001, target)
    names = {"cust_log": "customer", "order_log": "orders", "line_log": "lineitem"}
    root = work_dir(spark, "snap-test")
    streams = readers(spark, frames, target, range(PARTS))
    summary = stream_jobs.snapshot_upserts(spark, {log: streams[name] for log, name in names.items()}, root)
    counts = {r.snapshot: r.live_rows for r in summary.collect()}
    # Merging the whole line log again (a replayed batch) leaves the snapshot unchanged.
    from ledgerview.plans.snapshots import merge_events, snapshot_rows
    from ledgerview.operators.changelog import current_rows
    from ledgerview.sources.tables import LINE_ATTRIBUTES, LINE_IDENTITY

    before = rows(snapshot_rows(spark, f"{root}/lineitem", LINE_IDENTITY, LINE_ATTRIBUTES))
    merge_events(spark, f"{root}/lineitem", logs.lines, LINE_IDENTITY, LINE_ATTRIBUTES)
    after = rows(snapshot_rows(spark, f"{root}/lineitem", LINE_IDENTITY, LINE_ATTRIBUTES))
    assert before == after == rows(current_rows(logs.lines, LINE_IDENTITY, LINE_ATTRIBUTES))
    assert counts["lineitem"] == len(after)
    assert os.path.isdir(target)
