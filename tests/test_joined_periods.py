"""Joined lines over time, kept batch by batch: late events, repeated batches, and no state beyond stored events."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerview.operators import aggregates, joins
from ledgerview.plans.joined_periods import JoinedPeriods
from ledgerview.session import work_dir
from ledgerview.sources.tables import LOG_NAMES, SNAPSHOT_OF_LOG, ChangeLogs
from ledgerview.streaming import pipeline as stream

from helpers import D, build_logs, day, rows

CUSTOMER = (1, "BUILDING")
ORDER = (10, 1, day("1995-01-01"), 0)
LINE = (10, 1, D("100.00"), D("0.10"), day("1995-06-01"))
OTHER = (10, 2, D("50.00"), D("0.00"), day("1995-06-01"))
EVENTS = [
    (1, "INSERT", "c", CUSTOMER),
    (2, "INSERT", "o", ORDER),
    (3, "INSERT", "l", LINE),
    (4, "INSERT", "l", OTHER),
    (5, "DELETE", "o", ORDER),
    (6, "INSERT", "o", ORDER),
    (7, "DELETE", "l", LINE),
    (8, "DELETE", "c", CUSTOMER),
    (9, "INSERT", "c", CUSTOMER),
]


def test_batches_in_any_order_sum_to_the_full_history(spark):
    logs = build_logs(spark, EVENTS)
    expected = rows(joins.revenue_deltas(logs, joins.ViewParams()))
    root = work_dir(spark, "joined-periods")
    periods = JoinedPeriods(spark, f"{root}/events", f"{root}/deltas", hot_orders=(10,), hot_customers=(1,), salts=3)
    for version, seqs in enumerate([(2, 4, 9), (1, 3, 5, 7), (6, 8)]):
        batch = {SNAPSHOT_OF_LOG[n]: logs.by_name(n).where(F.col("seq").isin(list(seqs))) for n in LOG_NAMES}
        periods.apply(version, batch)
        if version == 1:
            periods.apply(version, batch)  # as after a stop in mid-batch
            periods.compact(version)
    deltas = spark.read.parquet(f"{root}/deltas")
    net = deltas.groupBy("seq", *joins.PAIR_COLUMNS, "revenue").agg(F.sum("w").cast("int").alias("w")).where("w <> 0")
    assert rows(net) == expected


def test_streamed_line_deltas_keep_stored_events_instead_of_operator_state(spark, tmp_path):
    logs = build_logs(spark, EVENTS)
    frames = {SNAPSHOT_OF_LOG[n]: logs.by_name(n) for n in LOG_NAMES}
    for name, frame in frames.items():
        frame.write.parquet(f"{tmp_path}/{name}")
    inputs = {name: spark.readStream.schema(frame.schema).parquet(f"{tmp_path}/{name}") for name, frame in frames.items()}
    root = str(tmp_path / "view")
    layout = stream.run_view_from_streams(spark, inputs, root)
    with_state = {os.path.relpath(folder, root) for folder, below, _ in os.walk(root) if "state" in below}
    assert with_state == {"checkpoints/totals"}
    sums = aggregates.retractable_sum(joins.revenue_deltas(ChangeLogs(*frames.values()), joins.ViewParams()))
    assert rows(stream.sink_state(spark, layout).drop("is_valid")) == rows(sums)
