"""Each batch job against its reference SQL in DuckDB, on the sf0.01 tables and on the odd tables.

The odd tables carry nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from ledgerview import jobs
from ledgerview import sql_reference as sql

from helpers import duckdb_rows, rows

CASES = [
    (jobs.q3_snapshot, sql.VIEW_SNAPSHOT_SQL),
    (jobs.q3_after_changes, sql.VIEW_AFTER_CHANGES_SQL),
    (jobs.q3_as_of_seq, sql.VIEW_AS_OF_MIDDLE_SQL),
    (jobs.q3_all_segments, sql.VIEW_ALL_SEGMENTS_SQL),
    (jobs.q3_top_orders, sql.TOP_ORDERS_SQL),
    (jobs.q3_view_diff, sql.VIEW_DIFF_SQL),
    (jobs.view_summary_per_seq, sql.VIEW_SUMMARY_SQL),
    (jobs.revenue_deltas, sql.REVENUE_DELTAS_SQL),
    (jobs.retractable_revenue_sum, sql.RETRACTABLE_SUM_SQL),
    (jobs.running_revenue_updates, sql.RUNNING_UPDATES_SQL),
    (jobs.group_tombstones, sql.TOMBSTONES_SQL),
    (jobs.joined_line_intervals, sql.PAIR_INTERVALS_SQL),
    (jobs.late_parent_release, sql.LATE_PARENT_RELEASE_SQL),
    (jobs.cascade_retraction, sql.CASCADE_RETRACTION_SQL),
    (jobs.semi_join_orders, sql.LIVE_ORDERS_SQL),
    (jobs.join_lineitems, sql.JOINED_LINES_SQL),
    (jobs.waiting_lines, sql.WAITING_LINES_SQL),
    (jobs.waiting_orders, sql.WAITING_ORDERS_SQL),
    (jobs.write_result_text, sql.RESULT_TEXT_SQL),
    (jobs.stream_result_text, sql.RESULT_LINES_IN_ORDER_SQL),
    (jobs.filter_segment, sql.FILTER_SEGMENT_SQL),
    (jobs.filter_order_date, sql.FILTER_ORDER_DATE_SQL),
    (jobs.filter_ship_date, sql.FILTER_SHIP_DATE_SQL),
    (jobs.line_revenue, sql.LINE_REVENUE_SQL),
    (jobs.current_customer_rows, sql.CURRENT_CUSTOMERS_SQL),
    (jobs.current_order_rows, sql.CURRENT_ORDERS_SQL),
    (jobs.current_line_rows, sql.CURRENT_LINES_SQL),
    (jobs.normalize_changelog, sql.NORMALIZED_LOG_SQL),
    (jobs.changelog_anomalies, sql.ANOMALIES_SQL),
    (jobs.order_version_history, sql.ORDER_PERIODS_SQL),
    (jobs.key_presence_changes, sql.KEY_PRESENCE_SQL),
    (jobs.customer_presence_changes, sql.CUSTOMER_PRESENCE_SQL),
    (jobs.current_order_attributes, sql.ORDER_ATTRIBUTES_SQL),
    (jobs.duplicate_key_report, sql.DUPLICATE_KEY_SQL),
    (jobs.compact_changelog, sql.COMPACT_LINE_LOG_SQL),
    (jobs.dedup_redelivered_events, sql.DEDUP_LINE_EVENTS_SQL),
    (jobs.changelog_profile, sql.CHANGELOG_PROFILE_SQL),
    (jobs.heavy_churn_keys, sql.HEAVY_CHURN_SQL),
    (jobs.lookalike_lines, sql.LOOKALIKE_LINES_SQL),
    (jobs.scan_customer_text, sql.SCAN_CUSTOMER_TEXT_SQL),
    (jobs.scan_orders_text, sql.SCAN_ORDERS_TEXT_SQL),
    (jobs.scan_lineitem_text, sql.SCAN_LINEITEM_TEXT_SQL),
    (jobs.text_line_quarantine, sql.QUARANTINE_SQL),
    (jobs.text_event_order, sql.EVENT_ORDER_SQL),
    (jobs.ingest_text_feeds, sql.INGEST_COUNTS_SQL),
    (jobs.q3_text_job, sql.TEXT_JOB_VIEW_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,reference", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, reference):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    result = job(spark, data_dir)
    assert rows(result) == duckdb_rows(data_dir, reference, result.columns)


def test_snapshot_totals(spark, sf0001, sf001):
    """Known totals of the view over the shared tables."""
    for data_dir, groups, revenue in [(sf0001, 10, "2376153.57"), (sf001, 87, "16873807.88")]:
        view = jobs.q3_snapshot(spark, data_dir)
        total = view.groupBy().sum("revenue").first()[0]
        assert view.count() == groups
        assert format(total, "f") == revenue
