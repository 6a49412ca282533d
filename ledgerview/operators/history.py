"""Reports over change-log history: normalization, anomalies, presence and versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerview.operators.changelog import classified_events, current_rows, kept_events, validity_periods
from ledgerview.operators.running import running_totals
from ledgerview.sources.tables import (
    ATTRIBUTES_OF_LOG,
    CUSTOMER_IDENTITY,
    IDENTITY_OF_LOG,
    LOG_NAMES,
    ORDER_IDENTITY,
    ChangeLogs,
)


def _op(insert: Column) -> Column:
    return F.when(insert, F.lit("INSERT")).otherwise(F.lit("DELETE"))


def normalized_changelog(logs: ChangeLogs) -> DataFrame:
    """The events of all three logs that change the current rows: ``log, event_id, seq, op``."""
    parts = [
        kept_events(logs.by_name(name), IDENTITY_OF_LOG[name]).select(
            F.lit(name).alias("log"), "event_id", "seq", _op(F.col("is_insert")).alias("op")
        )
        for name in LOG_NAMES
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def changelog_anomalies(logs: ChangeLogs) -> DataFrame:
    """Distinct events that change nothing: inserts of present rows, deletes of absent ones."""
    parts = []
    for name in LOG_NAMES:
        c = classified_events(logs.by_name(name), IDENTITY_OF_LOG[name])
        parts.append(
            c.where(~F.col("is_copy") & ~F.col("kept")).select(
                F.lit(name).alias("log"),
                "event_id",
                "seq",
                F.when(F.col("is_insert"), F.lit("insert_present")).otherwise(F.lit("delete_absent")).alias("kind"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def order_version_history(order_log: DataFrame) -> DataFrame:
    """Each order identity's maximal periods of being current."""
    return validity_periods(order_log, ORDER_IDENTITY).select(*ORDER_IDENTITY, "valid_from", "valid_to")


def order_key_counts(order_log: DataFrame) -> DataFrame:
    """Per order key, the commits at which its number of current rows changes, with the new count."""
    kept = kept_events(order_log, ORDER_IDENTITY)
    per_seq = (
        kept.groupBy("o_orderkey", "seq")
        .agg(F.sum(F.when(F.col("is_insert"), 1).otherwise(-1)).cast("bigint").alias("d_rows"))
        .where(F.col("d_rows") != 0)
    )
    ran = running_totals(per_seq, ["o_orderkey"], ["seq"], {"rows_after": F.col("d_rows")})
    return ran.select("o_orderkey", "seq", F.col("rows_after").cast("bigint"), "d_rows")


def key_presence_changes(order_log: DataFrame) -> DataFrame:
    """Per order key, each commit at which its number of current rows changes."""
    return order_key_counts(order_log).select(
        "o_orderkey", "seq", "rows_after", (F.col("rows_after") > 0).alias("present")
    )


def customer_presence_changes(cust_log: DataFrame, segment: str) -> DataFrame:
    """Per customer key, each commit at which it starts or stops having a current customer in the segment.

    With the segment fixed the identity is the key itself, so presence changes are
    exactly the normalized events of that identity.
    """
    kept = kept_events(cust_log, CUSTOMER_IDENTITY, where=F.col("c_mktsegment") == F.lit(segment))
    return kept.select("c_custkey", "seq", F.col("is_insert").alias("present"))


def current_order_attributes(order_log: DataFrame) -> DataFrame:
    """For each order key with a current row, the current row with the latest last event.

    Ties go to the smallest ``(o_custkey, o_orderdate, o_shippriority)``.
    """
    current = current_rows(order_log, ORDER_IDENTITY)
    pick = F.min_by(
        F.struct("o_custkey", "o_orderdate", "o_shippriority", "seq"),
        F.struct((-F.col("seq")).alias("neg_seq"), "o_custkey", "o_orderdate", "o_shippriority"),
    ).alias("pick")
    return current.groupBy("o_orderkey").agg(pick).select(
        "o_orderkey", "pick.o_custkey", "pick.o_orderdate", "pick.o_shippriority", "pick.seq"
    )


def duplicate_key_inserts(order_log: DataFrame) -> DataFrame:
    """Distinct order inserts at whose commit the order key already has a current row.

    The count of current rows just before commit ``s`` is a running sum of the
    per-commit count changes over commits before ``s``; insert events join that
    running sum as zero-weight rows sorted ahead of the same commit's changes.
    """
    counts = kept_events(order_log, ORDER_IDENTITY).groupBy("o_orderkey", "seq").agg(
        F.sum(F.when(F.col("is_insert"), 1).otherwise(-1)).cast("bigint").alias("d_rows")
    )
    inserts = (
        classified_events(order_log, ORDER_IDENTITY)
        .where(~F.col("is_copy") & F.col("is_insert"))
        .select("event_id", "seq", *ORDER_IDENTITY)
    )
    probes = inserts.select(
        "o_orderkey", "seq", F.lit(0).alias("phase"), "event_id",
        F.lit(0).cast("bigint").alias("d_rows"), "o_custkey", "o_orderdate", "o_shippriority",
    )
    changes = counts.select(
        "o_orderkey", "seq", F.lit(1).alias("phase"), F.lit(None).cast("bigint").alias("event_id"),
        "d_rows", F.lit(None).cast("bigint").alias("o_custkey"), F.lit(None).cast("date").alias("o_orderdate"),
        F.lit(None).cast("int").alias("o_shippriority"),
    )
    ran = running_totals(
        probes.unionByName(changes), ["o_orderkey"], ["seq", "phase", "event_id"], {"rows_before": F.col("d_rows")}
    )
    return ran.where((F.col("phase") == 0) & (F.col("rows_before") > 0)).select(
        "event_id", "seq", *ORDER_IDENTITY
    )


def order_report_json() -> Column:
    """The duplicate-order report: a JSON object of the inserted order's identity."""
    return F.to_json(
        F.struct(
            "o_orderkey", "o_custkey",
            F.date_format("o_orderdate", "yyyy-MM-dd").alias("o_orderdate"),
            "o_shippriority",
        )
    )


def duplicate_key_report(order_log: DataFrame) -> DataFrame:
    return duplicate_key_inserts(order_log).select("event_id", "seq", "o_orderkey", order_report_json().alias("report"))


def compact_changelog(log: DataFrame, identity: Sequence[str], attributes: Sequence[str], upto: int) -> DataFrame:
    """A snapshot of the rows current after commit ``upto`` plus the later events that change them.

    Snapshot rows are inserts at ``seq = upto`` with the attributes of their last
    event; later rows are the normalized events with ``seq > upto``, with their
    own attributes. Replaying the result from ``upto`` on gives the same current
    rows as the full log.
    """
    snapshot = current_rows(log, identity, attributes, as_of=upto).select(
        *identity, F.lit(upto).cast("bigint").alias("seq"), F.lit("INSERT").alias("op"), *attributes
    )
    later = (
        kept_events(log, identity, extra=list(attributes))
        .where(F.col("seq") > F.lit(upto))
        .select(*identity, "seq", _op(F.col("is_insert")).alias("op"), *attributes)
    )
    return snapshot.unionByName(later)


def compact_log(logs: ChangeLogs, name: str, upto: int) -> DataFrame:
    return compact_changelog(logs.by_name(name), IDENTITY_OF_LOG[name], ATTRIBUTES_OF_LOG[name], upto)

