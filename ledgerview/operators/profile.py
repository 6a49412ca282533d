"""Profiles and checks of change logs: counts per commit, schema checks, hot keys."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerview.functions.money import line_revenue
from ledgerview.operators.changelog import current_rows, distinct_events
from ledgerview.sources.tables import IDENTITY_OF_LOG, LINE_IDENTITY, LOG_NAMES, ChangeLogs


def _insert_op() -> F.Column:
    """An explicit insert: ``INSERT`` or null (any other token is neither insert nor delete)."""
    return F.col("op").isNull() | (F.col("op") == F.lit("INSERT"))


def _delete_op() -> F.Column:
    return F.col("op") == F.lit("DELETE")


def changelog_profile(logs: ChangeLogs) -> DataFrame:
    """Inserts and deletes of each commit in each log; redelivered copies count once."""
    parts = []
    for name in LOG_NAMES:
        parts.append(
            logs.by_name(name)
            .groupBy("seq")
            .agg(
                F.count_distinct("event_id").alias("events"),
                F.count_distinct(F.when(_insert_op(), F.col("event_id"))).alias("inserts"),
                F.count_distinct(F.when(_delete_op(), F.col("event_id"))).alias("deletes"),
            )
            .select(F.lit(name).alias("log"), "seq", "events", "inserts", "deletes")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def validate_change_logs(logs: ChangeLogs) -> DataFrame:
    """Every (log, event_id, problem) that breaks the logs' schema rules.

    Problems: ``op_invalid``, ``identity_null``, ``seq_null``, ``discount_range``,
    ``price_negative`` (lines) and ``copy_differs`` (rows sharing an event_id that
    differ in some column). Identical copies are not a problem.
    """
    parts = []
    for name in LOG_NAMES:
        log = logs.by_name(name)
        identity = IDENTITY_OF_LOG[name]
        checks = [
            ("op_invalid", F.col("op").isNotNull() & ~F.col("op").isin("INSERT", "DELETE")),
            ("identity_null", F.greatest(*[F.col(c).isNull() for c in identity])),
            ("seq_null", F.col("seq").isNull()),
        ]
        if name == "line_log":
            checks += [
                ("discount_range", (F.col("l_discount") < 0) | (F.col("l_discount") > 1)),
                ("price_negative", F.col("l_extendedprice") < 0),
            ]
        flags = F.array(*[F.when(cond, F.lit(problem)) for problem, cond in checks])
        row_problems = (
            log.select("event_id", F.explode(flags).alias("problem"))
            .where(F.col("problem").isNotNull())
        )
        copies = (
            log.groupBy("event_id")
            .agg(F.count_distinct(F.struct(*log.columns)).alias("versions"))
            .where(F.col("versions") > 1)
            .select("event_id", F.lit("copy_differs").alias("problem"))
        )
        parts.append(row_problems.unionByName(copies).distinct().select(F.lit(name).alias("log"), "event_id", "problem"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def line_event_revenue(line_log: DataFrame) -> DataFrame:
    """Each distinct line event's discounted revenue, rounded half-up to cents."""
    return distinct_events(line_log).select("event_id", "l_orderkey", "l_linenumber", line_revenue().alias("revenue"))


def churn_per_key(line_log: DataFrame) -> DataFrame:
    """Distinct events, inserts and deletes per order key (copies count once)."""
    return (
        distinct_events(line_log)
        .groupBy("l_orderkey")
        .agg(
            F.count("*").alias("events"),
            F.count(F.when(_insert_op(), 1)).alias("inserts"),
            F.count(F.when(_delete_op(), 1)).alias("deletes"),
        )
    )


def heavy_churn_keys(line_log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` order keys with the most distinct line events; ties by key."""
    ordering = [F.col("events").desc(), F.col("l_orderkey").asc()]
    top = churn_per_key(line_log).orderBy(*ordering).limit(k)
    return top.select("*", F.row_number().over(Window.orderBy(*ordering)).cast("int").alias("rank"))


def _misra_gries(capacity: int, key: str):
    """Per-partition Misra-Gries summary with ``capacity`` counters, from exact local counts.

    Subtracting the (capacity+1)-th largest local count from every count and keeping
    the positive ones is the summary the counter algorithm produces on the same
    multiset: each estimate is an undercount by at most ``n_local / (capacity + 1)``.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: pd.Series | None = None
        for batch in batches:
            c = batch[key].value_counts()
            counts = c if counts is None else counts.add(c, fill_value=0)
            if len(counts) > 4 * capacity:
                counts = _prune(counts, capacity)
        if counts is None or counts.empty:
            return
        counts = _prune(counts, capacity)
        yield pd.DataFrame({key: counts.index.astype("int64"), "count": counts.values.astype("int64")})

    return summarize


def _prune(counts: pd.Series, capacity: int) -> pd.Series:
    if len(counts) <= capacity:
        return counts
    threshold = counts.nlargest(capacity + 1).iloc[-1]
    reduced = counts - threshold
    return reduced[reduced > 0]


def approx_heavy_hitters(events: DataFrame, key: str, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Values of ``key`` holding at least a ``phi`` share of distinct events, within ``eps``.

    Events are deduplicated by ``event_id`` (a hash shuffle on a unique key, so it
    cannot skew), then each partition keeps a Misra-Gries summary of ``1/eps``
    counters. Summaries are mergeable: summing them and pruning at the
    ``(1/eps + 1)``-th largest count keeps the total undercount within ``eps * N``.
    Only ``partitions x 1/eps`` rows move after the dedup, and at most
    ``1 / (phi - eps)`` keys are returned. Returns ``key, approx_events``.
    """
    capacity = int(1.0 / eps)
    distinct = distinct_events(events.select("event_id", key))
    n_events = distinct.groupBy().agg(F.count("*").alias("n"))
    schema = T.StructType([T.StructField(key, T.LongType()), T.StructField("count", T.LongType())])
    summaries = distinct.select(F.col(key).cast("bigint").alias(key)).mapInPandas(_misra_gries(capacity, key), schema)
    merged = summaries.groupBy(key).agg(F.sum("count").alias("count"))
    # Prune the merged summary at its (capacity+1)-th largest counter.
    kth = (
        merged.orderBy(F.col("count").desc()).limit(capacity + 1)
        .groupBy().agg(F.count("*").alias("m"), F.min("count").alias("kth"))
        .select(F.when(F.col("m") > capacity, F.col("kth")).otherwise(F.lit(0)).alias("kth"))
    )
    est = F.col("count") - kth.scalar()
    return merged.where(est >= F.lit(phi - eps) * n_events.scalar()).select(
        key, est.cast("bigint").alias("approx_events")
    )


def approx_heavy_churn_keys(line_log: DataFrame, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Order keys holding at least a ``phi`` share of distinct line events, within ``eps``."""
    return approx_heavy_hitters(line_log, "l_orderkey", phi, eps)


def lookalike_lines(line_log: DataFrame) -> DataFrame:
    """Current lines that agree on order key, price, discount and ship date but not line number.

    The shared-set sizes are a keyed aggregation joined back on the four columns,
    so a huge set is counted with partial aggregation rather than in one window task.
    """
    lines = current_rows(line_log, LINE_IDENTITY)
    shared = ["l_orderkey", "l_extendedprice", "l_discount", "l_shipdate"]
    sizes = lines.groupBy(*shared).agg(F.count("*").alias("copies")).where(F.col("copies") >= 2)
    return lines.join(sizes, shared, "inner").select(*LINE_IDENTITY, "copies")


def dedup_events(log: DataFrame) -> DataFrame:
    """One row per ``event_id``, all columns unchanged."""
    return distinct_events(log)

