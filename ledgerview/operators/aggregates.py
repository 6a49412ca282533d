"""Retractable aggregates over signed revenue deltas.

Deltas carry ``w = +1`` (a pair enters the joined set) or ``w = -1`` (it leaves).
A group's state is ``revenue = sum(w * revenue)`` and ``lines = sum(w)``; a group
is empty when ``lines`` is 0 - never judged by revenue, since a live group can
total 0.00. Totals are plain keyed aggregations (partial aggregation absorbs hot
groups); histories are skew-safe running totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerview.functions.money import TOTAL_REVENUE_TYPE, total, zero_revenue
from ledgerview.operators.running import running_totals
from ledgerview.sources.tables import GROUP_KEY, LINE_IDENTITY

# Stands for the time before any commit.
BEFORE_ALL = -(2**62)

# Order of deltas within a group: commit, retractions first, then line identity and customer.
DELTA_ORDER = ("seq", "w", *LINE_IDENTITY[1:], "o_custkey")


def signed_revenue() -> F.Column:
    return F.col("w") * F.col("revenue")


def retractable_sum(deltas: DataFrame, as_of: int | None = None) -> DataFrame:
    """Revenue and line count per group, inserts adding and deletes subtracting.

    Groups that emptied stay, with ``lines = 0`` and revenue ``0.00``.
    """
    if as_of is not None:
        deltas = deltas.where(F.col("seq") <= F.lit(as_of))
    return deltas.groupBy(*GROUP_KEY).agg(
        total(F.sum(signed_revenue())).alias("revenue"),
        F.sum("w").cast("bigint").alias("lines"),
    )


def running_updates(deltas: DataFrame) -> DataFrame:
    """After every delta, its group's new total: a history of view updates.

    Within one commit, deltas apply retractions first, then by line identity and
    customer key, so the intermediate totals are fixed.
    """
    ran = running_totals(
        deltas,
        GROUP_KEY,
        DELTA_ORDER,
        {"run_revenue": signed_revenue(), "run_lines": F.col("w").cast("bigint")},
    )
    return ran.select(
        "seq", *LINE_IDENTITY, "o_custkey", "o_orderdate", "o_shippriority",
        F.col("w").cast("int").alias("w"),
        F.col("run_revenue").cast(TOTAL_REVENUE_TYPE).alias("revenue"),
        F.col("run_lines").cast("bigint").alias("lines"),
        (F.col("run_lines") > 0).alias("is_valid"),
    )


def _changes_per_seq(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(*GROUP_KEY, "seq").agg(
        F.sum(signed_revenue()).alias("d_revenue"), F.sum("w").cast("bigint").alias("d_lines")
    )


def group_states_after_one(deltas: DataFrame, before: DataFrame | None) -> DataFrame:
    """``group_states_per_seq`` for deltas that all have the same ``seq``: no running totals are needed."""
    changes = _changes_per_seq(deltas)
    if before is None:
        before = changes.select(*GROUP_KEY, F.lit(0).alias("lines"), zero_revenue().alias("revenue")).limit(0)
    before = before.select(*GROUP_KEY, F.col("lines").alias("lines_before"), F.col("revenue").alias("revenue_before"))
    joined = changes.join(before, list(GROUP_KEY), "left").na.fill(0, ["lines_before", "revenue_before"])
    return joined.select(
        *GROUP_KEY, "seq",
        (F.col("lines_before") + F.col("d_lines")).cast("bigint").alias("lines"),
        F.col("lines_before").cast("bigint").alias("lines_before"),
        total(F.col("revenue_before") + F.col("d_revenue")).alias("revenue"),
        total("revenue_before").alias("revenue_before"),
    )


def group_states_per_seq(deltas: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Each group's ``lines`` and ``revenue`` after every commit at which it changed.

    Deltas are first summed per (group, seq) - map-side combined - so the running
    totals run over commits, not events. Adds ``lines_before`` and ``revenue_before``.
    ``before`` holds the ``lines`` and ``revenue`` that groups start with, else nothing.
    """
    per_seq = _changes_per_seq(deltas)
    if before is not None:
        start = before.select(*GROUP_KEY, F.lit(BEFORE_ALL).alias("seq"), F.col("revenue").alias("d_revenue"), F.col("lines").alias("d_lines"))
        per_seq = per_seq.unionByName(start)
    ran = running_totals(per_seq, GROUP_KEY, ["seq"], {"lines": F.col("d_lines"), "revenue": F.col("d_revenue")})
    return ran.where(F.col("seq") > F.lit(BEFORE_ALL)).select(
        *GROUP_KEY, "seq",
        F.col("lines").cast("bigint").alias("lines"),
        (F.col("lines") - F.col("d_lines")).cast("bigint").alias("lines_before"),
        total(F.col("revenue")).alias("revenue"),
        total(F.col("revenue") - F.col("d_revenue")).alias("revenue_before"),
    )


def tombstones(deltas: DataFrame) -> DataFrame:
    """A tombstone each time a group loses its last joined line."""
    states = group_states_per_seq(deltas)
    return states.where((F.col("lines_before") > 0) & (F.col("lines") == 0)).select(
        "seq", *GROUP_KEY, F.lit(False).alias("is_valid"), zero_revenue().alias("revenue")
    )


def summary_per_seq(deltas: DataFrame, seqs: DataFrame) -> DataFrame:
    """Joined lines, group count and total revenue of the view after every commit in ``seqs``.

    Each commit's change of the three figures is aggregated first (a group counts
    +1 when it fills and -1 when it empties); a global running total over commits
    then gives the figures, block-wise so no single task holds all commits.
    """
    filled = (F.col("lines") > 0).cast("int") - (F.col("lines_before") > 0).cast("int")
    changes = group_states_per_seq(deltas).groupBy("seq").agg(
        F.sum(F.col("lines") - F.col("lines_before")).alias("d_lines"),
        F.sum(F.col("revenue") - F.col("revenue_before")).alias("d_revenue"),
        F.sum(filled).alias("d_groups"),
    )
    all_seqs = seqs.select("seq").distinct()
    per_seq = (
        all_seqs.join(changes, "seq", "left")
        .select(
            "seq",
            F.coalesce("d_lines", F.lit(0)).alias("d_lines"),
            F.coalesce("d_revenue", F.lit(0)).alias("d_revenue"),
            F.coalesce("d_groups", F.lit(0)).alias("d_groups"),
        )
    )
    ran = running_totals(
        per_seq, [], ["seq"],
        {"joined_lines": F.col("d_lines"), "group_count": F.col("d_groups"), "total_revenue": F.col("d_revenue")},
    )
    return ran.select(
        "seq",
        F.col("joined_lines").cast("bigint"),
        F.col("group_count").cast("bigint"),
        total(F.col("total_revenue")).alias("total_revenue"),
    )
