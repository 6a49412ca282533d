"""Changelog operators: fold, normalize and date change logs.

A change log is a table of events with ``event_id``, ``seq`` (commit number) and
``op``. The logs these jobs accept are not well-formed: a row may be inserted
while present, deleted while absent or deleted twice, and events may be
redelivered as exact copies sharing an ``event_id``. The rules used everywhere:

* an ``event_id`` counts once;
* a null ``op`` means ``INSERT``;
* events of one row identity apply in ``seq`` order, so the identity is current
  exactly when its last event is an insert.

Everything here is a keyed aggregation or a window partitioned by row identity.
Filters on identity columns (segment, dates) are applied before any shuffle,
because they hold for every event of an identity alike; Catalyst pushes them
into the parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def is_insert(op: str | Column = "op") -> Column:
    """True for ``INSERT`` and null, false for ``DELETE``."""
    op = F.col(op) if isinstance(op, str) else op
    return F.coalesce(op, F.lit("INSERT")) != F.lit("DELETE")


def restrict(log: DataFrame, where: Column | None = None, as_of: int | None = None) -> DataFrame:
    """Keep events matching an identity predicate and, optionally, commits up to ``as_of``."""
    if where is not None:
        log = log.where(where)
    if as_of is not None:
        log = log.where(F.col("seq") <= F.lit(as_of))
    return log


def current_rows(
    log: DataFrame,
    identity: Sequence[str],
    attributes: Sequence[str] = (),
    *,
    where: Column | None = None,
    as_of: int | None = None,
    order: Sequence[str] = ("seq", "event_id"),
) -> DataFrame:
    """Fold a change log into its current rows.

    One row per identity whose last event (largest ``seq``, then ``event_id``, or
    the given ``order``) is an insert, with the attributes and ``seq`` of that
    event. This is a single keyed ``max_by`` aggregation, so partial aggregation
    absorbs hot identities.
    """
    events = restrict(log, where, as_of)
    kept_cols = [F.col(a) for a in attributes] + ([F.col("seq")] if "seq" in log.columns else [])
    last = F.max_by(
        F.struct(is_insert().alias("is_insert"), *kept_cols),
        F.struct(*[F.col(o) for o in order]),
    ).alias("last")
    folded = events.groupBy(*identity).agg(last)
    seq = [F.col("last.seq").alias("seq")] if "seq" in log.columns else []
    return folded.where(F.col("last.is_insert")).select(
        *identity, *[F.col(f"last.{a}").alias(a) for a in attributes], *seq
    )


def classified_events(
    log: DataFrame,
    identity: Sequence[str],
    extra: Sequence[str] = (),
    *,
    where: Column | None = None,
    as_of: int | None = None,
) -> DataFrame:
    """Every event with its effect on the current rows.

    Adds ``is_insert``, ``is_copy`` (a redelivered copy of the previous event),
    ``was_current`` (the identity's state just before the event) and ``kept``
    (the event changes the current rows: an insert of an absent row or a delete
    of a present one). Copies share ``seq`` and ``event_id`` and so sit next to
    each other in identity order.
    """
    events = restrict(log, where, as_of).select(
        *identity, "seq", "event_id", is_insert().alias("is_insert"), *extra
    )
    w = Window.partitionBy(*identity).orderBy("seq", "event_id")
    prev_event = F.lag("event_id").over(w)
    was_current = F.coalesce(F.lag("is_insert").over(w), F.lit(False))
    classified = events.select(
        "*",
        prev_event.eqNullSafe(F.col("event_id")).alias("is_copy"),
        was_current.alias("was_current"),
    )
    return classified.withColumn("kept", ~F.col("is_copy") & (F.col("is_insert") != F.col("was_current")))


def kept_events(
    log: DataFrame,
    identity: Sequence[str],
    extra: Sequence[str] = (),
    *,
    where: Column | None = None,
    as_of: int | None = None,
) -> DataFrame:
    """The normalized log: only events that change the current rows.

    The kept events of an identity alternate insert, delete, insert, ... starting
    with an insert, and applying them alone gives the same current rows after
    every commit as applying the whole log.
    """
    return classified_events(log, identity, extra, where=where, as_of=as_of).where("kept")


def validity_periods(
    log: DataFrame,
    identity: Sequence[str],
    extra: Sequence[str] = (),
    *,
    where: Column | None = None,
    as_of: int | None = None,
) -> DataFrame:
    """Each identity's maximal periods of being current, as ``[valid_from, valid_to)``.

    ``valid_from`` is the commit of the insert that made it current and
    ``valid_to`` the commit of the delete that ended it, null while still current.
    Periods of one identity never overlap or touch.
    """
    kept = kept_events(log, identity, extra, where=where, as_of=as_of)
    w = Window.partitionBy(*identity).orderBy("seq", "event_id")
    return (
        kept.select(*identity, *extra, "is_insert", F.col("seq").alias("valid_from"), F.lead("seq").over(w).alias("valid_to"))
        .where("is_insert")
        .drop("is_insert")
    )


def distinct_events(log: DataFrame) -> DataFrame:
    """Drop redelivered copies: one row per ``event_id`` (copies are identical)."""
    return log.dropDuplicates(["event_id"])
