"""Current-row snapshot tables maintained by merges.

A snapshot table holds one row per row identity with its last event's
attributes, ``seq``, ``event_id`` and ``present`` (false once deleted; the row
stays as a tombstone so a late, older event cannot bring it back). It is
partitioned into hash buckets of the identity; a merge rewrites only the buckets
its events touch (dynamic partition overwrite), so the cost of a merge follows
the size of the change, not of the table.

Merging is a fold: the touched buckets' rows and the new events go through the
same ``max_by`` on ``(seq, event_id)``. Folding events that were already applied
changes nothing, so a replayed batch leaves the table as it was.

When buckets have grown too large, their number is multiplied. The rows that now belong
elsewhere are first written to the new buckets, and then the new number is stored. A row
counts only in the bucket that the stored number gives it, so the table reads the same
before, during and after a split, and the old copies go with the next merge of their bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerview.operators.changelog import is_insert
from ledgerview.session import reliable_checkpoint
from ledgerview.sources.tables import (
    ATTRIBUTES_OF_LOG,
    IDENTITY_OF_LOG,
    LOG_NAMES,
    SNAPSHOT_OF_LOG,
    ChangeLogs,
)

DEFAULT_BUCKETS = 16
ROWS_PER_BUCKET = 1_000_000


MAX_BUCKETS = 4096


def buckets_for(rows: int) -> int:
    """A bucket count keeping about a million rows per bucket, between 16 and 4096."""
    return min(MAX_BUCKETS, max(DEFAULT_BUCKETS, rows // ROWS_PER_BUCKET))


def stored_buckets(spark: SparkSession, path: str, proposed: int) -> int:
    """The bucket count of a table or stream, or ``proposed``, which is then stored.

    Rows find their earlier versions by bucket, so a count that data growth suggests
    can't replace the stored one; only a split of the table does.
    """
    layout = f"{path.rstrip('/')}/_buckets"
    stored = read_if_exists(spark, layout)
    if stored is not None:
        return stored.agg(F.max("buckets")).first()[0]
    spark.createDataFrame([(proposed,)], "buckets int").coalesce(1).write.mode("overwrite").parquet(layout)
    return proposed


def _store_more_buckets(spark: SparkSession, path: str, buckets: int) -> None:
    """Counts only grow, and the largest holds; so none is ever missing while another is written."""
    spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/_buckets")


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _bucket(cols: Sequence[str], buckets: int):
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")


def merge_events(
    spark: SparkSession,
    path: str,
    events: DataFrame,
    identity: Sequence[str],
    attributes: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> None:
    """Merge change events into the snapshot table at ``path`` on row identity.

    ``buckets`` counts for a new table; an existing one has its own number. It grows when
    the buckets of a merge hold more than twice ``rows_per_bucket`` on average.
    """
    buckets = stored_buckets(spark, path, buckets)
    incoming = events.select(
        *identity, *attributes, "seq", "event_id", is_insert().alias("present"),
        _bucket(identity, buckets).alias("bucket"),
    )
    # At most `buckets` values reach the driver: the list used for partition pruning.
    touched = [r.bucket for r in incoming.select("bucket").distinct().collect()]
    if not touched:
        return
    existing = read_if_exists(spark, path)
    rows = incoming
    if existing is not None:
        rows = existing.where(F.col("bucket").isin(touched) & (F.col("bucket") == _bucket(identity, buckets))).select(*incoming.columns).unionByName(incoming)
    last = F.max_by(
        F.struct(*attributes, "seq", "event_id", "present"), F.struct("seq", "event_id")
    ).alias("last")
    # Dealt by bucket, a bucket is written by one task, and the sums need no other exchange.
    merged = rows.repartition("bucket").groupBy(*identity, "bucket").agg(last).select(*identity, "last.*", "bucket")
    # Materialize before writing: the same table is being read.
    merged = reliable_checkpoint(merged)
    merged.write.mode("overwrite").options(partitionOverwriteMode="dynamic", maxRecordsPerFile=ROWS_PER_BUCKET).partitionBy(
        "bucket"
    ).parquet(path)
    wanted = merged.count() / len(touched) / rows_per_bucket
    if wanted > 2 and buckets < MAX_BUCKETS:
        _split_buckets(spark, path, identity, buckets, min(-(-MAX_BUCKETS // buckets), 2 ** int(wanted).bit_length()))


def _split_buckets(spark: SparkSession, path: str, identity: Sequence[str], buckets: int, parts: int) -> None:
    """Deal each bucket's rows over ``parts`` buckets, of which it is the first."""
    more = buckets * parts
    moved = table_rows(spark, path, identity).withColumn("bucket", _bucket(identity, more)).where(F.col("bucket") >= buckets)
    moved = reliable_checkpoint(moved.repartition("bucket"))
    moved.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)
    _store_more_buckets(spark, path, more)


def table_rows(spark: SparkSession, path: str, identity: Sequence[str]) -> DataFrame:
    """All rows of a snapshot table, tombstones among them."""
    buckets = stored_buckets(spark, path, DEFAULT_BUCKETS)
    return spark.read.parquet(path).where(F.col("bucket") == _bucket(identity, buckets))


def snapshot_rows(spark: SparkSession, path: str, identity: Sequence[str], attributes: Sequence[str]) -> DataFrame:
    """The current rows held by a snapshot table (tombstones left out)."""
    return table_rows(spark, path, identity).where("present").select(*identity, *attributes, "seq")


def merge_changes_into_snapshots(
    spark: SparkSession, logs: ChangeLogs, root: str, merges: int = 4, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Apply the logs to three snapshot tables in batches of whole commits, in seq order.

    The commit range of each log is cut into ``merges`` consecutive seq ranges;
    each range is merged and then recorded as applied in ``<root>/_progress``. A
    run that stopped continues after the last recorded commit. Returns one row per
    snapshot: ``live_rows`` and ``last_seq`` (the largest seq of its log).
    """
    root = root.rstrip("/")
    progress_path = f"{root}/_progress"
    done: dict[str, int] = {}
    progress = read_if_exists(spark, progress_path)
    if progress is not None:
        done = {r.log: r.last_seq for r in progress.collect()}  # three rows
    for name in LOG_NAMES:
        log = logs.by_name(name)
        bounds = log.groupBy().agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
        if bounds.hi is None:
            continue
        start = done.get(name, bounds.lo - 1)
        span = max(1, -(-(bounds.hi - start) // merges))
        upper = start
        while upper < bounds.hi:
            lower, upper = upper, min(bounds.hi, upper + span)
            chunk = log.where((F.col("seq") > F.lit(lower)) & (F.col("seq") <= F.lit(upper)))
            merge_events(spark, f"{root}/{SNAPSHOT_OF_LOG[name]}", chunk, IDENTITY_OF_LOG[name], ATTRIBUTES_OF_LOG[name], buckets)
            done[name] = upper
            spark.createDataFrame(list(done.items()), "log string, last_seq bigint").coalesce(1).write.mode(
                "overwrite"
            ).parquet(progress_path)
    return snapshot_summary(spark, root)


def snapshot_summary(spark: SparkSession, root: str) -> DataFrame:
    """``snapshot, live_rows, last_seq`` for the three snapshot tables under ``root``."""
    parts = []
    for name in LOG_NAMES:
        table = table_rows(spark, f"{root.rstrip('/')}/{SNAPSHOT_OF_LOG[name]}", IDENTITY_OF_LOG[name])
        parts.append(
            table.groupBy().agg(
                F.count(F.when(F.col("present"), 1)).alias("live_rows"), F.max("seq").alias("last_seq")
            ).select(F.lit(SNAPSHOT_OF_LOG[name]).alias("snapshot"), "live_rows", "last_seq")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
