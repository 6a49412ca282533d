"""The shipping-priority view as Structured Streaming queries.

Two queries, each with its own checkpoint, chained through an append-only table:

1. **line deltas**: the three inputs are read as one stream. Every micro-batch is
   filtered on identity columns (segment, dates) and handed to ``JoinedPeriods``, which
   stores its events and appends every change of the periods in which a line, its order
   and its customer are all current. Out-of-order, repeated and redelivered events are
   absorbed there, and children wait for late parents indefinitely. A period is appended
   as an entry row at its start and, when closed, an exit row with the opposite weight
   at its end. (Text feeds have no order across feeds, so only the last event of each
   row counts there.)
2. **totals**: the delta table is read as a stream into
   ``groupBy(group).agg(sum(w * revenue), sum(w), sum(entry w))`` in update mode;
   every micro-batch writes its changed groups into an upsert sink partitioned by
   batch id (overwritten when a batch is replayed). A group whose line count
   drops to 0 is written as a tombstone; one whose periods were all retracted
   is marked as never seen.

The upsert sink is a log of group states; its live state is the latest row per group.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.utils import AnalysisException

from ledgerview.functions.money import TOTAL_REVENUE_TYPE, total
from ledgerview.operators.changelog import is_insert
from ledgerview.operators.joins import PAIR_COLUMNS, ViewParams
from ledgerview.operators.profile import approx_heavy_hitters
from ledgerview.plans.joined_periods import JoinedPeriods
from ledgerview.plans.maintained import COMPACT_EVERY, together
from ledgerview.sources.tables import CUSTOMER_IDENTITY, GROUP_KEY, LINE_IDENTITY, ORDER_IDENTITY
from ledgerview.streaming import state as st


def log_order() -> tuple[Column, Column]:
    """Time and name of a change log's events: ``seq``; within it they apply in ``event_id`` order."""
    return F.col("seq"), F.col("event_id")


def feed_order() -> tuple[Column, Column]:
    """Text feeds share no time; their events apply in the order of ``file_name``, then ``line_no``."""
    return F.lit(0).cast("bigint"), F.struct("file_name", "line_no")


DEFAULT_STATE_BUCKETS = 1024
IDENTITIES_PER_BUCKET = 64


def state_buckets_for(rows: int) -> int:
    """A bucket count giving a few dozen identities per stateful group."""
    return max(8, rows // IDENTITIES_PER_BUCKET)


def _bucket(identity: tuple[str, ...], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*identity), F.lit(buckets)).alias("bucket")


@dataclass(frozen=True)
class StreamSettings:
    """Layout of a streaming view's state, fixed at its first run and reused on restarts.

    ``buckets``: groups of row identities in stateful stages. ``hot_orders`` /
    ``hot_customers``: keys holding a large share of the rows (a bounded list);
    in the joins their rows on the large side are spread over ``salts`` sub-keys
    and their rows on the small side are copied to every sub-key, so no single
    task joins a hot key.
    """

    buckets: int = DEFAULT_STATE_BUCKETS
    salts: int = 16
    hot_orders: tuple[int, ...] = ()
    hot_customers: tuple[int, ...] = ()


SETTINGS_SCHEMA = "buckets int, salts int, hot_orders array<bigint>, hot_customers array<bigint>"


def persisted_settings(spark: SparkSession, root: str, proposed: StreamSettings) -> StreamSettings:
    """The settings stored with a streaming view, or ``proposed`` stored on its first run."""
    path = f"{root}/_settings"
    try:
        row = spark.read.parquet(path).first()
        return StreamSettings(int(row.buckets), int(row.salts), tuple(row.hot_orders), tuple(row.hot_customers))
    except AnalysisException:
        row = (proposed.buckets, proposed.salts, list(proposed.hot_orders), list(proposed.hot_customers))
        spark.createDataFrame([row], SETTINGS_SCHEMA).write.mode("overwrite").parquet(path)
        return proposed


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream (a single file or a folder of parts)."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    batch = spark.read.parquet(path)
    files = batch.inputFiles()
    reader = spark.readStream.schema(batch.schema)
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def stateful_by_identity(
    events: DataFrame, identity: tuple[str, ...], step, out_schema: str, out_columns: list[str], buckets: int, ident: Column | None = None
) -> DataFrame:
    """Run a per-identity state step over a stream, grouped by hash bucket of the identity."""
    ordered = events.select(
        *identity, F.lit("").alias("ord_s"), F.col("seq").alias("ord_n"), F.col("event_id").alias("ord_m"), "event_id",
        is_insert().alias("is_insert"), *([ident.alias("ident")] if ident is not None else []), _bucket(identity, buckets),
    )
    fn = st.by_identity(identity, step, out_columns, with_ident=ident is not None)
    return ordered.groupBy("bucket").applyInPandasWithState(
        fn, out_schema, st.BUCKET_STATE, "append", GroupStateTimeout.NoTimeout
    )


@dataclass(frozen=True)
class StreamLayout:
    """Folders of one streaming view: checkpoints, stored events, delta table, sink."""

    root: str

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    @property
    def events(self) -> str:
        return f"{self.root}/events"

    @property
    def deltas(self) -> str:
        return f"{self.root}/line_deltas"

    @property
    def sink(self) -> str:
        return f"{self.root}/group_updates"


def run_to_end(query) -> None:
    """Wait for a query started with ``availableNow`` and raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_line_deltas(
    spark: SparkSession, layout: StreamLayout, inputs: dict[str, DataFrame], params: ViewParams, order, settings: StreamSettings
) -> None:
    """Append to the delta table what all events available in ``inputs`` change."""
    periods = JoinedPeriods(
        spark, layout.events, layout.deltas, settings.hot_orders, settings.hot_customers, settings.salts, timed=order is log_order
    )
    filters = {
        "customer": (params.customer_filter(), CUSTOMER_IDENTITY),
        "orders": (params.order_filter(), ORDER_IDENTITY),
        "lineitem": (params.line_filter(), LINE_IDENTITY),
    }
    seq, event = order()
    events = {
        name: inputs[name].where(where).select(*identity, seq.alias("seq"), event.alias("event_id"), "op")
        for name, (where, identity) in filters.items()
    }

    def apply(batch_id: int, batch: dict[str, DataFrame]) -> None:
        periods.apply(batch_id, batch)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            periods.compact(batch_id)

    follow_logs(layout.checkpoint("line_deltas"), events, apply, None)


def follow_logs(root: str, logs: dict[str, DataFrame], apply: Callable[[int, dict[str, DataFrame]], None], every: str | None) -> None:
    """Read several logs as one stream and hand each micro-batch to ``apply``, with its number and a frame per log.

    ``every`` says how often to look for new files; then the query runs until it is
    stopped. Without it, everything available is applied, and the next call goes on there.
    """
    marked = [log.withColumn("log", F.lit(name)) for name, log in logs.items()]
    events = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), marked)

    def split(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # read once, not once per log
        apply(batch_id, {name: batch.where(F.col("log") == name).select(*log.columns) for name, log in logs.items()})
        batch.unpersist()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    run_to_end(events.writeStream.foreachBatch(split).option("checkpointLocation", f"{root}/checkpoint").trigger(**trigger).start())


def upsert_batch(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer of changed groups into a batch-partitioned upsert log.

    The batch's rows go to partition ``batch_id=<id>`` with dynamic overwrite, so a
    replayed micro-batch replaces its own earlier output and the sink is unchanged.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def group_totals_stream(deltas: DataFrame) -> DataFrame:
    """Stage 3 query body: exact revenue and line count per group, with validity."""
    agg = deltas.groupBy(*GROUP_KEY).agg(
        F.sum(F.col("w") * F.col("revenue")).alias("revenue"),
        F.sum("w").cast("bigint").alias("lines"),
        F.sum(F.when(F.col("entry"), F.col("w")).otherwise(F.lit(0))).cast("bigint").alias("periods"),
    )
    valid = F.col("lines") > 0
    return agg.select(
        *GROUP_KEY,
        F.when(valid, total(F.col("revenue"))).otherwise(F.lit(0).cast(TOTAL_REVENUE_TYPE)).alias("revenue"),
        "lines",
        valid.alias("is_valid"),
        (F.col("periods") > 0).alias("seen"),
    )


def run_totals(spark: SparkSession, layout: StreamLayout, delta_schema) -> None:
    deltas = spark.readStream.schema(f"{delta_schema}, version bigint").parquet(layout.deltas)
    query = (
        group_totals_stream(deltas)
        .writeStream.foreachBatch(upsert_batch(layout.sink))
        .option("checkpointLocation", layout.checkpoint("totals"))
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def latest_per_key(updates: DataFrame, keys: tuple[str, ...], version: str = "batch_id") -> DataFrame:
    """Live state of an upsert log: the row with the highest version per key."""
    last = F.max_by(F.struct(*[c for c in updates.columns if c not in keys]), F.col(version)).alias("last")
    return updates.groupBy(*keys).agg(last).select(*keys, "last.*")


def sink_state(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Every group the view ever held, with its latest revenue, lines and validity."""
    updates = spark.read.parquet(layout.sink)
    return latest_per_key(updates, GROUP_KEY).where("seen").select(*GROUP_KEY, "revenue", "lines", "is_valid")


def live_view(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """The view held by the sink: groups whose latest state is valid."""
    return sink_state(spark, layout).where("is_valid").select(*GROUP_KEY, "revenue")


# ---------------------------------------------------------------- whole runs


DELTA_SCHEMA = (
    "l_orderkey bigint, l_linenumber int, l_extendedprice decimal(15,2), l_discount decimal(15,2), "
    "l_shipdate date, o_custkey bigint, o_orderdate date, o_shippriority int, revenue decimal(18,2), "
    "seq bigint, w int, entry boolean"
)


def run_view_from_streams(
    spark: SparkSession,
    inputs: dict[str, DataFrame],
    root: str,
    params: ViewParams = ViewParams(),
    order=log_order,
    settings: StreamSettings = StreamSettings(),
) -> StreamLayout:
    """Run all stages over everything available in the three input streams.

    ``inputs`` maps ``customer``, ``orders``, ``lineitem`` to streaming frames of
    change events. Running again with the same ``root`` resumes every stage from
    its checkpoint and processes only new input. ``settings`` are fixed by the
    first run.
    """
    layout = StreamLayout(root.rstrip("/"))
    settings = persisted_settings(spark, layout.root, settings)
    run_line_deltas(spark, layout, inputs, params, order, settings)
    run_totals(spark, layout, DELTA_SCHEMA)
    return layout


def log_buckets(spark: SparkSession, data_dir: str) -> int:
    """State buckets sized from the line log (parquet row counts come from file footers)."""
    return state_buckets_for(spark.read.parquet(f"{data_dir.rstrip('/')}/line_log.parquet").count())


HOT_SHARE = 0.01


def log_settings(spark: SparkSession, data_dir: str) -> StreamSettings:
    """Settings for a view over the logs in ``data_dir``: buckets by size, hot keys by share.

    Hot orders hold at least 1% of the line events, hot customers 1% of the order
    events; each list holds at most about 110 keys, so it is safe to collect.
    """
    base = data_dir.rstrip("/")
    lines = spark.read.parquet(f"{base}/line_log.parquet")
    orders = spark.read.parquet(f"{base}/order_log.parquet")
    hot_orders = approx_heavy_hitters(lines, "l_orderkey", HOT_SHARE, HOT_SHARE / 10)
    hot_customers = approx_heavy_hitters(orders, "o_custkey", HOT_SHARE, HOT_SHARE / 10)
    events, orders_found, customers_found = together(lines.count, hot_orders.collect, hot_customers.collect)
    return StreamSettings(
        buckets=state_buckets_for(events),
        hot_orders=tuple(sorted(r[0] for r in orders_found)),
        hot_customers=tuple(sorted(r[0] for r in customers_found)),
    )


def log_streams(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "customer": stream_table(spark, data_dir, "cust_log"),
        "orders": stream_table(spark, data_dir, "order_log"),
        "lineitem": stream_table(spark, data_dir, "line_log"),
    }


def read_line_deltas(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """The appended delta table: pair columns, revenue and ``w``."""
    return spark.read.schema(DELTA_SCHEMA).parquet(layout.deltas).select(*PAIR_COLUMNS, "revenue", "w")


