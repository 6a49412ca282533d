"""The shipping-priority view as a standing service over delivered text files.

Deliveries land in ``<files>/delivered_on=YYYY-MM-DD/feed=<feed>/...`` with any number of
text files per feed (``customer``, ``orders``, ``lineitem``). When all files of a delivery
are in place, a notice follows: a text file in a folder of notices with the day on a line
of its own. The service is one streaming query over the notices. It runs until the caller
stops it, and needs no restart to see new deliveries.

Each delivery is one batch of the maintained view: the view after it is published as a
whole, and readers may ask for the view after any earlier delivery. Within a feed, events
apply by day, file name and line number. Malformed lines go to quarantine. A delivery
that was interrupted is applied again from the state before it. A notice for a day before
the last one published, or for one published already, makes the service apply that day and
all later ones again, so the order of notices doesn't matter in the end.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerview.functions.money import TOTAL_REVENUE_TYPE
from ledgerview.operators.changelog import is_insert
from ledgerview.operators.joins import ViewParams
from ledgerview.plans.maintained import COMPACT_EVERY, SHOWS, MaintainedView
from ledgerview.plans.stored_rows import read_if_any
from ledgerview.session import reliable_checkpoint
from ledgerview.sources.text_feeds import COLUMNS_OF_FEED, DECODERS, FEEDS

_EPOCH = date(1970, 1, 1)
_PLACE = r"delivered_on=[^/]+/feed=([^/]+)/(.+)$"
_REPORT = f"delivered_on date, groups bigint, revenue {TOTAL_REVENUE_TYPE}, changed bigint"


def delivered_lines(spark: SparkSession, files: str, day: date) -> DataFrame:
    """``feed, file_name, line_no, line`` for every line delivered on ``day``.

    The lines of a block of a file get consecutive numbers while they are read; counting
    the lines of the blocks before it gives their numbers in the file, without a sort.
    """
    path = F.col("_metadata.file_path")
    lines = spark.read.text(f"{files.rstrip('/')}/delivered_on={day}", lineSep="\n", recursiveFileLookup=True).select(
        F.regexp_extract(path, _PLACE, 1).alias("feed"), F.regexp_extract(path, _PLACE, 2).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("position"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )
    blocks = lines.groupBy("feed", "file_name", "block").agg(F.min("position").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("feed", "file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("feed", "file_name", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return lines.join(offsets, ["feed", "file_name", "block"]).select("feed", "file_name", (F.col("position") + F.col("shift")).alias("line_no"), "line")


class DeliveryService:
    """The service's stored state under ``root``: the view, the quarantine and the report of deliveries."""

    def __init__(self, spark: SparkSession, files: str, root: str, params: ViewParams = ViewParams()):
        self.spark, self.files, self.root = spark, files, root.rstrip("/")
        self.maintained = MaintainedView(spark, f"{self.root}/view", params)

    def start(self, notices: str, every: str | None = "1 minute") -> StreamingQuery:
        """Start following the folder of notices; ``every`` says how often to look (None: apply what is there, then end)."""
        days = self.spark.readStream.text(notices)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = days.writeStream.foreachBatch(lambda batch, _: self._follow(batch)).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.root}/checkpoint").start()

    def _follow(self, notices: DataFrame) -> None:
        # One short line for each delivery that arrived since the last look.
        told = {date.fromisoformat(r.value.strip()) for r in notices.distinct().collect() if r.value.strip()}
        if told:
            again = {r.delivered_on for r in self.report().where(F.col("delivered_on") > F.lit(min(told))).collect()}
            for day in sorted(told | again):
                self.apply(day)

    def apply(self, day: date) -> None:
        """Apply one delivery to the state that the earlier ones left, and publish the view."""
        version = (day - _EPOCH).days
        lines = reliable_checkpoint(delivered_lines(self.spark, self.files, day))
        decoded = {feed: DECODERS[feed](lines.where(F.col("feed") == feed)) for feed in FEEDS}
        rejected = [f.where(~F.col("ok")).select("feed", "file_name", "line_no", "line") for f in decoded.values()]
        rejected[0].unionByName(rejected[1]).unionByName(rejected[2]).write.mode("overwrite").parquet(f"{self.root}/quarantine/version={version}")

        rank = F.struct(F.lit(day).alias("delivered_on"), "file_name", "line_no").alias("rank")
        events = {
            feed: f.where("ok").select(*COLUMNS_OF_FEED[feed], rank, F.lit(version).cast("bigint").alias("at"), is_insert().alias("is_insert"))
            for feed, f in decoded.items()
        }
        states = self.maintained.apply(version, events, one_time=True)
        change = states.agg(
            F.sum(F.expr("int(lines > 0) - int(lines_before > 0)")).alias("groups"),
            F.sum(F.expr("revenue - revenue_before")).alias("revenue"), F.count_if(F.expr(SHOWS)).alias("changed"),
        ).first()
        earlier = self.report().where(F.col("delivered_on") < F.lit(day)).orderBy("delivered_on").collect()  # a row per delivery
        groups, revenue = (earlier[-1].groups, earlier[-1].revenue) if earlier else (0, 0)
        row = self.spark.createDataFrame([(day, groups + (change.groups or 0), change.changed)], "delivered_on date, groups bigint, changed bigint")
        total = F.lit(str(revenue + (change.revenue or 0))).cast(TOTAL_REVENUE_TYPE)
        # The view after this delivery counts as published once its row is here.
        row.withColumn("revenue", total).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/published/version={version}")
        if (len(earlier) + 1) % COMPACT_EVERY == 0:
            self.maintained.compact(version)

    def report(self) -> DataFrame:
        """``delivered_on, groups, revenue, changed``: the published view's size, total and changed groups after each delivery."""
        empty = self.spark.createDataFrame([], _REPORT)
        rows = read_if_any(self.spark, f"{self.root}/published", empty.schema)
        return empty if rows is None else rows.select(*empty.columns)

    def view(self, day: date | None = None) -> DataFrame:
        """The view published after the delivery of ``day``, or after the last one."""
        day = day or self.report().agg(F.max("delivered_on")).first()[0]
        return self.maintained.view((day - _EPOCH).days)

    def quarantine(self) -> DataFrame:
        """``feed, file_name, line_no, line, delivered_on`` of all malformed lines."""
        day = F.date_add(F.lit(_EPOCH), F.col("version")).alias("delivered_on")
        return self.spark.read.parquet(f"{self.root}/quarantine").select("feed", "file_name", "line_no", "line", day)
