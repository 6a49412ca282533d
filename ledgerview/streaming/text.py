"""The whole text job as a stream: monitor feed folders, decode new files, keep the view current.

Stage zero reads each feed folder (``customer``, ``orders``, ``lineitem``) as a
line-mode text stream; the file source hands whole files to one micro-batch,
so inside ``foreachBatch`` every line gets its exact number in its file from a
block-wise running count over (file block start, position in the split). No
file is ever held as one row or one task. Numbered lines are appended to a
table partitioned by batch id (a replayed batch rewrites its own partition).

From there the lines are decoded with the batch decoders; malformed lines go
to a quarantine table through their own query, well-formed ones feed the same
line-delta and totals queries as the change-log stream, ordered within a feed
by ``(file_name, line_no)``. Re-reading a replayed stage-zero batch only repeats
identical lines, which the line deltas and the quarantine reader absorb.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerview.operators.joins import ViewParams
from ledgerview.operators.running import running_totals
from ledgerview.sources.text_feeds import DECODERS, FEEDS
from ledgerview.streaming.pipeline import (
    DEFAULT_STATE_BUCKETS,
    feed_order,
    StreamLayout,
    StreamSettings,
    run_to_end,
    run_view_from_streams,
)


LINES_SCHEMA = "file_name string, line_no bigint, line string"


def number_lines(batch: DataFrame, feed: str) -> DataFrame:
    """Lines of whole files with their 1-based line numbers, file names as ``<feed>/<name>``."""
    positioned = batch.select("name", "block", F.monotonically_increasing_id().alias("pos"), "value")
    numbered = running_totals(positioned, ["name"], ["block", "pos"], {"line_no": F.lit(1).cast("bigint")})
    return numbered.select(
        F.concat(F.lit(f"{feed}/"), F.col("name")).alias("file_name"),
        F.col("line_no").cast("bigint").alias("line_no"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )


def run_line_numbering(spark: SparkSession, folder: str, feed: str, path: str, checkpoint: str) -> None:
    """Stage zero: append every new file's lines, numbered, to ``path``."""
    files = spark.readStream.format("text").load(folder).select(
        F.col("_metadata.file_name").alias("name"), F.col("_metadata.file_block_start").alias("block"), "value"
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            number_lines(batch, feed)
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    query = (
        files.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """The numbered lines of a feed as a stream of ``file_name, line_no, line``."""
    return spark.readStream.schema(LINES_SCHEMA + ", batch_id bigint").parquet(path).select("file_name", "line_no", "line")


def run_text_stream(
    spark: SparkSession, folders: dict[str, str], root: str, params: ViewParams = ViewParams(),
    buckets: int = DEFAULT_STATE_BUCKETS,
) -> StreamLayout:
    """Run (or resume) the text-feed view over everything available in ``folders``."""
    root = root.rstrip("/")
    decoded = {}
    for feed in FEEDS:
        numbered = f"{root}/lines/{feed}"
        run_line_numbering(spark, folders[feed], feed, numbered, f"{root}/checkpoints/lines_{feed}")
        lines = DECODERS[feed](feed_lines(spark, numbered))
        rejected = lines.where(~F.col("ok")).select(F.lit(feed).alias("feed"), "file_name", "line_no", "line")
        query = (
            rejected.writeStream.format("parquet")
            .option("path", f"{root}/quarantine/{feed}")
            .option("checkpointLocation", f"{root}/checkpoints/quarantine_{feed}")
            .trigger(availableNow=True)
            .start()
        )
        run_to_end(query)
        decoded[feed] = lines.where("ok")
    return run_view_from_streams(spark, decoded, root, params, order=feed_order, settings=StreamSettings(buckets=buckets))


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines of all feeds (each line once, also after replayed batches)."""
    parts = [spark.read.parquet(f"{root.rstrip('/')}/quarantine/{feed}") for feed in FEEDS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).dropDuplicates(["feed", "file_name", "line_no"])
