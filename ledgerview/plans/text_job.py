"""The whole job over text feeds: decode, quarantine, order, fold and view.

Within a feed, events apply in ``file_name`` then ``line_no`` order; no order is
needed across feeds because the view depends only on each table's final rows.
The fold takes each identity's last line in feed order directly (a ``max_by``
over ``(file_name, line_no)``), so the dense arrival numbering is only computed
where a job has to store it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerview.functions.render import result_line
from ledgerview.operators.changelog import current_rows
from ledgerview.operators.joins import ViewParams, live_orders, order_revenues
from ledgerview.plans.shipping_priority import aggregate_view
from ledgerview.sources.tables import CUSTOMER_IDENTITY, LINE_IDENTITY, ORDER_IDENTITY
from ledgerview.sources.text_feeds import DECODERS, FEEDS, quarantine_feed, scan_feed, with_arrival

feed_order = ("file_name", "line_no")


def decoded_feeds(texts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {feed: scan_feed(texts[feed], feed) for feed in FEEDS}


def quarantine(texts: dict[str, DataFrame]) -> DataFrame:
    """Rejected lines of all three feeds."""
    parts = [quarantine_feed(texts[feed], feed) for feed in FEEDS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def event_order(texts: dict[str, DataFrame]) -> DataFrame:
    """Arrival position of each decoded line within its feed."""
    parts = [
        with_arrival(scan_feed(texts[feed], feed).select("file_name", "line_no")).select(
            F.lit(feed).alias("feed"), "file_name", "line_no", "arrival"
        )
        for feed in FEEDS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def view_from_feeds(decoded: dict[str, DataFrame], params: ViewParams = ViewParams()) -> DataFrame:
    """The shipping-priority view over the rows current at the end of each feed."""
    customers = current_rows(decoded["customer"], CUSTOMER_IDENTITY, where=params.customer_filter(), order=feed_order)
    orders = current_rows(decoded["orders"], ORDER_IDENTITY, where=params.order_filter(), order=feed_order)
    lines = current_rows(decoded["lineitem"], LINE_IDENTITY, where=params.line_filter(), order=feed_order)
    return aggregate_view(order_revenues(lines, live_orders(customers, orders, params), params))


def run_text_job(spark, texts: dict[str, DataFrame], out_dir: str, params: ViewParams = ViewParams()) -> DataFrame:
    """Decode the feeds, write quarantine, view table and result text; return the stored view.

    Layout under ``out_dir``: ``quarantine/`` (parquet), ``view/`` (parquet) and
    ``result_text/`` (UTF-8 text, one result line per group).
    """
    out = out_dir.rstrip("/")
    quarantine(texts).write.mode("overwrite").parquet(f"{out}/quarantine")
    view = view_from_feeds(decoded_feeds(texts), params)
    view.write.mode("overwrite").parquet(f"{out}/view")
    stored = spark.read.parquet(f"{out}/view")
    stored.select(result_line(F.lit(True)).alias("line")).write.mode("overwrite").text(f"{out}/result_text")
    return stored


def ingest_feeds(spark, texts: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write a typed change table per feed (with arrival) and a quarantine table; return counts.

    Counts per feed: all lines, decoded, quarantined, and decoded inserts/deletes.
    """
    out = out_dir.rstrip("/")
    for feed in FEEDS:
        with_arrival(scan_feed(texts[feed], feed)).write.mode("overwrite").parquet(f"{out}/changes/{feed}")
    quarantine(texts).write.mode("overwrite").parquet(f"{out}/quarantine")
    counts = []
    for feed in FEEDS:
        decoded = DECODERS[feed](texts[feed])
        ok = F.col("ok")
        counts.append(
            decoded.groupBy().agg(
                F.count("*").alias("lines"),
                F.count(F.when(ok, 1)).alias("decoded"),
                F.count(F.when(~ok, 1)).alias("quarantined"),
                F.count(F.when(ok & (F.col("op") == "INSERT"), 1)).alias("inserts"),
                F.count(F.when(ok & (F.col("op") == "DELETE"), 1)).alias("deletes"),
            ).select(F.lit(feed).alias("feed"), "lines", "decoded", "quarantined", "inserts", "deletes")
        )
    return counts[0].unionByName(counts[1]).unionByName(counts[2])
