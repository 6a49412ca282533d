"""Fixity audit of web archive replicas with Merkle trees.

Each record of an archive file is hashed. The records of a range of offsets, in order,
are hashed into a node, sixteen neighbouring ranges into the node above, and so on up
to one root per file. Two replicas of a file are equal if their roots are. Where they
differ, only the nodes below a differing node are compared, down to the records.

Ranges are cut by offset, so a node has few children however large a file is. Every level
is an aggregation over the level below and is stored, so records are hashed once and a step
down reads one level.

Files that only one replica has are reported record by record. Records with a null
payload hash as empty. Empty archives have no nodes and equal each other. Rows that repeat
an offset are audited together, as one place of the file; their lengths are added up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerview.session import reliable_checkpoint

#: The lowest ranges span 2 ** RANGE_BITS bytes; each level above joins 2 ** FAN_BITS of them.
RANGE_BITS = 20
FAN_BITS = 4
PAGES_PER_FILE = 4096
#: Pages carry no time of their capture; a record must have one.
CAPTURED = "1970-01-01T00:00:00Z"


def archive_records(pages: DataFrame, pages_per_file: int = PAGES_PER_FILE, captured: str = CAPTURED) -> DataFrame:
    """Pages as WARC resource records: ``file, offset, record_id, payload``.

    A record is its header and the page's HTML (null: empty); the records of a file follow each other without gaps.
    """
    files = 1 + pages.count() // pages_per_file
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    record_id = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.lit(">"))
    header = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: "), record_id, F.lit(f"\r\nWARC-Date: {captured}\r\nWARC-Target-URI: "), "url",
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit("\r\n\r\n"),
    )
    records = rows.select(
        F.format_string("part-%08d.warc", F.pmod(F.xxhash64("page_id", "url", "html"), F.lit(files))).alias("file"),
        record_id.alias("record_id"), F.concat(header, "html", F.lit("\r\n\r\n")).cast("binary").alias("payload"),
    )
    before = Window.partitionBy("file").orderBy("record_id", "payload").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.octet_length("payload").cast("bigint")).over(before), F.lit(0))
    return records.select("file", offset.alias("offset"), "record_id", "payload")


def record_hashes(records: DataFrame) -> DataFrame:
    """``file, offset, length, digest`` of each record."""
    payload = F.coalesce("payload", F.lit(b""))
    return records.select("file", "offset", F.octet_length(payload).cast("bigint").alias("length"), F.sha2(payload, 256).alias("digest"))


def _parent(level: int) -> Column:
    """The node above one of this level; records are level 0."""
    return F.shiftright("node", RANGE_BITS if level == 0 else FAN_BITS).alias("node")


def _levels(hashes: DataFrame, top: int) -> list[DataFrame]:
    """From the records up to one root per file and replica: ``replica, file, node, digest``."""
    levels = [hashes]
    for n in range(top + 1):
        children = F.transform(F.array_sort(F.collect_list(F.struct("node", "digest"))), lambda c: F.concat_ws("=", c["node"], c["digest"]))
        above = levels[-1].groupBy("replica", "file", _parent(n)).agg(F.sha2(F.array_join(children, ",").cast("binary"), 256).alias("digest"))
        levels.append(reliable_checkpoint(above))
    return levels


def _differing(level: DataFrame) -> DataFrame:
    """``file, node, expected, found`` where the two replicas differ; a side without the node is empty."""
    side = lambda replica: F.array_sort(F.collect_list(F.when(F.col("replica") == replica, F.col("digest"))))
    return level.groupBy("file", "node").agg(side(False).alias("expected"), side(True).alias("found")).where("expected != found")


def audit_replica(records: DataFrame, replica: DataFrame) -> DataFrame:
    """The records that differ: ``file, offset, damage, expected_length, found_length``.

    ``damage`` is changed, missing (only in ``records``) or extra (only in ``replica``).
    """
    sides = [record_hashes(r).withColumn("replica", F.lit(n)) for r, n in ((records, False), (replica, True))]
    hashes = sides[0].unionByName(sides[1])
    hashes = reliable_checkpoint(hashes.select("replica", "file", F.col("offset").alias("node"), F.concat_ws(":", "length", "digest").alias("digest")))
    last = hashes.agg(F.max("node")).first()[0] or 0
    levels = _levels(hashes, max(0, -(-(last.bit_length() - RANGE_BITS) // FAN_BITS)))
    suspects = _differing(levels[-1])
    for n in range(len(levels) - 2, -1, -1):
        below = levels[n].withColumn("parent", _parent(n))
        parents = suspects.select("file", F.col("node").alias("parent"))
        suspects = _differing(below.join(parents, ["file", "parent"], "left_semi"))
    length = lambda digests: F.when(F.size(digests) > 0, F.aggregate(digests, F.lit(0).cast("bigint"), lambda n, d: n + F.substring_index(d, ":", 1).cast("bigint")))
    return suspects.select(
        "file", F.col("node").alias("offset"),
        F.when(F.size("found") == 0, "missing").when(F.size("expected") == 0, "extra").otherwise("changed").alias("damage"),
        length(F.col("expected")).alias("expected_length"), length(F.col("found")).alias("found_length"),
    )
