"""Bring a value per distinct word to the documents that hold the word.

A vocabulary grows with the corpus, so it can't be broadcast, and a shuffled row for
each word of each text would be several times the corpus. Instead documents are dealt
into blocks by a hash; a block's distinct words are sent out once, meet the same words
of other blocks, and come back to the block with their values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_documents(documents: DataFrame, *more: str) -> DataFrame:
    """``block, doc_id, text`` and ``more`` columns, with the rows of a block in one partition.

    There are as many blocks as shuffle partitions, so a block is as large as a partition.
    """
    blocks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")
    return documents.select(block.alias("block"), "doc_id", F.coalesce("text", F.lit("")).alias("text"), *more).repartition(blocks, "block")
