"""Deal rows over shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone: no table of shards is
kept, and a row that comes later or is read again lands in the same place. When shards
are appended, a row stays or moves into a new shard; with ``n`` shards and one more, only
about one row in ``n + 1`` moves.

The jump: a shard count grows from 1, and at each step the key's own random numbers say
at which count the row would next move. The last move at or below the wanted count is the
row's shard. That takes about ``ln(shards)`` steps.

Rows without a key (null) share one shard. Rows that share a key share their shard, and
each has a slot of its own. An empty table gives no rows. Shards are as even as the keys'
hashes: expect a spread of about the square root of a shard's rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerview.operators.running import running_totals

_MULTIPLIER = np.uint64(2862933555777941757)  # of the jump's random number generator
ROWS_PER_FILE = 1_000_000


def jump(hashes: np.ndarray, shards: int) -> np.ndarray:
    """The shard, 0 to ``shards - 1``, of each 64-bit hash."""
    state = hashes.astype(np.uint64)
    shard, following = np.zeros(len(state), np.int64), np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while moving.size:
        shard[moving] = following[moving]
        state[moving] = state[moving] * _MULTIPLIER + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        following[moving] = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[following[moving] < shards]
    return shard


def shard_of(key: str | Column, shards: int) -> Column:
    """The shard of a key. The key counts as text, so its type may change between runs."""
    if shards < 1:
        raise ValueError("there must be one shard at least")

    @F.pandas_udf("int")
    def place(hashes: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in hashes:
            yield pd.Series(jump(batch.to_numpy(np.int64), shards), dtype="int32")

    key = F.col(key) if isinstance(key, str) else key
    return place(F.xxhash64(key.cast("string")))


def shard_rows(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """``row, shard, grown_shard, slot``: where each row of ``rows`` belongs.

    ``row`` holds all columns of the input. ``grown_shard`` is the shard after one more was
    appended. ``slot`` numbers the rows of a shard from 0 in the order of their keys,
    without gaps; the numbers are counted in blocks, so no task reads a whole shard.
    """
    placed = rows.select(
        F.struct("*").alias("row"), F.col(key).alias("key"), F.monotonically_increasing_id().alias("position"),
        shard_of(key, shards).alias("shard"), shard_of(key, shards + 1).alias("grown_shard"),
    )
    counted = running_totals(placed, ["shard"], ["key", "position"], {"n": F.lit(1).cast("bigint")})
    return counted.select("row", "shard", "grown_shard", (F.col("n") - 1).cast("bigint").alias("slot"))


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write the rows of ``shard_rows`` as one folder per shard, ``shard=N``, in the order of their slots."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.select("shard", "slot", "row").write.partitionBy("shard").option("maxRecordsPerFile", rows_per_file).parquet(path)
