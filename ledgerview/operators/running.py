"""Skew-safe running totals.

A window ``partitionBy(key).orderBy(...)`` puts every row of a key into one task,
so one hot key (an order with a tenth of all line changes) becomes one huge
task. ``running_totals`` computes the same inclusive running sums in blocks:

1. range-partition the rows on ``(keys, order)`` so a hot key is cut into several
   contiguous blocks, and checkpoint that so block membership is fixed even when
   a lost executor forces recomputation;
2. total each (block, key) - at most one row per key per block;
3. give each (block, key) the sum of the same key's earlier blocks (a window over
   at most ``blocks`` rows per key);
4. run the local window inside (block, key) and add the offset.

No task ever holds more than one block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerview.session import reliable_checkpoint

_BLOCK = "_block"


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    sums: Mapping[str, Column],
    *,
    blocks: int | None = None,
) -> DataFrame:
    """Add inclusive running sums of ``sums`` per ``keys`` in ``order``.

    ``order`` must be a total order within a key for the result to be
    deterministic. Keys must not be null. Returns ``df``'s columns plus one
    column per entry of ``sums``.
    """
    spark = df.sparkSession
    n = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    value_cols = {name: f"_v_{name}" for name in sums}
    base = df.select("*", *[expr.alias(value_cols[name]) for name, expr in sums.items()])
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ranged = reliable_checkpoint(base.repartitionByRange(n, *[F.col(k) for k in keys], *order_cols))
    blocked = ranged.withColumn(_BLOCK, F.spark_partition_id())

    per_block = blocked.groupBy(_BLOCK, *keys).agg(*[F.sum(v).alias(v) for v in value_cols.values()])
    earlier = Window.partitionBy(*keys).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1) if keys else (
        Window.orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = per_block.select(
        _BLOCK, *keys, *[F.sum(v).over(earlier).alias(f"{v}_offset") for v in value_cols.values()]
    )

    local_w = Window.partitionBy(_BLOCK, *keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    local = blocked.select("*", *[F.sum(v).over(local_w).alias(f"{v}_local") for v in value_cols.values()])
    joined = local.join(offsets, [_BLOCK, *keys])
    return joined.select(
        *df.columns,
        *[
            (F.col(f"{v}_local") + F.coalesce(F.col(f"{v}_offset"), F.lit(0))).alias(name)
            for name, v in value_cols.items()
        ],
    )
