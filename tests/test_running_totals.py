"""Block-wise running totals against pandas, with one key holding most rows."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F

from ledgerview.operators.running import running_totals


def test_running_totals_with_hot_key(spark):
    rnd = random.Random(7)
    data = []
    for i in range(3000):
        key = 1 if rnd.random() < 0.6 else rnd.randint(2, 50)  # key 1 holds most rows
        data.append((key, rnd.randint(0, 200), i, rnd.randint(-5, 5)))
    df = spark.createDataFrame(data, "k long, seq long, tie long, v long")
    got = running_totals(df, ["k"], ["seq", "tie"], {"run": F.col("v")}, blocks=7).toPandas()
    frame = pd.DataFrame(data, columns=["k", "seq", "tie", "v"]).sort_values(["k", "seq", "tie"])
    frame["run"] = frame.groupby("k")["v"].cumsum()
    merged = got.merge(frame, on=["k", "seq", "tie", "v"], suffixes=("", "_want"))
    assert len(merged) == len(data)
    assert (merged["run"] == merged["run_want"]).all()


def test_global_running_count_is_dense(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("pos"))
    got = running_totals(df, [], ["pos"], {"n": F.lit(1)}, blocks=5)
    assert sorted((r.pos, r.n) for r in got.collect()) == [(p, p + 1) for p in range(1000)]
