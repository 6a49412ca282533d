"""Approximate heavy hitters keep their stated guarantees against exact counts."""

from __future__ import annotations

import random
from collections import Counter

from ledgerview.operators.profile import approx_heavy_churn_keys


def test_guarantees_on_skewed_log(spark):
    rnd = random.Random(3)
    rows, event_id = [], 0
    for _ in range(20000):
        event_id += 1
        key = 1 if rnd.random() < 0.3 else (rnd.randint(2, 5) if rnd.random() < 0.2 else rnd.randint(6, 50000))
        rows.append((event_id, key))
        if rnd.random() < 0.05:
            rows.append((event_id, key))  # a redelivered copy
    df = spark.createDataFrame(rows, "event_id long, l_orderkey long").repartition(6)
    phi, eps = 0.01, 0.002
    got = {r.l_orderkey: r.approx_events for r in approx_heavy_churn_keys(df, phi, eps).collect()}
    exact = Counter(k for _, k in dict(rows).items())
    n = sum(exact.values())
    for key, count in exact.items():
        if count >= phi * n:
            assert key in got
        if key in got:
            assert count >= (phi - eps) * n
            assert abs(got[key] - count) <= eps * n
