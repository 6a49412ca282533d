"""Sharding by jump consistent hashing, on small made-up rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from ledgerview.llm import shards


def _plain_jump(key: int, count: int) -> int:
    """The published loop, one key at a time."""
    shard, following = -1, 0
    while following < count:
        shard = following
        key = (key * 2862933555777941757 + 1) % 2**64
        following = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


def test_jump_equals_the_loop_per_key():
    keys = np.random.default_rng(2).integers(-(2**63), 2**63 - 1, 500)
    for count in (1, 2, 8, 1000):
        assert shards.jump(keys, count).tolist() == [_plain_jump(int(k) % 2**64, count) for k in keys]


@pytest.fixture(scope="module")
def rows(spark):
    """A third of the rows share a key and some have none; extra columns have names used by the operator."""
    keys = [None] * 40 + [7] * 1000 + list(range(2000))
    return spark.createDataFrame([(k, "s", 1, n) for n, k in enumerate(keys)], "id bigint, shard string, slot int, key int")


def test_slots_have_no_gaps_and_new_shards_only_take(rows):
    found = shards.shard_rows(rows, "id", 8).collect()
    assert Counter(r.row for r in found) == Counter(rows.collect())
    for shard in range(8):
        own = sorted((r for r in found if r.shard == shard), key=lambda r: r.slot)
        assert [r.slot for r in own] == list(range(len(own)))
        assert [r.row.id or -1 for r in own] == sorted(r.row.id or -1 for r in own)
    assert len({r.shard for r in found if r.row.id is None}) == 1
    assert all(r.grown_shard in (r.shard, 8) for r in found)
    distinct = {r.row.id: r for r in found}.values()
    assert 0.08 < sum(r.grown_shard == 8 for r in distinct) / len(distinct) < 0.15


def test_same_place_whatever_the_key_type_and_partitions(rows):
    place = lambda frame: {(r.row.key, r.shard) for r in shards.shard_rows(frame, "id", 5).collect()}
    assert place(rows) == place(rows.repartition(3).withColumn("id", rows["id"].cast("string")))


def test_written_shards(spark, rows, tmp_path):
    found = shards.shard_rows(rows, "id", 4)
    shards.write_shards(found, str(tmp_path / "out"), rows_per_file=100)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert Counter((r.shard, r.slot, r.row) for r in back.collect()) == Counter((r.shard, r.slot, r.row) for r in found.collect())


def test_no_rows_and_no_shards(rows):
    assert shards.shard_rows(rows.limit(0), "id", 8).count() == 0
    with pytest.raises(ValueError):
        shards.shard_rows(rows, "id", 0)
