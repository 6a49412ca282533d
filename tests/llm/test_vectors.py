"""Vector codes and hard negatives against plain versions, on made-up vectors with odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerview.llm import codes, negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, vector string, code int, row int, of_label int"


def _vectors(count: int, width: int, clusters: int = 0, seed: int = 3) -> list[list[float]]:
    draw = np.random.default_rng(seed)
    found = draw.normal(size=(count, width)) * (0.05 if clusters else 1)
    if clusters:
        found += draw.normal(size=(clusters, width))[draw.integers(0, clusters, count)]
    return np.round(found / math.sqrt(width), 3).astype(np.float32).tolist()


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Clustered vectors with a third of all rows equal, and rows that can't be used."""
    made = _vectors(240, 16, clusters=6)
    made[80:160] = [made[80]] * 80
    rows = [(n, v, n % 3 if n % 11 else None) for n, v in enumerate(made)]
    odd = [None, [], [0.5] * 15, [float("nan")] * 16, [0.1] * 15 + [float("inf")], [0.1] * 15 + [None]]
    return rows + [(1000 + n, v, 1) for n, v in enumerate(odd)]


def _frame(spark, rows):
    """With extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "v", 1, 2, 3) for row in rows], SCHEMA).repartition(5)


def _usable(rows):
    return [r for r in rows if r[1] is not None and len(r[1]) == 16 and all(x is not None and math.isfinite(x) for x in r[1])]


def _plain_codes(rows, parts, entries, rounds):
    rows = sorted(_usable(rows), key=lambda r: r[0])
    cut = [np.split(np.array([math.floor(4096 * x) for x in v]), parts) for _, v, _ in rows]
    books = [[cut[n][p] for n in range(min(entries, len(cut)))] for p in range(parts)]

    def nearest(part, book):
        return min((int(((part - entry) ** 2).sum()), n) for n, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            near = [nearest(c[p], books[p])[1] for c in cut]
            for n in range(len(books[p])):
                own = [c[p] for c, m in zip(cut, near) if m == n]
                books[p][n] = sum(own) // len(own) if own else books[p][n]
    found = [[nearest(c[p], books[p]) for p in range(parts)] for c in cut]
    errors = [sum(d for d, _ in f) for f in found]
    by_label = {label: sum(e for e, r in zip(errors, rows) if r[2] == label) for label in {r[2] for r in rows}}
    return [(r[0], bytes(n for _, n in f), e, by_label[r[2]]) for r, f, e in zip(rows, found, errors)]


def test_vector_codes(spark, rows):
    found = codes.compress_vectors(_frame(spark, rows), parts=4, entries=7, rounds=3)
    got = sorted((r.vec_id, bytes(r.code), r.error, r.label_error) for r in found.collect())
    assert got == _plain_codes(rows, 4, 7, 3)


def test_codes_of_few_or_no_vectors(spark, rows):
    two = codes.compress_vectors(_frame(spark, [rows[0], rows[1], rows[1]]), parts=4).collect()
    assert [r.error for r in two] == [0, 0, 0]
    none = codes.compress_vectors(_frame(spark, rows[240:242]))
    assert none.count() == 0 and none.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]


def test_nearest_entry_with_ties():
    draw = np.random.default_rng(1)
    parts, book = draw.integers(-3, 4, (500, 3)), draw.integers(-3, 4, (40, 3))
    entry, distance = codes.nearest_entries(parts, book)
    every = ((parts[:, None] - book[None]) ** 2).sum(2)
    assert (entry == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_decoded_vector_is_as_far_as_its_error_says(spark, rows):
    whole = codes.integer_vectors(_frame(spark, rows), codes.SCALE)
    books = codes.fit_codebooks(whole, parts=4, entries=5, rounds=2)
    given = {r.vec_id: np.array(r.vector) for r in whole.collect()}
    for r in codes.encode_vectors(whole, books).collect():
        assert ((given[r.vec_id] - codes.decode(r.code, books)) ** 2).sum() == r.error


def _plain_negatives(rows, step, count=5):
    rows = [(i, np.array([math.floor(256 * x) for x in v]), label) for i, v, label in _usable(rows) if label is not None]
    found = []
    for anchor, q, own in (r for r in rows if r[0] % step == 0):
        ranked = sorted((-int(v @ q), i, label) for i, v, label in rows if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == own][:count]:
            hard = [(s, i) for s, i, label in ranked if label != own and 80 * -score <= 100 * -s <= 100 * -score]
            found += [(anchor, positive, n + 1, i, -score, -s) for n, (s, i) in enumerate(hard[:count])]
    return sorted(found)


@pytest.mark.parametrize("segment_rows, block_size", [(1 << 16, 1 << 23), (20, 160)])
def test_hard_negatives(spark, rows, monkeypatch, segment_rows, block_size):
    """Also with anchors in several blocks; ties abound, as a third of the rows are equal."""
    monkeypatch.setattr(negatives, "BLOCK_SIZE", block_size)
    monkeypatch.setattr(negatives, "SEGMENT_ROWS", segment_rows)
    found = negatives.mine_hard_negatives(_frame(spark, [*rows, rows[7], rows[10]]), F.col("vec_id") % 10 == 0)
    want = _plain_negatives(rows, 10)
    assert sorted(map(tuple, found.collect())) == want and len(want) > 100


def test_no_anchors_or_no_rows(spark, rows):
    assert negatives.mine_hard_negatives(_frame(spark, rows), F.lit(False)).count() == 0
    assert negatives.mine_hard_negatives(_frame(spark, rows[240:]), F.lit(True)).count() == 0


def test_search_skips_cells_that_cannot_matter():
    """With clusters, an anchor's lists are certain after few of the cells."""
    vectors = (np.array(_vectors(4000, 16, clusters=12)) * 256).astype(np.int64)
    segment = negatives.Segment(np.arange(4000), np.zeros(4000), vectors, negatives.fit_half_codebooks(vectors))
    read = []

    def usable(start, end):
        read.append(end - start)
        return np.ones(end - start, bool)

    best = negatives.BestRows(5, [(-np.inf, np.inf)])
    best.search(segment, vectors[0], usable)
    scores = vectors @ vectors[0]
    assert [-s for s, _ in best.lists[0]] == sorted(scores, reverse=True)[:5]
    assert sum(read) < 2000
