"""Mine hard negatives: for an anchor and each of its nearest positives, the best-scoring rows of other labels.

The score of two vectors is their inner product. A negative must score within a window
below its positive, so it is hard but not likely to be a positive without the label.

Search uses an inverted multi-index. Both halves of the vectors have a codebook; a vector
lies in the cell of its two nearest entries. For an anchor, a half's score in an entry is
at most its score with the entry plus its length times the entry's radius. A heap visits
the cells by the sum of the two bounds, highest first, and the search ends once the next
bound can't change any wanted list. So results are exact, ties included; how good the
codebooks are only decides how many cells are visited. Where vectors have no clusters,
the bounds are loose and nearly all cells are visited.

Layout: the rows are dealt over as many partitions as the cluster has cores, and written
to the shared folder. Anchors are taken in blocks of bounded size. A block is sent to all
partitions; each keeps its best rows per anchor while it reads, and the lists of the
partitions are merged. Work grows with anchors times rows, data moved with each alone.

Left out are rows without id, label or usable vector (see ``vectors.integer_vectors``). Of
rows that share an id one counts: the one with the smallest label, then vector. Of equal
scores the smaller id comes first. An anchor without positives, or a positive without
negatives in its window, gives no rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerview.llm.vectors import as_matrix, integer_vectors
from ledgerview.session import reliable_checkpoint, work_dir

SCALE = 256
#: Entries of a half's codebook, and the number of vectors they are fitted on.
ENTRIES, SAMPLE = 16, 8192
#: Rows that a task indexes at a time, and components in a block of anchors.
SEGMENT_ROWS, BLOCK_SIZE = 1 << 16, 1 << 23

_LISTS = "anchor_id bigint, place int, score bigint, vec_id bigint"
_RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def fit_half_codebooks(sample: np.ndarray, entries: int = ENTRIES, rounds: int = 8) -> list[np.ndarray]:
    """A codebook for the first and one for the second half of the vectors."""
    books = []
    for half in np.split(sample.astype(np.float64), [sample.shape[1] // 2], axis=1):
        book = np.unique(half, axis=0)
        book = book[np.linspace(0, len(book) - 1, min(entries, len(book))).astype(int)]
        for _ in range(rounds):
            entry = _nearest(half, book)
            book = np.stack([half[entry == n].mean(0) if (entry == n).any() else book[n] for n in range(len(book))])
        books.append(book)
    return books


def _nearest(half: np.ndarray, book: np.ndarray) -> np.ndarray:
    return np.argmin((book**2).sum(1) - 2 * half @ book.T, axis=1)


class Segment:
    """Some rows of the table, sorted by cell."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: list[np.ndarray]):
        self.middle = vectors.shape[1] // 2
        halves = np.split(vectors.astype(np.float64), [self.middle], axis=1)
        entries = [_nearest(half, book) for half, book in zip(halves, books)]
        self.used = [np.unique(entry) for entry in entries]
        self.books = [book[used] for book, used in zip(books, self.used)]
        entries = [np.searchsorted(used, entry) for used, entry in zip(self.used, entries)]
        self.radii = []
        for half, book, entry in zip(halves, self.books, entries):
            radii = np.zeros(len(book))
            np.maximum.at(radii, entry, np.sqrt(((half - book[entry]) ** 2).sum(1)))
            self.radii.append(radii)
        cell = entries[0] * len(self.books[1]) + entries[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        cells = np.arange(len(self.books[0]) * len(self.books[1]) + 1)
        self.start = np.searchsorted(cell[order], cells).tolist()

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """The cells with rows, as ``bound, start, end``, from the highest bound of the anchor's score to the lowest."""
        order, bounds = [], []
        for half, book, radii in zip(np.split(anchor.astype(np.float64), [self.middle]), self.books, self.radii):
            bound = book @ half + np.sqrt(half @ half) * radii
            order.append(np.argsort(-bound))
            bounds.append(bound[order[-1]].tolist())
        (first, second), (rows, columns) = bounds, (o.tolist() for o in order)
        heap = [(-first[0] - second[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(second):
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
            cell = rows[i] * len(second) + columns[j]
            if self.start[cell] < self.start[cell + 1]:
                # Half a point more than the bound covers its rounding; scores are whole numbers.
                yield 0.5 - bound, self.start[cell], self.start[cell + 1]


class BestRows:
    """The best rows found for one anchor: a list of up to ``size`` for each window of scores."""

    def __init__(self, size: int, windows: list[tuple[float, float]]):
        self.size, self.windows = size, windows
        self.lists: list[list[tuple[int, int]]] = [[] for _ in windows]
        self.floors = [low for low, _ in windows]

    def search(self, segment: Segment, anchor: np.ndarray, usable) -> None:
        """Add the rows of a segment; ``usable(start, end)`` says which rows of a cell may be taken."""
        for bound, start, end in segment.cells(anchor):
            floor = min(self.floors)
            if bound < floor:
                break
            scores = segment.vectors[start:end] @ anchor
            found = np.flatnonzero((scores >= floor) & usable(start, end))
            if found.size:
                self._add(scores[found], segment.ids[start:end][found])

    def _add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        for n, (low, high) in enumerate(self.windows):
            inside = np.flatnonzero((scores >= self.floors[n]) & (scores <= high))
            if inside.size:
                best = inside[np.lexsort((ids[inside], -scores[inside]))[: self.size]]
                new = [(-int(score), int(i)) for score, i in zip(scores[best], ids[best])]
                self.lists[n] = list(islice(heapq.merge(self.lists[n], new), self.size))
                if len(self.lists[n]) == self.size:
                    self.floors[n] = max(low, -self.lists[n][-1][0])


def _segments(batches: Iterator[pa.RecordBatch], books: list[np.ndarray]) -> Iterator[Segment]:
    held, rows = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append((batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), as_matrix(batch)))
            rows += batch.num_rows
        if rows >= SEGMENT_ROWS:
            yield Segment(*map(np.concatenate, zip(*held)), books)
            held, rows = [], 0
    if held:
        yield Segment(*map(np.concatenate, zip(*held)), books)


def _exact(*matrices: np.ndarray) -> type:
    """The narrowest type in which all inner products of these vectors are exact."""
    longest = max(float((m.astype(np.float64) ** 2).sum(1).max(initial=0)) for m in matrices)
    return np.float32 if longest < 2**24 else np.float64 if longest < 2**53 else np.int64


def best_rows(rows: DataFrame, books, anchors, windows: list[list[tuple[float, float]]], same_label: bool, size: int) -> DataFrame:
    """``anchor_id, place, score, vec_id``: the ``size`` best rows for each window (``place``) of each anchor.

    ``anchors`` are the ids, labels and vectors of a block of anchors, ``windows`` the
    bounds of the scores wanted for each. Rows have the anchor's label, or another one.
    """
    sent = rows.sparkSession.sparkContext.broadcast((books, anchors, windows))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, (ids, labels, vectors), windows = sent.value
        best = [BestRows(size, w) for w in windows]
        for segment in _segments(batches, books):
            kind = _exact(segment.vectors, vectors)
            segment.vectors = segment.vectors.astype(kind)
            for own, label, vector, lists in zip(ids, labels, vectors.astype(kind), best):
                if same_label:
                    usable = lambda start, end: (segment.labels[start:end] == label) & (segment.ids[start:end] != own)
                else:
                    usable = lambda start, end: segment.labels[start:end] != label
                if lists.windows:
                    lists.search(segment, vector, usable)
        for first in range(0, len(ids), 4096):
            found = [
                (int(ids[a]), place, -score, i)
                for a in range(first, min(first + 4096, len(ids))) for place, kept in enumerate(best[a].lists) for score, i in kept
            ]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*found)) or [()] * 4, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                                  ["anchor_id", "place", "score", "vec_id"])

    found = rows.select("vec_id", "label", "vector").mapInArrow(search, _LISTS)
    first = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= size)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, window: tuple[int, int] = (80, 100), scale: int = SCALE
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for ``vec_id, label, embedding``.

    ``is_anchor`` picks the anchors. ``window`` is the least and greatest score of a
    negative in hundredths of its positive's score.
    """
    spark = vectors.sparkSession
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    whole = integer_vectors(usable.withColumn("_anchor", is_anchor), scale, F.col("label").cast("bigint").alias("label"), F.col("_anchor"))
    one = whole.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "_anchor")).alias("row"))
    rows = reliable_checkpoint(one.select(F.col("vec_id").cast("bigint"), "row.*").coalesce(spark.sparkContext.defaultParallelism))

    sample = rows.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], _RESULT)
    matrix = np.concatenate([as_matrix(b) for b in sample.to_batches() if b.num_rows])
    books = fit_half_codebooks(matrix)

    chosen = rows.where("_anchor")
    blocks = -(-chosen.count() * matrix.shape[1] // BLOCK_SIZE)
    path = work_dir(spark, "hard-negatives")
    spark.createDataFrame([], _RESULT).write.parquet(path)
    for block in range(blocks):
        anchors = [b for b in chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().to_batches() if b.num_rows]
        if anchors:
            ids, labels = (np.concatenate([b.column(c).to_numpy() for b in anchors]) for c in ("vec_id", "label"))
            block_of = ids, labels, np.concatenate([as_matrix(b) for b in anchors])
            _mine_block(rows, books, block_of, positives, negatives, window).write.mode("append").parquet(path)
    return spark.read.schema(_RESULT).parquet(path)


def _mine_block(rows: DataFrame, books, anchors, positives: int, negatives: int, window: tuple[int, int]) -> DataFrame:
    ids = anchors[0].tolist()
    near = best_rows(rows, books, anchors, [[(-np.inf, np.inf)]] * len(ids), True, positives)
    found: dict[int, list] = {i: [] for i in ids}
    for anchor, score, positive in near.orderBy("anchor_id", "rank").select("anchor_id", "score", "vec_id").collect():
        found[anchor].append((positive, score))
    low, high = window
    # Scores are whole numbers: the window's ends are rounded inwards.
    windows = [[(-(-low * score // 100), high * score // 100) for _, score in found[i]] for i in ids]
    hard = best_rows(rows, books, anchors, windows, False, negatives)
    pairs = [(i, place, positive, score) for i in ids for place, (positive, score) in enumerate(found[i])]
    named = rows.sparkSession.createDataFrame(pairs, "anchor_id bigint, place int, positive_id bigint, positive_score bigint")
    return hard.join(named, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
