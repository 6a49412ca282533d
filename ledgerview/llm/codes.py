"""Compress vectors to short codes with a codebook for each part of the vector.

A vector is cut into equal parts, and each part is stored as the number of the nearest
entry in its codebook. The codebooks are fitted on all vectors: each round assigns every
part to its nearest entry and moves the entry to the mean of its parts. All arithmetic is
on integers, so the result is the same on every machine and in every partitioning.

The nearest entry is found by equal-average search. Two vectors of ``d`` components whose
sums differ by ``g`` are at least ``g * g / d`` apart (squared). With the entries sorted by
their sums, a part looks at the entries outwards from its own sum, and stops once that
bound is above the best distance found. Equally near entries: the lower number counts.

Rows without a usable vector are left out (see ``vectors.integer_vectors``). Repeated rows
count each time. Fewer vectors than entries make a smaller codebook; no vectors, no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerview.llm.vectors import as_matrix, integer_vectors
from ledgerview.session import reliable_checkpoint

SCALE = 4096


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts``, the number of the nearest entry of ``book`` and its squared distance."""
    count, width = book.shape
    order = np.argsort(book.sum(1), kind="stable")
    sums, own = book.sum(1)[order], parts.sum(1)
    right = np.searchsorted(sums, own)
    left = right - 1
    nearest, best = np.full(len(parts), count), np.full(len(parts), (1 << 62) // width)
    looking = np.arange(len(parts))
    while looking.size:
        below, above, at = left[looking], right[looking], own[looking]
        gap_below = np.where(below >= 0, at - sums[below], 1 << 31)
        gap_above = np.where(above < count, sums[np.minimum(above, count - 1)] - at, 1 << 31)
        down = gap_below <= gap_above
        gap = np.minimum(gap_below, gap_above)
        within = (gap < 1 << 31) & (gap * gap <= best[looking] * width)
        looking, down = looking[within], down[within]
        entry = order[np.where(down, below[within], above[within])]
        distance = ((parts[looking] - book[entry]) ** 2).sum(1)
        better = (distance < best[looking]) | ((distance == best[looking]) & (entry < nearest[looking]))
        nearest[looking[better]], best[looking[better]] = entry[better], distance[better]
        left[looking[down]] -= 1
        right[looking[~down]] += 1
    return nearest, best


def _totals(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """For each entry the sum of the parts nearest to it, and their number in the last place.

    Every task adds up its own vectors; what reaches the driver is as large as the codebooks.
    """
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                matrix = as_matrix(batch).reshape(-1, parts, width)
                for n in range(parts):
                    entry, _ = nearest_entries(matrix[:, n], books[n])
                    np.add.at(sums[n, :, :width], entry, matrix[:, n])
                    sums[n, :, width] += np.bincount(entry, minlength=entries)
        place = np.flatnonzero(sums)
        yield pa.record_batch({"place": place, "value": sums.ravel()[place]})

    totals = np.zeros(books.size + parts * entries, np.int64)
    added = vectors.select("vector").mapInArrow(add_up, "place bigint, value bigint").groupBy("place").agg(F.sum("value"))
    for place, value in added.collect():
        totals[place] = value
    return totals.reshape(parts, entries, width + 1)


def fit_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks (part, entry, component) for ``vec_id, vector`` as ``integer_vectors`` gives them.

    They start as the vectors with the smallest ids. An entry that no part is nearest to
    stays as it is.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    first = vectors.select("vec_id", "vector").orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    start = np.array([row.vector for row in first], np.int64)
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components can't be cut into {parts} equal parts")
    books = np.ascontiguousarray(start.reshape(len(first), parts, -1).swapaxes(0, 1))
    for _ in range(rounds if books.size else 0):
        totals = _totals(vectors, books)
        sums, counts = totals[:, :, :-1], totals[:, :, -1:]
        books = np.where(counts > 0, sums // np.maximum(counts, 1), books)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vectors`` with ``code`` (an entry number per part) and ``error`` (squared distance) in place of ``vector``."""
    parts, _, width = books.shape
    others = [c for c in vectors.columns if c != "vector"]
    schema = vectors.select(*others, F.lit(b"").alias("code"), F.lit(0).cast("bigint").alias("error")).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix = as_matrix(batch).reshape(-1, parts, width)
                found = [nearest_entries(matrix[:, n], books[n]) for n in range(parts)]
                codes = np.stack([entry for entry, _ in found], 1).astype(np.uint8)
                error = np.sum([distance for _, distance in found], 0)
                columns = [batch.column(c) for c in others]
                yield pa.record_batch([*columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)], [*others, "code", "error"])

    return vectors.mapInArrow(encode, schema)


def decode(code: bytes, books: np.ndarray) -> np.ndarray:
    """The vector of integers that a code stands for."""
    return books[np.arange(len(books)), np.frombuffer(code, np.uint8)].ravel()


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = SCALE) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` for a table of ``vec_id, embedding, label``.

    ``label_error`` is the error summed over all vectors with the same label; vectors
    without a label are taken together.
    """
    whole = reliable_checkpoint(integer_vectors(vectors, scale, "label"))
    books = fit_codebooks(whole, parts, entries, rounds)
    if not books.size:
        return whole.select("vec_id", *[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("code", "binary"), ("error", "bigint"), ("label_error", "bigint"), ("codebooks_sha256", "string"))])
    encoded = reliable_checkpoint(encode_vectors(whole, books))
    by_label = encoded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    joined = encoded.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
