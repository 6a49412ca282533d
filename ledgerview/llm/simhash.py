"""Near-duplicate documents by SimHash, compared exactly.

A fingerprint has a bit for each of 64 positions, set when most of the text's word
shingles have it set in their hash. Fingerprints within ``radius`` differing bits are
linked, and linked documents form a group.

Every pair of distinct fingerprints within the radius is found. Two fingerprints
differ in at least as many bits as their population counts differ, so:

* fingerprints are dealt into cells by the population counts of their two halves, and
  a cell is compared only with cells whose counts differ by the radius at most;
* within a task, both sides are sorted by the counts of their bytes and cut into tiles,
  and tile pairs whose counts lie further apart are skipped;
* the remaining tile pairs are compared whole, with exclusive-or and bit counts.

Equal fingerprints are merged before any comparison, crowded cells are dealt over
several tasks, and a task passes on at most one link per fingerprint it has read, so
large groups of copies cost neither memory nor a square number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerview.llm.components import component_roots
from ledgerview.llm.texts import utf8_values
from ledgerview.session import reliable_checkpoint

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
#: Fingerprints of one cell that a task holds; the rest of the cell goes to other tasks.
CELL_ROWS = 1 << 18
TILE = 256


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of the text's word shingles (A-Z in lower case); 0 without words.

    A text with fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: 1 - shingle_words].tolist(), ends[shingle_words - 1 :].tolist())
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
    votes = np.zeros(64, np.int64)
    for part in np.array_split(hashes, 1 + len(hashes) // 65536):
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long) of every document; null texts have no words."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in utf8_values(batch)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, fingerprint bigint")


def _byte_counts(prints: np.ndarray) -> np.ndarray:
    return np.bitwise_count(prints.view(np.uint8).reshape(-1, 8)).astype(np.int16)


class Tiles:
    """Fingerprints in tiles of similar population counts, with the least and largest count of each byte."""

    def __init__(self, prints: np.ndarray) -> None:
        counts = _byte_counts(prints)
        quarters = counts[:, ::2] + counts[:, 1::2]
        order = np.lexsort((*counts[:, ::2].T, quarters[:, 2], quarters[:, 0]))
        self.prints, counts = prints[order], counts[order]
        cuts = np.arange(0, len(prints), TILE)
        self.least, self.most = (f.reduceat(counts, cuts) if len(cuts) else counts for f in (np.minimum, np.maximum))

    def near(self, other: Tiles, radius: int) -> np.ndarray:
        """Pairs of tiles whose counts differ by ``radius`` at most."""
        pairs = []
        for n, (least, most) in enumerate(zip(self.least, self.most)):
            apart = np.maximum(0, np.maximum(other.least - most, least - other.most)).sum(axis=1)
            near = np.flatnonzero(apart <= radius)
            pairs.append(np.stack([np.full(len(near), n), near], axis=1))
        return np.concatenate(pairs) if pairs else np.zeros((0, 2), int)

    def links(self, other: Tiles, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions in both sides of the fingerprints within ``radius`` bits."""
        for i, j in (self.near(other, radius) * TILE).tolist():
            if other is self and j < i:
                continue
            differing = np.bitwise_count(self.prints[i : i + TILE, None] ^ other.prints[None, j : j + TILE])
            here, there = np.nonzero(differing <= radius)
            if len(here):
                yield here + i, there + j


class Home:
    """The fingerprints of one cell, and which of them are known to be linked."""

    def __init__(self, prints: np.ndarray, radius: int) -> None:
        self.tiles, self.radius = Tiles(prints), radius
        self.root = np.arange(len(prints))
        for a, b in self.tiles.links(self.tiles, radius):
            self._merge(a, b)

    def _merge(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self._roots(a), self._roots(b)
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))

    def _roots(self, nodes: np.ndarray) -> np.ndarray:
        found = self.root[nodes]
        while not np.array_equal(found, up := self.root[found]):
            found = up
        self.root[nodes] = found
        return found

    def visit(self, visitors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One link for each visitor near a fingerprint of this cell; all its others are merged here."""
        guests = Tiles(visitors)
        anchor = np.full(len(visitors), -1)
        for a, b in self.tiles.links(guests, self.radius):
            fresh = anchor[b] < 0
            anchor[b[fresh]] = a[fresh]
            self._merge(a, anchor[b])
        linked = anchor >= 0
        return guests.prints[linked], self.tiles.prints[anchor[linked]]

    def own_links(self) -> tuple[np.ndarray, np.ndarray]:
        roots = self._roots(np.arange(len(self.root)))
        linked = roots != np.arange(len(roots))
        return self.tiles.prints[linked], self.tiles.prints[roots[linked]]


def _halves() -> tuple[Column, Column]:
    print_ = F.col("fingerprint")
    return F.bit_count(F.shiftrightunsigned(print_, 32)), F.bit_count(print_.bitwiseAND(F.lit(0xFFFFFFFF)))


def near_links(prints: DataFrame, radius: int = RADIUS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values within ``radius`` bits of each other."""
    high, low = _halves()
    cells = prints.select("fingerprint", high.alias("high"), low.alias("low"))
    # At most 33 x 33 cells, whatever the corpus.
    sizes = cells.groupBy("high", "low").agg(F.ceil(F.count("*") / cell_rows).cast("int").alias("parts"))
    steps = [
        (a, b)
        for a in range(-radius, radius + 1)
        for b in range(-radius, radius + 1)
        if abs(a) + abs(b) <= radius and (a, b) >= (0, 0)
    ]
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    home = cells.join(F.broadcast(sizes), ["high", "low"]).withColumn("part", part)
    visits = (
        home.select("fingerprint", "high", "low", F.col("part").alias("own"), F.explode(
            F.array(*[F.struct(F.lit(a).alias("up"), F.lit(b).alias("right")) for a, b in steps])).alias("step"))
        .select("fingerprint", "own", "step", (F.col("high") + F.col("step.up")).alias("high"), (F.col("low") + F.col("step.right")).alias("low"))
        .join(F.broadcast(sizes), ["high", "low"])
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .where("step.up != 0 or step.right != 0 or part > own")
    )
    columns = ["high", "low", "part", "visitor", "fingerprint"]
    dealt = (
        home.withColumn("visitor", F.lit(False)).select(columns)
        .unionByName(visits.withColumn("visitor", F.lit(True)).select(columns))
        .repartition("high", "low", "part")
        .sortWithinPartitions("high", "low", "part", "visitor")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, waiting, home = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in columns[:3]] + [batch.column("visitor").to_numpy(zero_copy_only=False)], axis=1)
            values = batch.column("fingerprint").to_numpy().view(np.uint64)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for key, values in zip(keys[np.concatenate(([0], cuts))].tolist() if len(keys) else [], np.split(values, cuts)):
                if key[:3] != cell:
                    yield from _links(home or (waiting and Home(np.concatenate(waiting), radius)))
                    cell, waiting, home = key[:3], [], None
                if not key[3]:
                    waiting.append(values)
                    continue
                home = home or Home(np.concatenate(waiting), radius)
                yield _as_batch(*home.visit(values))
        yield from _links(home or (waiting and Home(np.concatenate(waiting), radius)))

    return dealt.mapInArrow(compare, "a bigint, b bigint")


def _as_batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])


def _links(home: Home | None) -> Iterator[pa.RecordBatch]:
    if home:
        yield _as_batch(*home.own_links())


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint, component_id``: the group of each document, named by its smallest ``doc_id``.

    One row for every input row. Texts without words all have fingerprint 0 and so form
    one group. Rows that repeat a ``doc_id`` are grouped by their own texts.
    """
    prints = reliable_checkpoint(fingerprints(documents, shingle_words))
    distinct = reliable_checkpoint(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")))
    roots = component_roots(near_links(distinct.select("fingerprint"), radius))
    placed = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root")
    )
    named = placed.groupBy("root").agg(F.min("smallest").alias("component_id"))
    groups = placed.join(named, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The documents without those that repeat an earlier one: of each group, the smallest ``doc_id`` stays.

    Where several rows share that ``doc_id``, they all stay. Rows without a ``doc_id`` stay.
    """
    groups = near_duplicate_groups(documents, shingle_words, radius)
    repeats = groups.where(F.col("doc_id") > F.col("component_id")).select("doc_id").distinct()
    return documents.join(repeats, "doc_id", "left_anti").select(*documents.columns)
