"""Benchmark decontamination with a generalised suffix automaton.

The automaton accepts every word sequence that occurs in a test item. Training
documents are streamed through it word by word; at each word it knows the longest
match that ends there. A match is contamination when it is at least ``window``
words long, or when it covers a whole item that is shorter than that.

The size of an automaton is bounded: test items are dealt into groups of about
``max_words`` words, and tasks build an automaton of each. Where there are several, each
task scans its documents with one of them, and the spans found are joined by document.
The driver only passes the finished automata on, a few at a time.

Null and empty texts have no words and are never contaminated. Items without a word
match nothing; repeated items each count. Word order alone matters: case (A-Z) and
ASCII punctuation do not.
"""

from __future__ import annotations

import pickle
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerview.llm.texts import NORMAL_BYTES, normal_words, utf8_values
from ledgerview.session import reliable_checkpoint

WINDOW = 10
#: An item of fewer words is found, but not cut out of texts: it may be an everyday phrase.
SHORTEST_CUT = 8
MAX_WORDS = 500_000

_WORD = re.compile(rb"[^ ]+")


@dataclass
class ItemAutomaton:
    """A suffix automaton over the word sequences of several test items."""

    window: int = WINDOW
    vocabulary: dict[bytes, int] = field(default_factory=dict)
    moves: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    #: Items that hold the ``window`` last words of a state, at the state that stands for that length.
    items: dict[int, set] = field(default_factory=lambda: defaultdict(set))
    #: Whole items shorter than ``window``, at the state that stands for all their words.
    short: dict[int, list[tuple[int, object]]] = field(default_factory=lambda: defaultdict(list))
    shortest: int = WINDOW

    @classmethod
    def build(cls, items: list[tuple[object, bytes]], window: int = WINDOW) -> ItemAutomaton:
        self = cls(window=window, shortest=window)
        sequences = [(item, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in normal_words(text)]) for item, text in items]
        for _, words in sequences:
            last = 0
            for word in words:
                last = self._extend(last, word)
        for item, words in sequences:
            state = 0
            for n, word in enumerate(words, 1):
                state = self.moves[state][word]
                if n >= window:
                    self.items[self._suffix(state, window)].add(item)
            if 0 < len(words) < window:
                self.short[self._suffix(state, len(words))].append((len(words), item))
                self.shortest = min(self.shortest, len(words))
        return self

    def _state(self, length: int, moves: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.moves.append(moves)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, state: int, word: int) -> int:
        """The state reached from ``state`` by ``word`` that stands for exactly one word more."""
        target = self.moves[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.moves[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.moves[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.moves[last]:
            self.moves[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _suffix(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a match that ends in ``state``."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def scan(self, words: list[bytes]) -> tuple[np.ndarray, set]:
        """Which words lie in a contaminating match, and the items matched."""
        hit, found = np.zeros(len(words) + 1, np.int32), set()
        known = self.vocabulary.get
        ids = np.fromiter((known(w, -1) for w in words), np.int64, len(words))
        # Only runs of words that items use can hold a match.
        gaps = np.concatenate(([-1], np.flatnonzero(ids < 0), [len(words)]))
        for g in np.flatnonzero(np.diff(gaps) > self.shortest):
            first, end = int(gaps[g]) + 1, int(gaps[g + 1])
            self._scan_run(ids[first:end].tolist(), first, hit, found)
        return np.cumsum(hit[:-1]) > 0, found

    def _scan_run(self, ids: list[int], first: int, hit: np.ndarray, found: set) -> None:
        state = matched = 0
        for at, word in enumerate(ids, first + 1):
            while state and word not in self.moves[state]:
                state = self.link[state]
                matched = self.length[state]
            if word not in self.moves[state]:
                continue
            state, matched = self.moves[state][word], matched + 1
            if matched >= self.window:
                hit[at - self.window] += 1
                hit[at] -= 1
                found |= self.items[self._suffix(state, self.window)]
            if self.short:
                self._scan_short(state, matched, at, hit, found)

    def _scan_short(self, state: int, matched: int, at: int, hit: np.ndarray, found: set) -> None:
        while state > 0:
            for n, item in self.short.get(state, ()):
                if n <= matched:
                    hit[at - n] += 1
                    hit[at] -= 1
                    found.add(item)
            state = self.link[state]


def item_automata(items: DataFrame, window: int = WINDOW, max_words: int = MAX_WORDS, shortest: int = 1) -> list[Broadcast[bytes]]:
    """Pickled automata over the items (``item_id``, ``text``) of at least ``shortest`` words, each over a group of about ``max_words`` words."""
    rows = items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // (6 * max_words)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = [(i, t) for b in batches for i, t in zip(b.column("item_id").to_pylist(), utf8_values(b))]
        group = [(i, t) for i, t in group if len(normal_words(t)) >= shortest]
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(ItemAutomaton.build(group, window))], pa.binary())], ["automaton"])

    dealt = rows.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(groups))).repartition(groups, "part")
    built = reliable_checkpoint(dealt.groupBy("part").applyInArrow(build, "automaton binary"))
    # One partition at a time; a broadcast value lies on disk, not in the driver's Python.
    share = items.sparkSession.sparkContext.broadcast
    return [share(bytes(r.automaton)) for r in built.toLocalIterator()] or [share(pickle.dumps(ItemAutomaton.build([], window)))]


#: Makes the result of a batch of documents from the contaminated spans and the item ids of each.
Finish = Callable[[pa.RecordBatch, list[list[tuple[int, int]]], list[list[str]]], pa.RecordBatch]


def _scan(documents: DataFrame, automata: list[Broadcast[bytes]], finish: Finish, schema: object) -> DataFrame:
    """What ``finish`` makes of the documents, from the spans that all automata find in them."""

    def hits(shared: Broadcast[bytes], batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list, list]]:
        automaton = pickle.loads(shared.value)
        for batch in batches:
            found = [automaton.scan(normal_words(text)) for text in utf8_values(batch)]
            yield batch, [runs(hit) for hit, _ in found], [sorted(map(str, items)) for _, items in found]

    if len(automata) == 1:
        return documents.mapInArrow(lambda batches: (finish(*h) for h in hits(automata[0], batches)), schema)

    # Two hashes tell rows apart; rows that share both have the same text.
    keys = [F.xxhash64("doc_id", "text").alias("row"), F.hash("doc_id", "text").alias("more")]
    keyed = documents.select(*keys, "text")

    def scan_with(shared: Broadcast[bytes]) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, spans, items in hits(shared, batches):
                at = [n for n, s in enumerate(spans) if s]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("row").take(pa.array(at, pa.int64())), batch.column("more").take(pa.array(at, pa.int64())),
                        pa.array([list(map(list, spans[n])) for n in at], pa.list_(pa.list_(pa.int64()))),
                        pa.array([items[n] for n in at], pa.list_(pa.string())),
                    ],
                    ["row", "more", "spans", "items"],
                )

        return keyed.mapInArrow(scan, "row bigint, more int, spans array<array<bigint>>, items array<string>")

    found = reduce(DataFrame.union, map(scan_with, automata)).groupBy("row", "more").agg(
        F.flatten(F.collect_set("spans")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    )
    joined = documents.select(*keys, F.struct("*").alias("doc")).join(found, ["row", "more"], "left").select("doc", "spans", "items")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, items = ([v or [] for v in batch.column(c).to_pylist()] for c in ("spans", "items"))
            yield finish(pa.RecordBatch.from_struct_array(batch.column("doc")), [merged(s) for s in spans], items)

    return joined.mapInArrow(join, schema)


def find_contamination(documents: DataFrame, items: DataFrame, window: int = WINDOW, max_words: int = MAX_WORDS) -> DataFrame:
    """Per document ``doc_id, n_words, hit_spans, items``: contaminated spans of words and the items they come from.

    ``hit_spans`` holds ``[start, end)`` word positions in order, without overlaps; ``items`` the ids as text, sorted.
    """

    def finish(batch: pa.RecordBatch, spans: list[list[tuple[int, int]]], items: list[list[str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"), pa.array([len(normal_words(t)) for t in utf8_values(batch)], pa.int64()),
                pa.array([[{"start": a, "end": b} for a, b in s] for s in spans], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                pa.array(items, pa.list_(pa.string())),
            ],
            ["doc_id", "n_words", "hit_spans", "items"],
        )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return _scan(
        documents.select("doc_id", "text"), item_automata(items, window, max_words), finish,
        f"doc_id {kind}, n_words bigint, hit_spans array<struct<start:bigint,end:bigint>>, items array<string>",
    )


def merged(spans: list[list[int]]) -> list[tuple[int, int]]:
    """The spans in order, those that touch or overlap as one."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            start, last = joined.pop()
            end = max(end, last)
        joined.append((start, end))
    return joined


def runs(mask: np.ndarray) -> list[tuple[int, int]]:
    """``[start, end)`` of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.astype(np.int8), [0]))))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def cut_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the given spans of words, and without what stands between the words of a span."""
    words = [m.span() for m in _WORD.finditer(text.translate(NORMAL_BYTES))]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : words[start][0]])
        at = words[end - 1][1]
    return b"".join([*kept, text[at:]])


def remove_contamination(
    documents: DataFrame, items: DataFrame, window: int = WINDOW, max_words: int = MAX_WORDS, shortest: int = SHORTEST_CUT
) -> DataFrame:
    """The documents with every contaminated span cut out of ``text``; all other columns and rows stay as they are.

    Items of fewer than ``shortest`` words are left in.
    """
    position, order = documents.columns.index("text"), documents.columns

    def finish(batch: pa.RecordBatch, spans: list[list[tuple[int, int]]], _: list[list[str]]) -> pa.RecordBatch:
        texts = batch.column(position).to_pylist()
        for n, found in enumerate(spans):
            if found:
                texts[n] = cut_words(texts[n].encode(), found).decode()
        columns = list(batch.columns)
        columns[position] = pa.array(texts, batch.schema.field(position).type)
        return pa.RecordBatch.from_arrays(columns, order)

    return _scan(documents, item_automata(items, window, max_words, shortest), finish, documents.schema)
