"""Line dedup with a tree of line templates, as log parsers build it.

Lines that many documents share are often not quite equal: a name or a number differs.
Every line of at least ``MIN_TOKENS`` tokens goes down a tree of fixed depth: first by its
number of tokens, then by its leading tokens, where tokens with a digit count as
variable. The lines that meet in a leaf are compared token by token. A line joins the
template it agrees with in ``SIMILARITY`` of its tokens, and the tokens in which it
differs become variable too. Variable tokens are no agreement: at least half of a
template's tokens, and ``MIN_CONSTANT`` of them, are constant. Lines with fewer, such as
the rows of a table of numbers, recur only where their exact tokens do.

A template that occurs in several documents is kept in the first of them (the smallest
``doc_id``) and dropped from all others. Shorter lines are left alone, and so are lines
that repeat within one document only.

Equal lines are merged before the leaves are gathered, and a leaf is read as a stream
that remembers its templates, not its lines.

Null and empty texts stay as they are, and so do rows without a ``doc_id``. Rows that
repeat a ``doc_id`` count as one document. A text whose lines are all dropped is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerview.llm.hashes import Words, in_parts, mix
from ledgerview.llm.texts import replace_text, utf8_values

MIN_TOKENS = 6
LEADING_TOKENS = 3
SIMILARITY = 0.8
#: As many as the shortest lines of words alone must have in common.
MIN_CONSTANT = 5
_VARIABLE = np.uint64(0x5BE0CD19137E2179)
_VARIABLE_TOKEN = np.uint16(_VARIABLE >> np.uint64(48))
_DIGIT = (np.arange(256) >= 48) & (np.arange(256) <= 57)


def _enough(constant: np.ndarray, count: np.ndarray | int) -> np.ndarray:
    """Whether so many constant tokens of ``count`` tell a template."""
    return (constant >= MIN_CONSTANT) & (2 * constant >= count)


def _line_table(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Of each line with enough tokens: its text, its number there, leaf, template and token hashes (as offsets and values)."""
    words = Words.of(texts)
    digits = np.concatenate(([0], np.cumsum(_DIGIT[words.data])))
    variable = digits[words.end] > digits[words.start]
    breaks = np.concatenate(([0], np.cumsum(words.data == 10)))
    line = breaks[words.start]
    first = np.flatnonzero(np.concatenate(([True], line[1:] != line[:-1])))[: len(line)]
    count = np.diff(np.append(first, len(line)))
    constant = np.add.reduceat((~variable).astype(np.int64), first) if len(first) else count
    exact = np.repeat(~_enough(constant, count), count)
    tokens = np.where(variable & ~exact, _VARIABLE, words.hash)
    place = np.arange(len(line)) - np.repeat(first, count)
    placed = mix(tokens + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    template = np.add.reduceat(placed, first) if len(first) else placed
    leaf = np.add.reduceat(np.where(place < LEADING_TOKENS, placed, np.uint64(0)), first) if len(first) else placed
    # A line that is compared by its exact tokens has a leaf of its own.
    leaf = np.where(exact[first], mix(template), mix(leaf + count.astype(np.uint64)))
    starts = np.concatenate(([0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)))
    text = words.text[first]
    number = line[first] - breaks[starts[text]]
    kept = np.flatnonzero(count >= MIN_TOKENS)
    return text[kept], number[kept], leaf[kept], template[kept], first[kept], count[kept], (tokens >> np.uint64(48)).astype("<u2")


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")


def _lines(documents: DataFrame, with_tokens: bool) -> DataFrame:
    """Each line with its place (``row, doc_id, line``) and ``template``, or with its ``leaf`` and ``tokens``."""
    names = ["doc_id", "leaf", "template", "tokens"] if with_tokens else ["row", "doc_id", "line", "template"]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in in_parts(batch, utf8_values(batch)):
                text, number, leaf, template, first, count, tokens = _line_table(texts)
                columns = {
                    "row": part.column("row").take(pa.array(text)), "doc_id": part.column("doc_id").take(pa.array(text)),
                    "line": pa.array(number.astype(np.int32)), "leaf": pa.array(leaf.view(np.int64)), "template": pa.array(template.view(np.int64)),
                }
                if with_tokens:
                    data = tokens.tobytes()
                    columns["tokens"] = pa.array([data[2 * a : 2 * b] for a, b in zip(first.tolist(), (first + count).tolist())], pa.binary())
                yield pa.RecordBatch.from_arrays([columns[n] for n in names], names)

    kinds = {"row": "bigint", "doc_id": documents.schema["doc_id"].dataType.simpleString(), "line": "int", "leaf": "bigint", "template": "bigint", "tokens": "binary"}
    return _keyed(documents.where("doc_id is not null")).mapInArrow(parse, ", ".join(f"{n} {kinds[n]}" for n in names))


class Leaf:
    """The templates that lines of one leaf have formed so far."""

    def __init__(self) -> None:
        self.names: list[int] = []
        self.tokens = np.zeros((0, 0), "<u2")
        self.fixed = np.zeros((0, 0), bool)

    def place(self, template: int, tokens: np.ndarray) -> int:
        """The template that a line joins or founds."""
        if self.names:
            variable = tokens == _VARIABLE_TOKEN
            same = (self.tokens == tokens) & self.fixed & ~variable
            agree = same.sum(axis=1)
            compared = len(tokens) - ((self.tokens == _VARIABLE_TOKEN) & variable).sum(axis=1)
            share = np.where(_enough(agree, len(tokens)), agree / np.maximum(compared, 1), 0)
            best = int(share.argmax())
            if share[best] >= SIMILARITY:
                self.fixed[best] = same[best]
                return self.names[best]
        self.names.append(template)
        self.tokens = np.concatenate([self.tokens.reshape(-1, len(tokens)), tokens[None]])
        self.fixed = np.concatenate([self.fixed.reshape(-1, len(tokens)), np.ones((1, len(tokens)), bool)])
        return template


def recurring_templates(documents: DataFrame) -> DataFrame:
    """``template, first_doc`` for each line template that several documents share; ``first_doc`` is the smallest ``doc_id``."""
    merged = _lines(documents, with_tokens=True).groupBy("leaf", "template").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"), F.first("tokens").alias("tokens")
    )
    sorted_leaves = merged.repartition("leaf").sortWithinPartitions("leaf", "first_doc", "template")
    names = ["leaf", "template", "first_doc", "last_doc", "general"]

    def generalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, leaf = None, Leaf()
        for batch in batches:
            leaves, general = batch.column("leaf").to_numpy(), batch.column("template").to_numpy().copy()
            tokens = batch.column("tokens")
            # A line alone in its leaf is its own template; the last one may have company in the next batch.
            alone = np.concatenate(([False], leaves[1:] != leaves[:-1])) & np.concatenate((leaves[1:] != leaves[:-1], [False])) if len(leaves) else []
            for n in np.flatnonzero(~np.asarray(alone, bool)).tolist():
                if leaves[n] != current:
                    current, leaf = leaves[n], Leaf()
                general[n] = leaf.place(int(general[n]), np.frombuffer(tokens[n].as_py(), "<u2"))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names[:4]), pa.array(general)], names)

    kind = documents.schema["doc_id"].dataType.simpleString()
    placed = sorted_leaves.mapInArrow(generalise, f"leaf bigint, template bigint, first_doc {kind}, last_doc {kind}, general bigint")
    shared = placed.groupBy("leaf", "general").agg(
        F.min("first_doc").alias("first_doc"), F.max("last_doc").alias("last_doc"), F.collect_list("template").alias("templates")
    )
    return shared.where("first_doc != last_doc").select(F.explode("templates").alias("template"), "first_doc")


#: Documents whose lines are cut at a time, so that few texts are held twice.
_CUT_ROWS = 512


def drop_recurring_lines(documents: DataFrame) -> DataFrame:
    """The documents, with their own columns, without lines whose template an earlier document has."""
    repeated = recurring_templates(documents)
    dropped = (
        _lines(documents, with_tokens=False).join(repeated, "template").where("doc_id != first_doc")
        .groupBy("row", "doc_id").agg(F.collect_set("line").alias("dropped"))
    )
    whole = documents.select(F.struct("*").dropFields("text").alias("doc"), "text", F.xxhash64("doc_id", "text").alias("row"), "doc_id")
    matched = whole.join(dropped, ["row", "doc_id"], "left").select("doc", "text", "dropped")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (given.slice(first, _CUT_ROWS) for given in batches for first in range(0, len(given), _CUT_ROWS)):
            texts = batch.column("text").to_pylist()
            for n, lines in enumerate(batch.column("dropped")):
                if lines.is_valid:
                    gone = set(lines.as_py())
                    texts[n] = "\n".join(line for at, line in enumerate(texts[n].split("\n")) if at not in gone)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(texts, pa.string())], ["doc", "text"])

    kind = matched.schema["doc"].dataType.simpleString()
    cleaned = matched.mapInArrow(cut, f"doc {kind}, text string")
    others = [F.col("doc")[c].alias(c) for c in documents.columns if c != "text"]
    return replace_text(documents, cleaned.select(*others, "text"))
