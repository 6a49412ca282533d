"""Language-model scores from a hashed maximum-entropy model.

The probability of a word is factored: first its class given the words before it, then
the word within its class. Frequent words are classes of their own; all other words
share classes by their last two bytes, which tell languages and word forms apart.

The class is predicted by a softmax over hashed features: the previous word, the
previous two words, and the word before the previous one (a skip). Every task improves
the shared weights on its own texts by gradient steps, and the changes are averaged,
weighted by how often a task met a feature. Within a class, words have their smoothed
share of its training tokens, with one share left for words never seen.

Each text is scored as its words, A-Z in lower case, and one end. Null and empty texts
are just an end. Without training texts all classes are equally likely.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerview.llm.blocks import deal_documents
from ledgerview.llm.hashes import Words, in_parts, mix
from ledgerview.llm.texts import utf8_values
from ledgerview.session import reliable_checkpoint

FREQUENT = 32
ENDINGS = 32
CLASSES = FREQUENT + ENDINGS
FEATURE_BITS = 13
ROUNDS = 1
RATE = 0.5
_STEP_TOKENS = 4096
_END = np.uint64(0x1F83D9ABFB41BD6B)


@dataclass
class Tokens:
    """The tokens of several texts, each text closed by an end."""

    hash: np.ndarray
    ending: np.ndarray  # class by the last two bytes
    text: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Tokens:
        words = Words.of([t.lower() for t in texts])
        total = len(words.start) + len(texts)
        at = np.arange(len(words.start)) + words.text
        last = words.data[words.end - 1].astype(np.int64)
        before = np.where(words.end - words.start > 1, words.data[words.end - 2], 0)
        hashes, ending, text = np.full(total, _END), np.zeros(total, np.int64), np.empty(total, np.int64)
        hashes[at], ending[at], text[at] = words.hash, (last * 37 + before * 101) % ENDINGS, words.text
        is_end = np.ones(total, bool)
        is_end[at] = False
        text[is_end] = np.arange(len(texts))
        return cls(hashes, ending, text)

    def features(self) -> np.ndarray:
        """The three weight rows that speak for each token's class."""
        starts = np.concatenate(([True], self.text[1:] != self.text[:-1]))[: len(self.text)]
        one = np.where(starts, _END, np.roll(self.hash, 1))
        two = np.where(starts, _END, np.roll(one, 1))
        shift = np.uint64(64 - FEATURE_BITS)
        rows = [one, mix(one * np.uint64(3) + two), mix(two + np.uint64(7))]
        return np.stack([(r >> shift).astype(np.int64) + (n << FEATURE_BITS) for n, r in enumerate(rows)])


@dataclass
class ClassModel:
    frequent: np.ndarray  # hashes of the frequent words, sorted
    bias: np.ndarray
    weights: np.ndarray

    def classes(self, tokens: Tokens) -> np.ndarray:
        if not len(self.frequent):
            return FREQUENT + tokens.ending
        at = np.minimum(np.searchsorted(self.frequent, tokens.hash), len(self.frequent) - 1)
        return np.where(self.frequent[at] == tokens.hash, at, FREQUENT + tokens.ending)

    def log_classes(self, features: np.ndarray) -> np.ndarray:
        """Natural logarithm of each class's probability, by token."""
        logits = self.bias + self.weights[features[0]]
        for rows in features[1:]:
            logits += self.weights[rows]
        logits -= logits.max(axis=1, keepdims=True)
        logits -= np.log(np.exp(logits).sum(axis=1, keepdims=True))
        return logits

    def learn(self, tokens: Tokens, met: np.ndarray) -> None:
        """Gradient steps over the tokens; ``met`` counts how often each feature has been seen."""
        features, classes = tokens.features(), self.classes(tokens)
        for at in range(0, len(classes), _STEP_TOKENS):
            part, target = features[:, at : at + _STEP_TOKENS], classes[at : at + _STEP_TOKENS]
            error = np.exp(self.log_classes(part))
            error[np.arange(len(target)), target] -= 1
            for rows in part:
                order = np.argsort(rows.astype(np.uint16), kind="stable")
                ranked = rows[order]
                first = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
                seen, rows = np.diff(np.append(first, len(ranked))), ranked[first]
                met[rows] += seen
                self.weights[rows] -= np.add.reduceat(error[order], first) * (RATE / np.sqrt(met[rows] * seen))[:, None]


def count_words(documents: DataFrame) -> DataFrame:
    """``word`` (hash), ``ending``, ``n`` training occurrences and the ``blocks`` that hold it, for all words seen in training."""

    def count(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            for part, texts in in_parts(batch, utf8_values(batch), 1 << 23):
                tokens = Tokens.of(texts)
                learned = part.column("learn").to_numpy(zero_copy_only=False)[tokens.text]
                words, first, inverse = np.unique(tokens.hash, return_index=True, return_inverse=True)
                found.append((words, tokens.ending[first], np.bincount(inverse, learned, len(words)).astype(np.int64)))
        words, ending, n = (np.concatenate(c) for c in zip(*found))
        distinct, first, inverse = np.unique(words, return_index=True, return_inverse=True)
        n = np.bincount(inverse, n, len(distinct)).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(distinct), key[0].as_py(), np.int32)), pa.array(distinct.view(np.int64)), pa.array(ending[first].astype(np.int32)), pa.array(n)],
            ["block", "word", "ending", "n"],
        )

    counted = documents.groupBy("block").applyInArrow(count, "block int, word bigint, ending int, n bigint")
    by_word = counted.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"), F.collect_list("block").alias("blocks"))
    return by_word.where("n > 0")


def train(documents: DataFrame, words: DataFrame, rounds: int = ROUNDS) -> tuple[ClassModel, np.ndarray, np.ndarray]:
    """The class model, and how many tokens and distinct words each class has in training."""
    frequent = np.array([r.word for r in words.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()], np.int64)
    frequent = np.sort(frequent.view(np.uint64))
    is_frequent = F.col("word").isin(frequent.view(np.int64).tolist()) if len(frequent) else F.lit(False)
    label = F.when(is_frequent, F.col("word")).otherwise(F.col("ending").cast("bigint"))
    tokens, distinct = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
    for r in words.groupBy(is_frequent.alias("frequent"), label.alias("label")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        k = np.searchsorted(frequent, np.array([r.label]).view(np.uint64))[0] if r.frequent else FREQUENT + r.label
        tokens[k], distinct[k] = r.n, r.words
    bias = np.log((tokens + 1) / (tokens.sum() + CLASSES)).astype(np.float32)
    model = ClassModel(frequent, bias, np.zeros((3 << FEATURE_BITS, CLASSES), np.float32))
    texts = documents.where("learn").select("text")
    for _ in range(rounds):
        model = _improve(texts, model)
    return model, tokens, distinct


def _improve(texts: DataFrame, model: ClassModel) -> ClassModel:
    shared = texts.sparkSession.sparkContext.broadcast(model)
    names = [f"w{k}" for k in range(CLASSES)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = shared.value
        own, met = ClassModel(start.frequent, start.bias, start.weights.copy()), np.zeros(len(start.weights))
        for batch in batches:
            for _, part in in_parts(batch, utf8_values(batch)):
                own.learn(Tokens.of(part), met)
        rows = np.flatnonzero(met)
        change = (own.weights[rows] - start.weights[rows]) * met[rows, None]
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(met[rows]), *map(pa.array, change.T.astype(np.float32, order="C"))], ["row", "met", *names])

    changes = texts.mapInArrow(learn, "row bigint, met double, " + ", ".join(f"{n} float" for n in names))
    means = changes.groupBy("row").agg(*[(F.sum(n) / F.sum("met")).cast("float").alias(n) for n in names])
    weights = model.weights.copy()
    table = means.toArrow()  # one row per feature at most
    weights[table.column("row").to_numpy()] += np.stack([table.column(n).to_numpy() for n in names], axis=1)
    return ClassModel(model.frequent, model.bias, weights)


def score_documents(documents: DataFrame, learn: Column, rounds: int = ROUNDS) -> DataFrame:
    """Score every document by a model of those for which ``learn`` is true.

    ``doc_id, n_tokens, n_known, train_tokens, base_score, score``: tokens seen in
    training, all training tokens, and the log10 probability of the text by single-word
    counts with one added and by the model.
    """
    learned = documents.select("doc_id", "text", learn.alias("learn"))
    dealt = deal_documents(learned, "learn")
    words = reliable_checkpoint(count_words(dealt))
    model, tokens, distinct = train(learned, words, rounds)
    shared = documents.sparkSession.sparkContext.broadcast((model, tokens, distinct))

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        model, in_class, distinct = shared.value
        total, size = int(in_class.sum()), int(distinct.sum())
        order = np.argsort(known := counts.column("word").to_numpy().view(np.uint64))
        known, n = np.append(known[order], np.uint64(2**64 - 1)), np.append(counts.column("n").to_numpy()[order], 0)
        parts = []
        for batch in texts.select(["doc_id", "text"]).to_batches():
            for part, values in in_parts(batch, utf8_values(batch)):
                found = Tokens.of(values)
                at = np.searchsorted(known, found.hash)
                seen = np.where(known[at] == found.hash, n[at], 0)
                classes, features = model.classes(found), found.features()
                by_class = np.concatenate([
                    model.log_classes(features[:, a : a + _STEP_TOKENS])[np.arange(len(classes[a : a + _STEP_TOKENS])), classes[a : a + _STEP_TOKENS]]
                    for a in range(0, len(classes), _STEP_TOKENS)
                ])
                within = np.where(classes < FREQUENT, 0, np.log10((seen + 1) / (in_class[classes] + distinct[classes] + 1)))
                sums = lambda v: np.bincount(found.text, v, len(values))
                parts.append(pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), pa.array(np.bincount(found.text, minlength=len(values))), pa.array(sums(seen > 0).astype(np.int64)),
                        pa.array(np.full(len(values), total)), pa.array(sums(np.log10((seen + 1) / (total + size + 1)))),
                        pa.array(sums(by_class / np.log(10) + within)),
                    ],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                ))
        return pa.Table.from_batches(parts)

    kind = documents.schema["doc_id"].dataType.simpleString()
    returned = words.select(F.explode("blocks").alias("block"), "word", "n")
    # Blocks without documents have no words either, so every group holds documents.
    return dealt.groupBy("block").cogroup(returned.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    )
