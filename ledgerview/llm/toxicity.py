"""Toxicity by the nearest labelled examples.

A document is compared with labelled examples by the exact cosine of their TF-IDF
vectors, and its score is the vote of its nearest neighbours, weighted by how near they
are. The neighbours are returned as evidence.

The vectors use the words whose presence goes with the label in the examples, weighted
by their rarity in all documents. The examples are held in an inverted index cut into
blocks: each block has, per word, the weights of its examples and their maximum. The
maxima bound the best similarity a block can offer, and a document skips the blocks
that can't beat the neighbours it has already found. The result is the same as without
skipping.

The examples are a sample of the labelled rows, ``max_examples`` at most, chosen by a
hash of their ids. They and the vocabulary (``max_terms``) are the only things that are
bounded; every document is scored, and word statistics cover all documents.

Null and empty texts, and texts without any of the words, get the share of toxic
examples among those without the words. Without examples every score is 0.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerview.llm.texts import normal_words, utf8_values

MAX_EXAMPLES = 8192
MAX_TERMS = 512
NEIGHBOURS = 15
EVIDENCE = 3
THRESHOLD = 0.3
BLOCK = 128
#: A word is kept when its chi-squared statistic against the label is this high (p below 0.000001).
CHI_SQUARED = 24.0


def labelled_examples(documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """``doc_id, text, toxic`` of at most ``max_examples`` labelled documents, by a hash of the id.

    A document labelled more than once is toxic if any label says so.
    """
    by_id = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = by_id.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def _count_terms(texts: list[bytes], terms: dict[bytes, int]) -> np.ndarray:
    """How often each text holds each term."""
    counts = np.zeros((len(texts), len(terms)), np.float32)
    for row, text in zip(counts, texts):
        for term, n in Counter(filter(terms.__contains__, normal_words(text))).items():
            row[terms[term]] = n
    return counts


def telling_terms(examples: DataFrame, max_terms: int = MAX_TERMS) -> list[bytes]:
    """The words whose presence in an example depends on its label, most dependent first."""
    totals = examples.agg(F.count("*"), F.sum("toxic")).first()
    n, toxic = totals[0], totals[1] or 0
    if not 0 < toxic < n:
        return []

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(utf8_values(batch), batch.column("toxic").to_pylist()):
                words = list(set(normal_words(text)))
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array([label] * len(words), pa.int32())], ["term", "toxic"])

    words = examples.select("text", F.col("toxic").cast("int")).mapInArrow(distinct_words, "term binary, toxic int")
    a, b = F.sum("toxic"), F.count("*")
    statistic = n * F.pow(a * n - b * toxic, F.lit(2)) / (b * (n - b) * F.lit(float(toxic)) * (n - toxic))
    ranked = words.groupBy("term").agg(statistic.alias("statistic"), b.alias("n")).where(
        (F.col("statistic") >= CHI_SQUARED) & (F.col("n") < n)
    )
    return [bytes(r.term) for r in ranked.orderBy(F.desc("statistic"), "term").limit(max_terms).collect()]


def document_frequencies(documents: DataFrame, terms: dict[bytes, int]) -> tuple[int, np.ndarray]:
    """The number of documents, and of those that hold each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, holding = 0, np.zeros(len(terms), np.int64)
        for batch in batches:
            total += len(batch)
            for text in utf8_values(batch):
                for term in terms.keys() & normal_words(text):
                    holding[terms[term]] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(-1, len(terms))), pa.array(np.concatenate(([total], holding)))], ["term", "n"]
        )

    counted = documents.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    found = {r.term: r.n for r in counted.collect()}  # one row per term
    return found.get(-1, 0), np.array([found.get(n, 0) for n in range(len(terms))])


@dataclass
class Neighbours:
    similarity: np.ndarray
    example: np.ndarray


class BlockMaxIndex:
    """Labelled vectors by word, in blocks with the largest weight of each word."""

    def __init__(self, counts: np.ndarray, idf: np.ndarray, toxic: np.ndarray, ids: list) -> None:
        vectors = self.idf = idf.astype(np.float32)
        vectors = self.weigh(counts)
        used = vectors.any(axis=1)
        # Without any term: the share of toxic examples among the likes, leaning on the overall share.
        overall = (toxic.sum() + 1) / (len(toxic) + 2) if len(toxic) else 0.0
        self.without = float((toxic[~used].sum() + overall) / ((~used).sum() + 1))
        self.overall = float(overall)
        # Examples that share their heaviest word stand together, so that block maxima stay tight.
        order = np.flatnonzero(used)
        order = order[np.lexsort((-vectors[order].max(axis=1, initial=0), vectors[order].argmax(axis=1)))] if len(order) else order
        self.toxic, self.ids = toxic[order].astype(np.float32), [ids[n] for n in order]
        self.most, self.postings = [], []
        for at in range(0, len(order), BLOCK):
            block = vectors[order[at : at + BLOCK]].T
            terms = np.flatnonzero(block.any(axis=1))
            self.most.append(block.max(axis=1))
            self.postings.append((terms, block[terms]))

    def weigh(self, counts: np.ndarray) -> np.ndarray:
        weights = np.log1p(counts) * self.idf
        norms = np.sqrt((weights * weights).sum(axis=1, keepdims=True))
        return weights / np.where(norms > 0, norms, 1)

    def nearest(self, vectors: np.ndarray, k: int) -> Neighbours:
        """The ``k`` most similar examples of each vector, -1 where there are fewer."""
        best = Neighbours(np.zeros((len(vectors), k), np.float32), np.full((len(vectors), k), -1))
        if not self.most:
            return best
        bounds = vectors @ np.stack(self.most, axis=1)
        for n in np.argsort(-bounds.sum(axis=0), kind="stable").tolist():
            reach = np.flatnonzero(bounds[:, n] > best.similarity[:, -1])
            if not len(reach):
                continue
            terms, weights = self.postings[n]
            found = vectors[np.ix_(reach, terms)] @ weights
            similarity = np.concatenate([best.similarity[reach], found], axis=1)
            example = np.concatenate([best.example[reach], np.broadcast_to(np.arange(found.shape[1]) + n * BLOCK, found.shape)], axis=1)
            top = np.argsort(-similarity, axis=1, kind="stable")[:, :k]
            best.similarity[reach] = np.take_along_axis(similarity, top, axis=1)
            best.example[reach] = np.take_along_axis(example, top, axis=1)
        return best

    def score(self, counts: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, Neighbours]:
        """The weighted vote of the neighbours of each row of term counts, between 0 and 1."""
        vectors, back = np.unique(self.weigh(counts), axis=0, return_inverse=True)
        near = self.nearest(vectors, k)
        weight = np.where(near.example >= 0, near.similarity**4, 0)
        votes = (weight * self.toxic[near.example]).sum(axis=1) if len(self.toxic) else weight.sum(axis=1)
        score = np.where(vectors.any(axis=1), (votes + 0.1 * self.overall) / (weight.sum(axis=1) + 0.1), self.without)
        return score[back], Neighbours(near.similarity[back], near.example[back])


def fit_index(documents: DataFrame, examples: DataFrame, max_terms: int = MAX_TERMS) -> tuple[dict[bytes, int], BlockMaxIndex]:
    terms = {t: n for n, t in enumerate(telling_terms(examples, max_terms))}
    total, holding = document_frequencies(documents, terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _count_terms(utf8_values(batch), terms)
            at = [np.flatnonzero(row) for row in counts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("toxic"),
                    pa.array([a.tolist() for a in at], pa.list_(pa.int32())),
                    pa.array([row[a].tolist() for row, a in zip(counts, at)], pa.list_(pa.float32())),
                ],
                ["doc_id", "toxic", "terms", "counts"],
            )

    kind = examples.schema["doc_id"].dataType.simpleString()
    rows = examples.withColumn("toxic", F.col("toxic").cast("int")).mapInArrow(
        count, f"doc_id {kind}, toxic int, terms array<int>, counts array<float>"
    ).collect()  # at most the examples, with at most max_terms numbers each
    rows.sort(key=lambda r: str(r.doc_id))
    counts = np.zeros((len(rows), len(terms)), np.float32)
    for row, r in zip(counts, rows):
        row[r.terms] = r.counts
    idf = np.log((total + 1) / (holding + 1)) + 0.01
    return terms, BlockMaxIndex(counts, idf, np.array([r.toxic for r in rows], int), [r.doc_id for r in rows])


def score_toxicity(documents: DataFrame, labels: DataFrame, usable: Column | None = None, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """``doc_id, score, evidence`` per document; ``evidence`` holds the nearest examples with similarity and label.

    ``usable`` says which rows of ``labels`` may serve as examples.
    """
    labels = labels if usable is None else labels.where(usable)
    fitted = fit_index(documents, labelled_examples(documents, labels, max_examples))
    shared = documents.sparkSession.sparkContext.broadcast(fitted)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, index = shared.value
        for batch in batches:
            for at in range(0, len(batch), 2048):
                part = batch.slice(at, 2048)
                scores, near = index.score(_count_terms(utf8_values(part), terms))
                evidence = [
                    [{"doc_id": index.ids[e], "similarity": float(s), "toxic": int(index.toxic[e])} for s, e in zip(ss, ee) if e >= 0]
                    for ss, ee in zip(near.similarity[:, :EVIDENCE].tolist(), near.example[:, :EVIDENCE].tolist())
                ]
                item = pa.struct([("doc_id", part.schema.field("doc_id").type), ("similarity", pa.float64()), ("toxic", pa.int32())])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(scores.astype(float)), pa.array(evidence, pa.list_(item))], ["doc_id", "score", "evidence"]
                )

    return documents.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, score double, evidence array<struct<doc_id:{kind},similarity:double,toxic:int>>"
    )
