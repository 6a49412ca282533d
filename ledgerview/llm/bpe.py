"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

A text is split by the tokenizer's pattern, and each piece is encoded by itself: the
pair of neighbouring tokens whose union has the lowest rank is merged, again and again.
The same pieces recur all over a corpus, so each distinct one is encoded once and its
ids are brought back to the documents. Meanwhile the documents travel as compressed
piece numbers, which take about half the room of their text.

Encoding a piece is one fold. All its byte runs that are tokens are looked up in the
rank map, which the query holds as a literal, and sorted by rank. The fold keeps a
string of marks, one per byte boundary; a run is merged if it is just two tokens at
that moment. One pass in order of rank gives the merges of a vocabulary that was itself
built merge by merge, because a token's parts always rank below it.

A long piece is encoded in parts that overlap, so that time grows with its length and not
with the square. Tokens form the encoding of a text if every two neighbours do so for
theirs. So two parts may be joined at a token that both have in the same place. Where two
parts share none, the piece is encoded as a whole.

Bytes are written as the characters U+0000 to U+00FF throughout.

Null and empty texts have no ids and decode to empty bytes. Control strings in a text
are ordinary text. The vocabulary must hold all 256 single bytes.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Iterator
from copy import copy

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How texts are split before merging, for the vocabularies in rank files.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The rank map is cut into this many small maps, since Spark searches a map from end to end.
_SLOTS = 1 << 15


def load_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class RankMap:
    """The vocabulary as a literal that higher-order functions can look tokens up in.

    Every task gets its own copy of a literal for each place in the query that names it, and
    this one takes megabytes. So the query names it once, and ``shared`` hands it to all look-ups.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        slots: list[dict[str, int]] = [{} for _ in range(_SLOTS)]
        for token, rank in ranks.items():
            text = token.decode("latin-1")
            slots[xxhash.xxh64_intdigest(text.encode(), 42) % _SLOTS][text] = rank
        self.longest = max(map(len, ranks), default=1)
        self._slots = F.from_json(F.lit(json.dumps(slots)), "array<map<string,int>>")

    def shared(self, use: Callable[[RankMap], Column]) -> Column:
        """``use(ranks)``, where all look-ups in ``ranks`` read one literal."""

        def bound(slots: Column) -> Column:
            ranks = copy(self)
            ranks._slots = slots
            return use(ranks)

        return _let(self._slots, bound)

    def rank(self, token: Column) -> Column:
        """The token's rank, or null."""
        slot = F.xxhash64(token).bitwiseAND(F.lit(_SLOTS - 1)).cast("int")
        return F.try_element_at(F.get(self._slots, slot), token)


def encode_piece(piece: Column, ranks: RankMap) -> Column:
    """The ids of a piece of text (not empty, a plain column) as ``array<int>``."""
    data = F.decode(F.encode(piece, "UTF-8"), "ISO-8859-1")

    def encode(data: Column, ranks: RankMap) -> Column:
        # In parts, and where that fails with the whole piece as one part.
        steps = F.array(F.lit(_STEP), F.length(data))
        none = F.lit(None).cast("array<int>")
        return F.aggregate(steps, none, lambda ids, step: F.when(ids.isNotNull(), ids).otherwise(_encode_parts(data, step, ranks)))

    return ranks.shared(lambda ranks: _let(data, lambda data: encode(data, ranks)))


#: A part of a long piece begins this many bytes after the one before. Many patterns that repeat fit into it in whole numbers.
_STEP = 384
#: The bytes that two neighbouring parts have in common.
_OVERLAP = 128


def _encode_parts(data: Column, step: Column, ranks: RankMap) -> Column:
    """The ids of the parts, joined; null if two neighbours share no token."""
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.length(data) - _OVERLAP - 1), step)
    texts = F.transform(starts, lambda at: F.substr(data, at + 1, step + _OVERLAP))
    parts = F.transform(texts, lambda text: F.struct(text.alias("text"), _boundaries(text, ranks).alias("marks")))

    def first_shared(parts: Column) -> Column:
        """Where each part takes over from the one before."""
        return F.transform(parts, lambda part, n: F.when(n == 0, 0).otherwise(_shared_token(F.substr(F.get(parts, n - 1)["marks"], step + 1), part["marks"])))

    def join(parts: Column, cuts: Column) -> Column:
        def read(part: Column, n: Column) -> Column:
            first = F.get(cuts, n)
            size = F.coalesce(F.get(cuts, n + 1) + step, F.length(part["text"])) - first
            return _read(F.substr(part["text"], first + 1, size), F.substr(part["marks"], first + 1, size + 1), ranks)

        return F.when(F.forall(cuts, lambda cut: cut.isNotNull()), F.flatten(F.transform(parts, read)))

    return _let(parts, lambda parts: _let(first_shared(parts), lambda cuts: join(parts, cuts)))


def _shared_token(before: Column, after: Column) -> Column:
    """The bytes ahead of the first token that stands in the same place by both marks, or null."""
    end = lambda marks, at: F.instr(F.substr(marks, at + 1), "1")
    begins = lambda marks, at: F.substr(marks, at, F.lit(1)) == "1"
    same = lambda at: begins(before, at) & begins(after, at) & (end(before, at) > 0) & (end(before, at) == end(after, at))
    return F.get(F.filter(F.sequence(F.lit(1), F.lit(_OVERLAP)), same), F.lit(0)) - 1


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def _boundaries(data: Column, ranks: RankMap) -> Column:
    """A mark before each byte and after the last: 1 where a token ends or begins, else 0."""
    size = F.length(data)

    def tokens_of(length: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), size - length + 1))
        runs = F.transform(starts, lambda at: F.struct(ranks.rank(F.substr(data, at, length)).alias("rank"), at.alias("at"), length.alias("length")))
        return F.filter(runs, lambda run: run["rank"].isNotNull())

    lengths = F.sequence(F.lit(2), F.greatest(F.lit(2), F.least(size, F.lit(ranks.longest))))
    by_rank = F.array_sort(F.flatten(F.transform(lengths, tokens_of)))

    def merge(marks: Column, run: Column) -> Column:
        inside = F.substr(marks, run["at"] + 1, run["length"] - 1)
        is_pair = (
            (F.substr(marks, run["at"], F.lit(1)) == "1")
            & (F.substr(marks, run["at"] + run["length"], F.lit(1)) == "1")
            & (F.length(F.replace(inside, F.lit("0"), F.lit(""))) == 1)
        )
        return F.when(is_pair, F.overlay(marks, F.repeat(F.lit("0"), run["length"] - 1), run["at"] + 1)).otherwise(marks)

    return F.aggregate(by_rank, F.repeat(F.lit("1"), size + 1), merge)


def _read(data: Column, marks: Column, ranks: RankMap) -> Column:
    starts = F.filter(F.sequence(F.lit(1), F.length(data)), lambda at: F.substr(marks, at, F.lit(1)) == "1")
    return F.transform(starts, lambda at: ranks.rank(F.substr(data, at, F.instr(F.substr(marks, at + 1), "1"))))


def encode_documents(documents: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id, ids`` for every row of ``documents``.

    The documents are read twice, once for their pieces and once to be put together, and
    must come in the same partitions and order both times, as files do. If they don't,
    the job fails rather than mix up ids.
    """
    pieces = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(f"(?U){pattern}"), F.lit(0))
    split = documents.select("doc_id", pieces.alias("pieces"))
    kind = documents.schema["doc_id"].dataType.simpleString()

    listed = split.mapInArrow(_list_pieces, "piece string, shelf int, chunk bigint, code int")
    slot = F.pmod(F.xxhash64("piece"), F.lit(_SLOTS_PER_SHELF)).cast("int")
    # A chunk lists a piece once, and a shelf is a limited number of chunks, so no list grows with the corpus.
    uses = F.collect_list(F.struct("chunk", "code")).alias("uses")
    distinct = listed.withColumn("slot", slot).repartition("shelf", "slot").groupBy("shelf", "slot", "piece").agg(uses)
    encoded = distinct.select("uses", encode_piece(F.col("piece"), RankMap(ranks)).alias("ids"))
    returned = encoded.select(F.explode("uses").alias("use"), "ids").select("use.chunk", "use.code", "ids")
    returned = returned.mapInArrow(_pack_ids, "chunk bigint, codes binary, sizes binary, ids binary")

    packed = split.mapInArrow(_pack_documents, f"chunk bigint, doc_ids array<{kind}>, lengths array<int>, n_distinct int, codes array<binary>")
    return packed.groupBy("chunk").cogroup(returned.groupBy("chunk")).applyInArrow(_join_ids, f"doc_id {kind}, ids array<int>")


#: Scan partitions whose pieces are encoded together.
_SHELF_PARTITIONS = 256
#: The parts that a shelf's pieces are dealt into.
_SLOTS_PER_SHELF = 256
#: Documents whose piece numbers are compressed together.
_PACKED_DOCUMENTS = 1024
#: Ids on their way back to the documents are packed in runs of so many pieces.
_PACKED_ROWS = 1 << 20
#: Pieces in a chunk, unless a single document has more.
_CHUNK_PIECES = 1 << 23


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, pa.DictionaryArray]]:
    """Runs of documents with a key and their pieces, numbered by first appearance.

    The key depends on the run's place, documents and pieces, so others never pass for these.
    """
    partition, place = TaskContext.get().partitionId(), 0
    for batch in batches:
        ends, first = np.cumsum(pc.list_value_length(batch.column("pieces")).to_numpy()), 0
        while first < len(ends):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + _CHUNK_PIECES, "right")))
            run = batch.slice(first, last - first)
            coded = run.column("pieces").flatten().cast(pa.string()).dictionary_encode()
            digest = xxhash.xxh64(repr((partition, place, run.column("doc_id").to_pylist())))
            digest.update(pa.RecordBatch.from_arrays([coded.dictionary], ["piece"]).serialize())
            yield digest.intdigest() - (1 << 63), run, coded
            first, place = last, place + 1


def _squeeze(numbers: np.ndarray) -> bytes:
    """Compress numbers below 2**32. Their high bytes are mostly zero: kept together, they take hardly any room."""
    return zstandard.compress(np.ascontiguousarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _unsqueeze(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _list_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every distinct piece of each chunk."""
    shelf = TaskContext.get().partitionId() // _SHELF_PARTITIONS
    for chunk, _, coded in _chunks(batches):
        n = len(coded.dictionary)
        columns = [coded.dictionary, np.full(n, shelf, np.int32), np.full(n, chunk), np.arange(n, dtype=np.int32)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["piece", "shelf", "chunk", "code"])


def _pack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each chunk's documents as one row, with compressed piece numbers in place of the text."""
    for chunk, run, coded in _chunks(batches):
        lengths = pc.list_value_length(run.column("pieces"))
        ends = np.cumsum(lengths.to_numpy())[_PACKED_DOCUMENTS - 1 :: _PACKED_DOCUMENTS]
        codes = [_squeeze(part) for part in np.split(np.asarray(coded.indices), ends)]
        row = {
            "chunk": pa.array([chunk], pa.int64()),
            "doc_ids": pa.ListArray.from_arrays([0, len(run)], run.column("doc_id")),
            "lengths": pa.array([lengths], pa.list_(pa.int32())),
            "n_distinct": pa.array([len(coded.dictionary)], pa.int32()),
            "codes": pa.array([codes], pa.list_(pa.binary())),
        }
        yield pa.RecordBatch.from_pydict(row)


def _pack_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of many pieces of a chunk as one row: steps between piece numbers, how many ids each has, and the ids."""

    def pack(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.sort_by([("chunk", "ascending"), ("code", "ascending")]).combine_chunks()
        chunks, code, ids = rows.column("chunk").to_numpy(), rows.column("code").to_numpy(), rows.column("ids").combine_chunks()
        starts = np.flatnonzero(np.diff(chunks, prepend=chunks[0] - 1))
        packed = []
        for first, end in zip(starts.tolist(), [*starts[1:].tolist(), len(rows)]):
            own = ids.slice(first, end - first)
            numbers = (np.diff(code[first:end], prepend=0), pc.list_value_length(own).to_numpy(), own.flatten().to_numpy())
            packed.append((int(chunks[first]), *map(_squeeze, numbers)))
        kinds = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*packed), kinds)], ["chunk", "codes", "sizes", "ids"])

    held, rows = [], 0
    for batch in batches:
        if len(batch):
            held, rows = [*held, batch], rows + len(batch)
        if rows >= _PACKED_ROWS:
            yield pack(pa.Table.from_batches(held))
            held, rows = [], 0
    if held:
        yield pack(pa.Table.from_batches(held))


def _join_ids(packed: pa.Table, encoded: pa.Table) -> pa.Table:
    """Put the ids of a chunk's pieces together by document."""
    if len(packed) != 1:
        raise RuntimeError("the documents changed between two reads; write them to a table first")
    row = packed.combine_chunks().to_batches()[0]
    parts = {name: [_unsqueeze(data) for data in encoded.column(name).to_pylist()] for name in ("codes", "sizes", "ids")}
    none = [np.empty(0, np.int64)]
    listed = np.concatenate([np.cumsum(steps, dtype=np.int64) for steps in parts["codes"]] or none)
    if len(listed) != row.column("n_distinct")[0].as_py():
        raise RuntimeError("the documents changed between two reads; write them to a table first")
    place = np.empty(len(listed), np.int64)
    place[listed] = np.arange(len(listed))
    sizes, flat = (np.concatenate(parts[name] or none).astype(np.int32) for name in ("sizes", "ids"))
    ids = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), flat)
    doc_ids, lengths = row.column("doc_ids").flatten(), row.column("lengths").flatten().to_numpy()
    joined = []
    for n, codes in enumerate(row.column("codes").flatten()):
        own = slice(n * _PACKED_DOCUMENTS, (n + 1) * _PACKED_DOCUMENTS)
        found = ids.take(pa.array(place[_unsqueeze(codes.as_py())]))
        offsets = np.asarray(found.offsets)[np.concatenate([[0], np.cumsum(lengths[own])])]
        lists = pa.ListArray.from_arrays(pa.array(offsets - offsets[0], pa.int32()), found.flatten())
        joined.append(pa.RecordBatch.from_arrays([doc_ids[own], lists], ["doc_id", "ids"]))
    return pa.Table.from_batches(joined)


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` (with a column ``ids``) and ``decoded``: the bytes of the ids, put together."""
    names = {rank: token.decode("latin-1") for token, rank in ranks.items()}
    tokens = F.from_json(F.lit(json.dumps([names.get(n) for n in range(max(names, default=-1) + 1)])), "array<string>")
    joined = F.array_join(F.transform("ids", lambda n: F.get(tokens, n)), "")
    return encoded.withColumn("decoded", F.encode(joined, "ISO-8859-1"))


def digest_ids(encoded: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``; ids are hashed as little-endian unsigned 32-bit integers."""
    # Written from the last id to the first, high byte first, and then read backwards.
    digits = F.array_join(F.transform(F.reverse("ids"), lambda n: F.lpad(F.hex(n), 8, "0")), "")
    little_endian = F.encode(F.reverse(F.decode(F.unhex(digits), "ISO-8859-1")), "ISO-8859-1")
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(little_endian, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
