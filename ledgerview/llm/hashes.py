"""Words of many texts as 64-bit hashes, computed over whole Arrow batches with numpy.

Words are runs without ASCII white space. Two different words share a hash with a
probability of about ``n ** 2 / 2 ** 65`` for ``n`` distinct words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTES = np.random.default_rng(64).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Bytes hashed at a time.
_CHUNK = 1 << 16


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@dataclass
class Words:
    """The words of several texts, in order: where they stand in ``data``, their hashes and their text's number."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Words:
        joined = b"\n".join([*texts, b""])
        data = np.frombuffer(joined, np.uint8)
        word = np.concatenate(([False], ~_SPACE[data], [False]))
        start, end = np.flatnonzero(word[1:] & ~word[:-1]), np.flatnonzero(~word[1:] & word[:-1])
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
        return cls(data, start, end, _hash(data, start, end), np.searchsorted(ends, start, side="right"))


def _hash(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    sizes = end - start
    total = np.concatenate(([0], np.cumsum(sizes)))
    powers = np.full(sizes.max(initial=1), _STEP)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    hashes, first = np.empty(len(start), np.uint64), 0
    while first < len(start):
        last = max(first + 1, int(np.searchsorted(total, total[first] + _CHUNK, side="right")) - 1)
        at = total[first:last] - total[first]
        inside = np.arange(total[last] - total[first]) - np.repeat(at, sizes[first:last])
        values = _BYTES[data[np.repeat(start[first:last], sizes[first:last]) + inside]] * powers[inside]
        hashes[first:last] = np.add.reduceat(values, at)
        first = last
    return mix(hashes)


def in_parts(batch: pa.RecordBatch, texts: list[bytes], most: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut a batch so that a part has about ``most`` bytes of text, or is one text."""
    first = size = 0
    for n, text in enumerate(texts):
        if size and size + len(text) > most:
            yield batch.slice(first, n - first), texts[first:n]
            first, size = n, 0
        size += len(text)
    if first < len(texts):
        yield batch.slice(first), texts[first:]
