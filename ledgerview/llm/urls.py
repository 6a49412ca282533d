"""URL filtering: all glob rules are matched at once by one bit-parallel automaton.

Every character of every rule has a bit. While a URL is read, the set bits say how far
each rule has matched; one shift, one mask per character read, and the bits that may
stay because a ``*`` follows them move all rules on together. A batch of URLs is read
side by side, column by column, with the bits packed into 64-bit words.

A rule names a host and a path, both globs (``*`` any text, ``?`` one byte). It fits the
host itself and its subdomains, and must match the whole path. Of the rules that fit,
the most specific decides: the one with the longest name, then the one that blocks.

Null URLs and URLs without ``://`` have an empty host and an empty path; no rule with a
host fits them, and they are blocked because they can't be fetched.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Begin the host and the path in the text that rules are matched against; neither byte may occur in a URL.
_HOST, _PATH = b"\x01", b"\x02"
_FREE = bytes(63 if b in b"\x00\x01\x02" else b for b in range(256))


@dataclass(frozen=True)
class UrlRule:
    """``named`` rules are reported by name; the others only decide where no named rule fits."""

    verdict: str
    host: str
    path: str = "*"
    named: bool = False

    @property
    def name(self) -> str:
        return self.host + self.path.removesuffix("*")

    def glob(self) -> bytes:
        """The rule over ``\\x01.host\\x02path``."""
        return _HOST + b"*." + self.host.encode() + _PATH + self.path.encode()


#: Hosts and paths that are not worth crawling wherever no list names them.
GENERAL_RULES = (
    UrlRule("block", "*spam*"),
    UrlRule("block", "*adult*"),
    UrlRule("block", "*porn*"),
    UrlRule("block", "*casino*"),
    UrlRule("block", "*", "*/wp-login*"),
    UrlRule("block", "*", "*.exe"),
)


class GlobAutomaton:
    """Shift-And masks of many globs, packed into 64-bit words."""

    def __init__(self, globs: Sequence[bytes]) -> None:
        chars: list[int | None] = []  # None: any byte
        firsts, stays, self.last = [], [], []
        for glob in globs:
            firsts.append(len(chars))
            for byte in glob:
                if byte == ord("*"):
                    stays.append(len(chars) - 1)
                else:
                    chars.append(None if byte == ord("?") else byte)
            self.last.append(len(chars) - 1)
        self.words = max(1, -(-len(chars) // 64))
        self.first, self.stay = self._pack(firsts), self._pack(stays)
        self.masks = np.stack([self._pack([n for n, c in enumerate(chars) if c == b or c is None and b > 2]) for b in range(256)])

    def _pack(self, bits: list[int]) -> np.ndarray:
        packed = np.zeros(self.words, np.uint64)
        for bit in bits:
            packed[bit // 64] |= np.uint64(1 << bit % 64)
        return packed

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """Which glob (column) matches which whole text (row)."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(-sizes, kind="stable")  # long texts first, so that those still read are a prefix
        flat = np.frombuffer(b"".join(texts), np.uint8)
        starts = (np.cumsum(sizes) - sizes)[order]
        reading = np.searchsorted(-sizes[order], -np.arange(1, sizes.max(initial=0) + 1), side="right")
        state = np.zeros((len(texts), self.words), np.uint64)
        for at, n in enumerate(reading.tolist()):
            now = state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            moved |= self.first
            moved &= self.masks[flat[starts[:n] + at]]
            state[:n] = moved | (now & self.stay)
        ends = np.stack([(state[:, b // 64] >> np.uint64(b % 64)) & np.uint64(1) for b in self.last], axis=1)
        result = np.zeros((len(texts), len(self.last)), bool)
        result[order] = ends.astype(bool)
        return result


def url_host_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    rest = F.coalesce(F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], general: Sequence[UrlRule] = GENERAL_RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page: the deciding named rule (or null), and allow or block."""
    named = sorted(rules, key=lambda r: (-len(r.name), r.verdict != "block", r.name))
    automaton = GlobAutomaton([r.glob() for r in (*named, *general)] or [_HOST + _PATH])
    names = np.array([r.name for r in named] + [None], object)
    verdicts = np.array([r.verdict for r in named] + [None], object)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, paths = ([v.encode() for v in batch.column(c).to_pylist()] for c in ("host", "path"))
            texts = [_HOST + b"." + h.translate(_FREE) + _PATH + p.translate(_FREE) for h, p in zip(hosts, paths)]
            fits = automaton.matches(texts)
            by_name = np.concatenate([fits[:, : len(named)], np.ones((len(fits), 1), bool)], axis=1).argmax(axis=1)
            blocked = np.array([not h for h in hosts], bool)
            for n, rule in enumerate(general, len(named)):
                if rule.verdict == "block":
                    blocked |= fits[:, n]
            other = np.where(blocked, "block", "allow")
            verdict = np.where(by_name < len(named), verdicts[by_name], other)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[by_name], pa.string()), pa.array(verdict, pa.string())],
                ["page_id", "host", "path", "rule", "verdict"],
            )

    host, path = url_host_path(F.col("url"))
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", host.alias("host"), path.alias("path")).mapInArrow(
        judge, f"page_id {kind}, host string, path string, rule string, verdict string"
    )
