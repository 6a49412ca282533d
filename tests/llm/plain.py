"""Plain, slow versions of what the text operators compute, for comparison on small inputs."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import xxhash


def upper_to_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash_groups(docs: list[tuple[int, str | None]], shingle: int = 4, radius: int = 4) -> list[tuple[int, str, int]]:
    prints = []
    for _, text in docs:
        w = words(upper_to_lower(text or ""))
        shingles = [" ".join(w[n : n + shingle]) for n in range(len(w) - shingle + 1)] or ([" ".join(w)] if w else [])
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    smallest = {p: min(d for (d, _), q in zip(docs, prints) if q == p) for p in set(prints)}
    label = dict(smallest)
    changed = True
    while changed:
        changed = False
        for p in label:
            best = min(label[q] for q in label if (p ^ q).bit_count() <= radius)
            if best < label[p]:
                label[p], changed = best, True
    return sorted((d, f"{p:016x}", label[p]) for (d, _), p in zip(docs, prints))


def quality_counts(text: str | None) -> tuple[int, ...]:
    w, text = words(text), text or ""
    windows = [tuple(w[n : n + 3]) for n in range(len(w) - 2)]
    often = Counter(windows)
    inside = {k for n, t in enumerate(windows) if often[t] > 1 for k in range(n, n + 3)}
    lines = [x for x in text.split("\n") if words(x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def vote_posteriors(votes: list[tuple[int, ...]], rounds: int = 200) -> list[float]:
    """The probability of each text being good, by expectation maximisation over two kinds of texts, one text at a time."""
    bad = [sum(v[n] == -1 for v in votes) / len(votes) for n in range(len(votes[0]))]
    odds = [9 * math.prod(b for b, vote in zip(bad, v) if vote == -1) for v in votes]
    good = [o / (1 + o) for o in odds]
    for _ in range(rounds):
        share = (sum(good) + 9) / (len(good) + 10)
        rates = []
        for n in range(len(votes[0])):
            for held, first in ((good, 8), ([1 - g for g in good], 2)):
                up = sum(g for g, v in zip(held, votes) if v[n] == 1)
                down = sum(g for g, v in zip(held, votes) if v[n] == -1)
                rates.append(min(0.99, max(0.01, (up + first) / (up + down + 10))))
        updated = []
        for v in votes:
            a, b = share, 1 - share
            for n, vote in enumerate(v):
                a *= {1: rates[2 * n], -1: 1 - rates[2 * n], 0: 1}[vote]
                b *= {1: rates[2 * n + 1], -1: 1 - rates[2 * n + 1], 0: 1}[vote]
            updated.append(a / (a + b))
        good = updated
    return good


def benchmark_hits(text: str | None, items: list[tuple[object, str | None]], window: int = 10) -> tuple[int, int, list[str]]:
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", upper_to_lower(t or ""))
    w, hit, found = split(text), set(), set()
    for item, item_text in items:
        i = split(item_text)
        size = min(window, len(i))
        for part in {tuple(i[n : n + size]) for n in range(len(i) - size + 1)} if i else ():
            for n in range(len(w) - size + 1):
                if tuple(w[n : n + size]) == part:
                    hit |= {*range(n, n + size)}
                    found.add(str(item))
    return len(w), len(hit), sorted(found)


def base_scores(docs: list[tuple[str | None, bool]]) -> list[tuple[int, int, int, float]]:
    """Tokens, known tokens, training tokens and log10 probability by counts; ``docs`` says which are learned from."""
    tokens = [[*words(upper_to_lower(t or "")), None] for t, _ in docs]
    counts = Counter(w for t, (_, learn) in zip(tokens, docs) if learn for w in t)
    total = sum(counts.values())
    return [
        (len(t), sum(counts[w] > 0 for w in t), total, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t))
        for t in tokens
    ]


def judge_url(url: str | None, rules: list[tuple[str, str, str]]) -> tuple[str, str, str | None, str | None]:
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = upper_to_lower(re.match(r"[^/?#]*", rest)[0])
        path = re.match(r"[^/?#]*([^?#]*)", rest)[1]
    fits = [(len(h + p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, None, None))
    return host, path, best[1], best[2]


def conversation(turns: list[tuple[str | None, str | None]]) -> tuple[int, str, int, str]:
    said = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss = "".join(text or "" for role, text in turns if role == "assistant")
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    return len(turns), digest(said), len(loss), digest(loss)
