"""Quality filtering by weak supervision.

Each rule looks at one trait of a document and votes that the text is good (1), bad
(-1), or abstains (0) between the two ranges. How far a vote can be trusted is not set by
hand: expectation maximisation over the votes of the whole corpus estimates how often
each rule votes good on good texts and on bad ones, and every document gets the posterior
probability that it is good. So a bad vote that no other rule supports is outvoted, and a
rule that approves of everything carries no weight.

Votes are counted per combination of votes (at most ``3 ** len(RULES)`` rows, whatever
the corpus), so the estimation itself works on a small table.

Only texts within the base limits are learned from. Null texts count as texts without
words, and a text without words fails the base limits. An empty corpus leaves the starting
estimates in place. Rows that repeat count as often as they occur. A few bad texts among some
dozens are too few to learn from, and may stay.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_PROBABILITY = 0.5

TRAITS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_upper", "n_letters", "n_marks", "n_closed_lines", "n_plain_words",
)


def text_traits(data: bytes) -> tuple[int, ...]:
    """The counts named in ``TRAITS``, over the whole text."""
    text, words = data.decode("utf-8", "replace"), data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    letters = text.translate(_NO_SPACE)
    upper = sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    lower = sum(map(text.count, "abcdefghijklmnopqrstuvwxyz"))
    return (
        len(words),
        len(letters),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        upper,
        upper + lower,
        text.count("!") + text.count("?"),
        sum(line.rstrip()[-1:] in b".!?:;\"')" for line in lines),
        sum(map(bytes.isalnum, data.translate(_AS_LETTERS, _PUNCTUATION).split())),
    )


#: Plain words are letters and digits alone (all that is outside ASCII counts as one), but for punctuation.
_AS_LETTERS, _PUNCTUATION = bytes(97 if b >= 128 else b for b in range(256)), b".,;:!?\"'()-"
_NO_SPACE = dict.fromkeys(map(ord, " \t\n\v\f\r"))


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """Words that lie in a window of ``size`` words found more than once in the text."""
    windows = list(zip(*(words[n:] for n in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    seen, first, inside = {}, 0, bytearray(len(words))
    for first, window in enumerate(windows):
        earlier = seen.setdefault(window, first)
        if earlier != first:
            inside[first : first + size] = b"\1" * size
            inside[earlier : earlier + size] = b"\1" * size
    return sum(inside)


@F.arrow_udf(StructType([StructField(t, LongType()) for t in TRAITS]))
def _measure(texts: pa.Array) -> pa.Array:
    values = texts.cast(pa.large_binary())
    traits = np.array([text_traits(t.as_py() or b"") for t in values], np.int64).reshape(-1, len(TRAITS))
    return pa.StructArray.from_arrays([pa.array(column) for column in traits.T.copy()], list(TRAITS))


def with_traits(documents: DataFrame, *columns: str) -> DataFrame:
    """``doc`` (the named columns of the document as one struct; all, if none is named) and the columns of ``TRAITS``."""
    # Called nondeterministic so that a later filter on the traits doesn't measure each text again.
    traits = _measure.asNondeterministic()(F.col("text")).alias("traits")
    return documents.select(F.struct(*columns or ["*"]).alias("doc"), traits).select("doc", "traits.*")


#: When a rule votes good and when it votes bad; between the two it abstains.
RULES: dict[str, tuple[str, str]] = {
    "sentences": ("n_lines >= 3 and n_closed_lines >= 0.9 * n_lines", "n_lines >= 3 and n_closed_lines < 0.5 * n_lines"),
    "symbols": ("n_symbols <= 0.01 * n_words", "n_symbols > 0.1 * n_words"),
    "plain_words": ("n_plain_words >= 0.95 * n_words", "n_plain_words < 0.8 * n_words"),
    "repeated_words": ("n_repeat_words <= 0.05 * n_words", "n_repeat_words > 0.2 * n_words"),
    "repeated_lines": ("n_lines >= 5 and n_dup_lines = 0", "n_lines >= 5 and n_dup_lines > 0.2 * n_lines"),
    "capitals": ("n_upper between 0.005 * n_letters and 0.1 * n_letters and n_letters > 0", "n_upper > 0.3 * n_letters"),
    "marks": ("n_marks <= 0.05 * n_words", "n_marks > 0.2 * n_words"),
    "word_length": ("word_chars between 4 * n_words and 7 * n_words", "word_chars < 2 * n_words or word_chars > 12 * n_words"),
}


def vote(name: str) -> Column:
    """The vote of a rule on a document with traits; texts without words get none."""
    good, bad = map(F.expr, RULES[name])
    return F.when(F.col("n_words") == 0, 0).when(good, 1).when(bad, -1).otherwise(0)


def base_failed() -> Column:
    """Too short, or mostly repeated."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


@dataclass(frozen=True)
class VoteModel:
    """The log-odds of a document being good: without votes, and what a good and a bad vote of each rule add."""

    start: float
    weights: dict[str, tuple[float, float]]

    def probability(self) -> Column:
        """The posterior probability that a document with traits is good."""
        total = F.lit(self.start)
        for name, (good, bad) in self.weights.items():
            total = total + F.when(vote(name) > 0, good).when(vote(name) < 0, bad).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


#: Before any vote is seen: the share of good texts, and how often a rule votes good on good and on bad texts.
#: These count as if they had been found in so many votes.
_GOOD_SHARE, _VOTES_GOOD, _START_VOTES = 0.9, (0.8, 0.2), 10


def fit_votes(traits: DataFrame, rounds: int = 200) -> VoteModel:
    """Estimate, without labels, how often each rule votes good on good texts and on bad ones."""
    names = list(RULES)
    counted = traits.where(~base_failed()).groupBy(*[vote(n).alias(f"vote_{i}") for i, n in enumerate(names)]).count().collect()
    votes = np.array([r[:-1] for r in counted], float).reshape(-1, len(names))
    return VoteModel(*_estimate(votes, np.array([r[-1] for r in counted], float), names, rounds))


def _estimate(votes: np.ndarray, weight: np.ndarray, names: list[str], rounds: int) -> tuple[float, dict[str, tuple[float, float]]]:
    up, down = votes > 0, votes < 0
    # The first guess: a bad vote speaks against a text the more, the fewer texts get it.
    rarity = np.log(np.maximum(weight @ down, 1) / max(weight.sum(), 1))
    good = 1 / (1 + np.exp(-(np.log(_GOOD_SHARE / (1 - _GOOD_SHARE)) + down @ rarity)))
    for _ in range(rounds):
        share = (weight @ good + _GOOD_SHARE * _START_VOTES) / (weight.sum() + _START_VOTES)
        start = float(np.log(share / (1 - share)))
        on_good, on_bad = (
            np.clip(((weight * held) @ up + first * _START_VOTES) / ((weight * held) @ (up | down) + _START_VOTES), 0.01, 0.99)
            for held, first in zip((good, 1 - good), _VOTES_GOOD)
        )
        for_good, for_bad = np.log(on_good / on_bad), np.log((1 - on_good) / (1 - on_bad))
        good = 1 / (1 + np.exp(-(start + up @ for_good + down @ for_bad)))
    return start, {n: (float(g), float(b)) for n, g, b in zip(names, for_good, for_bad)}


def judge_quality(traits: DataFrame, model: VoteModel | None = None) -> DataFrame:
    """Documents with traits, and ``base_failed``, ``probability`` of being good, and ``kept``.

    Without a model, one is fitted to these documents, which reads them twice.
    """
    model = model or fit_votes(traits)
    judged = traits.withColumns({"base_failed": base_failed(), "probability": model.probability()})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= MIN_PROBABILITY))


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns unchanged."""
    model = fit_votes(with_traits(documents, "doc_id"))
    return judge_quality(with_traits(documents), model).where("kept").select("doc.*")
