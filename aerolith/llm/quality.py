"""Quality of documents by weak supervision.

Each rule looks at one side of a text and votes for it, votes against it or
abstains. No rule decides alone. Expectation-maximisation over all documents
estimates how often each rule votes which way on good and on bad texts, without
any labels; a text is kept by the probability of being good that its votes
then give.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]")
CAPITAL = re.compile(r"[^\W\d_]")
SENTENCE_END = tuple(".!?:;\"'”’»。！？।؟…")
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_ended_lines", "n_letter_words", "n_letters", "n_capitals", "n_marks"]
WINDOW = 3

GOOD, BAD, ABSTAIN = 1, -1, 0
START_DOUBT = 0.001
TRACE = 0.01


def repeated_words(words: list[str], window: int = WINDOW) -> int:
    """Words inside runs of ``window`` words that stand in the text twice or
    more, the first time included."""
    if len(words) <= window:
        return 0
    numbers: dict[str, int] = {}
    run = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    code = run[:len(run) - window + 1]
    for i in range(1, window):
        # Numbered anew after each word, so that no code grows beyond words squared.
        _, code = np.unique(code * len(numbers) + run[i:len(run) - window + 1 + i], return_inverse=True)
    again = np.bincount(code)[code] > 1
    inside = np.zeros(len(run), dtype=bool)
    for i in range(window):
        inside[i:len(again) + i] |= again
    return int(inside.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The counts named in ``MEASURES``; zeros for a null text."""
    if not text:
        return (0,) * len(MEASURES)
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    letters = sum(map(str.isalpha, text))
    return (len(words), sum(map(len, words)), len(SYMBOL.findall(text)), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), sum(line.rstrip().endswith(SENTENCE_END) for line in lines),
            sum(CAPITAL.search(w) is not None for w in words), letters, sum(map(str.isupper, text)),
            text.count("!") + text.count("?") + text.count("…"))


def measure_texts(text: Column) -> Column:
    """A struct of the counts in ``MEASURES`` for each whole text."""
    @F.pandas_udf(", ".join(f"{name} long" for name in MEASURES))
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([measure(t) for t in texts], columns=MEASURES, dtype="int64")
    return run(text)


def vote(value: Column, good: Column, bad: Column) -> Column:
    """Against where ``bad`` holds, for where ``good`` does; no vote between
    them or without a value."""
    return F.when(value.isNull(), ABSTAIN).when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def default_rules(m: Column) -> dict[str, Column]:
    """Votes of each rule on the struct of measures ``m``."""
    share = lambda part, whole: F.when(m[whole] > 0, m[part] / m[whole])
    symbols, letters = share("n_symbols", "n_words"), share("n_letter_words", "n_words")
    repeats, copies = share("n_repeat_words", "n_words"), share("n_dup_lines", "n_lines")
    capitals, ended = share("n_capitals", "n_letters"), share("n_ended_lines", "n_lines")
    marks, length = share("n_marks", "n_words"), share("word_chars", "n_words")
    return {
        "symbols": vote(symbols, symbols < 0.02, symbols > 0.1),
        "letters": vote(letters, letters > 0.95, letters < 0.8),
        "repeats": vote(repeats, repeats < 0.1, repeats > 0.25),
        "copied_lines": vote(copies, (copies == 0) & (m["n_lines"] > 2), copies > 0.3),
        "capitals": vote(capitals, capitals < 0.1, capitals > 0.3),
        "sentences": vote(ended, ended > 0.9, (ended < 0.3) & (m["n_lines"] > 2)),
        "exclamations": vote(marks, marks < 0.1, marks > 0.25),
        "word_length": vote(length, length.between(3, 7), (length < 2) | (length > 12)),
    }


class LabelModel:
    """How often each rule that votes votes against and for, on good texts and
    on each kind of bad ones, and how common these are.

    Bad texts come in kinds that hardly overlap: a menu is no shouting. As one
    class they would look like the largest kind, and all others would pass as
    good. So there is a kind for each rule, which starts from the texts that it
    votes against.
    """

    def __init__(self, votes: np.ndarray, counts: np.ndarray, rounds: int = 200):
        """``votes`` holds the distinct patterns of votes, one row each, and
        ``counts`` how many texts have them."""
        seen = votes[:, :, None] == np.array([BAD, GOOD])
        # Start from filtering in which all rules must pass; later rounds weigh each vote by what it is worth.
        against = votes == BAD
        good = np.where(against.any(axis=1), START_DOUBT, 1 - START_DOUBT)
        kinds = (against + START_DOUBT) / (against + START_DOUBT).sum(axis=1, keepdims=True)
        classes = np.column_stack([good, kinds * (1 - good)[:, None]])
        for _ in range(rounds):
            weights = classes * counts[:, None]
            # A trace of each vote keeps all probabilities above 0.
            cast = np.einsum("pc,prv->crv", weights, seen) + TRACE
            self.odds = np.log(cast / cast.sum(axis=2, keepdims=True))
            self.shares = np.log((weights.sum(axis=0) + TRACE) / (counts.sum() + TRACE * weights.shape[1]))
            before, classes = classes, self.posterior(seen)
            if np.abs(classes - before).max(initial=0) < 1e-9:
                break

    def posterior(self, seen: np.ndarray) -> np.ndarray:
        """Each pattern's probability of being good, then of each bad kind.
        Rules that abstain have no say."""
        odds = self.shares + np.einsum("crv,prv->pc", self.odds, seen)
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def learn_votes(votes: DataFrame) -> LabelModel:
    """Estimates the rules from the votes on all texts, one column for each
    rule. The driver sees one row for each distinct pattern of votes: at most
    3 to the power of the number of rules."""
    patterns = votes.groupBy(*votes.columns).agg(F.count("*").alias("_texts")).toPandas()
    return LabelModel(patterns[votes.columns].to_numpy(int), patterns["_texts"].to_numpy(float))


def good_probability(votes: list[Column], model: LabelModel) -> Column:
    """The probability that a text with these votes is good. A text without any
    vote gets the share of good texts."""
    def likelihood(share: float, odds: np.ndarray) -> Column:
        heard = [F.when(v == BAD, float(a)).when(v == GOOD, float(b)).otherwise(0.0)
                 for v, (a, b) in zip(votes, odds, strict=True)]
        return F.exp(reduce(lambda a, b: a + b, heard, F.lit(float(share))))

    good, *kinds = (likelihood(s, o) for s, o in zip(model.shares, model.odds, strict=True))
    return good / reduce(lambda a, b: a + b, kinds, good)
