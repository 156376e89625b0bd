"""The language of a text, word by word with a backoff to shorter and shorter character n-grams.

A word seen in training votes by its frequency in each language.  An unseen
one votes by its longest character n-grams that were seen: first those of
five characters, then four, and so on down to single letters.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Signs such as ½, ² and ①, which regular expressions count among a word's characters though they are no letters.
NUMERALS = "".join(c for c in map(chr, range(1 << 16)) if c.isnumeric() and not c.isdecimal() and not c.isalpha())
LETTERS = re.compile(rf"[^\W\d_{NUMERALS}]+")
LONGEST = 5
#: Unseen words whose votes a task remembers at a time.
REMEMBERED = 500_000


class LanguageModel:
    """The votes of words and n-grams: natural logarithms of each language's share."""

    def __init__(self, sample: list[tuple[str, str]], least: int = 2) -> None:
        """Learn from pairs of text and language; words and n-grams seen fewer than ``least`` times are left out."""
        self.languages = sorted({language for _, language in sample})
        words: dict[str, Counter] = {language: Counter() for language in self.languages}
        for text, language in sample:
            words[language].update(LETTERS.findall(text.lower()))
        grams: list[dict[str, Counter]] = [{language: Counter() for language in self.languages} for _ in range(LONGEST)]
        for language, counts in words.items():
            for word, times in counts.items():
                for n in range(1, LONGEST + 1):
                    counter = grams[n - 1][language]
                    for gram in self.grams(word, n):
                        counter[gram] += times
        self.words, self.votes = self._shares(words, least)
        self.by_length = [self._shares(counts, least) for counts in grams]
        self.known = len(self.words)

    @staticmethod
    def grams(word: str, n: int) -> list[str]:
        marked = f" {word} " if n > 1 else word
        return [marked[i : i + n] for i in range(len(marked) - n + 1)]

    def _shares(self, counts: dict[str, Counter], least: int) -> tuple[dict[str, int], np.ndarray]:
        """The row of each word or n-gram, and in it the logarithm of each language's share of it."""
        totals = np.array([sum(counts[x].values()) + 1 for x in self.languages], np.float64)
        seen: dict[str, list[int]] = defaultdict(lambda: [0] * len(self.languages))
        for k, language in enumerate(self.languages):
            for key, times in counts[language].items():
                seen[key][k] = times
        kept = [key for key, times in seen.items() if sum(times) >= least]
        rates = (np.array([seen[key] for key in kept], np.float64).reshape(len(kept), len(totals)) + 0.1) / totals
        return {key: row for row, key in enumerate(kept)}, np.log(rates / rates.sum(axis=1, keepdims=True)).astype(np.float32)

    def _rows(self, words: Counter) -> list[int]:
        """The row of each word's vote; unseen words get one too."""
        if len(self.words) > self.known + REMEMBERED:
            self.words = dict(islice(self.words.items(), self.known))
        for word in words:
            if word not in self.words:
                if len(self.words) == len(self.votes):
                    self.votes = np.concatenate([self.votes, np.zeros((len(self.votes) + 1000, len(self.languages)), np.float32)])
                self.votes[len(self.words)] = self._back_off(word)
                self.words[word] = len(self.words)
        return list(map(self.words.__getitem__, words))

    def _back_off(self, word: str) -> np.ndarray | float:
        for n in range(LONGEST, 0, -1):
            rows, votes = self.by_length[n - 1]
            if found := [rows[g] for g in self.grams(word, n) if g in rows]:
                return np.add.reduce(votes[found]) / len(found)
        return 0.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and certainty; ``und`` and 0 for a text without a letter."""
        words = Counter(LETTERS.findall(text.lower())) if isinstance(text, str) else None
        if not words or not self.languages:
            return "und", 0.0
        rows = self._rows(words)
        total = np.fromiter(words.values(), np.float32, len(words)) @ self.votes[rows]
        chance = np.exp(total - total.max())
        return self.languages[int(chance.argmax())], float(chance.max() / chance.sum())


def language_column(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang_pred`` and ``score`` for each text."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame(list(map(shared.value.predict, batch)), columns=["lang_pred", "score"])

    return predict(text)
