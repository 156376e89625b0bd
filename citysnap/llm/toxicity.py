"""Toxic documents, by terms matched with spelling mistakes and read in their context.

The terms are learned from labelled documents: words, and stems with many
endings, that stand in toxic documents only.  They form a trie.  Matching
runs the Levenshtein automaton of every term at once: a state is the set of
trie nodes that can be reached with at most one edit, and states are built
when a text first needs them.  How far a match is to be believed is learned
as well, for each term with and without an edit, so a term that is one
letter away from everyday words counts only when spelled right.

Each match is then judged by the words around it: between quotation marks it
is more likely reported than meant.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MARKS = "\"'“”„«»‘’‚‹›`.,;:!?()[]{}<>-–—*_~#&%$|/\\"
OPENING, CLOSING = "\"“„«‘‚‹'", "\"”“»’‘›'"
#: Words on either side of a match that are searched for quotation marks.
WINDOW = 6
#: How much of a match's weight is left when it is quoted.
QUOTED = 0.4
#: The score of a document without any match.
BASE = 0.02
#: Shorter terms must be spelled right.
SHORTEST_EDITED = 5
#: Harmless words that a task remembers, to match each of them once.
REMEMBERED = 500_000


class Lexicon:
    """Terms in a trie; an open term also matches every word that begins with it."""

    def __init__(self, terms: dict[str, bool]) -> None:
        """``terms`` tells for each term whether it is open."""
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, tuple[str, bool]] = {}
        for term, is_open in terms.items():
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.ends[node] = term, is_open
        self.states: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.start = self._state({(0, 0)})

    def _state(self, reached: Iterable[tuple[int, int]]) -> int:
        """The state for trie nodes with edits so far; leaving out a letter of the term costs one."""
        least: dict[int, int] = {}
        for node, edits in reached:
            least[node] = min(edits, least.get(node, 2))
        for node in [n for n, edits in least.items() if edits == 0]:
            for child in self.children[node].values():
                least[child] = min(1, least.get(child, 2))
        key = frozenset(least.items())
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.steps.append({})
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        reached = []
        for node, edits in self.sets[state]:
            reached += [(child, edits + (x != letter)) for x, child in self.children[node].items() if edits + (x != letter) < 2]
            if edits == 0:
                reached.append((node, 1))
        self.steps[state][letter] = found = self._state(reached)
        return found

    def _ends_in(self, state: int, open_only: bool) -> list[tuple[int, str]]:
        ends = [(edits, *self.ends[node]) for node, edits in self.sets[state] if node in self.ends]
        return [(edits, term) for edits, term, is_open in ends if (is_open or not open_only) and (edits == 0 or len(term) >= SHORTEST_EDITED)]

    def match(self, word: str) -> tuple[str, int] | None:
        """The term that the word spells with the fewest edits (0 or 1), and their number."""
        state, found = self.start, []
        for letter in word:
            following = self.steps[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if not self.sets[state]:
                break
            found += self._ends_in(state, open_only=True) if self.ends else []
        else:
            found += self._ends_in(state, open_only=False)
        return min(found, key=lambda x: (x[0], -len(x[1])))[::-1] if found else None


class ToxicityModel:
    """A lexicon with the likelihood that a document is toxic when it has a term, by edits."""

    def __init__(self, sample: list[tuple[str, int]]) -> None:
        """Learn from pairs of text and label (1 toxic)."""
        docs: tuple[Counter, Counter] = Counter(), Counter()
        places: set[tuple[str, str]] = set()
        for text, label in sample:
            words = [w.strip(MARKS) for w in text.lower().split()]
            docs[label == 1].update(set(words))
            if label == 1:
                places.update(pairwise(["", *words]))
        self.lexicon = Lexicon(_terms(Counter(word for _, word in places), docs[0], docs[1].total() / (docs[0].total() + docs[1].total() or 1)))
        counts: dict[tuple[str, int], list[float]] = defaultdict(lambda: [0, 0])
        for label in (0, 1):
            for word, times in docs[label].items():
                if match := self.lexicon.match(word):
                    counts[match][label] += times
        self.belief = {match: (toxic + 2) / (toxic + clean + 2.5) for match, (clean, toxic) in counts.items()}
        self.harmless: set[str] = set()

    def matches(self, text: str) -> list[tuple[int, str, int, float]]:
        """Place among the words, term, edits and weight of every match."""
        words = text.lower().split()
        found = {}
        for word in set(words) - self.harmless:
            if match := self.lexicon.match(word.strip(MARKS)):
                found[word] = match
            else:
                self.harmless.add(word)
        if len(self.harmless) > REMEMBERED:
            self.harmless.clear()
        return [(i, *found[w], self._weight(words, i, *found[w])) for i, w in enumerate(words) if w in found] if found else []

    def _weight(self, words: list[str], i: int, term: str, edits: int) -> float:
        belief = self.belief.get((term, edits), 0.8)
        before, after = words[max(0, i - WINDOW) : i + 1], words[i : i + WINDOW + 1]
        opened = any(w[0] in OPENING and not (len(w) > 1 and w.rstrip(".,;:!?")[-1:] in CLOSING and k < len(before) - 1) for k, w in enumerate(before))
        closed = any(w.rstrip(".,;:!?")[-1:] in CLOSING for w in after if w.rstrip(".,;:!?"))
        return belief * QUOTED if opened and closed else belief

    def score(self, text: str | None) -> float:
        """How likely the text is toxic: that at least one of its matches is meant.  Null and empty texts have none."""
        innocent = 1 - BASE
        if isinstance(text, str):
            for _, term, edits, weight in self.matches(text):
                if self.belief.get((term, edits), 0.8) >= 0.5:
                    innocent *= 1 - weight
        return 1 - innocent


def _terms(toxic: Counter, clean: Counter, share: float) -> dict[str, bool]:
    """Words and stems of toxic documents only, with whether many endings follow.

    ``toxic`` counts the different words that a word follows there, so that
    copies of a passage count once; ``clean`` counts documents.  ``share`` is
    the toxic documents' part of all words.  A stem is taken when chance would
    not leave a single one like it among all stems.
    """
    within: tuple[Counter, Counter] = Counter(), Counter()
    for counts, sums in ((toxic, within[1]), (clean, within[0])):
        for word, times in counts.items():
            for n in range(3, len(word) + 1):
                sums[word[:n]] += times
    least = max(3.0, math.log(len(within[1]) + 1) / -math.log(min(max(share, 1e-9), 0.9)))

    def only_toxic(stem: str) -> bool:
        return within[1][stem] >= least and within[0][stem] <= 0.02 * within[1][stem]

    endings: dict[str, list[str]] = defaultdict(list)
    for stem in within[1]:
        if len(stem) > 3:
            endings[stem[:-1]].append(stem)
    terms, todo = {}, [stem for stem in within[1] if only_toxic(stem) and not (len(stem) > 3 and only_toxic(stem[:-1]))]
    while todo:
        stem = todo.pop()
        following = endings.get(stem, [])
        if len(following) > 3:
            terms[stem] = True
            continue
        if toxic[stem] >= least:
            terms[stem] = False
        todo += [x for x in following if only_toxic(x)]
    return terms


def toxicity_column(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """The score of each text, 0 to 1."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(shared.value.score, na_action=None).astype("float64")

    return score(text)
