"""Collocations: phrases whose words stand together more often than apart.

Phrases are counted level by level, from one word to ``LONGEST``.  A phrase
can only be frequent if its parts are (the Apriori rule), so a level starts
from the frequent phrases of the one before.  These form a double-array trie,
which every task gets.  A task moves all positions of its text through the
trie at once, one word at a time; where both a phrase and its right neighbour
are accepted, the next longer phrase is a candidate.  Spark adds up the tasks'
counts and keeps the frequent ones for the next level.

Texts are lower-cased from A to Z, cut at ``. , ; : ! ?`` and line ends, and
split at spaces and tabs.  Each language is counted for itself, a null one as
``und``; null texts count as empty.  The texts are split into words twice, once
to count words and once to store them as numbers.

The tries hold all frequent phrases, about 50 bytes each.  With a lowest count
of ``c``, a text of ``n`` words has ``n / c`` of them in a level at most.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from citysnap.llm.storage import stored
from citysnap.llm.text import utf8

#: Words in the longest phrases.
LONGEST = 4
#: Words of text handled in one go.
BLOCK = 1 << 17
#: Different words of a language that a task holds before it passes their counts on.
HELD = 1 << 16
#: Counts of phrases that a task adds up before it passes them on.
MERGED = 1 << 20

_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_TO_ENDS = bytes(46 if b in _PIECE_ENDS else 32 if b == 9 else b for b in range(256))


def tokens(text: str | None) -> list[bytes]:
    """The words of a text; a full stop stands where a piece ends, and some are empty."""
    return utf8(text).lower().translate(_TO_ENDS).replace(b".", b" . ").split(b" ")


class DoubleArray:
    """Moves of a trie over digits from 0 to 63, all in one table.

    ``codes`` are the sorted moves, ``node * 64 + digit``; a move leads to the
    node numbered by its place among them.  The move of node ``p`` with digit
    ``d`` is in cell ``base[p] + d``, which notes its owner ``p``.  Nodes with
    many moves get 64 cells of their own; the others find room between them.
    """

    #: Cells for each move, at least, and the moves from which a node gets cells of its own.
    ROOM, MANY = 4, 8

    def __init__(self, codes: np.ndarray, nodes: int) -> None:
        owner, digit, target = codes // 64, codes % 64, np.arange(len(codes))
        many = np.flatnonzero(np.bincount(owner, minlength=nodes) >= self.MANY)
        cells = max(64 * len(many), self.ROOM * len(codes)) + 1
        self.base = np.zeros(nodes + 1, np.int64)  # the last is for -1
        self.base[many] = 64 * np.arange(len(many))
        self.owner, self.target = np.full(cells + 64, -1, np.int32), np.zeros(cells + 64, np.int32)
        random, placed = np.random.default_rng(0), np.isin(owner, many)
        while True:
            cell = self.base[owner[placed]] + digit[placed]
            self.owner[cell], self.target[cell] = owner[placed], target[placed]
            owner, digit, target = owner[~placed], digit[~placed], target[~placed]
            if not len(owner):
                return
            # Every node left tries a random base; the first to claim all its cells keeps it.
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            group = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(owner)))
            self.base[owner[starts]] = random.integers(0, cells, len(starts))
            cell = self.base[owner] + digit
            claimed = np.empty(len(self.owner), np.int32)
            claimed[cell[::-1]] = group[::-1]
            clash = np.bincount(group, (self.owner[cell] >= 0) | (claimed[cell] != group)) > 0
            placed = ~clash[group]

    def step(self, node: np.ndarray, digit: np.ndarray) -> np.ndarray:
        """The next nodes, or -1 where there is none; -1 stays."""
        cell = self.base[node] + digit
        return np.where((node >= 0) & (self.owner[cell] == node), self.target[cell], np.int64(-1))


class Extensions:
    """Moves from phrases to phrases of one word more, through the digits of the word's number.

    ``codes`` are sorted numbers ``phrase * width + word``; the number of a
    longer phrase is its place among them.
    """

    def __init__(self, codes: np.ndarray, width: int, phrases: int) -> None:
        self.shifts = range(6 * ((max(1, width - 1).bit_length() - 1) // 6), -1, -6)
        self.digits, node, word = [], codes // width, codes % width
        for shift in self.shifts:
            moves, node = np.unique(node * 64 + (word >> shift) % 64, return_inverse=True)
            self.digits.append(DoubleArray(moves, phrases))
            phrases = len(moves)

    def step(self, phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The longer phrases, or -1 where there is none; -1 stays."""
        for shift, digits in zip(self.shifts, self.digits):
            phrase = digits.step(phrase, (word >> shift) % 64)
        return phrase


@dataclass
class Phrases:
    """Frequent phrases by number.  Word 0 stands for a piece's end and for rare words."""

    langs: pa.Array
    words: pa.Array
    counts: list[np.ndarray]
    codes: list[np.ndarray] = field(default_factory=list)
    tries: list[Extensions] = field(default_factory=list)

    def add(self, codes: np.ndarray, counts: np.ndarray) -> None:
        """The frequent phrases of the next level."""
        order = np.argsort(codes)
        self.tries.append(Extensions(codes[order], len(self.words), len(self.counts[-1])))
        self.codes.append(codes[order])
        self.counts.append(counts[order])

    def walk(self, words: list[np.ndarray]) -> np.ndarray:
        """The phrases made of words one after another."""
        phrase = np.where(words[0] > 0, words[0], -1)
        for trie, word in zip(self.tries, words[1:]):
            phrase = trie.step(phrase, word)
        return phrase

    def spelled(self, level: int) -> list[np.ndarray]:
        """The words of all phrases with ``level + 1`` words, as one array for each place."""
        phrase, last = np.arange(len(self.counts[level])), []
        for codes in self.codes[:level][::-1]:
            last.append(codes[phrase] % len(self.words))
            phrase = codes[phrase] // len(self.words)
        return [phrase, *last[::-1]]


def _columns(docs: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    return docs.select(F.coalesce(F.col(f"`{lang_col}`"), F.lit("und")).alias("lang"), F.col(f"`{text_col}`").alias("text"))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: dict[str, Counter] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            words = found.setdefault(lang, Counter())
            words.update(tokens(text.as_py()))
            if len(words) > HELD:
                yield _counted(lang, found.pop(lang))
        for lang, words in found.items():
            yield _counted(lang, words)
        _free()


def _free() -> None:
    """Give memory of finished batches back, which Arrow would keep for this worker's next task."""
    pa.default_memory_pool().release_unused()


def _counted(lang: str, words: Counter) -> pa.RecordBatch:
    words.pop(b"", 0), words.pop(b".", 0)
    langs = pa.repeat(pa.scalar(lang, pa.string()), len(words))
    return pa.RecordBatch.from_arrays([langs, pa.array(words.keys(), pa.binary()), pa.array(words.values(), pa.int64())], ["lang", "word", "n"])


def _numbered(langs, words) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts to blocks of word numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number: dict[str, dict[bytes, int]] = {}
        for i, (lang, word) in enumerate(zip(langs.value, words.value)):
            number.setdefault(lang.as_py(), {b"": -1})[word.as_py()] = i
        held, size = [], 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                found = np.fromiter(map(number.get(lang, {}).get, tokens(text.as_py()), repeat(0)), np.int32)
                held += [found[found >= 0], np.zeros(1, np.int32)]
                size += len(found)
                if size > BLOCK:
                    yield _block(held)
                    held, size = [], 0
            _free()
        if held:
            yield _block(held)

    return run


def _block(parts: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([np.concatenate(parts).tobytes()], pa.binary())], ["words"])


def _longer(known) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks of word numbers to the counts of all phrases that are one word longer than the known ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases, width = known.value, len(known.value.words)
        held, size = [], 0
        for batch in batches:
            for block in batch["words"]:
                words = np.frombuffer(block.as_py(), np.int32).astype(np.int64)
                level = len(phrases.tries)
                at = phrases.walk([words[k : len(words) - level + k] for k in range(level + 1)])
                first, last = at[:-1], words[level + 1 :]
                codes, n = np.unique((first * width + last)[(first >= 0) & (at[1:] >= 0)], return_counts=True)
                held.append((codes, n))
                size += len(codes)
                if size > MERGED:
                    held = [_summed(held)]
                    size = len(held[0][0])
                    if 2 * size > MERGED:
                        yield _code_counts(*held[0])
                        held, size = [], 0
            _free()
        if held:
            yield _code_counts(*_summed(held))

    return run


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Each code once, with the sum of its counts."""
    codes, n = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[: len(codes)])
    return codes[first], np.add.reduceat(n[order], first) if len(first) else n


def _code_counts(codes: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(codes, pa.int64()), pa.array(n, pa.int64())], ["code", "n"])


def frequent_phrases(docs: DataFrame, least: int, lang_col: str = "lang", text_col: str = "text") -> tuple[DataFrame, Phrases]:
    """The counts of all words (``lang``, ``word``, ``n``), and all phrases that occur ``least`` times or more."""
    spark, texts = docs.sparkSession, _columns(docs, lang_col, text_col)
    counted = texts.mapInArrow(_word_counts, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counted = stored(counted, "words")
    rows = counted.where(F.col("n") >= least).toArrow().sort_by([("lang", "ascending"), ("word", "ascending")])
    # Arrow arrays take a few bytes for each word, and number 0 is no word.
    langs = pa.concat_arrays([pa.array([""]), *rows["lang"].cast(pa.string()).chunks])
    words = pa.concat_arrays([pa.array([b""]), *rows["word"].cast(pa.binary()).chunks])
    phrases = Phrases(langs, words, [np.concatenate([[0], rows["n"].to_numpy()]).astype(np.int64)])
    sent = [spark.sparkContext.broadcast(part) for part in (langs, words)]
    blocks = stored(texts.mapInArrow(_numbered(*sent), "words binary"), "word-numbers")
    for _ in range(1, LONGEST):
        known = spark.sparkContext.broadcast(phrases)
        longer = blocks.mapInArrow(_longer(known), "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
        found = longer.where(F.col("n") >= least).toArrow()
        phrases.add(found["code"].to_numpy().astype(np.int64), found["n"].to_numpy().astype(np.int64))
        known.unpersist()
    return counted, phrases


def _parts(known) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Ranges of phrase numbers to the phrases, how often each occurs, and how often both parts of each cut do."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = known.value
        for batch in batches:
            for level, first, end in zip(*(batch[c].to_pylist() for c in ("level", "first", "end"))):
                words = [w[first:end] for w in phrases.spelled(level)]
                lang = phrases.langs.take(pa.array(words[0]))
                text = [b" ".join(row).decode("utf-8", "replace") for row in zip(*(phrases.words.take(pa.array(w)).to_pylist() for w in words))]
                cuts = [phrases.counts[len(part) - 1][phrases.walk(part)] for k in range(1, level + 1) for part in (words[:k], words[k:])]
                pairs = np.stack(cuts, axis=1).reshape(-1)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(pairs), 2 * level).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([lang, pa.array(text, pa.string()), pa.array(phrases.counts[level][first:end]), lists], ["lang", "phrase", "a", "parts"])

    return run


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Each language's ``top`` phrases of 2 to 4 words by how firmly their words stand together.

    A phrase that occurs ``a`` times is cut in two after each word; with ``l``
    and ``r`` occurrences of the parts, a cut scores ``2000000 * a / (l + r)``,
    rounded down, and the lowest cut counts (the first of equal ones).  A
    phrase is left out when a longer frequent one holds it and occurs at
    least 80% as often.  Ties go to the more frequent phrase, then to the
    smaller text.  ``n`` is the number of all words of the language.
    """
    spark = docs.sparkSession
    counted, phrases = frequent_phrases(docs, least, lang_col, text_col)
    known = spark.sparkContext.broadcast(phrases)
    step = 20_000
    ranges = [(level, i, min(i + step, len(n))) for level, n in enumerate(phrases.counts) if level for i in range(0, len(n), step)]
    given = spark.createDataFrame(ranges, "level int, first long, end long").repartition(max(1, len(ranges)))
    found = stored(given.mapInArrow(_parts(known), "lang string, phrase string, a long, parts array<long>"), "phrases")

    def score(k):
        # Exact beyond 64 bits.
        parts = F.get("parts", 2 * k - 2), F.get("parts", 2 * k - 1)
        value = F.call_function("div", F.col("a").cast("decimal(20,0)") * F.lit(2_000_000).cast("decimal(7,0)"), (parts[0] + parts[1]).cast("decimal(20,0)"))
        return F.struct(value.alias("score"), k.alias("k"), parts[0].alias("l"), parts[1].alias("r"))

    cuts = F.transform(F.sequence(F.lit(1), (F.size("parts") / 2).cast("int")), score)
    scored = found.select("lang", "phrase", "a", F.array_min(cuts).alias("cut"))

    words = F.split("phrase", " ")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size(words) - 1), lambda size: F.transform(F.sequence(F.lit(1), F.size(words) - size + 1), lambda i: F.array_join(F.slice(words, i, size), " "))))
    longer = found.where(F.size("parts") > 2).select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    own = scored.join(longer, ["lang", "phrase"], "left").where(F.col("within").isNull() | (100 * F.col("within") < 80 * F.col("a")))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    total = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score"))
