"""Word and window hashes of many texts at once.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  Hashes are polynomials modulo
2**64 over random byte values, read off running sums, so that a whole batch
is hashed with a few array operations.  They depend on the content alone and
are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np

#: Bytes of text hashed in one go; bounds the arrays of a task.
CHUNK_BYTES = 1 << 19

#: Bytes up to which a word is known by its polynomial hash.
SHORT_WORD = 32

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def stream(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) * np.uint64(0x9E3779B97F4A7C15))


_BYTE = stream(256, 1)


class _Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, base: int) -> None:
        self.bases = np.uint64(base), np.uint64(pow(base, -1, 1 << 64))
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> _Powers:
        if len(self.up) < n:
            self.up, self.down = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, b)])) for b in self.bases)
        return self


_BYTES, _WORDS = _Powers(0x9E3779B97F4A7C15), _Powers(0xC2B2AE3D27D4EB4F)


def utf8(text: str | None) -> bytes:
    """The text's bytes; a null text has none."""
    return text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""


def chunks(texts: Iterable[str | None], size: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """The texts in order, encoded, in lists of about ``size`` bytes; a longer text stands alone."""
    held: list[bytes] = []
    room = size
    for text in map(utf8, texts):
        if held and len(text) > room:
            yield held
            held, room = [], size
        held.append(text)
        room -= len(text)
    if held:
        yield held


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all texts in order, and the number of words of each text.

    Long words are digested instead: modulo 2**64, two long words of one
    pattern, such as ABBABAAB and BAABABBA, have the same polynomial hash
    whatever the base.
    """
    joined = Joined(texts)
    first, end = joined.words()
    hashes = joined.hashes(first, end)
    for i in np.flatnonzero(end - first > SHORT_WORD):
        hashes[i] = int.from_bytes(blake2b(joined.buffer[first[i] : end[i]], digest_size=8).digest(), "little")
    return hashes, np.diff(np.searchsorted(first, joined.bounds))


class Joined:
    """Texts joined by line feeds, with running sums from which the hash of any span is read.

    ``bounds`` has the place where each text starts, and one past the last.
    """

    def __init__(self, texts: list[bytes]) -> None:
        self.buffer = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
        self.space = _SPACE[self.buffer]
        self.bounds = np.cumsum([1, *(len(t) + 1 for t in texts)])
        self.powers = _BYTES.to(len(self.buffer))
        self.sums = np.cumsum(_BYTE[self.buffer] * self.powers.up[: len(self.buffer)])

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each word starts and ends."""
        edges = np.flatnonzero(self.space[1:] != self.space[:-1]) + 1
        return edges[0::2], edges[1::2]

    def hashes(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end - 1] - self.sums[first - 1]) * self.powers.down[first])

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For the ``size`` characters from each character on: hash, whether white space stands at their ends only, and place."""
        places = np.append(np.flatnonzero((self.buffer & 0xC0) != 0x80)[1:], len(self.buffer))
        n = max(0, len(places) - size)
        inner = np.zeros(n, bool)
        for k in range(1, size - 1):
            inner |= self.space[places[k : k + n]]
        inner[-size:] = True
        return self.hashes(places[:n], places[size : size + n]), ~inner, places[:n]


def window_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hashes of all runs of ``size`` words within one text, and the index of each run's first word."""
    if len(words) < size:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))
    first = np.flatnonzero(left >= size)
    sums = _word_sums(words)
    return mix((sums[first + size] - sums[first]) * _WORDS.down[first]), first


def sequence_hashes(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One hash for the whole word sequence of each text."""
    sums, end = _word_sums(words), np.cumsum(counts)
    return mix((sums[end] - sums[end - counts]) * _WORDS.down[end - counts] + counts.astype(np.uint64))


def shingles(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Window hashes of every text and their number per text; a text of fewer words than ``size`` has one of all its words."""
    hashes, first = window_hashes(words, counts, size)
    short = np.flatnonzero((counts > 0) & (counts < size))
    order = np.argsort(np.concatenate([first, (np.cumsum(counts) - counts)[short]]), kind="stable")
    return np.concatenate([hashes, sequence_hashes(words, counts)[short]])[order], np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))


def _word_sums(words: np.ndarray) -> np.ndarray:
    powers = _WORDS.to(len(words) + 1)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers.up[: len(words)])])
