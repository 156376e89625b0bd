"""SentencePiece encoding and decoding of whole columns.

A batch of texts is cut before its spaces into words, which no piece of the
vocabulary crosses, and the distinct words are joined into one text.  A
suffix array of it is searched for every piece: all occurrences of a piece
are one range.  Sorted by position, these occurrences are the edges along
which symbols may merge; each round relaxes every word along its best edge
until none is left.  What has no piece is spelled in bytes.

The ids are those that the public library gives for a byte-pair model with
byte fallback and no text normalization.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters of text that are encoded together, and bytes of distinct words in one suffix array.
BATCH_CHARS, INDEX_BYTES = 4 << 20, 1 << 18
#: Words whose ids a task remembers.
REMEMBERED = 700_000

_LENGTH = 64  # longer pieces than this many bytes are not supported


class Vocabulary:
    """The pieces of a model file, with a space for the model's own space sign."""

    def __init__(self, path: str) -> None:
        """Load a byte-pair model; other kinds, and pieces with a space inside, are refused."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.pieces = [b"" if model.is_control(i) else bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        normal = [i for i in ids if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))]
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        if not all(map(model.is_byte, self.bytes.tolist())):
            raise ValueError("the model has no byte fallback")
        scores = {self.pieces[i]: model.get_score(i) for i in normal}
        if any(re.search(rb"[^ ] ", p) or len(p) >= _LENGTH for p in scores):
            raise ValueError("pieces with a space inside, or of 64 bytes and more, are not supported")
        if model.decode(model.encode("  ﬁ\u3000Ａ  ")) != "  ﬁ\u3000Ａ  ":
            raise ValueError("models that normalize texts are not supported")
        self.ids = np.array(sorted(normal, key=self.pieces.__getitem__))
        self.sorted = np.array([self.pieces[i] for i in self.ids], f"S{_LENGTH}")
        self.lengths = np.array([len(self.pieces[i]) for i in self.ids])
        self.scores = np.array([scores[self.pieces[i]] for i in self.ids])
        #: Merging one of these may open a better merge at once, so a word takes them one by one.
        single = {part for p, s in scores.items() for k in range(1, len(p)) for part in (p[:k], p[k:]) if scores.get(part, s) < s}
        equal = {s for s, n in zip(*np.unique(self.scores, return_counts=True), strict=True) if n > 1}
        self.single = np.array([self.pieces[i] in single or scores[self.pieces[i]] in equal for i in self.ids])
        spaces = max((len(p) for p in scores if not p.strip(b" ")), default=1)
        self._forget()
        self.word = re.compile(rf" {{{spaces}}}(?= )| {{0,{spaces}}}[^ ]+| +")

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """The ids of each text; a null text has none, an empty one an empty list."""
        if len(self.ends) > REMEMBERED:
            self._forget()
        cut = [np.fromiter(map(self.number.__getitem__, self.word.findall(" " + t.replace("▁", " "))), np.int64) if t else np.empty(0, np.int64) for t in texts]
        new = [w.encode("utf-8", "surrogatepass") for w in islice(self.number, len(self.ends), None)]
        flat, ends = self._words(new)
        self.ends = np.concatenate([self.ends, ends + len(self.flat)])
        self.flat = np.concatenate([self.flat, flat])
        sizes = np.diff(self.ends, prepend=0)
        result: list[np.ndarray | None] = []
        for text, words in zip(texts, cut, strict=True):
            size = sizes[words]
            upto = np.cumsum(size)
            result.append(None if text is None else self.flat[np.repeat(self.ends[words] - upto, size) + np.arange(upto[-1] if len(upto) else 0)])
        return result

    def _forget(self) -> None:
        """Start over with no word known."""
        self.number: defaultdict[str, int] = defaultdict(count().__next__)
        self.flat, self.ends = np.empty(0, np.int32), np.empty(0, np.int64)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("number", "flat", "ends")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._forget()

    def decode(self, ids: list[int] | np.ndarray | None) -> str | None:
        """The text of the ids, without the space that encoding puts before it."""
        if ids is None:
            return None
        text = b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ")

    def _words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and where each word's end."""
        parts, ends, begin = [np.empty(0, np.int32)], [np.empty(0, np.int64)], 0
        while begin < len(words):
            end, size = begin, 0
            while end < len(words) and (end == begin or size + len(words[end]) < INDEX_BYTES):
                size += len(words[end]) + 1
                end += 1
            ids, numbers = self._indexed(words[begin:end])
            ends.append(np.cumsum(numbers) + sum(map(len, parts)))
            parts.append(ids)
            begin = end
        return np.concatenate(parts), np.concatenate(ends)

    def _edges(self, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of a piece as position times 64 plus length, ascending, and the piece's row."""
        suffixes, order = _suffix_array(joined)
        low = np.searchsorted(suffixes, self.sorted)
        times = np.searchsorted(suffixes, np.char.add(self.sorted, b"\xff\xff").astype(f"S{_LENGTH}")) - low
        piece = np.repeat(np.arange(len(low)), times)
        place = order[np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())]
        edges = place * _LENGTH + self.lengths[piece]
        order = np.argsort(edges)
        return edges[order], piece[order]

    def _indexed(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        joined = np.frombuffer(b"\xff".join(words) + b"\xff" + bytes(_LENGTH), np.uint8)
        edges, pieces = self._edges(joined)

        def piece(start: np.ndarray, length: np.ndarray) -> np.ndarray:
            """The row of the piece that a span spells, or -1."""
            edge = start * _LENGTH + length
            at = np.minimum(np.searchsorted(edges, edge), len(edges) - 1)
            return np.where((edges[at] == edge) & (length < _LENGTH), pieces[at], -1) if len(edges) else np.full(len(start), -1)

        text = joined[: sum(map(len, words)) + len(words)]
        start = np.flatnonzero((text & 0xC0 != 0x80) & (text != 0xFF))
        word = np.searchsorted(np.flatnonzero(text == 0xFF), start)
        length = np.diff(np.append(start, len(text)))
        length -= np.append(word[1:] != word[:-1], True)[: len(word)]
        done = []
        merged = np.where(np.append(word[1:] == word[:-1], False), piece(start, length + np.append(length[1:], 0)), -1)
        while len(start):
            score = np.where(merged >= 0, self.scores[merged], -np.inf)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(first, len(word)))
            best = np.maximum.reduceat(score, first)
            going = np.repeat(best > -np.inf, sizes)
            done.append((start[~going], length[~going]))
            take = (score == np.repeat(best, sizes)) & going
            # of merges that share a symbol every other one is made, of some pieces only the first in a word
            place = np.arange(len(take))
            run = place - np.maximum.accumulate(np.where(take, -1, place))
            take &= run % 2 == 1
            alone = take & self.single[merged]
            nth = np.cumsum(take)
            take &= ~alone | (nth == np.repeat(nth[first] - take[first], sizes) + 1)
            gone = np.append(False, take[:-1])
            length = length + np.where(take, np.append(length[1:], 0), 0)
            stays = going & ~gone
            changed = (take | np.append(take[1:], False))[stays]
            start, length, word, merged = start[stays], length[stays], word[stays], merged[stays]
            redo = np.flatnonzero(changed)
            near = np.minimum(redo + 1, len(word) - 1)
            joint = (near > redo) & (word[near] == word[redo])
            merged[redo] = np.where(joint, piece(start[redo], length[redo] + length[near]), -1)
        start, length = (np.concatenate([x[k] for x in done] or [np.empty(0, np.int64)]) for k in (0, 1))
        order = np.argsort(start)
        start, length = start[order], length[order]
        whole = piece(start, length)
        tokens = np.where(whole >= 0, 1, length)
        place = np.repeat(start - np.cumsum(tokens) + tokens, tokens) + np.arange(tokens.sum())
        ids = np.where(np.repeat(whole >= 0, tokens), self.ids[np.repeat(whole, tokens)], self.bytes[text[place]])
        in_word = np.repeat(np.searchsorted(np.flatnonzero(text == 0xFF), start), tokens)
        return ids.astype(np.int32), np.bincount(in_word, minlength=len(words))


def _suffix_array(joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first bytes of all suffixes, ascending, and where each begins: by 16 bytes first, then ties by the rest."""
    n = len(joined) - _LENGTH
    head, more = (np.ndarray(n, ">u8", joined, offset, (1,)).astype(np.uint64) for offset in (0, 8))
    order = np.lexsort((more, head))
    new = np.append(True, (head[order[1:]] != head[order[:-1]]) | (more[order[1:]] != more[order[:-1]]))
    tied = np.flatnonzero(~(new & np.append(new[1:], True)))
    suffixes = np.ndarray(n, f"S{_LENGTH}", joined, strides=(1,))
    order[tied] = order[tied][np.lexsort((suffixes[order[tied]], np.cumsum(new)[tied]))]
    return suffixes[order], order


def default_model() -> str:
    """The byte-pair model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def batches_of(texts: list[str | None]) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about BATCH_CHARS characters."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text or "")
        if size > BATCH_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def encoded(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, ``ids``, ``n_tokens`` and ``restored`` of every document.

    ``restored`` tells whether decoding the ids gives the text back, which
    fails only for texts that hold the model's own space sign.  A null text
    has null in all three.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for batch in batches:
            done = 0
            for texts in batches_of(batch.column(1).to_pylist()):
                ids = codec.encode(texts)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column(0).slice(done, len(texts)),
                        "ids": pa.array(ids, pa.list_(pa.int32())),
                        "n_tokens": pa.array([None if x is None else len(x) for x in ids], pa.int32()),
                        "restored": pa.array([None if x is None else codec.decode(x) == t for x, t in zip(ids, texts, strict=True)], pa.bool_()),
                    }
                )
                done += len(texts)

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(encode, "doc_id long, ids array<int>, n_tokens int, restored boolean")


def decode_column(spark: SparkSession, vocabulary: Vocabulary, ids: Column) -> Column:
    """The text of each array of ids."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shared.value.decode(x) for x in batch], dtype=object)

    return decode(ids)
