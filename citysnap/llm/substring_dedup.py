"""Removal of word passages that stand earlier in the corpus.

Every window of ``window`` consecutive words gets a Rabin-Karp hash.  The
documents are cut into blocks by id, so that "earlier" is a smaller block or
an earlier place in the same one.  Each block sends the distinct hashes of
its windows, packed by hash range, to the task that counts the range; that
task answers each block with the hashes that a smaller block has too.  The
covered words of all repeated windows merge into maximal removal intervals.

A very common passage costs one entry per block, not one per document, and
the text itself is shuffled once.  Two different windows are taken for equal
with a chance of about n**2 / 2**65 over n distinct windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from citysnap.llm.blocks import block_column, block_of, block_starts
from citysnap.llm.text import chunks, utf8, window_hashes, word_hashes

ADDED = ("n_words", "n_removed", "kept_text")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20, block_bytes: int = 8 << 20) -> DataFrame:
    """The documents with ``n_words``, ``n_removed`` and ``kept_text``.

    A word goes when a window over it has the same words as one that starts
    earlier: in a document of smaller id, or earlier in the same document.
    Windows are judged on the input, so a removal never hides another.
    ``kept_text`` has the other words joined by one space.  A null text has
    no words and an empty ``kept_text``.  Documents without an id come
    before all others, and documents of equal id in the order of their text.
    Input columns named like an added one are replaced.
    """
    docs = docs.drop(*ADDED)
    starts, size = block_starts(docs, id_col, text_col, block_bytes)
    ranges = max(1, -(-size // block_bytes))

    def windows_by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_pandas(), batch.column(1).to_pylist()
            blocks, hashes, done = block_of(ids, starts), [], 0
            for chunk in chunks(texts):
                words, counts = word_hashes(chunk)
                found, first = window_hashes(words, counts, window)
                hashes.append((np.repeat(blocks[done : done + len(chunk)], counts)[first], found))
                done += len(chunk)
            if hashes:
                block, found = (np.concatenate(x) for x in zip(*hashes, strict=True))
                for b in np.unique(block):
                    yield _by_range(b, np.unique(found[block == b]), ranges)

    def seen_earlier(table: pa.Table) -> pa.Table:
        order = np.argsort(blocks := table.column("block").to_numpy(), kind="stable")
        sent = [_unpack(table.column("hashes")[int(i)].as_buffer()) for i in order]
        block, hashes = np.repeat(blocks[order], [len(x) for x in sent]), np.concatenate(sent)
        by_hash = np.argsort(hashes, kind="stable")
        block, hashes = block[by_hash], hashes[by_hash]
        first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        repeated = block > np.repeat(block[first], np.diff(np.append(first, len(hashes))))
        block, hashes = block[repeated], hashes[repeated]
        to = np.unique(block)
        return pa.table({"block": pa.array(to, pa.int64()), "hashes": pa.array([_pack(np.unique(hashes[block == b])) for b in to], pa.binary())})

    def cut(found: pa.Table, earlier: pa.Table) -> pa.Table:
        found = found.drop_columns(["_block"])
        found = found.take(pc.sort_indices(found, sort_keys=[(id_col, "ascending"), (text_col, "ascending")], null_placement="at_start"))
        texts = found.column(text_col).to_pylist()
        known = [_unpack(x.as_buffer()) for x in earlier.column("hashes")]
        n_words, n_removed, covered = _covered(texts, np.concatenate(known) if known else np.empty(0, np.uint64), window)
        ends = np.cumsum(n_words)
        kept = [
            b" ".join(compress(utf8(t).split(), ~covered[end - n : end]) if gone else utf8(t).split()).decode("utf-8", "surrogatepass")
            for t, n, end, gone in zip(texts, n_words, ends, n_removed, strict=True)
        ]
        return found.append_column("n_words", pa.array(n_words, pa.int64())).append_column("n_removed", pa.array(n_removed, pa.int64())).append_column("kept_text", pa.array(kept, pa.string()))

    sent = docs.select(id_col, text_col).mapInArrow(windows_by_range, "range long, block long, hashes binary")
    earlier = sent.groupBy("range").applyInArrow(seen_earlier, "block long, hashes binary")
    schema = StructType([*docs.schema, StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept_text", StringType())])
    return docs.withColumn("_block", block_column(id_col, starts)).groupBy("_block").cogroup(earlier.groupBy(F.col("block"))).applyInArrow(cut, schema)


def _covered(texts: list[str | None], earlier: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words and removed words of each text, and for all words in order whether a repeated window covers them."""
    parts, total = [], 0
    for chunk in chunks(texts):
        words, counts = word_hashes(chunk)
        hashes, first = window_hashes(words, counts, window)
        parts.append((counts, hashes, first + total))
        total += len(words)
    if not parts:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)
    counts, hashes, first = (np.concatenate(x) for x in zip(*parts, strict=True))
    repeated = np.ones(len(hashes), bool)
    distinct, at = np.unique(hashes, return_index=True)
    repeated[at] = np.isin(distinct, earlier)
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, first[repeated], 1)
    np.add.at(change, first[repeated] + window, -1)
    covered = np.cumsum(change[:-1]) > 0
    upto = np.concatenate([[0], np.cumsum(covered)])
    ends = np.cumsum(counts)
    return counts, upto[ends] - upto[ends - counts], covered


def _by_range(block: int, hashes: np.ndarray, ranges: int) -> pa.RecordBatch:
    cuts = np.searchsorted(hashes, np.array([(k << 64) // ranges for k in range(1, ranges)], np.uint64))
    parts = {k: x for k, x in enumerate(np.split(hashes, cuts)) if len(x)}
    return pa.record_batch({"range": pa.array(list(parts), pa.int64()), "block": pa.array([block] * len(parts), pa.int64()), "hashes": pa.array([_pack(x) for x in parts.values()], pa.binary())})


def _pack(ascending: np.ndarray) -> bytes:
    """Steps between ascending hashes, highest bytes together: these are zero, which the shuffle compresses."""
    return np.diff(ascending, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)
