"""Document fingerprints by locally consistent parsing.

A text is cut into phrases by deterministic coin tossing: each symbol is
reduced, together with its left neighbour, to one of a few labels, and a
phrase begins where the labels have a local maximum.  Phrases are named by
their content and parsed again, so that names stand for longer and longer
pieces.  Where a phrase begins depends on a few symbols around it only;
equal passages therefore get equal names inside, wherever they stand.

A fingerprint keeps small samples of the names of three levels (pieces of
about 3, 8 and 25 bytes).  Comparing two of them estimates the share of
phrases that the texts have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citysnap.llm.blocks import block_column, block_of, block_starts
from citysnap.llm.text import Joined, chunks, mix

#: Slots for each level's sample of names, from short pieces to long ones.
SLOTS = (16, 32, 64)
LENGTH = sum(SLOTS)


def _labels(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Coin tossing: labels below six, different for neighbours as long as the symbols are."""
    for _ in range(3 if symbols.dtype == np.uint8 else 4):
        differ = symbols[1:] ^ symbols[:-1]
        place = np.bitwise_count((differ & -differ) - symbols.dtype.type(1))
        first = symbols[starts] & symbols.dtype.type(1)
        symbols = np.concatenate([[0], 2 * place + (symbols[1:] >> place & symbols.dtype.type(1)).astype(np.uint8)]).astype(np.uint8)
        symbols[starts] = first
    return symbols


def _phrases(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where phrases begin.  ``starts`` has the beginning of each text; a run of one symbol stays together."""
    new = np.append(True, symbols[1:] != symbols[:-1])
    new[starts] = True
    kept = np.flatnonzero(new)
    text = np.searchsorted(kept, starts)
    labels = _labels(symbols[kept], text)
    top = np.zeros(len(kept), bool)
    top[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] >= labels[2:])
    top[text[1:] - 1] = False
    top[text] = True
    return kept[top]


def fingerprint_texts(texts: list[bytes]) -> np.ndarray:
    """One row of sampled names for each text; zero marks a slot without a name."""
    rows = np.zeros((len(texts), LENGTH), np.uint16)
    full = np.flatnonzero([len(t) > 0 for t in texts])
    if not len(full):
        return rows
    joined = Joined([texts[i] for i in full])
    starts = joined.bounds[:-1]
    begins = _phrases(joined.buffer, np.append(0, starts))[1:]
    ends = np.append(begins[1:], joined.bounds[-1])
    ends[np.searchsorted(begins, joined.bounds[1:]) - 1] -= 1  # without the line feed after each text
    names, at = joined.hashes(begins, ends), 0
    for level, slots in enumerate(SLOTS):
        if level:
            powers = joined.powers.to(len(names) + 1)
            begins = _phrases(names, starts)
            sums = np.append(np.uint64(0), np.cumsum(names * powers.up[: len(names)]))
            names = mix((sums[np.append(begins[1:], len(names))] - sums[begins]) * powers.down[begins])
        starts = np.searchsorted(begins, starts)
        text = np.repeat(np.arange(len(full)), np.diff(np.append(starts, len(begins))))
        least = np.full(len(full) * slots, np.uint64(2**64 - 1))
        np.minimum.at(least, text * slots + (names % np.uint64(slots)).astype(np.int64), names // np.uint64(slots))
        sample = np.where(least == np.uint64(2**64 - 1), 0, np.maximum(mix(least) & np.uint64(0xFFFF), 1))
        rows[full, at : at + slots] = sample.reshape(-1, slots)
        at += slots
    return rows


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """About the share of phrases in common, 0 to 1, for rows of two sets of fingerprints.

    The longest pieces of which both texts have enough decide.  Two empty
    texts are alike, an empty and another one are not.
    """
    result, open_, at = np.where((a == b).all(axis=1), 1.0, 0.0), ~(a == b).all(axis=1), LENGTH
    for slots in reversed(SLOTS):
        x, y = a[:, at - slots : at], b[:, at - slots : at]
        at -= slots
        enough = open_ & (np.minimum((x > 0).sum(axis=1), (y > 0).sum(axis=1)) >= (slots // 4 if at else 1))
        same, either = ((x == y) & (x > 0)).sum(axis=1), ((x > 0) | (y > 0)).sum(axis=1)
        result = np.where(enough, 2 * same / np.maximum(same + either, 1), result)
        open_ &= ~enough
    return result


def as_text(rows: np.ndarray) -> list[str]:
    return [row.astype(">u2").tobytes().hex() for row in rows]


def fingerprints(texts: list[str | None]) -> np.ndarray:
    return np.concatenate([np.zeros((0, LENGTH), np.uint16), *map(fingerprint_texts, chunks(texts))])


def fingerprint_column(text: Column) -> Column:
    """The fingerprint of each text as hexadecimal digits; that of a null text is that of an empty one."""

    @F.pandas_udf("string")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(as_text(fingerprints(batch.tolist())))

    return fingerprint(text)


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 8 << 20) -> DataFrame:
    """How fingerprints stand an edit: every text against itself with its end replaced, and against the next text.

    The last quarter of a text's characters gives way to as many from the
    start of the next document by id (or to all, if it has fewer); the first
    follows the last.  A null text counts as empty.  Documents of equal id
    follow in the order of their text; nothing follows one without an id.
    Returns doc_id, n_chars, edited_text, fingerprint, edited_fingerprint,
    near_edited and near_next.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    known = docs.where("doc_id is not null")
    starts, _ = block_starts(known, "doc_id", "text", block_bytes)
    opening = sorted(tuple(r) for r in known.select(block_column("doc_id", starts).alias("block"), "doc_id").groupBy("block").agg(F.min("doc_id")).collect())
    before = {opens: opening[k - 1][0] for k, (_, opens) in enumerate(opening)}
    columns = "doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

    @F.pandas_udf("array<long>")
    def blocks(ids: pd.Series) -> pd.Series:
        """The block of a document, and, below zero, the last one before that has any if it opens its own."""
        return pd.Series([[b, ~before[i]] if i in before else [b] for b, i in zip(block_of(ids, starts).tolist(), ids.tolist(), strict=True)])

    def compare(block: pa.Table) -> pa.Table:
        block = block.take(pc.sort_indices(block, sort_keys=[("follows", "ascending"), ("doc_id", "ascending"), ("text", "ascending")]))
        n = len(block) - int(pc.sum(block.column("follows")).as_py() or 0)
        texts = block.column("text").slice(0, n + 1).to_pylist()
        return _compared(block.column("doc_id").slice(0, n), texts[:n], (texts + [""])[1 : n + 1])

    def alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            yield from _compared(batch.column("doc_id"), texts, [""] * len(texts)).to_batches()

    placed = known.select("doc_id", "text", F.explode(blocks("doc_id")).alias("block"))
    placed = placed.select("doc_id", "text", F.expr("if(block < 0, ~block, block)").alias("block"), (F.col("block") < 0).cast("int").alias("follows"))
    return placed.groupBy("block").applyInArrow(compare, columns).union(docs.where("doc_id is null").mapInArrow(alone, columns))


def _compared(ids: pa.Array, texts: list[str], following: list[str]) -> pa.Table:
    edited = [t[: len(t) - len(t) // 4] + f[: len(t) // 4] for t, f in zip(texts, following, strict=True)]
    own, changed = fingerprints(texts), fingerprints(edited)
    after = np.concatenate([own[1:], fingerprints(following[-1:])])
    if texts and following[:-1] != texts[1:]:
        after = fingerprints(following)
    return pa.table(
        {
            "doc_id": ids,
            "n_chars": pa.array(map(len, texts), pa.int64()),
            "edited_text": pa.array(edited, pa.string()),
            "fingerprint": as_text(own),
            "edited_fingerprint": as_text(changed),
            "near_edited": likeness(own, changed),
            "near_next": likeness(own, after),
        },
        pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_text", pa.string()), ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]),
    )
