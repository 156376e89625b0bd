"""Near-duplicate documents by weighted Jaccard similarity of word shingles.

A document is the multiset of its runs of five words.  BagMinHash signatures
find candidates: every shingle runs Poisson processes over the levels of its
count, and the smallest arrival in each of the signature's slots agrees
between two documents with a chance equal to their weighted Jaccard
similarity.  Documents that agree on a whole band of slots fall into one
candidate group; within a group the true multiset overlap decides.

Equal texts are compared once, and candidate groups of any size are split
into blocks that are compared two at a time, so no task holds a whole group.
Tasks return a spanning forest of the links they find, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citysnap.llm.links import components, local_roots
from citysnap.llm.storage import stored
from citysnap.llm.text import chunks, mix, sequence_hashes, shingles, stream, word_hashes

SHINGLE_WORDS = 5
#: A pair of similarity 0.8 agrees on at least one band with a chance of 0.99995.
BANDS, ROWS = 25, 5
SLOTS = BANDS * ROWS
#: Documents of one candidate group that a task compares with as many others.
BLOCK_DOCS = 1000

_STEP = np.uint64(0x9E3779B97F4A7C15)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """``doc_id`` and ``class_id`` of every row, and ``copies``, the rows of the same class.

    Two documents are linked when the weighted Jaccard similarity of their
    five-word shingles is at least ``threshold``; a class is everything that
    links connect, named by its smallest id.  A text of fewer than five words
    is one shingle.  Null texts, texts without a word and documents without
    an id are compared with nothing: their class is their own id.
    """
    seen = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(_signed, "doc_id long, content long, bands array<long>, shingles binary"), "signatures")
    texts = stored(seen.where("content is not null and doc_id is not null").groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")), "texts")
    signed = texts.join(seen.select("content", "doc_id", "bands"), ["content", "doc_id"]).select("content", F.explode("bands").alias("band"))
    buckets = signed.groupBy("band").agg(F.min("content").alias("a"), F.max("content").alias("z")).where("a < z")
    groups = components(signed.join(buckets, "band").select("a", F.col("content").alias("b")))
    sizes = groups.groupBy("component").agg(F.count("*").alias("n_docs")).withColumn("n_blocks", F.ceil(F.col("n_docs") / BLOCK_DOCS))
    blocks = F.expr("transform(sequence(0L, n_blocks - 1), x -> struct(least(x, block) as low, greatest(x, block) as high))")
    members = (
        groups.withColumnRenamed("node", "content")
        .join(sizes, "component")
        .withColumn("block", F.expr("pmod(xxhash64(content), n_blocks)"))
        .join(texts, "content")
        .join(seen.select("content", "doc_id", "shingles"), ["content", "doc_id"])
        .withColumn("task", F.expr("if(n_blocks > 1, component, shiftright(component, 52))"))
        .select("task", "component", "content", "shingles", F.explode(blocks).alias("pair"))
        .select("task", "pair.low", "pair.high", "component", "content", "shingles")
    )
    linked = members.groupBy("task", "low", "high").applyInArrow(lambda t: _linked(t, threshold), "a long, b long")
    classes = components(linked)
    named = texts.join(classes.withColumnRenamed("node", "content"), "content", "left").withColumn("component", F.coalesce("component", "content"))
    names = named.groupBy("component").agg(F.min("doc_id").alias("class_id"), F.sum("n").alias("copies"))
    named = named.join(names, "component").select("content", "class_id", "copies")
    alone = "content is null or doc_id is null"
    return seen.where(f"not ({alone})").select("content", "doc_id").join(named, "content").select("doc_id", "class_id", "copies").union(seen.where(alone).select("doc_id", "doc_id", F.lit(1).cast("long")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """The documents with one of each class left, that of the smallest id.

    Of repeated rows of one id in such a class one stays.  Documents without
    an id all stay.
    """
    gone = near_duplicates(docs, id_col, text_col, threshold).where("copies > 1").groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
    gone = gone.select(F.col("doc_id").alias("_id"), (F.col("doc_id") == F.col("class_id")).alias("_stays"))
    marked = docs.join(gone, F.col(id_col).cast("long") == F.col("_id"), "left")
    others, stays = marked.where("_stays is null"), marked.where("_stays").dropDuplicates(["_id"])
    return others.union(stays).select(*(F.col(f"`{c}`") for c in docs.columns))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: a hash of its words, the bands of its signature, and its shingles for the exact overlap."""
    for batch in batches:
        done = 0
        for chunk in chunks(batch.column(1).to_pylist(), 1 << 21):
            words, counts = word_hashes(chunk)
            doc, shingle, weight = _multisets(*shingles(words, counts, SHINGLE_WORDS))
            bands = _banded(bag_min_hash(doc, shingle, weight, len(chunk)))
            yield pa.record_batch(
                {
                    "doc_id": batch.column(0).slice(done, len(chunk)),
                    "content": pa.array(sequence_hashes(words, counts).view(np.int64), mask=counts == 0),
                    "bands": pa.ListArray.from_arrays(np.arange(len(chunk) + 1, dtype=np.int32) * BANDS, bands.ravel()),
                    "shingles": pa.array(_packed(doc, shingle, weight, len(chunk)), pa.binary()),
                }
            )
            done += len(chunk)


def _multisets(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, shingle and count of each distinct shingle of each document."""
    bits = np.uint64(max(1, int(len(sizes)).bit_length()))
    keys = np.sort(np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes) << (np.uint64(64) - bits) | hashes >> bits)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    shingle = keys[first] << bits >> np.uint64(24)  # the same bits, however many documents a chunk has
    return (keys[first] >> (np.uint64(64) - bits)).astype(np.int64), shingle, np.diff(np.append(first, len(keys)))


def bag_min_hash(doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_docs: int) -> np.ndarray:
    """Signatures of ``n_docs`` multisets given as (document, shingle, count) entries.

    Level n of a shingle exists in documents that have it n times or more.
    Levels are grouped by doubling: one process runs for level 1, one for 2,
    one for 3 and 4, one for 5 to 8 and so on, at a rate in proportion to its
    levels.  Each arrival draws a slot and a level, and counts where the
    document has that level.  Arrivals come in ascending order, so a process
    ends once it has passed the largest value of a full signature.
    """
    signature = np.full((n_docs, SLOTS), np.inf)
    groups = np.where(weight > 1, np.ceil(np.log2(np.maximum(weight, 1))).astype(np.int64), 0) + 1
    entry = np.repeat(np.arange(len(doc)), groups)
    group = np.arange(len(entry)) - np.repeat(np.cumsum(groups) - groups, groups)
    below = np.where(group > 0, 1 << np.maximum(group - 1, 0), 0)
    levels = np.maximum(below, 1)
    seed = mix(shingle[entry] + (group.astype(np.uint64) << np.uint64(56)))
    at, wanted, time, drawn, points = doc[entry], weight[entry] - below, np.zeros(len(entry)), 0, 2
    while len(seed):
        draws = mix(seed[:, None] + np.arange(drawn + 1, drawn + points + 1, dtype=np.uint64) * _STEP)
        gaps = -np.log(((draws >> np.uint64(16)).astype(np.float64) + 0.5) * 2.0**-48)
        times = time[:, None] + np.cumsum(gaps, axis=1) / levels[:, None]
        slots = ((draws & np.uint64(0xFFFF)) * np.uint64(SLOTS) >> np.uint64(16)).astype(np.int64) + at[:, None] * SLOTS
        several = levels > 1
        if several.any():
            level = (mix(draws[several]) >> np.uint64(32)).astype(np.float64) * 2.0**-32 * levels[several, None]
            hit = times.copy()
            hit[several] = np.where(level.astype(np.int64) < wanted[several, None], times[several], np.inf)
        else:
            hit = times
        np.minimum.at(signature.reshape(-1), slots.ravel(), hit.ravel())
        going = times[:, -1] <= signature.max(axis=1)[at]
        seed, at, wanted, levels, time = seed[going], at[going], wanted[going], levels[going], times[going, -1]
        drawn, points = drawn + points, min(2 * points, 32)
    return signature


def _banded(signature: np.ndarray) -> np.ndarray:
    """One hash for each band of a signature's slots."""
    rows = signature.view(np.uint64).reshape(len(signature), BANDS, ROWS)
    return mix((mix(rows) * stream(SLOTS, 3).reshape(BANDS, ROWS)).sum(axis=2, dtype=np.uint64)).view(np.int64)


def _packed(doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_docs: int) -> list[bytes]:
    """The shingles of each document as 32-bit numbers, a repeated one with a number for each time."""
    nth = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
    numbers = (mix(np.repeat(shingle, weight) + (nth.astype(np.uint64) << np.uint64(44))) >> np.uint64(32)).astype(np.uint32)
    ends = np.cumsum(np.bincount(np.repeat(doc, weight), minlength=n_docs))
    return [numbers[a:b].tobytes() for a, b in zip(np.append(0, ends), ends, strict=False)]


def _linked(members: pa.Table, threshold: float) -> pa.Table:
    """Links that connect what the pairs of sufficient similarity connect, within each candidate group of a task."""
    group, content = members.column("component").to_numpy(), members.column("content").to_numpy()
    packed = members.column("shingles")
    order = np.lexsort((content, group))
    links = []
    for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
        root = local_roots(*_similar([np.frombuffer(packed[int(i)].as_buffer(), np.uint32) for i in rows], threshold), len(rows))
        child = np.flatnonzero(root != np.arange(len(rows)))
        links.append((content[rows[child]], content[rows[root[child]]]))
    a, b = (np.concatenate(x) for x in zip(*links, strict=True))
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _similar(sets: list[np.ndarray], threshold: float, columns: int = 2048) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets whose Jaccard similarity is at least the threshold."""
    sizes = np.array([len(x) for x in sets])
    owner, (number, column, shared) = np.repeat(np.arange(len(sets)), sizes), np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = (np.cumsum(shared > 1) - 1)[column] + np.where(shared[column] > 1, 0, len(number) + 1)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int((shared > 1).sum()), columns):
        a, b = np.searchsorted(column, (low, min(low + columns, (shared > 1).sum())))
        has = np.zeros((len(sets), columns), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        overlap += has @ has.T
    return np.nonzero(np.triu(overlap >= threshold * (sizes[:, None] + sizes - overlap) - 1e-4, 1))
