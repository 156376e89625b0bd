"""Near-duplicate embeddings by product quantisation.

Vectors are placed in the inverted list of their nearest coarse centroid,
with the codes of what remains in each subspace.  Every vector searches its
own list and all others that a neighbour within the threshold may lie in:
those whose border is near enough.  Table lookups give the distance to each
code; the error of the code is known, so no vector within the threshold is
passed over.  The exact cosine decides on what is left.

Vectors of each length have lists and codes of their own.  Equal vectors are
compared once.  Long lists are searched in blocks, and tasks return link
counts and a spanning forest, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citysnap.llm.links import components, local_roots
from citysnap.llm.storage import stored

#: Vectors that centroids and codes are learned from, at most; every vector is indexed.
SAMPLE = 20_000
#: Vectors of the sample for each inverted list, lists at most, parts of a vector, and codes for each part.
PER_LIST, LISTS, PARTS, CODES = 600, 1024, 8, 64
#: A list is searched in blocks of about so many vectors.
BLOCK = 4096


class Quantizer:
    """Coarse centroids, and for each part of the residual its codes."""

    def __init__(self, sample: np.ndarray, cosine: float, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        self.far = np.sqrt(2 - 2 * cosine)
        self.centroids = _means(sample, max(1, min(LISTS, len(sample) // PER_LIST)), rng)
        rest = sample - self.centroids[_nearest(sample, self.centroids)]
        self.parts = np.array_split(np.arange(sample.shape[1]), min(PARTS, sample.shape[1]))
        self.codes = [_means(rest[:, p], CODES, rng) for p in self.parts]
        gaps = np.linalg.norm(self.centroids[:, None] - self.centroids, axis=2)
        #: How much a step of the threshold's length can change the difference of the squares of two centroids' distances.
        self.reach = 2 * gaps * self.far

    def coded(self, x: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The codes of vectors in the given lists, and the distance of each from what its codes stand for."""
        rest, error = x - self.centroids[lists], np.zeros(len(x))
        codes = np.empty((len(x), len(self.parts)), np.uint8)
        for k, (part, book) in enumerate(zip(self.parts, self.codes, strict=True)):
            codes[:, k] = _nearest(rest[:, part], book)
            error += ((rest[:, part] - book[codes[:, k]]) ** 2).sum(axis=1)
        return codes, np.sqrt(error)

    def probes(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The list of each vector, and pairs of vector and list to search."""
        squares = _squares(x, self.centroids)
        own = squares.argmin(axis=1)
        return own, *np.nonzero(squares - squares.min(axis=1, keepdims=True) <= self.reach[own] + 1e-9)

    def distances(self, x: np.ndarray, at: int, codes: np.ndarray) -> np.ndarray:
        """From each vector to each code of a list, by one table lookup for each part."""
        rest, total = x - self.centroids[at], np.zeros((len(x), len(codes)))
        for k, (part, book) in enumerate(zip(self.parts, self.codes, strict=True)):
            total += _squares(rest[:, part], book)[:, codes[:, k]]
        return np.sqrt(np.maximum(total, 0))


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x**2).sum(axis=1)[:, None] - 2 * x @ y.T + (y**2).sum(axis=1), 0)


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return _squares(x, centres).argmin(axis=1)


def _means(x: np.ndarray, k: int, rng: np.random.Generator, turns: int = 10) -> np.ndarray:
    """Centres of k-means clusters; at most one for each vector."""
    centres = x[rng.permutation(len(x))[:k]]
    for _ in range(turns):
        near = _nearest(x, centres)
        number = np.bincount(near, minlength=len(centres))[:, None]
        sums = np.stack([np.bincount(near, column, len(centres)) for column in x.T], axis=1)
        centres = np.where(number > 0, sums / np.maximum(number, 1), centres)
    return centres


def linked_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """vec_id, ``n_links`` and ``component_id`` of every row of vectors (vec_id, embedding, label).

    Two vectors are linked when they have the same label and their cosine in
    double precision is at least ``cosine``.  n_links counts the others that a
    vector is linked with, component_id is the smallest vec_id that links
    reach.  Vectors of different lengths are not linked.  A null label or
    vector, and a vector of zeros or with a null or non-finite component has
    no links.
    """
    spark = vectors.sparkSession
    valid = F.expr("label is not null and exists(embedding, x -> x <> 0) and forall(embedding, x -> x is not null and abs(x) < double('infinity'))")
    vectors = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding")).withColumn("valid", F.coalesce(valid, F.lit(False)))
    distinct = vectors.where("valid").groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("n"))
    distinct = stored(distinct.withColumn("length", F.size("embedding")), "vectors")
    lengths = {r.length: r.vectors for r in distinct.groupBy("length").agg(F.count("*").alias("vectors")).collect()}
    quantizers = {}
    for length, number in lengths.items():
        size = -(-SAMPLE * number // sum(lengths.values()))
        sample = distinct.where(F.col("length") == length).orderBy(F.xxhash64("vec_id"), "vec_id").limit(size).select("embedding").collect()
        quantizers[length] = Quantizer(_unit(np.array([r.embedding for r in sample])), cosine)
    shared = spark.sparkContext.broadcast(quantizers)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 2048):
                rows = batch.slice(low, 2048)
                for length in pc.unique(rows.column("length")):
                    alike = rows.filter(pc.equal(rows.column("length"), length))
                    own, row, probe = shared.value[length.as_py()].probes(_unit(_matrix(alike.column("embedding"))))
                    found = alike.take(pa.array(row))
                    yield pa.record_batch([*found.columns, pa.array(probe, pa.int32()), pa.array(own[row] == probe)], names=[*found.schema.names, "list", "own"])

    placed = stored(distinct.mapInArrow(place, "label int, embedding array<double>, vec_id long, n long, length int, list int, own boolean"), "probes")
    blocks = placed.groupBy("label", "length", "list").agg(F.ceil(F.count_if("own") / BLOCK).alias("xs"), F.ceil(F.count("*") / BLOCK).alias("qs")).where("xs > 0")
    placed = placed.join(blocks, ["label", "length", "list"])
    spread = "transform(sequence(0L, {n} - 1), k -> k)"
    within = placed.where("own").withColumn("x", F.expr("pmod(xxhash64(vec_id), xs)")).withColumn("q", F.explode(F.expr(spread.format(n="qs"))))
    asking = placed.withColumn("q", F.expr("pmod(xxhash64(vec_id, 1), qs)")).withColumn("x", F.explode(F.expr(spread.format(n="xs"))))
    keys = ["label", "length", "list", "x", "q"]
    columns = [*keys, "vec_id", "n", "embedding"]

    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        return _searched(shared.value, index, queries, cosine)

    found = stored(within.select(columns).groupBy(keys).cogroup(asking.select(*(F.col(c).alias(c) for c in columns)).groupBy(keys)).applyInArrow(search, "vec_id long, links long, root long"), "vector-links")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    reached = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    named = distinct.join(links, "vec_id", "left").join(reached.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    named = named.select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    alone = vectors.where("not valid").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return vectors.where("valid").join(named, ["label", "embedding"]).select("vec_id", "n_links", "component_id").union(alone)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _searched(quantizers: dict[int, Quantizer], index: pa.Table, queries: pa.Table, cosine: float, at_once: int = 256) -> pa.Table:
    """For every vector of a block of one list and every query: the vectors linked with it here, and the root that they share."""
    ids = [t.column("vec_id").to_numpy() for t in (index, queries)]
    if not len(index) or not len(queries):
        return pa.table({"vec_id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "root": pa.array([], pa.int64())})
    x, q = (_unit(_matrix(t.column("embedding").combine_chunks())) for t in (index, queries))
    quantizer, at = quantizers[x.shape[1]], index.column("list")[0].as_py()
    codes, error = quantizer.coded(x, np.full(len(x), at))
    pairs = []
    for low in range(0, len(q), at_once):
        a, b = np.nonzero(quantizer.distances(q[low : low + at_once], at, codes) <= quantizer.far + error + 1e-6)
        a += low
        other = ids[1][a] != ids[0][b]
        a, b = a[other], b[other]
        for part in range(0, len(a), 1 << 16):
            i, j = a[part : part + (1 << 16)], b[part : part + (1 << 16)]
            near = np.einsum("ij,ij->i", q[i], x[j]) >= cosine
            pairs.append((i[near], j[near]))
    a, b = (np.concatenate(p) for p in zip(*pairs, strict=True)) if pairs else (np.empty(0, np.int64),) * 2
    nodes, node = np.unique(np.concatenate([ids[1][a], ids[0][b]]), return_inverse=True)
    root = local_roots(node[: len(a)], node[len(a) :], len(nodes))
    links = np.bincount(node[: len(a)], index.column("n").to_numpy()[b], len(nodes)) if len(a) else np.empty(0)
    return pa.table({"vec_id": pa.array(nodes, pa.int64()), "links": pa.array(links.astype(np.int64)), "root": pa.array(nodes[root], pa.int64())})
