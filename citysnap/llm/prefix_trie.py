"""The prefix trie of conversations: one node for each distinct beginning.

Turns are numbered by the 64-bit hash of role and text.  Spark deals the
conversations out by ranges of their turn numbers, so a node's members lie in
one range or in neighbouring ones.  Inside a range, the numbers form padded
matrices that numpy sorts; running ORs of the column changes between rows show
where nodes start, and every depth is summed with ``reduceat``.  Only nodes on
the paths of a range's first and last conversation can go on in another range:
at most two for each depth and range.  Their pieces are recombined at the end.

A conversation is held by one task as its turns' numbers and lengths, about 20
bytes a turn; texts are not.  Equal conversations are ordered by id and spread
over ranges like others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citysnap.llm.storage import stored

#: Columns of a padded matrix; longer conversations are sorted in several steps.
BAND = 16
#: Stands in a matrix where a conversation has ended; sorts before every turn.
ENDED = np.iinfo(np.int64).min

_NODE = "depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string"
_PIECE = _NODE + ", shard int, path binary, parent_path binary, chars long"


def conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, an array of (``turn``, ``role``, ``id``, ``chars``) in order.

    Turns are ordered by number, null first, then by role and content.  A
    null role or text counts as empty.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    number = F.greatest(F.xxhash64(role, text), F.lit(int(ENDED) + 1))
    turn = F.struct("turn", role.alias("role"), number.alias("id"), F.char_length(text).cast("long").alias("chars"))
    return turns.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))


def with_borrowed_openings(convs: DataFrame, every: int = 100, longest: int = 5) -> DataFrame:
    """Conversations whose first turns are those of the one that opens their hundred.

    The first ``h`` turns give way to the first ``h`` (or all) turns of
    conversation ``conv_id - conv_id % every``, with ``h`` from 0 to
    ``longest`` by the CRC-32 of the id.
    """
    opening = convs.where(F.col("conv_id") % every == 0).select(F.col("conv_id").alias("opens"), F.slice("turns", 1, longest).alias("opening"))
    h = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (longest + 1)).cast("int")
    joined = convs.withColumn("h", h).withColumn("opens", F.col("conv_id") - F.col("conv_id") % every).join(opening, "opens", "left")
    own = F.slice("turns", F.col("h") + 1, F.greatest(F.size("turns"), F.lit(1)))
    head = F.coalesce(F.slice("opening", F.lit(1), F.col("h")), F.slice("turns", 1, 0))
    return joined.select("conv_id", F.concat(head, own).alias("turns"))


def _sorted(ids: np.ndarray, start: np.ndarray, size: np.ndarray, conv: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the conversations by their turns, then id; and how many turns each shares with the one before it."""
    order, shared = np.argsort(conv, kind="stable"), np.zeros(len(conv), np.int64)
    live, group, done = np.arange(len(conv)), np.zeros(len(conv), np.int64), 0
    while len(live):
        rows = order[live]
        place = done + np.arange(min(BAND, max(1, int(size[rows].max()) - done)))
        there = place < size[rows, None]
        matrix = np.full(there.shape, ENDED)
        matrix[there] = ids[(start[rows, None] + place)[there]]
        by = np.lexsort((*matrix.T[::-1], group))
        matrix, group, order[live] = matrix[by], group[by], rows[by]
        changed = np.logical_or.accumulate(matrix[1:] != matrix[:-1], axis=1) | (group[1:] != group[:-1])[:, None]
        same = group[1:] == group[:-1]
        alike = np.minimum((~changed).sum(axis=1), np.maximum(0, size[order[live[1:]]] - done))
        shared[live[1:][same]] += alike[same]
        new = np.concatenate([[0], np.cumsum(changed[:, -1])])
        longer = np.zeros(new[-1] + 1, bool)
        longer[new[size[order[live]] > done + BAND]] = True
        keep = longer[new] & (np.bincount(new)[new] > 1)
        live, group, done = live[keep], new[keep], done + BAND
    return order, shared


def _paths(ids: np.ndarray) -> list[bytes]:
    """A name for the beginning of every length, from none of the turns to all."""
    name = hashlib.blake2b(digest_size=16)
    names = [name.digest()]
    for turn in ids.tolist():
        name.update(turn.to_bytes(8, "little", signed=True))
        names.append(name.digest())
    return names


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one range of conversations.

    A node on the path of the first or last conversation is a piece: it has
    a ``path``, and its sums leave out what only the whole node can tell.  A
    whole node below a piece has the piece's name as ``parent_path``.
    """
    table = pa.Table.from_batches([b for b in batches if b.num_rows] or [pa.RecordBatch.from_pylist([], _INPUT)])
    if not table.num_rows:
        return
    table = table.combine_chunks()
    lists, chars = table["ids"].chunk(0), table["chars"].chunk(0).flatten().to_numpy()
    conv, shard = table["conv_id"].to_numpy(), table["shard"][0].as_py()
    size = np.diff(lists.offsets.to_numpy()).astype(np.int64)
    start, ids = np.cumsum(size) - size, lists.flatten().to_numpy()
    order, shared = _sorted(ids, start, size, conv)
    conv, size, start = conv[order], size[order], start[order]
    edge = [_paths(ids[start[i] : start[i] + size[i]]) for i in (0, -1)]

    # Rows that go on to each depth, and where its nodes start among them.
    depths, rows = [], np.arange(len(conv))
    for depth in range(int(size.max()) + 1):
        rows = rows[size[rows] >= depth]
        first = shared[rows] < depth
        first[0] = True
        depths.append((rows, np.flatnonzero(first)))

    # From the deepest up: sums of whole nodes, kept at each node's first row for its parent.
    children, leaves, saved = (np.zeros(len(conv), np.int64) for _ in range(3))
    for depth in range(len(depths) - 1, -1, -1):
        rows, first = depths[depth]
        top, n = rows[first], np.diff(first, append=len(rows))
        smallest = np.minimum.reduceat(conv[rows], first)
        n_children, n_leaves, n_saved = (np.add.reduceat(x[rows], first) for x in (children, leaves, saved))
        length = chars[start[top] + depth - 1] if depth else np.zeros(1, np.int64)
        ended = np.add.reduceat((size[rows] == depth).astype(np.int64), first)

        open_first, open_last = len(edge[0]) > depth, len(edge[1]) > depth
        piece = np.zeros(len(first), bool)
        path = np.full(len(first), None, object)
        if open_last:
            piece[-1], path[-1] = True, edge[1][depth]
        if open_first:
            piece[0], path[0] = True, edge[0][depth]
        whole = ~piece
        n_leaves = n_leaves + (whole & (n_children == 0))
        n_saved = n_saved + np.where(whole, (n - 1) * length, 0)
        for kept, value in ((children, 1), (leaves, n_leaves), (saved, n_saved)):
            kept[rows] = 0
            kept[top] = np.where(whole, value, 0)

        parent = np.full(len(first), -1)
        above = np.full(len(first), None, object)
        if depth:
            upper, starts = depths[depth - 1]
            at = np.searchsorted(upper[starts], top, side="right") - 1
            parent = np.minimum.reduceat(conv[upper], starts)[at]
            if len(edge[1]) >= depth:
                above[at == len(starts) - 1] = edge[1][depth - 1]
            if len(edge[0]) >= depth:
                above[at == 0] = edge[0][depth - 1]
        ends = [",".join(map(str, conv[row : row + k].tolist())) if k else "" for row, k in zip(top.tolist(), ended.tolist())]
        columns = [np.full(len(first), depth), smallest, parent, n, n_children, n_leaves, n_saved]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in columns]
            + [pa.array(ends, pa.string()), pa.array([shard] * len(first), pa.int32()), pa.array(path, pa.binary()), pa.array(above, pa.binary()), pa.array(length, pa.int64())],
            [c.split()[0] for c in _PIECE.split(", ")],
        )


_INPUT = pa.schema([("conv_id", pa.int64()), ("ids", pa.list_(pa.int64())), ("chars", pa.list_(pa.int64())), ("shard", pa.int32())])


def _recombined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole nodes from the summed pieces, deepest first; each adds to the node above it."""
    nodes = {row["path"]: row for batch in batches for row in batch.to_pylist()}
    for node in sorted(nodes.values(), key=lambda node: -node["depth"]):
        node["n_leaves"] += node["n_children"] == 0
        node["saved_tokens"] += (node["n_convs"] - 1) * node["chars"]
        above = nodes.get(node["parent_path"])
        node["parent_conv_id"] = above and above["conv_id"]
        if above:
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
    if nodes:
        yield pa.RecordBatch.from_pylist(list(nodes.values()))


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each path's ends, read range by range, so that no list is held as a whole."""
    path, digest = None, None
    for batch in batches:
        for now, ends in zip(batch["path"], batch["ends"]):
            if now.as_py() != path:
                if path is not None:
                    yield pa.RecordBatch.from_pylist([{"path": path, "ends_sha256": digest.hexdigest()}])
                path, digest, joint = now.as_py(), hashlib.sha256(), b""
            digest.update(joint + ends.as_py().encode())
            joint = b","
    if path is not None:
        yield pa.RecordBatch.from_pylist([{"path": path, "ends_sha256": digest.hexdigest()}])


def prefix_trie(convs: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations (``conv_id``, ``turns``), the empty one included.

    ``conv_id`` is the smallest member and ``parent_conv_id`` that of the
    node above (null for the root); ``n_convs`` members, ``n_children`` and
    ``n_leaves`` below it (a childless node counts itself).  ``saved_tokens``
    sums over the subtree what members share: (members - 1) times the
    characters of a node's last turn.  ``ends_sha256`` is the digest of the
    ids of conversations that end at the node.  No conversations, no nodes.
    """
    rows = convs.select("conv_id", F.col("turns.id").alias("ids"), F.col("turns.chars").alias("chars"))
    dealt = rows.repartitionByRange("ids", "conv_id").withColumn("shard", F.spark_partition_id())
    found = stored(dealt.mapInArrow(_range_nodes, _PIECE), "trie-nodes")

    whole, pieces = found.where("path is null"), found.where("path is not null")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    joined = pieces.groupBy("path", "parent_path", "depth", "chars").agg(F.min("conv_id").alias("conv_id"), *sums)
    # Two nodes for each depth and range at most.
    shape = "path binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
    names = [c.split()[0] for c in shape.split(", ")]

    def recombined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _recombined(batches):
            yield batch.select(names)

    shared = stored(joined.coalesce(1).mapInArrow(recombined, shape), "trie-shared-nodes")
    ends = pieces.where("ends <> ''").select("path", "shard", "ends").repartition("path").sortWithinPartitions("path", "shard")
    digests = ends.mapInArrow(_end_digests, "path binary, ends_sha256 string")

    def digest(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    # Each range looks up its own pieces, so that the root's many children do not meet in one task.
    above = pieces.select("path", "shard").distinct().join(shared.select("path", F.col("conv_id").alias("above")), "path").withColumnRenamed("path", "parent_path")
    below = whole.join(above, ["shard", "parent_path"], "left").withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return below.select(*columns, digest(F.col("ends")).alias("ends_sha256")).union(
        shared.join(digests, "path", "left").select(*columns, F.coalesce("ends_sha256", digest(F.lit(""))).alias("ends_sha256"))
    )
