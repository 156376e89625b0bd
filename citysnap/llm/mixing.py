"""A training mix that draws each source's words up to a target.

Every source is cut into the same number of blocks by a hash of its rows.  A
target turns into whole block draws, one for each pass over the source.  In
the last pass, blocks that are larger than what is left of the target are
skipped, and parts of them fill the rest.  Where a source has few texts and
this would miss its target, the blocks that add up nearest to it come first.
A splitting tree hands the draws to the
output shards: at each node the block quotas of all sources are divided by a
multivariate hypergeometric draw, so every shard is a fair sample of the mix
and the quotas still add up exactly.  Shards then take disjoint runs of each
source's permuted blocks and order their rows at random.

The driver sees sums per source and block and the parts taken, never documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citysnap.llm.columns import ASIDE, set_aside

#: Blocks of a source, and parts of a block that is taken in part.
BLOCKS, PARTS = 64, 64
WORD = r"[^\x20\x09-\x0D]+"
_PLAN = "source string, block int, source_size long, target double, shards array<int>, parts array<int>, part_shard int"
#: Columns that a plan adds.
ADDED = ("size", "source_size", "target", "shards")


def targets(sizes: list[int], weights: list[float], share: float, most: float) -> np.ndarray:
    """Words to take from each source: ``share`` of all, by weight, and at most ``most`` times its size.

    What a source cannot take goes to the others by weight, until none is above its limit.
    """
    size, weight = np.array(sizes, np.float64), np.array(weights, np.float64)
    target, open_ = most * size, np.ones(len(size), bool)
    while open_.any():
        each = (share * size.sum() - target[~open_].sum()) * weight / max(weight[open_].sum(), 1e-300)
        above = open_ & (each > most * size)
        if not above.any():
            return np.where(open_, np.maximum(each, 0), target)
        open_ &= ~above
    return target


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """A row of block quotas for each shard; the columns add up to ``quotas``."""
    if shards == 1:
        return quotas[None]
    left = shards // 2
    half = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(half, left, rng), split_quotas(quotas - half, shards - left, rng)])


def fitting_order(sizes: np.ndarray, order: np.ndarray, room: float, miss: float = 0.01, steps: int = 1 << 14) -> list[int]:
    """The order in which blocks are drawn while they fit into ``room``.

    It is the given one, unless that leaves more than the share ``miss`` of
    the room empty.  Then the blocks whose sizes fill the room best come
    first, found over all subsets with the room cut into ``steps``.
    """
    left = room
    for block in order:
        left -= sizes[block] if sizes[block] <= left else 0
    if left <= miss * room:
        return list(order)
    unit = max(1.0, room / steps)
    cost = np.ceil(sizes / unit).astype(np.int64)
    reached = np.zeros((len(order) + 1, int(room / unit) + 1), bool)
    reached[0, 0] = True
    for k, block in enumerate(order):
        reached[k + 1] = reached[k]
        if cost[block] < reached.shape[1]:
            reached[k + 1, cost[block] :] |= reached[k, : reached.shape[1] - cost[block]]
    full, first = int(np.flatnonzero(reached[-1])[-1]), set()
    for k in range(len(order) - 1, -1, -1):
        if not reached[k, full]:
            first.add(order[k])
            full -= cost[order[k]]
    return sorted(order, key=lambda block: block not in first)


def planned(docs: DataFrame, weigh: Callable[[list[str | None]], list[float]], source_col: str = "source", text_col: str = "text", share: float = 1.5, most: float = 2.0, shard_words: int = 4_000_000, seed: int = 1) -> DataFrame:
    """The documents with ``size``, ``source_size``, ``target`` and ``shards``, the output shards that take each.

    ``weigh`` gives the weights of the sources, which it gets in the order of
    their code points, null last.  Sizes count words; a null text has none.
    A document is taken whole, at most ceil(``most``) times.  The same rows
    give the same mix in every run, whatever their order.  Input columns
    named like an added one are replaced.
    """
    docs = docs.drop(*ADDED)
    place = F.xxhash64(*(F.col(f"`{c}`") for c in docs.columns if not c.startswith(ASIDE)))
    docs = docs.withColumn("size", F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")).withColumn("_place", place)
    docs = docs.withColumn("_block", F.expr(f"int(pmod(_place, {BLOCKS}))")).withColumn("_part", F.expr(f"int(pmod(shiftright(_place, 20), {PARTS}))"))
    plan = _plan(docs, source_col, weigh, share, most, shard_words, np.random.default_rng(seed))
    plan = docs.sparkSession.createDataFrame(plan, _PLAN).select(F.col("source").alias("_key"), F.col("block").alias("_at"), "source_size", "target", "shards", "parts", "part_shard")
    joined = docs.join(plan, F.col(source_col).cast("string").eqNullSafe(F.col("_key")) & (F.col("_block") == F.col("_at")))
    part = F.expr("if(array_contains(parts, _part), array(part_shard), cast(array() as array<int>))")
    return joined.withColumn("shards", F.concat("shards", part)).drop("_key", "_at", "_block", "_part", "_place", "parts", "part_shard")


def mixed(docs: DataFrame, weigh: Callable[[list[str | None]], list[float]], **options) -> DataFrame:
    """The mix itself: each document once for every time it is taken, shard by shard in random order."""
    docs, own = set_aside(docs, ADDED)
    taken = planned(docs, weigh, **options).select(*own.values(), F.posexplode("shards").alias("_copy", "_shard"))
    names = [F.col(f"`{c}`") for c in own]
    order = F.xxhash64("_shard", "_copy", *names)
    return taken.repartition("_shard").withColumn("_order", order).sortWithinPartitions("_shard", "_order").select(*names)


def _sums(docs: DataFrame, keys: list[Column]) -> list:
    return docs.groupBy(*keys).agg(F.sum("size").alias("size")).collect()


def _plan(docs: DataFrame, source_col: str, weigh: Callable, share: float, most: float, shard_words: int, rng: np.random.Generator) -> list[tuple]:
    source = F.col(source_col).cast("string").alias("source")
    blocks: dict[str | None, np.ndarray] = defaultdict(lambda: np.zeros(BLOCKS, np.int64))
    for row in _sums(docs, [source, F.col("_block").alias("block")]):
        blocks[row.source][row.block] = row.size
    names = sorted(blocks, key=lambda s: (s is None, s or ""))
    sizes = [int(blocks[s].sum()) for s in names]
    wanted = targets(sizes, weigh(names), share, most)

    draws, skipped = [], []
    for name, size, target in zip(names, sizes, wanted, strict=True):
        passes = int(target // size) if size else 0
        order = [b for _ in range(passes) for b in rng.permutation(BLOCKS)]
        left, large = target - passes * size, []
        turns = rng.permutation(BLOCKS) if left >= 1 or not passes else []
        for block in fitting_order(blocks[name], turns, left) if left >= 1 else turns:
            if blocks[name][block] > left:
                large.append(int(block))
            else:
                left -= blocks[name][block]
                order.append(block)
        skipped += [(name, block, turn, float(left)) for turn, block in enumerate(large) if left >= 1]
        draws.append(order)
    parts = _parts(docs, source_col, skipped)
    filled = {name for name, _ in parts}

    quotas = np.array([len(order) + (name in filled) for name, order in zip(names, draws, strict=True)], np.int64)
    shards = max(1, min(int(quotas.sum()), -(-int(wanted.sum()) // shard_words)))
    by_shard = split_quotas(quotas, shards, rng) if len(names) else np.zeros((1, 0), np.int64)
    rows = []
    for k, (name, order) in enumerate(zip(names, draws, strict=True)):
        shard_of = np.repeat(np.arange(shards), by_shard[:, k]).tolist()
        taken: dict[int, list[int]] = defaultdict(list)
        for block, shard in zip(order, shard_of, strict=False):
            taken[int(block)].append(shard)
        for block in range(BLOCKS):
            some = parts.get((name, block), [])
            rows.append((name, block, sizes[k], float(wanted[k]), taken[block], some, shard_of[-1] if some else None))
    return rows


def _parts(docs: DataFrame, source_col: str, skipped: list[tuple[str | None, int, int, float]]) -> dict[tuple[str | None, int], list[int]]:
    """Parts to take of each source's skipped blocks, given as source, block, turn and the rest of the target.

    The blocks have their turns, and in each the largest parts come first.  In
    the end no part that is left out would fit.
    """
    if not skipped:
        return {}
    chosen = docs.sparkSession.createDataFrame(skipped, "_key string, _at int, turn int, rest double")
    within = docs.join(F.broadcast(chosen), F.col(source_col).cast("string").eqNullSafe(F.col("_key")) & (F.col("_block") == F.col("_at")))
    sums = within.groupBy(F.col("_key").alias("source"), F.col("_at").alias("block"), "turn", "rest", F.col("_part").alias("part")).agg(F.sum("size").alias("size"))

    def fill(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values(["turn", "size", "part"], ascending=[True, False, True])
        left, fits = parts["rest"].iloc[0], np.zeros(len(parts), bool)
        for i, size in enumerate(parts["size"]):
            fits[i] = size <= left
            left -= size * fits[i]
        return parts.loc[fits, ["source", "block", "part"]]

    result: dict[tuple[str | None, int], list[int]] = defaultdict(list)
    for row in sorted(sums.groupBy("source").applyInPandas(fill, "source string, block int, part int").collect(), key=lambda r: r.part):
        result[row.source, row.block].append(row.part)
    return result
