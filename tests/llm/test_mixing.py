"""Quotas, targets and the rows of a mix."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from citysnap.llm.mixing import fitting_order, mixed, planned, split_quotas, targets


def weigh(sources):
    return [(5.0, 2.0, 1.0)[i % 3] for i in range(len(sources))]


def test_targets():
    assert targets([100, 100, 100], [1, 1, 2], 1.5, 2.0).tolist() == [125.0, 125.0, 200.0]
    assert targets([10, 1000], [1, 1], 1.5, 2.0).tolist() == [20.0, 1495.0]
    assert targets([0, 0], [1, 1], 1.5, 2.0).tolist() == [0.0, 0.0]
    assert targets([], [], 1.5, 2.0).tolist() == []


def test_quotas_add_up():
    quotas = np.array([100, 0, 7, 31])
    shares = split_quotas(quotas, 9, np.random.default_rng(1))
    assert shares.shape == (9, 4) and (shares >= 0).all() and (shares.sum(axis=0) == quotas).all()
    assert np.ptp(shares.sum(axis=1)) <= 4


def test_mix(spark):
    rng = random.Random(9)
    rows = [(i, " ".join("w" * rng.randint(1, 80)), rng.choice(["a", "a", "a", "b", "c", None]), 7) for i in range(900)]
    rows += [(1000, None, "a", None), (1001, "", None, None), (1002, "x\x1fy z", "only", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    plan = planned(docs, weigh, shard_words=5000).withColumn("taken", F.col("size") * F.size("shards")).collect()
    assert len(plan) == len(rows) and max(len(r.shards) for r in plan) <= 2
    assert {r.doc_id: r["size"] for r in plan if r.doc_id > 999} == {1000: 0, 1001: 0, 1002: 2}
    for source in {r.source for r in plan}:
        own = [r for r in plan if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(10, 0.01 * own[0].target)
    again = planned(docs.repartition(5), weigh, shard_words=5000).collect()
    assert {r.doc_id: sorted(r.shards) for r in again} == {r.doc_id: sorted(r.shards) for r in plan}
    drawn = mixed(docs, weigh, shard_words=5000)
    assert drawn.columns == ["doc_id", "text", "source"] + ["size"]
    assert Counter(r.doc_id for r in drawn.collect()) == Counter({r.doc_id: len(r.shards) for r in plan if r.shards})


def test_long_texts_leave_room_for_all_that_fits(spark):
    """One text holds half of each source's words; whatever still fits beside or without it is taken."""
    rng = random.Random(11)
    rows = []
    for source in "abcdefghijkl":
        short = [rng.randint(20, 400) for _ in range(9)]
        rows += [(len(rows) + i, "w " * n, source) for i, n in enumerate([*short, sum(short) + 50])]
    plan = planned(spark.createDataFrame(rows, "doc_id long, text string, source string"), lambda sources: [1.0] * len(sources), share=0.55).collect()
    for source in {r.source for r in plan}:
        own = [r for r in plan if r.source == source]
        left = own[0].target - sum(r["size"] * len(r.shards) for r in own)
        passes = own[0].target // own[0].source_size
        assert 0 <= left < min(r["size"] for r in own if len(r.shards) == passes), source


def test_order_that_fills_the_room():
    sizes = np.array([2770, 611, 402, 388, 290, 276, 214, 160, 101, 63, 0, 0])
    for seed in range(20):
        order = np.random.default_rng(seed).permutation(len(sizes))
        left = 2865.0
        for block in fitting_order(sizes, order, left):
            left -= sizes[block] if sizes[block] <= left else 0
        assert 0 <= left <= 32
        assert sorted(fitting_order(sizes * 10**9, order, 2865e9)) == list(range(len(sizes)))
    assert fitting_order(np.array([10, 10]), np.array([1, 0]), 20.0) == [1, 0]
    assert fitting_order(np.array([30, 40]), np.array([1, 0]), 20.0) == [1, 0]


def test_sources_of_few_texts_come_near_their_target(spark):
    rng = random.Random(12)
    rows = [(i, "w " * int(40 * 1.6 ** rng.uniform(0, 8)), f"s{i % 8}") for i in range(96)]
    plan = planned(spark.createDataFrame(rows, "doc_id long, text string, source string"), lambda sources: [1.0] * len(sources), share=0.6).collect()
    for source in {r.source for r in plan}:
        own = [r for r in plan if r.source == source]
        assert 0 <= own[0].target - sum(r["size"] * len(r.shards) for r in own) <= 0.03 * own[0].target, source


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert planned(empty, weigh).count() == 0 and mixed(empty, weigh).count() == 0
