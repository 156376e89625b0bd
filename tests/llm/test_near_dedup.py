"""Near-duplicate classes against the similarity of all pairs."""

import random
from collections import Counter

from citysnap.llm.near_dedup import drop_near_duplicates, near_duplicates


def bag(text):
    words = text.split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def brute(rows, threshold=0.8):
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    bags = [(i, bag(t)) for i, t in rows]
    for k, (i, a) in enumerate(bags):
        for j, b in bags[:k]:
            if sum((a & b).values()) >= threshold * sum((a | b).values()):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: find(i) for i, _ in rows}


def varied(rng, words, edits):
    words = list(words)
    for i in rng.sample(range(len(words)), edits):
        words[i] = f"new{rng.random()}"
    return " ".join(words)


def test_equals_all_pairs(spark, monkeypatch):
    rng = random.Random(2)
    rows = []
    for group in range(12):
        words = [f"g{group}_{rng.randint(0, 60)}" for _ in range(rng.randint(20, 200))]
        rows += [varied(rng, words, e) for e in (0, 0, 1, 1, 2, 3, 5) for _ in range(1 + 3 * (group == 0))]
    rows += ["a b", "a  b", "a b c", "same " * 50, "same " * 58, "same " * 90]
    rows = list(enumerate(rows))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    expected = brute(rows)
    assert {r.doc_id: r.class_id for r in near_duplicates(docs).collect()} == expected
    monkeypatch.setattr("citysnap.llm.near_dedup.BLOCK_DOCS", 3)
    assert {r.doc_id: r.class_id for r in near_duplicates(docs).collect()} == expected
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == sorted(set(expected.values()))


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "", None), (4, "one two", None), (4, "one two", None), (9, "one two", "y"), (None, "one two", "z"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id string")
    assert sorted(((r.doc_id, r.class_id) for r in near_duplicates(docs).collect()), key=str) == sorted([(1, 1), (2, 2), (3, 3), (4, 4), (4, 4), (9, 4), (None, None), (None, None)], key=str)
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id for r in left.collect()), key=str) == sorted([1, 2, 3, 4, None, None], key=str)


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
