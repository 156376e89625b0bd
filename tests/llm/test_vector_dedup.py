"""Links between vectors against the cosine of all pairs."""

import numpy as np

from citysnap.llm.links import local_roots
from citysnap.llm.vector_dedup import linked_vectors


def all_pairs(x, label):
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    return list(zip(near.sum(axis=1).tolist(), local_roots(*np.nonzero(near), len(x)).tolist(), strict=True))


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("citysnap.llm.vector_dedup.PER_LIST", 50)
    rng = np.random.default_rng(10)
    centres = rng.normal(size=(60, 16))
    x = np.concatenate([centres[rng.integers(0, 60, 400)] + rng.normal(size=(400, 16)) * rng.choice([0.05, 0.2, 0.35], (400, 1)), np.repeat(centres[:1], 40, axis=0)]).astype(np.float32)
    label = rng.integers(0, 3, len(x))
    docs = spark.createDataFrame([(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, label, strict=True))], "vec_id long, embedding array<float>, label int").repartition(3)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    expected = list(zip(near.sum(axis=1).tolist(), local_roots(*np.nonzero(near), len(x)).tolist(), strict=True))
    for block in (4096, 30):
        monkeypatch.setattr("citysnap.llm.vector_dedup.BLOCK", block)
        found = {r.vec_id: (r.n_links, r.component_id) for r in linked_vectors(docs).collect()}
        same = np.mean([found[i] == e for i, e in enumerate(expected)])
        assert len(found) == len(x) and same > 0.98
        assert sum(n for n, _ in found.values()) >= 0.99 * near.sum()


def test_long_vectors_that_vary_along_few_directions(spark, monkeypatch):
    monkeypatch.setattr("citysnap.llm.vector_dedup.PER_LIST", 50)
    rng = np.random.default_rng(12)
    x = (rng.normal(size=(500, 3)) @ rng.normal(size=(3, 64))).astype(np.float32)
    docs = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in linked_vectors(docs).collect()}
    assert [found[i] for i in range(len(x))] == all_pairs(x, np.ones(len(x)))


def test_vectors_of_several_lengths(spark):
    rows = [(1, [1.0, 0.0, 0.0], 1), (2, [1.0, 0.1, 0.0], 1), (3, [0.0, 0.0, 1.0], 1), (4, [1.0, 0.0], 1), (5, [1.0, 0.0], 1), (6, [1.0, 0.1], 1), (7, [0.0, 1.0], 1), (8, [3.0], 1), (9, [2.0], 1), (10, [-2.0], 1)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert found == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (2, 4), 5: (2, 4), 6: (2, 4), 7: (0, 7), 8: (1, 8), 9: (1, 8), 10: (0, 10)}


def test_odd_rows(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], None), (4, None, 1), (5, [0.0, 0.0], 1), (6, [1.0, None], 1), (7, [float("nan"), 1.0], 1), (8, [float("inf"), 1.0], 1), (9, [], 1), (10, [1.0], 1), (11, [1.0, 0.0], 1), (12, [1.0, 0.0], 2)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert found == {i: (2, 1) if i in (1, 2, 11) else (0, i) for i in range(1, 13)}


def test_no_rows(spark):
    assert linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
