"""Fingerprints of shifted, edited and odd texts."""

import random

import numpy as np

from citysnap.llm.fingerprints import as_text, edited_fingerprints, fingerprints, likeness


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghilmnoprstuv", k=rng.randint(1, 9))) for _ in range(n))


def test_shared_passages_share_names():
    rng = random.Random(7)
    texts = [prose(rng, 300) for _ in range(40)]
    own = fingerprints(texts)
    assert likeness(own, fingerprints(["something before " + t for t in texts])).min() > 0.85
    assert likeness(own[:-1], own[1:]).max() < 0.3
    assert (fingerprints(texts[3:4]) == own[3]).all()


def test_equal_texts_have_equal_fingerprints_among_any_neighbours():
    odd = [None, "", "a", "aa", "a" * 5000, "\n\n", " x", "é" * 7, "ab" * 900, "\0\0"]
    together = as_text(fingerprints(odd + odd[::-1]))
    assert together == [as_text(fingerprints([t]))[0] for t in odd + odd[::-1]]
    assert likeness(fingerprints(["", "a"]), fingerprints([None, ""])).tolist() == [1.0, 0.0]


def test_edited_copies(spark):
    rng = random.Random(8)
    rows = [(i * 3, prose(rng, rng.randint(0, 60)) + rng.choice(["", "é\U0001f600"])) for i in range(50)] + [(200, None), (201, "abcd" * 30), (202, ""), (None, "no id at all")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    texts = [t or "" for i, t in rows if i is not None]
    expected = {}
    for (i, _), text, following in zip(rows, texts, texts[1:] + texts[:1], strict=False):
        expected[i] = text[: len(text) - len(text) // 4] + following[: len(text) // 4]
    expected[None] = "no id at "
    for block_bytes in (1 << 20, 700):
        found = {r.doc_id: r for r in edited_fingerprints(docs, block_bytes=block_bytes).collect()}
        assert {i: r.edited_text for i, r in found.items()} == expected
    assert np.median([r.near_edited for r in found.values()]) > 0.6 > 0.2 > np.median([r.near_next for r in found.values()])


def test_next_text_across_blocks(spark):
    """Ids that a double cannot hold, and texts larger than a block."""
    rng = random.Random(13)
    for ids in ([2**60 + 7 * i for i in range(40)], [5], [-3, 4, 9]):
        texts = [prose(rng, 60) for _ in ids]
        expected = {i: t[: len(t) - len(t) // 4] + f[: len(t) // 4] for i, t, f in zip(ids, texts, texts[1:] + texts[:1], strict=True)}
        docs = spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string")
        assert {r.doc_id: r.edited_text for r in edited_fingerprints(docs, block_bytes=200 if len(ids) < 9 else 2000).collect()} == expected


def test_no_rows(spark):
    assert edited_fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0
