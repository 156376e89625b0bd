"""Held-out accuracy of the quality and language models on texts made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from citysnap.llm.labelled import in_fold, labelled_texts
from citysnap.llm.language_id import LanguageModel, language_column
from citysnap.llm.quality import fit_quality, quality_column
from citysnap.llm.text import Joined


def prose(rng, letters, n=60):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def test_quality(spark):
    rng = random.Random(5)
    good = [(prose(rng, "abcdeorst"), 1) for _ in range(150)]
    junk = [(prose(rng, "abcdeorst").replace(" ", rng.choice(["### ", " | ", "!! "])), 0) for _ in range(60)]
    junk += [(" ".join(w for w in prose(rng, "abcdeorst", 8).split() for _ in range(12)), 0) for _ in range(40)]
    rows = rng.sample(good + junk, 250)
    model = fit_quality(rows[:200], steps=400)
    docs = spark.createDataFrame([(*r, "x") for r in rows[200:]] + [("", None, None), (None, None, None)], "text string, label int, score string")
    found = docs.select("label", quality_column(spark, model, F.col("text")).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in found)
    assert sum((r.s >= 0.5) == r.label for r in found if r.label is not None) >= 48


def test_runs_of_characters():
    texts = ["abcd ef", "", "가나다라 é\U0001f600x abc", "나다라"]
    joined, whole = Joined([t.encode() for t in texts]), "\n".join(texts) + "\n"
    for size in (3, 4):
        hashes, counts, places = joined.grams(size)
        runs = [whole[i : i + size] for i in range(len(whole) - size + 1)]
        assert len(set(zip(runs, hashes.tolist(), strict=True))) == len(set(runs)) == len(set(hashes.tolist()))
        assert counts[:-size].tolist() == [not any(c.isspace() for c in r[1:-1]) for r in runs[:-size]]
        assert np.searchsorted(places, joined.bounds)[:4].tolist() == [0, 8, 9, 22]


def test_quality_with_one_label():
    assert fit_quality([("a b", 1)]).score([b"c"])[0] > 0.9
    assert 0 <= fit_quality([]).score([b""])[0] <= 1


def test_language(spark):
    rng = random.Random(6)
    rows = [(prose(rng, letters, rng.randint(3, 50)), language) for letters, language in (("aeioumnrs", "xa"), ("aeiouktwz", "xb"), ("аеиокст", "xc")) for _ in range(80)]
    rng.shuffle(rows)
    model = LanguageModel(rows[:180])
    docs = spark.createDataFrame(rows[180:] + [(None, "und"), ("", "und"), ("12 + 3 = !", "und")], "text string, lang string")
    found = docs.select("lang", language_column(spark, model, F.col("text")).alias("p")).select("lang", "p.*").collect()
    assert all(r.lang_pred == "und" and r.score == 0 for r in found if r.lang == "und")
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found)


def test_language_without_training():
    assert LanguageModel([]).predict("word") == ("und", 0.0)


def test_labelled_texts(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "d"), (None, "e")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, None), (3, 1), (4, 0), (None, 1)], "doc_id long, label int")
    assert labelled_texts(docs, labels, 10) == [("a", 1), ("d", 0)]
    assert len(labelled_texts(docs, labels, 1)) <= 1
    assert [r.f for r in spark.createDataFrame([(7,), (None,)], "doc_id long").select(in_fold("doc_id", 1, 0).alias("f")).collect()] == [True, False]


def test_text_without_a_letter_has_no_language(spark):
    model = LanguageModel([("some words here", "xa"), ("some words there", "xa")])
    docs = spark.createDataFrame([("½ + ²",), ("①_3",), ("",), (None,), ("½ words",)], "text string")
    assert [r.p.lang_pred for r in docs.select(language_column(spark, model, F.col("text")).alias("p")).collect()] == ["und"] * 4 + ["xa"]
