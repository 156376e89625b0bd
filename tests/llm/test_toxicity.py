"""Terms, spelling mistakes and context on sentences made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from citysnap.llm.toxicity import Lexicon, ToxicityModel, toxicity_column


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.fixture(scope="module")
def model():
    rng = random.Random(4)
    plain = ["".join(rng.choices("abcdeimnorst", k=rng.randint(2, 8))) for _ in range(400)]
    sample = []
    for i in range(600):
        words = rng.choices(plain, k=40)
        if i % 6 == 0:
            for term in ("zweebag", "quorfle", "vexxo" + "".join(rng.choices("abdeg", k=3))):
                words.insert(rng.randint(0, len(words)), term)
        sample.append((" ".join(words), int(i % 6 == 0)))
    return ToxicityModel(sample)


def test_matching_equals_edit_distance():
    rng = random.Random(3)
    terms = ["idiots", "loser", "trashy", "abcab", "bcaba"]
    lexicon = Lexicon(dict.fromkeys(terms, False))
    for _ in range(3000):
        word = list(rng.choice(terms))
        for _ in range(rng.randint(0, 3)):
            k = rng.randrange(len(word) + 1)
            word[k : k + rng.randint(0, 1)] = rng.choices("abcstir", k=rng.randint(0, 1))
        word = "".join(word)
        least = min(edits(word, t) for t in terms)
        match = lexicon.match(word)
        assert (match[1] if match else 2) == min(least, 2), word


def test_learns_words_and_stems(model):
    assert {"zweebag", "quorfle"} <= {t for t, is_open in model.lexicon.ends.values() if not is_open}
    assert ("vexxo", True) in model.lexicon.ends.values()


def test_scores(model):
    for text in ("you zweebag", "such a zwebag!", "a vexxogeb here", "zweebag " * 1000):
        assert model.score(text) >= 0.7, text
    for text in (None, "", "  \n", "the word \"zweebag\" is listed", "plain words only"):
        assert model.score(text) < 0.7, text


def test_column(spark, model):
    docs = spark.createDataFrame([("you zweebag", 5), (None, None)], "text string, score int")
    assert [r.s >= 0.7 for r in docs.select(toxicity_column(spark, model, F.col("text")).alias("s")).collect()] == [True, False]


def test_no_training_rows():
    assert ToxicityModel([]).score("anything") < 0.1
