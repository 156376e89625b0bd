"""Token ids against the public library, and exact round trips."""

import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from citysnap.llm.sentencepiece_codec import Vocabulary, decode_column, default_model, encoded

ODD = ["", " ", "  ", "a", " a  b \n c\t", "ﬁ é é Ａ　x", "a\x00b", "<s> <0x0A>", "a" * 3000, "-" * 500, " " * 50 + "x", " " * 100, " " * 17 + "\U0001f642", "aab" * 300]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(default_model())


def test_equals_the_library(vocabulary):
    rng = random.Random(11)
    texts = ODD + ["".join(rng.choices("abe-= .é\nth on", k=rng.randint(1, 60))) for _ in range(1500)]
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    ids = vocabulary.encode(texts)
    assert [x.tolist() for x in ids] == [library.encode(t) for t in texts]
    assert [vocabulary.decode(x) for x in ids] == texts


def test_columns(spark, vocabulary):
    texts = dict(enumerate([*ODD, None, "a▁b"]))
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, ids int")
    coded = encoded(docs, vocabulary)
    rows = coded.select("*", decode_column(spark, vocabulary, F.col("ids")).alias("back")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id]
        assert r.back == (text and text.replace("▁", " "))
        assert (r.n_tokens, r.restored) == ((None, None) if text is None else (len(r.ids), "▁" not in text))


def test_forgets_words(vocabulary, monkeypatch):
    monkeypatch.setattr("citysnap.llm.sentencepiece_codec.REMEMBERED", 3)
    texts = ["one two three", "four five six seven", "one nine", ""] * 3
    assert [vocabulary.decode(vocabulary.encode([t])[0]) for t in texts] == texts
