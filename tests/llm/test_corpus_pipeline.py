"""Every stage of the corpus pipeline on odd rows and on an empty table; all texts are made up for the test."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, n_words string, score string, kept_text string, shards string, size string, class_id string"
EXTRA = ("w", "s", "k", "h", "z", "c")


def documents():
    rng = random.Random(12)

    def prose(n):
        return " ".join("".join(rng.choices("abcdeorst", k=rng.randint(2, 8))) for _ in range(n))

    passage, copied = prose(30), prose(80)
    texts = [prose(rng.randint(20, 90)) for _ in range(40)] + [copied, copied, copied + " end"]
    texts += [f"{prose(30)} {passage} {prose(30)}" for _ in range(3)] + [None, "", " \n ", "one", "word " * 20_000]
    rows = [(i, t, None if i % 9 == 0 else "xa", rng.choice(["a", "b", None]), None if t is None else len(t), *EXTRA) for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, "no id", None, None, None, *EXTRA), (None, None, None, None, None, *[None] * 6)]


@pytest.fixture(scope="module", params=["odd", "empty"])
def folder(request, spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / request.param)
    rows = documents() if request.param == "odd" else []
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, 0) for i, *_ in rows if i is not None and i < 40] + [(46, None, None), (None, 1, 1)][: len(rows)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    given, found = docs.collect(), stage(spark, docs, folder)
    rows = found.collect()
    if name == "token_ids":
        assert len(rows) == len(given) and all(r.restored in (True, None) for r in rows)
        return
    assert found.columns == docs.columns
    assert all(tuple(r)[5:] in (EXTRA, (None,) * 6) for r in rows)
    if name != "repeated_passages":
        assert set(rows) <= set(given)
    if name == "repeated_passages":
        assert len(rows) == len(given)
    if name == "near_duplicates" and given:
        assert {40, 43, 44, 45} <= {r.doc_id for r in rows} and not {41, 42} & {r.doc_id for r in rows}


def test_whole_run(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert bool(rows) == folder.endswith("odd") and all(r.restored in (True, None) for r in rows)
