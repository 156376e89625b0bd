"""Bounded samples of labelled documents for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id's decimal text leaves ``fold`` when divided by ``folds``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, max_docs: int) -> list[tuple[str, object]]:
    """At most ``max_docs`` pairs of text and label, the same in every run.

    ``docs`` has doc_id and text, ``labels`` has doc_id and label.  Rows with a
    null in either are left out; of several labels of a document the largest
    counts.  The sample takes the ids of smallest hash, so that only its own
    texts reach the driver.
    """
    chosen = labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    rows = docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").collect()
    return [(r.text, r.label) for r in sorted(rows)]
