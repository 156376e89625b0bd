"""Blocks of documents that follow one another by id."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def block_starts(docs: DataFrame, id_col: str, text_col: str, block_bytes: int) -> tuple[np.ndarray, int]:
    """Ids at which the blocks after the first start, and the bytes of all texts.

    The ids are quantiles, so blocks hold about as many rows each and about
    ``block_bytes`` of text.  One number for each block reaches the driver.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = -(-size // block_bytes)
    if blocks < 2:
        return np.empty(0, np.int64), size
    cuts = docs.select(F.col(id_col).cast("double").alias("id")).approxQuantile("id", [i / blocks for i in range(1, blocks)], 0.2 / blocks)
    return np.unique(np.array(cuts).astype(np.int64)), size


def block_of(ids: pd.Series, starts: np.ndarray) -> np.ndarray:
    """The block of each id; rows without an id come first."""
    return np.where(ids.isna(), 0, np.searchsorted(starts, ids.fillna(0).astype("int64"), side="right"))


def block_column(id_col: str, starts: np.ndarray) -> Column:
    """The block of each row as a column."""

    @F.pandas_udf("long")
    def block(ids: pd.Series) -> pd.Series:
        return pd.Series(block_of(ids, starts))

    return block(F.col(id_col))
