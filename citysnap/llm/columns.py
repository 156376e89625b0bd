"""Input columns that are named like a column which an operator adds."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Begins the name of a column while it is set aside.
ASIDE = "_own_"


def set_aside(docs: DataFrame, added: Iterable[str]) -> tuple[DataFrame, dict[str, Column]]:
    """The documents with such columns renamed, and by its first name each column as it was."""
    taken = {name.lower() for name in added}
    names = {c: ASIDE + c if c.lower() in taken else c for c in docs.columns}
    return docs.withColumnsRenamed(names), {c: F.col(f"`{now}`").alias(c) for c, now in names.items()}
