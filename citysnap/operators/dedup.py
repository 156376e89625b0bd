"""Hourly compaction: keep the earliest row per business key and clock hour.

The order that picks the winner is total, so the result does not depend on
input order, and compacting a compacted table changes nothing:

1. earliest ``CreateAt``;
2. smallest ``AREA_CD``, NULL last (an entity listed under two areas in one
   poll keeps the smaller code);
3. optional extra keys (ingest puts stored history before new rows, then
   record position and landing time);
4. the row itself, column by column in table order, NULL first.

Text compares by code point (Spark's binary collation), and NULL key values
form one group, as in SQL ``PARTITION BY``.

``row_number() = 1`` over the window is planned as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so a hot
key (one area holding a large share of rows) reaches its reducer as at most
one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citysnap.feeds import Feed
from citysnap.functions.time import poll_hour

HOUR_COLUMN = "poll_hour"


def winner_order(
    columns: Sequence[str],
    time_col: str = "CreateAt",
    area_col: str | None = "AREA_CD",
    extra: Sequence[Column] = (),
    keys: Sequence[str] = (),
) -> list[Column]:
    """Sort order of the rows of one group; the first row wins.

    Columns already in the order, and the group's own keys (equal within a
    group), are left out of the row-wise tie-break; that does not change
    which row wins.
    """
    order = [F.col(time_col).asc()]
    if area_col is not None:
        order.append(F.col(area_col).asc_nulls_last())
    order.extend(extra)
    skip = {time_col, area_col, *keys}
    order.extend(F.col(c).asc_nulls_first() for c in columns if c not in skip)
    return order


def keep_first_hourly(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    *,
    time_col: str = "CreateAt",
    area_col: str | None = "AREA_CD",
    extra_order: Sequence[Column] = (),
) -> DataFrame:
    """One row per ``keys`` and clock hour of ``time_col``: the first by ``winner_order``.

    ``columns`` are the row's own columns (the final tie-break and the
    output); they default to all columns of ``df`` except helper ones
    starting with ``_`` and the hour column.  The hour column is reused when
    ``df`` already carries it (stored tables), else computed.
    """
    if columns is None:
        columns = [c for c in df.columns if not c.startswith("_") and c != HOUR_COLUMN]
    hour = F.col(HOUR_COLUMN) if HOUR_COLUMN in df.columns else poll_hour(time_col)
    w = Window.partitionBy(*[F.col(k) for k in keys], hour).orderBy(
        *winner_order(columns, time_col, area_col, extra_order, keys)
    )
    return df.withColumn("_seq", F.row_number().over(w)).where(F.col("_seq") == 1).drop("_seq")


def first_areas(df: DataFrame, feed: Feed) -> DataFrame:
    """Key, ``CreateAt`` and ``AREA_CD`` of the rows that ``compact_feed`` keeps, reading no other column.

    The other columns only break ties between rows that are equal in these.
    """
    columns = list(dict.fromkeys((*feed.keys, "CreateAt", "AREA_CD")))
    return keep_first_hourly(df.select(*columns), feed.keys, columns).select(*columns)


def compact_feed(df: DataFrame, feed: Feed) -> DataFrame:
    """``keep_first_hourly`` with the feed's key, returning its fixed columns in order."""
    return keep_first_hourly(df, feed.keys, feed.columns).select(*feed.columns)
