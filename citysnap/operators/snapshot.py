"""Current state: the rows of the newest poll.

``latest`` keeps every row at the greatest ``CreateAt`` of the whole table,
after dropping rows without an area; an empty table gives no rows.  The
maximum is a scalar subquery, so the filter stays narrow: no row is shuffled
to find the newest poll.

``latest_per_area`` keeps, for each area, the rows at that area's own
greatest ``CreateAt``.  The per-area maxima are a partially aggregated
``groupBy`` (at most one row per area) joined back on area *and* time, so a
busy area's rows spread over many reducers instead of one window partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citysnap.functions.time import poll_hour


def with_area(df: DataFrame, area_col: str = "AREA_CD") -> DataFrame:
    """Rows that name an area."""
    return df.where(F.col(area_col).isNotNull())


def latest(df: DataFrame, time_col: str = "CreateAt", area_col: str = "AREA_CD") -> DataFrame:
    v = with_area(df, area_col)
    newest = v.select(F.max(time_col)).scalar()
    return v.where(F.col(time_col) == newest)


def latest_per_area(
    df: DataFrame, time_col: str = "CreateAt", area_col: str = "AREA_CD"
) -> DataFrame:
    v = with_area(df, area_col)
    newest = v.groupBy(area_col).agg(F.max(time_col).alias(time_col))
    return v.join(newest, [area_col, time_col], "left_semi")


def latest_by_hour(
    history: DataFrame,
    compact: Callable[[DataFrame], DataFrame],
    time_col: str = "CreateAt",
    area_col: str = "AREA_CD",
    area_is_key: bool = False,
) -> DataFrame:
    """``latest(compact(history))``, compacting only the newest hours.

    Compaction never lets rows of different clock hours affect each
    other, so the newest poll of the compacted table lies in the newest
    hour that still has a row with an area after compaction.  Hours are
    tried from the newest down (normally only the first): finding each is
    one aggregate over two columns, and only that hour's rows are
    compacted, with a time-range filter the Parquet scan can push down.

    With ``area_is_key`` (the area is the whole business key) every group
    holding a row with an area keeps one, so the newest such hour is
    always the answer and no check is run.
    """
    hour = poll_hour(time_col)
    with_area_rows = history.where(F.col(area_col).isNotNull())
    upper = None
    while True:
        candidates = with_area_rows if upper is None else with_area_rows.where(hour < F.lit(upper))
        newest = candidates.select(F.max(hour)).first()[0]
        if newest is None:
            return latest(compact(history.where(F.lit(False))), time_col, area_col)
        start = F.timestamp_seconds(F.lit(newest * 3600))
        end = F.timestamp_seconds(F.lit((newest + 1) * 3600))
        part = history.where((F.col(time_col) >= start) & (F.col(time_col) < end))
        snap = latest(compact(part), time_col, area_col)
        if area_is_key or snap.limit(1).count():
            return snap
        upper = newest
