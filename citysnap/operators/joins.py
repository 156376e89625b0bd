"""Left outer joins of two snapshots on the area code.

Only the area is in the join key; time is not, so the two sides may come
from different polls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_area(left: DataFrame, right: DataFrame, key: str = "AREA_CD") -> DataFrame:
    """Plain left outer join: AQE broadcasts ``right`` when its measured size allows.

    Use it when ``right`` holds at most one row per area (many-to-one), so
    its size is bounded by the number of areas; skewed left keys are split
    by AQE's skew-join handling.
    """
    return left.join(right, key, "left")


def left_join_area_fanout(left: DataFrame, right: DataFrame, key: str = "AREA_CD") -> DataFrame:
    """Left outer join for a ``left`` with at most one row per area and a many-row ``right``.

    Written as an inner join plus the unmatched left rows.  The inner join
    lets AQE broadcast the small left side (a left outer join can only
    broadcast its right side), so a busy area on the right is never gathered
    in one reducer; the unmatched rows come from an anti join against the
    right side's distinct areas, which is partially aggregated first.
    """
    right_cols = [c for c in right.columns if c != key]
    matched = left.join(right, key, "inner")
    areas = right.select(key).distinct()
    unmatched = left.join(areas, key, "left_anti").select(
        *left.columns,
        *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right_cols],
    )
    return matched.select(*left.columns, *right_cols).unionByName(unmatched)
