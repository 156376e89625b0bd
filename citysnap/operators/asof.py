"""As-of join: the last reading at or before each row's time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_last_reading(
    rows: DataFrame, readings: DataFrame, key: str, within: dt.timedelta, time_col: str = "CreateAt", found_at: str = "found_at"
) -> DataFrame:
    """``rows`` with the columns of the newest reading of the same ``key`` that is not later and at most ``within`` older.

    ``found_at`` names the column for the reading's time.  Without such a
    reading, and for rows without a key, all added columns are NULL.  Of
    readings of one key and time, the greatest row counts.

    Only the distinct pairs of key and time are sorted among the readings.
    The answers then join back on both, so a key that holds a large share of
    the rows is one short line of times and not one task full of rows.
    """
    values = [c for c in readings.columns if c not in (key, time_col)]
    asked = rows.select(key, time_col).distinct().withColumn("_asked", F.lit(True))
    given = readings.select(key, time_col, F.lit(False).alias("_asked"), F.struct(F.col(time_col).alias(found_at), *values).alias("_reading"))
    in_order = Window.partitionBy(key).orderBy(time_col, "_asked", "_reading").rowsBetween(Window.unboundedPreceding, 0)
    line = asked.unionByName(given, allowMissingColumns=True).withColumn("_last", F.last("_reading", ignorenulls=True).over(in_order))
    age = F.unix_micros(time_col) - F.unix_micros(f"_last.{found_at}")
    found = line.where(F.col("_asked") & (age <= within // dt.timedelta(microseconds=1))).select(key, time_col, "_last.*")
    return rows.join(found, [key, time_col], "left")
