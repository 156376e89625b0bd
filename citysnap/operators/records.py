"""Feed records to history rows.

A section's records arrive parsed and flattened, as text (see
``citysnap.operators.envelope``).  ``feed_rows`` explodes them with their
position and stamps ``AREA_CD`` and ``CreateAt`` from the response, over any
value the record carries itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citysnap.feeds import Feed
from citysnap.operators.dedup import keep_first_hourly
from citysnap.operators.envelope import records_column

NEW_ROW_EXTRAS = ("_pos", "landed_at")


def feed_rows(land: DataFrame, feed: Feed) -> DataFrame:
    """New rows of one feed: its fixed columns plus ``_pos`` and ``landed_at``."""
    exploded = land.select(
        "AREA_CD",
        "CreateAt",
        "landed_at",
        F.posexplode(F.col(records_column(feed.section))).alias("_pos", "_rec"),
    )
    cols = []
    for c in feed.columns:
        if c in ("AREA_CD", "CreateAt"):
            cols.append(F.col(c))
            continue
        cols.append(F.col("_rec").getField(c).alias(c))
    return exploded.select(*cols, "_pos", "landed_at")


def merge_history(history: DataFrame, new: DataFrame, feed: Feed) -> DataFrame:
    """Compaction of stored history plus new rows, per key and clock hour.

    The winner is the earliest ``CreateAt``, then the smallest ``AREA_CD``,
    then stored history before new rows, then the earlier record position
    and landing, then the smallest row.  History has no position, so it is
    given NULLs; it always sorts before new rows on the flag first.
    """
    old = history.select(
        *feed.columns,
        F.lit(0).alias("_new"),
        F.lit(None).cast("int").alias("_pos"),
        F.lit(None).cast("timestamp").alias("landed_at"),
    )
    fresh = new.select(*feed.columns, F.lit(1).alias("_new"), "_pos", "landed_at")
    extra = [F.col("_new").asc(), F.col("_pos").asc(), F.col("landed_at").asc()]
    merged = keep_first_hourly(
        old.unionByName(fresh), feed.keys, feed.columns, extra_order=extra
    )
    return merged.select(*feed.columns)
