"""First row per key and clock hour as a streaming aggregation, for append-only sinks.

Event time is ``CreateAt``; the watermark trails the greatest ``CreateAt``
seen by ``lateness``.  Each (key, one-hour tumbling window) keeps its
earliest row in the state store with ``min_by``; in append mode a window is
emitted once, after the watermark passes its end, and its state is dropped.
Rows arriving after their window was emitted are dropped by Spark.  This is
the streaming counterpart of ``keep_first_hourly`` for a single key; the
area is the key here, so ties after ``CreateAt`` go to the smallest row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citysnap.feeds import ROAD, Feed


def first_per_window(
    stream: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = ("AREA_CD",),
    time_col: str = "CreateAt",
    lateness: str = "1 hour",
    window: str = "1 hour",
) -> DataFrame:
    """``window_start, window_end`` and the winning row's ``columns`` per key and window."""
    row = F.struct(*[F.col(c) for c in columns])
    order = F.struct(F.col(time_col), *[F.col(c) for c in columns if c != time_col])
    return (
        stream.withWatermark(time_col, lateness)
        .groupBy(*[F.col(k) for k in keys], F.window(time_col, window).alias("_w"))
        .agg(F.min_by(row, order).alias("_first"))
        .select(
            F.col("_w.start").alias("window_start"),
            F.col("_w.end").alias("window_end"),
            *[F.col(f"_first.{c}").alias(c) for c in columns],
        )
    )


def run_first_hourly(
    spark,
    source: str,
    out_path: str,
    checkpoint: str,
    feed: Feed = ROAD,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the stream over everything available at ``source`` and return the sink.

    ``source`` is a folder of Parquet files (or a glob) with the feed's
    columns.  The sink is an append-only Parquet folder; the query's
    progress and state are kept under ``checkpoint``, so a later run picks
    up only new files and keeps open windows.
    """
    reader = spark.readStream.schema(feed.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        first_per_window(reader.parquet(source), feed.columns)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(
        "window_start timestamp, window_end timestamp, " + ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}" for f in feed.schema.fields
        )
    ).parquet(out_path)
