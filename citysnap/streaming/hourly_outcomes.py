"""First response per area and hour of a live stream, with an account of all others.

An hour of an area stays open until a response of the same area has landed
that was polled two hours or more after the hour's start.  Then its earliest
response is kept and the others are beaten.  Whatever lands for it later is
late and goes to a table of its own, so nothing is lost silently.  Other
areas never matter, nor does the way the stream is cut into batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from citysnap.operators.envelope import RESPONSE_ID, landed, only_ok
from citysnap.streaming.ingest import RESPONSE_SCHEMA

HOUR = 3_600_000_000  # microseconds
_OUTCOMES = "AREA_CD string, created long, landed long, outcome string"
_STATE = "newest long, created array<long>, landed array<long>"


def settle(newest: int | None, waiting: list[tuple[int, int]], arrived: list[tuple[int, int]]) -> tuple[int | None, list[tuple[int, int]], list[tuple[int, int, str]]]:
    """Add one area's responses, as times of poll and landing, to those that wait in open hours.

    Returns the newest poll time, what still waits, and the outcomes:
    ``open`` for each newly waiting response, ``late``, and for hours that
    closed ``kept`` and ``beaten``.
    """
    outcomes, new = [], set()
    for created, landed_at in sorted(arrived, key=lambda r: (r[1], r[0])):
        if newest is not None and newest >= created // HOUR * HOUR + 2 * HOUR:
            outcomes.append((created, landed_at, "late"))
        else:
            new.add((created, landed_at))
        newest = created if newest is None else max(newest, created)
    still, closed = [], set()
    for created, landed_at in sorted([*waiting, *new]):
        hour = created // HOUR
        if newest < (hour + 2) * HOUR:
            still.append((created, landed_at))
            if (created, landed_at) in new:
                outcomes.append((created, landed_at, "open"))
        else:
            outcomes.append((created, landed_at, "beaten" if hour in closed else "kept"))
            closed.add(hour)
    return newest, still, outcomes


def _settle_area(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    newest, created, landed_at = state.get if state.exists else (None, [], [])
    arrived = [pair for b in batches for pair in zip(b["created"].tolist(), b["landed"].tolist(), strict=True)]
    newest, waiting, outcomes = settle(newest, list(zip(created, landed_at, strict=True)), arrived)
    state.update((newest, [c for c, _ in waiting], [at for _, at in waiting]))
    yield pd.DataFrame([(key[0], *o) for o in outcomes], columns=["AREA_CD", "created", "landed", "outcome"])


def run_hourly_outcomes(spark: SparkSession, landing: str, out_path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Settle every response available at ``landing`` (a folder or glob), then stop.

    ``out_path`` has one folder for each outcome, only ever added to:
    ``outcome=kept`` gets each hour's first response once, when the hour
    closes, and ``outcome=late`` is the table of late ones.  Open hours and
    progress are kept under ``checkpoint``, so the next run goes on from there
    and a restart neither loses nor repeats rows.  Files must come in the
    order in which their responses landed.
    """
    reader = spark.readStream.schema(RESPONSE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    accepted = only_ok(landed(reader.parquet(landing), feeds=()), [(c, F.col(c)) for c in RESPONSE_ID])
    times = accepted.select("AREA_CD", F.unix_micros("CreateAt").alias("created"), F.unix_micros("landed_at").alias("landed"))
    settled = times.groupBy("AREA_CD").applyInPandasWithState(_settle_area, _OUTCOMES, _STATE, "append", GroupStateTimeout.NoTimeout)
    query = (
        settled.select("AREA_CD", F.timestamp_micros("created").alias("CreateAt"), F.timestamp_micros("landed").alias("landed_at"), "outcome")
        .writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def response_outcomes(spark: SparkSession, out_path: str) -> DataFrame:
    """Every accepted response once, with its outcome so far."""
    rows = spark.read.schema("AREA_CD string, CreateAt timestamp, landed_at timestamp, outcome string").parquet(out_path)
    final = F.max(F.when(F.col("outcome") != "open", F.col("outcome")))
    return rows.groupBy(*RESPONSE_ID).agg(F.coalesce(final, F.lit("open")).alias("outcome"))
