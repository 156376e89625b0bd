"""Hourly ingest: landed responses into the nine history tables.

One ingest run:

1. parses every response once (``landed``) and stores the result in a new
   staging folder, so the nine feeds read only their own column of one
   stored table instead of parsing bodies nine times; the folder goes when
   all feeds are stored;
2. keeps rejected responses and rejected sections aside, with their reason,
   in the quarantine tables of the run;
3. per feed, merges the new rows into the history hours they touch (or all
   hours, for a history loaded dirty) and replaces exactly those hours; the
   nine feeds are independent and run side by side.

Every step writes whole folders or whole hours that are recomputed from the
landed responses and the history, so running it again after a stop gives
the same tables: compaction is idempotent and the order that picks winners
is total.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citysnap.feeds import FEEDS, Feed
from citysnap.functions.time import poll_hour
from citysnap.operators.envelope import RESPONSE_ID, feed_records, landed, rejected_sections
from citysnap.operators.records import feed_rows, merge_history
from citysnap.plans.parallel import each
from citysnap.sources.tables import HourTable, conform, remove_folder, spread


@dataclass(frozen=True)
class FeedLoad:
    """What one ingest did to one history table (counts are None when not asked for)."""

    section: str
    table: str
    rows_before: int | None
    records_new: int | None
    rows_after: int | None


def stage_responses(
    spark: SparkSession,
    responses: DataFrame,
    run_root: str,
    staging: str,
    feeds: Sequence[Feed] = FEEDS,
    records_of: Callable[[str, Feed], Column] = feed_records,
) -> DataFrame:
    """Parse responses once, store the result and the quarantine, return the stored parse.

    The parse goes to ``staging``, a folder that does not exist yet.
    """
    landed(spread(responses), feeds, records_of=records_of).write.parquet(staging)
    staged = spark.read.parquet(staging)
    staged.where(F.col("status") != "ok").select(
        *RESPONSE_ID, F.col("status").alias("reason")
    ).write.mode("overwrite").parquet(f"{run_root}/_quarantine/responses")
    rejected_sections(staged, feeds).write.mode("overwrite").parquet(
        f"{run_root}/_quarantine/sections"
    )
    return staged


def load_feed(
    table: HourTable,
    feed: Feed,
    staged: DataFrame,
    all_hours: bool = False,
    given: DataFrame | None = None,
    counts: bool | str = True,
) -> FeedLoad:
    """Merge a feed's new rows into its history; replace the hours touched (or all).

    ``given`` is an uncompacted history to start from instead of the stored
    table (which must then be empty); it is merged and stored in one write,
    every hour compacted.  ``counts`` is True (count history before, new
    records and history after), ``"after"`` (only the history after) or
    False (nothing).
    """
    new = feed_rows(staged, feed)
    before = records = after = None
    if given is not None:
        history = conform(given, feed.columns, feed.schema)
        rewrite = True
    elif all_hours:
        history = table.read()
        rewrite = True
    else:
        # The touched hours: one small aggregate, at most the hours of one batch.
        hours = [r[0] for r in new.select(poll_hour("CreateAt")).distinct().collect()]
        history = table.read(hours=hours)
        rewrite = bool(hours)
    if counts is True:
        before = (given if given is not None else table.read()).count()
        records = new.count()
    if rewrite:
        table.replace_hours(merge_history(history, new, feed))
    if counts:
        after = table.read().count()
    return FeedLoad(feed.section, feed.table, before, records, after)


def ingest(
    spark: SparkSession,
    responses: DataFrame,
    store_root: str,
    feeds: Sequence[Feed] = FEEDS,
    all_hours: bool = False,
    run_id: str | None = None,
    given: dict[str, DataFrame] | None = None,
    counts: bool | str = True,
) -> list[FeedLoad]:
    """Ingest ``responses`` into the history tables under ``store_root``.

    ``all_hours`` compacts every stored hour, for a history stored without
    compaction; otherwise only hours that receive new rows are read and
    rewritten.  ``given`` maps table names to uncompacted histories that
    start a new store (see ``load_feed``).  ``run_id`` names the run's
    quarantine folder (``<store_root>/_runs/<run_id>``);
    reusing it on a rerun replaces them.  ``counts`` adds row counts
    before and after, and of new records, to the result (see ``load_feed``).
    """
    run_root = f"{store_root}/_runs/{run_id or uuid.uuid4().hex[:12]}"
    staging = f"{run_root}/_staging-{uuid.uuid4().hex[:12]}"
    staged = stage_responses(spark, responses, run_root, staging, feeds)

    def one(feed: Feed) -> FeedLoad:
        table = HourTable.for_feed(spark, store_root, feed)
        start = (given or {}).get(feed.table)
        return load_feed(table, feed, staged, all_hours=all_hours, given=start, counts=counts)

    loads = each(one, feeds)
    remove_folder(spark, staging)
    return loads


def loads_frame(spark: SparkSession, loads: Sequence[FeedLoad]) -> DataFrame:
    return spark.createDataFrame(
        [(x.section, x.rows_before, x.records_new, x.rows_after) for x in loads],
        "section string, rows_before bigint, records_new bigint, rows_after bigint",
    )

