"""In-place hourly compaction of history tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from citysnap.feeds import FEEDS, Feed
from citysnap.operators.dedup import compact_feed
from citysnap.plans.parallel import each
from citysnap.sources.tables import HourTable


def compact_table(table: HourTable, feed: Feed, hours: Iterable[int] | None = None) -> None:
    """Replace ``table`` with its compaction, in one step, or only the given hours of it.

    Every hour that holds rows keeps at least one, so each rewritten hour is
    replaced, never emptied; with ``hours``, others are not read or written.
    """
    rows = compact_feed(table.read(hours=hours, with_hour=True), feed)
    if hours is None:
        table.replace_all(rows)
    else:
        table.replace_hours(rows)


def load_compacted(table: HourTable, feed: Feed, history: DataFrame) -> None:
    """Store an uncompacted history already compacted: one read, one write per hour."""
    table.replace_hours(compact_feed(history, feed))


def compact_store(
    spark: SparkSession, root: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Compact the history tables under ``root`` in place.

    Returns ``table_name, rows_before, rows_after``.  Counting before and
    after are cheap scans; the compaction is one window job per table, and
    the tables are compacted side by side.
    """

    def one(feed: Feed) -> tuple[str, int, int]:
        table = HourTable.for_feed(spark, root, feed)
        before = table.read().count()
        compact_table(table, feed)
        return feed.table, before, table.read().count()

    out = each(one, feeds)
    return spark.createDataFrame(out, "table_name string, rows_before bigint, rows_after bigint")

