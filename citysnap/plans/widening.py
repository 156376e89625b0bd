"""Loading responses with every field they carry, as lasting columns.

``ingest`` keeps the fixed columns of a feed.  ``load_all_fields`` keeps each
field that a record has, nested ones as ``PARENT_FIELD``: a field not seen
before becomes a text column of its history and stays one.  Names that differ
only in case share a column, where a value wins over NULL.  A field that is
text in one record and an object in another has a column for the text and one
for each field of the object, so neither is lost.

The columns added to a store are listed in its ``_fields`` folder, written
before the rows that need them.  Rows stored earlier read NULL in them, since
histories are always read with the columns listed now.
"""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citysnap.feeds import FEEDS, Feed
from citysnap.functions.time import poll_hour
from citysnap.operators.envelope import all_fields, records_column
from citysnap.operators.records import feed_rows, merge_history
from citysnap.plans.ingest import stage_responses
from citysnap.plans.parallel import each
from citysnap.sources.tables import HourTable, remove_folder

_FIELDS = "section string, name string"


def stored_feeds(spark: SparkSession, store_root: str, feeds: Sequence[Feed] = FEEDS) -> list[Feed]:
    """The feeds with all columns that a store's histories have, the added ones last."""
    try:
        added = [tuple(r) for r in spark.read.schema(_FIELDS).parquet(f"{store_root}/_fields").distinct().collect()]
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        added = []
    return [_with_columns(f, [name for section, name in added if section == f.section]) for f in feeds]


def _with_columns(feed: Feed, names: Sequence[str]) -> Feed:
    known = {c.upper() for c in feed.columns}
    return dataclasses.replace(feed, columns=(*feed.columns, *sorted(set(names) - known)))


def _rows(staged: DataFrame, feed: Feed) -> DataFrame:
    """New rows of a feed from records that list their fields."""
    records = F.col(records_column(feed.section))
    # Last fields first, so that the first match is the one that counts.
    valued = F.transform(records, lambda r: F.filter(F.reverse(r), lambda f: f["value"].isNotNull()))
    indexed = F.transform(valued, lambda r: F.struct(r["name"].alias("names"), r["value"].alias("values")))

    def value(record, column: str):
        return F.get(record["values"], F.array_position(record["names"], column.upper()).cast("int") - 1).alias(column)

    columns = F.transform(indexed, lambda r: F.struct(*[value(r, c) for c in feed.text_columns]))
    return feed_rows(staged.select("AREA_CD", "CreateAt", "landed_at", columns.alias(records_column(feed.section))), feed)


def _rows_by_poll(staged: DataFrame, feed: Feed, path: str) -> Callable[[int], DataFrame]:
    """Store the new rows of a feed by poll, so that loading a poll reads no other; returns the reader of a poll."""
    rows = _rows(staged, feed)
    # The row stands apart, since a field can have any name.
    by_poll = rows.select(F.unix_micros("CreateAt").alias("poll"), F.struct("*").alias("row"))
    by_poll.hint("rebalance", "poll").write.partitionBy("poll").parquet(path)
    stored = T.StructType().add("row", rows.schema)
    return lambda poll: staged.sparkSession.read.schema(stored).parquet(f"{path}/poll={poll}").select("row.*")


def load_all_fields(
    spark: SparkSession, responses: DataFrame, store_root: str, feeds: Sequence[Feed] = FEEDS, poll_by_poll: bool = False
) -> list[Feed]:
    """Load responses into the histories under ``store_root``, keeping every field; returns the feeds as stored now.

    Responses are parsed once.  With ``poll_by_poll`` each poll is loaded for
    itself, the oldest first, into what the one before it left; the result is
    the same as loading all at once, and loading them again changes nothing.
    Rejected responses and sections are kept aside as ``ingest`` does.
    """
    run_root = f"{store_root}/_runs/{uuid.uuid4().hex[:12]}"
    staging = f"{run_root}/_staging"
    staged = stage_responses(spark, responses, run_root, staging, feeds, all_fields)

    # Polls, and the field names of each: a short list, whatever the number of records.
    per_feed = []
    for f in feeds:
        names = F.flatten(F.transform(F.col(records_column(f.section)), lambda r: r["name"]))
        per_feed.append(F.struct(F.lit(f.section).alias("section"), F.array_distinct(names).alias("names")))
    seen = staged.select("CreateAt", F.inline(F.array(*per_feed))).where("names is not null")
    seen = seen.select(F.unix_micros("CreateAt").alias("poll"), poll_hour("CreateAt").alias("hour"), "section", F.explode_outer("names").alias("name"))
    polls: dict[int, dict[str, tuple[set, set]]] = {}
    for poll, hour, section, name in seen.distinct().collect():
        hours, names = polls.setdefault(poll if poll_by_poll else 0, {}).setdefault(section, (set(), set()))
        hours.add(hour)
        names.update([name] if name else [])

    known = {f.section: f for f in stored_feeds(spark, store_root, feeds)}
    new_rows = f"{run_root}/_rows"
    rows_of: dict[str, Callable[[int], DataFrame]] = {}
    if poll_by_poll:
        sent: dict[str, set] = {}
        for sections in polls.values():
            for section, (_, names) in sections.items():
                sent.setdefault(section, set()).update(names)
        widest = [_with_columns(known[section], list(names)) for section, names in sent.items()]
        rows_of = dict(zip(sent, each(lambda f: _rows_by_poll(staged, f, f"{new_rows}/{f.table}"), widest)))

    for poll in sorted(polls):
        wide = {section: _with_columns(known[section], list(names)) for section, (_, names) in polls[poll].items()}
        new = [(section, c) for section, f in wide.items() for c in f.columns if c not in known[section].columns]
        if new:
            spark.createDataFrame(new, _FIELDS).coalesce(1).write.mode("append").parquet(f"{store_root}/_fields")
        known |= wide

        def one(feed: Feed) -> None:
            table = HourTable.for_feed(spark, store_root, feed)
            history = table.read(hours=polls[poll][feed.section][0])
            rows = rows_of[feed.section](poll) if poll_by_poll else _rows(staged, feed)
            table.replace_hours(merge_history(history, rows, feed))

        each(one, wide.values(), workers=len(wide))
    remove_folder(spark, staging)
    remove_folder(spark, new_rows)
    return list(known.values())


def filled_columns(spark: SparkSession, store_root: str, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Per history column: its name in upper case, whether it was added, and how many rows have a value."""
    out = []
    for feed, wide in zip(feeds, stored_feeds(spark, store_root, feeds)):
        counts = HourTable.for_feed(spark, store_root, wide).read().agg(*[F.count(f"`{c}`").alias(str(i)) for i, c in enumerate(wide.columns)])
        rows = [F.struct(F.lit(feed.section).alias("section"), F.lit(c.upper()).alias("column_name"), F.lit(c not in feed.columns).alias("extra"), F.col(str(i)).alias("filled")) for i, c in enumerate(wide.columns)]
        out.append(counts.select(F.inline(F.array(*rows))))
    while len(out) > 1:
        out = [out[0].union(out[1]), *out[2:]]
    return out[0]
