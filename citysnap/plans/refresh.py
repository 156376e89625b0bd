"""Refresh of the four current-state tables from compacted history.

The five snapshots the four models need (charger, event, population, road,
weather) are computed once, stored, and shared by the four writes; the
snapshots, and then the four tables, are built side by side.  With a
compacted, hour-partitioned store the newest poll lies in the newest hour
that has a row with an area, so only that hour is read: the search walks
hours from the newest and normally stops at the first.

The tables of one refresh, and what changed in them since the one before, form
one version of the output folder: readers see all of it or the old one.  They
find it with ``current_tables``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysnap.feeds import Feed
from citysnap.operators.snapshot import latest, latest_per_area
from citysnap.plans.parallel import each
from citysnap.plans.silver import SILVER_MODELS, SilverModel, current_snapshot
from citysnap.sources import versions
from citysnap.sources.tables import HourTable

#: Folder of a refresh's changes beside its tables.
CHANGES = "CHANGES"


def newest_poll(table: HourTable) -> DataFrame:
    """Rows of the newest poll of a compacted table, reading as few hours as possible."""
    for hour in reversed(table.hours()):
        rows = latest(table.read(hours=[hour]))
        if rows.limit(1).count():
            return rows
    return latest(table.read())


def _models_feeds(models: Sequence[SilverModel]) -> list[Feed]:
    feeds: list[Feed] = []
    for m in models:
        for f in (m.left, m.right):
            if f not in feeds:
                feeds.append(f)
    return feeds


def current_tables(spark: SparkSession, out_root: str, models: Sequence[SilverModel] = SILVER_MODELS) -> dict[str, DataFrame]:
    """The current-state tables of the last complete refresh, by name; none before the first."""
    folder = versions.current(spark, out_root)
    return {m.name: spark.read.parquet(f"{folder}/{m.name}") for m in models} if folder else {}


def current_changes(spark: SparkSession, out_root: str) -> DataFrame:
    """What the last complete refresh changed (see ``changes``); everything is inserted by the first one."""
    return spark.read.parquet(f"{versions.current(spark, out_root)}/{CHANGES}").drop("table")


def refresh_store(
    spark: SparkSession,
    store_root: str,
    out_root: str,
    models: Sequence[SilverModel] = SILVER_MODELS,
    per_area: bool = False,
    with_changes: bool = False,
) -> DataFrame:
    """Rebuild the silver tables from the compacted store; ``table_name, rows``."""

    def snapshot(feed: Feed) -> DataFrame:
        table = HourTable.for_feed(spark, store_root, feed)
        return latest_per_area(table.read()) if per_area else newest_poll(table)

    return _refresh(spark, snapshot, out_root, models, with_changes)


def refresh_from_history(
    spark: SparkSession,
    histories: dict[str, DataFrame],
    out_root: str,
    models: Sequence[SilverModel] = SILVER_MODELS,
    per_area: bool = False,
) -> DataFrame:
    """Rebuild the silver tables from uncompacted histories keyed by table name."""
    return _refresh(spark, lambda feed: current_snapshot(histories[feed.table], feed, per_area), out_root, models, False)


def _refresh(
    spark: SparkSession, snapshot: Callable[[Feed], DataFrame], out_root: str, models: Sequence[SilverModel], with_changes: bool
) -> DataFrame:
    old = current_tables(spark, out_root, models) if with_changes else {}
    folder = versions.new_version(spark, out_root)

    def snap(feed: Feed) -> DataFrame:
        path = f"{folder}/_snapshots/{feed.table}"
        snapshot(feed).write.parquet(path)
        return spark.read.parquet(path)

    feeds = _models_feeds(models)
    snaps = dict(zip([f.section for f in feeds], each(snap, feeds)))

    def one(m: SilverModel) -> tuple[str, int]:
        path = f"{folder}/{m.name}"
        m.build(snaps[m.left.section], snaps[m.right.section]).write.parquet(path)
        new = spark.read.parquet(path)
        if with_changes:
            changes(m, old.get(m.name, new.limit(0)), new).write.parquet(f"{folder}/{CHANGES}/table={m.name}")
        return m.name, new.count()

    rows = each(one, models)
    versions.publish(spark, folder)
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def changes(model: SilverModel, old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows that differ between two states of a table, one for each key.

    ``change`` is ``inserted``, ``removed`` or ``changed``; ``key_1`` and
    ``key_2`` are the key's columns, and ``before`` and ``after`` the whole
    rows as text.  Both states are grouped by key at once, so NULL keys match.
    """
    keys = [F.col(k).cast("string") for k in model.keys] + [F.lit(None).cast("string")]

    def side(df: DataFrame, name: str) -> DataFrame:
        row = F.array(*[F.col(c).cast("string") for c in df.columns])
        none = F.lit(None).cast("array<string>")
        return df.select(keys[0].alias("key_1"), keys[1].alias("key_2"), *[(row if n == name else none).alias(n) for n in ("before", "after")])

    both = side(old, "before").union(side(new, "after"))
    pairs = both.groupBy("key_1", "key_2").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    change = F.when(F.col("before").isNull(), "inserted").when(F.col("after").isNull(), "removed").otherwise("changed")
    return pairs.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        F.lit(model.name).alias("table_name"), "key_1", "key_2", change.alias("change"), "before", "after"
    )
