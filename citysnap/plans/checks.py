"""Checks of the histories, with the rows that fail kept for repair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citysnap.feeds import FEEDS, Feed
from citysnap.functions.labels import CONGESTION_LEVELS
from citysnap.functions.time import poll_hour
from citysnap.functions.values import plain_number
from citysnap.operators.dedup import winner_order
from citysnap.plans.parallel import each
from citysnap.sources.tables import write_table

#: Text columns that must read as numbers.
NUMBERS = ("AREA_PPLTN_MIN", "AREA_PPLTN_MAX", "AVG_ROAD_DATA_ROAD_TRAFFIC_SPD", "TEMP", "WIND_SPD")


def _rules(feed: Feed) -> list[tuple[str, str, Column]]:
    """Rule, column and when a row fails, for every check of a feed."""
    rules = [("not_null", c, F.col(c).isNull()) for c in dict.fromkeys(("AREA_CD", *feed.keys))]
    rules.append(("known_area", "AREA_CD", F.col("AREA_CD").isNotNull() & F.col("_listed").isNull()))
    rules.append(("unique", feed.keys[0], F.col("_place") > 1))
    if "AREA_CONGEST_LVL" in feed.columns:
        rules.append(("label", "AREA_CONGEST_LVL", ~F.col("AREA_CONGEST_LVL").isin([label for label, _ in CONGESTION_LEVELS])))
    return rules + [("number", c, F.col(c).isNotNull() & plain_number(c).isNull()) for c in NUMBERS if c in feed.columns]


def failing_rows(history: DataFrame, feed: Feed, areas: DataFrame) -> DataFrame:
    """The history's rows that fail a check, once for each, with ``rule`` and ``column_name``.

    Keys and areas must be filled, areas listed, crowd labels known and
    numbers readable.  Of each business key and clock hour, every row but
    the one that compaction would keep fails ``unique``.
    """
    group = Window.partitionBy(*feed.keys, poll_hour("CreateAt")).orderBy(*winner_order(feed.columns, keys=feed.keys))
    listed = areas.select("AREA_CD", F.lit(True).alias("_listed"))
    rows = history.withColumn("_place", F.row_number().over(group)).join(listed, "AREA_CD", "left")
    failed = F.array(*[F.when(fails, F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name"))) for rule, c, fails in _rules(feed)])
    return rows.select(F.explode(F.array_compact(failed)).alias("_failed"), *feed.columns).select("_failed.*", *feed.columns)


def check_histories(spark: SparkSession, histories: dict[str, DataFrame], areas: DataFrame, root: str) -> DataFrame:
    """Failures per history, rule and column, also where there are none.

    The failing rows are stored under ``root``, in one table for each
    history; the histories stay as they are.
    """

    def failures(feed: Feed) -> DataFrame:
        path = f"{root}/{feed.table}"
        write_table(failing_rows(histories[feed.table], feed, areas), path)
        counts = spark.read.parquet(path).groupBy("rule", "column_name").agg(F.count(F.lit(1)).alias("failures"))
        return counts.select(F.lit(feed.table).alias("table_name"), "rule", "column_name", "failures")

    found = each(failures, FEEDS)
    counts = found[0]
    for more in found[1:]:
        counts = counts.unionByName(more)
    checks = [(feed.table, rule, column) for feed in FEEDS for rule, column, _ in _rules(feed)]
    every = spark.createDataFrame(checks, "table_name string, rule string, column_name string")
    return every.join(counts, every.columns, "left").select(*every.columns, F.coalesce("failures", F.lit(0).cast("bigint")).alias("failures"))
