"""Child tables for the list columns of the histories.

Chargers, road links, train arrivals, lifts, shops by trade, forecasts and
notices arrive as JSON lists inside one text column of their parent row.
Each such column becomes a table of its own with a row per list item.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysnap.feeds import CHARGER, COMMERCE, POPULATION, ROAD, SUBWAY, WEATHER, Feed
from citysnap.functions.values import json_list, with_json
from citysnap.operators.dedup import compact_feed
from citysnap.plans.parallel import each
from citysnap.sources.tables import remove_folder, write_table

#: The columns that hold JSON lists of objects, with their feeds.
LIST_COLUMNS: tuple[tuple[Feed, str], ...] = (
    (CHARGER, "CHARGER_DETAILS"),
    (COMMERCE, "CMRCL_RSB"),
    (POPULATION, "FCST_PPLTN"),
    (ROAD, "ROAD_TRAFFIC_STTS"),
    (SUBWAY, "SUB_DETAIL"),
    (SUBWAY, "SUB_FACIINFO"),
    (WEATHER, "FCST24HOURS"),
    (WEATHER, "NEWS_LIST"),
)


def opened_lists(history: DataFrame, feed: Feed, column: str) -> DataFrame:
    """Per compacted row: its key, area and time, the ``value`` text, its ``state`` and its ``items``.

    ``state`` is ``empty`` (NULL, no text, ``null`` or ``[]``), ``rejected``
    (anything else that is not a JSON list of objects) or ``listed``; only
    then are there items, each a map from field name to text.
    """
    parent = list(dict.fromkeys((*feed.keys, "AREA_CD", "CreateAt")))
    rows = compact_feed(history, feed).select(*parent, F.col(column).alias("value"))
    parsed = with_json(rows, "value", "_json").select(*parent, "value", F.schema_of_variant("_json").alias("_type"), json_list("_json").alias("_list"))
    fields = F.transform("_list", lambda item: F.try_variant_get(item, "$", "map<string,variant>"))
    value = F.col("value")
    state = (
        F.when(value.isNull() | (value == "") | (F.col("_type") == "VOID") | (F.array_size("_list") == 0), "empty")
        .when(F.col("_list").isNull() | F.exists("_fields", lambda f: f.isNull()), "rejected")
        .otherwise("listed")
    )
    text = F.transform("_fields", lambda f: F.transform_values(f, lambda _, v: F.try_variant_get(v, "$", "string")))
    return parsed.withColumn("_fields", fields).select(*parent, "value", state.alias("state"), F.when(state == "listed", text).alias("items"))


def column_names(fields: Iterable[str], taken: Iterable[str]) -> dict[str, str]:
    """A column name for each field; one that is taken, in whatever case, gets a number behind it."""
    used, names = {t.lower() for t in taken}, {}
    for field in fields:
        plain = field or "unnamed"
        names[field] = next(n for k in count(1) if (n := plain if k == 1 else f"{plain}_{k}").lower() not in used)
        used.add(names[field].lower())
    return names


def detail_tables(spark: SparkSession, histories: dict[str, DataFrame], root: str) -> DataFrame:
    """Write the child table of every list column to ``<root>/<column>`` and its rejected lists beside it.

    A child row has its parent's key, area and time, its ``position`` in the
    list and one text column per field.  Returns a row per list column with
    the numbers of parents, empty and rejected lists and items, and the
    fields.  Only field names and counts reach the driver.
    """

    def one(source: tuple[Feed, str]) -> tuple:
        feed, column = source
        staging = f"{root}/_staging-{column}"
        opened_lists(histories[feed.table], feed, column).write.parquet(staging)
        opened = spark.read.parquet(staging)
        parent = [c for c in opened.columns if c not in ("value", "state", "items")]
        number = opened.agg(
            F.count(F.lit(1)).alias("parents"),
            F.count_if(F.col("state") == "empty").alias("empty"),
            F.count_if(F.col("state") == "rejected").alias("rejected"),
            F.coalesce(F.sum(F.array_size("items")), F.lit(0)).alias("items"),
        ).first()
        keys = opened.select(F.explode("items").alias("item")).select(F.explode(F.map_keys("item")).alias("field")).distinct()
        fields = sorted(r.field for r in keys.collect())
        names = column_names(fields, (*parent, "position"))
        items = opened.select(*parent, F.posexplode("items").alias("position", "_item"))
        write_table(items.select(*parent, "position", *[F.col("_item")[f].alias(n) for f, n in names.items()]), f"{root}/{column}")
        write_table(opened.where(F.col("state") == "rejected").select(*parent, "value"), f"{root}/{column}_rejected")
        remove_folder(spark, staging)
        return column, *number, fields

    return spark.createDataFrame(
        each(one, LIST_COLUMNS),
        "column_name string, parents bigint, empty bigint, rejected bigint, items bigint, fields array<string>",
    )
