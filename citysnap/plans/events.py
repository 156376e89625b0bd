"""Which events there are, and how many people they draw."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citysnap.feeds import POPULATION
from citysnap.functions.time import poll_hour
from citysnap.functions.values import plain_number
from citysnap.operators.dedup import compact_feed
from citysnap.operators.snapshot import with_area

# Python also counts the four separators U+001C to U+001F as white space; Unicode does not.
_SPACE = re.compile(r"[^\S\x1c-\x1f]+")


def spelling_key(text: str | None) -> str | None:
    """The text without differences of case, white space and composed or decomposed characters."""
    if text is None:
        return None
    folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", text).casefold())
    return _SPACE.sub(" ", folded).strip(" ")


def event_register(events: DataFrame) -> DataFrame:
    """One row per event ever listed, under the spelling of its newest row.

    Names and places are the same if ``spelling_key`` is; NULL is the same as
    NULL only.  Rows are first reduced to one for each exact spelling, so
    only those pass through Python and the second grouping.
    """

    @F.pandas_udf("string")
    def key(texts: pd.Series) -> pd.Series:
        return texts.map(spelling_key)

    names = ("EVENT_NM", "EVENT_PLACE")
    # The newest row comes first, then the smallest, NULL before any text.
    order = F.struct((-F.unix_micros("CreateAt")).alias("age"), *names, "EVENT_PERIOD")
    spellings = events.groupBy(*names).agg(
        F.min(order).alias("newest"), F.min("CreateAt").alias("first_seen"), F.max("CreateAt").alias("last_seen"),
        F.collect_set("AREA_CD").alias("areas"),
    )
    keys = [key(F.col(c)).alias(f"_{c}") for c in names]
    merged = spellings.select("*", *keys).groupBy(*[f"_{c}" for c in names]).agg(
        F.min("newest").alias("newest"), F.count(F.lit(1)).alias("spellings"), F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("areas")))).alias("areas"),
    )
    return merged.select(*[f"newest.{c}" for c in (*names, "EVENT_PERIOD")], "spellings", "first_seen", "last_seen", "areas")


def event_crowd_effect(events: DataFrame, population: DataFrame, areas: DataFrame) -> DataFrame:
    """Mean crowd where each event is on, beside the usual crowd of areas of the same kind without any event.

    The usual crowd is the mean of that clock hour over all areas of the same
    category where no event is on.  ``hours`` counts the event's areas and
    hours that have both; without any, both means are NULL.  Areas that are
    unlisted or have no category are never compared.
    """
    place = ["AREA_CD", "_hour"]
    on = with_area(events).select("EVENT_NM", "EVENT_PLACE", "AREA_CD", poll_hour("CreateAt").alias("_hour")).distinct()
    middle = (plain_number("AREA_PPLTN_MIN") + plain_number("AREA_PPLTN_MAX")) / 2
    kinds = areas.where(F.col("CATEGORY").isNotNull()).select("AREA_CD", "CATEGORY")
    crowds = with_area(compact_feed(population, POPULATION)).select("AREA_CD", poll_hour("CreateAt").alias("_hour"), middle.alias("crowd"))
    crowds = crowds.where(F.col("crowd").isNotNull()).join(kinds, "AREA_CD")
    usual = crowds.join(on.select(*place).distinct(), place, "left_anti").groupBy("CATEGORY", "_hour").agg(F.avg("crowd").alias("usual_crowd"))
    compared = on.join(crowds.join(usual, ["CATEGORY", "_hour"]), place, "left")
    return compared.groupBy("EVENT_NM", "EVENT_PLACE").agg(
        F.count("crowd").alias("hours"), F.avg("crowd").alias("crowd"), F.avg("usual_crowd").alias("usual_crowd")
    )
