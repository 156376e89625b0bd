"""The four current-state ("silver") tables.

Each is ``snapshot(left) LEFT JOIN snapshot(right) ON AREA_CD``, projected
and made distinct (NULLs compare equal).  Each side is compacted first and
finds its own newest poll.  Values pass through as text; no model outputs
``CreateAt``.

The model functions take the two snapshots, so a refresh can compute the
five snapshots once and share them across the four tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citysnap.feeds import CHARGER, EVENT, POPULATION, ROAD, WEATHER, Feed
from citysnap.functions.labels import congestion_level, region_code
from citysnap.operators.dedup import compact_feed, first_areas
from citysnap.operators.joins import left_join_area, left_join_area_fanout
from citysnap.operators.snapshot import latest_by_hour, latest_per_area


def charger_traffic(chargers: DataFrame, road: DataFrame) -> DataFrame:
    """Charging stations of each area with that area's road speed."""
    left = chargers.select(
        "AREA_CD", F.col("STAT_ID").alias("CHARGER_ID"), F.col("STAT_USETIME").alias("USE_TIME")
    )
    right = road.select(
        "AREA_CD",
        F.col("AVG_ROAD_DATA_ROAD_TRAFFIC_SPD").alias("ROAD_SPEED"),
        F.col("AVG_ROAD_DATA_ROAD_TRAFFIC_TIME").alias("TRAFFIC_TIME"),
    )
    return left_join_area(left, right).select(
        "AREA_CD", "CHARGER_ID", "USE_TIME", "ROAD_SPEED", "TRAFFIC_TIME"
    ).distinct()


def event_population(events: DataFrame, population: DataFrame) -> DataFrame:
    """Events of each area with the area's crowd label and population range."""
    left = events.select("AREA_CD", "EVENT_NM", "EVENT_PERIOD", "EVENT_PLACE")
    right = population.select("AREA_CD", "AREA_CONGEST_LVL", "AREA_PPLTN_MIN", "AREA_PPLTN_MAX")
    return left_join_area(left, right).select(
        "AREA_CD", "EVENT_NM", "EVENT_PERIOD", "EVENT_PLACE",
        "AREA_CONGEST_LVL", "AREA_PPLTN_MIN", "AREA_PPLTN_MAX",
    ).distinct()


def traffic_population(road: DataFrame, population: DataFrame) -> DataFrame:
    """Road speed of each area with its crowd level as 1..4."""
    left = road.select(
        "AREA_CD",
        F.col("AVG_ROAD_DATA_ROAD_TRAFFIC_SPD").alias("ROAD_TRAFFIC_SPD"),
        F.col("AVG_ROAD_DATA_ROAD_TRAFFIC_TIME").alias("ROAD_TRAFFIC_TIME"),
    )
    right = population.select(
        "AREA_CD",
        congestion_level("AREA_CONGEST_LVL").alias("AREA_CONGEST_LVL"),
        "AREA_PPLTN_MIN",
        "AREA_PPLTN_MAX",
    )
    return left_join_area(left, right).select(
        "AREA_CD", "ROAD_TRAFFIC_SPD", "ROAD_TRAFFIC_TIME",
        "AREA_CONGEST_LVL", "AREA_PPLTN_MIN", "AREA_PPLTN_MAX",
        region_code().alias("Country_code"),
    ).distinct()


def weather_event(weather: DataFrame, events: DataFrame) -> DataFrame:
    """Temperature and wind of each area with the names of its events.

    ``EVENT_COUNT`` holds the event *name*; nothing is counted, so one name
    at two places gives one row.  A weather snapshot has one row per area
    and an event snapshot many, so the fan-out join is used.
    """
    left = weather.select("AREA_CD", "TEMP", "WIND_SPD")
    right = events.select("AREA_CD", F.col("EVENT_NM").alias("EVENT_COUNT"))
    return left_join_area_fanout(left, right).select(
        "AREA_CD", "TEMP", "WIND_SPD", "EVENT_COUNT"
    ).distinct()


@dataclass(frozen=True)
class SilverModel:
    """A current-state table: its name, its two feeds, how to join them and the key of a row."""

    name: str
    left: Feed
    right: Feed
    build: Callable[[DataFrame, DataFrame], DataFrame]
    keys: tuple[str, ...]


SILVER_MODELS: tuple[SilverModel, ...] = (
    SilverModel("SILVER_CHARGER_TRAFFIC", CHARGER, ROAD, charger_traffic, ("CHARGER_ID",)),
    SilverModel("SILVER_EVENT_POPULATION", EVENT, POPULATION, event_population, ("EVENT_NM", "EVENT_PLACE")),
    SilverModel("SILVER_TRAFFIC_POPULATION", ROAD, POPULATION, traffic_population, ("AREA_CD",)),
    SilverModel("SILVER_WEATHER_EVENT", WEATHER, EVENT, weather_event, ("AREA_CD", "EVENT_COUNT")),
)


def current_snapshot(history: DataFrame, feed: Feed, per_area: bool = False) -> DataFrame:
    """Compact a history table, then keep its newest poll (globally or per area).

    The global snapshot compacts only the newest hours (``latest_by_hour``);
    the per-area one finds every area's newest rows from the key columns
    alone, then compacts only the rows that match them.
    """
    if per_area:
        newest = latest_per_area(first_areas(history, feed))
        same = [F.col(c).eqNullSafe(F.col(f"_newest_{c}")) for c in newest.columns]
        newest = newest.toDF(*(f"_newest_{c}" for c in newest.columns))
        return compact_feed(history.join(newest, reduce(and_, same), "left_semi"), feed)
    return latest_by_hour(history, lambda rows: compact_feed(rows, feed), area_is_key=feed.per_area)


def build_model(
    model: SilverModel, left_history: DataFrame, right_history: DataFrame, per_area: bool = False
) -> DataFrame:
    """One silver table straight from the two uncompacted histories."""
    return model.build(
        current_snapshot(left_history, model.left, per_area),
        current_snapshot(right_history, model.right, per_area),
    )


def model_by_name(name: str) -> SilverModel:
    for m in SILVER_MODELS:
        if m.name == name.upper():
            return m
    raise KeyError(name)
