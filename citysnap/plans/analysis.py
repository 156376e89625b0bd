"""Analysis tables over the hour-by-hour histories.

Functions that take histories compact them first, so that each entity and
area counts once per clock hour.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citysnap.feeds import (
    BIKE, CHARGER, COMMERCE, EVENT, PARKING, POPULATION, ROAD, SUBWAY, WEATHER, Feed,
)
from citysnap.functions.labels import congestion_level
from citysnap.functions.time import hour_start, poll_hour
from citysnap.functions.values import json_list, json_text, plain_number, with_json
from citysnap.operators.asof import with_last_reading
from citysnap.operators.dedup import compact_feed
from citysnap.operators.nearest import nearest_places
from citysnap.operators.snapshot import with_area


def _hourly_measures() -> list[tuple[Feed, dict[str, Column]]]:
    """What each feed's rows add to the facts of their area and hour."""
    return [
        (POPULATION, {
            "congest_level": congestion_level("AREA_CONGEST_LVL"),
            "population_min": plain_number("AREA_PPLTN_MIN"),
            "population_max": plain_number("AREA_PPLTN_MAX"),
        }),
        (ROAD, {"road_speed": plain_number("AVG_ROAD_DATA_ROAD_TRAFFIC_SPD")}),
        (WEATHER, {"temp": plain_number("TEMP")}),
        (COMMERCE, {"payments": plain_number("AREA_SH_PAYMENT_CNT")}),
        (CHARGER, {"chargers": F.lit(1)}),
        (EVENT, {"events": F.lit(1)}),
        (SUBWAY, {"subway_stations": F.lit(1)}),
        (BIKE, {"bikes": plain_number("SBIKE_PARKING_CNT")}),
        (PARKING, {"parking_free": plain_number("CPCTY") - plain_number("CUR_PRK_CNT")}),
    ]


def area_hourly_facts(histories: dict[str, DataFrame]) -> DataFrame:
    """Crowd, traffic, weather, spending, events and free transport capacity per area and clock hour.

    An hour has a row when any feed has one.  The feeds are stacked and
    summed in one partially aggregated pass instead of joined, so a busy
    area's entities are added up before they are shuffled.  The per-area
    feeds have one row per area and hour, whose value the sum returns.
    """
    parts, names = [], []
    for feed, measures in _hourly_measures():
        rows = with_area(compact_feed(histories[feed.table], feed))
        parts.append(rows.select("AREA_CD", hour_start("CreateAt").alias("hour_start"), *[c.alias(n) for n, c in measures.items()]))
        names += measures
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    facts = stacked.groupBy("AREA_CD", "hour_start").agg(*[F.sum(n).alias(n) for n in names])
    counts = ("chargers", "events", "subway_stations")
    return facts.withColumns(
        {"congest_level": F.col("congest_level").cast("int")} | {n: F.coalesce(n, F.lit(0).cast("bigint")) for n in counts}
    )


def charger_status_periods(chargers: DataFrame) -> DataFrame:
    """Periods of unchanged status per charger, from the stations' hourly charger lists.

    A period ends with the next reading of another status; hours without a
    reading do not end it, and the last one is open.  List items without a
    text id and status are skipped, as are values that are not a JSON list.
    Of an id that a list repeats, the first reading counts.  All steps share
    one partitioning by charger, which has at most one reading an hour.
    """
    stations = compact_feed(chargers, CHARGER).where(F.col("STAT_ID").isNotNull())
    items = with_json(stations.select("STAT_ID", "CreateAt", "CHARGER_DETAILS"), "CHARGER_DETAILS", "_list").select(
        "STAT_ID", "CreateAt", F.posexplode(json_list("_list")).alias("_pos", "_item")
    )
    readings = items.select(
        "STAT_ID", "CreateAt", "_pos",
        json_text(F.col("_item"), "$.CHARGER_ID").alias("CHARGER_ID"),
        json_text(F.col("_item"), "$.CHARGER_STAT").alias("status"),
    ).where(F.col("CHARGER_ID").isNotNull() & F.col("status").isNotNull())
    charger = Window.partitionBy("STAT_ID", "CHARGER_ID")
    in_order = charger.orderBy("CreateAt", "_pos")
    first = readings.withColumn("_before", F.lag("CreateAt").over(in_order)).where(~F.col("_before").eqNullSafe(F.col("CreateAt")))
    changed = first.withColumn("_changed", (~F.lag("status").over(in_order).eqNullSafe(F.col("status"))).cast("int"))
    runs = changed.withColumn("_run", F.sum("_changed").over(in_order)).groupBy("STAT_ID", "CHARGER_ID", "_run").agg(
        F.min("status").alias("status"), F.min("CreateAt").alias("started_at"), F.count(F.lit(1)).alias("readings")
    )
    return runs.select(
        "STAT_ID", "CHARGER_ID", "status", "started_at",
        F.lead("started_at").over(charger.orderBy("started_at")).alias("ended_at"),
        "readings",
    )


def _clock_hour(text: Column) -> Column:
    """The whole hours since 1970 of a ``YYYY-MM-DD HH:MM`` text in any session time zone; NULL if it is none."""
    valid = text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]\z")
    return F.when(valid, F.unix_date(F.substring(text, 1, 10).try_cast("date")).cast("bigint") * 24 + F.substring(text, 12, 2).cast("int"))


def population_forecast_accuracy(population: DataFrame) -> DataFrame:
    """How well crowd forecasts met what later polls observed, per area and hours ahead.

    Each forecast is joined with the poll of its area in the forecast hour,
    on area and hour together, so a busy area spreads over many tasks.
    ``level_hits`` counts equal crowd labels; ``mean_abs_error`` compares the
    midpoints of the population ranges where both are numbers.
    """
    polls = with_area(compact_feed(population, POPULATION)).withColumn("_hour", poll_hour("CreateAt"))
    items = with_json(polls.select("AREA_CD", "_hour", "FCST_PPLTN"), "FCST_PPLTN", "_list").select(
        "AREA_CD", F.col("_hour").alias("_made"), F.explode(json_list("_list")).alias("_item")
    )
    item = F.col("_item")
    low, high = (plain_number(F.try_variant_get(item, f"$.FCST_PPLTN_{end}", "string")) for end in ("MIN", "MAX"))
    forecasts = items.select(
        "AREA_CD", "_made",
        _clock_hour(json_text(item, "$.FCST_TIME")).alias("_hour"),
        json_text(item, "$.FCST_CONGEST_LVL").alias("_level"),
        ((low + high) / 2).alias("_middle"),
    )
    observed = polls.select(
        "AREA_CD", "_hour", "AREA_CONGEST_LVL",
        ((plain_number("AREA_PPLTN_MIN") + plain_number("AREA_PPLTN_MAX")) / 2).alias("_observed"),
    )
    compared = forecasts.where(F.col("_hour") > F.col("_made")).join(observed, ["AREA_CD", "_hour"])
    return compared.groupBy("AREA_CD", (F.col("_hour") - F.col("_made")).cast("int").alias("lead_hours")).agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.count_if(F.col("_level") == F.col("AREA_CONGEST_LVL")).alias("level_hits"),
        F.avg(F.abs(F.col("_middle") - F.col("_observed"))).alias("mean_abs_error"),
    )


def _coordinates(lng: str, lat: str) -> list[Column]:
    """Text coordinates in degrees as ``lng`` and ``lat``; NULL when no number or out of range."""
    pairs = ((plain_number(lng), 180, "lng"), (plain_number(lat), 90, "lat"))
    return [F.when(F.abs(value) <= limit, value).alias(name) for value, limit, name in pairs]


def free_parking(parks: DataFrame) -> DataFrame:
    """Car parks with free spaces: coordinates and, as ``place``, code, name and number of free spaces."""
    free = (plain_number("CPCTY") - plain_number("CUR_PRK_CNT")).alias("free_spaces")
    places = parks.where(F.col("PRK_CD").isNotNull()).select(*_coordinates("LNG", "LAT"), F.struct("PRK_CD", "PRK_NM", free).alias("place"))
    return places.where(F.col("lng").isNotNull() & F.col("lat").isNotNull() & (F.col("place.free_spaces") > 0))


def event_nearest_parking(events: DataFrame, places: DataFrame) -> DataFrame:
    """Every event with the nearest of the given car parks (see ``free_parking``) in the whole city.

    An event without usable coordinates, or with no car park left, keeps its row with NULLs.
    """
    placed = events.select("EVENT_NM", "EVENT_PLACE", "AREA_CD", *_coordinates("EVENT_X", "EVENT_Y"))
    nearest = nearest_places(placed.where(F.col("lng").isNotNull() & F.col("lat").isNotNull()), places)
    return placed.join(nearest, ["lng", "lat"], "left").select(
        "EVENT_NM", "EVENT_PLACE", "AREA_CD", "place.PRK_CD", "place.PRK_NM", "place.free_spaces", "distance_m"
    )


def dock_weather(bikes: DataFrame, weather: DataFrame) -> DataFrame:
    """Every reading of a shared-bike dock with the weather last reported for its area, at most three hours old."""
    readings = with_area(compact_feed(weather, WEATHER)).select("AREA_CD", "CreateAt", "TEMP", "PRECIPITATION", "WIND_SPD")
    docks = with_area(compact_feed(bikes, BIKE)).select("SBIKE_SPOT_ID", "AREA_CD", "CreateAt", "SBIKE_PARKING_CNT")
    found = with_last_reading(docks, readings, "AREA_CD", dt.timedelta(hours=3), found_at="weather_at")
    return found.select(*docks.columns, "weather_at", "TEMP", "PRECIPITATION", "WIND_SPD")
