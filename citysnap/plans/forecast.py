"""Road speed forecasts from each area's usual day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citysnap.feeds import ROAD
from citysnap.functions.time import poll_hour
from citysnap.functions.values import plain_number
from citysnap.operators.dedup import compact_feed
from citysnap.operators.snapshot import with_area

#: Readings at which an area's own mean counts half, against the city's; the same for one of its hours of the day.
AREA_WEIGHT, HOUR_WEIGHT = 1.0, 3.0


def road_speeds(road: DataFrame) -> DataFrame:
    """``AREA_CD``, ``hour`` (whole hours since 1970) and ``speed`` of every compacted row that has a readable speed."""
    speed = plain_number("AVG_ROAD_DATA_ROAD_TRAFFIC_SPD")
    return with_area(compact_feed(road, ROAD)).select("AREA_CD", poll_hour("CreateAt").alias("hour"), speed.alias("speed")).where("speed is not null")


def predicted_speeds(learned: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked`` (``AREA_CD``, ``hour`` and more) with ``predicted``, learned from rows like those of ``road_speeds``.

    A prediction is the city's mean speed at that hour of the day, plus how
    far the area usually lies from the city, plus how far it does at that
    hour.  The last two count less the fewer readings they rest on, so a new
    area starts with the city's day.  It is NULL only if nothing was learned.

    The history is summed once to a row for each area and hour of the day;
    all else reads that summary.
    """
    clock = F.pmod("hour", F.lit(24)).alias("_clock")
    summary = learned.groupBy("AREA_CD", clock).agg(F.sum("speed").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    city = summary.groupBy("_clock").agg((F.sum("_sum") / F.sum("_n")).alias("_city"))
    apart = summary.join(city, "_clock").withColumn("_apart", F.col("_sum") - F.col("_n") * F.col("_city"))
    area = Window.partitionBy("AREA_CD")
    of_area = apart.withColumn("_area", F.sum("_apart").over(area) / (F.sum("_n").over(area) + AREA_WEIGHT))
    of_hour = (F.col("_apart") - F.col("_n") * F.col("_area")) / (F.col("_n") + HOUR_WEIGHT)
    days = of_area.groupBy("AREA_CD").agg(F.first("_area").alias("_area"), F.map_from_entries(F.collect_list(F.struct("_clock", of_hour))).alias("_hours"))
    mean = summary.select(F.sum("_sum") / F.sum("_n")).scalar()
    at = asked.withColumn("_clock", F.pmod("hour", F.lit(24))).join(city, "_clock", "left").join(days, "AREA_CD", "left")
    own = F.coalesce("_area", F.lit(0.0)) + F.coalesce(F.col("_hours")[F.col("_clock")], F.lit(0.0))
    return at.withColumn("predicted", F.coalesce(F.col("_city"), mean) + own).select(*asked.columns, "predicted")


def next_hours(speeds: DataFrame, hours: int) -> DataFrame:
    """The forecast of every known area for the ``hours`` clock hours after the newest row."""
    newest = speeds.select(F.max("hour")).scalar()
    asked = speeds.select("AREA_CD").distinct().select("AREA_CD", F.explode(F.sequence(newest + 1, newest + hours)).alias("hour"))
    return _with_start(predicted_speeds(speeds, asked), "predicted")


def tested_forecast(speeds: DataFrame, hours: int) -> DataFrame:
    """The forecast for the last ``hours`` known clock hours, learned from earlier ones only, beside what was observed."""
    last_learned = speeds.select(F.max("hour") - hours).scalar()
    asked = speeds.where(F.col("hour") > last_learned).withColumnRenamed("speed", "observed")
    return _with_start(predicted_speeds(speeds.where(F.col("hour") <= last_learned), asked), "observed", "predicted")


def _with_start(df: DataFrame, *columns: str) -> DataFrame:
    return df.select("AREA_CD", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), *columns)
