"""The nearest place to each point on the globe, without comparing all pairs.

Points become places on the unit sphere in space, which has neither poles nor
a date line to care for.  Space is cut into boxes, and each box into 8 x 8 x 8
smaller ones, down to some 400 m.  From level to level a point keeps only the
boxes that can hold its nearest place: those no farther than a place already
known from another box.  Only places in the last boxes are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")
#: Halvings of space at each level; every level adds three.
LEVELS = (3, 6, 9, 12, 15)
#: Allowance for rounding when boxes are compared, in earth radii (6 micrometres).
SLACK = 1e-12


def _in_space(df: DataFrame) -> DataFrame:
    lng, lat = F.radians("lng"), F.radians("lat")
    return df.withColumns({"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)})


def _box(axis: str, level: int) -> Column:
    """The number of the box along one axis; the last one includes its far side."""
    return F.least(F.floor((F.col(axis) + 1) * 2.0 ** (level - 1)), F.lit(2**level - 1))


def _length(parts: list[Column]) -> Column:
    return F.sqrt(sum((p * p for p in parts[1:]), parts[0] * parts[0]))


def great_circle_m(lng_a: Column, lat_a: Column, lng_b: Column, lat_b: Column) -> Column:
    """Distance in metres on a sphere, from degrees (haversine formula)."""
    north, east = F.sin(F.radians(lat_b - lat_a) / 2), F.sin(F.radians(lng_b - lng_a) / 2)
    h = north * north + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * east * east
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def nearest_places(points: DataFrame, places: DataFrame) -> DataFrame:
    """For each distinct point (``lng``, ``lat``), the nearest place as ``place`` and its ``distance_m``.

    ``places`` has ``lng``, ``lat`` and ``place``; of equally near ones the
    smallest ``place`` wins.  All coordinates must be valid degrees.  No row
    is returned if there are no places.  ``places`` is read once a level, so
    store it first when it is costly to compute.
    """
    places = _in_space(places.groupBy("lng", "lat").agg(F.min("place").alias("place")))
    near = _in_space(points.select("lng", "lat").distinct()).withColumns({f"in_{a}": F.lit(0).cast("bigint") for a in AXES})
    for level in LEVELS:
        size = 2.0 ** (1 - level)
        boxes = places.groupBy(*[_box(a, level).alias(f"box_{a}") for a in AXES]).agg(F.min(F.struct(*AXES)).alias("one"))
        boxes = boxes.withColumns({f"in_{a}": F.shiftright(f"box_{a}", 3) for a in AXES})
        low = {a: F.col(f"box_{a}") * size - 1 for a in AXES}
        gap = _length([F.greatest(low[a] - F.col(a), F.col(a) - low[a] - size, F.lit(0.0)) for a in AXES])
        known = F.min(_length([F.col("one")[a] - F.col(a) for a in AXES])).over(Window.partitionBy("lng", "lat"))
        reached = near.join(boxes, [f"in_{a}" for a in AXES]).withColumns({"gap": gap, "known": known})
        near = reached.where(F.col("gap") <= F.col("known") + SLACK).select("lng", "lat", *AXES, *[F.col(f"box_{a}").alias(f"in_{a}") for a in AXES])
    found = places.select(F.col("lng").alias("to_lng"), F.col("lat").alias("to_lat"), "place", *[_box(a, LEVELS[-1]).alias(f"in_{a}") for a in AXES])
    measured = near.join(found, [f"in_{a}" for a in AXES]).select(
        "lng", "lat", F.struct(great_circle_m(*map(F.col, ("lng", "lat", "to_lng", "to_lat"))).alias("distance_m"), "place").alias("best")
    )
    return measured.groupBy("lng", "lat").agg(F.min("best").alias("best")).select("lng", "lat", "best.place", "best.distance_m")
