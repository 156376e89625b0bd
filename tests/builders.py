"""Small frames built by the tests themselves."""

from __future__ import annotations

import datetime as dt
import json

from citysnap.feeds import Feed

DAY = dt.datetime(2026, 3, 2)


def at(hhmm: str, day: dt.datetime = DAY) -> dt.datetime:
    """A time on the test day from ``HH:MM`` or ``HH:MM:SS``."""
    parts = [int(p) for p in hhmm.split(":")]
    return day.replace(hour=parts[0], minute=parts[1], second=parts[2] if len(parts) > 2 else 0)


def feed_frame(spark, feed: Feed, rows: list[dict]):
    """A history frame of ``feed`` with the given column values, other columns NULL."""
    data = [tuple(r.get(c) for c in feed.columns) for r in rows]
    return spark.createDataFrame(data, feed.schema)


RESPONSE_DDL = (
    "AREA_CD string, CreateAt timestamp, status_code int, body string, "
    "fetch_error string, landed_at timestamp"
)


def response(area: str, created: dt.datetime, city=None, *, body=None, error=None, landed=None):
    """One landed response; ``city`` is the CITYDATA object, or pass ``body`` raw."""
    if body is None and city is not None:
        body = json.dumps({"CITYDATA": city}, ensure_ascii=False)
    landed = landed or created + dt.timedelta(seconds=1)
    return (area, created, None if error else 200, body, error, landed)
