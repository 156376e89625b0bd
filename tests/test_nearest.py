"""Nearest places against comparing all pairs; the points and car parks are made up or from the given tables."""

import math
import os
import random
import re

import pytest

from citysnap import jobs
from citysnap.feeds import EVENT, PARKING
from citysnap.operators.nearest import nearest_places
from citysnap.plans.analysis import event_nearest_parking, free_parking
from tests.builders import at, feed_frame


def metres(a, b):
    (x1, y1), (x2, y2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1.0, math.sqrt(h)))


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(5)
    city = [(127 + rng.gauss(0, 0.05), 37.5 + rng.gauss(0, 0.05)) for _ in range(300)]
    world = [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(60)]
    edges = [(180.0, 0.0), (-180.0, 1.0), (0.0, 90.0), (0.0, -90.0), (0.0, 0.0), (90.0, 0.0)]
    for places in (city, city[:150] + world[:30] + edges[1:4], city[:1]):
        points = city[100:] + world + edges
        frame = spark.createDataFrame([(*p, i) for i, p in enumerate(places)], "lng double, lat double, place int")
        found = {(r.lng, r.lat): r for r in nearest_places(spark.createDataFrame(points + points[:9], "lng double, lat double"), frame).collect()}
        assert len(found) == len(set(points))
        for p in points:
            assert found[p].distance_m == pytest.approx(min(metres(p, q) for q in places), abs=1e-3)
            assert found[p].distance_m == pytest.approx(metres(p, places[found[p].place]), abs=1e-3)


def test_events_and_car_parks_at_the_edges(spark):
    def park(code, lng, lat, capacity="10", used="4"):
        return {"PRK_CD": code, "PRK_NM": f"n{code}", "LNG": lng, "LAT": lat, "CPCTY": capacity, "CUR_PRK_CNT": used, "CreateAt": at("08:00")}

    parks = [park("b", "127.0", "37.5"), park("a", "127.00", "37.5"), park("c", "127.1", "37.5", used="10"), park("d", "127.1", "37.5", "many"), park(None, "127.1", "37.5"), park("e", "127.1", "95"), park("f", None, "37.5")]
    events = [{"EVENT_NM": n, "EVENT_X": x, "EVENT_Y": y, "CreateAt": at("08:00")} for n, x, y in [("far", "127.1", "37.5"), ("none", None, "37.5"), ("text", "1e2", "37.5"), ("range", "200", "37.5"), ("here", "127", "37.5")]]
    events = feed_frame(spark, EVENT, events)
    got = {r.EVENT_NM: tuple(r)[3:] for r in event_nearest_parking(events, free_parking(feed_frame(spark, PARKING, parks))).collect()}
    assert got["here"] == ("a", "na", 6.0, 0.0) and got["far"][:3] == ("a", "na", 6.0)
    assert got["far"][3] == pytest.approx(metres((127, 37.5), (127.1, 37.5)))
    assert got["none"] == got["text"] == got["range"] == (None,) * 4 and len(got) == 5
    none = event_nearest_parking(events, free_parking(feed_frame(spark, PARKING, []))).collect()
    assert len(none) == 5 and all(r.PRK_CD is None for r in none)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_current_events(spark, data_root, name):
    folder = os.path.join(data_root, name)

    def number(text, limit=math.inf):
        value = float(text) if text is not None and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None
        return value if value is not None and abs(value) <= limit else None

    parks = []
    for r in jobs.latest_parking(spark, folder).collect():
        values = number(r.LNG, 180), number(r.LAT, 90), number(r.CPCTY), number(r.CUR_PRK_CNT)
        if r.PRK_CD is not None and None not in values and values[2] > values[3]:
            parks.append((values[:2], r.PRK_CD, r.PRK_NM, values[2] - values[3]))
    got = {(r.EVENT_NM, r.EVENT_PLACE): r for r in jobs.event_nearest_parking(spark, folder).collect()}
    events = jobs.latest_event(spark, folder).collect()
    assert len(got) == len(events) > 0
    for e in events:
        here, row = (number(e.EVENT_X, 180), number(e.EVENT_Y, 90)), got[e.EVENT_NM, e.EVENT_PLACE]
        best = min(((metres(here, p), *rest) for p, *rest in parks), default=None, key=lambda p: p[:2]) if None not in here else None
        assert row.AREA_CD == e.AREA_CD and (row.PRK_CD, row.PRK_NM, row.free_spaces) == (best[1:] if best else (None,) * 3)
        assert row.distance_m == (pytest.approx(best[0], abs=1e-3) if best else None)
