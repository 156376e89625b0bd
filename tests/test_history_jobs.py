"""Weather by time, events, forecasts and checks against plain Python; small cases are made up for the tests."""

import datetime as dt
import os
import unicodedata
from collections import Counter, defaultdict
from statistics import mean

import pytest

from citysnap import jobs
from citysnap.feeds import BIKE, EVENT, FEEDS, POPULATION, ROAD, WEATHER
from citysnap.functions.labels import CONGESTION_LEVELS
from citysnap.operators.asof import with_last_reading
from citysnap.plans.checks import NUMBERS, failing_rows
from citysnap.plans.events import event_register
from citysnap.plans.forecast import predicted_speeds
from citysnap.sources.tables import read_table
from tests.builders import at, feed_frame
from tests.test_analysis import compacted, hour, number

FOLDERS = ["odd", "sf0.001", "sf0.01"]


def rows_of(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("name", FOLDERS)
def test_dock_weather(spark, data_root, name):
    folder = os.path.join(data_root, name)
    weather = defaultdict(list)
    for r in compacted(spark, folder, WEATHER):
        weather[r["AREA_CD"]].append(r)
    expected = Counter()
    for r in compacted(spark, folder, BIKE):
        if r["AREA_CD"] is not None:
            found = [w for w in weather[r["AREA_CD"]] if dt.timedelta(0) <= r["CreateAt"] - w["CreateAt"] <= dt.timedelta(hours=3)]
            last = max(found, key=lambda w: w["CreateAt"], default={})
            expected[r["SBIKE_SPOT_ID"], r["AREA_CD"], r["CreateAt"], r["SBIKE_PARKING_CNT"], *map(last.get, ("CreateAt", "TEMP", "PRECIPITATION", "WIND_SPD"))] += 1
    assert Counter(tuple(r) for r in jobs.dock_weather(spark, folder).collect()) == expected


def test_last_reading(spark):
    ddl = "k string, CreateAt timestamp, v int"
    readings = spark.createDataFrame([("a", at("10:00"), 1), ("a", at("10:30"), None), ("b", at("10:00"), 3), ("b", at("10:00"), 2), (None, at("10:00"), 4)], ddl)
    asked = [("a", "09:59"), ("a", "10:00"), ("a", "10:00"), ("a", "10:29"), ("a", "11:30"), ("a", "11:31"), ("b", "10:01"), ("c", "10:01"), (None, "10:01")]
    rows = spark.createDataFrame([(k, at(t)) for k, t in asked], "k string, CreateAt timestamp")
    got = Counter((r.k, r.CreateAt, r.found_at, r.v) for r in with_last_reading(rows, readings, "k", dt.timedelta(hours=1)).collect())
    found = [None, "10:00", "10:00", "10:00", "10:30", None, "10:00", None, None]
    values = [None, 1, 1, 1, None, None, 3, None, None]
    assert got == Counter((k, at(t), f and at(f), v) for (k, t), f, v in zip(asked, found, values, strict=True))


@pytest.mark.parametrize("name", FOLDERS)
def test_event_crowd_effect(spark, data_root, name):
    folder = os.path.join(data_root, name)
    on = {(r["EVENT_NM"], r["EVENT_PLACE"], r["AREA_CD"], hour(r["CreateAt"])) for r in rows_of(read_table(spark, folder, EVENT.table)) if r["AREA_CD"] is not None}
    busy = {key[2:] for key in on}
    kinds = {r["AREA_CD"]: r["CATEGORY"] for r in rows_of(read_table(spark, folder, "areas")) if r["CATEGORY"] is not None}
    crowds, calm = {}, defaultdict(list)
    for r in compacted(spark, folder, POPULATION):
        low, high, key = number(r["AREA_PPLTN_MIN"]), number(r["AREA_PPLTN_MAX"]), (r["AREA_CD"], hour(r["CreateAt"]))
        if key[0] in kinds and low is not None and high is not None:
            crowds[key] = (low + high) / 2
            if key not in busy:
                calm[kinds[key[0]], key[1]].append(crowds[key])
    pairs = defaultdict(list)
    for event, place, area, at_hour in on:
        usual = calm.get((kinds.get(area), at_hour))
        pairs[event, place] += [(crowds[area, at_hour], mean(usual))] if usual and (area, at_hour) in crowds else []
    got = {(r.EVENT_NM, r.EVENT_PLACE): (r.hours, r.crowd, r.usual_crowd) for r in jobs.event_crowd_effect(spark, folder).collect()}
    assert got.keys() == pairs.keys()
    for key, found in pairs.items():
        assert got[key] == (len(found), *(pytest.approx(mean(side)) for side in zip(*found, strict=True))) if found else got[key] == (0, None, None)


def test_event_register_joins_spellings(spark):
    cafe = "Café  Fest"
    names = [cafe, unicodedata.normalize("NFD", cafe), " cafÉ　fest\t", "cafe fest", "ｃafé fest", None, "", " ", "한강", unicodedata.normalize("NFD", "한강")]
    rows = [{"EVENT_NM": n, "EVENT_PLACE": "P", "EVENT_PERIOD": str(i), "AREA_CD": f"A{i % 3}", "CreateAt": at(f"1{i}:00")} for i, n in enumerate(names)]
    rows += [rows[0], {**rows[2], "EVENT_PERIOD": None, "AREA_CD": None}, {**rows[1], "EVENT_PLACE": None}]
    got = {(r.EVENT_NM, r.EVENT_PLACE): tuple(r)[2:] for r in event_register(feed_frame(spark, EVENT, rows)).collect()}
    assert got == {
        (names[2], "P"): (None, 3, at("10:00"), at("12:00"), ["A0", "A1", "A2"]),
        (names[1], None): ("1", 1, at("11:00"), at("11:00"), ["A1"]),
        (names[3], "P"): ("3", 1, at("13:00"), at("13:00"), ["A0"]),
        (names[4], "P"): ("4", 1, at("14:00"), at("14:00"), ["A1"]),
        (None, "P"): ("5", 1, at("15:00"), at("15:00"), ["A2"]),
        (" ", "P"): ("7", 2, at("16:00"), at("17:00"), ["A0", "A1"]),
        (names[9], "P"): ("9", 2, at("18:00"), at("19:00"), ["A0", "A2"]),
    }


@pytest.mark.parametrize("name", FOLDERS)
def test_event_register_covers_the_history(spark, data_root, name):
    folder = os.path.join(data_root, name)
    history, register = rows_of(read_table(spark, folder, EVENT.table)), rows_of(jobs.event_register(spark, folder))
    assert sum(r["spellings"] for r in register) == len({(r["EVENT_NM"], r["EVENT_PLACE"]) for r in history})
    assert {a for r in register for a in r["areas"]} == {r["AREA_CD"] for r in history} - {None}
    known = {(r["EVENT_NM"], r["EVENT_PLACE"], r["EVENT_PERIOD"], r["CreateAt"]) for r in history}
    assert all((r["EVENT_NM"], r["EVENT_PLACE"], r["EVENT_PERIOD"], r["last_seen"]) in known for r in register)


def test_forecast_beats_the_mean(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    speeds = [(hour(r["CreateAt"]), r["AREA_CD"], number(r["AVG_ROAD_DATA_ROAD_TRAFFIC_SPD"])) for r in compacted(spark, folder, ROAD)]
    speeds = [s for s in speeds if None not in s]
    first = max(speeds)[0] - dt.timedelta(hours=11)
    usual = mean(s for at_hour, _, s in speeds if at_hour < first)
    got = jobs.forecast_road_speed(spark, folder).collect()
    assert Counter((r.hour_start, r.AREA_CD, r.observed) for r in got) == Counter(s for s in speeds if s[0] >= first) and len(got) >= 100
    assert mean(abs(r.observed - r.predicted) for r in got) <= 0.9 * mean(abs(r.observed - usual) for r in got)


def test_forecast_of_unknown_areas_and_hours(spark):
    learned = spark.createDataFrame([("a", 0, 10.0), ("a", 24, 10.0), ("b", 0, 40.0), ("b", 25, 20.0)], "AREA_CD string, hour long, speed double")
    asked = spark.createDataFrame([("a", 48), ("new", 48), ("new", 50)], "AREA_CD string, hour long")
    got = {(r.AREA_CD, r.hour): r.predicted for r in predicted_speeds(learned, asked).collect()}
    assert got["new", 48] == pytest.approx(20.0) and got["new", 50] == pytest.approx(20.0) and 10 < got["a", 48] < 20
    assert all(r.predicted is None for r in predicted_speeds(learned.limit(0), asked).collect())


@pytest.mark.parametrize("name", FOLDERS)
def test_check_histories(spark, data_root, name):
    folder = os.path.join(data_root, name)
    areas = {r["AREA_CD"] for r in rows_of(read_table(spark, folder, "areas"))}
    labels, expected = {label for label, _ in CONGESTION_LEVELS}, {}
    for feed in FEEDS:
        rows = rows_of(read_table(spark, folder, feed.table))
        groups = {(hour(r["CreateAt"]), *(r[k] for k in feed.keys)) for r in rows}
        for c in {"AREA_CD", *feed.keys}:
            expected[feed.table, "not_null", c] = sum(r[c] is None for r in rows)
        expected[feed.table, "known_area", "AREA_CD"] = sum(r["AREA_CD"] is not None and r["AREA_CD"] not in areas for r in rows)
        expected[feed.table, "unique", feed.keys[0]] = len(rows) - len(groups)
        if feed is POPULATION:
            expected[feed.table, "label", "AREA_CONGEST_LVL"] = sum(r["AREA_CONGEST_LVL"] not in labels | {None} for r in rows)
        for c in set(NUMBERS) & set(feed.columns):
            expected[feed.table, "number", c] = sum(r[c] is not None and number(r[c]) is None for r in rows)
    assert {tuple(r)[:3]: r.failures for r in jobs.check_histories(spark, folder).collect()} == expected


def test_failing_rows_are_whole(spark):
    areas = spark.createDataFrame([("P1",)], "AREA_CD string")
    rows = [{"AREA_CD": "P1", "CreateAt": at("10:00"), "TEMP": "1.5"}, {"AREA_CD": "P1", "CreateAt": at("10:30"), "TEMP": " 2"}, {"AREA_CD": "P1 ", "CreateAt": at("10:30"), "WIND_SPD": "-"}]
    got = {(r.rule, r.column_name, r.AREA_CD, r.CreateAt, r.TEMP, r.WIND_SPD) for r in failing_rows(feed_frame(spark, WEATHER, rows), WEATHER, areas).collect()}
    assert got == {
        ("unique", "AREA_CD", "P1", at("10:30"), " 2", None), ("number", "TEMP", "P1", at("10:30"), " 2", None),
        ("known_area", "AREA_CD", "P1 ", at("10:30"), None, "-"), ("number", "WIND_SPD", "P1 ", at("10:30"), None, "-"),
    }
