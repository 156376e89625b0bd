"""Analysis jobs against plain Python over the compacted rows; list values in the small cases are made up."""

import json
import os
import re
from collections import defaultdict

import pytest

from citysnap import jobs
from citysnap.feeds import CHARGER, FEEDS, POPULATION, SUBWAY
from citysnap.functions.labels import CONGESTION_LEVELS
from citysnap.operators.dedup import compact_feed
from citysnap.plans.analysis import area_hourly_facts, charger_status_periods, population_forecast_accuracy
from citysnap.plans.details import LIST_COLUMNS, column_names, detail_tables
from citysnap.sources.tables import read_table
from tests.builders import at, feed_frame

FOLDERS = ["odd", "sf0.001"]


def compacted(spark, folder, feed):
    return [r.asDict() for r in compact_feed(read_table(spark, folder, feed.table), feed).collect()]


def number(text):
    return float(text) if isinstance(text, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None


def parsed(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return text


def hour(time):
    return time.replace(minute=0, second=0, microsecond=0)


def added(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


@pytest.mark.parametrize("name", FOLDERS)
def test_area_hourly_facts(spark, data_root, name):
    folder = os.path.join(data_root, name)
    rows = defaultdict(lambda: defaultdict(list))
    for feed in FEEDS:
        for r in compacted(spark, folder, feed):
            if r["AREA_CD"] is not None:
                rows[r["AREA_CD"], hour(r["CreateAt"])][feed.section].append(r)

    def free(r):
        total, used = number(r["CPCTY"]), number(r["CUR_PRK_CNT"])
        return None if total is None or used is None else total - used

    expected = {}
    for key, by in rows.items():
        one = {k: v for s in ("LIVE_PPLTN_STTS", "ROAD_TRAFFIC_STTS", "WEATHER_STTS", "LIVE_CMRCL_STTS") for r in by[s] for k, v in r.items()}
        expected[key] = (
            dict(CONGESTION_LEVELS).get(one.get("AREA_CONGEST_LVL")),
            *(number(one.get(c)) for c in ("AREA_PPLTN_MIN", "AREA_PPLTN_MAX", "AVG_ROAD_DATA_ROAD_TRAFFIC_SPD", "TEMP", "AREA_SH_PAYMENT_CNT")),
            *(len(by[s]) for s in ("CHARGER_STTS", "EVENT_STTS", "SUB_STTS")),
            added(number(r["SBIKE_PARKING_CNT"]) for r in by["SBIKE_STTS"]),
            added(map(free, by["PRK_STTS"])),
        )
    got = jobs.area_hourly_facts(spark, folder)
    assert got.columns[2:] == ["congest_level", "population_min", "population_max", "road_speed", "temp", "payments", "chargers", "events", "subway_stations", "bikes", "parking_free"]
    found = got.collect()
    assert len(found) == len(expected) and {(r[0], r[1]): tuple(r[2:]) for r in found} == expected


@pytest.mark.parametrize("name", FOLDERS)
def test_charger_status_periods(spark, data_root, name):
    folder = os.path.join(data_root, name)
    readings = defaultdict(dict)
    for r in compacted(spark, folder, CHARGER):
        items = parsed(r["CHARGER_DETAILS"])
        for item in items if isinstance(items, list) and r["STAT_ID"] is not None else []:
            if isinstance(item, dict) and isinstance(item.get("CHARGER_ID"), str) and isinstance(item.get("CHARGER_STAT"), str):
                readings[r["STAT_ID"], item["CHARGER_ID"]].setdefault(r["CreateAt"], item["CHARGER_STAT"])
    expected = []
    for key, by_time in readings.items():
        runs = []
        for time, status in sorted(by_time.items()):
            if runs and runs[-1][0] == status:
                runs[-1][3] += 1
            else:
                if runs:
                    runs[-1][2] = time
                runs.append([status, time, None, 1])
        expected += [(*key, *run) for run in runs]
    got = [tuple(r) for r in jobs.charger_status_periods(spark, folder).collect()]
    assert expected and sorted(got, key=str) == sorted(expected, key=str)


def test_charger_periods_at_the_edges(spark):
    def station(time, details, station="S1"):
        return {"STAT_ID": station, "AREA_CD": "P1", "CreateAt": at(time), "CHARGER_DETAILS": details}

    def listed(*pairs):
        return json.dumps([{"CHARGER_ID": i, "CHARGER_STAT": s} for i, s in pairs])

    rows = [
        station("08:00", listed(("1", "on"), ("1", "off"), (2, "on"), ("3", None))),
        station("09:00", listed(("1", "on")) + "]"),
        station("12:00", listed(("1", "on"))),
        station("13:00", '["1", null, {"CHARGER_ID": "1", "CHARGER_STAT": "On"}]'),
        station("14:00", ""),
        station("15:00", None),
        station("15:00", listed(("1", "on")), None),
    ]
    got = sorted(tuple(r) for r in charger_status_periods(feed_frame(spark, CHARGER, rows)).collect())
    assert got == [("S1", "1", "On", at("13:00"), None, 1), ("S1", "1", "on", at("08:00"), at("13:00"), 2)]
    assert charger_status_periods(feed_frame(spark, CHARGER, [])).count() == 0


def test_forecast_accuracy(spark):
    def poll(time, level, low, high, forecasts, area="P1"):
        return {"AREA_CD": area, "CreateAt": at(time), "AREA_CONGEST_LVL": level, "AREA_PPLTN_MIN": low, "AREA_PPLTN_MAX": high, "FCST_PPLTN": forecasts}

    def forecast(time, level, low, high):
        return {"FCST_TIME": time, "FCST_CONGEST_LVL": level, "FCST_PPLTN_MIN": low, "FCST_PPLTN_MAX": high}

    sent = json.dumps([
        forecast("2026-03-02 09:59", "a", "100", 200),
        forecast("2026-03-02 09:00", None, "100", "many"),
        forecast("2026-03-02 10:30", "b", "10", "20.5"),
        forecast("2026-03-02 08:59", "a", "1", "2"),
        forecast("2026-03-02 23:00", "a", "1", "2"),
        forecast("2026-02-30 09:00", "a", "1", "2"),
        forecast("soon", "a", "1", "2"),
        7,
    ])
    rows = [poll("08:05", "a", "1", "2", sent), poll("09:05", "a", "110", "210", "{}"), poll("10:05", None, "10", "20", sent[:-1]), poll("09:05", "a", "1", "1", sent, None)]
    frame = feed_frame(spark, POPULATION, rows)
    expected = [("P1", 1, 2, 1, 10.0), ("P1", 2, 1, 0, 0.25)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in (zone, "Asia/Seoul"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert sorted(tuple(r) for r in population_forecast_accuracy(frame).collect()) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("name", FOLDERS)
def test_forecast_accuracy_of_the_history(spark, data_root, name):
    folder = os.path.join(data_root, name)
    polls = [r for r in compacted(spark, folder, POPULATION) if r["AREA_CD"] is not None]
    observed = {(r["AREA_CD"], hour(r["CreateAt"]).strftime("%Y-%m-%d %H")): r for r in polls}
    expected = defaultdict(lambda: [0, 0])
    for r in polls:
        items = parsed(r["FCST_PPLTN"])
        for item in items if isinstance(items, list) else []:
            seen = observed.get((r["AREA_CD"], str(item.get("FCST_TIME"))[:13])) if isinstance(item, dict) else None
            lead = int((hour(seen["CreateAt"]) - hour(r["CreateAt"])).total_seconds() // 3600) if seen else 0
            if lead > 0:
                counts = expected[r["AREA_CD"], lead]
                counts[0] += 1
                counts[1] += seen["AREA_CONGEST_LVL"] is not None and seen["AREA_CONGEST_LVL"] == item.get("FCST_CONGEST_LVL")
    got = {(r.AREA_CD, r.lead_hours): [r.forecasts, r.level_hits] for r in jobs.population_forecast_accuracy(spark, folder).collect()}
    assert expected and got == expected


@pytest.mark.parametrize("name", FOLDERS)
def test_detail_tables(spark, data_root, name):
    folder = os.path.join(data_root, name)
    expected = []
    for feed, column in LIST_COLUMNS:
        values = [parsed(r[column]) for r in compacted(spark, folder, feed)]
        empty = [v for v in values if v in (None, "", [])]
        lists = [v for v in values if v and isinstance(v, list) and all(isinstance(x, dict) for x in v)]
        items = [x for v in lists for x in v]
        expected.append((column, len(values), len(empty), len(values) - len(empty) - len(lists), len(items), sorted({k for x in items for k in x})))
    assert [tuple(r) for r in jobs.detail_tables(spark, folder).collect()] == expected


def test_child_rows_and_rejected_lists(spark, scratch):
    lists = ['[{"A": 1, "a": "x", "area_cd": [1]}, {"A": null}]', "[1]", "[] []", " null ", '"text"', '[{"A": 1}, null]']
    rows = [{"SUB_STN_NM": f"N{i}", "AREA_CD": "P1", "CreateAt": at("08:00"), "SUB_DETAIL": v} for i, v in enumerate(lists)]
    histories = {f.table: feed_frame(spark, f, rows if f is SUBWAY else []) for f in FEEDS}
    got = {r.column_name: tuple(r)[1:] for r in detail_tables(spark, histories, scratch).collect()}
    assert got["SUB_DETAIL"] == (6, 1, 4, 2, ["A", "a", "area_cd"]) and got["NEWS_LIST"] == (0, 0, 0, 0, [])
    child = spark.read.parquet(f"{scratch}/SUB_DETAIL")
    assert child.columns == ["SUB_STN_NM", "AREA_CD", "CreateAt", "position", "A", "a_2", "area_cd_2"]
    assert sorted(tuple(r)[3:] for r in child.collect()) == [(0, "1", "x", "[1]"), (1, None, None, None)]
    assert {r.SUB_STN_NM for r in spark.read.parquet(f"{scratch}/SUB_DETAIL_rejected").collect()} == {"N1", "N2", "N4", "N5"}
    assert column_names(["b_2", "B", "b", ""], ["b"]) == {"b_2": "b_2", "B": "B_3", "b": "b_4", "": "unnamed"}


def test_facts_without_rows(spark):
    assert area_hourly_facts({f.table: feed_frame(spark, f, []) for f in FEEDS}).count() == 0
