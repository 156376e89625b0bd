"""Hand-written cases with results worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from citysnap.feeds import CHARGER, EVENT, POPULATION, ROAD, SUBWAY, WEATHER
from citysnap.operators.dedup import compact_feed
from citysnap.operators.snapshot import latest, latest_per_area
from citysnap.plans.silver import (
    SILVER_MODELS, build_model, charger_traffic, event_population, traffic_population, weather_event,
)
from tests.builders import at, feed_frame

M3 = SILVER_MODELS[2]


def road(spark, rows):
    return feed_frame(
        spark, ROAD,
        [{"AREA_CD": a, "CreateAt": at(t), "AVG_ROAD_DATA_ROAD_TRAFFIC_SPD": s} for a, t, s in rows],
    )


def population(spark, rows):
    return feed_frame(
        spark, POPULATION,
        [
            {"AREA_CD": a, "CreateAt": at(t), "AREA_CONGEST_LVL": lvl, "AREA_PPLTN_MIN": lo, "AREA_PPLTN_MAX": hi}
            for a, t, lvl, lo, hi in rows
        ],
    )


def traffic_case(spark):
    r = road(spark, [
        ("POI001", "10:00", "20"),
        ("POI001", "11:00", "25"),
        ("POI001", "11:30", "99"),
        ("POI002", "10:00", "30"),
        ("POI003", "11:00", "15"),
        ("POI004", "11:00", "40"),
        (None, "12:00", "1"),
    ])
    p = population(spark, [
        ("POI001", "11:00", "약간 붐빔", "1000", "1500"),
        ("POI002", "11:00", "붐빔", "4000", "4500"),
        ("POI003", "10:00", "여유", "100", "200"),
        ("POI004", "11:00", "other", "200", "300"),
    ])
    return r, p


def _nulls_first(row):
    return tuple((v is not None, v) for v in row)


def picked(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_nulls_first)


def test_traffic_population_newest_poll_of_each_table(spark):
    r, p = traffic_case(spark)
    out = build_model(M3, r, p)
    assert picked(out, "AREA_CD", "ROAD_TRAFFIC_SPD", "AREA_CONGEST_LVL", "AREA_PPLTN_MIN", "AREA_PPLTN_MAX", "Country_code") == [
        ("POI001", "25", 3, "1000", "1500", "KR-11"),
        ("POI003", "15", None, None, None, "KR-11"),
        ("POI004", "40", None, "200", "300", "KR-11"),
    ]


def test_traffic_population_per_area(spark):
    r, p = traffic_case(spark)
    out = build_model(M3, r, p, per_area=True)
    assert picked(out, "AREA_CD", "ROAD_TRAFFIC_SPD", "AREA_CONGEST_LVL") == [
        ("POI001", "25", 3), ("POI002", "30", 4), ("POI003", "15", 1), ("POI004", "40", None),
    ]


def test_null_area_never_sets_the_newest_poll(spark):
    r, _ = traffic_case(spark)
    newest = latest(compact_feed(r, ROAD))
    assert {row["CreateAt"] for row in newest.collect()} == {at("11:00")}


def test_hour_boundary_keeps_both(spark):
    r = road(spark, [("POI001", "10:59:59", "1"), ("POI001", "11:00:00", "2")])
    assert picked(compact_feed(r, ROAD), "AVG_ROAD_DATA_ROAD_TRAFFIC_SPD") == [("1",), ("2",)]


def test_shared_entity_keeps_smallest_area(spark):
    c = feed_frame(spark, CHARGER, [
        {"STAT_ID": "S1", "AREA_CD": "POI002", "CreateAt": at("11:00")},
        {"STAT_ID": "S1", "AREA_CD": "POI001", "CreateAt": at("11:00")},
    ])
    assert picked(compact_feed(c, CHARGER), "STAT_ID", "AREA_CD") == [("S1", "POI001")]


def test_null_area_loses_ties_but_earlier_null_wins(spark):
    c = feed_frame(spark, CHARGER, [
        {"STAT_ID": "S1", "AREA_CD": None, "CreateAt": at("11:00")},
        {"STAT_ID": "S1", "AREA_CD": "POI009", "CreateAt": at("11:00")},
        {"STAT_ID": "S2", "AREA_CD": None, "CreateAt": at("11:00")},
        {"STAT_ID": "S2", "AREA_CD": "POI001", "CreateAt": at("11:05")},
    ])
    assert picked(compact_feed(c, CHARGER), "STAT_ID", "AREA_CD") == [("S1", "POI009"), ("S2", None)]


def test_interchange_keeps_one_line(spark):
    s = feed_frame(spark, SUBWAY, [
        {"SUB_STN_NM": "Central", "SUB_STN_LINE": "9", "AREA_CD": "POI001", "CreateAt": at("11:00")},
        {"SUB_STN_NM": "Central", "SUB_STN_LINE": "2", "AREA_CD": "POI001", "CreateAt": at("11:00")},
    ])
    assert picked(compact_feed(s, SUBWAY), "SUB_STN_LINE") == [("2",)]


def test_exact_text_keys_stay_apart(spark):
    # Trailing space and case make different keys.
    e = feed_frame(spark, EVENT, [
        {"EVENT_NM": "Fair", "EVENT_PLACE": "Plaza", "AREA_CD": "POI001", "CreateAt": at("11:00")},
        {"EVENT_NM": "Fair ", "EVENT_PLACE": "Plaza", "AREA_CD": "POI001", "CreateAt": at("11:01")},
        {"EVENT_NM": "fair", "EVENT_PLACE": "Plaza", "AREA_CD": "POI001", "CreateAt": at("11:02")},
        {"EVENT_NM": None, "EVENT_PLACE": None, "AREA_CD": "POI001", "CreateAt": at("11:03")},
        {"EVENT_NM": None, "EVENT_PLACE": None, "AREA_CD": "POI001", "CreateAt": at("11:04")},
    ])
    assert picked(compact_feed(e, EVENT), "EVENT_NM", "CreateAt") == [
        (None, at("11:03")), ("Fair", at("11:00")), ("Fair ", at("11:01")), ("fair", at("11:02")),
    ]


def test_second_poll_adds_only_unseen_keys(spark):
    c = feed_frame(spark, CHARGER, [
        {"STAT_ID": "S1", "AREA_CD": "POI001", "CreateAt": at("11:00")},
        {"STAT_ID": "S1", "AREA_CD": "POI001", "CreateAt": at("11:30")},
        {"STAT_ID": "S2", "AREA_CD": "POI001", "CreateAt": at("11:30")},
    ])
    compacted = compact_feed(c, CHARGER)
    assert picked(compacted, "STAT_ID", "CreateAt") == [("S1", at("11:00")), ("S2", at("11:30"))]
    r = road(spark, [("POI001", "11:00", "25")])
    out = charger_traffic(latest(compacted), latest(compact_feed(r, ROAD)))
    assert picked(out, "CHARGER_ID", "ROAD_SPEED") == [("S2", "25")]


def test_sides_may_come_from_different_polls(spark):
    e = feed_frame(spark, EVENT, [{"EVENT_NM": "Fair", "EVENT_PLACE": "Plaza", "AREA_CD": "POI001", "CreateAt": at("11:00")}])
    p = population(spark, [("POI001", "10:00", "보통", "1", "2")])
    out = event_population(latest(e), latest(p))
    assert picked(out, "EVENT_NM", "AREA_CONGEST_LVL") == [("Fair", "보통")]


def test_event_count_is_a_name(spark):
    w = feed_frame(spark, WEATHER, [{"AREA_CD": "POI001", "TEMP": "3.5", "WIND_SPD": "1.2", "CreateAt": at("11:00")}])
    e = feed_frame(spark, EVENT, [
        {"EVENT_NM": "Fair", "EVENT_PLACE": "Plaza", "AREA_CD": "POI001", "CreateAt": at("11:00")},
        {"EVENT_NM": "Fair", "EVENT_PLACE": "Park", "AREA_CD": "POI001", "CreateAt": at("11:00")},
        {"EVENT_NM": "Show", "EVENT_PLACE": "Hall", "AREA_CD": "POI001", "CreateAt": at("11:00")},
    ])
    out = weather_event(latest(w), latest(e))
    assert picked(out, "AREA_CD", "EVENT_COUNT") == [("POI001", "Fair"), ("POI001", "Show")]


def test_weather_without_events_keeps_its_row(spark):
    w = feed_frame(spark, WEATHER, [
        {"AREA_CD": "POI001", "TEMP": "1", "CreateAt": at("11:00")},
        {"AREA_CD": "POI002", "TEMP": "2", "CreateAt": at("11:00")},
    ])
    e = feed_frame(spark, EVENT, [{"EVENT_NM": "Fair", "EVENT_PLACE": "Plaza", "AREA_CD": "POI001", "CreateAt": at("11:00")}])
    out = weather_event(latest(w), latest(e))
    assert picked(out, "AREA_CD", "TEMP", "EVENT_COUNT") == [("POI001", "1", "Fair"), ("POI002", "2", None)]


def test_empty_sides(spark):
    r, _ = traffic_case(spark)
    empty_pop = population(spark, [])
    out = traffic_population(latest(compact_feed(r, ROAD)), latest(empty_pop))
    assert picked(out, "AREA_CD", "AREA_CONGEST_LVL", "AREA_PPLTN_MIN") == [
        ("POI001", None, None), ("POI003", None, None), ("POI004", None, None),
    ]
    assert traffic_population(latest(road(spark, [])), latest(empty_pop)).count() == 0


def test_latest_per_area_keeps_ties(spark):
    c = feed_frame(spark, CHARGER, [
        {"STAT_ID": "S1", "AREA_CD": "POI001", "CreateAt": at("11:00")},
        {"STAT_ID": "S2", "AREA_CD": "POI001", "CreateAt": at("11:00")},
        {"STAT_ID": "S3", "AREA_CD": "POI001", "CreateAt": at("10:00")},
        {"STAT_ID": "S4", "AREA_CD": "POI002", "CreateAt": at("09:00")},
    ])
    assert picked(latest_per_area(c), "STAT_ID") == [("S1",), ("S2",), ("S4",)]


def test_congestion_labels_are_exact(spark):
    p = population(spark, [
        (f"POI00{i}", "11:00", lvl, None, None)
        for i, lvl in enumerate(["여유", "보통", "약간 붐빔", "붐빔", "보통 ", "약간붐빔", "정보없음", None])
    ])
    r = road(spark, [(f"POI00{i}", "11:00", "1") for i in range(8)])
    out = traffic_population(latest(r), latest(p))
    assert picked(out, "AREA_CD", "AREA_CONGEST_LVL") == [
        ("POI000", 1), ("POI001", 2), ("POI002", 3), ("POI003", 4),
        ("POI004", None), ("POI005", None), ("POI006", None), ("POI007", None),
    ]


def test_compaction_laws(spark, data_root):
    import os
    from citysnap.sources.tables import read_table
    folder = os.path.join(data_root, "odd")
    for feed in (CHARGER, SUBWAY, POPULATION):
        raw = read_table(spark, folder, feed.table)
        once = compact_feed(raw, feed)
        twice = compact_feed(once, feed)
        shuffled = compact_feed(raw.orderBy(F.rand(7)).repartition(5), feed)
        a = sorted(once.collect(), key=repr)
        assert a == sorted(twice.collect(), key=repr)
        assert a == sorted(shuffled.collect(), key=repr)
        assert once.subtract(raw).count() == 0
        hours = [dt.datetime(2026, 3, 2, 5), dt.datetime(2026, 3, 2, 6)]
        part = raw.where((F.col("CreateAt") >= hours[0]) & (F.col("CreateAt") < hours[1]))
        alone = compact_feed(part, feed)
        within = once.where((F.col("CreateAt") >= hours[0]) & (F.col("CreateAt") < hours[1]))
        assert sorted(alone.collect(), key=repr) == sorted(within.collect(), key=repr)


def test_newest_hour_without_area_survivors_falls_back(spark):
    from citysnap.operators.snapshot import latest_by_hour
    c = feed_frame(spark, CHARGER, [
        {"STAT_ID": "S1", "AREA_CD": None, "CreateAt": at("11:00")},
        {"STAT_ID": "S1", "AREA_CD": "POI001", "CreateAt": at("11:05")},
        {"STAT_ID": "S2", "AREA_CD": "POI001", "CreateAt": at("10:00")},
        {"STAT_ID": "S3", "AREA_CD": None, "CreateAt": at("12:00")},
    ])
    got = latest_by_hour(c, lambda rows: compact_feed(rows, CHARGER))
    assert picked(got, "STAT_ID", "CreateAt") == [("S2", at("10:00"))]
    assert picked(latest(compact_feed(c, CHARGER)), "STAT_ID", "CreateAt") == [("S2", at("10:00"))]
    empty = feed_frame(spark, CHARGER, [{"STAT_ID": "S9", "AREA_CD": None, "CreateAt": at("09:00")}])
    assert latest_by_hour(empty, lambda rows: compact_feed(rows, CHARGER)).count() == 0


def test_newest_hour_snapshot_equals_full_compaction(spark, data_root):
    import os
    from citysnap.feeds import FEEDS
    from citysnap.operators.snapshot import latest_by_hour
    from citysnap.sources.tables import read_table
    folder = os.path.join(data_root, "odd")
    for feed in FEEDS:
        raw = read_table(spark, folder, feed.table)
        fast = latest_by_hour(raw, lambda rows, f=feed: compact_feed(rows, f), area_is_key=feed.per_area)
        full = latest(compact_feed(raw, feed))
        assert sorted(fast.collect(), key=repr) == sorted(full.collect(), key=repr)


def test_poll_time_text(spark):
    from citysnap.functions.time import format_poll_time, hour_start, parse_poll_time
    df = spark.createDataFrame([(at("11:05:09"), "2026-03-02-11:05:09", "2026-03-02 11:05")], "ts timestamp, a string, b string")
    row = df.select(
        format_poll_time("ts").alias("text"), parse_poll_time("a").alias("back"),
        parse_poll_time("b").alias("bad"), hour_start("ts").alias("hour"),
    ).first()
    assert row["text"] == "2026-03-02-11:05:09"
    assert row["back"] == at("11:05:09") and row["bad"] is None
    assert row["hour"] == at("11:00")
