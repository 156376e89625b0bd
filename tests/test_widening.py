"""Histories that keep every field ever sent."""

import pytest

from citysnap.feeds import CHARGER, ROAD
from citysnap.operators.envelope import landed
from citysnap.operators.records import merge_history
from citysnap.plans import widening
from citysnap.plans.compaction import load_compacted
from citysnap.plans.widening import filled_columns, load_all_fields, stored_feeds
from citysnap.sources.tables import HourTable
from tests.builders import RESPONSE_DDL, at, feed_frame, response

# Made-up records: text against object, names in other cases, deep nesting, empty objects, null and lists.
POLLS = [
    ("10:05", [{"STAT_ID": "S1", "X": "text", "low": "a", "STAT_NM": "One", "GONE": {}}]),
    ("10:20", [{"STAT_ID": "S2", "X": {"Y": 1.50, "Z": {"W": {"V": "deep"}}}, "LOW": "b", "low": None}]),
    ("11:05", [{"STAT_ID": "S1", "LIST": [{"A": 1}, {"B": {}}], "AREA_CD": "other", "createat": "never", "NONE": None}]),
    ("12:05", [{"stat_id": "S3", "x": "{}", "X_Y": "flat"}, {"STAT_ID": "S4", "X": {"Y": None}}]),
]


def loaded(spark, root, polls, **how):
    load_compacted(HourTable.for_feed(spark, root, CHARGER), CHARGER, feed_frame(spark, CHARGER, [{"STAT_ID": "S0", "AREA_CD": "P1", "CreateAt": at("10:00")}]))
    rows = [response("P1", at(time), {"CHARGER_STTS": records}) for time, records in polls]
    rows.append(response("P2", at("10:05"), error="made-up failure"))
    responses = spark.createDataFrame(rows, RESPONSE_DDL)
    load_all_fields(spark, responses, root, **how)
    return responses


def stored(spark, root):
    feed = next(f for f in stored_feeds(spark, root) if f.section == CHARGER.section)
    rows = HourTable.for_feed(spark, root, feed).read().collect()
    return sorted(((r.STAT_ID, r.CreateAt.hour, {c: r[c] for c in feed.columns[len(CHARGER.columns):]}) for r in rows), key=str)


@pytest.mark.parametrize("poll_by_poll", [True, False])
def test_every_field_stays(spark, scratch, poll_by_poll):
    responses = loaded(spark, scratch, POLLS, poll_by_poll=poll_by_poll)
    empty = dict.fromkeys(["LIST", "LOW", "NONE", "X", "X_Y", "X_Z_W_V"])
    expected = [
        ("S0", 10, empty),
        ("S1", 10, empty | {"X": "text", "LOW": "a"}),
        ("S1", 11, empty | {"LIST": '[{"A":1},{"B":{}}]'}),
        ("S2", 10, empty | {"X_Y": "1.5", "X_Z_W_V": "deep", "LOW": "b"}),
        ("S3", 12, empty | {"X": "{}", "X_Y": "flat"}),
        ("S4", 12, empty),
    ]
    assert stored(spark, scratch) == sorted(expected, key=str)
    filled = {(r.section, r.column_name): (r.extra, r.filled) for r in filled_columns(spark, scratch).collect()}
    assert filled["CHARGER_STTS", "X"] == (True, 2) and filled["CHARGER_STTS", "NONE"] == (True, 0)
    assert filled["CHARGER_STTS", "CREATEAT"] == (False, 6) and filled["CHARGER_STTS", "STAT_NM"] == (False, 1)
    assert len([name for section, name in filled if section == ROAD.section]) == len(ROAD.columns)

    load_all_fields(spark, responses, scratch, poll_by_poll=poll_by_poll)
    assert stored(spark, scratch) == sorted(expected, key=str)


def test_columns_stay_when_a_later_load_lacks_them(spark, scratch):
    loaded(spark, scratch, POLLS[:2])
    loaded(spark, scratch, [("13:05", [{"STAT_ID": "S9"}])])
    assert {"X", "X_Y", "LOW"} <= set(stored(spark, scratch)[0][2])


def test_a_poll_is_loaded_without_reading_others(spark, scratch, monkeypatch):
    history, new = [], []

    def merged(old_rows, new_rows, feed):
        history.append({f.split("poll_hour=")[1].split("/")[0] for f in old_rows.inputFiles()})
        new.append(set(new_rows.inputFiles()))
        return merge_history(old_rows, new_rows, feed)

    monkeypatch.setattr(widening, "merge_history", merged)
    # Made-up records with fields called like columns that a load adds.
    polls = [("10:05", [{"STAT_ID": "S1", "row": "a"}]), ("10:20", [{"STAT_ID": "S2", "POLL": "b"}]), ("11:05", [{"STAT_ID": "S1"}]), ("11:20", [{"STAT_ID": "S3"}])]
    loaded(spark, scratch, polls, poll_by_poll=True)
    assert [len(hours) for hours in history] == [1, 1, 0, 1]
    assert all(new) and len(set().union(*new)) == sum(map(len, new))
    none = {"POLL": None, "ROW": None}
    assert stored(spark, scratch) == [("S0", 10, none), ("S1", 10, none | {"ROW": "a"}), ("S1", 11, none), ("S2", 10, none | {"POLL": "b"}), ("S3", 11, none)]
