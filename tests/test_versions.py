"""Whole tables and refreshes are replaced in one step."""

import pytest

from citysnap.feeds import CHARGER, FEEDS, ROAD
from citysnap.plans import refresh
from citysnap.plans.compaction import compact_table
from citysnap.plans.refresh import changes, current_changes, current_tables, refresh_store
from citysnap.plans.silver import SILVER_MODELS, model_by_name
from citysnap.sources import versions
from citysnap.sources.tables import HourTable
from tests.builders import at, feed_frame


class Stopped(Exception):
    """Ends a run just before it switches versions."""


def stop(*_):
    raise Stopped


def stations(*ids, time="10:05"):
    return [{"STAT_ID": i, "AREA_CD": "P1", "CreateAt": at(time)} for i in ids]


def test_a_stopped_compaction_leaves_the_old_rows(spark, scratch, monkeypatch):
    table = HourTable.for_feed(spark, scratch, CHARGER)
    table.append(feed_frame(spark, CHARGER, stations("S1", "S1", "S2") + stations("S1", time="12:05")))
    with monkeypatch.context() as patched:
        patched.setattr(versions, "publish", stop)
        with pytest.raises(Stopped):
            compact_table(table, CHARGER)
    assert table.read().count() == 4

    before = table.read()
    compact_table(table, CHARGER)
    assert table.read().count() == 3
    assert before.count() == 4  # a query that began with the old version still can read it
    compact_table(table, CHARGER)
    assert table.read().count() == 3 and len(table.hours()) == 2 and len(versions.folders(spark, table.path)) == 2

    # Later loads go to the current version.
    table.replace_hours(feed_frame(spark, CHARGER, stations("S7", time="12:30")))
    assert sorted(r.STAT_ID for r in table.read().collect()) == ["S1", "S2", "S7"]


def test_an_empty_table_is_replaced_by_an_empty_one(spark, scratch):
    table = HourTable.for_feed(spark, scratch, ROAD)
    compact_table(table, ROAD)
    assert table.read().count() == 0 and table.hours() == []


def test_readers_see_tables_of_one_refresh(spark, scratch, monkeypatch):
    out = f"{scratch}/silver"
    for f in FEEDS:
        HourTable.for_feed(spark, scratch, f).append(feed_frame(spark, f, [{"AREA_CD": "P1", "CreateAt": at("10:05")}]))
    assert current_tables(spark, out) == {}
    refresh_store(spark, scratch, out, with_changes=True)
    assert {r.change for r in current_changes(spark, out).collect()} == {"inserted"}
    old = {name: sorted(map(str, table.collect())) for name, table in current_tables(spark, out).items()}
    assert len(old) == 4

    for f in FEEDS:
        HourTable.for_feed(spark, scratch, f).append(feed_frame(spark, f, [{"AREA_CD": a, "CreateAt": at("11:05")} for a in ("P1", "P2")]))
    with monkeypatch.context() as patched:
        patched.setattr(refresh.versions, "publish", stop)
        with pytest.raises(Stopped):
            refresh_store(spark, scratch, out)
    assert {name: sorted(map(str, table.collect())) for name, table in current_tables(spark, out).items()} == old
    refresh_store(spark, scratch, out, with_changes=True)
    assert current_tables(spark, out)["SILVER_TRAFFIC_POPULATION"].count() == 2
    assert {(r.key_1, r.change) for r in current_changes(spark, out).where("table_name = 'SILVER_TRAFFIC_POPULATION'").collect()} == {("P2", "inserted")}


def test_applying_changes_to_the_old_table_gives_the_new_one(spark):
    model = model_by_name("SILVER_WEATHER_EVENT")
    shape = "AREA_CD string, TEMP double, EVENT_COUNT string"
    old = [("P1", 1.0, "fair"), ("P1", 1.0, None), ("P2", None, "fair"), ("P3", 3.0, "gone"), (None, 1.0, None)]
    new = [("P1", 1.0, "fair"), ("P1", 2.0, None), ("P2", None, "fair"), ("P4", None, None), (None, None, None)]
    found = changes(model, spark.createDataFrame(old, shape), spark.createDataFrame(new, shape)).collect()
    assert {(r.key_1, r.key_2): r.change for r in found} == {("P1", None): "changed", ("P3", "gone"): "removed", ("P4", None): "inserted", (None, None): "changed"}

    def text(row):
        return tuple(None if v is None else str(v) for v in row)

    rows = {text(r) for r in old}
    rows -= {tuple(r.before) for r in found if r.before}
    rows |= {tuple(r.after) for r in found if r.after}
    assert rows == {text(r) for r in new}
    assert {m.name for m in SILVER_MODELS} >= {r.table_name for r in found}
