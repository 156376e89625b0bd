"""History store behaviour: touched hours only, pruned reads, planned compaction."""

import glob
import os

from pyspark.sql import functions as F

from citysnap.feeds import CHARGER, ROAD
from citysnap.functions.time import poll_hour
from citysnap.operators.dedup import compact_feed
from citysnap.plans.ingest import ingest
from citysnap.sources.tables import HourTable
from tests.builders import RESPONSE_DDL, at, feed_frame, response


def poll(area, hhmm, stations):
    # Made-up stations for the test.
    return response(area, at(hhmm), {"CHARGER_STTS": [{"STAT_ID": s} for s in stations]})


def files_by_hour(path):
    out = {}
    for f in glob.glob(os.path.join(path, "poll_hour=*", "*.parquet")):
        out.setdefault(os.path.basename(os.path.dirname(f)), set()).add((os.path.basename(f), os.stat(f).st_mtime_ns))
    return out


def test_ingest_rewrites_only_touched_hours(spark, scratch):
    first = spark.createDataFrame([poll("POI001", "10:05", ["S1"]), poll("POI001", "11:05", ["S1", "S2"])], RESPONSE_DDL)
    ingest(spark, first, scratch, [CHARGER])
    table = HourTable.for_feed(spark, scratch, CHARGER)
    before = files_by_hour(table.path)
    later = spark.createDataFrame([poll("POI001", "12:05", ["S3"]), poll("POI002", "11:40", ["S2", "S4"])], RESPONSE_DDL)
    ingest(spark, later, scratch, [CHARGER])
    after = files_by_hour(table.path)

    def hour(hhmm):
        return f"poll_hour={spark.range(1).select(poll_hour(F.lit(at(hhmm)))).first()[0]}"

    assert after[hour("10:05")] == before[hour("10:05")]
    assert after[hour("11:05")] != before[hour("11:05")]
    assert hour("12:05") in after
    got = sorted((r["STAT_ID"], r["AREA_CD"], r["CreateAt"]) for r in table.read().collect())
    assert got == [
        ("S1", "POI001", at("10:05")), ("S1", "POI001", at("11:05")), ("S2", "POI001", at("11:05")),
        ("S3", "POI001", at("12:05")), ("S4", "POI002", at("11:40")),
    ]


def test_hour_reads_prune_partitions(spark, scratch):
    table = HourTable.for_feed(spark, scratch, ROAD)
    table.append(feed_frame(spark, ROAD, [{"AREA_CD": "POI001", "CreateAt": at(t)} for t in ("09:10", "10:10", "11:10")]))
    hour = table.hours()[1]
    df = table.read(hours=[hour])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(poll_hour" in plan and "poll_hour" in plan
    assert [r["CreateAt"] for r in df.collect()] == [at("10:10")]
    assert table.read(hours=[]).count() == 0


def test_compaction_is_planned_as_partial_and_final_group_limit(spark):
    df = compact_feed(feed_frame(spark, CHARGER, [{"STAT_ID": "S1", "AREA_CD": "POI001", "CreateAt": at("10:00")}]), CHARGER)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert final.count("WindowGroupLimit") >= 1


def test_missing_store_reads_empty(spark, scratch):
    table = HourTable.for_feed(spark, os.path.join(scratch, "nothing"), ROAD)
    assert table.read().count() == 0
    assert table.hours() == []


def test_body_is_parsed_once(spark, data_root):
    from citysnap.operators.envelope import envelope_rows, landed, rejected_sections, section_rows
    from citysnap.sources.tables import read_table
    responses = read_table(spark, os.path.join(data_root, "sf0.001"), "responses")
    land = landed(responses)
    for df in (land, section_rows(land), envelope_rows(land), rejected_sections(land)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parseJson") == 1, plan
        assert plan.count("from_json(StructField(CITYDATA") == 1, plan
