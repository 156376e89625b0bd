"""Fetching with an injected fetcher, and keeping extra fields."""

import datetime as dt
import json

from citysnap.feeds import CHARGER, ROAD
from citysnap.operators.envelope import landed
from citysnap.plans.compaction import load_compacted
from citysnap.plans.widening import load_all_fields
from citysnap.sources.fetch import Fetched, fetch_areas, http_fetcher, land_responses
from citysnap.sources.tables import HourTable
from tests.builders import RESPONSE_DDL, at, feed_frame, response

# Made-up area codes, documents and an API key for the tests.
DOCS = {
    "POI001": json.dumps({"CITYDATA": {"AREA_CD": "POI001", "ROAD_TRAFFIC_STTS": {"AVG_ROAD_DATA": {"ROAD_TRAFFIC_SPD": "30"}}}}),
    "POI002": json.dumps({"CITYDATA": {"AREA_CD": "POI002"}}),
}


def fake_fetch(url: str) -> Fetched:
    area = url.rsplit("/", 1)[-1]
    if area in DOCS:
        return Fetched(200, DOCS[area], None)
    if area == "POI003":
        return Fetched(500, '{"RESULT": {"CODE": "ERROR-500"}}', None)
    return Fetched(None, None, "ConnectTimeout")


def test_fetch_areas_with_fake_fetcher(spark, scratch):
    areas = spark.createDataFrame([(f"POI00{i}", f"Area {i}") for i in range(1, 5)] + [(None, "x")], "AREA_CD string, AREA_NM string")
    poll = dt.datetime(2026, 3, 4, 2, 5)
    out = fetch_areas(areas, "https://api.test/KEY123/json", poll, fetcher=fake_fetch, max_parallel=3)
    land_responses(out, f"{scratch}/landing")
    rows = {r["AREA_CD"]: r for r in spark.read.parquet(f"{scratch}/landing").collect()}
    assert sorted(rows) == ["POI001", "POI002", "POI003", "POI004"]
    assert {r["CreateAt"] for r in rows.values()} == {poll}
    assert rows["POI003"]["status_code"] == 500
    assert rows["POI004"]["fetch_error"] == "ConnectTimeout" and rows["POI004"]["body"] is None
    assert all("KEY123" not in str(list(r)) for r in rows.values())
    statuses = {r["AREA_CD"]: r["status"] for r in landed(spark.read.parquet(f"{scratch}/landing"), feeds=()).collect()}
    assert statuses == {"POI001": "ok", "POI002": "ok", "POI003": "no_envelope", "POI004": "fetch_error"}


def test_http_fetcher_reads_file_urls(tmp_path):
    doc = tmp_path / "POI001"
    doc.write_text(DOCS["POI001"], encoding="utf-8")
    got = http_fetcher(timeout=5, retries=0)(f"file://{doc}")
    assert got.status_code == 200 and json.loads(got.body)["CITYDATA"]["AREA_CD"] == "POI001"
    missing = http_fetcher(timeout=5, retries=0)(f"file://{tmp_path}/nope")
    assert missing.body is None and missing.error


def test_keep_extra_fields_widens_tables(spark, scratch):
    # Invented records with fields outside the fixed lists.
    city = {
        "CHARGER_STTS": [{"STAT_ID": "S1", "STAT_OPERATOR": "Grid Co", "NEW": {"A": 1, "B": {"C": True}}}],
        "ROAD_TRAFFIC_STTS": {"AVG_ROAD_DATA": {"ROAD_TRAFFIC_SPD": "20", "ROAD_TRAFFIC_CONF": "high"}},
    }
    responses = spark.createDataFrame([response("POI001", at("11:00"), city)], RESPONSE_DDL)
    old = feed_frame(spark, CHARGER, [{"STAT_ID": "S0", "AREA_CD": "POI001", "CreateAt": at("10:00")}])
    load_compacted(HourTable.for_feed(spark, scratch, CHARGER), CHARGER, old)
    by_section = {f.section: f for f in load_all_fields(spark, responses, scratch)}
    assert by_section["CHARGER_STTS"].columns[len(CHARGER.columns):] == ("NEW_A", "NEW_B_C", "STAT_OPERATOR")
    assert by_section["ROAD_TRAFFIC_STTS"].columns[len(ROAD.columns):] == ("AVG_ROAD_DATA_ROAD_TRAFFIC_CONF",)
    rows = {r["STAT_ID"]: r for r in HourTable.for_feed(spark, scratch, by_section["CHARGER_STTS"]).read().collect()}
    assert (rows["S1"]["STAT_OPERATOR"], rows["S1"]["NEW_A"], rows["S1"]["NEW_B_C"]) == ("Grid Co", "1", "true")
    assert rows["S0"]["STAT_OPERATOR"] is None
    road = HourTable.for_feed(spark, scratch, by_section["ROAD_TRAFFIC_STTS"]).read().collect()
    assert road[0]["AVG_ROAD_DATA_ROAD_TRAFFIC_CONF"] == "high"


def test_fetched_polls_stream_into_the_store(spark, scratch):
    from citysnap.streaming.ingest import run_stream_ingest, table_counts

    def fetch(url):
        # Made-up documents: one charger per area and a road section.
        area = url.rsplit("/", 1)[-1]
        city = {"CHARGER_STTS": [{"STAT_ID": f"S{area}"}], "ROAD_TRAFFIC_STTS": {"AVG_ROAD_DATA": {"ROAD_TRAFFIC_SPD": "9"}}}
        return Fetched(200, json.dumps({"CITYDATA": city}), None)

    areas = spark.createDataFrame([("POI001",), ("POI002",)], "AREA_CD string")
    for hour in (2, 3):
        land_responses(fetch_areas(areas, "https://api.test", dt.datetime(2026, 3, 4, hour, 5), fetcher=fetch), f"{scratch}/landing")
        run_stream_ingest(spark, f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ck")
    counts = {r["table_name"]: r["rows"] for r in table_counts(spark, f"{scratch}/store").collect()}
    assert counts["bronze_charger_stts"] == 4 and counts["bronze_road_traffic_stts"] == 4
    assert counts["SILVER_CHARGER_TRAFFIC"] == 2
