"""Ingest and streaming on responses built here."""

import datetime as dt
import glob
import os

import pyarrow as pa
import pyarrow.parquet as pq

from citysnap.feeds import BIKE, CHARGER, FEEDS, POPULATION, ROAD, WEATHER
from citysnap.operators.envelope import classify, landed, rejected_sections, section_rows
from citysnap.plans.ingest import ingest
from citysnap.sources.tables import HourTable
from citysnap.streaming.first_hourly import run_first_hourly
from citysnap.streaming.ingest import RESPONSE_SCHEMA, run_stream_ingest, table_counts
from tests.builders import RESPONSE_DDL, at, response

# Invented documents for the tests; values are made up.
FULL_CITY = {
    "AREA_NM": "Test Plaza",
    "AREA_CD": "POI001",
    "CHARGER_STTS": [{"STAT_ID": "S1", "STAT_USETIME": "24h", "CHARGER_DETAILS": [{"id": "01"}]}],
    "EVENT_STTS": [{"EVENT_NM": "Fair", "EVENT_PLACE": "Plaza", "PAY_YN": None}],
    "LIVE_CMRCL_STTS": None,
    "LIVE_PPLTN_STTS": [{"AREA_CD": "overwritten", "AREA_CONGEST_LVL": "보통", "AREA_PPLTN_MIN": 1000}],
    "PRK_STTS": [],
    "ROAD_TRAFFIC_STTS": {"AVG_ROAD_DATA": {"ROAD_TRAFFIC_SPD": 25, "ROAD_MSG": "ok", "ROAD_TRAFFIC_CONF": "x"},
                          "ROAD_TRAFFIC_STTS": [{"id": "L1"}]},
    "SBIKE_STTS": "",
    "WEATHER_STTS": [{"TEMP": -0.0, "WIND_SPD": 1.0, "FCST24HOURS": [], "PCP_MSG": True}],
    "BUS_STN_STTS": [{"x": 1}],
}


def frame(spark, rows):
    return spark.createDataFrame(rows, RESPONSE_DDL)


def shapes(spark):
    t = at("11:00")
    return frame(spark, [
        response("POI001", t, FULL_CITY),
        response("POI002", t, body=""),
        response("POI003", t, body='{"CITYDATA": {"AREA_NM": "cut'),
        response("POI004", t, body='{"RESULT": {"CODE": "ERROR-500"}}'),
        response("POI005", t, body='{"CITYDATA": null}'),
        response("POI006", t, error="ConnectTimeout"),
        response("POI007", t, body='{"CITYDATA": {}} trailing'),
        response("POI008", t, body='  {"CITYDATA": {"SBIKE_STTS": "점검중", "PRK_STTS": [{"PRK_CD": "P1"}, 3]}}  '),
        response("POI009", t, body="[1, 2]"),
        response("POI010", t, body="   "),
        response("POI011", t, body='{"CITYDATA": {}}, {"CITYDATA": {}}'),
        response("POI012", t, body='"just text"'),
    ])


def test_response_status(spark):
    got = {r["AREA_CD"]: r["status"] for r in classify(shapes(spark)).collect()}
    assert got == {
        "POI001": "ok", "POI002": "empty", "POI003": "malformed", "POI004": "no_envelope",
        "POI005": "no_envelope", "POI006": "fetch_error", "POI007": "malformed", "POI008": "ok",
        "POI009": "no_envelope", "POI010": "malformed", "POI011": "malformed", "POI012": "no_envelope",
    }


def test_sections_and_rejections(spark):
    land = landed(shapes(spark))
    counts = {(r["AREA_CD"], r["section"]): r["records"] for r in section_rows(land).collect()}
    assert counts[("POI001", "CHARGER_STTS")] == 1
    assert counts[("POI001", "ROAD_TRAFFIC_STTS")] == 1
    assert counts[("POI001", "PRK_STTS")] == 0
    assert counts[("POI001", "SBIKE_STTS")] == 0
    assert counts[("POI001", "LIVE_CMRCL_STTS")] == 0
    assert counts[("POI008", "SBIKE_STTS")] is None
    assert counts[("POI008", "PRK_STTS")] is None
    reasons = sorted((r["AREA_CD"], r["section"], r["reason"]) for r in rejected_sections(land).collect())
    assert reasons == [("POI008", "PRK_STTS", "bad_element"), ("POI008", "SBIKE_STTS", "scalar")]


def test_flattening_and_stamping(spark, scratch):
    ingest(spark, shapes(spark), scratch)
    road = HourTable.for_feed(spark, scratch, ROAD).read().collect()
    assert len(road) == 1
    assert road[0]["AVG_ROAD_DATA_ROAD_TRAFFIC_SPD"] == "25"
    assert road[0]["AVG_ROAD_DATA_ROAD_MSG"] == "ok"
    assert road[0]["ROAD_TRAFFIC_STTS"] == '[{"id":"L1"}]'
    pop = HourTable.for_feed(spark, scratch, POPULATION).read().collect()
    assert [(p["AREA_CD"], p["AREA_PPLTN_MIN"], p["AREA_CONGEST_LVL"]) for p in pop] == [("POI001", "1000", "보통")]
    weather = HourTable.for_feed(spark, scratch, WEATHER).read().collect()
    assert [(w["TEMP"], w["WIND_SPD"], w["FCST24HOURS"], w["PCP_MSG"]) for w in weather] == [("-0.0", "1.0", "[]", "true")]
    charger = HourTable.for_feed(spark, scratch, CHARGER).read().collect()
    assert [(c["STAT_ID"], c["STAT_NM"], c["CHARGER_DETAILS"]) for c in charger] == [("S1", None, '[{"id":"01"}]')]
    assert HourTable.for_feed(spark, scratch, BIKE).read().count() == 0
    (run,) = glob.glob(f"{scratch}/_runs/*")
    rejected = spark.read.parquet(f"{run}/_quarantine/responses")
    assert sorted((r["AREA_CD"], r["reason"]) for r in rejected.collect()) == [
        ("POI002", "empty"), ("POI003", "malformed"), ("POI004", "no_envelope"),
        ("POI005", "no_envelope"), ("POI006", "fetch_error"), ("POI007", "malformed"),
        ("POI009", "no_envelope"), ("POI010", "malformed"), ("POI011", "malformed"),
        ("POI012", "no_envelope"),
    ]
    assert not glob.glob(f"{run}/_staging*")
    sections = spark.read.parquet(f"{run}/_quarantine/sections")
    assert sections.count() == 2


def _poll(area, hhmm, stations, landed_after=1):
    t = at(hhmm)
    city = {"CHARGER_STTS": [{"STAT_ID": s, "STAT_NM": f"n{s}"} for s in stations],
            "ROAD_TRAFFIC_STTS": {"AVG_ROAD_DATA": {"ROAD_TRAFFIC_SPD": hhmm}}}
    return response(area, t, city, landed=t + dt.timedelta(minutes=landed_after))


def polls():
    return [
        _poll("POI001", "10:05", ["S1", "S2"]),
        _poll("POI002", "10:05", ["S2", "S3"]),
        _poll("POI001", "10:40", ["S1", "S4"]),
        _poll("POI001", "11:05", ["S1"]),
        _poll("POI001", "11:05", ["S1"], landed_after=9),
        _poll("POI002", "09:05", ["S9"], landed_after=130),
    ]


def stored(spark, root):
    return {
        f.table: sorted(map(repr, HourTable.for_feed(spark, root, f).read().collect())) for f in FEEDS
    }


def test_incremental_equals_full_and_replay_changes_nothing(spark, scratch):
    rows = polls()
    full, split = f"{scratch}/full", f"{scratch}/split"
    ingest(spark, frame(spark, rows), full)
    ingest(spark, frame(spark, rows[3:]), split)
    ingest(spark, frame(spark, rows[:3]), split)
    assert stored(spark, full) == stored(spark, split)
    before = stored(spark, full)
    ingest(spark, frame(spark, rows), full)
    assert stored(spark, full) == before
    charger = HourTable.for_feed(spark, full, CHARGER).read()
    got = sorted((r["STAT_ID"], r["AREA_CD"], r["CreateAt"].strftime("%H:%M")) for r in charger.collect())
    assert got == [("S1", "POI001", "10:05"), ("S1", "POI001", "11:05"), ("S2", "POI001", "10:05"),
                   ("S3", "POI002", "10:05"), ("S4", "POI001", "10:40"), ("S9", "POI002", "09:05")]


def write_files(folder, batches, schema_fields):
    """One Parquet file per batch, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    base = 1_700_000_000
    for i, rows in enumerate(batches):
        cols = list(zip(*rows)) if rows else [[] for _ in schema_fields]
        arrays = [pa.array(list(c), type=t) for c, (_, t) in zip(cols, schema_fields)]
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(pa.Table.from_arrays(arrays, names=[n for n, _ in schema_fields]), path)
        os.utime(path, (base + i * 10, base + i * 10))


UTC_TS = pa.timestamp("us", tz="UTC")
RESPONSE_FIELDS = [("AREA_CD", pa.string()), ("CreateAt", UTC_TS), ("status_code", pa.int32()),
                   ("body", pa.string()), ("fetch_error", pa.string()), ("landed_at", UTC_TS)]


def utc(rows):
    return [tuple(v.replace(tzinfo=dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in r) for r in rows]


def test_stream_equals_batch_and_survives_restart(spark, scratch):
    rows = utc(polls())
    landing = f"{scratch}/landing"
    write_files(landing, [rows[:2], rows[2:4]], RESPONSE_FIELDS)
    root, ck = f"{scratch}/stream", f"{scratch}/ck"
    run_stream_ingest(spark, landing, root, ck, max_files_per_trigger=1)
    write_files(f"{scratch}/more", [rows[4:]], RESPONSE_FIELDS)
    os.replace(f"{scratch}/more/part-000.parquet", f"{landing}/part-009.parquet")
    run_stream_ingest(spark, landing, root, ck, max_files_per_trigger=1)
    batch = f"{scratch}/batch"
    ingest(spark, spark.createDataFrame(rows, RESPONSE_SCHEMA), batch)
    assert stored(spark, root) == stored(spark, batch)
    counts = {r["table_name"]: r["rows"] for r in table_counts(spark, root).collect()}
    assert counts["SILVER_CHARGER_TRAFFIC"] == 1
    assert counts["bronze_charger_stts"] == 6


ROAD_FIELDS = [(c, UTC_TS if c == "CreateAt" else pa.string()) for c in ROAD.columns]


def test_first_hourly_stream_out_of_order(spark, scratch):
    arrivals = ["10:40", "10:05", "13:00", "13:10", "10:01"]
    batches = [[tuple(at(t).replace(tzinfo=dt.timezone.utc) if c == "CreateAt" else ("POI001" if c == "AREA_CD" else t)
                      for c in ROAD.columns)] for t in arrivals]
    write_files(f"{scratch}/road", batches, ROAD_FIELDS)
    out = run_first_hourly(spark, f"{scratch}/road", f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1)
    got = [(r["window_start"], r["CreateAt"]) for r in out.collect()]
    assert got == [(at("10:00"), at("10:05"))]


def test_first_hourly_stream_keeps_open_windows_across_restart(spark, scratch):
    def rows(t):
        return [tuple(at(t).replace(tzinfo=dt.timezone.utc) if c == "CreateAt" else ("POI001" if c == "AREA_CD" else t)
                      for c in ROAD.columns)]

    write_files(f"{scratch}/road", [rows("10:40"), rows("10:05")], ROAD_FIELDS)
    first = run_first_hourly(spark, f"{scratch}/road", f"{scratch}/out", f"{scratch}/ck")
    assert first.count() == 0
    write_files(f"{scratch}/more", [rows("13:00")], ROAD_FIELDS)
    os.replace(f"{scratch}/more/part-000.parquet", f"{scratch}/road/part-009.parquet")
    second = run_first_hourly(spark, f"{scratch}/road", f"{scratch}/out", f"{scratch}/ck")
    assert [(r["window_start"], r["CreateAt"]) for r in second.collect()] == [(at("10:00"), at("10:05"))]
