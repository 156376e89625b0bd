"""Bodies, requests and stores at the edges; all rows are made up for the tests."""

from citysnap.feeds import FEEDS, WEATHER
from citysnap.functions.urls import request_url
from citysnap.operators.envelope import classify, landed
from citysnap.plans.ingest import ingest
from citysnap.plans.refresh import refresh_store
from citysnap.sources.fetch import http_fetcher
from citysnap.sources.tables import HourTable
from citysnap.streaming.ingest import run_stream_ingest, table_counts
from tests.builders import RESPONSE_DDL, at, feed_frame, response


def test_exactly_one_json_value(spark):
    bodies = {
        '{"CITYDATA":{}}': "ok",
        ' {"CITYDATA":{}} \n': "ok",
        '{"CITYDATA":{}}] trailing': "malformed",
        '{"CITYDATA":{}}, 1] x': "malformed",
        '{"CITYDATA":{}} {}': "malformed",
        '{"CITYDATA":{}},2': "malformed",
        '{"CITYDATA":{"A":1,"A":2}}': "ok",
        "  ": "malformed",
        "[1]": "no_envelope",
    }
    rows = [response(f"P{i}", at("10:00"), body=b) for i, b in enumerate(bodies)]
    got = {r.AREA_CD: r.status for r in classify(spark.createDataFrame(rows, RESPONSE_DDL)).collect()}
    assert [got[f"P{i}"] for i in range(len(rows))] == list(bodies.values())


def test_bad_requests_fail_alone(spark):
    url = spark.createDataFrame([("A B/ü?",)], "AREA_CD string").select(request_url("http://x/KEY/").alias("u")).first().u
    assert url == "http://x/KEY/A%20B%2F%C3%BC%3F"
    for bad in ("http://127.0.0.1:1/KEY 1/a", "http://127.0.0.1:1/KEY/a", "nonsense KEY", "file:///KEY/none"):
        got = http_fetcher(timeout=1, retries=0)(bad)
        assert got.body is None and got.error and "KEY" not in got.error


def test_stream_without_new_responses_builds_silver(spark, scratch):
    for f in FEEDS:
        HourTable.for_feed(spark, f"{scratch}/a", f).append(feed_frame(spark, f, [{"AREA_CD": "P1", "CreateAt": at("10:05")}]))
    spark.createDataFrame([], RESPONSE_DDL).write.parquet(f"{scratch}/landing")
    run_stream_ingest(spark, f"{scratch}/landing", f"{scratch}/a", f"{scratch}/checkpoint")
    expected = {r.table_name: r.rows for r in refresh_store(spark, f"{scratch}/a", f"{scratch}/silver").collect()}
    counts = {r.table_name: r.rows for r in table_counts(spark, f"{scratch}/a").collect()}
    assert min(expected.values()) == 1 and expected.items() <= counts.items()


def test_field_text_and_nested_objects(spark, scratch):
    record = (
        '{"TEMP": 12345678901234567890.1234567890123, "MAX_TEMP": 1.50, "MIN_TEMP": -0.0, "HUMIDITY": 1e5, "UV_INDEX": true,'
        ' "PM25": {"INDEX": 3}, "AIR": {"IDX": {"MVL": 2.50, "MAIN": "{\\"a\\": 1}"}, "MSG": {}}, "PM10": "{9}", "PM10_INDEX": "\\u007b9}",'
        ' "SUNRISE": "at 6, \\"7\\" or 8", "NEWS_LIST": [ 1.50, "2", {"K": 12345678901234567890.1234567890123, "L": "{3"} ], "SUNSET": "1", "SUNSET": "2"}'
    )
    df = spark.createDataFrame([response("P1", at("10:00"), body=f'{{"CITYDATA": {{"{{odd": 1, "WEATHER_STTS": {record}}}}}')], RESPONSE_DDL)
    ingest(spark, df, scratch, [WEATHER])
    row = HourTable.for_feed(spark, scratch, WEATHER).read().first().asDict()
    expected = {
        "TEMP": "12345678901234567890.1234567890123", "MAX_TEMP": "1.50", "MIN_TEMP": "-0.0", "HUMIDITY": "1e5", "UV_INDEX": "true",
        "PM25_INDEX": "3", "AIR_IDX_MVL": "2.50", "AIR_IDX_MAIN": '{"a": 1}', "AIR_MSG": "{}", "PM10": "{9}", "PM10_INDEX": "{9}",
        "SUNRISE": 'at 6, "7" or 8', "NEWS_LIST": '[1.50,"2",{"K":12345678901234567890.1234567890123,"L":"{3"}]', "SUNSET": "2",
        "AREA_CD": "P1", "CreateAt": at("10:00"),
    }
    assert {k: v for k, v in row.items() if v is not None} == expected
    assert landed(df).first().unknown_keys == ["{odd"]
