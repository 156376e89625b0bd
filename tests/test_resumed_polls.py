"""Resuming polls and settling streamed responses; all responses are made up for the tests."""

import datetime as dt
import email.message
import io
import os
import random
import urllib.error

from pyspark.sql import functions as F

from citysnap.sources import fetch
from citysnap.sources.fetch import Fetched, fetch_areas, http_fetcher, land_responses, pending_requests
from citysnap.streaming.hourly_outcomes import response_outcomes, run_hourly_outcomes
from tests.builders import RESPONSE_DDL, at, response


def test_pending_requests(spark):
    areas = spark.createDataFrame([(a,) for a in "ABCDE"], "AREA_CD string")
    rows = [
        response("A", at("10:00"), {}), response("B", at("09:00"), {}), response("C", at("10:00"), error="timeout"),
        response("C", at("10:00"), body="busy", landed=at("10:09")), response("D", at("10:00"), {}, landed=at("10:01")),
        response("D", at("10:00"), error="timeout", landed=at("10:02")), response("X", at("10:00"), error="timeout"),
    ]
    responses = spark.createDataFrame(rows, RESPONSE_DDL)
    got = {r.AREA_CD: tuple(r)[1:] for r in pending_requests(areas, responses).collect()}
    assert got == {"B": (at("10:00"), 0, None, None), "C": (at("10:00"), 2, "malformed", 200), "E": (at("10:00"), 0, None, None)}
    assert pending_requests(areas, responses.limit(0)).count() == 0


def test_a_stopped_poll_requests_only_what_is_missing(spark, scratch):
    areas = spark.createDataFrame([(f"P{i}",) for i in range(9)], "AREA_CD string")

    def answer(url):
        return Fetched(200, '{"CITYDATA": {}}', None)

    land_responses(fetch_areas(areas.where("AREA_CD < 'P4'"), "http://city", at("10:00"), answer, 2), f"{scratch}/landing")
    landing = spark.read.parquet(f"{scratch}/landing")
    left = pending_requests(areas, landing)
    assert sorted(r.AREA_CD for r in left.collect()) == [f"P{i}" for i in range(4, 9)]
    land_responses(fetch_areas(left, "http://city", at("10:00"), answer, 2), f"{scratch}/landing")
    landing = spark.read.parquet(f"{scratch}/landing")
    assert landing.count() == 9 and pending_requests(areas, landing).count() == 0


def test_waits_when_the_api_is_busy(monkeypatch):
    waits, answers = [], [(429, "7"), (503, None), (429, "9999"), (200, None)]

    def urlopen(url, timeout):
        code, after = answers.pop(0)
        if code == 200:
            done = io.BytesIO(b"done")
            done.getcode = lambda: 200
            return done
        headers = email.message.Message()
        if after:
            headers["Retry-After"] = after
        raise urllib.error.HTTPError(url, code, "busy", headers, io.BytesIO(b"later"))

    monkeypatch.setattr(fetch.urllib.request, "urlopen", urlopen)
    monkeypatch.setattr(fetch.time, "sleep", waits.append)
    assert http_fetcher(retries=3)("http://city/a") == Fetched(200, "done", None) and waits == [7, 2, 60.0]
    answers[:] = [(429, "1"), (429, "1")]
    assert http_fetcher(retries=1)("http://city/a") == Fetched(429, "later", None) and len(waits) == 4


def outcomes_by_hand(rows):
    newest, hours, out = {}, {}, {}
    for area, created, landed in sorted(rows, key=lambda r: (r[2], r[1])):
        start = created.replace(minute=0, second=0)
        if area in newest and newest[area] >= start + dt.timedelta(hours=2):
            out[area, created, landed] = "late"
        else:
            hours.setdefault((area, start), []).append((created, landed))
        newest[area] = max(created, newest.get(area, created))
    for (area, start), found in hours.items():
        closed = newest[area] >= start + dt.timedelta(hours=2)
        for i, key in enumerate(sorted(found)):
            out[(area, *key)] = ("beaten" if i else "kept") if closed else "open"
    return out


def test_outcomes_do_not_depend_on_batches(spark, scratch):
    rng = random.Random(4)
    rows = [response(rng.choice("AAAB"), at(f"{rng.randint(0, 9):02}:{rng.randint(0, 59):02}"), {}) for _ in range(90)]
    rows = [(*r[:5], at("10:00") + dt.timedelta(seconds=i + 20 * r[1].hour)) for i, r in enumerate(rows)]
    rows.sort(key=lambda r: r[5])
    bad = [response("A", at("23:00"), error="timeout"), response("A", at("23:00"), body="{}"), response("B", at("23:00"), body="{")]
    expected = outcomes_by_hand([(r[0], r[1], r[5]) for r in rows])
    assert set(expected.values()) == {"kept", "beaten", "late", "open"}
    for parts in (1, 5):
        root = f"{scratch}/{parts}"
        size = len(rows) // parts
        for k in range(parts):
            spark.createDataFrame(rows[k * size : (k + 1) * size] + bad, RESPONSE_DDL).coalesce(1).write.mode("append").parquet(f"{root}/landing")
            run_hourly_outcomes(spark, f"{root}/landing", f"{root}/out", f"{root}/checkpoint")
        assert {tuple(r)[:3]: r.outcome for r in response_outcomes(spark, f"{root}/out").collect()} == expected
        kept = spark.read.parquet(f"{root}/out").where(F.col("outcome") == "kept")
        assert kept.count() == list(expected.values()).count("kept") and os.path.isdir(f"{root}/out/outcome=late")
