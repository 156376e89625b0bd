"""Jobs over landed responses against the brute-force reference."""

import os
from collections import Counter

import pytest

from citysnap import jobs
from citysnap.feeds import FEEDS
from tests import reference as ref
from tests.helpers import duck, norm

FOLDERS = ["sf0.001", "odd", "sf0.01"]


def rows(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def canon_rows(counter):
    return Counter(tuple(ref.canon(v) for v in row) for row in counter.elements())


@pytest.fixture(params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_classify_responses(spark, folder):
    assert rows(jobs.classify_responses(spark, folder)) == ref.classify(duck(folder))


def test_section_record_counts(spark, folder):
    assert rows(jobs.section_record_counts(spark, folder)) == ref.section_counts(duck(folder))


def test_quarantine_sections(spark, folder):
    assert rows(jobs.quarantine_sections(spark, folder)) == ref.rejected(duck(folder))


def test_parse_envelope(spark, folder):
    assert rows(jobs.parse_envelope(spark, folder)) == ref.envelopes(duck(folder))


def test_field_inventory(spark, folder):
    assert rows(jobs.field_inventory(spark, folder)) == ref.field_inventory(duck(folder))


def test_type_drift_report(spark, folder):
    assert rows(jobs.type_drift_report(spark, folder)) == ref.type_drift(duck(folder))


def test_poll_status_summary(spark, folder):
    classified = ref.classify(duck(folder))
    want = Counter()
    areas = {}
    for (area, created, _, status), n in classified.items():
        want[(created, status)] += n
        areas.setdefault((created, status), set()).add(area)
    expected = Counter({(c, s, n, len(areas[(c, s)])): 1 for (c, s), n in want.items()})
    assert rows(jobs.poll_status_summary(spark, folder)) == expected


@pytest.mark.parametrize("feed", FEEDS, ids=lambda f: f.section)
def test_ingest_feed(spark, folder, feed):
    job = {
        "CHARGER_STTS": jobs.ingest_charger, "EVENT_STTS": jobs.ingest_event,
        "LIVE_CMRCL_STTS": jobs.ingest_commerce, "LIVE_PPLTN_STTS": jobs.ingest_population,
        "PRK_STTS": jobs.ingest_parking, "ROAD_TRAFFIC_STTS": jobs.ingest_road,
        "SBIKE_STTS": jobs.ingest_bike, "SUB_STTS": jobs.ingest_subway,
        "WEATHER_STTS": jobs.ingest_weather,
    }[feed.section]
    got = canon_rows(rows(job(spark, folder)))
    want = canon_rows(ref.merged(duck(folder), feed))
    missing, extra = want - got, got - want
    assert not missing and not extra, (list(missing)[:2], list(extra)[:2])


def test_ingest_poll_and_rebuild(spark, folder):
    con = duck(folder)
    want = {
        f.section: (
            len(ref.history(con, f)),
            len(ref.new_rows(con, f)),
            sum(ref.merged(con, f).values()),
        )
        for f in FEEDS
    }
    got = {r[0]: tuple(r[1:]) for r in jobs.ingest_poll(spark, folder).collect()}
    assert got == want
    rebuilt = {r[0]: r[1] for r in jobs.rebuild_bronze(spark, folder).collect()}
    assert rebuilt == {f.section: sum(ref.merged(con, f, with_history=False).values()) for f in FEEDS}
