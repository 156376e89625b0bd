"""Fetching each area's status document from the city API, in parallel.

The area list is spread over ``max_parallel`` tasks, and each task requests
its areas with ``fetcher``, a few at a time (the two together cap the
requests in flight against the API).  Responses are returned with the poll time the caller passes in
and the time they landed; the request address is never stored, because the
base address may carry an API key.  Land the result once
(``land_responses``) and parse from the landed copy: a retried task or a
second reader would otherwise repeat requests.
"""

from __future__ import annotations

import datetime as dt
import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citysnap.functions.time import poll_hour
from citysnap.functions.urls import request_url
from citysnap.operators.envelope import landed


class Fetched(NamedTuple):
    status_code: int | None
    body: str | None
    error: str | None


Fetcher = Callable[[str], Fetched]

RESPONSE_DDL = (
    "AREA_CD string, CreateAt timestamp, status_code int, body string, "
    "fetch_error string, landed_at timestamp"
)


#: Status codes by which the API asks to come back later.
BUSY = (429, 503)


def http_fetcher(timeout: float = 30.0, retries: int = 2, longest_wait: float = 60.0) -> Fetcher:
    """A fetcher using ``urllib``: HTTP(S) or ``file://`` addresses.

    An HTTP error status still returns its body.  After status 429 or 503 the
    request is repeated, once the seconds that the API names in ``Retry-After``
    have passed, else 1, 2, 4 and so on, but never more than ``longest_wait``.
    After ``retries`` further attempts the last answer stands.  Any other
    failure returns its kind instead, without the address, which may carry an
    API key.
    """

    def read(url: str) -> tuple[Fetched, str]:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return Fetched(resp.getcode() or 200, resp.read().decode("utf-8", "replace"), None), ""
        except urllib.error.HTTPError as exc:
            return Fetched(exc.code, exc.read().decode("utf-8", "replace"), None), exc.headers.get("Retry-After") or ""

    def fetch(url: str) -> Fetched:
        failure = None
        for attempt in range(retries + 1):
            try:
                got, wait = read(url)
                if got.status_code not in BUSY or attempt == retries:
                    return got
                time.sleep(min(longest_wait, int(wait) if wait.isdecimal() else 2**attempt))
            except (OSError, http.client.HTTPException, ValueError) as exc:
                reason = getattr(exc, "reason", exc)
                detail = getattr(reason, "strerror", None)
                failure = type(reason).__name__ if isinstance(reason, Exception) else type(exc).__name__
                failure = f"{failure}: {detail}" if detail else failure
        return Fetched(None, None, failure)

    return fetch


def _fetch_batches(
    fetcher: Fetcher, poll_time: dt.datetime, per_task: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = pa.schema(
        [
            ("AREA_CD", pa.string()),
            ("CreateAt", pa.timestamp("us", tz="UTC")),
            ("status_code", pa.int32()),
            ("body", pa.string()),
            ("fetch_error", pa.string()),
            ("landed_at", pa.timestamp("us", tz="UTC")),
        ]
    )
    created = poll_time if poll_time.tzinfo else poll_time.replace(tzinfo=dt.timezone.utc)

    def timed(url: str) -> tuple[Fetched, dt.datetime]:
        got = fetcher(url)
        return got, dt.datetime.now(dt.timezone.utc)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(max_workers=max(1, per_task)) as pool:
            for batch in batches:
                areas = batch.column("AREA_CD").to_pylist()
                results = list(pool.map(timed, batch.column("_url").to_pylist()))
                yield pa.RecordBatch.from_pydict(
                    {
                        "AREA_CD": areas,
                        "CreateAt": [created] * len(areas),
                        "status_code": [got.status_code for got, _ in results],
                        "body": [got.body for got, _ in results],
                        "fetch_error": [got.error for got, _ in results],
                        "landed_at": [at for _, at in results],
                    },
                    schema=schema,
                )

    return run


def fetch_areas(
    areas: DataFrame,
    base_url: str,
    poll_time: dt.datetime,
    fetcher: Fetcher | None = None,
    max_parallel: int = 16,
    per_task: int = 4,
) -> DataFrame:
    """One response row per listed area, fetched on the executors.

    ``poll_time`` is the poll's ``CreateAt`` (one time for the whole poll,
    the city's wall clock as if UTC).  Requests run ``per_task`` at a time
    inside each of ``max_parallel`` tasks, so at most
    ``max_parallel * per_task`` are in flight against the API.  The result
    is lazy: write it with ``land_responses`` right away.
    """
    fetch = fetcher or http_fetcher()
    requests = (
        areas.select("AREA_CD")
        .where(F.col("AREA_CD").isNotNull())
        .withColumn("_url", request_url(base_url))
        .repartition(max_parallel)
    )
    return requests.mapInArrow(_fetch_batches(fetch, poll_time, per_task), RESPONSE_DDL)


def pending_requests(areas: DataFrame, responses: DataFrame) -> DataFrame:
    """Listed areas without an accepted response in the newest poll, to resume it with ``fetch_areas``.

    The newest poll is the greatest ``CreateAt`` of all responses, failed
    ones included; without responses nothing is pending.  ``attempts`` counts
    the area's responses of that poll.  ``last_status`` and ``status_code``
    belong to the one that landed last, so that a caller can wait after 429
    or 503.
    """
    newest = responses.select(F.max("CreateAt")).scalar()
    poll = landed(responses.where(F.col("CreateAt") == newest), feeds=(), carry=("status_code",))
    tried = poll.groupBy("AREA_CD").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.bool_or(F.col("status") == "ok").alias("accepted"),
        F.max_by(F.struct("status", "status_code"), "landed_at").alias("last"),
    )
    listed = areas.select("AREA_CD", newest.alias("CreateAt")).where(F.col("CreateAt").isNotNull())
    return listed.join(tried, "AREA_CD", "left").where(~F.coalesce("accepted", F.lit(False))).select(
        "AREA_CD", "CreateAt", F.coalesce("attempts", F.lit(0).cast("bigint")).alias("attempts"),
        F.col("last.status").alias("last_status"), "last.status_code",
    )


def land_responses(responses: DataFrame, landing: str) -> None:
    """Append fetched responses to the landing folder, one folder per poll hour."""
    (
        responses.withColumn("poll_hour", poll_hour("CreateAt"))
        .write.mode("append")
        .partitionBy("poll_hour")
        .parquet(landing)
    )
