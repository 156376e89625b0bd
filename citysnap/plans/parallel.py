"""Running independent per-table jobs side by side.

The nine feeds (and the four silver tables) are independent of each other,
so their Spark jobs are submitted from a few driver threads at once.  Spark
schedules jobs from several threads on the same executors; with small
tables this overlaps the fixed cost of each job, with large ones the
cluster is shared between them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")
R = TypeVar("R")

MAX_CONCURRENT_JOBS = 4


def each(fn: Callable[[T], R], items: Iterable[T], workers: int = MAX_CONCURRENT_JOBS) -> list[R]:
    """``[fn(x) for x in items]``, run on up to ``workers`` threads; results keep their order."""
    items = list(items)
    if len(items) <= 1 or workers <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(workers, len(items))) as pool:
        return list(pool.map(fn, items))
