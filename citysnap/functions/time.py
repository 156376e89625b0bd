"""Poll times and clock hours.

``CreateAt`` is the city's wall clock stored as if it were UTC.  Clock hours
are computed from epoch microseconds, so they do not depend on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000

# Text form of a poll time, with a dash between date and hour.
POLL_TIME_FORMAT = "yyyy-MM-dd-HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def poll_hour(ts: Column | str = "CreateAt") -> Column:
    """Clock hour as whole hours since 1970-01-01 00:00 UTC (a bigint).

    Used as the partition column of history tables: it names one clock
    hour, sorts in time order and is the same in every session time zone.
    """
    return F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR)).cast("bigint")


def hour_start(ts: Column | str = "CreateAt") -> Column:
    """The timestamp cut down to its clock hour."""
    return F.timestamp_seconds(poll_hour(ts) * F.lit(3600))


def format_poll_time(ts: Column | str) -> Column:
    """Timestamp to the ``YYYY-MM-DD-HH:MM:SS`` text the API client uses."""
    return F.date_format(_col(ts), POLL_TIME_FORMAT)


def parse_poll_time(text: Column | str) -> Column:
    """``YYYY-MM-DD-HH:MM:SS`` text to a timestamp; NULL when it does not parse."""
    return F.try_to_timestamp(_col(text), F.lit(POLL_TIME_FORMAT))
