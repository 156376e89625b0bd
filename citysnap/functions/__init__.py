"""Column functions: JVM-side expressions built from ``pyspark.sql.functions``."""

from citysnap.functions.labels import CONGESTION_LEVELS, REGION_CODE, congestion_level, region_code
from citysnap.functions.time import format_poll_time, hour_start, parse_poll_time, poll_hour
from citysnap.functions.urls import request_url

__all__ = [
    "CONGESTION_LEVELS",
    "REGION_CODE",
    "congestion_level",
    "format_poll_time",
    "hour_start",
    "parse_poll_time",
    "poll_hour",
    "region_code",
    "request_url",
]
