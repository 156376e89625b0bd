"""Request addresses of the city API."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def request_url(base_url: str, area: Column | str = "AREA_CD") -> Column:
    """``<base_url>/<AREA_CD>``, the code percent-encoded; the base may carry an API key, so keep it out of tables."""
    a = F.col(area) if isinstance(area, str) else area
    return F.concat(F.lit(base_url.rstrip("/")), F.lit("/"), F.replace(F.url_encode(a), F.lit("+"), F.lit("%20")))
