"""Label mappings used by the current-state tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Crowd level labels of the live population feed and their ordinals:
# relaxed, normal, slightly crowded, crowded.
CONGESTION_LEVELS: tuple[tuple[str, int], ...] = (
    ("여유", 1),
    ("보통", 2),
    ("약간 붐빔", 3),
    ("붐빔", 4),
)

# Region code written on every traffic-population row (Seoul in ISO 3166-2).
REGION_CODE = "KR-11"


def congestion_level(label: Column | str) -> Column:
    """Crowd label to 1..4 by exact match; anything else, NULL included, is NULL."""
    c = F.col(label) if isinstance(label, str) else label
    expr = None
    for text, level in CONGESTION_LEVELS:
        cond = c == F.lit(text)
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    return expr.otherwise(F.lit(None)).cast("int")


def region_code() -> Column:
    return F.lit(REGION_CODE)
