"""Declarations of the nine feeds.

Each feed is one section of the city status document, stored in one history
table with a fixed column list and deduplicated per business key and clock
hour.  The nine feeds are data, not nine code paths: every operator takes a
``Feed`` and works from its declaration.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Feed:
    """One feed: its document section, history table, columns and key.

    ``columns`` is the fixed column list of the history table in order,
    ``AREA_CD`` and ``CreateAt`` included.  ``keys`` is the business key,
    which is combined with the clock hour of ``CreateAt``.  ``paths`` maps a
    column to its place inside a record when it is a field of a nested
    object (the flattened name is ``PARENT_FIELD``).
    """

    section: str
    table: str
    columns: tuple[str, ...]
    keys: tuple[str, ...]
    paths: dict[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def text_columns(self) -> tuple[str, ...]:
        """Columns taken from the record, i.e. all but the stamped two."""
        return tuple(c for c in self.columns if c not in ("AREA_CD", "CreateAt"))

    @property
    def per_area(self) -> bool:
        """True when the business key is the area itself."""
        return self.keys == ("AREA_CD",)

    def path(self, column: str) -> tuple[str, ...]:
        return self.paths.get(column, (column,))

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [
                T.StructField(c, T.TimestampType() if c == "CreateAt" else T.StringType())
                for c in self.columns
            ]
        )


def _cols(text: str) -> tuple[str, ...]:
    return tuple(c.strip() for c in text.split(",") if c.strip())


# Column lists of the nine history tables, in table order.
CHARGER = Feed(
    "CHARGER_STTS",
    "bronze_charger_stts",
    _cols(
        "STAT_NM, STAT_ID, STAT_ADDR, STAT_X, STAT_Y, STAT_USETIME, STAT_PARKPAY, STAT_LIMITYN,"
        "STAT_LIMITDETAIL, STAT_KINDDETAIL, CHARGER_DETAILS, AREA_CD, CreateAt"
    ),
    ("STAT_ID",),
)
EVENT = Feed(
    "EVENT_STTS",
    "bronze_event_stts",
    _cols(
        "EVENT_NM, EVENT_PERIOD, EVENT_PLACE, EVENT_X, EVENT_Y, PAY_YN, THUMBNAIL, URL,"
        "EVENT_ETC_DETAIL, AREA_CD, CreateAt"
    ),
    ("EVENT_NM", "EVENT_PLACE"),
)
COMMERCE = Feed(
    "LIVE_CMRCL_STTS",
    "bronze_live_cmrcl_stts",
    _cols(
        "AREA_CMRCL_LVL, AREA_SH_PAYMENT_CNT, AREA_SH_PAYMENT_AMT_MIN, AREA_SH_PAYMENT_AMT_MAX,"
        "CMRCL_RSB, CMRCL_MALE_RATE, CMRCL_FEMALE_RATE, CMRCL_10_RATE, CMRCL_20_RATE,"
        "CMRCL_30_RATE, CMRCL_40_RATE, CMRCL_50_RATE, CMRCL_60_RATE, CMRCL_PERSONAL_RATE,"
        "CMRCL_CORPORATION_RATE, CMRCL_TIME, AREA_CD, CreateAt"
    ),
    ("AREA_CD",),
)
POPULATION = Feed(
    "LIVE_PPLTN_STTS",
    "bronze_live_ppltn_stts",
    _cols(
        "AREA_NM, AREA_CD, AREA_CONGEST_LVL, AREA_CONGEST_MSG, AREA_PPLTN_MIN, AREA_PPLTN_MAX,"
        "MALE_PPLTN_RATE, FEMALE_PPLTN_RATE, PPLTN_RATE_0, PPLTN_RATE_10, PPLTN_RATE_20,"
        "PPLTN_RATE_30, PPLTN_RATE_40, PPLTN_RATE_50, PPLTN_RATE_60, PPLTN_RATE_70,"
        "RESNT_PPLTN_RATE, NON_RESNT_PPLTN_RATE, REPLACE_YN, PPLTN_TIME, FCST_YN, FCST_PPLTN,"
        "CreateAt"
    ),
    ("AREA_CD",),
)
PARKING = Feed(
    "PRK_STTS",
    "bronze_prk_stts",
    _cols(
        "PRK_NM, PRK_CD, PRK_TYPE, CPCTY, CUR_PRK_CNT, CUR_PRK_TIME, CUR_PRK_YN, PAY_YN, RATES,"
        "TIME_RATES, ADD_RATES, ADD_TIME_RATES, ADDRESS, ROAD_ADDR, LNG, LAT, AREA_CD, CreateAt"
    ),
    ("PRK_CD",),
)
ROAD = Feed(
    "ROAD_TRAFFIC_STTS",
    "bronze_road_traffic_stts",
    _cols(
        "ROAD_TRAFFIC_STTS, AVG_ROAD_DATA_ROAD_MSG, AVG_ROAD_DATA_ROAD_TRAFFIC_IDX,"
        "AVG_ROAD_DATA_ROAD_TRAFFIC_SPD, AVG_ROAD_DATA_ROAD_TRAFFIC_TIME, AREA_CD, CreateAt"
    ),
    ("AREA_CD",),
    paths={
        "AVG_ROAD_DATA_ROAD_MSG": ("AVG_ROAD_DATA", "ROAD_MSG"),
        "AVG_ROAD_DATA_ROAD_TRAFFIC_IDX": ("AVG_ROAD_DATA", "ROAD_TRAFFIC_IDX"),
        "AVG_ROAD_DATA_ROAD_TRAFFIC_SPD": ("AVG_ROAD_DATA", "ROAD_TRAFFIC_SPD"),
        "AVG_ROAD_DATA_ROAD_TRAFFIC_TIME": ("AVG_ROAD_DATA", "ROAD_TRAFFIC_TIME"),
    },
)
BIKE = Feed(
    "SBIKE_STTS",
    "bronze_sbike_stts",
    _cols(
        "SBIKE_SPOT_NM, SBIKE_SPOT_ID, SBIKE_SHARED, SBIKE_PARKING_CNT, SBIKE_RACK_CNT, SBIKE_X,"
        "SBIKE_Y, AREA_CD, CreateAt"
    ),
    ("SBIKE_SPOT_ID",),
)
SUBWAY = Feed(
    "SUB_STTS",
    "bronze_sub_stts",
    _cols(
        "SUB_STN_NM, SUB_STN_LINE, SUB_STN_RADDR, SUB_STN_JIBUN, SUB_STN_X, SUB_STN_Y,"
        "SUB_DETAIL, SUB_FACIINFO, AREA_CD, CreateAt"
    ),
    ("SUB_STN_NM",),
)
WEATHER = Feed(
    "WEATHER_STTS",
    "bronze_weather_stts",
    _cols(
        "WEATHER_TIME, TEMP, SENSIBLE_TEMP, MAX_TEMP, MIN_TEMP, HUMIDITY, WIND_DIRCT, WIND_SPD,"
        "PRECIPITATION, PRECPT_TYPE, PCP_MSG, SUNRISE, SUNSET, UV_INDEX_LVL, UV_INDEX, UV_MSG,"
        "PM25_INDEX, PM25, PM10_INDEX, PM10, AIR_IDX, AIR_IDX_MVL, AIR_IDX_MAIN, AIR_MSG,"
        "FCST24HOURS, NEWS_LIST, AREA_CD, CreateAt"
    ),
    ("AREA_CD",),
)

# All nine, in the order of their section names.
FEEDS: tuple[Feed, ...] = (
    CHARGER, EVENT, COMMERCE, POPULATION, PARKING, ROAD, BIKE, SUBWAY, WEATHER,
)

# The five feeds whose key is an entity rather than the area.
ENTITY_FEEDS: tuple[Feed, ...] = (CHARGER, EVENT, PARKING, BIKE, SUBWAY)

# The four feeds reported once per area.
AREA_FEEDS: tuple[Feed, ...] = (COMMERCE, POPULATION, ROAD, WEATHER)

SECTIONS: tuple[str, ...] = tuple(f.section for f in FEEDS)


def feed_by_section(section: str) -> Feed:
    for f in FEEDS:
        if f.section == section:
            return f
    raise KeyError(section)


def feed_by_table(table: str) -> Feed:
    for f in FEEDS:
        if f.table == table.lower():
            return f
    raise KeyError(table)
