-- Temperature and wind of each area with the names of its current events.
-- Both sides compacted per key and clock hour, then the newest poll of each whole table; left join on AREA_CD.
WITH left_compacted AS (
    SELECT
        WEATHER_TIME, TEMP, SENSIBLE_TEMP, MAX_TEMP, MIN_TEMP, HUMIDITY, WIND_DIRCT, WIND_SPD,
        PRECIPITATION, PRECPT_TYPE, PCP_MSG, SUNRISE, SUNSET, UV_INDEX_LVL, UV_INDEX, UV_MSG,
        PM25_INDEX, PM25, PM10_INDEX, PM10, AIR_IDX, AIR_IDX_MVL, AIR_IDX_MAIN, AIR_MSG,
        FCST24HOURS, NEWS_LIST, AREA_CD, CreateAt
    FROM bronze_weather_stts
    QUALIFY row_number() OVER (
        PARTITION BY AREA_CD, floor(epoch_us(CreateAt) / 3600000000)
        ORDER BY
            CreateAt, AREA_CD NULLS LAST, WEATHER_TIME NULLS FIRST, TEMP NULLS FIRST,
            SENSIBLE_TEMP NULLS FIRST, MAX_TEMP NULLS FIRST, MIN_TEMP NULLS FIRST,
            HUMIDITY NULLS FIRST, WIND_DIRCT NULLS FIRST, WIND_SPD NULLS FIRST,
            PRECIPITATION NULLS FIRST, PRECPT_TYPE NULLS FIRST, PCP_MSG NULLS FIRST,
            SUNRISE NULLS FIRST, SUNSET NULLS FIRST, UV_INDEX_LVL NULLS FIRST,
            UV_INDEX NULLS FIRST, UV_MSG NULLS FIRST, PM25_INDEX NULLS FIRST, PM25 NULLS FIRST,
            PM10_INDEX NULLS FIRST, PM10 NULLS FIRST, AIR_IDX NULLS FIRST, AIR_IDX_MVL NULLS FIRST,
            AIR_IDX_MAIN NULLS FIRST, AIR_MSG NULLS FIRST, FCST24HOURS NULLS FIRST,
            NEWS_LIST NULLS FIRST
    ) = 1
),
left_side AS (
    SELECT * FROM left_compacted
    WHERE AREA_CD IS NOT NULL
      AND CreateAt = (SELECT max(CreateAt) FROM left_compacted WHERE AREA_CD IS NOT NULL)
),
right_compacted AS (
    SELECT
        EVENT_NM, EVENT_PERIOD, EVENT_PLACE, EVENT_X, EVENT_Y, PAY_YN, THUMBNAIL, URL,
        EVENT_ETC_DETAIL, AREA_CD, CreateAt
    FROM bronze_event_stts
    QUALIFY row_number() OVER (
        PARTITION BY EVENT_NM, EVENT_PLACE, floor(epoch_us(CreateAt) / 3600000000)
        ORDER BY
            CreateAt, AREA_CD NULLS LAST, EVENT_PERIOD NULLS FIRST, EVENT_X NULLS FIRST,
            EVENT_Y NULLS FIRST, PAY_YN NULLS FIRST, THUMBNAIL NULLS FIRST, URL NULLS FIRST,
            EVENT_ETC_DETAIL NULLS FIRST
    ) = 1
),
right_side AS (
    SELECT * FROM right_compacted
    WHERE AREA_CD IS NOT NULL
      AND CreateAt = (SELECT max(CreateAt) FROM right_compacted WHERE AREA_CD IS NOT NULL)
)
SELECT DISTINCT
    l.AREA_CD, l.TEMP, l.WIND_SPD, r.EVENT_NM AS EVENT_COUNT
FROM left_side l
LEFT JOIN right_side r ON l.AREA_CD = r.AREA_CD
