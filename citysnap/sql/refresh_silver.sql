-- Row counts of the four current-state tables.
SELECT 'SILVER_CHARGER_TRAFFIC' AS table_name, (SELECT count(*) FROM (
    WITH left_compacted AS (
        SELECT
            STAT_NM, STAT_ID, STAT_ADDR, STAT_X, STAT_Y, STAT_USETIME, STAT_PARKPAY, STAT_LIMITYN,
            STAT_LIMITDETAIL, STAT_KINDDETAIL, CHARGER_DETAILS, AREA_CD, CreateAt
        FROM bronze_charger_stts
        QUALIFY row_number() OVER (
            PARTITION BY STAT_ID, floor(epoch_us(CreateAt) / 3600000000)
            ORDER BY
                CreateAt, AREA_CD NULLS LAST, STAT_NM NULLS FIRST, STAT_ADDR NULLS FIRST,
                STAT_X NULLS FIRST, STAT_Y NULLS FIRST, STAT_USETIME NULLS FIRST,
                STAT_PARKPAY NULLS FIRST, STAT_LIMITYN NULLS FIRST, STAT_LIMITDETAIL NULLS FIRST,
                STAT_KINDDETAIL NULLS FIRST, CHARGER_DETAILS NULLS FIRST
        ) = 1
    ),
    left_side AS (
        SELECT * FROM left_compacted
        WHERE AREA_CD IS NOT NULL
          AND CreateAt = (SELECT max(CreateAt) FROM left_compacted WHERE AREA_CD IS NOT NULL)
    ),
    right_compacted AS (
        SELECT
            ROAD_TRAFFIC_STTS, AVG_ROAD_DATA_ROAD_MSG, AVG_ROAD_DATA_ROAD_TRAFFIC_IDX,
            AVG_ROAD_DATA_ROAD_TRAFFIC_SPD, AVG_ROAD_DATA_ROAD_TRAFFIC_TIME, AREA_CD, CreateAt
        FROM bronze_road_traffic_stts
        QUALIFY row_number() OVER (
            PARTITION BY AREA_CD, floor(epoch_us(CreateAt) / 3600000000)
            ORDER BY
                CreateAt, AREA_CD NULLS LAST, ROAD_TRAFFIC_STTS NULLS FIRST,
                AVG_ROAD_DATA_ROAD_MSG NULLS FIRST, AVG_ROAD_DATA_ROAD_TRAFFIC_IDX NULLS FIRST,
                AVG_ROAD_DATA_ROAD_TRAFFIC_SPD NULLS FIRST, AVG_ROAD_DATA_ROAD_TRAFFIC_TIME NULLS FIRST
        ) = 1
    ),
    right_side AS (
        SELECT * FROM right_compacted
        WHERE AREA_CD IS NOT NULL
          AND CreateAt = (SELECT max(CreateAt) FROM right_compacted WHERE AREA_CD IS NOT NULL)
    )
    SELECT DISTINCT
        l.AREA_CD, l.STAT_ID AS CHARGER_ID, l.STAT_USETIME AS USE_TIME,
        r.AVG_ROAD_DATA_ROAD_TRAFFIC_SPD AS ROAD_SPEED, r.AVG_ROAD_DATA_ROAD_TRAFFIC_TIME AS TRAFFIC_TIME
    FROM left_side l
    LEFT JOIN right_side r ON l.AREA_CD = r.AREA_CD
)) AS rows
UNION ALL
SELECT 'SILVER_EVENT_POPULATION' AS table_name, (SELECT count(*) FROM (
    WITH left_compacted AS (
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
    left_side AS (
        SELECT * FROM left_compacted
        WHERE AREA_CD IS NOT NULL
          AND CreateAt = (SELECT max(CreateAt) FROM left_compacted WHERE AREA_CD IS NOT NULL)
    ),
    right_compacted AS (
        SELECT
            AREA_NM, AREA_CD, AREA_CONGEST_LVL, AREA_CONGEST_MSG, AREA_PPLTN_MIN, AREA_PPLTN_MAX,
            MALE_PPLTN_RATE, FEMALE_PPLTN_RATE, PPLTN_RATE_0, PPLTN_RATE_10, PPLTN_RATE_20,
            PPLTN_RATE_30, PPLTN_RATE_40, PPLTN_RATE_50, PPLTN_RATE_60, PPLTN_RATE_70,
            RESNT_PPLTN_RATE, NON_RESNT_PPLTN_RATE, REPLACE_YN, PPLTN_TIME, FCST_YN, FCST_PPLTN,
            CreateAt
        FROM bronze_live_ppltn_stts
        QUALIFY row_number() OVER (
            PARTITION BY AREA_CD, floor(epoch_us(CreateAt) / 3600000000)
            ORDER BY
                CreateAt, AREA_CD NULLS LAST, AREA_NM NULLS FIRST, AREA_CONGEST_LVL NULLS FIRST,
                AREA_CONGEST_MSG NULLS FIRST, AREA_PPLTN_MIN NULLS FIRST, AREA_PPLTN_MAX NULLS FIRST,
                MALE_PPLTN_RATE NULLS FIRST, FEMALE_PPLTN_RATE NULLS FIRST, PPLTN_RATE_0 NULLS FIRST,
                PPLTN_RATE_10 NULLS FIRST, PPLTN_RATE_20 NULLS FIRST, PPLTN_RATE_30 NULLS FIRST,
                PPLTN_RATE_40 NULLS FIRST, PPLTN_RATE_50 NULLS FIRST, PPLTN_RATE_60 NULLS FIRST,
                PPLTN_RATE_70 NULLS FIRST, RESNT_PPLTN_RATE NULLS FIRST,
                NON_RESNT_PPLTN_RATE NULLS FIRST, REPLACE_YN NULLS FIRST, PPLTN_TIME NULLS FIRST,
                FCST_YN NULLS FIRST, FCST_PPLTN NULLS FIRST
        ) = 1
    ),
    right_side AS (
        SELECT * FROM right_compacted
        WHERE AREA_CD IS NOT NULL
          AND CreateAt = (SELECT max(CreateAt) FROM right_compacted WHERE AREA_CD IS NOT NULL)
    )
    SELECT DISTINCT
        l.AREA_CD, l.EVENT_NM, l.EVENT_PERIOD, l.EVENT_PLACE,
        r.AREA_CONGEST_LVL, r.AREA_PPLTN_MIN, r.AREA_PPLTN_MAX
    FROM left_side l
    LEFT JOIN right_side r ON l.AREA_CD = r.AREA_CD
)) AS rows
UNION ALL
SELECT 'SILVER_TRAFFIC_POPULATION' AS table_name, (SELECT count(*) FROM (
    WITH left_compacted AS (
        SELECT
            ROAD_TRAFFIC_STTS, AVG_ROAD_DATA_ROAD_MSG, AVG_ROAD_DATA_ROAD_TRAFFIC_IDX,
            AVG_ROAD_DATA_ROAD_TRAFFIC_SPD, AVG_ROAD_DATA_ROAD_TRAFFIC_TIME, AREA_CD, CreateAt
        FROM bronze_road_traffic_stts
        QUALIFY row_number() OVER (
            PARTITION BY AREA_CD, floor(epoch_us(CreateAt) / 3600000000)
            ORDER BY
                CreateAt, AREA_CD NULLS LAST, ROAD_TRAFFIC_STTS NULLS FIRST,
                AVG_ROAD_DATA_ROAD_MSG NULLS FIRST, AVG_ROAD_DATA_ROAD_TRAFFIC_IDX NULLS FIRST,
                AVG_ROAD_DATA_ROAD_TRAFFIC_SPD NULLS FIRST, AVG_ROAD_DATA_ROAD_TRAFFIC_TIME NULLS FIRST
        ) = 1
    ),
    left_side AS (
        SELECT * FROM left_compacted
        WHERE AREA_CD IS NOT NULL
          AND CreateAt = (SELECT max(CreateAt) FROM left_compacted WHERE AREA_CD IS NOT NULL)
    ),
    right_compacted AS (
        SELECT
            AREA_NM, AREA_CD, AREA_CONGEST_LVL, AREA_CONGEST_MSG, AREA_PPLTN_MIN, AREA_PPLTN_MAX,
            MALE_PPLTN_RATE, FEMALE_PPLTN_RATE, PPLTN_RATE_0, PPLTN_RATE_10, PPLTN_RATE_20,
            PPLTN_RATE_30, PPLTN_RATE_40, PPLTN_RATE_50, PPLTN_RATE_60, PPLTN_RATE_70,
            RESNT_PPLTN_RATE, NON_RESNT_PPLTN_RATE, REPLACE_YN, PPLTN_TIME, FCST_YN, FCST_PPLTN,
            CreateAt
        FROM bronze_live_ppltn_stts
        QUALIFY row_number() OVER (
            PARTITION BY AREA_CD, floor(epoch_us(CreateAt) / 3600000000)
            ORDER BY
                CreateAt, AREA_CD NULLS LAST, AREA_NM NULLS FIRST, AREA_CONGEST_LVL NULLS FIRST,
                AREA_CONGEST_MSG NULLS FIRST, AREA_PPLTN_MIN NULLS FIRST, AREA_PPLTN_MAX NULLS FIRST,
                MALE_PPLTN_RATE NULLS FIRST, FEMALE_PPLTN_RATE NULLS FIRST, PPLTN_RATE_0 NULLS FIRST,
                PPLTN_RATE_10 NULLS FIRST, PPLTN_RATE_20 NULLS FIRST, PPLTN_RATE_30 NULLS FIRST,
                PPLTN_RATE_40 NULLS FIRST, PPLTN_RATE_50 NULLS FIRST, PPLTN_RATE_60 NULLS FIRST,
                PPLTN_RATE_70 NULLS FIRST, RESNT_PPLTN_RATE NULLS FIRST,
                NON_RESNT_PPLTN_RATE NULLS FIRST, REPLACE_YN NULLS FIRST, PPLTN_TIME NULLS FIRST,
                FCST_YN NULLS FIRST, FCST_PPLTN NULLS FIRST
        ) = 1
    ),
    right_side AS (
        SELECT * FROM right_compacted
        WHERE AREA_CD IS NOT NULL
          AND CreateAt = (SELECT max(CreateAt) FROM right_compacted WHERE AREA_CD IS NOT NULL)
    )
    SELECT DISTINCT
        l.AREA_CD, l.AVG_ROAD_DATA_ROAD_TRAFFIC_SPD AS ROAD_TRAFFIC_SPD,
        l.AVG_ROAD_DATA_ROAD_TRAFFIC_TIME AS ROAD_TRAFFIC_TIME,
        CASE r.AREA_CONGEST_LVL
            WHEN '여유' THEN 1
            WHEN '보통' THEN 2
            WHEN '약간 붐빔' THEN 3
            WHEN '붐빔' THEN 4
        END AS AREA_CONGEST_LVL,
        r.AREA_PPLTN_MIN, r.AREA_PPLTN_MAX, 'KR-11' AS Country_code
    FROM left_side l
    LEFT JOIN right_side r ON l.AREA_CD = r.AREA_CD
)) AS rows
UNION ALL
SELECT 'SILVER_WEATHER_EVENT' AS table_name, (SELECT count(*) FROM (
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
)) AS rows
