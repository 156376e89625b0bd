-- One row per listed area with the newest road speed, crowd label, temperature and
-- commerce level; NULL where the area is missing from that feed's newest poll.
WITH road_compacted AS (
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
road AS (
    SELECT * FROM road_compacted
    WHERE AREA_CD IS NOT NULL
      AND CreateAt = (SELECT max(CreateAt) FROM road_compacted WHERE AREA_CD IS NOT NULL)
),
population_compacted AS (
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
population AS (
    SELECT * FROM population_compacted
    WHERE AREA_CD IS NOT NULL
      AND CreateAt = (SELECT max(CreateAt) FROM population_compacted WHERE AREA_CD IS NOT NULL)
),
weather_compacted AS (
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
weather AS (
    SELECT * FROM weather_compacted
    WHERE AREA_CD IS NOT NULL
      AND CreateAt = (SELECT max(CreateAt) FROM weather_compacted WHERE AREA_CD IS NOT NULL)
),
commerce_compacted AS (
    SELECT
        AREA_CMRCL_LVL, AREA_SH_PAYMENT_CNT, AREA_SH_PAYMENT_AMT_MIN, AREA_SH_PAYMENT_AMT_MAX,
        CMRCL_RSB, CMRCL_MALE_RATE, CMRCL_FEMALE_RATE, CMRCL_10_RATE, CMRCL_20_RATE, CMRCL_30_RATE,
        CMRCL_40_RATE, CMRCL_50_RATE, CMRCL_60_RATE, CMRCL_PERSONAL_RATE, CMRCL_CORPORATION_RATE,
        CMRCL_TIME, AREA_CD, CreateAt
    FROM bronze_live_cmrcl_stts
    QUALIFY row_number() OVER (
        PARTITION BY AREA_CD, floor(epoch_us(CreateAt) / 3600000000)
        ORDER BY
            CreateAt, AREA_CD NULLS LAST, AREA_CMRCL_LVL NULLS FIRST,
            AREA_SH_PAYMENT_CNT NULLS FIRST, AREA_SH_PAYMENT_AMT_MIN NULLS FIRST,
            AREA_SH_PAYMENT_AMT_MAX NULLS FIRST, CMRCL_RSB NULLS FIRST,
            CMRCL_MALE_RATE NULLS FIRST, CMRCL_FEMALE_RATE NULLS FIRST, CMRCL_10_RATE NULLS FIRST,
            CMRCL_20_RATE NULLS FIRST, CMRCL_30_RATE NULLS FIRST, CMRCL_40_RATE NULLS FIRST,
            CMRCL_50_RATE NULLS FIRST, CMRCL_60_RATE NULLS FIRST, CMRCL_PERSONAL_RATE NULLS FIRST,
            CMRCL_CORPORATION_RATE NULLS FIRST, CMRCL_TIME NULLS FIRST
    ) = 1
),
commerce AS (
    SELECT * FROM commerce_compacted
    WHERE AREA_CD IS NOT NULL
      AND CreateAt = (SELECT max(CreateAt) FROM commerce_compacted WHERE AREA_CD IS NOT NULL)
)
SELECT a.AREA_CD, a.AREA_NM,
       r.AVG_ROAD_DATA_ROAD_TRAFFIC_SPD AS ROAD_TRAFFIC_SPD,
       p.AREA_CONGEST_LVL, w.TEMP, c.AREA_CMRCL_LVL
FROM areas a
LEFT JOIN road r ON r.AREA_CD = a.AREA_CD
LEFT JOIN population p ON p.AREA_CD = a.AREA_CD
LEFT JOIN weather w ON w.AREA_CD = a.AREA_CD
LEFT JOIN commerce c ON c.AREA_CD = a.AREA_CD
