-- Rows of each history table before and after hourly compaction.
SELECT 'bronze_charger_stts' AS table_name,
       (SELECT count(*) FROM bronze_charger_stts) AS rows_before,
       (SELECT count(*) FROM (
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
       )) AS rows_after
UNION ALL
SELECT 'bronze_event_stts' AS table_name,
       (SELECT count(*) FROM bronze_event_stts) AS rows_before,
       (SELECT count(*) FROM (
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
       )) AS rows_after
UNION ALL
SELECT 'bronze_live_cmrcl_stts' AS table_name,
       (SELECT count(*) FROM bronze_live_cmrcl_stts) AS rows_before,
       (SELECT count(*) FROM (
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
       )) AS rows_after
UNION ALL
SELECT 'bronze_live_ppltn_stts' AS table_name,
       (SELECT count(*) FROM bronze_live_ppltn_stts) AS rows_before,
       (SELECT count(*) FROM (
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
       )) AS rows_after
UNION ALL
SELECT 'bronze_prk_stts' AS table_name,
       (SELECT count(*) FROM bronze_prk_stts) AS rows_before,
       (SELECT count(*) FROM (
        SELECT
            PRK_NM, PRK_CD, PRK_TYPE, CPCTY, CUR_PRK_CNT, CUR_PRK_TIME, CUR_PRK_YN, PAY_YN, RATES,
            TIME_RATES, ADD_RATES, ADD_TIME_RATES, ADDRESS, ROAD_ADDR, LNG, LAT, AREA_CD, CreateAt
        FROM bronze_prk_stts
        QUALIFY row_number() OVER (
            PARTITION BY PRK_CD, floor(epoch_us(CreateAt) / 3600000000)
            ORDER BY
                CreateAt, AREA_CD NULLS LAST, PRK_NM NULLS FIRST, PRK_TYPE NULLS FIRST,
                CPCTY NULLS FIRST, CUR_PRK_CNT NULLS FIRST, CUR_PRK_TIME NULLS FIRST,
                CUR_PRK_YN NULLS FIRST, PAY_YN NULLS FIRST, RATES NULLS FIRST, TIME_RATES NULLS FIRST,
                ADD_RATES NULLS FIRST, ADD_TIME_RATES NULLS FIRST, ADDRESS NULLS FIRST,
                ROAD_ADDR NULLS FIRST, LNG NULLS FIRST, LAT NULLS FIRST
        ) = 1
       )) AS rows_after
UNION ALL
SELECT 'bronze_road_traffic_stts' AS table_name,
       (SELECT count(*) FROM bronze_road_traffic_stts) AS rows_before,
       (SELECT count(*) FROM (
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
       )) AS rows_after
UNION ALL
SELECT 'bronze_sbike_stts' AS table_name,
       (SELECT count(*) FROM bronze_sbike_stts) AS rows_before,
       (SELECT count(*) FROM (
        SELECT
            SBIKE_SPOT_NM, SBIKE_SPOT_ID, SBIKE_SHARED, SBIKE_PARKING_CNT, SBIKE_RACK_CNT, SBIKE_X,
            SBIKE_Y, AREA_CD, CreateAt
        FROM bronze_sbike_stts
        QUALIFY row_number() OVER (
            PARTITION BY SBIKE_SPOT_ID, floor(epoch_us(CreateAt) / 3600000000)
            ORDER BY
                CreateAt, AREA_CD NULLS LAST, SBIKE_SPOT_NM NULLS FIRST, SBIKE_SHARED NULLS FIRST,
                SBIKE_PARKING_CNT NULLS FIRST, SBIKE_RACK_CNT NULLS FIRST, SBIKE_X NULLS FIRST,
                SBIKE_Y NULLS FIRST
        ) = 1
       )) AS rows_after
UNION ALL
SELECT 'bronze_sub_stts' AS table_name,
       (SELECT count(*) FROM bronze_sub_stts) AS rows_before,
       (SELECT count(*) FROM (
        SELECT
            SUB_STN_NM, SUB_STN_LINE, SUB_STN_RADDR, SUB_STN_JIBUN, SUB_STN_X, SUB_STN_Y, SUB_DETAIL,
            SUB_FACIINFO, AREA_CD, CreateAt
        FROM bronze_sub_stts
        QUALIFY row_number() OVER (
            PARTITION BY SUB_STN_NM, floor(epoch_us(CreateAt) / 3600000000)
            ORDER BY
                CreateAt, AREA_CD NULLS LAST, SUB_STN_LINE NULLS FIRST, SUB_STN_RADDR NULLS FIRST,
                SUB_STN_JIBUN NULLS FIRST, SUB_STN_X NULLS FIRST, SUB_STN_Y NULLS FIRST,
                SUB_DETAIL NULLS FIRST, SUB_FACIINFO NULLS FIRST
        ) = 1
       )) AS rows_after
UNION ALL
SELECT 'bronze_weather_stts' AS table_name,
       (SELECT count(*) FROM bronze_weather_stts) AS rows_before,
       (SELECT count(*) FROM (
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
       )) AS rows_after
