-- Widest UTF-8 byte length of every text column of the nine histories, and whether it
-- exceeds 65,535 bytes.
SELECT 'bronze_charger_stts' AS table_name, 'STAT_NM' AS column_name,
       max(strlen(STAT_NM)) AS max_bytes,
       coalesce(max(strlen(STAT_NM)) > 65535, false) AS over_limit
FROM bronze_charger_stts
UNION ALL
SELECT 'bronze_charger_stts' AS table_name, 'STAT_ID' AS column_name,
       max(strlen(STAT_ID)) AS max_bytes,
       coalesce(max(strlen(STAT_ID)) > 65535, false) AS over_limit
FROM bronze_charger_stts
UNION ALL
SELECT 'bronze_charger_stts' AS table_name, 'STAT_ADDR' AS column_name,
       max(strlen(STAT_ADDR)) AS max_bytes,
       coalesce(max(strlen(STAT_ADDR)) > 65535, false) AS over_limit
FROM bronze_charger_stts
UNION ALL
SELECT 'bronze_charger_stts' AS table_name, 'STAT_X' AS column_name,
       max(strlen(STAT_X)) AS max_bytes,
       coalesce(max(strlen(STAT_X)) > 65535, false) AS over_limit
FROM bronze_charger_stts
UNION ALL
SELECT 'bronze_charger_stts' AS table_name, 'STAT_Y' AS column_name,
       max(strlen(STAT_Y)) AS max_bytes,
       coalesce(max(strlen(STAT_Y)) > 65535, false) AS over_limit
FROM bronze_charger_stts
UNION ALL
SELECT 'bronze_charger_stts' AS table_name, 'STAT_USETIME' AS column_name,
       max(strlen(STAT_USETIME)) AS max_bytes,
       coalesce(max(strlen(STAT_USETIME)) > 65535, false) AS over_limit
FROM bronze_charger_stts
UNION ALL
SELECT 'bronze_charger_stts' AS table_name, 'STAT_PARKPAY' AS column_name,
       max(strlen(STAT_PARKPAY)) AS max_bytes,
       coalesce(max(strlen(STAT_PARKPAY)) > 65535, false) AS over_limit
FROM bronze_charger_stts
UNION ALL
SELECT 'bronze_charger_stts' AS table_name, 'STAT_LIMITYN' AS column_name,
       max(strlen(STAT_LIMITYN)) AS max_bytes,
       coalesce(max(strlen(STAT_LIMITYN)) > 65535, false) AS over_limit
FROM bronze_charger_stts
UNION ALL
SELECT 'bronze_charger_stts' AS table_name, 'STAT_LIMITDETAIL' AS column_name,
       max(strlen(STAT_LIMITDETAIL)) AS max_bytes,
       coalesce(max(strlen(STAT_LIMITDETAIL)) > 65535, false) AS over_limit
FROM bronze_charger_stts
UNION ALL
SELECT 'bronze_charger_stts' AS table_name, 'STAT_KINDDETAIL' AS column_name,
       max(strlen(STAT_KINDDETAIL)) AS max_bytes,
       coalesce(max(strlen(STAT_KINDDETAIL)) > 65535, false) AS over_limit
FROM bronze_charger_stts
UNION ALL
SELECT 'bronze_charger_stts' AS table_name, 'CHARGER_DETAILS' AS column_name,
       max(strlen(CHARGER_DETAILS)) AS max_bytes,
       coalesce(max(strlen(CHARGER_DETAILS)) > 65535, false) AS over_limit
FROM bronze_charger_stts
UNION ALL
SELECT 'bronze_charger_stts' AS table_name, 'AREA_CD' AS column_name,
       max(strlen(AREA_CD)) AS max_bytes,
       coalesce(max(strlen(AREA_CD)) > 65535, false) AS over_limit
FROM bronze_charger_stts
UNION ALL
SELECT 'bronze_event_stts' AS table_name, 'EVENT_NM' AS column_name,
       max(strlen(EVENT_NM)) AS max_bytes,
       coalesce(max(strlen(EVENT_NM)) > 65535, false) AS over_limit
FROM bronze_event_stts
UNION ALL
SELECT 'bronze_event_stts' AS table_name, 'EVENT_PERIOD' AS column_name,
       max(strlen(EVENT_PERIOD)) AS max_bytes,
       coalesce(max(strlen(EVENT_PERIOD)) > 65535, false) AS over_limit
FROM bronze_event_stts
UNION ALL
SELECT 'bronze_event_stts' AS table_name, 'EVENT_PLACE' AS column_name,
       max(strlen(EVENT_PLACE)) AS max_bytes,
       coalesce(max(strlen(EVENT_PLACE)) > 65535, false) AS over_limit
FROM bronze_event_stts
UNION ALL
SELECT 'bronze_event_stts' AS table_name, 'EVENT_X' AS column_name,
       max(strlen(EVENT_X)) AS max_bytes,
       coalesce(max(strlen(EVENT_X)) > 65535, false) AS over_limit
FROM bronze_event_stts
UNION ALL
SELECT 'bronze_event_stts' AS table_name, 'EVENT_Y' AS column_name,
       max(strlen(EVENT_Y)) AS max_bytes,
       coalesce(max(strlen(EVENT_Y)) > 65535, false) AS over_limit
FROM bronze_event_stts
UNION ALL
SELECT 'bronze_event_stts' AS table_name, 'PAY_YN' AS column_name,
       max(strlen(PAY_YN)) AS max_bytes,
       coalesce(max(strlen(PAY_YN)) > 65535, false) AS over_limit
FROM bronze_event_stts
UNION ALL
SELECT 'bronze_event_stts' AS table_name, 'THUMBNAIL' AS column_name,
       max(strlen(THUMBNAIL)) AS max_bytes,
       coalesce(max(strlen(THUMBNAIL)) > 65535, false) AS over_limit
FROM bronze_event_stts
UNION ALL
SELECT 'bronze_event_stts' AS table_name, 'URL' AS column_name,
       max(strlen(URL)) AS max_bytes,
       coalesce(max(strlen(URL)) > 65535, false) AS over_limit
FROM bronze_event_stts
UNION ALL
SELECT 'bronze_event_stts' AS table_name, 'EVENT_ETC_DETAIL' AS column_name,
       max(strlen(EVENT_ETC_DETAIL)) AS max_bytes,
       coalesce(max(strlen(EVENT_ETC_DETAIL)) > 65535, false) AS over_limit
FROM bronze_event_stts
UNION ALL
SELECT 'bronze_event_stts' AS table_name, 'AREA_CD' AS column_name,
       max(strlen(AREA_CD)) AS max_bytes,
       coalesce(max(strlen(AREA_CD)) > 65535, false) AS over_limit
FROM bronze_event_stts
UNION ALL
SELECT 'bronze_live_cmrcl_stts' AS table_name, 'AREA_CMRCL_LVL' AS column_name,
       max(strlen(AREA_CMRCL_LVL)) AS max_bytes,
       coalesce(max(strlen(AREA_CMRCL_LVL)) > 65535, false) AS over_limit
FROM bronze_live_cmrcl_stts
UNION ALL
SELECT 'bronze_live_cmrcl_stts' AS table_name, 'AREA_SH_PAYMENT_CNT' AS column_name,
       max(strlen(AREA_SH_PAYMENT_CNT)) AS max_bytes,
       coalesce(max(strlen(AREA_SH_PAYMENT_CNT)) > 65535, false) AS over_limit
FROM bronze_live_cmrcl_stts
UNION ALL
SELECT 'bronze_live_cmrcl_stts' AS table_name, 'AREA_SH_PAYMENT_AMT_MIN' AS column_name,
       max(strlen(AREA_SH_PAYMENT_AMT_MIN)) AS max_bytes,
       coalesce(max(strlen(AREA_SH_PAYMENT_AMT_MIN)) > 65535, false) AS over_limit
FROM bronze_live_cmrcl_stts
UNION ALL
SELECT 'bronze_live_cmrcl_stts' AS table_name, 'AREA_SH_PAYMENT_AMT_MAX' AS column_name,
       max(strlen(AREA_SH_PAYMENT_AMT_MAX)) AS max_bytes,
       coalesce(max(strlen(AREA_SH_PAYMENT_AMT_MAX)) > 65535, false) AS over_limit
FROM bronze_live_cmrcl_stts
UNION ALL
SELECT 'bronze_live_cmrcl_stts' AS table_name, 'CMRCL_RSB' AS column_name,
       max(strlen(CMRCL_RSB)) AS max_bytes,
       coalesce(max(strlen(CMRCL_RSB)) > 65535, false) AS over_limit
FROM bronze_live_cmrcl_stts
UNION ALL
SELECT 'bronze_live_cmrcl_stts' AS table_name, 'CMRCL_MALE_RATE' AS column_name,
       max(strlen(CMRCL_MALE_RATE)) AS max_bytes,
       coalesce(max(strlen(CMRCL_MALE_RATE)) > 65535, false) AS over_limit
FROM bronze_live_cmrcl_stts
UNION ALL
SELECT 'bronze_live_cmrcl_stts' AS table_name, 'CMRCL_FEMALE_RATE' AS column_name,
       max(strlen(CMRCL_FEMALE_RATE)) AS max_bytes,
       coalesce(max(strlen(CMRCL_FEMALE_RATE)) > 65535, false) AS over_limit
FROM bronze_live_cmrcl_stts
UNION ALL
SELECT 'bronze_live_cmrcl_stts' AS table_name, 'CMRCL_10_RATE' AS column_name,
       max(strlen(CMRCL_10_RATE)) AS max_bytes,
       coalesce(max(strlen(CMRCL_10_RATE)) > 65535, false) AS over_limit
FROM bronze_live_cmrcl_stts
UNION ALL
SELECT 'bronze_live_cmrcl_stts' AS table_name, 'CMRCL_20_RATE' AS column_name,
       max(strlen(CMRCL_20_RATE)) AS max_bytes,
       coalesce(max(strlen(CMRCL_20_RATE)) > 65535, false) AS over_limit
FROM bronze_live_cmrcl_stts
UNION ALL
SELECT 'bronze_live_cmrcl_stts' AS table_name, 'CMRCL_30_RATE' AS column_name,
       max(strlen(CMRCL_30_RATE)) AS max_bytes,
       coalesce(max(strlen(CMRCL_30_RATE)) > 65535, false) AS over_limit
FROM bronze_live_cmrcl_stts
UNION ALL
SELECT 'bronze_live_cmrcl_stts' AS table_name, 'CMRCL_40_RATE' AS column_name,
       max(strlen(CMRCL_40_RATE)) AS max_bytes,
       coalesce(max(strlen(CMRCL_40_RATE)) > 65535, false) AS over_limit
FROM bronze_live_cmrcl_stts
UNION ALL
SELECT 'bronze_live_cmrcl_stts' AS table_name, 'CMRCL_50_RATE' AS column_name,
       max(strlen(CMRCL_50_RATE)) AS max_bytes,
       coalesce(max(strlen(CMRCL_50_RATE)) > 65535, false) AS over_limit
FROM bronze_live_cmrcl_stts
UNION ALL
SELECT 'bronze_live_cmrcl_stts' AS table_name, 'CMRCL_60_RATE' AS column_name,
       max(strlen(CMRCL_60_RATE)) AS max_bytes,
       coalesce(max(strlen(CMRCL_60_RATE)) > 65535, false) AS over_limit
FROM bronze_live_cmrcl_stts
UNION ALL
SELECT 'bronze_live_cmrcl_stts' AS table_name, 'CMRCL_PERSONAL_RATE' AS column_name,
       max(strlen(CMRCL_PERSONAL_RATE)) AS max_bytes,
       coalesce(max(strlen(CMRCL_PERSONAL_RATE)) > 65535, false) AS over_limit
FROM bronze_live_cmrcl_stts
UNION ALL
SELECT 'bronze_live_cmrcl_stts' AS table_name, 'CMRCL_CORPORATION_RATE' AS column_name,
       max(strlen(CMRCL_CORPORATION_RATE)) AS max_bytes,
       coalesce(max(strlen(CMRCL_CORPORATION_RATE)) > 65535, false) AS over_limit
FROM bronze_live_cmrcl_stts
UNION ALL
SELECT 'bronze_live_cmrcl_stts' AS table_name, 'CMRCL_TIME' AS column_name,
       max(strlen(CMRCL_TIME)) AS max_bytes,
       coalesce(max(strlen(CMRCL_TIME)) > 65535, false) AS over_limit
FROM bronze_live_cmrcl_stts
UNION ALL
SELECT 'bronze_live_cmrcl_stts' AS table_name, 'AREA_CD' AS column_name,
       max(strlen(AREA_CD)) AS max_bytes,
       coalesce(max(strlen(AREA_CD)) > 65535, false) AS over_limit
FROM bronze_live_cmrcl_stts
UNION ALL
SELECT 'bronze_live_ppltn_stts' AS table_name, 'AREA_NM' AS column_name,
       max(strlen(AREA_NM)) AS max_bytes,
       coalesce(max(strlen(AREA_NM)) > 65535, false) AS over_limit
FROM bronze_live_ppltn_stts
UNION ALL
SELECT 'bronze_live_ppltn_stts' AS table_name, 'AREA_CD' AS column_name,
       max(strlen(AREA_CD)) AS max_bytes,
       coalesce(max(strlen(AREA_CD)) > 65535, false) AS over_limit
FROM bronze_live_ppltn_stts
UNION ALL
SELECT 'bronze_live_ppltn_stts' AS table_name, 'AREA_CONGEST_LVL' AS column_name,
       max(strlen(AREA_CONGEST_LVL)) AS max_bytes,
       coalesce(max(strlen(AREA_CONGEST_LVL)) > 65535, false) AS over_limit
FROM bronze_live_ppltn_stts
UNION ALL
SELECT 'bronze_live_ppltn_stts' AS table_name, 'AREA_CONGEST_MSG' AS column_name,
       max(strlen(AREA_CONGEST_MSG)) AS max_bytes,
       coalesce(max(strlen(AREA_CONGEST_MSG)) > 65535, false) AS over_limit
FROM bronze_live_ppltn_stts
UNION ALL
SELECT 'bronze_live_ppltn_stts' AS table_name, 'AREA_PPLTN_MIN' AS column_name,
       max(strlen(AREA_PPLTN_MIN)) AS max_bytes,
       coalesce(max(strlen(AREA_PPLTN_MIN)) > 65535, false) AS over_limit
FROM bronze_live_ppltn_stts
UNION ALL
SELECT 'bronze_live_ppltn_stts' AS table_name, 'AREA_PPLTN_MAX' AS column_name,
       max(strlen(AREA_PPLTN_MAX)) AS max_bytes,
       coalesce(max(strlen(AREA_PPLTN_MAX)) > 65535, false) AS over_limit
FROM bronze_live_ppltn_stts
UNION ALL
SELECT 'bronze_live_ppltn_stts' AS table_name, 'MALE_PPLTN_RATE' AS column_name,
       max(strlen(MALE_PPLTN_RATE)) AS max_bytes,
       coalesce(max(strlen(MALE_PPLTN_RATE)) > 65535, false) AS over_limit
FROM bronze_live_ppltn_stts
UNION ALL
SELECT 'bronze_live_ppltn_stts' AS table_name, 'FEMALE_PPLTN_RATE' AS column_name,
       max(strlen(FEMALE_PPLTN_RATE)) AS max_bytes,
       coalesce(max(strlen(FEMALE_PPLTN_RATE)) > 65535, false) AS over_limit
FROM bronze_live_ppltn_stts
UNION ALL
SELECT 'bronze_live_ppltn_stts' AS table_name, 'PPLTN_RATE_0' AS column_name,
       max(strlen(PPLTN_RATE_0)) AS max_bytes,
       coalesce(max(strlen(PPLTN_RATE_0)) > 65535, false) AS over_limit
FROM bronze_live_ppltn_stts
UNION ALL
SELECT 'bronze_live_ppltn_stts' AS table_name, 'PPLTN_RATE_10' AS column_name,
       max(strlen(PPLTN_RATE_10)) AS max_bytes,
       coalesce(max(strlen(PPLTN_RATE_10)) > 65535, false) AS over_limit
FROM bronze_live_ppltn_stts
UNION ALL
SELECT 'bronze_live_ppltn_stts' AS table_name, 'PPLTN_RATE_20' AS column_name,
       max(strlen(PPLTN_RATE_20)) AS max_bytes,
       coalesce(max(strlen(PPLTN_RATE_20)) > 65535, false) AS over_limit
FROM bronze_live_ppltn_stts
UNION ALL
SELECT 'bronze_live_ppltn_stts' AS table_name, 'PPLTN_RATE_30' AS column_name,
       max(strlen(PPLTN_RATE_30)) AS max_bytes,
       coalesce(max(strlen(PPLTN_RATE_30)) > 65535, false) AS over_limit
FROM bronze_live_ppltn_stts
UNION ALL
SELECT 'bronze_live_ppltn_stts' AS table_name, 'PPLTN_RATE_40' AS column_name,
       max(strlen(PPLTN_RATE_40)) AS max_bytes,
       coalesce(max(strlen(PPLTN_RATE_40)) > 65535, false) AS over_limit
FROM bronze_live_ppltn_stts
UNION ALL
SELECT 'bronze_live_ppltn_stts' AS table_name, 'PPLTN_RATE_50' AS column_name,
       max(strlen(PPLTN_RATE_50)) AS max_bytes,
       coalesce(max(strlen(PPLTN_RATE_50)) > 65535, false) AS over_limit
FROM bronze_live_ppltn_stts
UNION ALL
SELECT 'bronze_live_ppltn_stts' AS table_name, 'PPLTN_RATE_60' AS column_name,
       max(strlen(PPLTN_RATE_60)) AS max_bytes,
       coalesce(max(strlen(PPLTN_RATE_60)) > 65535, false) AS over_limit
FROM bronze_live_ppltn_stts
UNION ALL
SELECT 'bronze_live_ppltn_stts' AS table_name, 'PPLTN_RATE_70' AS column_name,
       max(strlen(PPLTN_RATE_70)) AS max_bytes,
       coalesce(max(strlen(PPLTN_RATE_70)) > 65535, false) AS over_limit
FROM bronze_live_ppltn_stts
UNION ALL
SELECT 'bronze_live_ppltn_stts' AS table_name, 'RESNT_PPLTN_RATE' AS column_name,
       max(strlen(RESNT_PPLTN_RATE)) AS max_bytes,
       coalesce(max(strlen(RESNT_PPLTN_RATE)) > 65535, false) AS over_limit
FROM bronze_live_ppltn_stts
UNION ALL
SELECT 'bronze_live_ppltn_stts' AS table_name, 'NON_RESNT_PPLTN_RATE' AS column_name,
       max(strlen(NON_RESNT_PPLTN_RATE)) AS max_bytes,
       coalesce(max(strlen(NON_RESNT_PPLTN_RATE)) > 65535, false) AS over_limit
FROM bronze_live_ppltn_stts
UNION ALL
SELECT 'bronze_live_ppltn_stts' AS table_name, 'REPLACE_YN' AS column_name,
       max(strlen(REPLACE_YN)) AS max_bytes,
       coalesce(max(strlen(REPLACE_YN)) > 65535, false) AS over_limit
FROM bronze_live_ppltn_stts
UNION ALL
SELECT 'bronze_live_ppltn_stts' AS table_name, 'PPLTN_TIME' AS column_name,
       max(strlen(PPLTN_TIME)) AS max_bytes,
       coalesce(max(strlen(PPLTN_TIME)) > 65535, false) AS over_limit
FROM bronze_live_ppltn_stts
UNION ALL
SELECT 'bronze_live_ppltn_stts' AS table_name, 'FCST_YN' AS column_name,
       max(strlen(FCST_YN)) AS max_bytes,
       coalesce(max(strlen(FCST_YN)) > 65535, false) AS over_limit
FROM bronze_live_ppltn_stts
UNION ALL
SELECT 'bronze_live_ppltn_stts' AS table_name, 'FCST_PPLTN' AS column_name,
       max(strlen(FCST_PPLTN)) AS max_bytes,
       coalesce(max(strlen(FCST_PPLTN)) > 65535, false) AS over_limit
FROM bronze_live_ppltn_stts
UNION ALL
SELECT 'bronze_prk_stts' AS table_name, 'PRK_NM' AS column_name,
       max(strlen(PRK_NM)) AS max_bytes,
       coalesce(max(strlen(PRK_NM)) > 65535, false) AS over_limit
FROM bronze_prk_stts
UNION ALL
SELECT 'bronze_prk_stts' AS table_name, 'PRK_CD' AS column_name,
       max(strlen(PRK_CD)) AS max_bytes,
       coalesce(max(strlen(PRK_CD)) > 65535, false) AS over_limit
FROM bronze_prk_stts
UNION ALL
SELECT 'bronze_prk_stts' AS table_name, 'PRK_TYPE' AS column_name,
       max(strlen(PRK_TYPE)) AS max_bytes,
       coalesce(max(strlen(PRK_TYPE)) > 65535, false) AS over_limit
FROM bronze_prk_stts
UNION ALL
SELECT 'bronze_prk_stts' AS table_name, 'CPCTY' AS column_name,
       max(strlen(CPCTY)) AS max_bytes,
       coalesce(max(strlen(CPCTY)) > 65535, false) AS over_limit
FROM bronze_prk_stts
UNION ALL
SELECT 'bronze_prk_stts' AS table_name, 'CUR_PRK_CNT' AS column_name,
       max(strlen(CUR_PRK_CNT)) AS max_bytes,
       coalesce(max(strlen(CUR_PRK_CNT)) > 65535, false) AS over_limit
FROM bronze_prk_stts
UNION ALL
SELECT 'bronze_prk_stts' AS table_name, 'CUR_PRK_TIME' AS column_name,
       max(strlen(CUR_PRK_TIME)) AS max_bytes,
       coalesce(max(strlen(CUR_PRK_TIME)) > 65535, false) AS over_limit
FROM bronze_prk_stts
UNION ALL
SELECT 'bronze_prk_stts' AS table_name, 'CUR_PRK_YN' AS column_name,
       max(strlen(CUR_PRK_YN)) AS max_bytes,
       coalesce(max(strlen(CUR_PRK_YN)) > 65535, false) AS over_limit
FROM bronze_prk_stts
UNION ALL
SELECT 'bronze_prk_stts' AS table_name, 'PAY_YN' AS column_name,
       max(strlen(PAY_YN)) AS max_bytes,
       coalesce(max(strlen(PAY_YN)) > 65535, false) AS over_limit
FROM bronze_prk_stts
UNION ALL
SELECT 'bronze_prk_stts' AS table_name, 'RATES' AS column_name,
       max(strlen(RATES)) AS max_bytes,
       coalesce(max(strlen(RATES)) > 65535, false) AS over_limit
FROM bronze_prk_stts
UNION ALL
SELECT 'bronze_prk_stts' AS table_name, 'TIME_RATES' AS column_name,
       max(strlen(TIME_RATES)) AS max_bytes,
       coalesce(max(strlen(TIME_RATES)) > 65535, false) AS over_limit
FROM bronze_prk_stts
UNION ALL
SELECT 'bronze_prk_stts' AS table_name, 'ADD_RATES' AS column_name,
       max(strlen(ADD_RATES)) AS max_bytes,
       coalesce(max(strlen(ADD_RATES)) > 65535, false) AS over_limit
FROM bronze_prk_stts
UNION ALL
SELECT 'bronze_prk_stts' AS table_name, 'ADD_TIME_RATES' AS column_name,
       max(strlen(ADD_TIME_RATES)) AS max_bytes,
       coalesce(max(strlen(ADD_TIME_RATES)) > 65535, false) AS over_limit
FROM bronze_prk_stts
UNION ALL
SELECT 'bronze_prk_stts' AS table_name, 'ADDRESS' AS column_name,
       max(strlen(ADDRESS)) AS max_bytes,
       coalesce(max(strlen(ADDRESS)) > 65535, false) AS over_limit
FROM bronze_prk_stts
UNION ALL
SELECT 'bronze_prk_stts' AS table_name, 'ROAD_ADDR' AS column_name,
       max(strlen(ROAD_ADDR)) AS max_bytes,
       coalesce(max(strlen(ROAD_ADDR)) > 65535, false) AS over_limit
FROM bronze_prk_stts
UNION ALL
SELECT 'bronze_prk_stts' AS table_name, 'LNG' AS column_name,
       max(strlen(LNG)) AS max_bytes,
       coalesce(max(strlen(LNG)) > 65535, false) AS over_limit
FROM bronze_prk_stts
UNION ALL
SELECT 'bronze_prk_stts' AS table_name, 'LAT' AS column_name,
       max(strlen(LAT)) AS max_bytes,
       coalesce(max(strlen(LAT)) > 65535, false) AS over_limit
FROM bronze_prk_stts
UNION ALL
SELECT 'bronze_prk_stts' AS table_name, 'AREA_CD' AS column_name,
       max(strlen(AREA_CD)) AS max_bytes,
       coalesce(max(strlen(AREA_CD)) > 65535, false) AS over_limit
FROM bronze_prk_stts
UNION ALL
SELECT 'bronze_road_traffic_stts' AS table_name, 'ROAD_TRAFFIC_STTS' AS column_name,
       max(strlen(ROAD_TRAFFIC_STTS)) AS max_bytes,
       coalesce(max(strlen(ROAD_TRAFFIC_STTS)) > 65535, false) AS over_limit
FROM bronze_road_traffic_stts
UNION ALL
SELECT 'bronze_road_traffic_stts' AS table_name, 'AVG_ROAD_DATA_ROAD_MSG' AS column_name,
       max(strlen(AVG_ROAD_DATA_ROAD_MSG)) AS max_bytes,
       coalesce(max(strlen(AVG_ROAD_DATA_ROAD_MSG)) > 65535, false) AS over_limit
FROM bronze_road_traffic_stts
UNION ALL
SELECT 'bronze_road_traffic_stts' AS table_name, 'AVG_ROAD_DATA_ROAD_TRAFFIC_IDX' AS column_name,
       max(strlen(AVG_ROAD_DATA_ROAD_TRAFFIC_IDX)) AS max_bytes,
       coalesce(max(strlen(AVG_ROAD_DATA_ROAD_TRAFFIC_IDX)) > 65535, false) AS over_limit
FROM bronze_road_traffic_stts
UNION ALL
SELECT 'bronze_road_traffic_stts' AS table_name, 'AVG_ROAD_DATA_ROAD_TRAFFIC_SPD' AS column_name,
       max(strlen(AVG_ROAD_DATA_ROAD_TRAFFIC_SPD)) AS max_bytes,
       coalesce(max(strlen(AVG_ROAD_DATA_ROAD_TRAFFIC_SPD)) > 65535, false) AS over_limit
FROM bronze_road_traffic_stts
UNION ALL
SELECT 'bronze_road_traffic_stts' AS table_name, 'AVG_ROAD_DATA_ROAD_TRAFFIC_TIME' AS column_name,
       max(strlen(AVG_ROAD_DATA_ROAD_TRAFFIC_TIME)) AS max_bytes,
       coalesce(max(strlen(AVG_ROAD_DATA_ROAD_TRAFFIC_TIME)) > 65535, false) AS over_limit
FROM bronze_road_traffic_stts
UNION ALL
SELECT 'bronze_road_traffic_stts' AS table_name, 'AREA_CD' AS column_name,
       max(strlen(AREA_CD)) AS max_bytes,
       coalesce(max(strlen(AREA_CD)) > 65535, false) AS over_limit
FROM bronze_road_traffic_stts
UNION ALL
SELECT 'bronze_sbike_stts' AS table_name, 'SBIKE_SPOT_NM' AS column_name,
       max(strlen(SBIKE_SPOT_NM)) AS max_bytes,
       coalesce(max(strlen(SBIKE_SPOT_NM)) > 65535, false) AS over_limit
FROM bronze_sbike_stts
UNION ALL
SELECT 'bronze_sbike_stts' AS table_name, 'SBIKE_SPOT_ID' AS column_name,
       max(strlen(SBIKE_SPOT_ID)) AS max_bytes,
       coalesce(max(strlen(SBIKE_SPOT_ID)) > 65535, false) AS over_limit
FROM bronze_sbike_stts
UNION ALL
SELECT 'bronze_sbike_stts' AS table_name, 'SBIKE_SHARED' AS column_name,
       max(strlen(SBIKE_SHARED)) AS max_bytes,
       coalesce(max(strlen(SBIKE_SHARED)) > 65535, false) AS over_limit
FROM bronze_sbike_stts
UNION ALL
SELECT 'bronze_sbike_stts' AS table_name, 'SBIKE_PARKING_CNT' AS column_name,
       max(strlen(SBIKE_PARKING_CNT)) AS max_bytes,
       coalesce(max(strlen(SBIKE_PARKING_CNT)) > 65535, false) AS over_limit
FROM bronze_sbike_stts
UNION ALL
SELECT 'bronze_sbike_stts' AS table_name, 'SBIKE_RACK_CNT' AS column_name,
       max(strlen(SBIKE_RACK_CNT)) AS max_bytes,
       coalesce(max(strlen(SBIKE_RACK_CNT)) > 65535, false) AS over_limit
FROM bronze_sbike_stts
UNION ALL
SELECT 'bronze_sbike_stts' AS table_name, 'SBIKE_X' AS column_name,
       max(strlen(SBIKE_X)) AS max_bytes,
       coalesce(max(strlen(SBIKE_X)) > 65535, false) AS over_limit
FROM bronze_sbike_stts
UNION ALL
SELECT 'bronze_sbike_stts' AS table_name, 'SBIKE_Y' AS column_name,
       max(strlen(SBIKE_Y)) AS max_bytes,
       coalesce(max(strlen(SBIKE_Y)) > 65535, false) AS over_limit
FROM bronze_sbike_stts
UNION ALL
SELECT 'bronze_sbike_stts' AS table_name, 'AREA_CD' AS column_name,
       max(strlen(AREA_CD)) AS max_bytes,
       coalesce(max(strlen(AREA_CD)) > 65535, false) AS over_limit
FROM bronze_sbike_stts
UNION ALL
SELECT 'bronze_sub_stts' AS table_name, 'SUB_STN_NM' AS column_name,
       max(strlen(SUB_STN_NM)) AS max_bytes,
       coalesce(max(strlen(SUB_STN_NM)) > 65535, false) AS over_limit
FROM bronze_sub_stts
UNION ALL
SELECT 'bronze_sub_stts' AS table_name, 'SUB_STN_LINE' AS column_name,
       max(strlen(SUB_STN_LINE)) AS max_bytes,
       coalesce(max(strlen(SUB_STN_LINE)) > 65535, false) AS over_limit
FROM bronze_sub_stts
UNION ALL
SELECT 'bronze_sub_stts' AS table_name, 'SUB_STN_RADDR' AS column_name,
       max(strlen(SUB_STN_RADDR)) AS max_bytes,
       coalesce(max(strlen(SUB_STN_RADDR)) > 65535, false) AS over_limit
FROM bronze_sub_stts
UNION ALL
SELECT 'bronze_sub_stts' AS table_name, 'SUB_STN_JIBUN' AS column_name,
       max(strlen(SUB_STN_JIBUN)) AS max_bytes,
       coalesce(max(strlen(SUB_STN_JIBUN)) > 65535, false) AS over_limit
FROM bronze_sub_stts
UNION ALL
SELECT 'bronze_sub_stts' AS table_name, 'SUB_STN_X' AS column_name,
       max(strlen(SUB_STN_X)) AS max_bytes,
       coalesce(max(strlen(SUB_STN_X)) > 65535, false) AS over_limit
FROM bronze_sub_stts
UNION ALL
SELECT 'bronze_sub_stts' AS table_name, 'SUB_STN_Y' AS column_name,
       max(strlen(SUB_STN_Y)) AS max_bytes,
       coalesce(max(strlen(SUB_STN_Y)) > 65535, false) AS over_limit
FROM bronze_sub_stts
UNION ALL
SELECT 'bronze_sub_stts' AS table_name, 'SUB_DETAIL' AS column_name,
       max(strlen(SUB_DETAIL)) AS max_bytes,
       coalesce(max(strlen(SUB_DETAIL)) > 65535, false) AS over_limit
FROM bronze_sub_stts
UNION ALL
SELECT 'bronze_sub_stts' AS table_name, 'SUB_FACIINFO' AS column_name,
       max(strlen(SUB_FACIINFO)) AS max_bytes,
       coalesce(max(strlen(SUB_FACIINFO)) > 65535, false) AS over_limit
FROM bronze_sub_stts
UNION ALL
SELECT 'bronze_sub_stts' AS table_name, 'AREA_CD' AS column_name,
       max(strlen(AREA_CD)) AS max_bytes,
       coalesce(max(strlen(AREA_CD)) > 65535, false) AS over_limit
FROM bronze_sub_stts
UNION ALL
SELECT 'bronze_weather_stts' AS table_name, 'WEATHER_TIME' AS column_name,
       max(strlen(WEATHER_TIME)) AS max_bytes,
       coalesce(max(strlen(WEATHER_TIME)) > 65535, false) AS over_limit
FROM bronze_weather_stts
UNION ALL
SELECT 'bronze_weather_stts' AS table_name, 'TEMP' AS column_name,
       max(strlen(TEMP)) AS max_bytes,
       coalesce(max(strlen(TEMP)) > 65535, false) AS over_limit
FROM bronze_weather_stts
UNION ALL
SELECT 'bronze_weather_stts' AS table_name, 'SENSIBLE_TEMP' AS column_name,
       max(strlen(SENSIBLE_TEMP)) AS max_bytes,
       coalesce(max(strlen(SENSIBLE_TEMP)) > 65535, false) AS over_limit
FROM bronze_weather_stts
UNION ALL
SELECT 'bronze_weather_stts' AS table_name, 'MAX_TEMP' AS column_name,
       max(strlen(MAX_TEMP)) AS max_bytes,
       coalesce(max(strlen(MAX_TEMP)) > 65535, false) AS over_limit
FROM bronze_weather_stts
UNION ALL
SELECT 'bronze_weather_stts' AS table_name, 'MIN_TEMP' AS column_name,
       max(strlen(MIN_TEMP)) AS max_bytes,
       coalesce(max(strlen(MIN_TEMP)) > 65535, false) AS over_limit
FROM bronze_weather_stts
UNION ALL
SELECT 'bronze_weather_stts' AS table_name, 'HUMIDITY' AS column_name,
       max(strlen(HUMIDITY)) AS max_bytes,
       coalesce(max(strlen(HUMIDITY)) > 65535, false) AS over_limit
FROM bronze_weather_stts
UNION ALL
SELECT 'bronze_weather_stts' AS table_name, 'WIND_DIRCT' AS column_name,
       max(strlen(WIND_DIRCT)) AS max_bytes,
       coalesce(max(strlen(WIND_DIRCT)) > 65535, false) AS over_limit
FROM bronze_weather_stts
UNION ALL
SELECT 'bronze_weather_stts' AS table_name, 'WIND_SPD' AS column_name,
       max(strlen(WIND_SPD)) AS max_bytes,
       coalesce(max(strlen(WIND_SPD)) > 65535, false) AS over_limit
FROM bronze_weather_stts
UNION ALL
SELECT 'bronze_weather_stts' AS table_name, 'PRECIPITATION' AS column_name,
       max(strlen(PRECIPITATION)) AS max_bytes,
       coalesce(max(strlen(PRECIPITATION)) > 65535, false) AS over_limit
FROM bronze_weather_stts
UNION ALL
SELECT 'bronze_weather_stts' AS table_name, 'PRECPT_TYPE' AS column_name,
       max(strlen(PRECPT_TYPE)) AS max_bytes,
       coalesce(max(strlen(PRECPT_TYPE)) > 65535, false) AS over_limit
FROM bronze_weather_stts
UNION ALL
SELECT 'bronze_weather_stts' AS table_name, 'PCP_MSG' AS column_name,
       max(strlen(PCP_MSG)) AS max_bytes,
       coalesce(max(strlen(PCP_MSG)) > 65535, false) AS over_limit
FROM bronze_weather_stts
UNION ALL
SELECT 'bronze_weather_stts' AS table_name, 'SUNRISE' AS column_name,
       max(strlen(SUNRISE)) AS max_bytes,
       coalesce(max(strlen(SUNRISE)) > 65535, false) AS over_limit
FROM bronze_weather_stts
UNION ALL
SELECT 'bronze_weather_stts' AS table_name, 'SUNSET' AS column_name,
       max(strlen(SUNSET)) AS max_bytes,
       coalesce(max(strlen(SUNSET)) > 65535, false) AS over_limit
FROM bronze_weather_stts
UNION ALL
SELECT 'bronze_weather_stts' AS table_name, 'UV_INDEX_LVL' AS column_name,
       max(strlen(UV_INDEX_LVL)) AS max_bytes,
       coalesce(max(strlen(UV_INDEX_LVL)) > 65535, false) AS over_limit
FROM bronze_weather_stts
UNION ALL
SELECT 'bronze_weather_stts' AS table_name, 'UV_INDEX' AS column_name,
       max(strlen(UV_INDEX)) AS max_bytes,
       coalesce(max(strlen(UV_INDEX)) > 65535, false) AS over_limit
FROM bronze_weather_stts
UNION ALL
SELECT 'bronze_weather_stts' AS table_name, 'UV_MSG' AS column_name,
       max(strlen(UV_MSG)) AS max_bytes,
       coalesce(max(strlen(UV_MSG)) > 65535, false) AS over_limit
FROM bronze_weather_stts
UNION ALL
SELECT 'bronze_weather_stts' AS table_name, 'PM25_INDEX' AS column_name,
       max(strlen(PM25_INDEX)) AS max_bytes,
       coalesce(max(strlen(PM25_INDEX)) > 65535, false) AS over_limit
FROM bronze_weather_stts
UNION ALL
SELECT 'bronze_weather_stts' AS table_name, 'PM25' AS column_name,
       max(strlen(PM25)) AS max_bytes,
       coalesce(max(strlen(PM25)) > 65535, false) AS over_limit
FROM bronze_weather_stts
UNION ALL
SELECT 'bronze_weather_stts' AS table_name, 'PM10_INDEX' AS column_name,
       max(strlen(PM10_INDEX)) AS max_bytes,
       coalesce(max(strlen(PM10_INDEX)) > 65535, false) AS over_limit
FROM bronze_weather_stts
UNION ALL
SELECT 'bronze_weather_stts' AS table_name, 'PM10' AS column_name,
       max(strlen(PM10)) AS max_bytes,
       coalesce(max(strlen(PM10)) > 65535, false) AS over_limit
FROM bronze_weather_stts
UNION ALL
SELECT 'bronze_weather_stts' AS table_name, 'AIR_IDX' AS column_name,
       max(strlen(AIR_IDX)) AS max_bytes,
       coalesce(max(strlen(AIR_IDX)) > 65535, false) AS over_limit
FROM bronze_weather_stts
UNION ALL
SELECT 'bronze_weather_stts' AS table_name, 'AIR_IDX_MVL' AS column_name,
       max(strlen(AIR_IDX_MVL)) AS max_bytes,
       coalesce(max(strlen(AIR_IDX_MVL)) > 65535, false) AS over_limit
FROM bronze_weather_stts
UNION ALL
SELECT 'bronze_weather_stts' AS table_name, 'AIR_IDX_MAIN' AS column_name,
       max(strlen(AIR_IDX_MAIN)) AS max_bytes,
       coalesce(max(strlen(AIR_IDX_MAIN)) > 65535, false) AS over_limit
FROM bronze_weather_stts
UNION ALL
SELECT 'bronze_weather_stts' AS table_name, 'AIR_MSG' AS column_name,
       max(strlen(AIR_MSG)) AS max_bytes,
       coalesce(max(strlen(AIR_MSG)) > 65535, false) AS over_limit
FROM bronze_weather_stts
UNION ALL
SELECT 'bronze_weather_stts' AS table_name, 'FCST24HOURS' AS column_name,
       max(strlen(FCST24HOURS)) AS max_bytes,
       coalesce(max(strlen(FCST24HOURS)) > 65535, false) AS over_limit
FROM bronze_weather_stts
UNION ALL
SELECT 'bronze_weather_stts' AS table_name, 'NEWS_LIST' AS column_name,
       max(strlen(NEWS_LIST)) AS max_bytes,
       coalesce(max(strlen(NEWS_LIST)) > 65535, false) AS over_limit
FROM bronze_weather_stts
UNION ALL
SELECT 'bronze_weather_stts' AS table_name, 'AREA_CD' AS column_name,
       max(strlen(AREA_CD)) AS max_bytes,
       coalesce(max(strlen(AREA_CD)) > 65535, false) AS over_limit
FROM bronze_weather_stts
