-- Entity keys listed under two or more areas in one poll, with the sorted area list.
SELECT 'CHARGER_STTS' AS section, STAT_ID AS key_1, CAST(NULL AS VARCHAR) AS key_2, CreateAt,
       list_sort(list(DISTINCT AREA_CD)) AS areas
FROM bronze_charger_stts
WHERE STAT_ID IS NOT NULL AND AREA_CD IS NOT NULL
GROUP BY STAT_ID, CreateAt
HAVING count(DISTINCT AREA_CD) >= 2
UNION ALL
SELECT 'EVENT_STTS' AS section, EVENT_NM AS key_1, EVENT_PLACE AS key_2, CreateAt,
       list_sort(list(DISTINCT AREA_CD)) AS areas
FROM bronze_event_stts
WHERE EVENT_NM IS NOT NULL AND EVENT_PLACE IS NOT NULL AND AREA_CD IS NOT NULL
GROUP BY EVENT_NM, EVENT_PLACE, CreateAt
HAVING count(DISTINCT AREA_CD) >= 2
UNION ALL
SELECT 'PRK_STTS' AS section, PRK_CD AS key_1, CAST(NULL AS VARCHAR) AS key_2, CreateAt,
       list_sort(list(DISTINCT AREA_CD)) AS areas
FROM bronze_prk_stts
WHERE PRK_CD IS NOT NULL AND AREA_CD IS NOT NULL
GROUP BY PRK_CD, CreateAt
HAVING count(DISTINCT AREA_CD) >= 2
UNION ALL
SELECT 'SBIKE_STTS' AS section, SBIKE_SPOT_ID AS key_1, CAST(NULL AS VARCHAR) AS key_2, CreateAt,
       list_sort(list(DISTINCT AREA_CD)) AS areas
FROM bronze_sbike_stts
WHERE SBIKE_SPOT_ID IS NOT NULL AND AREA_CD IS NOT NULL
GROUP BY SBIKE_SPOT_ID, CreateAt
HAVING count(DISTINCT AREA_CD) >= 2
UNION ALL
SELECT 'SUB_STTS' AS section, SUB_STN_NM AS key_1, CAST(NULL AS VARCHAR) AS key_2, CreateAt,
       list_sort(list(DISTINCT AREA_CD)) AS areas
FROM bronze_sub_stts
WHERE SUB_STN_NM IS NOT NULL AND AREA_CD IS NOT NULL
GROUP BY SUB_STN_NM, CreateAt
HAVING count(DISTINCT AREA_CD) >= 2
