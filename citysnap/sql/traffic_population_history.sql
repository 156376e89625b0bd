-- Each compacted road row with an area, joined to the population row of the same area
-- and clock hour.
WITH road AS (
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
population AS (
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
)
SELECT r.AREA_CD,
       to_timestamp(floor(epoch_us(r.CreateAt) / 3600000000) * 3600) AS hour_start,
       r.CreateAt AS road_created_at,
       r.AVG_ROAD_DATA_ROAD_TRAFFIC_SPD AS ROAD_TRAFFIC_SPD,
       r.AVG_ROAD_DATA_ROAD_TRAFFIC_TIME AS ROAD_TRAFFIC_TIME,
       CASE p.AREA_CONGEST_LVL
        WHEN '여유' THEN 1
        WHEN '보통' THEN 2
        WHEN '약간 붐빔' THEN 3
        WHEN '붐빔' THEN 4
    END AS AREA_CONGEST_LVL,
       p.AREA_PPLTN_MIN, p.AREA_PPLTN_MAX
FROM road r
LEFT JOIN population p
  ON p.AREA_CD = r.AREA_CD
 AND floor(epoch_us(p.CreateAt) / 3600000000) = floor(epoch_us(r.CreateAt) / 3600000000)
WHERE r.AREA_CD IS NOT NULL
