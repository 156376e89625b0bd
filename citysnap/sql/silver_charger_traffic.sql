-- Charging stations of each area with that area's current road speed.
-- Both sides compacted per key and clock hour, then the newest poll of each whole table; left join on AREA_CD.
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
