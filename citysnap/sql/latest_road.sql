-- Rows of the newest poll of the compacted road traffic history (newest over the whole table).
WITH compacted AS (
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
)
SELECT * FROM compacted
WHERE AREA_CD IS NOT NULL
  AND CreateAt = (SELECT max(CreateAt) FROM compacted WHERE AREA_CD IS NOT NULL)
