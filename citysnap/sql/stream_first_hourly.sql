-- First road row per area and clock hour, for the hours the one-hour watermark has closed:
-- a window is emitted when its end is at most the greatest CreateAt minus one hour.
-- Ties after CreateAt go to the smallest row (NULL first).
SELECT
    window_start, window_start + INTERVAL 1 HOUR AS window_end,
    ROAD_TRAFFIC_STTS, AVG_ROAD_DATA_ROAD_MSG, AVG_ROAD_DATA_ROAD_TRAFFIC_IDX,
    AVG_ROAD_DATA_ROAD_TRAFFIC_SPD, AVG_ROAD_DATA_ROAD_TRAFFIC_TIME, AREA_CD, CreateAt
FROM (
    SELECT
        *,
        to_timestamp(floor(epoch_us(CreateAt) / 3600000000) * 3600) AS window_start,
        row_number() OVER (
            PARTITION BY AREA_CD, floor(epoch_us(CreateAt) / 3600000000)
            ORDER BY
                CreateAt, ROAD_TRAFFIC_STTS NULLS FIRST, AVG_ROAD_DATA_ROAD_MSG NULLS FIRST,
                AVG_ROAD_DATA_ROAD_TRAFFIC_IDX NULLS FIRST, AVG_ROAD_DATA_ROAD_TRAFFIC_SPD NULLS FIRST,
                AVG_ROAD_DATA_ROAD_TRAFFIC_TIME NULLS FIRST
        ) AS seq
    FROM bronze_road_traffic_stts
)
WHERE seq = 1
  AND window_start + INTERVAL 1 HOUR
      <= (SELECT max(CreateAt) FROM bronze_road_traffic_stts) - INTERVAL 1 HOUR
