-- Runs of clock hours with no poll of an area (no response and no history row), between
-- two hours that have one.
WITH polled AS (
    SELECT DISTINCT AREA_CD, h FROM (
        SELECT AREA_CD, floor(epoch_us(CreateAt) / 3600000000) AS h FROM responses WHERE AREA_CD IS NOT NULL
    UNION ALL
        SELECT AREA_CD, floor(epoch_us(CreateAt) / 3600000000) AS h FROM bronze_charger_stts WHERE AREA_CD IS NOT NULL
    UNION ALL
        SELECT AREA_CD, floor(epoch_us(CreateAt) / 3600000000) AS h FROM bronze_event_stts WHERE AREA_CD IS NOT NULL
    UNION ALL
        SELECT AREA_CD, floor(epoch_us(CreateAt) / 3600000000) AS h FROM bronze_live_cmrcl_stts WHERE AREA_CD IS NOT NULL
    UNION ALL
        SELECT AREA_CD, floor(epoch_us(CreateAt) / 3600000000) AS h FROM bronze_live_ppltn_stts WHERE AREA_CD IS NOT NULL
    UNION ALL
        SELECT AREA_CD, floor(epoch_us(CreateAt) / 3600000000) AS h FROM bronze_prk_stts WHERE AREA_CD IS NOT NULL
    UNION ALL
        SELECT AREA_CD, floor(epoch_us(CreateAt) / 3600000000) AS h FROM bronze_road_traffic_stts WHERE AREA_CD IS NOT NULL
    UNION ALL
        SELECT AREA_CD, floor(epoch_us(CreateAt) / 3600000000) AS h FROM bronze_sbike_stts WHERE AREA_CD IS NOT NULL
    UNION ALL
        SELECT AREA_CD, floor(epoch_us(CreateAt) / 3600000000) AS h FROM bronze_sub_stts WHERE AREA_CD IS NOT NULL
    UNION ALL
        SELECT AREA_CD, floor(epoch_us(CreateAt) / 3600000000) AS h FROM bronze_weather_stts WHERE AREA_CD IS NOT NULL
    )
),
steps AS (
    SELECT AREA_CD, h, lead(h) OVER (PARTITION BY AREA_CD ORDER BY h) AS next_h FROM polled
)
SELECT AREA_CD,
       to_timestamp((h + 1) * 3600) AS gap_start,
       to_timestamp(next_h * 3600) AS gap_end,
       CAST(next_h - h - 1 AS BIGINT) AS missing_hours
FROM steps
WHERE next_h - h > 1
