-- Responses that landed after a newer poll of the same area had landed, with that newer
-- poll, the delay between poll and landing, and the clock hour the response belongs to.
SELECT AREA_CD, CreateAt, landed_at, newer_poll,
       (epoch_us(landed_at) - epoch_us(CreateAt)) / 1e6 AS delay_seconds,
       to_timestamp(floor(epoch_us(CreateAt) / 3600000000) * 3600) AS hour_start
FROM (
    SELECT AREA_CD, CreateAt, landed_at,
           max(CreateAt) OVER (
               PARTITION BY AREA_CD ORDER BY landed_at, CreateAt
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS newer_poll
    FROM responses
)
WHERE newer_poll > CreateAt
