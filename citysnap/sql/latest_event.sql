-- Rows of the newest poll of the compacted public events history (newest over the whole table).
WITH compacted AS (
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
)
SELECT * FROM compacted
WHERE AREA_CD IS NOT NULL
  AND CreateAt = (SELECT max(CreateAt) FROM compacted WHERE AREA_CD IS NOT NULL)
