-- Earliest public events row per EVENT_NM, EVENT_PLACE and clock hour of CreateAt;
-- ties to the smallest AREA_CD (NULL last), then the smallest row (NULL first).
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
