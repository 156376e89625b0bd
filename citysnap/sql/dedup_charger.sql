-- Earliest EV charging stations row per STAT_ID and clock hour of CreateAt;
-- ties to the smallest AREA_CD (NULL last), then the smallest row (NULL first).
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
