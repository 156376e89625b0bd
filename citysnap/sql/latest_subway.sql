-- Rows of the newest poll of the compacted subway stations history (newest over the whole table).
WITH compacted AS (
    SELECT
        SUB_STN_NM, SUB_STN_LINE, SUB_STN_RADDR, SUB_STN_JIBUN, SUB_STN_X, SUB_STN_Y, SUB_DETAIL,
        SUB_FACIINFO, AREA_CD, CreateAt
    FROM bronze_sub_stts
    QUALIFY row_number() OVER (
        PARTITION BY SUB_STN_NM, floor(epoch_us(CreateAt) / 3600000000)
        ORDER BY
            CreateAt, AREA_CD NULLS LAST, SUB_STN_LINE NULLS FIRST, SUB_STN_RADDR NULLS FIRST,
            SUB_STN_JIBUN NULLS FIRST, SUB_STN_X NULLS FIRST, SUB_STN_Y NULLS FIRST,
            SUB_DETAIL NULLS FIRST, SUB_FACIINFO NULLS FIRST
    ) = 1
)
SELECT * FROM compacted
WHERE AREA_CD IS NOT NULL
  AND CreateAt = (SELECT max(CreateAt) FROM compacted WHERE AREA_CD IS NOT NULL)
