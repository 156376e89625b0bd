-- Events of each area with that area's current crowd label and population range.
-- Both sides compacted per key and clock hour, then the newest poll of each whole table; left join on AREA_CD.
WITH left_compacted AS (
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
),
left_side AS (
    SELECT * FROM left_compacted
    WHERE AREA_CD IS NOT NULL
      AND CreateAt = (SELECT max(CreateAt) FROM left_compacted WHERE AREA_CD IS NOT NULL)
),
right_compacted AS (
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
),
right_side AS (
    SELECT * FROM right_compacted
    WHERE AREA_CD IS NOT NULL
      AND CreateAt = (SELECT max(CreateAt) FROM right_compacted WHERE AREA_CD IS NOT NULL)
)
SELECT DISTINCT
    l.AREA_CD, l.EVENT_NM, l.EVENT_PERIOD, l.EVENT_PLACE,
    r.AREA_CONGEST_LVL, r.AREA_PPLTN_MIN, r.AREA_PPLTN_MAX
FROM left_side l
LEFT JOIN right_side r ON l.AREA_CD = r.AREA_CD
