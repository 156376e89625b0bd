-- Earliest live population row per AREA_CD and clock hour of CreateAt;
-- ties to the smallest AREA_CD (NULL last), then the smallest row (NULL first).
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
