-- Earliest commercial activity row per AREA_CD and clock hour of CreateAt;
-- ties to the smallest AREA_CD (NULL last), then the smallest row (NULL first).
SELECT
    AREA_CMRCL_LVL, AREA_SH_PAYMENT_CNT, AREA_SH_PAYMENT_AMT_MIN, AREA_SH_PAYMENT_AMT_MAX,
    CMRCL_RSB, CMRCL_MALE_RATE, CMRCL_FEMALE_RATE, CMRCL_10_RATE, CMRCL_20_RATE, CMRCL_30_RATE,
    CMRCL_40_RATE, CMRCL_50_RATE, CMRCL_60_RATE, CMRCL_PERSONAL_RATE, CMRCL_CORPORATION_RATE,
    CMRCL_TIME, AREA_CD, CreateAt
FROM bronze_live_cmrcl_stts
QUALIFY row_number() OVER (
    PARTITION BY AREA_CD, floor(epoch_us(CreateAt) / 3600000000)
    ORDER BY
        CreateAt, AREA_CD NULLS LAST, AREA_CMRCL_LVL NULLS FIRST,
        AREA_SH_PAYMENT_CNT NULLS FIRST, AREA_SH_PAYMENT_AMT_MIN NULLS FIRST,
        AREA_SH_PAYMENT_AMT_MAX NULLS FIRST, CMRCL_RSB NULLS FIRST,
        CMRCL_MALE_RATE NULLS FIRST, CMRCL_FEMALE_RATE NULLS FIRST, CMRCL_10_RATE NULLS FIRST,
        CMRCL_20_RATE NULLS FIRST, CMRCL_30_RATE NULLS FIRST, CMRCL_40_RATE NULLS FIRST,
        CMRCL_50_RATE NULLS FIRST, CMRCL_60_RATE NULLS FIRST, CMRCL_PERSONAL_RATE NULLS FIRST,
        CMRCL_CORPORATION_RATE NULLS FIRST, CMRCL_TIME NULLS FIRST
) = 1
