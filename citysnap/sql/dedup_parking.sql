-- Earliest car parks row per PRK_CD and clock hour of CreateAt;
-- ties to the smallest AREA_CD (NULL last), then the smallest row (NULL first).
SELECT
    PRK_NM, PRK_CD, PRK_TYPE, CPCTY, CUR_PRK_CNT, CUR_PRK_TIME, CUR_PRK_YN, PAY_YN, RATES,
    TIME_RATES, ADD_RATES, ADD_TIME_RATES, ADDRESS, ROAD_ADDR, LNG, LAT, AREA_CD, CreateAt
FROM bronze_prk_stts
QUALIFY row_number() OVER (
    PARTITION BY PRK_CD, floor(epoch_us(CreateAt) / 3600000000)
    ORDER BY
        CreateAt, AREA_CD NULLS LAST, PRK_NM NULLS FIRST, PRK_TYPE NULLS FIRST,
        CPCTY NULLS FIRST, CUR_PRK_CNT NULLS FIRST, CUR_PRK_TIME NULLS FIRST,
        CUR_PRK_YN NULLS FIRST, PAY_YN NULLS FIRST, RATES NULLS FIRST, TIME_RATES NULLS FIRST,
        ADD_RATES NULLS FIRST, ADD_TIME_RATES NULLS FIRST, ADDRESS NULLS FIRST,
        ROAD_ADDR NULLS FIRST, LNG NULLS FIRST, LAT NULLS FIRST
) = 1
