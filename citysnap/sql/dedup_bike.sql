-- Earliest shared-bike docks row per SBIKE_SPOT_ID and clock hour of CreateAt;
-- ties to the smallest AREA_CD (NULL last), then the smallest row (NULL first).
SELECT
    SBIKE_SPOT_NM, SBIKE_SPOT_ID, SBIKE_SHARED, SBIKE_PARKING_CNT, SBIKE_RACK_CNT, SBIKE_X,
    SBIKE_Y, AREA_CD, CreateAt
FROM bronze_sbike_stts
QUALIFY row_number() OVER (
    PARTITION BY SBIKE_SPOT_ID, floor(epoch_us(CreateAt) / 3600000000)
    ORDER BY
        CreateAt, AREA_CD NULLS LAST, SBIKE_SPOT_NM NULLS FIRST, SBIKE_SHARED NULLS FIRST,
        SBIKE_PARKING_CNT NULLS FIRST, SBIKE_RACK_CNT NULLS FIRST, SBIKE_X NULLS FIRST,
        SBIKE_Y NULLS FIRST
) = 1
