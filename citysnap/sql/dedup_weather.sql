-- Earliest weather and air quality row per AREA_CD and clock hour of CreateAt;
-- ties to the smallest AREA_CD (NULL last), then the smallest row (NULL first).
SELECT
    WEATHER_TIME, TEMP, SENSIBLE_TEMP, MAX_TEMP, MIN_TEMP, HUMIDITY, WIND_DIRCT, WIND_SPD,
    PRECIPITATION, PRECPT_TYPE, PCP_MSG, SUNRISE, SUNSET, UV_INDEX_LVL, UV_INDEX, UV_MSG,
    PM25_INDEX, PM25, PM10_INDEX, PM10, AIR_IDX, AIR_IDX_MVL, AIR_IDX_MAIN, AIR_MSG,
    FCST24HOURS, NEWS_LIST, AREA_CD, CreateAt
FROM bronze_weather_stts
QUALIFY row_number() OVER (
    PARTITION BY AREA_CD, floor(epoch_us(CreateAt) / 3600000000)
    ORDER BY
        CreateAt, AREA_CD NULLS LAST, WEATHER_TIME NULLS FIRST, TEMP NULLS FIRST,
        SENSIBLE_TEMP NULLS FIRST, MAX_TEMP NULLS FIRST, MIN_TEMP NULLS FIRST,
        HUMIDITY NULLS FIRST, WIND_DIRCT NULLS FIRST, WIND_SPD NULLS FIRST,
        PRECIPITATION NULLS FIRST, PRECPT_TYPE NULLS FIRST, PCP_MSG NULLS FIRST,
        SUNRISE NULLS FIRST, SUNSET NULLS FIRST, UV_INDEX_LVL NULLS FIRST,
        UV_INDEX NULLS FIRST, UV_MSG NULLS FIRST, PM25_INDEX NULLS FIRST, PM25 NULLS FIRST,
        PM10_INDEX NULLS FIRST, PM10 NULLS FIRST, AIR_IDX NULLS FIRST, AIR_IDX_MVL NULLS FIRST,
        AIR_IDX_MAIN NULLS FIRST, AIR_MSG NULLS FIRST, FCST24HOURS NULLS FIRST,
        NEWS_LIST NULLS FIRST
) = 1
