-- uses: air_realtime_logger
WITH kept AS (
    SELECT l.station_code, datehour, as_number(l.pm10) AS pm10
    FROM air_realtime_logger l JOIN api_replies USING (reply_id) WHERE as_number(l.pm10) >= 0
    QUALIFY row_number() OVER (PARTITION BY l.station_code, datehour ORDER BY fetched_at DESC, reply_id DESC) = 1
)
SELECT *, lag(pm10_level_of(pm10)) OVER (PARTITION BY station_code ORDER BY datehour) AS previous_level,
    pm10_level_of(pm10) AS level
FROM kept QUALIFY previous_level IS DISTINCT FROM level
