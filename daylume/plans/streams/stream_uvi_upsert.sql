-- uses: uvi_daily_load
SELECT u.station_code, date || ' ' || time AS minute, as_number(tuvi) AS uvi, reply_id
FROM uvi_daily_load u JOIN api_replies USING (reply_id) WHERE uvi >= 0
QUALIFY row_number() OVER (
    PARTITION BY u.station_code, minute ORDER BY fetched_at DESC, reply_id DESC, position DESC
) = 1
