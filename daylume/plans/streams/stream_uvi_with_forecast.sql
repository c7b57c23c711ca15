-- uses: uvi_slot_logger, forecast_logger
WITH forecasts AS (
    SELECT f.*, fetched_at, as_hour(datehour) AS starts_at
    FROM forecast_logger f JOIN api_replies USING (reply_id) WHERE sky <> ''
), readings AS (
    SELECT *, date || ' ' || time AS minute, as_minute(minute) AS read_at FROM uvi_slot_logger
)
SELECT r.reply_id, position, r.station_code, minute, tuvi, f.reply_id AS forecast_reply_id, datehour, sky, pop
FROM readings r LEFT JOIN forecasts f
    ON f.station_code = r.station_code AND starts_at <= read_at AND read_at < starts_at + INTERVAL 3 HOUR
QUALIFY row_number() OVER (PARTITION BY r.reply_id, position ORDER BY fetched_at DESC, f.reply_id DESC) = 1
