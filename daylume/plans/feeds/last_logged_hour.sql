-- uses: air_realtime_logger, uvi_slot_logger, forecast_logger
WITH logs AS (
    SELECT 'air' AS feed, station_code, datehour FROM air_realtime_logger
    UNION ALL SELECT 'uvi', station_code, date || ' ' || left(time, 2) FROM uvi_slot_logger
    UNION ALL SELECT 'forecast', station_code, datehour FROM forecast_logger
), ends AS (
    SELECT feed, station_code, max(datehour) AS last_datehour,
        max(max(datehour)) OVER (PARTITION BY feed) AS feed_last_datehour
    FROM (SELECT DISTINCT feed, station_code FROM api_replies WHERE feed IN ('air', 'uvi', 'forecast'))
    LEFT JOIN logs USING (feed, station_code) GROUP BY feed, station_code
)
SELECT *, date_diff('hour', as_hour(last_datehour), as_hour(feed_last_datehour)) AS hours_behind FROM ends
