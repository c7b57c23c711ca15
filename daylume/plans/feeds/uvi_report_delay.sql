-- uses: uvi_daily_load, uvi_slot_logger
WITH slots AS (
    SELECT u.station_code, date, time,
        date_diff('second', as_minute(date || ' ' || time), min(local_time(fetched_at))) AS delay
    FROM uvi_daily_load u JOIN api_replies USING (reply_id) WHERE term = '10min' GROUP BY 1, 2, 3
)
SELECT station_code, count(*) AS slots, count(*) - count(logged) AS missed, min(delay) AS min_delay,
    max(delay) AS max_delay, median(delay::DOUBLE) AS median_delay
FROM slots LEFT JOIN (SELECT DISTINCT station_code, date, time, true AS logged FROM uvi_slot_logger)
    USING (station_code, date, time)
GROUP BY station_code
