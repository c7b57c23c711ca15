-- uses: uvi_daily_load
SELECT u.* FROM uvi_daily_load u JOIN api_replies USING (reply_id)
WHERE term = '10min' AND as_minute(date || ' ' || time) = time_bucket(INTERVAL 10 MINUTE, local_time(fetched_at))
