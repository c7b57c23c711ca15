-- uses: air_realtime_backfill, air_realtime_logger
SELECT * EXCLUDE (reply_id, position, station_code) FROM air_realtime_backfill
WHERE reply_id IN (SELECT reply_id FROM api_replies WHERE term <> 'hourly')
UNION ALL
SELECT * EXCLUDE (reply_id, station_code) FROM air_realtime_logger
